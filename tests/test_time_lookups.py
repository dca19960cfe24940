"""Funnels, overlaps, rates in force, membership filters and number sequences, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventkit.operators.funnels import funnel
from eventkit.operators.membership import new_items
from eventkit.operators.windows import peak_overlap
from eventkit.plans import streams
from eventkit.plans.payments import in_base_currency
from oracle import assert_same, spark_rows

T0 = dt.datetime(2026, 3, 2)


def _reaches(events, start, steps, within):
    """Whether the events after ``start`` go through ``steps`` in time."""
    limit, rest = events[start][0] + within, list(steps)
    for at, _, action in events[start + 1:]:
        if rest and at <= limit and action == rest[0]:
            rest.pop(0)
    return not rest


@pytest.mark.parametrize("steps", [("a", "b", "c"), ("a", "a", "b", "a"), ("b",)])
def test_funnel_over_midnight_with_ties(spark, steps):
    random.seed(len(steps))
    within = dt.timedelta(minutes=90)
    rows = [(random.choice([1, 2, 2, None]), n, T0 + dt.timedelta(hours=20, minutes=15 * random.randint(0, 60)), random.choice(["a", "b", "c", "x", None])) for n in range(120)]
    events = spark.createDataFrame(rows, "user long, id long, ts timestamp, action string").where("user IS NOT NULL")
    reached = {}
    for user in (1, 2):
        mine = sorted((r[2], r[1], r[3] or "") for r in rows if r[0] == user)
        for i, (at, _, action) in enumerate(mine):
            if action == steps[0]:
                for k in range(1, len(steps) + 1):
                    users = reached.setdefault((at.date(), k), set())
                    if _reaches(mine, i, steps[1:k], within):
                        users.add(user)
    got = funnel(events, "user", "ts", "id", "action", steps, 90 * 60)
    assert_same(spark_rows(got), [(day, k, len(users)) for (day, k), users in reached.items()])


def test_overlap_ends_before_a_span_that_starts_then(spark):
    random.seed(3)
    midnight = 1_772_409_600_000
    rows = [(random.choice("ab"), at := midnight + random.randint(-9, 9) * 3_600_000, at + random.choice([1, 3_600_000, 40_000_000])) for _ in range(60)]
    want = []
    for key, day in {(r[0], r[1] >= midnight) for r in rows}:
        starts = [r[1] for r in rows if r[0] == key and (r[1] >= midnight) == day]
        load = {at: sum(r[0] == key and r[1] <= at < r[2] for r in rows) for at in starts}
        peak = max(load.values())
        first = min(at for at in starts if load[at] == peak)
        want.append((key, T0.date() - dt.timedelta(days=not day), len(starts), peak, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=first)))
    assert_same(spark_rows(peak_overlap(spark.createDataFrame(rows, "k string, start long, end long"), "k", "start", "end")), want)


def test_payments_take_the_rate_in_force(spark):
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    rates = spark.createDataFrame([(at(1), " Mark", Decimal("2.5000")), (at(1), "Mark", Decimal("2.2500")), (at(30), "Mark ", None), (at(40), "Mark", Decimal("3.0001"))],
                                  "rate_time timestamp, currency string, rate decimal(12,4)")
    rows = [(1, at(0), 7, "1.00", "Mark"), (2, at(1), None, "1.10", "Mark"), (2, at(1), None, "1.10", "Mark "), (3, at(39), 7, "-2.00", "Mark"), (4, at(40), 7, "0.01", "Mark"), (5, at(50), 7, "1.00", None), (6, at(50), 7, "1.00", "Lira")]
    payments = spark.createDataFrame([(*r[:3], Decimal(r[3]), r[4]) for r in rows], "t_id long, t_time timestamp, t_customer_id long, t_amount decimal(7,2), currency string")
    got = {r.t_id: (r.rate, r.base_amount) for r in in_base_currency(payments, rates).collect()}
    assert got == {1: (None, None), 2: (Decimal("2.5"), Decimal("2.75")), 3: (Decimal("2.5"), Decimal("-5")), 4: (Decimal("3.0001"), Decimal("0.030001")), 5: (None, None), 6: (None, None)}
    assert in_base_currency(payments, rates.where("false")).where("rate IS NULL").count() == 6
    assert in_base_currency(payments, rates).count() == 6


def test_membership_filter_misses_few_and_repeats_none(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") % 3 > 0, "big").alias("g"), (F.floor(F.col("id") / 6) * 3 + F.col("id") % 3).alias("item"), F.col("id").alias("at"))
    exact = {r.g: r.n for r in rows.groupBy("g").agg(F.count_distinct("item").alias("n")).collect()}
    found = new_items(rows.repartition(5), "g", "item", [F.col("at")], 20_000).persist()
    assert found.count() == found.select("g", "item").distinct().count()
    for r in found.groupBy("g").count().collect():
        assert 0.97 * exact[r.g] <= r["count"] <= exact[r.g]
    # an item is found where it first comes
    firsts = rows.groupBy("g", "item").agg(F.min("at").alias("at"))
    assert found.join(firsts, "at", "left_anti").count() == 0


def test_sequence_goes_on_at_the_next_number(spark):
    out, checkpoint = (tempfile.mkdtemp(prefix="sequence-") + "/s" for _ in range(2))
    assert streams.sequence_key_counts(spark, 0, out, checkpoint).count() == 0
    for count in (7, 7, 25):
        got = streams.sequence_key_counts(spark, count, out, checkpoint)
        assert_same(spark_rows(got), [(f"key-{k}", len(range(k, count, 10)), range(k, count, 10)[-1]) for k in range(min(10, count))])

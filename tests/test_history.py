"""Product versions, merged cell snapshots and streaks over midnight, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventkit.operators.cells import merge_cell_changes, number_versions
from eventkit.operators.changelog import version_history
from eventkit.operators.patterns import hot_streak_once_by_day
from eventkit.plans import messages
from oracle import assert_same, spark_rows

T0 = dt.datetime(2026, 3, 2)


def test_versions_follow_changes_one_by_one(spark):
    random.seed(1)
    rows = [(random.randint(1, 5), 0, n, 0, random.choice(["+I", "+U", "-U", "-D"]), f"v{n % 3}", T0 + dt.timedelta(seconds=n)) for n in range(200)]
    rows.append((None, 0, 300, 0, "+I", "x", T0))
    changes = spark.createDataFrame(rows, "id long, kpartition int, koffset long, pos int, op string, name string, at timestamp").repartition(4)
    want, open_, count = [], {}, {}
    for key, _, _, _, op, name, at in rows[:-1]:
        if op == "-U":
            continue
        if key in open_:
            want.append((*open_.pop(key), at, op == "-D"))
        if op != "-D":
            count[key] = count.get(key, 0) + 1
            open_[key] = (key, count[key], name, at)
    want += [(*version, None, False) for version in open_.values()]
    got = version_history(changes, "id", ["kpartition", "koffset", "pos"], F.floor(F.col("koffset") / 7), "at", ["name"])
    assert_same(spark_rows(got), want)


def test_open_product_versions_are_the_current_products(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        history = messages.product_history(spark, base).where("valid_to IS NULL")
        current = messages.products_cdc_mirror(spark, base)
        assert_same(spark_rows(history.select(current.columns)), spark_rows(current))


def _merged(spark, puts, deletes, calls, max_versions):
    cells = deleted = None
    for n in range(calls):
        some = [df.where(F.col("call") % calls == n).drop("call") for df in (puts, deletes)]
        cells, deleted = merge_cell_changes(*some, cells, deleted, max_versions)
    return spark_rows(number_versions(cells))


def test_cells_are_the_same_in_one_call_or_several(spark):
    random.seed(2)
    puts = [(f"r{random.randint(1, 4)}", "f", random.choice("ab"), T0 + dt.timedelta(seconds=random.randint(0, 30)), f"v{n}", 0, n, 0, random.randint(0, 5)) for n in range(120)]
    puts += [(*row[:-1], row[-1] + 1) for row in puts[:10]]  # delivered again later
    deletes = [(f"r{random.randint(1, 3)}", T0 + dt.timedelta(seconds=random.randint(0, 25)), random.randint(0, 5)) for _ in range(3)]
    put_rows = spark.createDataFrame(puts, "row_key string, family string, qualifier string, version timestamp, value string, kpartition int, koffset long, cell_no int, call int")
    delete_rows = spark.createDataFrame(deletes, "row_key string, version timestamp, call int")
    want = []
    for cell in {row[:3] for row in puts}:
        hidden = max((d[1] for d in deletes if d[0] == cell[0]), default=dt.datetime.min)
        newest = sorted({row[3:8] for row in puts if row[:3] == cell and row[3] > hidden}, key=lambda r: (r[0], r[2:]), reverse=True)
        want += [(*cell, n, version, value) for n, (version, value, *_) in enumerate(newest[:2], 1)]
    for calls in (1, 2, 3):
        assert_same(_merged(spark, put_rows, delete_rows, calls, 2), want)


def test_a_streak_over_three_days_alerts_on_each(spark):
    # cool, then hot from 23:59:58 of the first day until the third; the last day's part is too short
    at = lambda day, seconds: T0 + dt.timedelta(days=day, seconds=seconds)
    times = [(at(0, 86_000), 10), (at(0, 86_396), 60), (at(0, 86_399), 70), (at(1, 5), 60), (at(1, 6), 60), (at(1, 80_000), 60), (at(1, 80_001), 60), (at(2, 0), 60), (at(2, 1), 60)]
    readings = spark.createDataFrame([(1, t, value, 0, n) for n, (t, value) in enumerate(times)], "device_id long, reading_ts timestamp, temperature long, src_partition int, src_offset long")
    got = hot_streak_once_by_day(readings, "device_id", "reading_ts", ["src_partition", "src_offset"], F.col("temperature") >= 50)
    start = at(0, 86_396)
    assert sorted((r.reading_ts, r.part_start_ts, r.streak_start_ts) for r in got.collect()) == [(at(0, 86_399), start, start), (at(1, 80_000), at(1, 5), start)]

"""Corrected streams give the rows of the batch jobs, however the input is cut and the job stops."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from eventkit.operators.patterns import hot_streak_once
from eventkit.operators.windows import sessionize
from eventkit.streaming import corrected
from eventkit.streaming.runner import read_stream
from oracle import assert_same, spark_rows

T0 = dt.datetime(2026, 3, 2)
EVENTS = "event_id BIGINT, user_id BIGINT, action_ts TIMESTAMP"


def _run_in_parts(spark, rows, schema, cuts, job):
    """Write each part of the rows as a file and run the job after every second one."""
    source, out, checkpoint = (tempfile.mkdtemp(prefix="corrected-") for _ in range(3))
    bounds = [0, *sorted(cuts), len(rows)]
    for n, (i, j) in enumerate(zip(bounds, bounds[1:])):
        if i < j:
            spark.createDataFrame(rows[i:j], schema).coalesce(1).write.mode("append").parquet(source)
        if n % 2 or j == len(rows):
            result = job(read_stream(spark, source, schema, 1), f"{out}/out", f"{checkpoint}/c")
    return result, out


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_are_corrected_after_late_readings(spark, seed):
    random.seed(seed)
    rows = []
    for n in range(150):
        late = random.choice([0, 0, 0, 5, 7200, 90_000])
        at = T0 + dt.timedelta(days=1, seconds=random.choice([0, 3599, 3600]) + n * 2 - late)
        rows.append((random.randint(1, 3), at, random.choice([None, 10, 60, 60, 60, 60]), at, n % 2, n))
    rows += rows[20:30]  # delivered again
    got, out = _run_in_parts(spark, rows, corrected.READINGS, random.sample(range(150), 3), corrected.hot_alerts)
    readings = spark.createDataFrame(rows, corrected.READINGS).distinct().where("temperature IS NOT NULL").drop("arrival_ts")
    want = hot_streak_once(readings, "device_id", "reading_ts", ["src_partition", "src_offset"], F.col("temperature") >= 50)
    assert_same(spark_rows(got), spark_rows(want.select(got.columns)))
    assert spark.read.parquet(f"{out}/out/readings").count() == 150


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_are_corrected_after_late_events(spark, seed):
    random.seed(seed)
    rows = []
    for n in range(150):
        late = random.choice([0, 0, 0, 4, 30, 5000])
        rows.append((n, random.choice([None, 1, 2, 3]), T0 + dt.timedelta(days=1, seconds=n * 2 - late)))
    rows += rows[20:30]  # delivered again
    got, _ = _run_in_parts(spark, rows, EVENTS, random.sample(range(150), 3), corrected.sessions)
    events = spark.createDataFrame(rows, EVENTS).distinct().where("user_id IS NOT NULL")
    want = sessionize(events, ["user_id"], "action_ts", "event_id", 5)
    assert_same(spark_rows(got), spark_rows(want.select(got.columns)))


@pytest.mark.parametrize("seed", [1, 2])
def test_top_lists_of_every_minute(spark, seed):
    random.seed(seed)
    schema = "server_ts TIMESTAMP_NTZ, area_id STRING, gds_id STRING, amount DOUBLE"
    times = sorted(random.randint(0, 900) for _ in range(150))
    rows = [(T0 + dt.timedelta(seconds=t), random.choice([None, "a", "a", "b"]), random.choice(["x", "y", "z", "é", "w"]), random.choice([None, 0.1, 0.2, 5.0, -3.0])) for t in times]
    got, _ = _run_in_parts(spark, rows, schema, random.sample(range(150), 3), corrected.top_lists)
    want = []
    for area, minute in {(r[1], (r[0] - T0).seconds // 60) for r in rows if r[1]}:
        end, totals = T0 + dt.timedelta(minutes=minute + 1), {}
        for at, _, name, amount in (r for r in rows if r[1] == area and r[0] < end):
            totals[name] = totals.get(name, 0) + (amount or 0)
        ranked = sorted(totals, key=lambda name: (-round(totals[name], 2), name.encode()))[:3]
        want += [(end, area, rank, name, round(totals[name], 2)) for rank, name in enumerate(ranked, 1)]
    assert_same(spark_rows(got), want)


def test_sessions_are_written_once_event_time_passes_their_end(spark):
    rows = [(1, 1, T0), (2, 1, T0 + dt.timedelta(seconds=3)), (3, 2, T0 + dt.timedelta(seconds=20))]
    job = lambda *args: corrected.sessions(*args, at_end=False)
    got, _ = _run_in_parts(spark, rows, EVENTS, [2], job)
    assert_same(spark_rows(got), [(1, T0, T0 + dt.timedelta(seconds=3), 2)])


def test_a_repeated_batch_adds_only_what_is_missing(spark):
    table = corrected.BatchTable(spark, tempfile.mkdtemp(prefix="batches-"), "k INT, v STRING", ["k"])
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    table.append_once(rows.where("k = 1"), 0)  # as if the batch had failed half-way
    table.append_once(rows, 0)
    table.append_once(rows, 1)
    assert_same(spark_rows(table.rows()), [(1, "a", 0), (2, "b", 0), (1, "a", 1), (2, "b", 1)])

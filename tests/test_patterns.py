"""Hot-reading matchers: fixed scenarios and a brute-force scan on real tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventkit.operators import patterns
from eventkit.plans import sensors
from oracle import assert_same, duck, duck_rows, spark_rows

EPOCH = dt.datetime(2026, 3, 2)


def _readings(spark, temps, step_ms=100, device=0):
    rows = [(device, EPOCH + dt.timedelta(milliseconds=i * step_ms), t, 0, i)
            for i, t in enumerate(temps)]
    return spark.createDataFrame(
        rows, "device_id long, reading_ts timestamp, temperature long, "
              "src_partition int, src_offset long")


def _alert_ms(df):
    return sorted(int((r.reading_ts - EPOCH).total_seconds() * 1000) for r in df.collect())


def _run(spark, kind, temps, limit):
    df = _readings(spark, temps)
    hot = F.col("temperature") >= 50
    fn = {"once": patterns.hot_streak_once, "again": patterns.hot_again,
          "repeat": patterns.hot_streak_repeating}[kind]
    return _alert_ms(fn(df, "device_id", "reading_ts", ["src_partition", "src_offset"],
                        hot, limit))


RISING = [49 + i for i in range(30)]
SWITCH_3S = [60 if (i // 30) % 2 == 0 else 40 for i in range(90)]
SWITCH_1S = [60 if (i // 10) % 2 == 0 else 40 for i in range(30)]


@pytest.mark.parametrize("kind,temps,limit,want", [
    ("again", RISING, 1.0, [1100, 2200]),
    ("repeat", RISING, 1.0, [1100, 2200]),
    ("once", RISING, 1.0, [1100]),
    ("again", SWITCH_3S, 2.0, [2000, 6000, 8100]),
    ("repeat", SWITCH_3S, 2.0, [2000, 8000]),
    ("once", SWITCH_3S, 2.0, [8000]),
    ("again", SWITCH_1S, 2.0, [2000]),
    ("repeat", SWITCH_1S, 2.0, []),
    ("once", SWITCH_1S, 2.0, []),
])
def test_scenarios(spark, kind, temps, limit, want):
    assert _run(spark, kind, temps, limit) == want


def _brute(rows, limit_us, kind):
    """Row-by-row scan of one device's ordered (key, us, hot, row) list."""
    out = []
    start = None
    prev_cool = False
    alerted = False
    for r in rows:
        us, hot = r[0], r[1]
        if kind == "again":
            if not hot:
                continue
            if start is None:
                start = us
            elif us >= start + limit_us:
                out.append((r[2], start))
                start = None
        elif kind == "repeat":
            if not hot:
                start = None
                continue
            if start is None:
                start = us
            elif us >= start + limit_us:
                out.append((r[2], start))
                start = None
        else:
            if not hot:
                prev_cool, start, alerted = True, None, False
                continue
            if not prev_cool or alerted:
                continue
            if start is None:
                start = us
            elif us >= start + limit_us:
                out.append((r[2], start))
                alerted = True
    return out


@pytest.mark.parametrize("kind,fn", [("again", sensors.hot_again_alerts),
                                     ("repeat", sensors.hot_streak_repeating_alerts),
                                     ("once", sensors.hot_streak_once_alerts)])
def test_against_row_scan(spark, odd_dir, kind, fn):
    con = duck(odd_dir)
    rows = con.execute("""
        SELECT DISTINCT device_id, epoch_us(reading_ts) AS us, temperature >= 50 AS hot,
               src_partition, src_offset
        FROM sensor_readings WHERE temperature IS NOT NULL
        ORDER BY device_id, us, src_partition, src_offset""").fetchall()
    by_dev = {}
    for d, us, hot, p, o in rows:
        by_dev.setdefault(d, []).append((us, hot, (d, p, o)))
    want = []
    for d, seq in by_dev.items():
        for (dd, p, o), start in _brute(seq, 2_000_000, kind):
            want.append((dd, p, o, start))
    got = [(r.device_id, r.src_partition, r.src_offset,
            (r.first_hot_ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
           for r in fn(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)


def test_once_matches_sql(spark, small_dir):
    got = spark_rows(sensors.hot_streak_once_alerts(spark, small_dir))
    want = duck_rows(duck(small_dir), sensors.HOT_STREAK_ONCE_ALERTS_SQL)
    assert_same(got, want)


def test_parity_rows_sit_in_their_partition(spark, small_dir):
    df = sensors.partition_by_parity(spark, small_dir)
    wrong = df.where(F.spark_partition_id() != F.col("part_no")).count()
    assert df.rdd.getNumPartitions() == 2 and wrong == 0


@pytest.mark.parametrize("chunk", [3600, 2])
def test_chunked_chain_equals_row_scan(spark, odd_dir, chunk):
    readings = (sensors.sensor_records(spark, odd_dir).where(F.col("temperature").isNotNull())
                .select("device_id", "reading_ts", "temperature", "src_partition", "src_offset"))
    hot = F.col("temperature") >= 50
    ties = ["src_partition", "src_offset"]
    split = patterns.hot_again(readings, "device_id", "reading_ts", ties, hot, 2.0, chunk)
    whole = patterns.hot_again(readings, "device_id", "reading_ts", ties, hot, 2.0, None)
    cols = sensors.ALERT_COLUMNS
    assert_same(spark_rows(split.select(*cols)), spark_rows(whole.select(*cols)))
    assert split.count() > 0


def test_chunked_runs_equal_row_scan(spark, odd_dir):
    readings = (sensors.sensor_records(spark, odd_dir).where(F.col("temperature").isNotNull())
                .select("device_id", "reading_ts", "temperature", "src_partition", "src_offset"))
    hot = F.col("temperature") >= 50
    ties = ["src_partition", "src_offset"]
    split = patterns.hot_streak_repeating(readings, "device_id", "reading_ts", ties, hot, 2.0,
                                          600, 2, 0)
    whole = patterns.hot_streak_repeating(readings, "device_id", "reading_ts", ties, hot, 2.0,
                                          600, None)
    cols = sensors.ALERT_COLUMNS
    assert_same(spark_rows(split.select(*cols)), spark_rows(whole.select(*cols)))

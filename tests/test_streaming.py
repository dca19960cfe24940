"""Streams against batch: the ingest equals the input, restarts repeat nothing, and the
event-time operators fire as specified on fixed micro-batches."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from eventkit.functions.registry import register_functions
from eventkit.plans import streams
from eventkit.session import checkpoint_root
from eventkit.sources.tables import read_table
from eventkit.streaming import lateness
from eventkit.streaming.runner import read_stream, run, write_files
from oracle import assert_same, duck, duck_rows, spark_rows

T0 = dt.datetime(2026, 3, 2)
SCHEMA = "event_id long, user_id long, action_ts timestamp, arrival_ts timestamp"


def _batches(spark, batches):
    """Write each batch as its own file, in order, so a file stream reads one per trigger."""
    path = tempfile.mkdtemp(prefix="stream-in-")
    n = 0
    for rows in batches:
        data = []
        for user, sec in rows:
            data.append((n, user, T0 + dt.timedelta(seconds=sec), T0 + dt.timedelta(seconds=n)))
            n += 1
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return path


def _run(spark, src, build):
    out = tempfile.mkdtemp(prefix="stream-out-") + "/o"
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    run(write_files(build(read_stream(spark, src, SCHEMA, 1)), out, ckpt))
    return spark.read.parquet(out)


def test_ingest_equals_input_and_restart_adds_nothing(spark, small_dir):
    src = tempfile.mkdtemp(prefix="msgs-") + "/m"
    raw = read_table(spark, small_dir, "raw_messages")
    raw.where(F.col("kpartition") < 2).write.parquet(src)
    raw.where(F.col("kpartition") >= 2).write.mode("append").parquet(src)
    got = streams.stream_to_parquet_ingest(spark, src)
    want = duck_rows(duck(small_dir), """
        SELECT DISTINCT topic, kpartition, koffset, msg_ts, msg_key, payload,
               CAST(msg_ts AS DATE) FROM raw_messages""")
    assert_same(spark_rows(got), want)


def test_tumble_fires_on_time_then_late(spark):
    # One user, window [0, 10) s.  The logical watermark is the latest time seen
    # minus 3 s, one batch behind.  Batch 3 fires the window on time with the
    # rows at 1, 2 and 9 s; the row at 8 s in batch 4 is late but within the
    # 5 s lateness, so the window fires again with 4 rows.
    src = _batches(spark, [[(1, 1), (1, 2)], [(1, 14)], [(1, 9)], [(1, 8)], [(1, 60)],
                           [(1, 200)]])
    rows = _run(spark, src, lambda ev: lateness.tumble_with_lateness(
        ev, "user_id", "action_ts", "arrival_ts")).collect()
    first = sorted((r.firing, r.rows, r.fired_rows_total) for r in rows
                   if r.window_start == T0)
    assert first == [("late", 4, 7), ("on_time", 3, 3)]
    assert ("on_time", 1) in [(r.firing, r.rows) for r in rows
                              if r.window_start == T0 + dt.timedelta(seconds=10)]


def test_total_of_fired_rows_outlives_the_windows(spark):
    src = _batches(spark, [[(1, 1)], [(1, 100)], [(1, 200)], [(1, 300)], [(1, 400)]])
    rows = _run(spark, src, lambda ev: lateness.tumble_with_lateness(
        ev, "user_id", "action_ts", "arrival_ts")).collect()
    totals = [r.fired_rows_total for r in sorted(rows, key=lambda r: r.window_start)]
    assert len(totals) >= 3 and totals == list(range(1, len(totals) + 1))


def test_session_early_firing_final_counts(spark):
    # Gap 180 s, partial counts every 60 s, watermark 10 s behind, one batch late.
    # Only the 60 s boundary passes while the first session is open; the next
    # reading (1000 s) closes it, and the reading at 5000 s closes the second.
    src = _batches(spark, [[(1, 0), (1, 50), (1, 100)], [(1, 1000)], [(1, 5000)]])
    rows = _run(spark, src, lambda ev: lateness.session_early_firing(
        ev, "user_id", "action_ts", gap_s=180, interval_s=60)).collect()
    got = sorted(((r.session_start - T0).seconds, (r.fired_at - T0).seconds, r.events,
                  r.is_final) for r in rows)
    assert got == [(0, 60, 2, False), (0, 280, 3, True), (1000, 1180, 1, True)]


def test_session_with_lateness_merges_late_row(spark):
    # Gap 10 s; the logical watermark is the latest time minus 3 s, one batch
    # behind.  Session [0, 5] closes and is emitted in batch 3; the row at 12 s
    # in batch 4 is within the 5 s lateness and bridges it with the session at
    # 19-25 s, so the emitted session is retracted and the merged one emitted as its revision once it closes.
    src = _batches(spark, [[(1, 0), (1, 5)], [(1, 19)], [(1, 25)], [(1, 12)], [(1, 200)]])
    rows = _run(spark, src, lambda ev: lateness.session_with_lateness(
        ev, "user_id", "action_ts", "arrival_ts")).collect()
    got = sorted((r.op, (r.session_start - T0).seconds, (r.session_end - T0).seconds, r.events)
                 for r in rows)
    assert got == [("+I", 0, 15, 2), ("+U", 0, 35, 5), ("-U", 0, 15, 2)]


def _seconds(spark, rows, build):
    """Seconds for a stream over ``rows`` of user_id and second, and the rows it writes."""
    src = tempfile.mkdtemp(prefix="stream-in-") + "/m"
    at = F.timestamp_seconds(F.lit(1_772_409_600) + F.col("second"))
    rows.select(F.monotonically_increasing_id().alias("event_id"), "user_id", at.alias("action_ts"), at.alias("arrival_ts")).coalesce(1).write.parquet(src)
    began = time.monotonic()
    written = _run(spark, src, build).count()
    return time.monotonic() - began, written


def test_a_user_with_very_many_sessions_takes_seconds(spark):
    rows = spark.range(60_000).select(F.lit(1).cast("long").alias("user_id"), (F.col("id") * 20).alias("second"))
    seconds, written = _seconds(spark, rows, lambda ev: lateness.session_with_lateness(ev, "user_id", "action_ts", "arrival_ts"))
    assert written == 59_999 and seconds < 60


def test_very_many_users_take_seconds(spark):
    rows = spark.range(60_000).select(F.col("id").alias("user_id"), F.when(F.col("id") == 0, 9000).otherwise(F.col("id") % 50).alias("second"))
    seconds, written = _seconds(spark, rows, lambda ev: lateness.session_early_firing(ev, "user_id", "action_ts").where("is_final"))
    assert written == 59_999 and seconds < 60


@pytest.mark.parametrize("sessions", [
    lambda ev: lateness.session_with_lateness(ev, "user_id", "action_ts", "arrival_ts", gap_s=20, unique="event_id"),
    lambda ev: lateness.session_early_firing(ev, "user_id", "action_ts", unique="event_id").where("is_final"),
])
def test_redelivered_events_count_once_without_a_state_row_for_each(spark, sessions):
    # made-up events; each file holds all of the one before it again
    src, out, ckpt = (tempfile.mkdtemp(prefix="stream-") + "/x" for _ in range(3))
    at = F.timestamp_seconds(F.lit(1_772_409_600) + F.col("id") % 15)
    events = spark.range(6000).select(F.col("id").alias("event_id"), (F.col("id") % 1000).alias("user_id"), at.alias("action_ts"), at.alias("arrival_ts"))
    for n in (3000, 6000):
        events.where(F.col("event_id") < n).coalesce(1).write.mode("append").parquet(src)
    events.limit(1).withColumn("action_ts", F.col("action_ts") + F.expr("INTERVAL 1 DAY")).coalesce(1).write.mode("append").parquet(src)
    query = write_files(sessions(read_stream(spark, src, SCHEMA, 1)), out, ckpt)
    run(query)
    assert spark.read.parquet(out).agg(F.sum("events")).first()[0] == 6000
    assert max(sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in query.recentProgress) <= lateness.BUCKETS + 1


def test_windows_with_lateness_keep_few_state_partitions(spark):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    src = _batches(spark, [[(1, 1)]])
    known = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/session-early-checkpoint-*"))
    spark.conf.set(setting, 40)
    try:
        assert streams.session_early_firing(spark, src).where("is_final").count() == 1
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    (checkpoint,) = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/session-early-checkpoint-*")) - known
    assert len(glob.glob(f"{checkpoint}/state/0/[0-9]*")) == lateness.STATE_PARTITIONS


def test_sql_functions_by_name(spark):
    names = register_functions(spark, temporary=True)
    assert "status_label" in names
    got = spark.sql("SELECT status_label('2') a, status_label('9') b, java_mod(-15, 7) c, "
                    "truncating_avg(-7, 2) d").first()
    assert (got.a, got.b, got.c, got.d) == ("等级2", "未知", -1, -3)
    words = spark.sql("SELECT * FROM split_words('a:bb::', ':')").collect()
    assert [(w.word, w.length) for w in words] == [("a", 1), ("bb", 2)]
    register_functions(spark, temporary=False)
    assert spark.sql("SELECT status_label('1') x").first().x == "等级1"


def _arrival_chunks(spark, base, chunks=5):
    """sensor_readings split into files by arrival time, plus a far-future reading per
    device (made up for the test) that moves the watermark past every real reading."""
    src = tempfile.mkdtemp(prefix="sensor-stream-") + "/s"
    df = read_table(spark, base, "sensor_readings")
    lo, hi = df.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    step = (hi - lo) / chunks
    for i in range(chunks):
        cond = F.col("arrival_ts") >= F.lit(lo + step * i)
        if i < chunks - 1:
            cond = cond & (F.col("arrival_ts") < F.lit(lo + step * (i + 1)))
        df.where(cond).coalesce(1).write.mode("append").parquet(src)
    far = dt.datetime(2030, 1, 1)
    sentinel = (df.select("device_id").distinct()
                .select("device_id", F.lit(far).alias("reading_ts"), F.lit(0).cast("long")
                        .alias("temperature"), F.lit(far).alias("arrival_ts"),
                        F.lit(-1).alias("src_partition"), F.lit(-1).cast("long")
                        .alias("src_offset")))
    sentinel.coalesce(1).write.mode("append").parquet(src)
    return src


def test_stream_matchers_equal_batch(spark, small_dir):
    from eventkit.plans import sensors
    src = _arrival_chunks(spark, small_dir)
    batch = {"once": sensors.hot_streak_once_alerts, "again": sensors.hot_again_alerts,
             "repeat": sensors.hot_streak_repeating_alerts}
    for kind, job in batch.items():
        root = tempfile.mkdtemp(prefix=f"alerts-{kind}-")
        streams.hot_alert_stream(spark, src, root + "/a", root + "/e", root + "/c", kind)
        streams.hot_alert_stream(spark, src, root + "/a", root + "/e", root + "/c", kind)
        got = spark_rows(spark.read.parquet(root + "/a").select(
            "device_id", "reading_ts", "temperature", "src_partition", "src_offset",
            "first_hot_ts"))
        assert_same(got, spark_rows(job(spark, small_dir)))
        events = spark.read.parquet(root + "/e").where("src_partition >= 0")
        assert events.count() == read_table(spark, small_dir, "sensor_readings").distinct().count()


def test_dedup_join_stream_equals_batch(spark, small_dir):
    from eventkit.plans import payments
    root = tempfile.mkdtemp(prefix="djoin-")
    pay = read_table(spark, small_dir, "payments")
    cut = F.lit("2026-03-09 00:00:00").cast("timestamp")
    pay.where(F.col("t_time") < cut).write.parquet(root + "/p")
    pay.where(F.col("t_time") >= cut).write.mode("append").parquet(root + "/p")
    read_table(spark, small_dir, "shoppers").write.parquet(root + "/s")
    for _ in range(2):
        streams.dedup_join_stream(spark, root + "/p", root + "/s", root + "/o", root + "/c")
    got = spark_rows(spark.read.parquet(root + "/o"))
    assert_same(got, spark_rows(payments.dedup_join_payments(spark, small_dir)))


def test_session_stream_equals_batch(spark, small_dir):
    from eventkit.plans import actions
    root = tempfile.mkdtemp(prefix="sess-")
    ev = read_table(spark, small_dir, "action_log")
    lo, hi = ev.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    mid = lo + (hi - lo) / 2
    ev.where(F.col("arrival_ts") < F.lit(mid)).coalesce(1).write.parquet(root + "/i")
    ev.where(F.col("arrival_ts") >= F.lit(mid)).coalesce(1).write.mode("append").parquet(root + "/i")
    far = dt.datetime(2030, 1, 1)
    # one made-up far-future event that closes every real session
    spark.createDataFrame([(-1, -1, "a", "/", "x", far, far)],
                          streams.ACTION_LOG_SCHEMA).write.mode("append").parquet(root + "/i")
    streams.session_stream(spark, root + "/i", root + "/o", root + "/c")
    got = spark_rows(spark.read.parquet(root + "/o").where("user_id >= 0").select(
        "user_id", "session_start", "last_event_ts", "session_end", "events"))
    assert_same(got, spark_rows(actions.user_sessions(spark, small_dir)))

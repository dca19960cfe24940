"""Input far behind or far ahead of the rest is neither lost nor treated as another case."""

from __future__ import annotations

import datetime as dt
import tempfile

from eventkit.operators.rules import version_at
from eventkit.plans import streams


def test_ingest_keeps_messages_hours_late_and_drops_redeliveries(spark):
    source = tempfile.mkdtemp(prefix="late-") + "/m"
    rows = [(10, 0), (12, 1), (1, 2), (12, 1)]
    for hour, offset in rows:
        one = [("t", 0, offset, dt.datetime(2026, 3, 2, hour), "k", "p")]
        spark.createDataFrame(one, streams.RAW_MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    got = streams.stream_to_parquet_ingest(spark, source)
    assert sorted(r.koffset for r in got.collect()) == [0, 1, 2]


def test_latest_rule_version_never_ends(spark):
    rules = spark.createDataFrame([(1, dt.datetime(2026, 1, 1)), (2, dt.datetime(2026, 1, 3, 12))],
                                  "rule_version long, valid_from timestamp")
    times = [dt.datetime(2025, 12, 31), dt.datetime(2026, 1, 3, 11), dt.datetime(2026, 1, 3, 12),
             dt.datetime(2037, 6, 1)]
    events = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = version_at(events, "ts", rules).orderBy("ts").collect()
    assert [r.rule_version for r in got] == [None, 1, 2, 2]


def test_windows_open_at_the_end_of_input_are_reported(spark):
    source = tempfile.mkdtemp(prefix="open-") + "/a"
    start = dt.datetime(2026, 3, 2)
    for seconds in ([0, 1], [300], [600, 601]):
        times = [start + dt.timedelta(seconds=s) for s in seconds]
        rows = [(s, 1 + s % 2, "a", "/", None, t, t) for s, t in zip(seconds, times)]
        spark.createDataFrame(rows, streams.ACTION_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    at = lambda t: (t - start).seconds
    tumbled = streams.tumble_with_lateness(spark, source).collect()
    assert sorted((r.user_id, at(r.window_start), r.rows) for r in tumbled) == [(1, 0, 1), (1, 300, 1), (1, 600, 1), (2, 0, 1), (2, 600, 1)]
    sessions = streams.session_with_lateness(spark, source).collect()
    assert sorted((r.user_id, at(r.session_start), r.op) for r in sessions) == [(1, 0, "+I"), (1, 300, "+I"), (1, 600, "+I"), (2, 1, "+I"), (2, 601, "+I")]
    early = streams.session_early_firing(spark, source).where("is_final").collect()
    assert sorted((r.user_id, at(r.session_start), r.events) for r in early) == [(1, 0, 1), (1, 300, 1), (1, 600, 1), (2, 1, 1), (2, 601, 1)]

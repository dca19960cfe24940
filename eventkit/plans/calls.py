"""Jobs over phone-switch records (``call_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.operators.graph import propagate_min_label
from eventkit.operators.ordered import with_previous
from eventkit.operators.windows import peak_overlap
from eventkit.session import utc_session
from eventkit.sources.tables import read_table

CALL_ORDER = ["call_time", "sid", "call_out", "call_type", "duration"]
HOUR_MS = 3_600_000


def _calls(spark: SparkSession, base_dir: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, base_dir, "call_log").distinct()


def call_gap_since_previous(spark: SparkSession, base_dir: str,
                            keep_first: bool = False) -> DataFrame:
    """Time since the previous call to the same callee (salted by hour of call time)."""
    calls = _calls(spark, base_dir)
    bucket = F.floor(F.col("call_time") / F.lit(HOUR_MS)).cast("long")
    prev = with_previous(calls, ["call_in"], CALL_ORDER, ["call_time"], bucket)
    gap = (F.col("call_time") - F.col("prev_call_time")).alias("gap_ms")
    if keep_first:
        gap = F.coalesce(F.col("call_time") - F.col("prev_call_time"), F.lit(0)).alias("gap_ms")
    else:
        prev = prev.where(F.col("prev_call_time").isNotNull())
    return prev.select("call_in", "call_time", "sid", "call_out", gap)


CALL_GAP_SINCE_PREVIOUS_SQL = """
SELECT call_in, call_time, sid, call_out, gap_ms FROM (
  SELECT *, call_time - LAG(call_time) OVER (PARTITION BY call_in
            ORDER BY call_time, sid, call_out, call_type, duration NULLS FIRST) AS gap_ms
  FROM (SELECT DISTINCT * FROM call_log)) WHERE gap_ms IS NOT NULL
"""


def call_gap_since_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each call after the callee's first, the time since that first call."""
    calls = _calls(spark, base_dir)
    pos = F.struct(*[F.col(c) for c in CALL_ORDER])
    firsts = (calls.groupBy(F.col("call_in").alias("_ci")).agg(F.min(pos).alias("_first")))
    joined = calls.join(firsts, F.col("call_in") == F.col("_ci"))
    return (joined.where(pos != F.col("_first"))
            .select("call_in", "call_time", "sid", "call_out",
                    (F.col("call_time") - F.col("_first.call_time")).alias("gap_ms")))


CALL_GAP_SINCE_FIRST_SQL = """
SELECT call_in, call_time, sid, call_out, gap_ms FROM (
  SELECT *, call_time - FIRST_VALUE(call_time) OVER w AS gap_ms, ROW_NUMBER() OVER w AS rn
  FROM (SELECT DISTINCT * FROM call_log)
  WINDOW w AS (PARTITION BY call_in ORDER BY call_time, sid, call_out, call_type,
               duration NULLS FIRST)) WHERE rn > 1
"""


def call_graph_components(spark: SparkSession, base_dir: str, max_rounds: int = 10) -> DataFrame:
    """Smallest phone id (as text) within ``max_rounds`` call edges of each phone."""
    calls = read_table(spark, base_dir, "call_log").select("call_out", "call_in")
    return propagate_min_label(calls, "call_out", "call_in", max_rounds)


def peak_concurrent_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and UTC day, the most successful calls in progress at once, and when that was first so."""
    calls = _calls(spark, base_dir).where("call_type = 'success' AND duration > 0")
    spans = calls.select("sid", "call_time", (F.col("call_time") + F.col("duration") * 1000).alias("end_time"))
    return peak_overlap(spans, "sid", "call_time", "end_time").select(
        "sid", "day", F.col("spans").alias("calls"), F.col("peak").alias("peak_calls"), "peak_ts")


PEAK_CONCURRENT_CALLS_SQL = """
WITH c AS (SELECT DISTINCT *, call_time + 1000 * duration AS end_time FROM call_log WHERE call_type = 'success' AND duration > 0),
l AS (SELECT a.sid, a.call_time, a.call_out, a.call_in, a.duration, COUNT(*) AS load
      FROM c a JOIN c b ON a.sid = b.sid AND b.call_time <= a.call_time AND b.end_time > a.call_time GROUP BY ALL)
SELECT sid, CAST(make_timestamp(call_time * 1000) AS DATE) AS day, COUNT(*) AS calls, MAX(load) AS peak_calls,
       make_timestamp(1000 * arg_min(call_time, (-load, call_time))) AS peak_ts
FROM l GROUP BY 1, 2
"""

"""Event-time windows on tables: sessions, cumulative windows, count windows.

Tumbling and sliding windows are Spark's ``window`` grouping and need no
helper.  The operators here are the ones Spark has no single built-in for,
expressed with aggregates and salted running sums so that a key holding a
large share of the rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkit.operators.ordered import running_sum, time_bucket, with_previous


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, tie: str,
               gap_seconds: float) -> DataFrame:
    """Gap sessions: a new session starts when an event is more than ``gap`` after
    the key's previous one (events exactly ``gap`` apart share a session).

    Returns keys, ``session_start``, ``last_event_ts``, ``session_end``
    (last event + gap, the end Spark's ``session_window`` reports) and ``events``.
    The previous row and the session number are salted by hour buckets, so a
    key with a large share of the rows spreads over many tasks.
    """
    keys = list(keys)
    gap_us = int(round(gap_seconds * 1_000_000))
    rows = df.select(*keys, ts, tie)
    bucket = time_bucket(F.col(ts), 3600)
    prev = with_previous(rows, keys, [ts, tie], [ts], bucket)
    brk = (F.col(f"prev_{ts}").isNull() |
           (F.unix_micros(ts) - F.unix_micros(f"prev_{ts}") > F.lit(gap_us)))
    flagged = prev.withColumn("_brk", F.when(brk, 1).otherwise(0))
    numbered = running_sum(flagged, keys, [F.col(ts), F.col(tie)], F.col("_brk"), "_sid", bucket)
    return (numbered.groupBy(*keys, "_sid")
            .agg(F.min(ts).alias("session_start"), F.max(ts).alias("last_event_ts"),
                 F.count(F.lit(1)).alias("events"))
            .withColumn("session_end",
                        F.timestamp_micros(F.unix_micros("last_event_ts") + F.lit(gap_us)))
            .drop("_sid"))


def cumulate(df: DataFrame, ts: str, user: str, step_seconds: int = 1,
             size_seconds: int = 86400) -> DataFrame:
    """Cumulative windows [d, d + k*step) inside each period [d, d + size).

    Rows are first reduced to one count per (period, step) and one "first
    step" per (period, user), so nothing is exploded per row.  Every step from
    the period's first event to its end is emitted; a period has at most
    size/step rows whatever the data volume.
    """
    step_us = step_seconds * 1_000_000
    size_us = size_seconds * 1_000_000
    us = F.unix_micros(F.col(ts))
    base = df.select(F.floor(us / F.lit(size_us)).cast("long").alias("_d"),
                     F.floor(F.pmod(us, F.lit(size_us)) / F.lit(step_us)).cast("long").alias("_k"),
                     F.col(user).alias("_u"))
    per_step = base.groupBy("_d", "_k").agg(F.count(F.lit(1)).alias("_n"))
    firsts = (base.where(F.col("_u").isNotNull()).groupBy("_d", "_u").agg(F.min("_k").alias("_k"))
              .groupBy("_d", "_k").agg(F.count(F.lit(1)).alias("_nu")))
    steps_per_period = size_seconds // step_seconds
    steps = (per_step.groupBy("_d").agg(F.min("_k").alias("_k0"))
             .select("_d", F.explode(F.sequence("_k0", F.lit(steps_per_period - 1))).alias("_k")))
    filled = (steps.join(per_step, ["_d", "_k"], "left").join(firsts, ["_d", "_k"], "left")
              .fillna(0, ["_n", "_nu"]))
    w = Window.partitionBy("_d").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        F.timestamp_micros(F.col("_d") * F.lit(size_us)).alias("window_start"),
        F.timestamp_micros(F.col("_d") * F.lit(size_us) + (F.col("_k") + 1) * F.lit(step_us))
        .alias("window_end"),
        F.sum("_n").over(w).cast("long").alias("events"),
        F.sum("_nu").over(w).cast("long").alias("users"))


def count_window(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, n: int,
                 id_col: str, value_col: str) -> DataFrame:
    """Tumbling windows of ``n`` consecutive rows per key; complete groups only.

    Rows are numbered with a salted running count; each group holds n rows,
    so collecting a group is bounded by ``n``.
    """
    keys = list(keys)
    numbered = running_sum(df.withColumn("_one", F.lit(1)), keys, [F.col(c) for c in order],
                           F.col("_one"), "_rn", time_bucket(F.col(ts), 3600))
    grouped = (numbered.withColumn("group_no", (F.col("_rn") - 1).cast("long") / n)
               .withColumn("group_no", F.floor("group_no").cast("long") + 1)
               .groupBy(*keys, "group_no")
               .agg(F.count(F.lit(1)).alias("_c"),
                    F.sort_array(F.collect_list(F.struct(
                        F.col("_rn"), F.col(id_col).alias("id"), F.col(ts).alias("t"),
                        F.coalesce(F.col(value_col), F.lit("null")).alias("v")))).alias("_g")))
    return grouped.where(F.col("_c") == n).select(
        *keys, "group_no",
        F.col("_g")[0]["id"].alias(f"first_{id_col}"),
        F.element_at("_g", -1)["id"].alias(f"last_{id_col}"),
        F.col("_g")[0]["t"].alias("first_ts"), F.element_at("_g", -1)["t"].alias("last_ts"),
        F.array_join(F.transform("_g", lambda x: x["v"]), ",").alias("actions"))


def peak_overlap(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per key and UTC day, the largest number of spans in progress at any start of a span.

    ``start`` and ``end`` are epoch milliseconds with start < end; a span has ended at its end.
    Returns the key, ``day``, ``spans`` (how many start that day), ``peak`` and ``peak_ts``, the
    first start with that number.  Starts and ends become one row per key and instant, and a
    running sum over them, spread by the hour, gives the number in progress.
    """
    changes = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
                      F.struct(F.col(end).alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("change")))
    instants = (spans.select(key, F.inline(changes)).groupBy(key, "at")
                .agg(F.sum("starts").alias("starts"), F.sum("change").alias("change")))
    hour = F.floor(F.col("at") / 3_600_000).cast("long")
    loads = running_sum(instants, [key], [F.col("at")], F.col("change"), "load", hour).where("starts > 0")
    peak = F.max(F.struct("load", (-F.col("at")).alias("before")))
    return (loads.groupBy(key, F.to_date(F.timestamp_millis("at")).alias("day"))
            .agg(F.sum("starts").alias("spans"), peak.alias("_peak"))
            .select(key, "day", "spans", F.col("_peak.load").alias("peak"),
                    F.timestamp_millis(-F.col("_peak.before")).alias("peak_ts")))

"""Joins: deduplicated, windowed, interval, as-of, lookup and co-grouped.

Join algorithms are left to Catalyst.  Adaptive execution turns a join into
a broadcast at run time only when the measured side is under
``spark.sql.autoBroadcastJoinThreshold``, which is the size check; beyond it
the join stays a shuffle join, and skewed partitions are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.operators.ordered import running_sum, time_bucket


def dedup_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Whole-row distinct facts inner-joined to a dimension on one key."""
    return facts.distinct().join(dim, facts[fact_key] == dim[dim_key], "inner")


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start (epoch ms) of the tumbling window of ``size_ms`` holding ``ms``."""
    return (F.floor(ms / F.lit(size_ms)) * F.lit(size_ms)).cast("long")


def window_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                size_ms: int, how: str = "inner") -> DataFrame:
    """Pairs with equal key in the same tumbling window of epoch-ms time.

    The window start becomes part of the equi-join key, so rows of
    neighbouring windows never meet.  Returns ``_lws`` and ``_rws`` (window
    starts of each side) and both sides' columns, with the right key as ``_rk``.
    """
    lw = left.withColumn("_lws", window_start_ms(F.col(left_ms), size_ms))
    rw = (right.withColumnRenamed(key, "_rk")
          .withColumn("_rws", window_start_ms(F.col(right_ms), size_ms)))
    cond = [lw[key] == rw["_rk"], lw["_lws"] == rw["_rws"]]
    return lw.join(rw, cond, how)


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                  lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal key and ``left + lower <= right <= left + upper`` (inclusive)."""
    r = right.withColumnRenamed(key, "_rk")
    cond = [left[key] == r["_rk"],
            r[right_ms] >= left[left_ms] + F.lit(lower_ms),
            r[right_ms] <= left[left_ms] + F.lit(upper_ms)]
    return left.join(r, cond, "inner")


def snapshot_as_of(df: DataFrame, key: str, ts: str, at: str) -> DataFrame:
    """Per key, every row whose time equals the greatest time ``<= at``; ties survive.

    The latest time per key is a partial aggregate, joined back on (key, time),
    so a key with many updates never sits in one task.
    """
    at_col = F.lit(at).cast("timestamp")
    upto = df.where(F.col(ts) <= at_col)
    latest = upto.groupBy(key).agg(F.max(ts).alias("_latest"))
    latest = latest.withColumnRenamed(key, "_k")
    return (upto.join(latest, [upto[key].eqNullSafe(latest["_k"]), upto[ts] == latest["_latest"]])
            .drop("_k", "_latest"))


def latest_before(rows: DataFrame, entries: DataFrame, key: str, ts: str, entry_ts: str, value: str) -> DataFrame:
    """Add to each row the ``value`` that the entries of its key had at its time ``ts``.

    That is the non-null value of the latest entry at or before ``ts``; of several at that time
    the largest counts.  Rows before the first entry, or without a key, get null.  Both sides
    form one sequence per key, and a running maximum over it carries the entries to the
    rows.  No pairs are formed, and a busy key is spread by the hour.
    """
    row = F.struct(*rows.columns)
    kept = rows.select(F.col(key).alias("_key"), F.col(ts).alias("_at"), row.alias("_row"))
    entry = F.struct(F.col(entry_ts).alias("at"), F.col(value).alias("value")).alias("_entry")
    known = entries.where(F.col(value).isNotNull()).select(F.col(key).alias("_key"), F.col(entry_ts).alias("_at"), entry)
    both = known.unionByName(kept, allowMissingColumns=True)
    # an entry comes before the rows of its own time
    order = [F.col("_at"), F.col("_row").isNotNull()]
    seen = running_sum(both, ["_key"], order, F.col("_entry"), "_latest", time_bucket(F.col("_at"), 3600), agg="max")
    latest = F.when(F.col("_key").isNotNull(), F.col("_latest.value")).alias(value)
    return seen.where("_row IS NOT NULL").select("_row.*", latest)


def broadcast_lookup(facts: DataFrame, entries: DataFrame, fact_name: str, entry_name: str,
                     entry_order: Sequence[Column], value: str) -> DataFrame:
    """Attach ``value`` of the first entry (by ``entry_order``) whose name equals the fact's
    name ignoring case; facts without a match get null.

    Entries are reduced to one row per lower-cased name first, so the lookup
    side holds one row per distinct name.
    """
    first = (entries.groupBy(F.lower(entry_name).alias("_lk"))
             .agg(F.min_by(F.col(value), F.struct(*entry_order)).alias(value)))
    return facts.join(first, F.lower(F.col(fact_name)) == F.col("_lk"), "left").drop("_lk")


def cogroup_counts(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                   size_ms: int, left_sort: Sequence[str], left_value: str,
                   right_sort: Sequence[str], right_value: str) -> DataFrame:
    """Both sides' rows per (key, window), even when one side is empty.

    Each side is aggregated on its own (count and an ordered list), then the
    two aggregates are full-outer joined on (key, window): no pair is formed.
    """
    la = (left.groupBy(F.col(key).alias("_k"),
                       window_start_ms(F.col(left_ms), size_ms).alias("_ws"))
          .agg(F.count(F.lit(1)).alias("left_rows"),
               F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in left_sort],
                                                    F.col(left_value).alias("_v"))))
               .alias("_l")))
    ra = (right.groupBy(F.col(key).alias("_k"),
                        window_start_ms(F.col(right_ms), size_ms).alias("_ws"))
          .agg(F.count(F.lit(1)).alias("right_rows"),
               F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in right_sort],
                                                    F.col(right_value).alias("_v"))))
               .alias("_r")))
    both = la.join(ra, ["_k", "_ws"], "full_outer")
    return both.select(
        F.col("_k").alias(key), F.col("_ws").alias("window_start_ms"),
        F.coalesce("left_rows", F.lit(0)).alias("left_rows"),
        F.coalesce("right_rows", F.lit(0)).alias("right_rows"),
        F.coalesce(F.transform("_l", lambda x: x["_v"]), F.array()).alias("left_values"),
        F.coalesce(F.transform("_r", lambda x: x["_v"]), F.array()).alias("right_values"))

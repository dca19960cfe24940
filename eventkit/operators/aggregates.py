"""Aggregations, distinct counts and deduplication.

All of these are native Spark aggregates, so partial aggregation runs on
the map side and only one row per group and task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_aggregate(df: DataFrame, keys: Sequence[str | Column], value: str,
                    prefix: str = "") -> DataFrame:
    """count, sum, min and max of ``value`` per key (nulls form one group)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}count"),
        F.sum(value).alias(f"{prefix}sum"),
        F.min(value).alias(f"{prefix}min"),
        F.max(value).alias(f"{prefix}max"))


def integer_avg(df: DataFrame, keys: Sequence[str], value: str, count_name: str = "n",
                sum_name: str = "total", avg_name: str = "avg") -> DataFrame:
    """Sum divided by count, truncated toward zero; 0 when the group has no values."""
    agg = df.groupBy(*keys).agg(F.count(value).alias(count_name),
                                F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(sum_name))
    avg = F.when(F.col(count_name) == 0, F.lit(0)).otherwise(
        F.expr(f"`{sum_name}` div `{count_name}`"))
    return agg.withColumn(avg_name, avg.cast("long"))


def normalized_key(col: str) -> Column:
    """Text key trimmed of blanks and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def exact_distinct(df: DataFrame, keys: Sequence[str | Column], col: str,
                   distinct_name: str = "distinct", count_name: str = "events") -> DataFrame:
    """Exact distinct non-null values of ``col`` and the row count, per key."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(distinct_name),
                                 F.count(F.lit(1)).alias(count_name))


def bitmap_sketches(df: DataFrame, keys: Sequence[str | Column], id_col: str) -> DataFrame:
    """Per key, compressed bitmaps of non-negative 64-bit ids, one per bitmap bucket.

    Returns (keys..., ``bucket``, ``bitmap``, ``events``).  Bitmaps of the same
    bucket merge with ``bitmap_or_agg``; the exact distinct count of any union
    of keys is the sum of ``bitmap_count`` over the merged buckets.
    """
    ids = F.col(id_col)
    return (df.groupBy(*keys, F.bitmap_bucket_number(ids).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(ids)).alias("bitmap"),
                 F.count(F.lit(1)).alias("events")))


def bitmap_count_distinct(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact distinct ids per key from ``bitmap_sketches`` output (merging buckets)."""
    merged = sketches.groupBy(*keys, "bucket").agg(
        F.bitmap_or_agg("bitmap").alias("bitmap"), F.sum("events").alias("events"))
    return merged.groupBy(*keys).agg(
        F.sum(F.bitmap_count("bitmap")).alias("users"), F.sum("events").alias("events"))


def hll_sketches(df: DataFrame, keys: Sequence[str | Column], id_col: str,
                 lg_k: int = 14) -> DataFrame:
    """Per key, a mergeable HyperLogLog sketch of the ids (hashed inside the sketch)."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(id_col), lg_k).alias("sketch"),
                                 F.count(F.lit(1)).alias("events"))


def hll_estimate(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct estimate per key after merging the sketches of its rows."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("users"),
        F.sum("events").alias("events"))


def uv_pv(df: DataFrame, user: str, amount: str) -> DataFrame:
    """Users (null is one user), rows, max amount and min amount defaulting to 1.0.

    Per-user subtotals first, then one global row: the first level is a
    partial aggregate per user, the second a tiny global reduce.
    """
    per_user = df.groupBy(user).agg(F.count(F.lit(1)).alias("pv"),
                                    F.max(amount).alias("mx"), F.min(amount).alias("mn"))
    return per_user.agg(F.count(F.lit(1)).alias("uv"), F.sum("pv").alias("pv"),
                        F.max("mx").alias("max_no"),
                        F.coalesce(F.min("mn"), F.lit(1.0)).alias("min_no"))


def dedup_first(df: DataFrame, key: str, order: Sequence[str], ts: str,
                ttl_seconds: float | None) -> DataFrame:
    """Keep the first row per key; with a TTL, a row more than ``ttl`` after the
    last kept row passes again.  Adds ``copy_no`` (1, 2, ... per key).

    Without a TTL this is a ``row_number`` filter.  With one, each kept row
    depends on the previous kept time, so a key's rows (its resends, a small
    group once exact copies are gone) are sorted into an array and folded.
    """
    if ttl_seconds is None:
        w = Window.partitionBy(key).orderBy(*order)
        return df.withColumn("copy_no", F.row_number().over(w)).where(F.col("copy_no") == 1)
    ttl_us = int(round(ttl_seconds * 1_000_000))
    others = [c for c in df.columns if c != key]
    rows = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                    F.unix_micros(F.col(ts)).alias("_us"),
                    *[F.col(c).alias(c) for c in others])
    grouped = df.groupBy(key).agg(F.sort_array(F.collect_list(rows)).alias("_seq"))
    init = F.struct(F.lit(None).cast("long").alias("last"),
                    F.filter(F.array(F.col("_seq")[0]), lambda x: F.lit(False)).alias("kept"))

    def step(acc, x):
        passes = acc["last"].isNull() | (x["_us"] > acc["last"] + F.lit(ttl_us))
        return F.when(passes, F.struct(x["_us"].alias("last"),
                                       F.concat(acc["kept"], F.array(x)).alias("kept"))
                      ).otherwise(acc)

    folded = grouped.select(key, F.aggregate("_seq", init, step)["kept"].alias("_kept"))
    return folded.select(key, F.posexplode("_kept").alias("_pos", "_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in others],
        (F.col("_pos") + 1).cast("int").alias("copy_no"))


def word_count(df: DataFrame, col: str, pattern: str, lower: bool = True,
               word: str = "word", count: str = "occurrences") -> DataFrame:
    """Split ``col`` on ``pattern`` (optionally lower-cased first), drop empty tokens, count."""
    text = F.lower(F.col(col)) if lower else F.col(col)
    tokens = df.where(F.col(col).isNotNull()).select(F.explode(F.split(text, pattern)).alias(word))
    return tokens.where(F.col(word) != "").groupBy(word).agg(F.count(F.lit(1)).alias(count))

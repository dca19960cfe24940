"""Order-dependent building blocks that stay parallel under key skew.

A running sum per key is the heart of several operators (streak numbering,
islands, running totals).  The plain form, ``sum().over(partitionBy(key))``,
sends every row of a key to one task, so a key holding a third of all rows
becomes one third of the job in one task.  ``running_sum`` salts the key
with a time bucket that is monotone in the order: each (key, bucket) is
summed locally in parallel, the per-bucket totals (one row per key and
bucket, tiny next to the data) get an exclusive prefix sum, and the offset
is joined back.  The result equals the plain window sum exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 600


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of an instant: whole multiples of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def _safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add null-free copies of the key columns (value or a constant, plus a null flag).

    Joins and windows on these plain columns keep the hash partitioning of the
    first shuffle, so later joins on the same keys move only the small side.
    """
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType.simpleString()
        df = (df.withColumn(f"_sk{i}", F.coalesce(F.col(k), F.lit(0).cast(dtype)))
              .withColumn(f"_sn{i}", F.col(k).isNull()))
        cols += [f"_sk{i}", f"_sn{i}"]
    return df, cols


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                value: Column, out: str, bucket: Column | str,
                inclusive: bool = True, agg: str = "sum") -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``keys`` along ``order``.

    ``bucket`` (a column, or the name of an existing column) must not
    decrease along ``order`` within a key, such as a time bucket of the
    leading order column.  The rows are shuffled once, by (keys, bucket), for
    the local sums; bucket totals are a partial aggregate of the input (one
    row per key and bucket crosses the network), get a prefix over buckets,
    and are joined back to the rows without moving them again.
    ``inclusive`` counts the current row.  With ``agg="max"`` it is a running
    maximum instead (null until a value is seen).  With no keys the whole
    input is one sequence; it is still split by bucket, and only the bucket
    table (one row per bucket) is ordered in one place.
    """
    return running_sums(df, keys, order, {out: value}, bucket, inclusive, agg)


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 values: dict[str, Column], bucket: Column | str, inclusive: bool = True,
                 agg: str = "sum") -> DataFrame:
    """Several running aggregates of the same kind in one pass (see ``running_sum``)."""
    if isinstance(bucket, str):
        b, base = bucket, df
    else:
        b, base = "_rs_b", df.withColumn("_rs_b", bucket)
    names = list(values)
    for i, n in enumerate(names):
        base = base.withColumn(f"_rs_v{i}", values[n])
    base, sk = _safe_keys(base, keys)
    fn = {"sum": F.sum, "max": F.max}[agg]
    zero = F.lit(0) if agg == "sum" else F.lit(None)
    frame_end = Window.currentRow if inclusive else -1
    w_local = (Window.partitionBy(*sk, b).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    local = base
    for i in range(len(names)):
        local = local.withColumn(f"_rs_l{i}", F.coalesce(fn(f"_rs_v{i}").over(w_local), zero))
    # Bucket totals straight from the input: a map-side partial aggregate.
    totals = base.groupBy(*sk, b).agg(*[F.coalesce(fn(f"_rs_v{i}"), zero).alias(f"_rs_t{i}")
                                        for i in range(len(names))])
    w_prev = (Window.partitionBy(*sk) if sk else Window).orderBy(b).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*sk, b, *[F.coalesce(fn(f"_rs_t{i}").over(w_prev), zero)
                                      .alias(f"_rs_o{i}") for i in range(len(names))])
    result = local.join(offsets, on=[*sk, b], how="inner")
    for i, n in enumerate(names):
        lo, off = F.col(f"_rs_l{i}"), F.col(f"_rs_o{i}")
        result = result.withColumn(n, lo + off if agg == "sum" else F.greatest(lo, off))
    result = result.drop(*sk, *[f"_rs_{x}{i}" for x in "vlo" for i in range(len(names))])
    return result if isinstance(bucket, str) else result.drop(b)


def with_previous_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       bucket: Column, preceding: int) -> DataFrame:
    """Salt ``keys`` with ``bucket`` and copy in the rows a bounded frame needs.

    Returns the rows of ``df`` with ``_b`` (the bucket) and ``_carry`` false,
    plus, for every non-empty bucket, copies of the ``preceding`` rows of the
    same key that come just before the bucket, with ``_carry`` true and ``_b``
    set to the bucket that needs them.  A window partitioned by
    (*keys, ``_b``) with a frame of at most ``preceding`` rows back then gives
    the same values as the unsalted window on the non-carry rows.
    """
    keys = list(keys)
    base = df.withColumn("_b", bucket)
    w_desc = Window.partitionBy(*keys, "_b").orderBy(*[F.col(c).desc() for c in order])
    tails = (base.withColumn("_tn", F.row_number().over(w_desc))
             .where(F.col("_tn") <= preceding))
    counts = tails.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_tc"))
    w_keys = Window.partitionBy(*keys).orderBy("_b")
    starts = counts.withColumn(
        "_m", F.coalesce(F.sum("_tc").over(w_keys.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).cast("long"))
    # Number tail rows 0.. along the key's order: bucket start index plus rank in bucket.
    tails_idx = (tails.join(starts.select(*keys, "_b", "_m", "_tc"), on=[*keys, "_b"])
                 .withColumn("_idx", F.col("_m") + F.col("_tc") - F.col("_tn"))
                 .drop("_m", "_tc", "_tn"))
    wanted = (starts.where(F.col("_m") > 0)
              .select(*keys, F.col("_b").alias("_nb"),
                      F.explode(F.sequence(F.greatest(F.col("_m") - preceding, F.lit(0)),
                                           F.col("_m") - 1)).alias("_idx")))
    carried = (tails_idx.join(wanted, on=[*keys, "_idx"])
               .withColumn("_b", F.col("_nb")).drop("_nb", "_idx")
               .withColumn("_carry", F.lit(True)))
    own = base.withColumn("_carry", F.lit(False))
    return own.unionByName(carried.select(*own.columns))


def with_trailing_rows(df: DataFrame, keys: Sequence[str], ts: str, span_seconds: float,
                       bucket_seconds: int) -> DataFrame:
    """Salt ``keys`` with a time bucket and copy in the rows a trailing time frame needs.

    A row is copied (``_carry`` true) into the next bucket when it lies within
    ``span_seconds`` of that bucket's start.  With ``bucket_seconds >=
    span_seconds`` a range frame of ``span`` back, partitioned by
    (*keys, ``_b``), then sees every row it would see unsalted.
    """
    if bucket_seconds < span_seconds:
        raise ValueError("bucket must be at least as wide as the trailing span")
    width = bucket_seconds * 1_000_000
    span = int(round(span_seconds * 1_000_000))
    us = F.unix_micros(F.col(ts))
    base = df.withColumn("_b", F.floor(us / F.lit(width)).cast("long"))
    own = base.withColumn("_carry", F.lit(False))
    carried = (base.where(us >= (F.col("_b") + 1) * F.lit(width) - F.lit(span))
               .withColumn("_b", F.col("_b") + 1).withColumn("_carry", F.lit(True)))
    return own.unionByName(carried)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  bucket: Column | str, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the value on the key's previous row.

    The rows are shuffled once, by (keys, bucket), and ``lag`` runs inside each
    bucket.  Only the first row of a bucket lacks its predecessor; it comes
    from a per-bucket summary (the last row of each bucket, one row per key
    and bucket, a partial aggregate of the input) shifted by one bucket and
    joined back without moving the rows again.  ``bucket`` must not decrease
    along ``order``.
    """
    if isinstance(bucket, str):
        b, base = bucket, df
    else:
        b, base = "_pv_b", df.withColumn("_pv_b", bucket)
    base, sk = _safe_keys(base, keys)
    w = Window.partitionBy(*sk, b).orderBy(*order)
    local = base.withColumn("_pv_rn", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(f"_pv_{c}", F.lag(c).over(w))
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) for o in order]))
    ends = base.groupBy(*sk, b).agg(last.alias("_pv_last"))
    w_b = Window.partitionBy(*sk).orderBy(b)
    carry = ends.select(*sk, b, F.lag("_pv_last").over(w_b).alias("_pv_carry"))
    out = local.join(carry, on=[*sk, b], how="inner")
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_pv_rn") == 1, F.col(f"_pv_carry.{c}"))
                             .otherwise(F.col(f"_pv_{c}")))
    out = out.drop("_pv_rn", "_pv_carry", *[f"_pv_{c}" for c in cols], *sk)
    return out if isinstance(bucket, str) else out.drop(b)

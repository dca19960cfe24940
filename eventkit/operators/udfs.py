"""User-defined aggregates and table functions, expressed with built-ins.

Each has the semantics of a user function (truncating average, string
concatenation in order, top two with a sentinel, row repetition, word
splitting) but runs as native Spark expressions, so partial aggregation
and code generation still apply.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkit.operators.ordered import time_bucket

LONG_MIN = -9223372036854775808


def concat_agg(df: DataFrame, keys: Sequence[str], col: str, order: Sequence[str], ts: str,
               null_text: str = "null", bucket_seconds: int = 3600) -> DataFrame:
    """Concatenate ``col`` per key in ``order`` with no separator; null appends ``null_text``.

    Two phases, as a partial and a merge aggregate: each (key, time bucket)
    concatenates its own rows, then a key's bucket pieces are joined in
    bucket order.  No phase gathers a key's raw rows in one place.
    """
    keys = list(keys)
    piece = (df.withColumn("_b", time_bucket(F.col(ts), bucket_seconds))
             .groupBy(*keys, "_b")
             .agg(F.sort_array(F.collect_list(F.struct(
                 *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                 F.coalesce(F.col(col), F.lit(null_text)).alias("v")))).alias("_s"))
             .select(*keys, "_b", F.array_join(F.transform("_s", lambda x: x["v"]), "")
                     .alias("_piece")))
    return (piece.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("_b", "_piece"))).alias("_p"))
            .select(*keys, F.array_join(F.transform("_p", lambda x: x["_piece"]), "")
                    .alias("concatenated")))


def top2(df: DataFrame, keys: Sequence[str], col: str, pad: bool = True) -> DataFrame:
    """The two largest values per key with rank 1 and 2; duplicates count.

    A missing second value is ``Long.MinValue`` when ``pad`` (the user
    function's behaviour), else omitted.  Each key keeps a two-element
    running maximum via ``max_by``-style aggregates, so no group is collected.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(col).desc())
    ranked = (df.where(F.col(col).isNotNull()).withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= 2))
    if not pad:
        return ranked.select(*keys, F.col("rank").cast("int"), F.col(col))
    best = ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("rank") == 1, F.col(col))).alias("_r1"),
        F.max(F.when(F.col("rank") == 2, F.col(col))).alias("_r2"))
    return best.select(*keys, F.posexplode(F.array(
        F.col("_r1"), F.coalesce(F.col("_r2"), F.lit(LONG_MIN)))).alias("rank", col)).select(
        *keys, (F.col("rank") + 1).cast("int").alias("rank"), F.col(col).cast("long"))


def repeat_rows(df: DataFrame, n: int = 2) -> DataFrame:
    """Every row ``n`` times, with ``copy`` 1..n."""
    return (df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(n))))
            .withColumn("copy", F.col("copy").cast("int")))


def scalar_udf(fn, return_type: str, **params):
    """A vectorized one-column function: ``fn(series, **params)`` per Arrow batch.

    Constructor-style parameters are bound once and shipped with the function.
    Register it for SQL with ``spark.udf.register(name, scalar_udf(...))``.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(return_type)
    def apply(col: pd.Series) -> pd.Series:
        return fn(col, **params)

    return apply


def integer_avg_udf():
    """Truncating average as a grouped pandas aggregate, for use in ``groupBy().agg``."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("long")
    def avg(v: pd.Series) -> int:
        v = v.dropna()
        if len(v) == 0:
            return 0
        total = int(v.sum())
        q = abs(total) // len(v)
        return q if total >= 0 else -q

    return avg

"""Row-level transforms: routing, user partitioning, tagging and id assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE_BITS = 12
WORKER_BITS = 5
DATACENTER_BITS = 5


def snowflake_ids(df: DataFrame, ts: str, order_col: str, datacenter: int, worker: int,
                  epoch_ms: int, out: str = "snow_id") -> DataFrame:
    """64-bit time-ordered ids: ms since ``epoch_ms`` << 22 | datacenter << 17 |
    worker << 12 | sequence within the millisecond (by ``order_col``).

    The sequence window is partitioned by millisecond, a group that may hold
    at most 4,096 rows; a fuller millisecond raises an error.
    """
    if not (0 <= datacenter < 32 and 0 <= worker < 32):
        raise ValueError("datacenter and worker must be in 0..31")
    ms = F.unix_millis(F.col(ts))
    seq = F.row_number().over(Window.partitionBy(ms).orderBy(order_col)) - 1
    with_seq = df.withColumn("_seq", seq.cast("long"))
    checked = F.when(F.col("_seq") >= 1 << SEQUENCE_BITS,
                     F.raise_error(F.lit("more than 4096 ids in one millisecond"))
                     ).otherwise(F.col("_seq"))
    sid = (F.shiftleft(ms - F.lit(epoch_ms), 22)
           + F.lit(datacenter << (SEQUENCE_BITS + WORKER_BITS))
           + F.lit(worker << SEQUENCE_BITS) + checked.cast("long"))
    return with_seq.withColumn(out, sid).drop("_seq")


def route(df: DataFrame, routes: dict[str, Column], default: str) -> DataFrame:
    """Add ``route``: the first route whose condition holds, else ``default``."""
    expr = None
    for name, cond in routes.items():
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn("route", expr)


def partition_by_rule(df: DataFrame, expr: Column, n: int) -> DataFrame:
    """Repartition so that each row lands in the partition numbered by ``expr`` (0..n-1).

    ``repartitionById`` uses the value as the partition id directly, without
    hashing it again.
    """
    return df.withColumn("part_no", expr.cast("int")).repartitionById(n, F.col("part_no"))


def tag_lines(df: DataFrame, line: str, host: str | None, app: str | None,
              file: str | None, unset: str = "UNKNOW") -> DataFrame:
    """``host|app|file|line``; an unset or null setting is written as ``unset``."""
    parts = [F.coalesce(F.lit(v).cast("string"), F.lit(unset)) for v in (host, app, file)]
    return df.where(F.col(line).isNotNull()).withColumn(
        "tagged", F.concat_ws("|", *parts, F.col(line)))


def project(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Select computed columns by name: renames, arithmetic, constants."""
    return df.select(*[e.alias(name) for name, e in exprs.items()])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows satisfying ``predicate`` (a column or SQL text); pushed to the scan when possible."""
    return df.where(predicate)


def compose_views(spark, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register DataFrames as temporary views and run SQL (CTEs, derived tables) over them."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(sql)


def split_stream(df: DataFrame, routes: dict[str, Column], default: str) -> dict[str, DataFrame]:
    """One DataFrame per route (first matching condition wins), plus ``default``.

    Each output is a filter on the routed input, so writing them in one pass
    means caching or writing the routed input once and partitioning by route.
    """
    routed = route(df, routes, default)
    names = [*routes, default]
    return {n: routed.where(F.col("route") == n) for n in names}

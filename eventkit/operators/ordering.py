"""Sorting, paging, set operations and iteration."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_page(df: DataFrame, order: Sequence[Column], offset: int, n: int) -> DataFrame:
    """Rows offset+1 .. offset+n of ``df`` in ``order``, with their 1-based ``pos``.

    ``orderBy().limit(offset + n)`` plans as a bounded top-k per partition
    (TakeOrderedAndProject), so at most offset+n rows per task reach the final
    merge; numbering those few rows is then cheap.
    """
    top = df.orderBy(*order).limit(offset + n)
    numbered = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col("pos") > offset)


def page_by_key(df: DataFrame, key: str, after=None, size: int = 100) -> DataFrame:
    """One key-ordered page after ``after`` (exclusive), with ``has_next`` on every row.

    Reads ``size + 1`` rows through a bounded top-k; the extra row only says
    whether another page follows.
    """
    rows = df if after is None else df.where(F.col(key) > F.lit(after))
    top = rows.orderBy(F.col(key)).limit(size + 1)
    w = Window.orderBy(F.col(key))
    numbered = top.withColumn("_n", F.row_number().over(w)).withColumn(
        "has_next", F.max("_n").over(Window.partitionBy(F.lit(0))) > size)
    return numbered.where(F.col("_n") <= size).drop("_n")


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """SQL ``UNION``: rows of either input, without repeats."""
    return left.unionByName(right).distinct()


def iterate(df: DataFrame, step: Callable[[DataFrame], DataFrame], again: Column,
            max_rounds: int, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step``; rows satisfying ``again`` are fed back, the rest are emitted.

    The step always runs once.  ``checkpoint`` cuts the lineage each round (a
    reliable ``DataFrame.checkpoint`` or a written table).
    """
    out = None
    cur = df
    for _ in range(max_rounds):
        stepped = checkpoint(step(cur))
        done = stepped.where(~again)
        out = done if out is None else out.unionByName(done)
        cur = stepped.where(again)
        if cur.isEmpty():
            break
    else:
        out = out.unionByName(cur) if out is not None else cur
    return out

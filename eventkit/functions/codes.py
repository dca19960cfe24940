"""Code-to-label mapping with a literal map (no join, no Python)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL_LABELS = {"1": "等级1", "2": "等级2", "3": "等级3"}  # status code -> level label
UNKNOWN_LABEL = "未知"  # label of every other code


def map_codes(code: Column, mapping: dict[str, str], default: str | None = None) -> Column:
    """The label of ``code`` in ``mapping``; ``default`` for other codes and null."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    label = F.try_element_at(m, code)
    return label if default is None else F.coalesce(label, F.lit(default))


def known_codes(df: DataFrame, code: Column, mapping: dict[str, str],
                out: str = "label") -> DataFrame:
    """Table form: only rows whose code is in ``mapping``, with their label."""
    return df.withColumn(out, map_codes(code, mapping)).where(F.col(out).isNotNull())

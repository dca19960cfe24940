"""Fixed-size membership filters that tell which items are new."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 64
HASHES = 7


def _filter_bits(capacity: int, error: float) -> int:
    """Bits for one part of a filter; parts get a few more items than their share by chance."""
    share = capacity / PARTS
    return math.ceil((share + 5 * math.sqrt(share) + 10) * -math.log(error) / math.log(2) ** 2)


def new_items(df: DataFrame, group: str, item: str, order: list[Column], capacity: int, error: float = 0.01) -> DataFrame:
    """Rows whose item a Bloom filter of the row's group has not seen earlier in ``order``.

    A repeated item is never returned.  A new one is missed with a chance of at most about ``error``
    while the group has up to ``capacity`` different items.  Each group's filter is split into
    64 parts by item, which are scanned separately, so a large group spreads over tasks and
    each task keeps a single part in memory, whatever the number of items.
    """
    bits = _filter_bits(capacity, error)
    first = F.xxhash64(item)
    marked = df.select("*", first.alias("_h1"), F.xxhash64(item, F.lit(1)).alias("_h2"), F.pmod(first, F.lit(PARTS)).alias("_part"))
    # a null group hashes like no other value
    marked = marked.withColumn("_filter", F.xxhash64(F.col(group).isNull(), group, "_part"))
    dealt = marked.repartition("_filter").sortWithinPartitions("_filter", *order)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, None
        for batch in batches:
            filters, h1, h2 = (batch.column(name).to_numpy() for name in ("_filter", "_h1", "_h2"))
            if not len(filters):
                continue
            keep = np.zeros(len(filters), bool)
            starts = np.flatnonzero(np.r_[True, filters[1:] != filters[:-1]])
            for start, stop in zip(starts, np.r_[starts[1:], len(filters)]):
                if filters[start] != current:
                    current, seen = filters[start], np.zeros(bits, bool)
                _, once = np.unique(h1[start:stop], return_index=True)
                once += start
                steps = np.arange(HASHES, dtype=np.uint64)[:, None]
                places = (h1[once].view(np.uint64) + steps * h2[once].view(np.uint64)) % np.uint64(bits)
                new = ~seen[places].all(axis=0)
                seen[places[:, new]] = True
                keep[once[new]] = True
            yield batch.filter(pa.array(keep))

    return dealt.mapInArrow(scan, dealt.schema).select(df.columns)

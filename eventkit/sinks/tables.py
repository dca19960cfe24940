"""Table sinks: keyed upserts into Parquet snapshots and partition overwrites.

A snapshot is never changed in place: each merge writes a new folder, so a
failed write leaves the previous snapshot intact and readers always see a
complete table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` per key (last write wins)."""
    best = F.max_by(F.struct(*df.columns), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_w")).select("_w.*")


def upsert(spark: SparkSession, snapshot: str | None, batch: DataFrame, keys: Sequence[str],
           order: Sequence[Column], target_root: str) -> str:
    """Merge ``batch`` into the snapshot at ``snapshot`` (None: empty table) by ``keys``.

    The winner per key is the row with the greatest ``order`` among the old
    snapshot and the batch, so replaying a batch changes nothing.  Returns the
    path of the new snapshot, written under ``target_root``.
    """
    rows = batch
    if snapshot is not None:
        rows = spark.read.parquet(snapshot).unionByName(batch.select(*spark.read.parquet(
            snapshot).columns))
    merged = latest_per_key(rows, keys, order)
    path = f"{target_root}/v-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))

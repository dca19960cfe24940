"""Readers for the workload's Parquet tables.

Each table is one Parquet dataset named ``<base_dir>/<name>.parquet``.  The
readers return lazy DataFrames, so column pruning and filters reach the scan.
Redelivered copies are removed where a table has a record identity; the
removal is an aggregate, so each task drops its local copies before the
shuffle (map-side combine) and a hot group of copies never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns that identify one record of each table whose copies are redeliveries.
RECORD_KEYS = {
    "sensor_readings": ["src_partition", "src_offset"],
    "action_log": ["event_id"],
    "raw_messages": ["topic", "kpartition", "koffset"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def drop_redeliveries(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per record identity; the copies of a record are identical rows."""
    return df.dropDuplicates(keys)


def sensor_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sensor records: one row per (src_partition, src_offset)."""
    return drop_redeliveries(read_table(spark, base_dir, "sensor_readings"),
                             RECORD_KEYS["sensor_readings"])


def action_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct click events: one row per event_id."""
    return drop_redeliveries(read_table(spark, base_dir, "action_log"),
                             RECORD_KEYS["action_log"])


def topic_messages(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Distinct messages of one topic of the broker dump.

    The topic filter is pushed into the Parquet scan before deduplication.
    """
    raw = read_table(spark, base_dir, "raw_messages").where(F.col("topic") == topic)
    return drop_redeliveries(raw, RECORD_KEYS["raw_messages"])

"""File sinks: CSV, Parquet (flat or nested), day buckets and compaction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> None:
    """Write ``df`` as CSV files into a new folder."""
    df.write.mode("errorifexists").option("header", header).option("sep", sep).csv(path)


def write_parquet(df: DataFrame, path: str, codec: str = "snappy",
                  partition_cols: list[str] | None = None) -> None:
    """Write ``df`` (flat or nested) as Parquet into a new folder with ``codec``."""
    w = df.write.mode("errorifexists").option("compression", codec)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def write_time_buckets(df: DataFrame, path: str, ts: str, pattern: str = "yyyy-MM-dd",
                       bucket_col: str = "bucket") -> None:
    """One output folder per time bucket (``ts`` formatted with ``pattern``).

    Rows are range-partitioned by (bucket, time) before the write: each task
    writes files for one or two buckets, and a busy bucket is spread over as
    many tasks as its size needs instead of landing in one.  The bucket
    column becomes the folder name.
    """
    out = df.withColumn(bucket_col, F.date_format(F.col(ts), pattern))
    (out.repartitionByRange(bucket_col, ts).write.mode("errorifexists")
     .partitionBy(bucket_col).parquet(path))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the data files under ``path`` (via the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(conf).getContentSummary(p).getLength())


def compact_files(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 << 20) -> int:
    """Rewrite the Parquet files under ``src`` into ``ceil(bytes / target)`` files at ``dst``.

    The source folder is only read.  Returns the number of output files
    requested.  The row multiset and the schema are unchanged.
    """
    n = max(1, math.ceil(folder_bytes(spark, src) / target_bytes))
    df = spark.read.parquet(src)
    df.repartition(n).write.mode("errorifexists").parquet(dst)
    return n

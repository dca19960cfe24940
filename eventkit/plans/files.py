"""File and index jobs: compaction, day buckets, nested Parquet round trips,
footer statistics and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.session import fresh_dir, utc_session
from eventkit.sinks import files as file_sinks
from eventkit.sources import files as file_sources
from eventkit.sources.tables import read_table, sensor_records, table_path


def compact_small_files(spark: SparkSession, base_dir: str,
                        target_bytes: int = 128 << 20) -> DataFrame:
    """The sensor files rewritten into files of about ``target_bytes`` in a new folder."""
    utc_session(spark)
    dst = fresh_dir(spark, "sensor-readings-compacted")
    file_sinks.compact_files(spark, table_path(base_dir, "sensor_readings"), dst, target_bytes)
    return spark.read.parquet(dst)


COMPACT_SMALL_FILES_SQL = "SELECT * FROM sensor_readings"


def write_daily_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings written into one folder per UTC day of event time; lists the buckets written."""
    utc_session(spark)
    out = fresh_dir(spark, "sensor-daily-buckets")
    file_sinks.write_time_buckets(sensor_records(spark, base_dir), out, "reading_ts")
    written = spark.read.schema(
        "device_id bigint, reading_ts timestamp, temperature bigint, arrival_ts timestamp, "
        "src_partition int, src_offset bigint, bucket string").parquet(out)
    return written.groupBy("bucket").agg(F.count(F.lit(1)).alias("readings"),
                                         F.min("reading_ts").alias("min_ts"),
                                         F.max("reading_ts").alias("max_ts"))


WRITE_DAILY_BUCKETS_SQL = """
SELECT strftime(reading_ts, '%Y-%m-%d') AS bucket, COUNT(*) AS readings, MIN(reading_ts) AS min_ts,
       MAX(reading_ts) AS max_ts
FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY 1
"""


def parquet_projection_read(spark: SparkSession, base_dir: str, max_partition: int = 5) -> DataFrame:
    """Readings written as nested Snappy Parquet, read back with a pushed filter and projection."""
    utc_session(spark)
    rows = read_table(spark, base_dir, "sensor_readings")
    nested = rows.select(F.struct("src_partition", "src_offset").alias("source"), "device_id",
                         F.struct("reading_ts", "temperature").alias("reading"))
    path = fresh_dir(spark, "sensor-nested")
    file_sinks.write_parquet(nested, path, "snappy")
    return file_sources.read_parquet(
        spark, path, [F.col("device_id"), F.col("reading.reading_ts").alias("reading_ts"),
                      F.col("reading.temperature").alias("temperature")],
        F.col("source.src_partition") < max_partition)


PARQUET_PROJECTION_READ_SQL = """
SELECT device_id, reading_ts, temperature FROM sensor_readings WHERE src_partition < 5
"""


def parquet_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-group and column-chunk statistics of the sensor files, merged per column."""
    utc_session(spark)
    return file_sources.parquet_stats(spark, table_path(base_dir, "sensor_readings")).select(
        "column", F.col("num_values").cast("long"), F.col("null_count").cast("long"),
        "min_value", "max_value", F.col("row_groups").cast("long"),
        F.col("total_bytes").cast("long"))


def review_documents(reviews: DataFrame) -> DataFrame:
    """Reviews as (doc_id, source): source is a JSON object with nulls written as null."""
    ts_text = F.date_format(F.col("review_ts"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    source = F.to_json(F.struct("review_id", "order_id", ts_text.alias("review_ts"), "stars",
                                "review_text"), {"ignoreNullFields": "false"})
    return reviews.select(F.col("review_id").cast("string").alias("doc_id"), source.alias("source"))


def index_review_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews written as JSON documents with one document for each id."""
    utc_session(spark)
    docs = review_documents(read_table(spark, base_dir, "order_reviews"))
    path = fresh_dir(spark, "review-documents")
    docs.groupBy("doc_id").agg(F.max("source").alias("source")).write.parquet(path)
    return spark.read.parquet(path)

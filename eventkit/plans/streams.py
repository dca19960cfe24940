"""Streaming jobs: ingest to Parquet, windows with lateness, sessions.

Each job reads a folder of Parquet files as a stream (files are taken in
arrival order, a bounded number per micro-batch), writes to a sink with a
checkpoint and, once the available input is consumed, returns the sink's
content.  Running a job again with the same checkpoint resumes without
losing or repeating output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.session import fresh_dir, utc_session
from eventkit.sinks.tables import latest_per_key
from eventkit.sources.sequence import read_sequence
from eventkit.streaming import corrected, lateness
from eventkit.streaming.runner import read_stream, run, write_batches, write_files

RAW_MESSAGES_SCHEMA = ("topic STRING, kpartition INT, koffset BIGINT, msg_ts TIMESTAMP, "
                       "msg_key STRING, payload STRING")
ACTION_LOG_SCHEMA = ("event_id BIGINT, user_id BIGINT, action STRING, page STRING, region STRING, "
                     "action_ts TIMESTAMP, arrival_ts TIMESTAMP")


def ingest_messages(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files: int = 1, rows_per_file: int = 100_000) -> None:
    """Stream broker messages into Parquet partitioned by ingest_date (UTC day of msg_ts).

    A message is identified by topic, partition and offset.  Each micro-batch writes
    only those not yet in the partitions of its own days, so a message may arrive at any
    delay, and neither a redelivery nor a repeated batch writes it twice.  Files roll at
    ``rows_per_file`` rows and at every micro-batch.
    """
    utc_session(spark)
    ident = ["ingest_date", "topic", "kpartition", "koffset"]
    schema = RAW_MESSAGES_SCHEMA + ", ingest_date DATE"

    def write(df: DataFrame) -> None:
        (df.write.mode("append").partitionBy("ingest_date")
         .option("maxRecordsPerFile", rows_per_file).parquet(out))

    def append(batch: DataFrame, _: int) -> None:
        days = [r[0] for r in batch.select("ingest_date").distinct().collect()]
        written = batch.sparkSession.read.schema(schema).parquet(out)
        written = written.where(F.col("ingest_date").isin(days)).select(ident)
        write(batch.dropDuplicates(ident).join(written, ident, "left_anti").select(batch.columns))

    write(spark.createDataFrame([], schema))
    msgs = read_stream(spark, source, RAW_MESSAGES_SCHEMA, max_files)
    run(write_batches(msgs.withColumn("ingest_date", F.to_date("msg_ts")), checkpoint, append))


def stream_to_parquet_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the message folder, restart once from the checkpoint, and read the output."""
    out = fresh_dir(spark, "messages-ingest")
    ckpt = fresh_dir(spark, "messages-ingest-checkpoint")
    ingest_messages(spark, source, out, ckpt)
    ingest_messages(spark, source, out, ckpt)
    return spark.read.schema(RAW_MESSAGES_SCHEMA + ", ingest_date DATE").parquet(out)


def _run_stateful(spark: SparkSession, source: str, build, name: str, max_files: int) -> DataFrame:
    """Run the click log in ``source`` through ``build``, then report what is still open at its end.

    A second run from the same checkpoint reads one more event, a day after the last.  It moves event
    time past every open window; its own window stays open and is never reported.
    """
    utc_session(spark)
    out, checkpoint, after = (fresh_dir(spark, name + part) for part in ("", "-checkpoint", "-after"))
    spark.createDataFrame([], ACTION_LOG_SCHEMA).write.parquet(after)
    events = read_stream(spark, source, ACTION_LOG_SCHEMA, max_files).unionByName(read_stream(spark, after, ACTION_LOG_SCHEMA))
    events = events.where(F.col("user_id").isNotNull())
    run(write_files(build(events), out, checkpoint, max_state_partitions=lateness.STATE_PARTITIONS))
    later = [(F.max(c) + F.expr("INTERVAL 1 DAY")).alias(c) for c in ("action_ts", "arrival_ts")]
    last = spark.read.schema(ACTION_LOG_SCHEMA).parquet(source).agg(*later).where("action_ts IS NOT NULL")
    event = last.select(F.lit(-1).cast("long").alias("event_id"), F.lit(-1).cast("long").alias("user_id"),
                        *[F.lit(None).cast("string").alias(c) for c in ("action", "page", "region")], "action_ts", "arrival_ts")
    event.write.mode("append").parquet(after)
    run(write_files(build(events), out, checkpoint, max_state_partitions=lateness.STATE_PARTITIONS))
    return spark.read.parquet(out)


def tumble_with_lateness(spark: SparkSession, source: str, max_files: int = 1) -> DataFrame:
    """10 s tumbling counts per user with 3 s delay and 5 s allowed lateness (all firings)."""
    return _run_stateful(spark, source, lambda ev: lateness.tumble_with_lateness(
        ev, "user_id", "action_ts", "arrival_ts", unique="event_id"), "tumble-lateness", max_files)


def session_with_lateness(spark: SparkSession, source: str, max_files: int = 1) -> DataFrame:
    """10 s gap sessions with 3 s delay and 5 s lateness, as a changelog of emissions."""
    return _run_stateful(spark, source, lambda ev: lateness.session_with_lateness(
        ev, "user_id", "action_ts", "arrival_ts", unique="event_id"), "session-lateness", max_files)


def session_early_firing(spark: SparkSession, source: str, max_files: int = 1) -> DataFrame:
    """3 min gap sessions with partial counts every minute of event time and a final count."""
    return _run_stateful(spark, source, lambda ev: lateness.session_early_firing(
        ev, "user_id", "action_ts", unique="event_id"), "session-early", max_files)


SENSOR_SCHEMA = ("device_id BIGINT, reading_ts TIMESTAMP, temperature BIGINT, arrival_ts TIMESTAMP, "
                 "src_partition INT, src_offset BIGINT")


def hot_alert_stream(spark: SparkSession, source: str, alerts_out: str, events_out: str,
                     checkpoint_root: str, kind: str = "once", limit: float = 2.0,
                     delay: str = "4 hours", max_files: int = 1) -> None:
    """Run the sensor feed in ``source`` through a hot-reading matcher as two streams.

    Alerts go to ``alerts_out``; the deduplicated readings go to
    ``events_out``.  Both commit with their checkpoints under
    ``checkpoint_root``, so running the job again after a stop resumes
    without lost or repeated rows.
    """
    from eventkit.streaming.patterns import stream_hot_alerts
    utc_session(spark)
    feed = read_stream(spark, source, SENSOR_SCHEMA, max_files)
    alerts = stream_hot_alerts(feed, kind, limit, delay=delay)
    events = (feed.withWatermark("reading_ts", delay)
              .dropDuplicates(["src_partition", "src_offset", "reading_ts"]))
    q1 = write_files(alerts, alerts_out, f"{checkpoint_root}/alerts")
    q2 = write_files(events, events_out, f"{checkpoint_root}/events")
    run(q1)
    run(q2)


PAYMENTS_SCHEMA = "t_id BIGINT, t_time TIMESTAMP, t_customer_id BIGINT, t_amount DECIMAL(7,2)"
SHOPPERS_SCHEMA = "customer_id BIGINT, name STRING, city STRING, signup_ts TIMESTAMP"


def decode_payments(lines: DataFrame, col: str = "value") -> DataFrame:
    """Payments from JSON messages with ISO-8601 instants and exact decimals.

    A message that does not have this form fails the job.
    """
    payment = F.from_json(col, PAYMENTS_SCHEMA, {"mode": "FAILFAST"})
    return lines.select(payment.alias("payment")).select("payment.*")


def join_distinct_payments(payments: DataFrame, shoppers: DataFrame, out: str, checkpoint: str) -> None:
    """Append each distinct payment of a stream once, with the name of its customer from another.

    Whichever side comes first waits for the other without a time limit.
    """
    payments = payments.dropDuplicates(["t_id", "t_time", "t_customer_id", "t_amount"])
    joined = payments.join(shoppers, payments["t_customer_id"] == shoppers["customer_id"]).select(
        "t_id", F.col("name").alias("c_name"), F.col("t_amount").try_cast("decimal(5,2)").alias("t_amount"))
    run(write_files(joined, out, checkpoint))


def dedup_join_stream(spark: SparkSession, payments_src: str, shoppers_src: str, out: str,
                      checkpoint: str, horizon: str | None = None) -> None:
    """Distinct payments joined to shoppers, both read as streams of table files.

    With ``horizon`` the state of the distinct is bounded by a watermark on transaction time.
    """
    utc_session(spark)
    payments = read_stream(spark, payments_src, PAYMENTS_SCHEMA, 1)
    if horizon:
        payments = payments.withWatermark("t_time", horizon)
    join_distinct_payments(payments, read_stream(spark, shoppers_src, SHOPPERS_SCHEMA, 1), out, checkpoint)


def payment_messages_join(spark: SparkSession, messages_src: str, shoppers_src: str, out: str, checkpoint: str,
                          max_files: int = 1) -> DataFrame:
    """Payment messages from text files joined to shoppers; returns what has been written."""
    utc_session(spark)
    lines = spark.readStream.option("maxFilesPerTrigger", max_files).text(messages_src)
    join_distinct_payments(decode_payments(lines), read_stream(spark, shoppers_src, SHOPPERS_SCHEMA, max_files), out, checkpoint)
    return spark.read.parquet(out)


GOODS_ORDERS_SCHEMA = ("order_id BIGINT, order_time BIGINT, gds_id STRING, area_id STRING, user_id STRING, amount DOUBLE, "
                       "server_ts TIMESTAMP_NTZ, p_date STRING")


def hot_streak_once_stream(spark: SparkSession, source: str, limit: float = 2.0, max_files: int = 1) -> DataFrame:
    """Alerts of the sensor feed in a folder of files, corrected after late readings."""
    utc_session(spark)
    return corrected.hot_alerts(read_stream(spark, source, SENSOR_SCHEMA, max_files), fresh_dir(spark, "hot-alerts"),
                                fresh_dir(spark, "hot-alerts-checkpoint"), limit)


def session_window_stream(spark: SparkSession, source: str, gap: float = 5.0, max_files: int = 1) -> DataFrame:
    """Sessions of the click log in a folder of files, corrected after late events."""
    utc_session(spark)
    return corrected.sessions(read_stream(spark, source, ACTION_LOG_SCHEMA, max_files), fresh_dir(spark, "sessions"),
                              fresh_dir(spark, "sessions-checkpoint"), gap)


def area_toplist_by_minute(spark: SparkSession, source: str, n: int = 3, every_seconds: int = 60, max_files: int = 1) -> DataFrame:
    """The best-selling products of each area after every minute, from a folder of order files."""
    utc_session(spark)
    return corrected.top_lists(read_stream(spark, source, GOODS_ORDERS_SCHEMA, max_files), fresh_dir(spark, "top-lists"),
                               fresh_dir(spark, "top-lists-checkpoint"), n, every_seconds)


def session_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                   gap: str = "3 minutes", delay: str = "6 hours") -> None:
    """Gap sessions per user from a watermarked stream, each emitted once when it closes."""
    utc_session(spark)
    ev = (read_stream(spark, source, ACTION_LOG_SCHEMA, 1).where(F.col("user_id").isNotNull())
          .withWatermark("action_ts", delay).dropDuplicates(["event_id", "action_ts"]))
    sessions = (ev.groupBy("user_id", F.session_window("action_ts", gap).alias("s"))
                .agg(F.min("action_ts").alias("session_start"),
                     F.max("action_ts").alias("last_event_ts"),
                     F.count(F.lit(1)).alias("events"))
                .select("user_id", "session_start", "last_event_ts",
                        F.col("s.end").alias("session_end"), "events"))
    run(write_files(sessions, out, checkpoint))


def sequence_key_counts(spark: SparkSession, count: int, out: str, checkpoint: str) -> DataFrame:
    """Count the numbers 0 to ``count`` - 1 by their last digit, and keep the greatest of each.

    Running it again with the same folders and a greater ``count`` goes on at the next number.
    """
    key = F.concat(F.lit("key-"), F.col("value") % 10).alias("key")
    totals = read_sequence(spark, count).groupBy(key).agg(F.count("*").alias("numbers"), F.max("value").alias("last_number"))
    written = corrected.BatchTable(spark, out, "key STRING, numbers BIGINT, last_number BIGINT", ["key"])
    run(write_batches(totals, checkpoint, written.append_once, "update"))
    return latest_per_key(written.rows(), ["key"], [F.col("batch")]).drop("batch")

"""Jobs over the device temperature feed (``sensor_readings``).

Every job first removes redelivered records (equal src_partition and
src_offset) and orders a device's readings by reading_ts, then
src_partition, then src_offset, which is a total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkit.operators import patterns
from eventkit.operators.ordered import (running_sum, running_sums, time_bucket,
                                        with_previous_rows, with_trailing_rows)
from eventkit.session import utc_session
from eventkit.sources.tables import RECORD_KEYS, drop_redeliveries, read_table, sensor_records

HOT_AT = 50
ROWS_PER_TASK = 500_000
SENSOR_TIES = ["src_partition", "src_offset"]
ALERT_COLUMNS = ["device_id", "reading_ts", "temperature", "src_partition", "src_offset",
                 "first_hot_ts"]


def _valued_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return (sensor_records(spark, base_dir)
            .where(F.col("temperature").isNotNull())
            .select("device_id", "reading_ts", "temperature", "src_partition", "src_offset"))


def hot_streak_once_alerts(spark: SparkSession, base_dir: str, limit: float = 2.0) -> DataFrame:
    """One alert per hot streak that follows a cool reading and lasts ``limit`` seconds."""
    utc_session(spark)
    readings = _valued_readings(spark, base_dir)
    alerts = patterns.hot_streak_once(readings, "device_id", "reading_ts", SENSOR_TIES,
                                      F.col("temperature") >= HOT_AT, limit)
    return alerts.select(*ALERT_COLUMNS)


HOT_STREAK_ONCE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE temperature IS NOT NULL),
n AS (
  SELECT *, temperature >= 50 AS hot,
         SUM(CASE WHEN temperature >= 50 THEN 0 ELSE 1 END) OVER (
           PARTITION BY device_id ORDER BY reading_ts, src_partition, src_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM r),
h AS (
  SELECT *, ROW_NUMBER() OVER w AS rn, FIRST_VALUE(reading_ts) OVER w AS first_hot_ts
  FROM n WHERE hot AND run >= 1
  WINDOW w AS (PARTITION BY device_id, run ORDER BY reading_ts, src_partition, src_offset)),
c AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY device_id, run
                               ORDER BY reading_ts, src_partition, src_offset) AS k
  FROM h WHERE rn > 1 AND reading_ts >= first_hot_ts + INTERVAL 2 SECOND)
SELECT device_id, reading_ts, temperature, src_partition, src_offset, first_hot_ts
FROM c WHERE k = 1
"""


def bounded_streaks_by_window(spark: SparkSession, base_dir: str, limit: float = 2.0) -> DataFrame:
    """One alert per UTC day and hot streak that stays hot for ``limit`` seconds of that day."""
    utc_session(spark)
    alerts = patterns.hot_streak_once_by_day(_valued_readings(spark, base_dir), "device_id", "reading_ts",
                                             SENSOR_TIES, F.col("temperature") >= HOT_AT, limit)
    return alerts.select(*ALERT_COLUMNS[:-1], "part_start_ts", "streak_start_ts")


BOUNDED_STREAKS_BY_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE temperature IS NOT NULL),
n AS (
  SELECT *, CAST(reading_ts AS DATE) AS day,
         SUM(CASE WHEN temperature >= 50 THEN 0 ELSE 1 END) OVER (
           PARTITION BY device_id ORDER BY reading_ts, src_partition, src_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM r),
h AS (
  SELECT *, MIN(reading_ts) OVER (PARTITION BY device_id, run) AS streak_start_ts,
         MIN(reading_ts) OVER (PARTITION BY device_id, run, day) AS part_start_ts,
         ROW_NUMBER() OVER (PARTITION BY device_id, run, day
                            ORDER BY reading_ts, src_partition, src_offset) AS rn
  FROM n WHERE temperature >= 50 AND run >= 1)
SELECT device_id, reading_ts, temperature, src_partition, src_offset, part_start_ts, streak_start_ts
FROM h WHERE rn > 1 AND reading_ts >= part_start_ts + INTERVAL 2 SECOND
QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id, run, day ORDER BY rn) = 1
"""


def hot_again_alerts(spark: SparkSession, base_dir: str, limit: float = 2.0) -> DataFrame:
    """Alerts when a device is hot again ``limit`` seconds after a hot reading."""
    utc_session(spark)
    readings = _valued_readings(spark, base_dir)
    alerts = patterns.hot_again(readings, "device_id", "reading_ts", SENSOR_TIES,
                                F.col("temperature") >= HOT_AT, limit)
    return alerts.select(*ALERT_COLUMNS)


def hot_streak_repeating_alerts(spark: SparkSession, base_dir: str,
                                limit: float = 2.0) -> DataFrame:
    """Alerts each time a device stays hot, with no cool reading, for ``limit`` seconds."""
    utc_session(spark)
    readings = _valued_readings(spark, base_dir)
    alerts = patterns.hot_streak_repeating(readings, "device_id", "reading_ts", SENSOR_TIES,
                                           F.col("temperature") >= HOT_AT, limit)
    return alerts.select(*ALERT_COLUMNS)


def threshold_alert_messages(spark: SparkSession, base_dir: str,
                             threshold: float = 26) -> DataFrame:
    """An alert message for every reading at or above ``threshold``."""
    utc_session(spark)
    alerts = patterns.threshold_alert(sensor_records(spark, base_dir), "temperature",
                                      "device_id", threshold)
    return alerts.select("device_id", "reading_ts", "src_partition", "src_offset", "message")


THRESHOLD_ALERT_MESSAGES_SQL = """
SELECT DISTINCT device_id, reading_ts, src_partition, src_offset,
       'Temperature Rise Detected: ' || temperature || ' on machine name: ' || device_id AS message
FROM sensor_readings WHERE temperature >= 26
"""


def device_daily_alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and UTC day: count, first and last time of once-per-streak alerts."""
    alerts = hot_streak_once_alerts(spark, base_dir)
    return (alerts.groupBy("device_id", F.to_date("reading_ts").alias("alert_day"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.min("reading_ts").alias("first_alert_ts"),
                 F.max("reading_ts").alias("last_alert_ts")))


DEVICE_DAILY_ALERT_SUMMARY_SQL = f"""
SELECT device_id, CAST(reading_ts AS DATE) AS alert_day, COUNT(*) AS alerts,
       MIN(reading_ts) AS first_alert_ts, MAX(reading_ts) AS last_alert_ts
FROM ({HOT_STREAK_ONCE_ALERTS_SQL}) a GROUP BY 1, 2
"""


def _records_by_window(spark: SparkSession, base_dir: str, ts: str, size: str) -> DataFrame:
    """Distinct sensor records with their window ``w`` of ``ts``, each device and window in one partition.

    Copies of a record share its window, so one shuffle serves to drop them and to group by window.
    The number of partitions follows the number of rows, which bounds the memory of a task.
    """
    feed = read_table(spark, base_dir, "sensor_readings")
    parts = max(spark.sparkContext.defaultParallelism, -(-feed.count() // ROWS_PER_TASK))
    feed = feed.withColumn("w", F.window(ts, size)).repartition(parts, "device_id", "w")
    return drop_redeliveries(feed, ["device_id", "w", *RECORD_KEYS["sensor_readings"]])


def device_window_summary(spark: SparkSession, base_dir: str, size: str = "3 seconds") -> DataFrame:
    """Per device and event-time tumbling window: readings, first and last time."""
    utc_session(spark)
    recs = _records_by_window(spark, base_dir, "reading_ts", size)
    return (recs.groupBy("device_id", "w")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("reading_ts").alias("first_ts"), F.max("reading_ts").alias("last_ts"))
            .select("device_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "first_ts", "last_ts"))


DEVICE_WINDOW_SUMMARY_SQL = """
SELECT device_id,
       make_timestamp((epoch_us(reading_ts) // 3000000) * 3000000) AS window_start,
       make_timestamp((epoch_us(reading_ts) // 3000000) * 3000000 + 3000000) AS window_end,
       COUNT(*) AS readings, MIN(reading_ts) AS first_ts, MAX(reading_ts) AS last_ts
FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY 1, 2, 3
"""


def device_arrival_window_avg(spark: SparkSession, base_dir: str,
                              size: str = "20 seconds") -> DataFrame:
    """Average temperature per device over tumbling windows of arrival time."""
    utc_session(spark)
    recs = _records_by_window(spark, base_dir, "arrival_ts", size).where(F.col("temperature").isNotNull())
    return (recs.groupBy("device_id", "w")
            .agg(F.count("temperature").alias("readings"),
                 F.avg("temperature").alias("avg_temperature"))
            .select("device_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "avg_temperature"))


DEVICE_ARRIVAL_WINDOW_AVG_SQL = """
SELECT device_id,
       make_timestamp((epoch_us(arrival_ts) // 20000000) * 20000000) AS window_start,
       make_timestamp((epoch_us(arrival_ts) // 20000000) * 20000000 + 20000000) AS window_end,
       COUNT(temperature) AS readings, AVG(temperature) AS avg_temperature
FROM (SELECT DISTINCT * FROM sensor_readings) WHERE temperature IS NOT NULL GROUP BY 1, 2, 3
"""


def device_rolling_max(spark: SparkSession, base_dir: str, preceding: int = 2) -> DataFrame:
    """Max temperature over each reading and the device's ``preceding`` earlier readings.

    The device is salted with 10-minute buckets; each bucket receives copies
    of the readings just before it, so a busy device spreads over many tasks.
    """
    utc_session(spark)
    recs = sensor_records(spark, base_dir).select(
        "device_id", "reading_ts", "src_partition", "src_offset", "temperature")
    order = ["reading_ts", "src_partition", "src_offset"]
    salted = with_previous_rows(recs, ["device_id"], order,
                                time_bucket(F.col("reading_ts")), preceding)
    w = (Window.partitionBy("device_id", "_b").orderBy(*order)
         .rowsBetween(-preceding, Window.currentRow))
    return (salted.withColumn("rolling_max", F.max("temperature").over(w))
            .where(~F.col("_carry"))
            .select("device_id", "reading_ts", "src_partition", "src_offset", "temperature",
                    "rolling_max"))


DEVICE_ROLLING_MAX_SQL = """
SELECT device_id, reading_ts, src_partition, src_offset, temperature,
       MAX(temperature) OVER (PARTITION BY device_id ORDER BY reading_ts, src_partition, src_offset
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_max
FROM (SELECT DISTINCT * FROM sensor_readings)
"""


def trailing_minute_stats(spark: SparkSession, base_dir: str, span_seconds: int = 60) -> DataFrame:
    """Count and max temperature over the device's readings in the trailing ``span``.

    Range frame on event time, salted by time buckets as wide as ``span``
    (at least a minute); each bucket receives copies of the readings within
    ``span`` before it.
    """
    utc_session(spark)
    recs = sensor_records(spark, base_dir).select(
        "device_id", "reading_ts", "src_partition", "src_offset", "temperature")
    bucket = max(600, int(span_seconds))
    salted = with_trailing_rows(recs, ["device_id"], "reading_ts", span_seconds, bucket)
    span_us = int(span_seconds * 1_000_000)
    w = (Window.partitionBy("device_id", "_b").orderBy(F.unix_micros("reading_ts"))
         .rangeBetween(-span_us, 0))
    return (salted.withColumn("readings", F.count(F.lit(1)).over(w))
            .withColumn("max_temp", F.max("temperature").over(w))
            .where(~F.col("_carry"))
            .select("device_id", "src_partition", "src_offset", "reading_ts", "readings",
                    "max_temp"))


TRAILING_MINUTE_STATS_SQL = """
SELECT device_id, src_partition, src_offset, reading_ts,
       COUNT(*) OVER w AS readings, MAX(temperature) OVER w AS max_temp
FROM (SELECT DISTINCT * FROM sensor_readings)
WINDOW w AS (PARTITION BY device_id ORDER BY reading_ts
             RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW)
"""


def running_sums_rows_and_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running temperature sums per device, by rows and by range (time ties share a value)."""
    utc_session(spark)
    recs = sensor_records(spark, base_dir).select(
        "device_id", "src_partition", "src_offset", "reading_ts", "temperature")
    order = [F.col("reading_ts"), F.col("src_partition"), F.col("src_offset")]
    by_rows = running_sum(recs, ["device_id"], order, F.coalesce("temperature", F.lit(0)),
                          "sum_rows", time_bucket(F.col("reading_ts")))
    # The range form: the total of all readings with time <= this time is the
    # rows sum at the last reading of the same time.
    w_tie = Window.partitionBy("device_id", "reading_ts")
    last_of_tie = F.max_by("sum_rows", F.struct("src_partition", "src_offset")).over(w_tie)
    return (by_rows.withColumn("sum_range", last_of_tie)
            .select("device_id", "src_partition", "src_offset", "reading_ts",
                    F.col("sum_rows").cast("long").alias("sum_rows"),
                    F.col("sum_range").cast("long").alias("sum_range")))


RUNNING_SUMS_ROWS_AND_RANGE_SQL = """
SELECT device_id, src_partition, src_offset, reading_ts,
       COALESCE(SUM(temperature) OVER (PARTITION BY device_id
           ORDER BY reading_ts, src_partition, src_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS sum_rows,
       COALESCE(SUM(temperature) OVER (PARTITION BY device_id ORDER BY reading_ts
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS sum_range
FROM (SELECT DISTINCT * FROM sensor_readings)
"""


def integer_avg_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average temperature per device with truncating integer division; 0 with no values."""
    from eventkit.operators.aggregates import integer_avg
    utc_session(spark)
    return integer_avg(sensor_records(spark, base_dir), ["device_id"], "temperature",
                       count_name="readings", sum_name="temp_sum", avg_name="avg_temp")


INTEGER_AVG_TEMPERATURE_SQL = """
SELECT device_id, COUNT(temperature) AS readings, COALESCE(SUM(temperature), 0) AS temp_sum,
       CASE WHEN COUNT(temperature) = 0 THEN 0
            ELSE trunc(SUM(temperature) / COUNT(temperature))::BIGINT END AS avg_temp
FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY device_id
"""


def early_fire_every_n_rows(spark: SparkSession, base_dir: str, size_seconds: int = 20,
                            every: int = 11) -> DataFrame:
    """Un-keyed windows of the feed: running temperature sum at every n-th record and at the end.

    The window is the key of a salted running sum (one-second buckets), so a
    busy window spreads over many tasks; window totals are partial aggregates.
    """
    utc_session(spark)
    size_us = size_seconds * 1_000_000
    recs = sensor_records(spark, base_dir).select(
        "reading_ts", "src_partition", "src_offset", "temperature").withColumn(
        "_ws", F.floor(F.unix_micros("reading_ts") / F.lit(size_us)).cast("long"))
    order = [F.col("reading_ts"), F.col("src_partition"), F.col("src_offset")]
    bucket = time_bucket(F.col("reading_ts"), 1)
    summed = running_sums(recs, ["_ws"], order,
                          {"_rn": F.lit(1), "_sum": F.coalesce("temperature", F.lit(0))}, bucket)
    ends = recs.groupBy("_ws").agg(F.count(F.lit(1)).alias("_n"),
                                   F.coalesce(F.sum("temperature"), F.lit(0)).alias("_total"))
    fired = (summed.join(ends, "_ws")
             .where((F.col("_rn") % every == 0) & (F.col("_rn") != F.col("_n")))
             .select("_ws", F.col("_rn").alias("fired_at_row"), F.col("_sum").alias("running_sum"),
                     F.lit(False).alias("is_final")))
    final = ends.select("_ws", F.col("_n").alias("fired_at_row"),
                        F.col("_total").alias("running_sum"), F.lit(True).alias("is_final"))
    out = fired.unionByName(final)
    return out.select(F.timestamp_micros(F.col("_ws") * size_us).alias("window_start"),
                      F.timestamp_micros((F.col("_ws") + 1) * size_us).alias("window_end"),
                      F.col("fired_at_row").cast("long"), F.col("running_sum").cast("long"),
                      "is_final")


EARLY_FIRE_EVERY_N_ROWS_SQL = """
WITH r AS (SELECT *, epoch_us(reading_ts) // 20000000 AS w FROM (SELECT DISTINCT * FROM sensor_readings)),
n AS (SELECT w, ROW_NUMBER() OVER o AS rn, SUM(COALESCE(temperature, 0)) OVER (o ROWS UNBOUNDED PRECEDING) AS s,
             COUNT(*) OVER (PARTITION BY w) AS cnt
      FROM r WINDOW o AS (PARTITION BY w ORDER BY reading_ts, src_partition, src_offset))
SELECT make_timestamp(w * 20000000) AS window_start, make_timestamp((w + 1) * 20000000) AS window_end,
       rn AS fired_at_row, s AS running_sum, rn = cnt AS is_final
FROM n WHERE rn % 11 = 0 OR rn = cnt
"""


def idle_device_window_counts(spark: SparkSession, base_dir: str,
                              size: str = "1 minute") -> DataFrame:
    """Per device and one-minute event-time window, the number of records."""
    utc_session(spark)
    return (_records_by_window(spark, base_dir, "reading_ts", size).groupBy("device_id", "w")
            .agg(F.count(F.lit(1)).alias("readings"))
            .select("device_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings"))


IDLE_DEVICE_WINDOW_COUNTS_SQL = """
SELECT device_id, date_trunc('minute', reading_ts) AS window_start,
       date_trunc('minute', reading_ts) + INTERVAL 1 MINUTE AS window_end, COUNT(*) AS readings
FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY 1, 2, 3
"""


def late_reading_report(spark: SparkSession, base_dir: str, delay_seconds: float = 0,
                        bucket_seconds: int = 1) -> DataFrame:
    """Per UTC day: readings, readings behind the watermark on arrival, and the largest lag.

    The watermark before a record is the greatest event time among records
    that arrived earlier, minus ``delay``: an exclusive running maximum over
    the whole feed in arrival order, computed per arrival bucket (one second
    by default, so a bucket stays small at any volume) and combined through a
    per-bucket table of one row per bucket.
    """
    utc_session(spark)
    recs = sensor_records(spark, base_dir).select("reading_ts", "arrival_ts", "src_partition",
                                                  "src_offset")
    order = [F.col("arrival_ts"), F.col("src_partition"), F.col("src_offset")]
    seen = running_sum(recs, [], order, F.unix_micros("reading_ts"), "_max_before",
                       time_bucket(F.col("arrival_ts"), bucket_seconds), inclusive=False,
                       agg="max")
    wm = F.col("_max_before") - F.lit(int(delay_seconds * 1_000_000))
    behind = wm - F.unix_micros("reading_ts")
    late = F.col("_max_before").isNotNull() & (behind > 0)
    return (seen.groupBy(F.to_date("reading_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(late, 1)).alias("late"),
                 F.max(F.when(late, F.floor(behind / 1000))).cast("long").alias("max_behind_ms")))


LATE_READING_REPORT_SQL = """
WITH r AS (SELECT *, MAX(epoch_us(reading_ts)) OVER (ORDER BY arrival_ts, src_partition, src_offset
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
           FROM (SELECT DISTINCT * FROM sensor_readings))
SELECT CAST(reading_ts AS DATE) AS day, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE epoch_us(reading_ts) < wm) AS late,
       MAX((wm - epoch_us(reading_ts)) // 1000) FILTER (WHERE epoch_us(reading_ts) < wm)
         AS max_behind_ms
FROM r GROUP BY 1
"""


def partition_by_parity(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Records placed in the partition chosen by the rule device_id mod n (no rehashing)."""
    from eventkit.operators.transforms import partition_by_rule
    utc_session(spark)
    recs = sensor_records(spark, base_dir).select("device_id", "src_partition", "src_offset")
    return partition_by_rule(recs, F.pmod(F.col("device_id"), F.lit(n)), n)


PARTITION_BY_PARITY_SQL = """
SELECT DISTINCT device_id, src_partition, src_offset, CAST(device_id % 2 AS INTEGER) AS part_no
FROM sensor_readings
"""

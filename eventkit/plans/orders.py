"""Jobs over product orders (``goods_orders``), shipments and reviews.

Order and shipment times are epoch milliseconds; windows over them are
aligned to the Unix epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkit.functions.codes import LEVEL_LABELS as STATUS_LABELS
from eventkit.functions.codes import UNKNOWN_LABEL, map_codes
from eventkit.functions.times import instant_to_wall, millis_path, seconds_path, wall_to_instant
from eventkit.operators import aggregates, joins
from eventkit.operators.ordered import running_sum
from eventkit.session import fresh_dir, utc_session
from eventkit.sinks import tables as table_sinks
from eventkit.sources.tables import read_table

FIVE_MINUTES_MS = 5 * 60 * 1000


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, base_dir, "goods_orders")


def _shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, base_dir, "order_shipments")


def area_order_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum, min and max of order amounts per sales area (null areas form one group)."""
    stats = aggregates.group_aggregate(_orders(spark, base_dir), ["area_id"], "amount", "amount_")
    return stats.select("area_id", F.col("amount_count").alias("orders"),
                        F.col("amount_sum").alias("amount_sum"),
                        F.col("amount_min").alias("amount_min"),
                        F.col("amount_max").alias("amount_max"))


AREA_ORDER_STATS_SQL = """
SELECT area_id, COUNT(*) AS orders, SUM(amount) AS amount_sum, MIN(amount) AS amount_min,
       MAX(amount) AS amount_max
FROM goods_orders GROUP BY area_id
"""


def running_total_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order row with its product's running amount total (ties share one value).

    Rows tied on (order_time, order_id, amount) are first reduced to one row
    with their count, the running sum runs over those distinct positions
    (salted by ten-minute buckets of order time), and the count expands back.
    """
    orders = _orders(spark, base_dir).select("gds_id", "order_id", "order_time", "amount")
    pos = ["gds_id", "order_time", "order_id", "amount"]
    tied = orders.groupBy(*pos).agg(F.count(F.lit(1)).alias("_n"))
    contrib = F.coalesce(F.col("amount"), F.lit(0.0)) * F.col("_n")
    order = [F.col("order_time"), F.col("order_id"), F.col("amount").asc_nulls_first()]
    summed = running_sum(tied, ["gds_id"], order, contrib, "running_amount",
                         F.floor(F.col("order_time") / F.lit(600_000)).cast("long"))
    return (summed.select(*pos, "running_amount",
                          F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))))
            .select("gds_id", "order_id", "order_time", "amount",
                    F.col("running_amount").cast("double").alias("running_amount")))


RUNNING_TOTAL_PER_PRODUCT_SQL = """
SELECT gds_id, order_id, order_time, amount,
       COALESCE(SUM(amount) OVER (PARTITION BY gds_id ORDER BY order_time, order_id,
                                  amount NULLS FIRST
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0)
         AS running_amount
FROM goods_orders
"""


def top3_products_per_area(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` products with the largest cumulative sales in each area (ties by gds_id)."""
    totals = (_orders(spark, base_dir).where(F.col("area_id").isNotNull())
              .groupBy("area_id", "gds_id")
              .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount")))
    w = Window.partitionBy("area_id").orderBy(F.col("total_amount").desc(), F.col("gds_id"))
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("area_id", F.col("rank").cast("int"), "gds_id", "total_amount"))


TOP3_PRODUCTS_PER_AREA_SQL = """
SELECT area_id, rank, gds_id, total_amount FROM (
  SELECT area_id, gds_id, total_amount,
         ROW_NUMBER() OVER (PARTITION BY area_id ORDER BY total_amount DESC, gds_id) AS rank
  FROM (SELECT area_id, gds_id, COALESCE(SUM(amount), 0.0) AS total_amount FROM goods_orders
        WHERE area_id IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 3
"""


def interval_join_orders(spark: SparkSession, base_dir: str, lower_ms: int = -120_000,
                         upper_ms: int = 60_000) -> DataFrame:
    """Order rows paired with shipments of the same order within [lower, upper] of the order time."""
    o = _orders(spark, base_dir).select("order_id", "order_time", "amount")
    s = _shipments(spark, base_dir).select("order_id", "ship_time", "item_id")
    return joins.interval_join(o, s, "order_id", "order_time", "ship_time", lower_ms,
                               upper_ms).select("order_id", "order_time", "amount", "ship_time",
                                                "item_id")


INTERVAL_JOIN_ORDERS_SQL = """
SELECT o.order_id, o.order_time, o.amount, s.ship_time, s.item_id
FROM goods_orders o JOIN order_shipments s ON o.order_id = s.order_id
 AND s.ship_time BETWEEN o.order_time - 120000 AND o.order_time + 60000
"""


def _window_pairs(spark: SparkSession, base_dir: str, size_ms: int, how: str) -> DataFrame:
    o = _orders(spark, base_dir).select("order_id", "order_time", "amount")
    s = _shipments(spark, base_dir).select("order_id", "ship_time", "item_id")
    return joins.window_join(o, s, "order_id", "order_time", "ship_time", size_ms, how)


def window_join_orders(spark: SparkSession, base_dir: str,
                       size_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Orders paired with shipments of the same order in the same tumbling window."""
    j = _window_pairs(spark, base_dir, size_ms, "inner")
    return j.select("order_id", F.timestamp_millis("_lws").alias("window_start"), "order_time",
                    "amount", "ship_time", "item_id")


WINDOW_JOIN_ORDERS_SQL = """
SELECT o.order_id, make_timestamp((o.order_time // 300000) * 300000 * 1000) AS window_start,
       o.order_time, o.amount, s.ship_time, s.item_id
FROM goods_orders o JOIN order_shipments s ON o.order_id = s.order_id
 AND o.order_time // 300000 = s.ship_time // 300000
"""


def window_left_join_orders(spark: SparkSession, base_dir: str,
                            size_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Window join that keeps unmatched orders with item_id 0 (not null)."""
    j = _window_pairs(spark, base_dir, size_ms, "left")
    matched = F.col("_rk").isNotNull()
    return j.select("order_id", F.timestamp_millis("_lws").alias("window_start"), "order_time",
                    "amount", "ship_time",
                    F.when(matched, F.col("item_id")).otherwise(F.lit(0)).cast("long")
                    .alias("item_id"))


WINDOW_LEFT_JOIN_ORDERS_SQL = """
SELECT o.order_id, make_timestamp((o.order_time // 300000) * 300000 * 1000) AS window_start,
       o.order_time, o.amount, s.ship_time, COALESCE(s.item_id, 0) AS item_id
FROM goods_orders o LEFT JOIN order_shipments s ON o.order_id = s.order_id
 AND o.order_time // 300000 = s.ship_time // 300000
"""


def window_right_join_orders(spark: SparkSession, base_dir: str,
                             size_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Window join that keeps unmatched shipments with amount 0.0 and the shipment's order id."""
    j = _window_pairs(spark, base_dir, size_ms, "right")
    matched = F.col("order_id").isNotNull()
    return j.select(F.col("_rk").alias("order_id"),
                    F.timestamp_millis("_rws").alias("window_start"), "order_time",
                    F.when(matched, F.col("amount")).otherwise(F.lit(0.0)).alias("amount"),
                    "ship_time", "item_id")


WINDOW_RIGHT_JOIN_ORDERS_SQL = """
SELECT s.order_id, make_timestamp((s.ship_time // 300000) * 300000 * 1000) AS window_start,
       o.order_time, CASE WHEN o.order_id IS NULL THEN 0.0 ELSE o.amount END AS amount,
       s.ship_time, s.item_id
FROM goods_orders o RIGHT JOIN order_shipments s ON o.order_id = s.order_id
 AND o.order_time // 300000 = s.ship_time // 300000
"""


def window_cogroup_orders(spark: SparkSession, base_dir: str,
                          size_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Both sides' rows per order id and window, counts, ordered values and pair count."""
    o = _orders(spark, base_dir)
    s = _shipments(spark, base_dir)
    g = joins.cogroup_counts(o, s, "order_id", "order_time", "ship_time", size_ms,
                             ["order_time", "amount"], "amount", ["ship_time", "item_id"],
                             "item_id")
    return g.select("order_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.col("left_rows").alias("order_rows"),
                    F.col("right_rows").alias("shipment_rows"),
                    F.col("left_values").cast("array<double>").alias("amounts"),
                    F.col("right_values").cast("array<bigint>").alias("item_ids"),
                    (F.col("left_rows") * F.col("right_rows")).alias("pairs"))


WINDOW_COGROUP_ORDERS_SQL = """
WITH o AS (SELECT order_id, order_time // 300000 AS w, COUNT(*) AS n,
                  list(amount ORDER BY order_time, amount NULLS FIRST) AS amounts
           FROM goods_orders GROUP BY 1, 2),
s AS (SELECT order_id, ship_time // 300000 AS w, COUNT(*) AS n,
             list(item_id ORDER BY ship_time, item_id) AS item_ids
      FROM order_shipments GROUP BY 1, 2)
SELECT COALESCE(o.order_id, s.order_id) AS order_id,
       make_timestamp(COALESCE(o.w, s.w) * 300000 * 1000) AS window_start,
       COALESCE(o.n, 0) AS order_rows, COALESCE(s.n, 0) AS shipment_rows,
       COALESCE(o.amounts, []) AS amounts, COALESCE(s.item_ids, []) AS item_ids,
       COALESCE(o.n, 0) * COALESCE(s.n, 0) AS pairs
FROM o FULL JOIN s ON o.order_id = s.order_id AND o.w = s.w
"""


def auto_review_after_timeout(spark: SparkSession, base_dir: str,
                              wait_seconds: int = 86400) -> DataFrame:
    """Each order's first review within ``wait`` of finishing, else a default five-star review."""
    orders = (_orders(spark, base_dir).groupBy("order_id")
              .agg(F.timestamp_millis(F.min("order_time")).alias("finish_ts")))
    reviews = read_table(spark, base_dir, "order_reviews").select(
        F.col("order_id").alias("_ro"), "review_id", "review_ts", "stars")
    deadline = F.col("finish_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                       F.lit(wait_seconds))
    cand = orders.join(reviews, [F.col("order_id") == F.col("_ro"),
                                 F.col("review_ts") >= F.col("finish_ts"),
                                 F.col("review_ts") <= deadline], "inner")
    first = (cand.groupBy("order_id")
             .agg(F.min(F.struct("review_ts", "review_id", "stars")).alias("_r")))
    out = orders.join(first, "order_id", "left")
    has = F.col("_r").isNotNull()
    return out.select(
        "order_id", "finish_ts", F.col("_r.review_id").alias("review_id"),
        F.when(has, F.col("_r.review_ts")).otherwise(deadline).alias("review_ts"),
        F.when(has, F.col("_r.stars")).otherwise(F.lit(5)).cast("int").alias("stars"),
        (~has).alias("is_default"))


AUTO_REVIEW_AFTER_TIMEOUT_SQL = """
WITH o AS (SELECT order_id, make_timestamptz(MIN(order_time) * 1000) AS finish_ts
           FROM goods_orders GROUP BY 1),
c AS (SELECT o.order_id, r.review_id, r.review_ts, r.stars,
             ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY r.review_ts, r.review_id) AS rn
      FROM o JOIN order_reviews r ON r.order_id = o.order_id
       AND r.review_ts BETWEEN o.finish_ts AND o.finish_ts + INTERVAL 86400 SECOND)
SELECT o.order_id, o.finish_ts, c.review_id,
       COALESCE(c.review_ts, o.finish_ts + INTERVAL 86400 SECOND) AS review_ts,
       CASE WHEN c.order_id IS NULL THEN 5 ELSE c.stars END AS stars,
       c.order_id IS NULL AS is_default
FROM o LEFT JOIN c ON c.order_id = o.order_id AND c.rn = 1
"""


def order_epoch_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epoch-ms order times as timestamps, with and without milliseconds, and back."""
    o = _orders(spark, base_dir).select("order_id", "order_time")
    ts_s = seconds_path(F.col("order_time"))
    back = (F.unix_seconds(ts_s) * 1000).cast("long")
    return o.select("order_id", "order_time", ts_s.alias("ts_seconds"),
                    millis_path(F.col("order_time")).alias("ts_millis"),
                    back.alias("back_ms_seconds"),
                    (F.col("order_time") - back).alias("dropped_ms"))


ORDER_EPOCH_CONVERSIONS_SQL = """
SELECT order_id, order_time, make_timestamp((order_time // 1000) * 1000000) AS ts_seconds,
       make_timestamp(order_time * 1000) AS ts_millis, (order_time // 1000) * 1000 AS back_ms_seconds,
       order_time - (order_time // 1000) * 1000 AS dropped_ms
FROM goods_orders
"""


def server_clock_zones(spark: SparkSession, base_dir: str, source_zone: str = "+08:00",
                       target_zone: str = "America/New_York") -> DataFrame:
    """The server's wall clock as an instant, server delay, and formatting in another zone."""
    o = _orders(spark, base_dir).select("order_id", "server_ts", "order_time")
    inst = wall_to_instant(F.col("server_ts"), source_zone)
    return o.select(
        "order_id", "server_ts", inst.alias("server_instant"),
        (F.unix_millis(inst) - F.col("order_time")).alias("delay_ms"),
        F.date_format(F.from_utc_timestamp(inst, target_zone), "yyyy-MM-dd HH:mm:ss")
        .alias("target_text"),
        instant_to_wall(inst, source_zone).alias("back_to_wall"))


SERVER_CLOCK_ZONES_SQL = """
SELECT order_id, server_ts, server_ts - INTERVAL 8 HOUR AS server_instant,
       epoch_us(server_ts - INTERVAL 8 HOUR) // 1000 - order_time AS delay_ms,
       strftime(timezone('America/New_York', CAST(server_ts - INTERVAL 8 HOUR AS TIMESTAMPTZ)),
                '%Y-%m-%d %H:%M:%S') AS target_text,
       server_ts AS back_to_wall
FROM goods_orders
"""


WORD_SPLIT = "[^A-Za-z0-9_]+"


def review_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over review texts: lower-case, split on non-word runs, drop empty tokens."""
    from eventkit.operators.aggregates import word_count
    utc_session(spark)
    reviews = read_table(spark, base_dir, "order_reviews").select("review_text")
    return word_count(reviews, "review_text", WORD_SPLIT, lower=True)


REVIEW_WORD_COUNT_SQL = """
SELECT w AS word, COUNT(*) AS occurrences FROM (
  SELECT UNNEST(regexp_split_to_array(lower(review_text), '[^A-Za-z0-9_]+')) AS w
  FROM order_reviews WHERE review_text IS NOT NULL) WHERE w <> '' GROUP BY 1
"""




def status_code_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star codes 1 to 3 mapped to level labels, everything else to the unknown label."""
    utc_session(spark)
    reviews = read_table(spark, base_dir, "order_reviews").select("review_id", "stars")
    label = map_codes(F.col("stars").cast("string"), STATUS_LABELS, UNKNOWN_LABEL)
    return reviews.select("review_id", "stars", label.alias("label"),
                          (label != F.lit(UNKNOWN_LABEL)).alias("is_known"))


STATUS_CODE_LABELS_SQL = """
SELECT review_id, stars,
       CASE CAST(stars AS VARCHAR) WHEN '1' THEN '等级1' WHEN '2' THEN '等级2'
            WHEN '3' THEN '等级3' ELSE '未知' END AS label,
       COALESCE(CAST(stars AS VARCHAR) IN ('1', '2', '3'), FALSE) AS is_known
FROM order_reviews
"""


def warehouse_minute_counts(spark: SparkSession, base_dir: str,
                            dates: list[str] | None = None) -> DataFrame:
    """Per partition, one-minute counts with max and min amount, written back per partition.

    The result table is written with dynamic partition overwrite, then the
    job is run again over the same partitions, which replaces them.
    """
    out = fresh_dir(spark, "warehouse-minute-counts")
    for _ in range(2):
        src = _orders(spark, base_dir)
        if dates is not None:
            src = src.where(F.col("p_date").isin(*dates))
        counts = (src.groupBy("p_date", F.window(F.col("server_ts"), "1 minute").alias("w"))
                  .agg(F.count(F.lit(1)).alias("part_pv"), F.max("amount").alias("part_max"),
                       F.min("amount").alias("part_min"))
                  .select("p_date", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "part_pv", "part_max",
                          "part_min"))
        table_sinks.overwrite_partitions(counts, out, ["p_date"])
    out_schema = ("window_start timestamp_ntz, window_end timestamp_ntz, part_pv bigint, "
                  "part_max double, part_min double, p_date string")
    return spark.read.schema(out_schema).parquet(out).select("p_date", "window_start", "window_end", "part_pv",
                                          "part_max", "part_min")


WAREHOUSE_MINUTE_COUNTS_SQL = """
SELECT p_date, date_trunc('minute', server_ts) AS window_start,
       date_trunc('minute', server_ts) + INTERVAL 1 MINUTE AS window_end,
       COUNT(*) AS part_pv, MAX(amount) AS part_max, MIN(amount) AS part_min
FROM goods_orders GROUP BY 1, 2, 3
"""


def warehouse_uv_pv(spark: SparkSession, base_dir: str, from_date: str | None = None,
                    to_date: str | None = None) -> DataFrame:
    """Users (null is one), rows, max and min amount over a range of partitions."""
    src = _orders(spark, base_dir)
    if from_date is not None:
        src = src.where(F.col("p_date") >= from_date)
    if to_date is not None:
        src = src.where(F.col("p_date") <= to_date)
    return aggregates.uv_pv(src.select("user_id", "amount"), "user_id", "amount")


WAREHOUSE_UV_PV_SQL = """
SELECT COUNT(*) AS uv, SUM(pv) AS pv, MAX(mx) AS max_no, COALESCE(MIN(mn), 1.0) AS min_no
FROM (SELECT user_id, COUNT(*) AS pv, MAX(amount) AS mx, MIN(amount) AS mn
      FROM goods_orders GROUP BY user_id)
"""


def register_sql_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the library's SQL functions for the session and use them by name in SQL."""
    from eventkit.functions.registry import register_functions
    utc_session(spark)
    register_functions(spark, temporary=True)
    read_table(spark, base_dir, "order_reviews").createOrReplaceTempView("order_reviews_v")
    return spark.sql("""
        SELECT r.review_id, r.stars, status_label(CAST(r.stars AS STRING)) AS label,
               java_mod(r.review_id, 7) AS bucket, w.word, w.length
        FROM order_reviews_v r, LATERAL split_words(r.review_text, '[^A-Za-z0-9_]+') w
    """)


def order_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order: its latest state, what was shipped and when, and how it was reviewed.

    Each feed is reduced to one row per order before the joins, so several shipments and
    several reviews of an order don't multiply each other.
    """
    utc_session(spark)
    latest = F.max(F.struct("order_time", "server_ts", "amount", "gds_id", "area_id"))
    orders = (read_table(spark, base_dir, "goods_orders").groupBy("order_id")
              .agg(F.min("order_time").alias("ordered"), latest.alias("last")))
    shipments = (read_table(spark, base_dir, "order_shipments").distinct().groupBy("order_id")
                 .agg(F.count("*").alias("shipments"), F.min("ship_time").alias("shipped")))
    reviews = (read_table(spark, base_dir, "order_reviews").groupBy("order_id")
               .agg(F.count("*").alias("reviews"), F.avg("stars").alias("avg_stars")))
    joined = orders.join(shipments, "order_id", "left").join(reviews, "order_id", "left")
    return joined.select(
        "order_id", F.timestamp_millis("ordered").alias("order_ts"), "last.gds_id", "last.area_id", "last.amount",
        F.coalesce("shipments", F.lit(0)).alias("shipments"), F.timestamp_millis("shipped").alias("first_ship_ts"),
        (F.col("shipped") - F.col("ordered")).alias("ship_delay_ms"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_stars")


ORDER_FULFILMENT_SQL = """
WITH o AS (
  SELECT *, MIN(order_time) OVER (PARTITION BY order_id) AS ordered,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY order_time DESC, server_ts DESC,
                            amount DESC NULLS LAST, gds_id DESC, area_id DESC NULLS LAST) AS n
  FROM goods_orders),
s AS (SELECT order_id, COUNT(*) AS shipments, MIN(ship_time) AS shipped
      FROM (SELECT DISTINCT * FROM order_shipments) GROUP BY order_id),
r AS (SELECT order_id, COUNT(*) AS reviews, AVG(stars) AS avg_stars FROM order_reviews GROUP BY order_id)
SELECT order_id, make_timestamp(ordered * 1000), gds_id, area_id, amount, COALESCE(shipments, 0),
       make_timestamp(shipped * 1000), shipped - ordered, COALESCE(reviews, 0), avg_stars
FROM o LEFT JOIN s USING (order_id) LEFT JOIN r USING (order_id) WHERE n = 1
"""

"""Jobs over transactions (``payments``), customers (``shoppers``), staff
(``workers``) and exchange rates (``currency_rates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.functions.text import java_split, java_string_hash, times_int_wrapped, \
    times_real_saturated
from eventkit.operators import aggregates, changelog, joins, udfs
from eventkit.session import fresh_dir, utc_session
from eventkit.sinks import tables as table_sinks
from eventkit.sources.tables import read_table, topic_messages


def _payments(spark: SparkSession, base_dir: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, base_dir, "payments")


def _shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, base_dir, "shoppers")


def dedup_join_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct transactions joined to customers; amount narrowed to DECIMAL(5,2)."""
    pay = _payments(spark, base_dir)
    dim = _shoppers(spark, base_dir).select(F.col("customer_id"), F.col("name").alias("c_name"))
    return joins.dedup_join(pay, dim, "t_customer_id", "customer_id").select(
        "t_id", "c_name", F.col("t_amount").try_cast("decimal(5,2)").alias("t_amount"))


DEDUP_JOIN_PAYMENTS_SQL = """
SELECT p.t_id, s.name AS c_name, TRY_CAST(p.t_amount AS DECIMAL(5,2)) AS t_amount
FROM (SELECT DISTINCT * FROM payments) p JOIN shoppers s ON p.t_customer_id = s.customer_id
"""


def first_payment_per_id(spark: SparkSession, base_dir: str,
                         ttl_seconds: float | None = 60) -> DataFrame:
    """The earliest transaction per id; an id passes again more than ``ttl`` after the last kept."""
    pay = _payments(spark, base_dir).distinct()
    order = ["t_time", "t_customer_id", "t_amount"]
    if ttl_seconds is None:
        ordered = [F.col("t_time"), F.col("t_customer_id").asc_nulls_first(), F.col("t_amount")]
        kept = aggregates.dedup_first(pay, "t_id", ordered, "t_time", None)
    else:
        kept = aggregates.dedup_first(pay, "t_id", order, "t_time", ttl_seconds)
    return kept.select("t_id", "t_time", "t_customer_id", "t_amount",
                       F.col("copy_no").cast("int"))


FIRST_PAYMENT_PER_ID_SQL = """
WITH RECURSIVE p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY t_id ORDER BY t_time, t_customer_id NULLS FIRST,
                                t_amount) AS rn
  FROM (SELECT DISTINCT * FROM payments)),
k AS (
  SELECT t_id, rn, t_time AS last_t, 1 AS copy_no, TRUE AS kept FROM p WHERE rn = 1
  UNION ALL
  SELECT p.t_id, p.rn,
         CASE WHEN p.t_time > k.last_t + INTERVAL 60 SECOND THEN p.t_time ELSE k.last_t END,
         CASE WHEN p.t_time > k.last_t + INTERVAL 60 SECOND THEN k.copy_no + 1 ELSE k.copy_no END,
         p.t_time > k.last_t + INTERVAL 60 SECOND
  FROM k JOIN p ON p.t_id = k.t_id AND p.rn = k.rn + 1)
SELECT p.t_id, p.t_time, p.t_customer_id, p.t_amount, k.copy_no
FROM k JOIN p ON p.t_id = k.t_id AND p.rn = k.rn WHERE k.kept
"""


def upsert_latest_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert all transactions into a table keyed by t_id; the latest write wins.

    The input is merged in two batches (split by transaction time), and the
    second batch is then replayed, which leaves the table unchanged.
    """
    pay = _payments(spark, base_dir)
    order = [F.col("t_time"), F.col("t_amount"), F.col("t_customer_id").isNotNull(),
             F.col("t_customer_id")]
    target = fresh_dir(spark, "upsert-payments")
    cut = F.lit("2026-03-09 00:00:00").cast("timestamp")
    snap = table_sinks.upsert(spark, None, pay.where(F.col("t_time") < cut), ["t_id"], order,
                              target)
    snap = table_sinks.upsert(spark, snap, pay.where(F.col("t_time") >= cut), ["t_id"], order,
                              target)
    snap = table_sinks.upsert(spark, snap, pay.where(F.col("t_time") >= cut), ["t_id"], order,
                              target)
    return spark.read.parquet(snap).select("t_id", "t_time", "t_customer_id", "t_amount")


UPSERT_LATEST_PAYMENT_SQL = """
SELECT t_id, t_time, t_customer_id, t_amount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY t_id
           ORDER BY t_time DESC, t_amount DESC, t_customer_id DESC NULLS LAST) AS rn
  FROM payments) WHERE rn = 1
"""


def paying_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shoppers with at least one transaction (a semi-join)."""
    pay = _payments(spark, base_dir).select("t_customer_id")
    return _shoppers(spark, base_dir).join(
        pay, F.col("customer_id") == F.col("t_customer_id"), "left_semi")


PAYING_SHOPPERS_SQL = """
SELECT * FROM shoppers WHERE customer_id IN (SELECT t_customer_id FROM payments)
"""


def customer_totals_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running payment count and total per customer as +I / -U / +U messages."""
    pay = _payments(spark, base_dir).where(F.col("t_customer_id").isNotNull())
    return changelog.running_totals_changelog(
        pay, "t_customer_id", [F.col("t_time"), F.col("t_id"), F.col("t_amount")], "t_time",
        "t_amount").withColumnRenamed("t_customer_id", "customer_id")


CUSTOMER_TOTALS_CHANGELOG_SQL = """
WITH p AS (
  SELECT t_customer_id AS customer_id,
         ROW_NUMBER() OVER w AS seq,
         SUM(t_amount) OVER (w ROWS UNBOUNDED PRECEDING) AS total, t_amount
  FROM payments WHERE t_customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY t_customer_id ORDER BY t_time, t_id, t_amount))
SELECT customer_id, seq, '+I' AS op, seq AS payments, total AS total_amount FROM p WHERE seq = 1
UNION ALL
SELECT customer_id, seq, '-U', seq - 1, total - t_amount FROM p WHERE seq > 1
UNION ALL
SELECT customer_id, seq, '+U', seq, total FROM p WHERE seq > 1
"""


def materialize_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the customer-totals changelog to a multiset and return what is left."""
    msgs = customer_totals_changelog(spark, base_dir)
    return changelog.materialize(msgs, ["customer_id", "payments", "total_amount"],
                                 [F.col("customer_id"), F.col("seq")])


MATERIALIZE_CHANGELOG_SQL = """
SELECT t_customer_id AS customer_id, COUNT(*) AS payments, SUM(t_amount) AS total_amount
FROM payments WHERE t_customer_id IS NOT NULL GROUP BY 1
"""


def rate_snapshot_as_of(spark: SparkSession, base_dir: str,
                        at: str = "2026-03-09 00:00:00") -> DataFrame:
    """Each trimmed currency's rows with the latest update time not after ``at``."""
    utc_session(spark)
    rates = read_table(spark, base_dir, "currency_rates").select(
        F.trim("currency").alias("currency"), "rate_time", "rate")
    return joins.snapshot_as_of(rates, "currency", "rate_time", at)


RATE_SNAPSHOT_AS_OF_SQL = """
WITH r AS (SELECT trim(currency) AS currency, rate_time, rate FROM currency_rates
           WHERE rate_time <= TIMESTAMPTZ '2026-03-09 00:00:00+00')
SELECT * FROM r WHERE (currency, rate_time) IN
  (SELECT currency, MAX(rate_time) FROM r GROUP BY currency)
"""


def large_payments_with_names(spark: SparkSession, base_dir: str,
                              min_amount: str = "100.00") -> DataFrame:
    """Transactions over ``min_amount`` joined to their shopper, condition written in the join."""
    pay = _payments(spark, base_dir)
    shop = _shoppers(spark, base_dir).select("customer_id", "name")
    cond = [pay["t_customer_id"] == shop["customer_id"],
            pay["t_amount"] > F.lit(min_amount).cast("decimal(7,2)")]
    return pay.join(shop, cond, "inner").select("t_id", "t_time", "customer_id", "name",
                                                "t_amount")


LARGE_PAYMENTS_WITH_NAMES_SQL = """
SELECT p.t_id, p.t_time, s.customer_id, s.name, p.t_amount
FROM payments p JOIN shoppers s ON p.t_customer_id = s.customer_id AND p.t_amount > 100.00
"""


def known_customer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set union of shopper ids and transaction customer ids, flagged by shopper membership."""
    shop = _shoppers(spark, base_dir).select(F.col("customer_id"),
                                             F.lit(True).alias("in_shoppers"))
    pay = (_payments(spark, base_dir).where(F.col("t_customer_id").isNotNull())
           .select(F.col("t_customer_id").alias("customer_id"), F.lit(False).alias("in_shoppers")))
    return (shop.unionByName(pay).groupBy("customer_id")
            .agg(F.max("in_shoppers").alias("in_shoppers")))


KNOWN_CUSTOMER_IDS_SQL = """
SELECT customer_id, bool_or(s) AS in_shoppers FROM (
  SELECT customer_id, TRUE AS s FROM shoppers
  UNION ALL SELECT t_customer_id, FALSE FROM payments WHERE t_customer_id IS NOT NULL)
GROUP BY 1
"""


def largest_payments_page(spark: SparkSession, base_dir: str, offset: int = 0,
                          n: int = 10) -> DataFrame:
    """Rows offset+1 .. offset+n of transactions ordered by amount descending."""
    from eventkit.operators.ordering import sort_page
    pay = _payments(spark, base_dir)
    order = [F.col("t_amount").desc(), F.col("t_time").asc(), F.col("t_id").asc(),
             F.col("t_customer_id").asc_nulls_first()]
    return sort_page(pay, order, offset, n).select("pos", "t_id", "t_time", "t_customer_id",
                                                   "t_amount")


LARGEST_PAYMENTS_PAGE_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY t_amount DESC, t_time, t_id, t_customer_id NULLS FIRST) AS pos,
         t_id, t_time, t_customer_id, t_amount FROM payments) WHERE pos BETWEEN 1 AND 10
"""


def async_customer_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction with its customer's city, null for unknown customers."""
    cities = _shoppers(spark, base_dir).select(F.col("customer_id").alias("t_customer_id"), "city")
    return _payments(spark, base_dir).select("t_id", "t_customer_id").join(cities, "t_customer_id", "left").select("t_id", "t_customer_id", "city")


ASYNC_CUSTOMER_LOOKUP_SQL = """
SELECT p.t_id, p.t_customer_id, s.city
FROM payments p LEFT JOIN shoppers s ON p.t_customer_id = s.customer_id
"""


def shopper_name_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """String built-ins on shopper names."""
    shop = _shoppers(spark, base_dir)
    trimmed = F.trim("name")
    return shop.select(
        "customer_id", trimmed.alias("trimmed"), F.lower("name").alias("lowered"),
        F.length("name").alias("name_len"), F.substring(trimmed, 1, 3).alias("first3"),
        F.substring_index(trimmed, " ", 1).alias("first_word"),
        F.substring_index(trimmed, " ", -1).alias("last_part"),
        F.concat(trimmed, F.lit(" @ "), F.col("city")).alias("tagged"))


SHOPPER_NAME_PARTS_SQL = """
SELECT customer_id, trim(name) AS trimmed, lower(name) AS lowered, length(name) AS name_len,
       substr(trim(name), 1, 3) AS first3,
       CASE WHEN strpos(trim(name), ' ') > 0 THEN substr(trim(name), 1, strpos(trim(name), ' ') - 1)
            ELSE trim(name) END AS first_word,
       CASE WHEN strpos(trim(name), ' ') > 0
            THEN substr(trim(name), length(trim(name)) - strpos(reverse(trim(name)), ' ') + 2)
            ELSE trim(name) END AS last_part,
       trim(name) || ' @ ' || city AS tagged
FROM shoppers
"""


def signup_plus_999_days(spark: SparkSession, base_dir: str, days: int = 999) -> DataFrame:
    """Signup time plus a day-time interval of ``days`` days."""
    shop = _shoppers(spark, base_dir)
    return shop.select("customer_id", "signup_ts",
                       (F.col("signup_ts") + F.make_dt_interval(F.lit(days))).alias("shifted"))


SIGNUP_PLUS_999_DAYS_SQL = """
SELECT customer_id, signup_ts, signup_ts + INTERVAL 86313600 SECOND AS shifted FROM shoppers
"""


def java_string_hash_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Java string hash of each distinct name, times 10 (wrapping) and 2.1 (saturating)."""
    names = _shoppers(spark, base_dir).where(F.col("name").isNotNull()).select("name").distinct()
    h = java_string_hash(F.col("name"))
    return names.select("name", h.alias("h"), times_int_wrapped(h, 10).alias("hash_x10"),
                        times_real_saturated(h, 2.1).alias("hash_x2_1"))


def repeat_rows_twice(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Every shopper row emitted ``n`` times, with the copy number."""
    return udfs.repeat_rows(_shoppers(spark, base_dir).select("customer_id", "name"), n)


REPEAT_ROWS_TWICE_SQL = """
SELECT customer_id, name, c AS copy FROM shoppers, (SELECT UNNEST([1, 2]) AS c)
"""


def salary_first_match_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly salary times months from the first case-insensitive name match; '###' and 0 on a miss."""
    utc_session(spark)
    workers = read_table(spark, base_dir, "workers")
    msgs = topic_messages(spark, base_dir, "work_months")
    parts = java_split(F.col("payload"), ",")
    entries = (msgs.select("kpartition", "koffset", parts.alias("_p"))
               .where(F.size("_p") >= 2)
               .select("kpartition", "koffset", F.get("_p", 0).alias("name"),
                       F.get("_p", 1).alias("_m"))
               .where(F.col("_m").rlike(r"^[+-]?[0-9]+\z"))
               .withColumn("months", F.col("_m").try_cast("int"))
               .where(F.col("months").isNotNull()))
    return joins.broadcast_lookup(workers, entries, "worker_name", "name",
                                  [F.col("kpartition"), F.col("koffset")], "months").select(
        "worker_id",
        F.when(F.col("months").isNull(), F.lit("###")).otherwise(F.col("worker_name"))
        .alias("out_name"),
        F.when(F.col("months").isNull(), F.lit(0).cast("decimal(20,2)"))
        .otherwise((F.col("salary_per_month") * F.col("months")).cast("decimal(20,2)"))
        .alias("amount"))


SALARY_FIRST_MATCH_LOOKUP_SQL = """
WITH m AS (SELECT DISTINCT kpartition, koffset, payload FROM raw_messages
           WHERE topic = 'work_months'),
e AS (SELECT kpartition, koffset, split_part(payload, ',', 1) AS name,
             split_part(payload, ',', 2) AS mtxt FROM m WHERE payload LIKE '%,%'),
v AS (SELECT lower(name) AS k, arg_min(CAST(mtxt AS INTEGER), (kpartition, koffset)) AS months
      FROM e WHERE regexp_full_match(mtxt, '[+-]?[0-9]+') GROUP BY 1)
SELECT w.worker_id, CASE WHEN v.months IS NULL THEN '###' ELSE w.worker_name END AS out_name,
       CASE WHEN v.months IS NULL THEN CAST(0 AS DECIMAL(20,2))
            ELSE CAST(w.salary_per_month * v.months AS DECIMAL(20,2)) END AS amount
FROM workers w LEFT JOIN v ON lower(w.worker_name) = v.k
"""


def csv_summary_of_rates(rates: DataFrame, out_path: str) -> DataFrame:
    """Non-null rates per trimmed currency: updates, min, max and last time; written as CSV."""
    summary = (rates.where(F.col("rate").isNotNull())
               .groupBy(F.trim("currency").alias("currency"))
               .agg(F.count(F.lit(1)).alias("updates"), F.min("rate").alias("min_rate"),
                    F.max("rate").alias("max_rate"), F.max("rate_time").alias("last_time")))
    from eventkit.sinks.files import write_csv
    write_csv(summary, out_path)
    return summary


CSV_RATES_SUMMARY_SQL = """
SELECT trim(currency) AS currency, COUNT(*) AS updates, MIN(rate) AS min_rate,
       MAX(rate) AS max_rate, MAX(rate_time) AS last_time
FROM currency_rates WHERE rate IS NOT NULL GROUP BY 1
"""


def payment_amount_casts(spark: SparkSession, base_dir: str, m: int = 7) -> DataFrame:
    """Cents, remainder with the dividend's sign, text forms and a narrowing decimal cast."""
    pay = _payments(spark, base_dir)
    cents = (F.col("t_amount") * 100).cast("bigint")
    return pay.select("t_id", "t_amount", cents.alias("cents"), (cents % F.lit(m)).alias("rem"),
                      F.col("t_amount").cast("string").alias("amount_text"),
                      F.col("t_amount").try_cast("decimal(5,2)").alias("amount_5_2"),
                      F.date_format("t_time", "yyyy-MM-dd HH:mm:ss.SSS").alias("time_text"))


PAYMENT_AMOUNT_CASTS_SQL = """
SELECT t_id, t_amount, CAST(t_amount * 100 AS BIGINT) AS cents,
       CAST(t_amount * 100 AS BIGINT) % 7 AS rem, CAST(t_amount AS VARCHAR) AS amount_text,
       TRY_CAST(t_amount AS DECIMAL(5,2)) AS amount_5_2,
       strftime(t_time, '%Y-%m-%d %H:%M:%S.%g') AS time_text
FROM payments
"""


def shopper_pages_by_key(spark: SparkSession, base_dir: str, city: str | None = None,
                         after: int | None = None, size: int = 100) -> DataFrame:
    """One key-ordered page of shoppers (of a city) after a key, with ``has_next``."""
    from eventkit.operators.ordering import page_by_key
    shop = _shoppers(spark, base_dir).select("customer_id", "name", "city")
    if city is not None:
        shop = shop.where(F.lower(F.trim("city")) == city.strip().lower())
    return page_by_key(shop, "customer_id", after, size)


SHOPPER_PAGES_BY_KEY_SQL = """
SELECT customer_id, name, city, (SELECT COUNT(*) FROM shoppers) > 100 AS has_next
FROM shoppers ORDER BY customer_id LIMIT 100
"""


def in_base_currency(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Each different payment with the rate of its ``currency`` when it was made, and its exact ``base_amount``.

    Currency names are compared without blanks around them.  Without a rate at that time both are null.
    """
    names = F.trim("currency")
    priced = joins.latest_before(payments.withColumn("currency", names).distinct(), rates.withColumn("currency", names),
                                 "currency", "t_time", "rate_time", "rate")
    return priced.withColumn("base_amount", (F.col("t_amount") * F.col("rate")).cast("decimal(20,6)"))

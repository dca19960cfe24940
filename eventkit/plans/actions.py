"""Jobs over the user clickstream (``action_log``) and its rule sets.

Events are first deduplicated on event_id.  A user's events are ordered by
action_ts, then event_id.  Region and action keys are trimmed and
lower-cased wherever a job groups by them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkit.functions.text import decode_url
from eventkit.operators import aggregates, rules, windows
from eventkit.operators.funnels import funnel
from eventkit.operators.membership import new_items
from eventkit.operators.ordered import running_sum, time_bucket, with_previous
from eventkit.session import fresh_dir, utc_session
from eventkit.sources.tables import action_events, read_table

USER_ORDER = ["action_ts", "event_id"]


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    utc_session(spark)
    return action_events(spark, base_dir)


def _keyed_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of known users with a non-null action, actions normalized, with the
    user's previous event."""
    ev = _events(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("action").isNotNull())
    ev = ev.select("user_id", "event_id", "action_ts",
                   aggregates.normalized_key("action").alias("act"))
    return with_previous(ev, ["user_id"], USER_ORDER, ["act", "event_id"],
                         time_bucket(F.col("action_ts")))


def _rule_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    r = read_table(spark, base_dir, "action_rules")
    return r.select("rule_version", "valid_from", "pattern_id",
                    aggregates.normalized_key("first_action").alias("first_action"),
                    aggregates.normalized_key("second_action").alias("second_action")).distinct()


def action_pair_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose (previous action, action) equals a fallback pair of the version in force."""
    ev = _keyed_actions(spark, base_dir).where(F.col("prev_event_id").isNotNull())
    rr = _rule_rows(spark, base_dir)
    ev = rules.version_at(ev, "action_ts", rr, how="left").withColumn(
        "rule_version", F.coalesce("rule_version", F.lit(0)).cast("long"))
    default = spark.createDataFrame([(0, 0, "a", "b")],
                                    "rule_version long, pattern_id long, first_action string, "
                                    "second_action string")
    fallback = (rr.where(F.col("pattern_id") == 0)
                .select("rule_version", "pattern_id", "first_action", "second_action")
                .unionByName(default).distinct())
    matched = ev.join(fallback, on=[ev["rule_version"] == fallback["rule_version"],
                                    ev["prev_act"] == fallback["first_action"],
                                    ev["act"] == fallback["second_action"]])
    return matched.select("user_id", "event_id", "action_ts", "prev_event_id",
                          ev["rule_version"], "first_action", "second_action")


ACTION_PAIR_ALERTS_SQL = """
WITH e AS (
  SELECT user_id, event_id, action_ts, lower(trim(action)) AS act
  FROM (SELECT DISTINCT * FROM action_log)
  WHERE user_id IS NOT NULL AND action IS NOT NULL),
p AS (
  SELECT *, LAG(act) OVER w AS prev_act, LAG(event_id) OVER w AS prev_event_id
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY action_ts, event_id)),
r AS (SELECT DISTINCT rule_version, valid_from, pattern_id,
             lower(trim(first_action)) AS first_action, lower(trim(second_action)) AS second_action
      FROM action_rules),
v AS (SELECT rule_version, MIN(valid_from) AS valid_from FROM r GROUP BY 1),
pv AS (
  SELECT p.*, COALESCE((SELECT rule_version FROM v WHERE v.valid_from <= p.action_ts
                        ORDER BY v.valid_from DESC LIMIT 1), 0) AS rule_version
  FROM p WHERE prev_event_id IS NOT NULL),
f AS (SELECT rule_version, first_action, second_action FROM r WHERE pattern_id = 0
      UNION SELECT 0, 'a', 'b')
SELECT pv.user_id, pv.event_id, pv.action_ts, pv.prev_event_id, pv.rule_version,
       f.first_action, f.second_action
FROM pv JOIN f ON f.rule_version = pv.rule_version AND f.first_action = pv.prev_act
              AND f.second_action = pv.act
"""


def user_rule_set_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose last two actions match the user's own rule of the version, else fallback 0."""
    ev = _keyed_actions(spark, base_dir).where(F.col("prev_event_id").isNotNull())
    rr = _rule_rows(spark, base_dir)
    ev = rules.version_at(ev, "action_ts", rr, how="inner")
    own = (rr.where(F.col("pattern_id") != 0)
           .select(F.col("rule_version").alias("_ov"), F.col("pattern_id").alias("_own"))
           .distinct())
    ev = ev.join(own, on=[F.col("rule_version") == F.col("_ov"),
                          F.col("user_id") == F.col("_own")], how="left")
    ev = ev.withColumn("_pattern", F.when(F.col("_own").isNotNull(), F.col("user_id"))
                       .otherwise(F.lit(0)).cast("long"))
    cand = rr.select(F.col("rule_version").alias("_cv"), "pattern_id",
                     F.col("first_action").alias("_cf"),
                     F.col("second_action").alias("_cs")).distinct()
    matched = ev.join(cand, on=[F.col("rule_version") == F.col("_cv"),
                                F.col("_pattern") == F.col("pattern_id"),
                                F.col("prev_act") == F.col("_cf"),
                                F.col("act") == F.col("_cs")])
    return matched.select("user_id", "event_id", "action_ts", "rule_version", "pattern_id")


USER_RULE_SET_ALERTS_SQL = """
WITH e AS (
  SELECT user_id, event_id, action_ts, lower(trim(action)) AS act
  FROM (SELECT DISTINCT * FROM action_log)
  WHERE user_id IS NOT NULL AND action IS NOT NULL),
p AS (
  SELECT *, LAG(act) OVER w AS prev_act, LAG(event_id) OVER w AS prev_event_id
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY action_ts, event_id)),
r AS (SELECT DISTINCT rule_version, valid_from, pattern_id,
             lower(trim(first_action)) AS first_action, lower(trim(second_action)) AS second_action
      FROM action_rules),
v AS (SELECT rule_version, MIN(valid_from) AS valid_from FROM r GROUP BY 1),
pv AS (
  SELECT * FROM (
    SELECT p.*, (SELECT rule_version FROM v WHERE v.valid_from <= p.action_ts
                 ORDER BY v.valid_from DESC LIMIT 1) AS rule_version
    FROM p WHERE prev_event_id IS NOT NULL) WHERE rule_version IS NOT NULL),
pe AS (
  SELECT pv.*, CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.rule_version = pv.rule_version
                                  AND r.pattern_id = pv.user_id)
                    THEN pv.user_id ELSE 0 END AS eff
  FROM pv)
SELECT DISTINCT pe.user_id, pe.event_id, pe.action_ts, pe.rule_version, r.pattern_id
FROM pe JOIN r ON r.rule_version = pe.rule_version AND r.pattern_id = pe.eff
              AND r.first_action = pe.prev_act AND r.second_action = pe.act
"""


def user_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 180) -> DataFrame:
    """Gap sessions per user: start, last event, end (last event + gap) and count."""
    ev = _events(spark, base_dir).where(F.col("user_id").isNotNull())
    return windows.sessionize(ev, ["user_id"], "action_ts", "event_id", gap_seconds).select(
        "user_id", "session_start", "last_event_ts", "session_end", "events")


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM action_log WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN LAG(action_ts) OVER w IS NULL
                       OR action_ts - LAG(action_ts) OVER w > INTERVAL 180 SECOND
                     THEN 1 ELSE 0 END AS brk
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY action_ts, event_id)),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY user_id ORDER BY action_ts, event_id
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, MIN(action_ts) AS session_start, MAX(action_ts) AS last_event_ts,
       MAX(action_ts) + INTERVAL 180 SECOND AS session_end, COUNT(*) AS events
FROM s GROUP BY user_id, sid
"""


def region_hop_counts(spark: SparkSession, base_dir: str, size: str = "50 seconds",
                      slide: str = "30 seconds") -> DataFrame:
    """Events and distinct users per region in sliding event-time windows."""
    ev = _events(spark, base_dir).withColumn("region_key", aggregates.normalized_key("region"))
    return (ev.groupBy("region_key", F.window("action_ts", size, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
            .select("region_key", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "events", "users"))


REGION_HOP_COUNTS_SQL = """
WITH e AS (SELECT lower(trim(region)) AS region_key, user_id, epoch_us(action_ts) AS us
           FROM (SELECT DISTINCT * FROM action_log)),
x AS (SELECT region_key, user_id, (us // 30000000) * 30000000 - k * 30000000 AS ws, us
      FROM e, (SELECT UNNEST([0, 1]) AS k) kk)
SELECT region_key, make_timestamp(ws) AS window_start, make_timestamp(ws + 50000000) AS window_end,
       COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM x WHERE us < ws + 50000000 GROUP BY region_key, ws
"""


def cumulative_daily_uv(spark: SparkSession, base_dir: str, step_seconds: int = 1,
                        size_seconds: int = 86400) -> DataFrame:
    """Cumulative windows per period: events and distinct users so far."""
    ev = _events(spark, base_dir)
    return windows.cumulate(ev, "action_ts", "user_id", step_seconds, size_seconds)


CUMULATIVE_DAILY_UV_SQL = """
WITH e AS (SELECT user_id, epoch_us(action_ts) AS us FROM (SELECT DISTINCT * FROM action_log)),
s AS (SELECT user_id, (us // 86400000000) AS d, (us % 86400000000) // 1000000 AS k FROM e),
per AS (SELECT d, k, COUNT(*) AS n FROM s GROUP BY 1, 2),
fu AS (SELECT d, k, COUNT(*) AS nu FROM (SELECT d, user_id, MIN(k) AS k FROM s
       WHERE user_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1, 2),
steps AS (SELECT d, UNNEST(range(MIN(k), 86400)) AS k FROM s GROUP BY d)
SELECT make_timestamp(steps.d * 86400000000) AS window_start,
       make_timestamp(steps.d * 86400000000 + (steps.k + 1) * 1000000) AS window_end,
       SUM(COALESCE(per.n, 0)) OVER w AS events, SUM(COALESCE(fu.nu, 0)) OVER w AS users
FROM steps LEFT JOIN per USING (d, k) LEFT JOIN fu USING (d, k)
WINDOW w AS (PARTITION BY steps.d ORDER BY steps.k ROWS UNBOUNDED PRECEDING)
"""


def user_count_windows(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per user, groups of ``n`` consecutive events; complete groups only."""
    ev = _events(spark, base_dir).where(F.col("user_id").isNotNull())
    return windows.count_window(ev, ["user_id"], USER_ORDER, "action_ts", n, "event_id",
                                "action")


USER_COUNT_WINDOWS_SQL = """
WITH e AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY action_ts, event_id) AS rn
           FROM (SELECT DISTINCT * FROM action_log) WHERE user_id IS NOT NULL)
SELECT user_id, (rn - 1) // 3 + 1 AS group_no,
       arg_min(event_id, rn) AS first_event_id, arg_max(event_id, rn) AS last_event_id,
       arg_min(action_ts, rn) AS first_ts, arg_max(action_ts, rn) AS last_ts,
       string_agg(COALESCE(action, 'null'), ',' ORDER BY rn) AS actions
FROM e GROUP BY 1, 2 HAVING COUNT(*) = 3
"""


def periodic_action_flush(spark: SparkSession, base_dir: str, every: str = "5 seconds") -> DataFrame:
    """Each user's actions buffered per arrival-time period and flushed as one ordered list."""
    ev = _events(spark, base_dir).where(F.col("user_id").isNotNull())
    grouped = ev.groupBy("user_id", F.window("arrival_ts", every).alias("w")).agg(
        F.sort_array(F.collect_list(F.struct("arrival_ts", "event_id", "action"))).alias("_s"))
    return grouped.select("user_id", F.col("w.start").alias("flush_start"),
                          F.col("w.end").alias("flush_end"),
                          F.transform("_s", lambda x: x["action"]).alias("actions"))


PERIODIC_ACTION_FLUSH_SQL = """
SELECT user_id, make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000) AS flush_start,
       make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000 + 5000000) AS flush_end,
       list(action ORDER BY arrival_ts, event_id) AS actions
FROM (SELECT DISTINCT * FROM action_log) WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
"""


def local_day_counts(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Events, users and first/last time per calendar day in ``zone``."""
    ev = _events(spark, base_dir)
    day = F.to_date(F.from_utc_timestamp("action_ts", zone)).alias("local_day")
    return ev.groupBy(day).agg(F.count(F.lit(1)).alias("events"),
                               F.count_distinct("user_id").alias("users"),
                               F.min("action_ts").alias("first_ts"),
                               F.max("action_ts").alias("last_ts"))


LOCAL_DAY_COUNTS_SQL = """
SELECT CAST(action_ts AS DATE) AS local_day, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users,
       MIN(action_ts) AS first_ts, MAX(action_ts) AS last_ts
FROM (SELECT DISTINCT * FROM action_log) GROUP BY 1
"""


def window_pv_uv_approx(spark: SparkSession, base_dir: str, size: str = "5 seconds",
                        rsd: float = 0.01) -> DataFrame:
    """Page views and approximate distinct users per region and event-time window.

    The users of a window are kept in a HyperLogLog sketch with a relative error of ``rsd``, which
    takes a few bytes per user until a window has thousands.
    """
    precision = math.ceil(2 * math.log2(1.04 / rsd))
    ev = _events(spark, base_dir).withColumn("region_key", aggregates.normalized_key("region"))
    return (ev.groupBy("region_key", F.window("action_ts", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).alias("uv"))
            .select("region_key", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "pv", "uv"))


def bloom_running_distinct(spark: SparkSession, base_dir: str,
                           capacity: int = 1_000_000) -> DataFrame:
    """Per region, the running number of users not seen before, emitted for every event.

    A Bloom filter for ``capacity`` users per region tells whether a user is new, so the count can
    only be too low.  Only a user's first event of each hour is looked up; the running
    count is spread by time, so no region is scanned in one task.
    """
    ev = (_events(spark, base_dir).where(F.col("user_id").isNotNull())
          .select(aggregates.normalized_key("region").alias("region_key"),
                  "event_id", "user_id", "action_ts"))
    firsts = (ev.groupBy("region_key", "user_id", time_bucket(F.col("action_ts"), 3600))
              .agg(F.min(F.struct("action_ts", "event_id")).alias("_first")))
    new = new_items(firsts, "region_key", "user_id", [F.col("_first")], capacity)
    marked = ev.join(new.select(F.col("_first.event_id").alias("_new_event")), F.col("event_id") == F.col("_new_event"), "left")
    marked = marked.withColumn("_new", F.col("_new_event").isNotNull().cast("int"))
    counted = running_sum(marked, ["region_key"], [F.col("action_ts"), F.col("event_id")],
                          F.col("_new"), "running_users", time_bucket(F.col("action_ts")))
    return counted.select("region_key", "event_id", "user_id",
                          F.col("running_users").cast("long").alias("running_users"))


BLOOM_RUNNING_DISTINCT_SQL = """
WITH e AS (SELECT lower(trim(region)) AS region_key, event_id, user_id, action_ts
           FROM (SELECT DISTINCT * FROM action_log) WHERE user_id IS NOT NULL),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY region_key, user_id
                                   ORDER BY action_ts, event_id) = 1 AS is_new FROM e)
SELECT region_key, event_id, user_id,
       SUM(CASE WHEN is_new THEN 1 ELSE 0 END) OVER (PARTITION BY region_key
           ORDER BY action_ts, event_id ROWS UNBOUNDED PRECEDING) AS running_users
FROM f
"""


def count_with_ttl(spark: SparkSession, base_dir: str, ttl_seconds: int = 86400) -> DataFrame:
    """Running count of a user's views of a page, restarting after ``ttl`` without a view.

    Restarts come from the previous view.  The count is the view's position
    minus the position of the latest restart, both running aggregates salted
    by hour, so a page that one user views without end spreads over tasks.
    """
    ev = (_events(spark, base_dir).where(F.col("user_id").isNotNull())
          .select("user_id", "page", "event_id", "action_ts"))
    keys = ["user_id", "page"]
    bucket = time_bucket(F.col("action_ts"), 3600)
    prev = with_previous(ev, keys, USER_ORDER, ["action_ts"], bucket)
    restart = (F.col("prev_action_ts").isNull() |
               (F.unix_micros("action_ts") - F.unix_micros("prev_action_ts")
                > F.lit(ttl_seconds * 1_000_000)))
    marked = prev.withColumn("_restart", F.when(restart, 1).otherwise(0))
    order = [F.col("action_ts"), F.col("event_id")]
    numbered = running_sum(marked, keys, order, F.lit(1), "_pos", bucket)
    islands = running_sum(numbered, keys, order, F.when(F.col("_restart") == 1, F.col("_pos")),
                          "_start", bucket, agg="max")
    count = F.col("_pos") - F.col("_start") + 1
    return islands.select("user_id", "page", "event_id", "action_ts",
                          count.cast("long").alias("running_count"))


COUNT_WITH_TTL_SQL = """
WITH e AS (SELECT user_id, page, event_id, action_ts FROM (SELECT DISTINCT * FROM action_log)
           WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN LAG(action_ts) OVER w IS NULL
                       OR action_ts - LAG(action_ts) OVER w > INTERVAL 86400 SECOND
                     THEN 1 ELSE 0 END AS rs
      FROM e WINDOW w AS (PARTITION BY user_id, page ORDER BY action_ts, event_id)),
i AS (SELECT *, SUM(rs) OVER (PARTITION BY user_id, page ORDER BY action_ts, event_id
                              ROWS UNBOUNDED PRECEDING) AS isl FROM g)
SELECT user_id, page, event_id, action_ts,
       ROW_NUMBER() OVER (PARTITION BY user_id, page, isl ORDER BY action_ts, event_id)
         AS running_count
FROM i
"""


def _region_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return _events(spark, base_dir).select(
        aggregates.normalized_key("region").alias("region_key"),
        F.to_date("action_ts").alias("day"), "user_id")


def store_daily_users(spark: SparkSession, base_dir: str) -> str:
    """Write each region's users of each UTC day as bitmaps that merge over days; returns the folder."""
    path = fresh_dir(spark, "daily-users")
    aggregates.bitmap_sketches(_region_days(spark, base_dir), ["region_key", "day"], "user_id").write.parquet(path)
    return path


def weekly_active_users(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Distinct users per region of the ``days`` days that end with each day, from stored daily sets."""
    sets = spark.read.parquet(store_daily_users(spark, base_dir))
    daily = aggregates.bitmap_count_distinct(sets, ["region_key", "day"])
    # each day's set counts for every period that holds the day
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    period = aggregates.bitmap_count_distinct(sets.withColumn("day", ends), ["region_key", "day"])
    same = F.col("d.region_key").eqNullSafe(F.col("p.region_key")) & (F.col("d.day") == F.col("p.day"))
    return daily.alias("d").join(period.alias("p"), same).select(
        "d.region_key", "d.day", F.col("d.users").cast("long").alias("daily_users"), F.col("p.users").cast("long").alias("period_users"))


WEEKLY_ACTIVE_USERS_SQL = """
WITH e AS (SELECT DISTINCT lower(trim(region)) AS region_key, CAST(action_ts AS DATE) AS day, user_id FROM action_log),
d AS (SELECT region_key, day, COUNT(DISTINCT user_id) AS daily_users FROM e GROUP BY 1, 2)
SELECT d.region_key, d.day, daily_users, COUNT(DISTINCT user_id) AS period_users
FROM d JOIN e ON e.region_key IS NOT DISTINCT FROM d.region_key AND e.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
"""


def bitmap_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users and events per region and UTC day, from mergeable bitmaps."""
    sets = store_daily_users(spark, base_dir)
    return aggregates.bitmap_count_distinct(spark.read.parquet(sets), ["region_key", "day"]).select(
        "region_key", "day", F.col("users").cast("long").alias("users"),
        F.col("events").cast("long").alias("events"))


BITMAP_DISTINCT_USERS_SQL = """
SELECT lower(trim(region)) AS region_key, CAST(action_ts AS DATE) AS day,
       COUNT(DISTINCT user_id) AS users, COUNT(*) AS events
FROM (SELECT DISTINCT * FROM action_log) GROUP BY 1, 2
"""


def hll_distinct_users(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per region and UTC day from HyperLogLog sketches."""
    path = fresh_dir(spark, "daily-user-sketches")
    aggregates.hll_sketches(_region_days(spark, base_dir), ["region_key", "day"], "user_id", lg_k).write.parquet(path)
    return aggregates.hll_estimate(spark.read.parquet(path), ["region_key", "day"]).select(
        "region_key", "day", F.col("events").cast("long").alias("events"),
        F.col("users").cast("long").alias("users"))


def exact_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users and events per normalized action over the whole log."""
    ev = _events(spark, base_dir).withColumn("action_key", aggregates.normalized_key("action"))
    return aggregates.exact_distinct(ev, ["action_key"], "user_id", "users", "events")


EXACT_DISTINCT_USERS_SQL = """
SELECT lower(trim(action)) AS action_key, COUNT(DISTINCT user_id) AS users, COUNT(*) AS events
FROM (SELECT DISTINCT * FROM action_log) GROUP BY 1
"""


SNOWFLAKE_EPOCH_MS = 1480166465731


def assign_snowflake_ids(spark: SparkSession, base_dir: str, datacenter: int = 1,
                         worker: int = 1) -> DataFrame:
    """Time-ordered 64-bit ids: ms since a fixed epoch, datacenter, worker, sequence."""
    from eventkit.operators.transforms import snowflake_ids
    ev = _events(spark, base_dir).select("event_id", "action_ts")
    return snowflake_ids(ev, "action_ts", "event_id", datacenter, worker,
                         SNOWFLAKE_EPOCH_MS).select("event_id", "action_ts", "snow_id")


ASSIGN_SNOWFLAKE_IDS_SQL = """
WITH e AS (SELECT DISTINCT event_id, action_ts, epoch_ms(action_ts) AS ms FROM action_log)
SELECT event_id, action_ts,
       (ms - 1480166465731) * 4194304 + 1 * 131072 + 1 * 4096
       + ROW_NUMBER() OVER (PARTITION BY ms ORDER BY event_id) - 1 AS snow_id
FROM e
"""


def decode_page_urls(spark: SparkSession, base_dir: str, times: int = 2,
                     charset: str = "UTF-8") -> DataFrame:
    """Each distinct page percent-decoded ``times`` times; malformed input gives null."""
    pages = read_table(spark, base_dir, "action_log").select("page").distinct()
    return pages.select("page", decode_url(F.col("page"), charset, times).alias("decoded"))


def time_of_day_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nanoseconds since UTC midnight and a JSON record with the time at nanosecond precision."""
    from eventkit.functions.times import nanos_of_day, time_text_nanos
    ev = _events(spark, base_dir).select("event_id", "action_ts")
    json = F.concat(F.lit('{"event_id":'), F.col("event_id").cast("string"), F.lit(',"t":"'),
                    time_text_nanos(F.col("action_ts")), F.lit('"}'))
    return ev.select("event_id", nanos_of_day(F.col("action_ts")).alias("nanos_of_day"),
                     json.alias("json"))


TIME_OF_DAY_JSON_SQL = """
SELECT DISTINCT event_id, (epoch_us(action_ts) % 86400000000) * 1000 AS nanos_of_day,
       '{"event_id":' || event_id || ',"t":"' || strftime(action_ts, '%H:%M:%S') || '.'
       || lpad(CAST((epoch_us(action_ts) % 1000000) * 1000 AS VARCHAR), 9, '0') || '"}' AS json
FROM action_log
"""


def concat_user_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's actions in time order concatenated without separator (null as 'null')."""
    from eventkit.operators.udfs import concat_agg
    ev = _events(spark, base_dir).where(F.col("user_id").isNotNull())
    return concat_agg(ev, ["user_id"], "action", USER_ORDER, "action_ts").withColumnRenamed(
        "concatenated", "actions")


CONCAT_USER_ACTIONS_SQL = """
SELECT user_id, string_agg(COALESCE(action, 'null'), '' ORDER BY action_ts, event_id) AS actions
FROM (SELECT DISTINCT * FROM action_log) WHERE user_id IS NOT NULL GROUP BY 1
"""


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """For users first seen on the same day, how many have an event on each later day."""
    utc_session(spark)
    log = read_table(spark, base_dir, "action_log").where("user_id IS NOT NULL")
    days = log.select("user_id", F.to_date("action_ts").alias("day")).distinct()
    seen = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    active = (seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after"))
              .agg(F.count("*").alias("active_users")))
    # on day 0 every user of the cohort is active
    cohort = F.max("active_users").over(Window.partitionBy("first_day"))
    return active.select("first_day", "days_after", cohort.alias("cohort_users"), "active_users")


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(action_ts AS DATE) AS day FROM action_log WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(day) AS first_day FROM d GROUP BY user_id),
c AS (SELECT first_day, COUNT(*) AS cohort_users FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INT), cohort_users, COUNT(*)
FROM d JOIN f USING (user_id) JOIN c USING (first_day) GROUP BY ALL
"""


def action_funnel(spark: SparkSession, base_dir: str, steps: tuple[str, ...] = ("a", "b", "c"), within_minutes: int = 30) -> DataFrame:
    """Per UTC day, how many users get to each step of a series of actions."""
    ev = _events(spark, base_dir).where("user_id IS NOT NULL").withColumn("act", aggregates.normalized_key("action"))
    reached = funnel(ev, "user_id", "action_ts", "event_id", "act", [s.strip(" ").lower() for s in steps], within_minutes * 60)
    return reached.select("day", "step", F.element_at(F.lit(list(steps)), F.col("step")).alias("action"), "users")


ACTION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_id, action_ts AS t, lower(trim(action)) AS act FROM action_log WHERE user_id IS NOT NULL),
a AS (SELECT user_id, event_id, t, CAST(t AS DATE) AS day FROM e WHERE act = 'a'),
b AS (SELECT a.user_id, a.day, a.t AS first_t, e.t, e.event_id FROM a JOIN e ON e.user_id = a.user_id AND act = 'b'
      AND (e.t, e.event_id) > (a.t, a.event_id) AND e.t <= a.t + INTERVAL 30 MINUTE),
c AS (SELECT b.user_id, b.day FROM b JOIN e ON e.user_id = b.user_id AND act = 'c'
      AND (e.t, e.event_id) > (b.t, b.event_id) AND e.t <= b.first_t + INTERVAL 30 MINUTE),
r AS (SELECT day, 1 AS step, user_id FROM a UNION SELECT day, 2, user_id FROM b UNION SELECT day, 3, user_id FROM c)
SELECT d.day, s.step, s.action, COUNT(r.user_id) AS users
FROM (SELECT DISTINCT day FROM a) d CROSS JOIN (VALUES (1, 'a'), (2, 'b'), (3, 'c')) s(step, action)
LEFT JOIN r ON r.day = d.day AND r.step = s.step GROUP BY ALL
"""

"""Jobs over the broker dump (``raw_messages``): one topic each.

Messages are deduplicated on (topic, kpartition, koffset) after the topic
filter, which is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.functions.text import java_split, utf16_units
from eventkit.operators import udfs
from eventkit.operators.cells import merge_cell_changes, number_versions
from eventkit.operators.changelog import version_history
from eventkit.operators.transforms import tag_lines
from eventkit.session import fresh_dir, utc_session
from eventkit.sources import messages as decode
from eventkit.sources.tables import topic_messages

def _topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    utc_session(spark)
    return topic_messages(spark, base_dir, topic)


APP_START_SCHEMA = "devImei STRING, devOs STRING, productId STRING, startType BIGINT, ts BIGINT"


def activation_counts_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """First app starts per minute by OS, product and known-device hit."""
    starts = _topic(spark, base_dir, "app_start")
    ev = starts.select(F.from_json("payload", APP_START_SCHEMA).alias("e")).select("e.*")
    ev = ev.where(F.col("devImei").isNotNull() & F.col("devOs").isNotNull() &
                  F.col("productId").isNotNull() & F.col("startType").isNotNull() &
                  F.col("ts").isNotNull() & (F.col("startType") == 1))
    os_l = F.lower("devOs")
    digest = F.md5(F.col("devImei"))
    key = (F.when(os_l == "android", F.concat(F.lower(digest), F.lit("_"), F.col("productId")))
           .when(os_l == "ios", F.concat(F.upper(digest), F.lit("_"), F.col("productId")))
           .otherwise(F.lit("default")))
    ev = ev.select(F.date_trunc("minute", F.timestamp_millis("ts")).alias("minute_start"),
                   os_l.alias("os"), F.col("productId").alias("product_id"), key.alias("_key"))
    known = (_topic(spark, base_dir, "device_keys").where(F.col("msg_key").isNotNull())
             .select(F.col("msg_key").alias("_known")).distinct())
    hit = ev.join(known, F.col("_key") == F.col("_known"), "left").withColumn(
        "hit", F.col("_known").isNotNull())
    return (hit.groupBy("minute_start", "os", "product_id", "hit")
            .agg(F.count(F.lit(1)).alias("starts")))


ACTIVATION_COUNTS_PER_MINUTE_SQL = """
WITH m AS (SELECT DISTINCT kpartition, koffset, payload FROM raw_messages WHERE topic = 'app_start'),
e AS (SELECT json_extract_string(payload, '$.devImei') AS imei,
             json_extract_string(payload, '$.devOs') AS os,
             json_extract_string(payload, '$.productId') AS pid,
             TRY_CAST(json_extract(payload, '$.startType') AS BIGINT) AS st,
             TRY_CAST(json_extract(payload, '$.ts') AS BIGINT) AS ts
      FROM m WHERE json_valid(payload) AND left(trim(payload), 1) = '{'),
k AS (SELECT *, CASE WHEN lower(os) = 'android' THEN lower(md5(imei)) || '_' || pid
                     WHEN lower(os) = 'ios' THEN upper(md5(imei)) || '_' || pid
                     ELSE 'default' END AS key
      FROM e WHERE imei IS NOT NULL AND os IS NOT NULL AND pid IS NOT NULL AND st = 1
                   AND ts IS NOT NULL)
SELECT make_timestamp((ts // 60000) * 60000000) AS minute_start, lower(os) AS os, pid AS product_id,
       key IN (SELECT msg_key FROM raw_messages WHERE topic = 'device_keys'
               AND msg_key IS NOT NULL) AS hit,
       COUNT(*) AS starts
FROM k GROUP BY 1, 2, 3, 4
"""


def _cdc_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    msgs = _topic(spark, base_dir, "products_binlog").select("kpartition", "koffset", "payload")
    return decode.decode_cdc(msgs, "payload")


def products_cdc_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed change rows from the product binlog; malformed events are quarantined."""
    good, bad = _cdc_rows(spark, base_dir)
    bad.write.mode("errorifexists").parquet(fresh_dir(spark, "products-binlog-quarantine"))
    return good


def products_cdc_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """The products table after applying all inserts, updates and deletes in order."""
    good, _ = _cdc_rows(spark, base_dir)
    applied = good.where((F.col("op") != "-U") & F.col("id").isNotNull())
    last = applied.groupBy("id").agg(
        F.max_by(F.struct("op", "name", "description", "weight"),
                 F.struct("kpartition", "koffset", "pos")).alias("_l"))
    mirror = last.where(F.col("_l.op") != "-D").select(
        "id", F.col("_l.name").alias("name"), F.col("_l.description").alias("description"),
        F.col("_l.weight").alias("weight"))
    path = fresh_dir(spark, "products-mirror")
    mirror.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every product with the time it was valid; malformed events are quarantined."""
    msgs = _topic(spark, base_dir, "products_binlog").select("kpartition", "koffset", "msg_ts", "payload")
    good, bad = decode.decode_cdc(msgs, "payload")
    bad.write.mode("errorifexists").parquet(fresh_dir(spark, "product-history-quarantine"))
    stretch = F.shiftleft(F.col("kpartition").cast("long"), 40) + F.floor(F.col("koffset") / 10_000)
    return version_history(good, "id", ["kpartition", "koffset", "pos"], stretch, "msg_ts",
                           ["name", "description", "weight"])


def parse_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide-column put lines to one row per cell; bad lines are quarantined whole."""
    msgs = _topic(spark, base_dir, "cell_puts").select("kpartition", "koffset", "payload")
    good, bad = decode.parse_cells(msgs)
    bad.write.mode("errorifexists").parquet(fresh_dir(spark, "cell-puts-quarantine"))
    return good


def _cell_puts(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = _topic(spark, base_dir, "cell_puts").select("kpartition", "koffset", "msg_ts",
                                                       "payload")
    good, _ = decode.parse_cells(msgs)
    return good


def apply_cells_snapshot(spark: SparkSession, base_dir: str, max_versions: int = 1) -> DataFrame:
    """A new wide-column snapshot keeping the newest ``max_versions`` of each cell."""
    from eventkit.operators.cells import apply_cells
    puts = _cell_puts(spark, base_dir).withColumnRenamed("msg_ts", "version")
    snap = apply_cells(puts, max_versions)
    path = fresh_dir(spark, "cells-snapshot")
    snap.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_cells_range(spark: SparkSession, base_dir: str, start_key: str = "",
                     stop_key: str | None = None, versions: int = 1) -> DataFrame:
    """Cells of row keys in [start_key, stop_key) with up to ``versions`` versions each."""
    from eventkit.operators.cells import read_cells
    snap = apply_cells_snapshot(spark, base_dir, max(versions, 1))
    return read_cells(snap, start_key, stop_key, versions)


def merge_cell_messages(spark: SparkSession, puts: DataFrame, deletes: DataFrame, snapshot: str | None = None,
                        max_versions: int = 1) -> str:
    """Apply put lines and row deletes to a snapshot folder and write a new one; returns its path.

    ``puts`` are messages with ``payload`` lines, of which bad ones are rejected whole; ``deletes`` has
    ``row_key`` and ``version``.  The old snapshot stays as it is.
    """
    utc_session(spark)
    lines, _ = decode.parse_cells(puts.select("kpartition", "koffset", F.col("msg_ts").alias("version"), "payload"))
    old = [spark.read.parquet(f"{snapshot}/{part}") for part in ("cells", "deleted_rows")] if snapshot else [None, None]
    cells, deleted_rows = merge_cell_changes(lines, deletes, *old, max_versions=max_versions)
    path = fresh_dir(spark, "cells-snapshot")
    cells.write.parquet(f"{path}/cells")
    deleted_rows.write.parquet(f"{path}/deleted_rows")
    return path


def snapshot_cells(spark: SparkSession, snapshot: str) -> DataFrame:
    """The cells of a merged snapshot folder with their version numbers."""
    return number_versions(spark.read.parquet(f"{snapshot}/cells"))


ALERT_SCHEMA = "id BIGINT, data STRING, priority STRING"
ROUTES = {"critical": "CRITICAL", "major": "MAJOR", "minor": "MINOR"}


def split_alerts_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route each alert to the output of its priority; write critical and major, keep errors apart."""
    msgs = _topic(spark, base_dir, "alerts_json")
    ok = decode.json_is_valid(F.col("payload"))
    ev = msgs.select("kpartition", "koffset", F.when(ok, F.from_json("payload", ALERT_SCHEMA))
                     .alias("a"))
    route = F.lit("error")
    for name, value in reversed(list(ROUTES.items())):
        route = F.when(F.col("a.priority") == value, F.lit(name)).otherwise(route)
    routed = ev.select("kpartition", "koffset", F.col("a.id").alias("id"),
                       F.col("a.data").alias("data"), F.col("a.priority").alias("priority"),
                       route.alias("route"))
    out = fresh_dir(spark, "alerts-by-priority")
    (routed.where(F.col("route").isin("critical", "major"))
     .write.mode("errorifexists").partitionBy("route").parquet(out))
    routed.where(F.col("route") == "error").write.mode("errorifexists").parquet(
        fresh_dir(spark, "alerts-unrouted"))
    return routed


SPLIT_ALERTS_BY_PRIORITY_SQL = """
WITH m AS (SELECT DISTINCT kpartition, koffset, payload FROM raw_messages WHERE topic = 'alerts_json'),
d AS (SELECT kpartition, koffset,
             CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract(payload, '$.id') AS BIGINT) END AS id,
             CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.data') END AS data,
             CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.priority') END AS priority
      FROM m)
SELECT *, CASE priority WHEN 'CRITICAL' THEN 'critical' WHEN 'MAJOR' THEN 'major'
                        WHEN 'MINOR' THEN 'minor' ELSE 'error' END AS route
FROM d
"""


def tag_log_lines(spark: SparkSession, base_dir: str, host: str | None = None,
                  app: str | None = None, file: str | None = None) -> DataFrame:
    """Every non-null log line prefixed as host|app|file|line (unset parts as UNKNOW)."""
    msgs = _topic(spark, base_dir, "app_logs").select("kpartition", "koffset", "payload")
    return tag_lines(msgs, "payload", host, app, file).select("kpartition", "koffset", "tagged")


TAG_LOG_LINES_SQL = """
SELECT DISTINCT kpartition, koffset, 'UNKNOW|UNKNOW|UNKNOW|' || payload AS tagged
FROM raw_messages WHERE topic = 'app_logs' AND payload IS NOT NULL
"""


def parse_action_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``user_id,action`` lines to typed rows; wrong field counts and bad ids are quarantined."""
    msgs = _topic(spark, base_dir, "action_lines").select("kpartition", "koffset", "payload")
    good, bad = decode.parse_delimited(msgs, "payload", ",", ["user_id", "action"],
                                       ["bigint", "string"], {"user_id": decode.LONG_TEXT})
    bad.write.mode("errorifexists").parquet(fresh_dir(spark, "action-lines-quarantine"))
    return good


LOG_LEVEL = r"\b(INFO|WARN|ERROR|DEBUG)\b"
LOG_SERVICE = r"\[([a-z]+)\]"
LOG_PIECES = r"\s*\|\s*|\s+-\s+"


def log_line_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regular-expression built-ins over log lines."""
    msgs = _topic(spark, base_dir, "app_logs")
    p = F.col("payload")
    return msgs.select(
        "kpartition", "koffset", p.rlike("ERROR|WARN").alias("is_alarm"),
        F.regexp_extract(p, LOG_LEVEL, 1).alias("level"),
        F.regexp_extract(p, LOG_SERVICE, 1).alias("service"),
        F.regexp_replace(p, "[0-9]+", "#").alias("masked"),
        F.regexp_extract_all(p, F.lit("[0-9]+"), 0).alias("numbers"),
        F.split(p, LOG_PIECES, -1).alias("pieces"))


LOG_LINE_REGEX_SQL = r"""
SELECT DISTINCT kpartition, koffset, regexp_matches(payload, 'ERROR|WARN') AS is_alarm,
       regexp_extract(payload, '\b(INFO|WARN|ERROR|DEBUG)\b', 1) AS level,
       regexp_extract(payload, '\[([a-z]+)\]', 1) AS service,
       regexp_replace(payload, '[0-9]+', '#', 'g') AS masked,
       regexp_extract_all(payload, '[0-9]+') AS numbers,
       string_split_regex(payload, '\s*\|\s*|\s+-\s+') AS pieces
FROM raw_messages WHERE topic = 'app_logs'
"""

JAVA_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def log_word_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over log lines split at single whitespace characters, case kept.

    The number of lines read and of words produced are reported as observed
    metrics of the job.
    """
    msgs = _topic(spark, base_dir, "app_logs").where(F.col("payload").isNotNull())
    lines = msgs.observe("log_lines", F.count(F.lit(1)).alias("lines_read"))
    words = lines.select(F.explode(java_split(F.col("payload"), JAVA_WHITESPACE)).alias("word"))
    words = words.observe("log_words", F.count(F.lit(1)).alias("words"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def error_lines_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines containing ERROR as JSON messages on an output topic (a folder here)."""
    from eventkit.sinks.topics import write_topic
    msgs = _topic(spark, base_dir, "app_logs").where(F.col("payload").contains("ERROR"))
    out = msgs.select(F.col("msg_key").alias("key"),
                      F.to_json(F.struct("kpartition", "koffset",
                                         F.col("payload").alias("line"))).alias("value"))
    path = fresh_dir(spark, "error-lines-topic")
    write_topic(out, path)
    return spark.read.parquet(path)


PEOPLE_FIELDS = ["id", "name", "age"]


def _people(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    msgs = _topic(spark, base_dir, "people_csv").select("kpartition", "koffset", "payload")
    parts = F.split(F.col("payload"), ",", -1)
    staged = msgs.withColumn("_p", parts)
    ok = ((F.size("_p") == 3) & F.get("_p", 0).rlike(decode.LONG_TEXT) &
          F.get("_p", 2).rlike(decode.LONG_TEXT))
    typed = F.from_csv(F.col("payload"), "id BIGINT, name STRING, age BIGINT")
    staged = staged.withColumn("_ok", F.coalesce(ok, F.lit(False))).withColumn("_r", typed)
    good = staged.where(F.col("_ok") & F.col("_r.id").isNotNull() & F.col("_r.age").isNotNull())
    bad = staged.where(~(F.col("_ok") & F.col("_r.id").isNotNull() & F.col("_r.age").isNotNull()))
    return (good.select("kpartition", "koffset", "_r.*"),
            bad.select("kpartition", "koffset", "payload"))


def people_top2_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person id, the two largest ages with rank; a missing second is Long.MinValue."""
    good, bad = _people(spark, base_dir)
    bad.write.mode("errorifexists").parquet(fresh_dir(spark, "people-quarantine"))
    return udfs.top2(good, ["id"], "age").select("id", "rank", "age")


PEOPLE_TOP2_AGES_SQL = """
WITH m AS (SELECT DISTINCT kpartition, koffset, payload FROM raw_messages WHERE topic = 'people_csv'),
p AS (SELECT CAST(split_part(payload, ',', 1) AS BIGINT) AS id,
             CAST(split_part(payload, ',', 3) AS BIGINT) AS age
      FROM m WHERE len(string_split(payload, ',')) = 3
        AND regexp_full_match(split_part(payload, ',', 1), '-?[0-9]+')
        AND regexp_full_match(split_part(payload, ',', 3), '-?[0-9]+')),
r AS (SELECT id, age, ROW_NUMBER() OVER (PARTITION BY id ORDER BY age DESC) AS rank FROM p),
ids AS (SELECT DISTINCT id FROM p)
SELECT ids.id, k.rank, COALESCE(r.age, -9223372036854775808) AS age
FROM ids CROSS JOIN (SELECT UNNEST([1, 2]) AS rank) k
LEFT JOIN r ON r.id = ids.id AND r.rank = k.rank
"""


def split_words_with_length(spark: SparkSession, base_dir: str, sep: str = ":") -> DataFrame:
    """People names split at ``sep`` (Java rules) into (pos, word, UTF-16 length) rows."""
    msgs = _topic(spark, base_dir, "people_csv").select("kpartition", "koffset", "payload")
    fields = java_split(F.col("payload"), ",")
    named = msgs.where(F.size(fields) >= 2).withColumn("_name", F.get(fields, 1))
    return (named.select("kpartition", "koffset",
                         F.posexplode(java_split(F.col("_name"), sep)).alias("pos", "word"))
            .select("kpartition", "koffset", F.col("pos").cast("int"), "word",
                    F.size(utf16_units(F.col("word"))).cast("int").alias("length")))


def split_name_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """``name#age`` text to one typed row; texts without a usable age give none (counted)."""
    msgs = _topic(spark, base_dir, "name_age").select("kpartition", "koffset", "payload")
    parts = java_split(F.col("payload"), "#")
    staged = msgs.withColumn("_p", parts).withColumn(
        "_age", F.when(F.get("_p", 1).rlike(decode.INTEGER_TEXT), F.get("_p", 1).try_cast("int")))
    ok = (F.size("_p") >= 2) & F.col("_age").isNotNull()
    staged = staged.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    staged = staged.observe("name_age_rows", F.sum(F.when(~F.col("_ok"), 1).otherwise(0))
                            .alias("without_row"))
    return staged.where("_ok").select("kpartition", "koffset", F.get("_p", 0).alias("name"),
                                      F.col("_age").alias("age"))


def json_path_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values by JSON path from app-start messages; containers as compact JSON text."""
    msgs = _topic(spark, base_dir, "app_start")
    p = F.col("payload")
    return msgs.select("kpartition", "koffset", decode.json_path(p, "$.devOs").alias("os"),
                       decode.json_path(p, "$.ext.net.type").alias("net_type"),
                       decode.json_path(p, "$.ext.tags[0]").alias("first_tag"),
                       decode.json_path(p, "$.ext.tags").alias("tags"))


DEFAULT_PATHS = ["devImei", "devOs", "productId", "startType", "ext.net.rtt"]


def json_paths_multi(spark: SparkSession, base_dir: str,
                     paths: list[str] | None = None) -> DataFrame:
    """Several JSON paths per message into one array; empty for invalid JSON."""
    msgs = _topic(spark, base_dir, "app_start")
    return msgs.select("kpartition", "koffset",
                       decode.json_paths(F.col("payload"), paths or DEFAULT_PATHS).alias("vals"))

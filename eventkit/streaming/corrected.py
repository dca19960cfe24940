"""Streams whose written output is corrected when late rows change it.

Output tables are logs of changes: a row with ``change`` 1 adds a result, one with -1 withdraws
it, and ``current_rows`` gives what stands.  Each micro-batch appends its changes under its own
``batch`` number and derives them only from earlier batches and its own rows.  A batch that is
repeated after a failure finds what it wrote before and adds only the rest, so stops and
resumes neither lose nor repeat anything.  Nothing written is ever changed or removed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkit.operators.patterns import hot_streak_once
from eventkit.streaming.runner import run, write_batches

READINGS = "device_id BIGINT, reading_ts TIMESTAMP, temperature BIGINT, arrival_ts TIMESTAMP, src_partition INT, src_offset BIGINT"
ALERTS = "device_id BIGINT, reading_ts TIMESTAMP, temperature BIGINT, src_partition INT, src_offset BIGINT, first_hot_ts TIMESTAMP"
SESSIONS = "user_id BIGINT, session_start TIMESTAMP, last_event_ts TIMESTAMP, events BIGINT"
SALES = "area_id STRING, gds_id STRING, minute BIGINT, amount DOUBLE"
LISTS = "list_ts TIMESTAMP_NTZ, area_id STRING, rank INT, gds_id STRING, total_amount DOUBLE"


class BatchTable:
    """A table with a partition for each micro-batch that added rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str, identity: Sequence[str]):
        self.spark, self.path, self.schema, self.identity = spark, path, f"{schema}, batch BIGINT", list(identity)
        spark.createDataFrame([], self.schema).write.mode("append").partitionBy("batch").parquet(path)

    def rows(self, spark: SparkSession | None = None) -> DataFrame:
        return (spark or self.spark).read.schema(self.schema).parquet(self.path)

    def batch(self, n: int) -> DataFrame:
        return self.rows().where(F.col("batch") == n)

    def append_once(self, df: DataFrame, batch: int) -> None:
        """Add the rows of ``df`` that this batch has not written yet."""
        written = self.rows(df.sparkSession).where(F.col("batch") == batch).select(self.identity)
        new = df.join(written, self.identity, "left_anti").withColumn("batch", F.lit(batch).cast("long"))
        new.write.mode("append").partitionBy("batch").parquet(self.path)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def current_rows(log: DataFrame, schema: str) -> DataFrame:
    """Rows of a log of changes that stand: added more often than withdrawn."""
    return log.groupBy(*_names(schema)).agg(F.sum("change").alias("change")).where("change > 0").drop("change")


def _changes(before: DataFrame, after: DataFrame, schema: str) -> DataFrame:
    """What turns ``before`` into ``after``."""
    names = _names(schema)
    both = after.select(*names, F.lit(1).alias("change")).unionByName(before.select(*names, F.lit(-1).alias("change")))
    return both.groupBy(*names).agg(F.sum("change").cast("int").alias("change")).where("change != 0")


def hot_alerts(readings: DataFrame, out: str, checkpoint: str, limit_seconds: float = 2.0, hot_at: int = 50) -> DataFrame:
    """Keep one alert per hot streak of a stream of readings; returns the alerts that stand.

    Every reading is written once to ``out/readings``, the changes of alerts to ``out/alerts``.  A
    reading counts however late it is.  A batch looks again at its devices' readings from the last
    cool one in an hour before the batch's earliest, as nothing before that can change.
    ``limit_seconds`` is above zero.
    """
    spark = readings.sparkSession
    ties = ["src_partition", "src_offset"]
    feed = BatchTable(spark, f"{out}/readings", READINGS, ties)
    cool = BatchTable(spark, f"{out}/cool_hours", "device_id BIGINT, hour TIMESTAMP, last_cool TIMESTAMP", ["device_id", "hour"])
    alerts = BatchTable(spark, f"{out}/alerts", f"{ALERTS}, change INT", [*_names(ALERTS), "change"])

    def step(batch: DataFrame, n: int) -> None:
        feed.append_once(batch, n)
        new = feed.batch(n).where("temperature IS NOT NULL").withColumn("hour", F.date_trunc("hour", "reading_ts"))
        cool.append_once(new.where(F.col("temperature") < hot_at).groupBy("device_id", "hour").agg(F.max("reading_ts").alias("last_cool")), n)
        first = new.groupBy("device_id").agg(F.min("hour").alias("first_hour"))
        earlier = cool.rows().where(F.col("batch") <= n).withColumnRenamed("device_id", "_id")
        # hot readings that no cool one precedes belong to no streak, so a device without one starts with the batch
        start = first.join(earlier, (F.col("device_id") == F.col("_id")) & (F.col("hour") < F.col("first_hour")), "left").groupBy("device_id").agg(
            F.coalesce(F.max("last_cool"), F.min("first_hour")).alias("start")).persist()
        try:
            lowest = start.agg(F.min("start")).first()[0]
            if lowest is None:
                return

            def since_start(df: DataFrame, ts: str) -> DataFrame:
                return df.where(F.col(ts) >= F.lit(lowest)).join(start, "device_id").where(F.col(ts) >= F.col("start")).drop("start")

            seen = since_start(feed.rows().where((F.col("batch") <= n) & F.col("temperature").isNotNull()), "reading_ts")
            after = hot_streak_once(seen.select(*_names(ALERTS)[:-1]), "device_id", "reading_ts", ties, F.col("temperature") >= hot_at, limit_seconds)
            before = since_start(current_rows(alerts.rows().where(F.col("batch") < n), ALERTS), "first_hot_ts")
            alerts.append_once(_changes(before, after, ALERTS), n)
        finally:
            start.unpersist()

    run(write_batches(readings.dropDuplicates(ties), checkpoint, step))
    return current_rows(alerts.rows(), ALERTS)


def _merge_sessions(pieces: DataFrame, gap: int) -> DataFrame:
    """Join a user's pieces that lie at most ``gap`` microseconds apart."""
    order = Window.partitionBy("user_id").orderBy("session_start", "last_event_ts")
    reached = F.max("last_event_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (F.unix_micros("session_start") - F.unix_micros(reached) > gap)
    numbered = pieces.withColumn("_starts", starts.cast("int")).withColumn("_n", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_n").agg(F.min("session_start").alias("session_start"), F.max("last_event_ts").alias("last_event_ts"), F.sum("events").alias("events")).drop("_n")


def sessions(events: DataFrame, out: str, checkpoint: str, gap_seconds: float = 5.0, at_end: bool = True) -> DataFrame:
    """Write each user session of a stream once event time has passed its end; returns those that stand.

    ``events`` has ``event_id``, ``user_id`` and ``action_ts``.  Event time is the latest one seen.  A
    late event replaces the sessions that it extends or joins, however late it is.  ``at_end``
    also writes the sessions still open when the input ends; if the stream goes on later,
    they are corrected like any others.

    Events of a user within one gap-long stretch of time share a session, so a batch first
    shrinks to one piece for each such stretch, whatever the number of events.
    """
    spark, gap = events.sparkSession, int(round(gap_seconds * 1_000_000))
    new_pieces = BatchTable(spark, f"{out}/pieces", f"{SESSIONS}, stretch BIGINT", ["user_id", "stretch"])
    # what each batch looked at, with a row without a user for the time reached
    state = BatchTable(spark, f"{out}/state", f"{SESSIONS}, closed BOOLEAN, clock TIMESTAMP", ["user_id", "session_start"])
    written = BatchTable(spark, f"{out}/sessions", f"{SESSIONS}, change INT", [*_names(SESSIONS), "change"])

    def step(batch: DataFrame, n: int) -> None:
        stretches = batch.groupBy("user_id", F.floor(F.unix_micros("action_ts") / F.lit(gap)).cast("long").alias("stretch"))
        new_pieces.append_once(stretches.agg(F.min("action_ts").alias("session_start"), F.max("action_ts").alias("last_event_ts"), F.count("*").alias("events")), n)
        new, before = new_pieces.batch(n).select(_names(SESSIONS)), state.batch(n - 1)
        still_open = before.where("NOT closed").select(_names(SESSIONS))
        clock = new.select("last_event_ts").union(before.select("clock")).agg(F.max("last_event_ts")).first()[0]
        lowest = new.union(still_open).agg(F.min("session_start")).first()[0]
        # written sessions that end more than a gap before a user's first new event stay as they are
        firsts = new.groupBy("user_id").agg((F.unix_micros(F.min("session_start")) - gap).alias("near"))
        recent = F.unix_micros("last_event_ts") >= F.unix_micros(F.lit(lowest).cast("timestamp")) - gap
        standing = current_rows(written.rows().where((F.col("batch") < n) & recent), SESSIONS)
        old = standing.join(firsts, "user_id").where(F.unix_micros("last_event_ts") >= F.col("near")).drop("near")
        # one written at an earlier end of input is still open as well
        old = old.unionByName(standing.join(still_open, _names(SESSIONS), "left_semi")).distinct()
        kept = old.unionByName(still_open).distinct()
        closed = F.unix_micros("last_event_ts") + gap < F.unix_micros(F.lit(clock).cast("timestamp"))
        merged = _merge_sessions(kept.unionByName(new), gap).select(*_names(SESSIONS), closed.alias("closed"), F.lit(None).cast("timestamp").alias("clock"))
        reached = spark.range(1).select(*[F.lit(None).alias(c) for c in [*_names(SESSIONS), "closed"]], F.lit(clock).cast("timestamp").alias("clock"))
        state.append_once(merged.unionByName(reached), n)
        written.append_once(_changes(old, state.batch(n).where("closed"), SESSIONS), n)

    run(write_batches(events.where("user_id IS NOT NULL").dropDuplicates(["event_id"]), checkpoint, step))
    if at_end:
        last = state.rows().agg(F.max("batch")).first()[0]
        if last is not None:
            rest = state.batch(last).where("NOT closed")
            missing = rest.join(current_rows(written.rows(), SESSIONS), _names(SESSIONS), "left_anti")
            written.append_once(missing.select(*_names(SESSIONS), F.lit(1).alias("change")), last)
    return current_rows(written.rows(), SESSIONS)


def _top_lists(sales: DataFrame, n: int) -> DataFrame:
    """The ``n`` products with the largest totals of each area after each minute in which it sold.

    Sales of minute -1 are earlier totals, which count but give no list.  An area's group has one
    row for each minute and product, whatever the number of orders.
    """

    def scan(area: pd.DataFrame) -> pd.DataFrame:
        names, place = np.unique(np.array([*map(str.encode, area["gds_id"])], object), return_inverse=True)
        total, rows = np.full(len(names), -np.inf), []  # -inf: not sold so far
        for minute, some in area.assign(place=place).groupby("minute"):
            at = some["place"].to_numpy()
            total[at] = np.where(np.isinf(total[at]), 0, total[at]) + some["amount"].to_numpy()
            if minute < 0:
                continue
            cents = np.round(total, 2)
            best = np.flatnonzero(cents >= np.partition(cents, -n)[-n]) if len(cents) > n else np.arange(len(cents))
            best = best[np.argsort(-cents[best], kind="stable")][:n]
            rows += [(minute, some["area_id"].iloc[0], rank, names[i].decode(), cents[i]) for rank, i in enumerate(best, 1) if cents[i] > -np.inf]
        return pd.DataFrame(rows, columns=["minute", "area_id", "rank", "gds_id", "total_amount"])

    return sales.groupBy("area_id").applyInPandas(scan, "minute bigint, area_id string, rank int, gds_id string, total_amount double")


def top_lists(orders: DataFrame, out: str, checkpoint: str, n: int = 3, every_seconds: int = 60, at_end: bool = True) -> DataFrame:
    """List each area's ``n`` products with the largest sales so far, every time a minute ends.

    ``orders`` comes in order of ``server_ts`` and has ``area_id``, ``gds_id`` and ``amount``.  An area gets a
    list for each minute in which it had a row; a minute ends when a later one begins.  Totals
    for each area and product go from batch to batch in ``out/state``.  ``at_end`` also lists the
    minute that the input stops in; if the stream goes on, that list is corrected.
    """
    spark = orders.sparkSession
    new_sales = BatchTable(spark, f"{out}/sales", SALES, ["area_id", "gds_id", "minute"])
    # totals of all ended minutes under minute -1, sales of the open one, and a row without an area for the open minute
    state = BatchTable(spark, f"{out}/state", SALES, ["area_id", "gds_id", "minute"])
    written = BatchTable(spark, f"{out}/lists", f"{LISTS}, change INT", [*_names(LISTS), "change"])
    minute = F.floor(F.unix_seconds(F.col("server_ts").cast("timestamp")) / F.lit(every_seconds)).cast("long").alias("minute")

    def lists(sales_so_far: DataFrame) -> DataFrame:
        found = _top_lists(sales_so_far, n)
        return found.withColumn("list_ts", F.timestamp_seconds((F.col("minute") + 1) * every_seconds).cast("timestamp_ntz")).select(_names(LISTS))

    def sales(df: DataFrame, *by: Column | str) -> DataFrame:
        return df.where("area_id IS NOT NULL").groupBy("area_id", "gds_id", *by).agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("amount"))

    def step(batch: DataFrame, k: int) -> None:
        new_sales.append_once(sales(batch, minute), k)
        before = state.batch(k - 1).drop("batch")
        waiting = sales(before.where("minute >= 0").unionByName(new_sales.batch(k).drop("batch")), "minute")
        open_minute = before.where("area_id IS NULL").unionByName(waiting).agg(F.max("minute")).first()[0]
        if open_minute is None:
            return
        ended = before.where("minute = -1").unionByName(waiting.where(F.col("minute") < open_minute))
        since = before.where("area_id IS NULL").agg(F.max("minute")).first()[0] or 0
        early = F.unix_seconds(F.col("list_ts").cast("timestamp")) > since * every_seconds  # written at an end of input
        old = current_rows(written.rows().where((F.col("batch") < k) & early), LISTS)
        written.append_once(_changes(old, lists(ended), LISTS), k)
        kept = sales(ended.withColumn("minute", F.lit(-1).cast("long")), "minute").unionByName(waiting.where(F.col("minute") >= open_minute))
        mark = spark.range(1).select(F.lit(None).alias("area_id"), F.lit(None).alias("gds_id"), F.lit(open_minute).cast("long").alias("minute"), F.lit(None).alias("amount"))
        state.append_once(kept.unionByName(mark), k)

    run(write_batches(orders, checkpoint, step))
    last = state.rows().agg(F.max("batch")).first()[0]
    if at_end and last is not None:
        missing = lists(state.batch(last).where("area_id IS NOT NULL").drop("batch"))
        written.append_once(missing.join(current_rows(written.rows(), LISTS), _names(LISTS), "left_anti").withColumn("change", F.lit(1)), last)
    return current_rows(written.rows(), LISTS)

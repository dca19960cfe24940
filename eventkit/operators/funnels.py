"""Funnels: how far users get through a series of actions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def funnel(events: DataFrame, user: str, ts: str, tie: str, action: str, steps: Sequence[str],
           within_seconds: int) -> DataFrame:
    """Per UTC day, the users who reach each of ``steps``: ``day``, ``step`` (from 1) and ``users``.

    A user reaches step k on a day if one of their events of the first action on that day is
    followed by events of the actions 2 to k, each after the one before, the last at most
    ``within_seconds`` after the first.  Other events may lie between.

    From each first event the nearest next step is always the best choice.  Rows are dealt by user
    and stretch of time, each stretch with a copy of what follows it within the limit, so one
    shuffle serves all steps and a busy user is spread over many tasks.
    """
    limit = within_seconds * 1_000_000
    width = max(limit, 3_600_000_000)
    at = F.unix_micros(F.col(ts)).alias("at")
    rows = events.where(F.col(action).isin(*steps)).select(F.col(user).alias("user"), at, F.col(tie).alias("tie"), F.col(action).alias("action"))
    own = F.floor(F.col("at") / F.lit(width)).cast("long")
    stretches = F.when(F.col("at") - own * width <= limit, F.array(own, own - 1)).otherwise(F.array(own))
    rows = rows.withColumn("stretch", F.explode(stretches))
    # backwards in time, so that what follows a row is what the frame has already seen
    following = (Window.partitionBy("user", "stretch").orderBy(F.desc("at"), F.desc("tie"))
                 .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("ends", F.array().cast("array<bigint>"))  # times of the steps after this one
    for n in range(len(steps) - 1, 0, -1):
        is_next = F.col("action") == steps[n]
        chain = F.last(F.when(is_next, F.concat(F.array("at"), F.col(f"ends_{n + 1}" if n + 1 < len(steps) else "ends"))), ignorenulls=True)
        rows = rows.withColumn(f"ends_{n}", F.coalesce(chain.over(following), F.col("ends")))
    ends = F.col("ends_1" if len(steps) > 1 else "ends")
    in_time = F.size(F.filter(ends, lambda end: end - F.col("at") <= limit))
    starts = rows.where((F.col("action") == steps[0]) & (own == F.col("stretch")))
    reached = (starts.groupBy(F.to_date(F.timestamp_micros("at")).alias("day"), "user")
               .agg(F.max(in_time + 1).alias("reached")))
    counts = [F.struct(F.lit(k).alias("step"), F.count_if(F.col("reached") >= k).alias("users")) for k in range(1, len(steps) + 1)]
    return reached.groupBy("day").agg(F.array(*counts).alias("counts")).select("day", F.inline("counts"))

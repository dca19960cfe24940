"""Versioned rule sets: which version is in force at an event time.

A rule table has one or more rows per version and a ``valid_from`` instant;
a version stays in force until the next one starts, the latest one for good.
Events find their version with an equi-join on the UTC day plus a range check,
so the lookup is an ordinary hash join whatever the number of versions; no event
is compared with every version.  Events after the latest version's first day are
looked up under that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_days(rules: DataFrame, version: str = "rule_version",
                 valid_from: str = "valid_from") -> DataFrame:
    """One row per version and UTC day it covers, with its [valid_from, next_from) range.

    The latest version has its first day alone.
    """
    versions = rules.groupBy(version).agg(F.min(valid_from).alias("valid_from"))
    # One row per version: ordering the versions is a tiny sort, independent of events.
    nxt = Window.partitionBy(F.lit(0)).orderBy("valid_from")
    ranged = versions.withColumn("next_from", F.lead("valid_from").over(nxt))
    last_day = F.to_date(F.coalesce("next_from", "valid_from"))
    return ranged.select(version, "valid_from", "next_from",
                         F.explode(F.sequence(F.to_date("valid_from"), last_day)).alias("_day"))


def version_at(events: DataFrame, ts: str, rules: DataFrame, version: str = "rule_version",
               how: str = "left") -> DataFrame:
    """Add ``version``: the version in force at ``ts`` (null before the first, with how=left)."""
    days = (version_days(rules, version)
            .select(F.col(version).alias("_ver"), F.col("valid_from").alias("_vfrom"),
                    F.col("next_from").alias("_vnext"), F.col("_day").alias("_vday")))
    cond = [F.col("_eday") == F.col("_vday"), F.col(ts) >= F.col("_vfrom"),
            F.col("_vnext").isNull() | (F.col(ts) < F.col("_vnext"))]
    latest = rules.agg(F.to_date(F.max("valid_from"))).first()[0]
    day = F.least(F.to_date(ts), F.lit(latest).cast("date"))
    joined = events.withColumn("_eday", day).join(days, on=cond, how=how)
    return joined.drop("_eday", "_vday", "_vfrom", "_vnext").withColumnRenamed("_ver", version)

"""Changelogs: turning updating results into add/retract messages and back,
and decoding change-data-capture events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkit.operators.ordered import running_sums, time_bucket

ADDS = ("+I", "+U")
REMOVES = ("-U", "-D")


def running_totals_changelog(df: DataFrame, key: str, order: Sequence[Column], ts: str,
                             amount: str) -> DataFrame:
    """Count and total per key as a changelog: '+I' after the first row, then
    '-U' (previous state) and '+U' (new state) for each later row, with ``seq``.
    """
    totaled = running_sums(df, [key], order, {"seq": F.lit(1), "_total": F.col(amount)},
                           time_bucket(F.col(ts)))
    dtype = "decimal(17,2)"
    after = F.struct(F.col("seq").cast("long").alias("payments"),
                     F.col("_total").cast(dtype).alias("total_amount"))
    before = F.struct((F.col("seq") - 1).cast("long").alias("payments"),
                      (F.col("_total") - F.col(amount)).cast(dtype).alias("total_amount"))
    msgs = F.when(F.col("seq") == 1,
                  F.array(F.struct(F.lit("+I").alias("op"), after.alias("s")))).otherwise(
        F.array(F.struct(F.lit("-U").alias("op"), before.alias("s")),
                F.struct(F.lit("+U").alias("op"), after.alias("s"))))
    return (totaled.select(key, F.col("seq").cast("long").alias("seq"),
                           F.explode(msgs).alias("_m"))
            .select(key, "seq", F.col("_m.op").alias("op"), F.col("_m.s.payments").alias("payments"),
                    F.col("_m.s.total_amount").alias("total_amount")))


def materialize(msgs: DataFrame, row_cols: Sequence[str], order: Sequence[Column],
                op: str = "op") -> DataFrame:
    """Apply add (+I, +U) and remove (-U, -D) messages to a multiset.

    Per distinct row value, the running sum of +1/-1 in message order (removes
    before adds at equal position) must never go negative; if it does the job
    fails.  The remaining count of each value is replicated into rows.
    """
    row_cols = list(row_cols)
    delta = F.when(F.col(op).isin(*ADDS), 1).when(F.col(op).isin(*REMOVES), -1)
    rank = F.when(F.col(op).isin(*REMOVES), 0).otherwise(1)
    signed = msgs.withColumn("_d", delta).withColumn("_r", rank)
    w = (Window.partitionBy(*row_cols).orderBy(*order, F.col("_r"))
         .rowsBetween(Window.unboundedPreceding, 0))
    checked = signed.withColumn("_run", F.sum("_d").over(w)).withColumn(
        "_ok", F.when(F.col("_run") < 0,
                      F.raise_error(F.lit("retraction of a row that is not present"))
                      ).otherwise(F.lit(True)))
    counts = checked.groupBy(*row_cols).agg(F.sum("_d").alias("_n"), F.min("_ok").alias("_ok"))
    return (counts.where(F.col("_ok") & (F.col("_n") > 0))
            .select(*row_cols, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))))
            .select(*row_cols))


def version_history(changes: DataFrame, key: str, order: Sequence[str], bucket: Column, at: str,
                    values: Sequence[str], op: str = "op") -> DataFrame:
    """Every version of every key, with the time it was valid.

    An add (+I, +U) starts a version and ends the one before it; '-D' ends the open version, if
    any; '-U' changes nothing.  ``bucket`` must not decrease along ``order`` within a key.
    Changes are numbered, and each is joined to the next one of its key by number, so a key with
    many changes spreads over many tasks.  Returns ``key``, ``version_no``, ``values``,
    ``valid_from``, ``valid_to`` (null while open) and ``deleted``.
    """
    applied = changes.where(F.col(op).isin(*ADDS, "-D") & F.col(key).isNotNull())
    starts = F.col(op).isin(*ADDS)
    numbered = running_sums(applied, [key], list(order), {"_n": F.lit(1), "version_no": F.when(starts, 1).otherwise(0)}, bucket)
    ends = numbered.select(key, (F.col("_n") - 1).alias("_n"), F.col(at).alias("valid_to"), (~starts).alias("deleted"))
    versions = numbered.where(starts).join(ends, [key, "_n"], "left")
    return versions.select(key, F.col("version_no").cast("long").alias("version_no"), *values, F.col(at).alias("valid_from"),
                           "valid_to", F.coalesce("deleted", F.lit(False)).alias("deleted"))

"""Pattern detection over per-key event sequences (hot-reading alerts).

Readings are ordered per key by (ts, *tie-breakers).  Hot means a value at
or above a threshold.  Three matchers differ in how a match starts and what
cancels it:

* ``hot_streak_once``: a cool reading, then a run of hot ones; the match
  completes at the first later hot reading of the run that is at least
  ``limit`` after the run's first hot reading.  At most one alert per run,
  and a run with no cool reading before it never alerts.  Expressed with
  window functions and aggregates only, so it runs inside the JVM.
* ``hot_streak_repeating``: within a run of hot readings, attempts chain:
  each starts at the first unused hot reading and completes at the first
  hot reading at least ``limit`` later in the same run.
* ``hot_again``: the same chain over all hot readings of a key, cool
  readings ignored.

The run number of a reading is the running count of cool readings before
it, computed with :func:`eventkit.operators.ordered.running_sum`, which stays
parallel when one key carries a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventkit.operators.ordered import running_sum, time_bucket


def _interval_micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def threshold_alert(df: DataFrame, value: str, key: str, threshold: float = 26,
                    prefix: str = "Temperature Rise Detected: ",
                    infix: str = " on machine name: ") -> DataFrame:
    """One alert message per row whose value is at or above ``threshold``."""
    return (df.where(F.col(value).isNotNull() & (F.col(value) >= F.lit(threshold)))
            .withColumn("message", F.concat(F.lit(prefix), F.col(value).cast("string"),
                                            F.lit(infix), F.col(key).cast("string"))))


def with_run_numbers(df: DataFrame, key: str, ts: str, ties: Sequence[str], hot: Column,
                     bucket_seconds: int = 600) -> DataFrame:
    """Add ``_hot`` and ``_run``: the count of cool rows up to and including this row."""
    order = [F.col(ts), *[F.col(c) for c in ties]]
    marked = df.withColumn("_hot", hot)
    return running_sum(marked, [key], order, F.when(F.col("_hot"), 0).otherwise(1),
                       "_run", time_bucket(F.col(ts), bucket_seconds))


def hot_streak_once(df: DataFrame, key: str, ts: str, ties: Sequence[str], hot: Column,
                    limit_seconds: float = 2.0, bucket_seconds: int = 600) -> DataFrame:
    """Completing readings of once-per-streak matches, with ``first_hot_ts``.

    Runs are numbered by the count of cool readings so far; run r >= 1 starts
    with its cool reading and continues with hot readings only.  Its first
    hot reading is the smallest hot one in the order, and the match completes
    at the smallest later hot reading at least ``limit`` after it.

    The first hot reading of each run is an aggregate joined back, so a single
    endless run is split by adaptive skew handling instead of landing in one task.
    """
    pos = F.struct(F.col(ts).alias("t"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(ties)])
    runs = with_run_numbers(df, key, ts, ties, hot, bucket_seconds).where(F.col("_run") >= 1)
    hot_rows = runs.where(F.col("_hot")).withColumn("_pos", pos)
    firsts = hot_rows.groupBy(key, "_run").agg(F.min("_pos").alias("_first"))
    with_first = hot_rows.join(firsts, on=[key, "_run"], how="inner")
    limit_us = _interval_micros(limit_seconds)
    cand = with_first.where(
        (F.col("_pos") > F.col("_first")) &
        (F.unix_micros(F.col(ts)) >= F.unix_micros(F.col("_first.t")) + F.lit(limit_us)))
    cols = [c for c in df.columns if c != key]
    best = (cand.groupBy(key, "_run")
            .agg(F.min(F.struct("_pos", *[F.col(c) for c in cols], F.col("_first.t").alias("fh")))
                 .alias("_m")))
    return best.select(key, *[F.col(f"_m.{c}").alias(c) for c in cols],
                       F.col("_m.fh").alias("first_hot_ts"))


def hot_streak_once_by_day(df: DataFrame, key: str, ts: str, ties: Sequence[str], hot: Column,
                           limit_seconds: float = 2.0) -> DataFrame:
    """Like ``hot_streak_once``, but midnight in the session's time zone cuts a streak into parts.

    Each part can complete once, counted from its own first hot reading.  Returns the
    completing readings with ``part_start_ts`` and ``streak_start_ts``.  The start of a streak
    is carried over from earlier days through one row for each part.
    """
    pos = F.struct(F.col(ts).alias("t"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(ties)])
    runs = with_run_numbers(df, key, ts, ties, hot).where((F.col("_run") >= 1) & F.col("_hot"))
    rows = runs.withColumn("_pos", pos).withColumn("_day", F.to_date(ts))
    part = [key, "_run", "_day"]
    parts = rows.groupBy(*part).agg(F.min("_pos").alias("_first"))
    parts = parts.withColumn("_start", F.min("_first.t").over(Window.partitionBy(key, "_run")))
    late_enough = F.unix_micros(ts) >= F.unix_micros("_first.t") + F.lit(_interval_micros(limit_seconds))
    cols = [c for c in df.columns if c != key]
    best = (rows.join(parts, part).where((F.col("_pos") > F.col("_first")) & late_enough).groupBy(*part)
            .agg(F.min(F.struct("_pos", *cols, F.col("_first.t").alias("part_start_ts"),
                                F.col("_start").alias("streak_start_ts"))).alias("_m")))
    return best.select(key, *[f"_m.{c}" for c in [*cols, "part_start_ts", "streak_start_ts"]])


def _chain_matches(times: np.ndarray, limit_us: int,
                   pending_start: int | None) -> tuple[list[tuple[int, int]], int | None]:
    """Chain matches over the sorted times (microseconds) of one key's hot readings.

    An attempt starts at the first unused reading and completes at the first
    later reading at least ``limit_us`` after its start; the next attempt
    starts right after the completing reading.  ``pending_start`` is the start
    time of an attempt carried in from the previous batch.  Returns
    (completing index, start time) pairs and the start of an attempt left open.
    Each step is a binary search, so the loop runs once per match.
    """
    out: list[tuple[int, int]] = []
    n = len(times)
    i = 0
    t0 = pending_start
    while True:
        if t0 is None:
            if i >= n:
                return out, None
            t0 = int(times[i])
            i += 1
        j = max(int(np.searchsorted(times, t0 + limit_us, side="left")), i)
        if j >= n:
            return out, t0
        out.append((j, t0))
        t0 = None
        i = j + 1


def _scan_schema(df: DataFrame) -> T.StructType:
    return T.StructType(list(df.schema.fields) + [T.StructField("first_hot_ts", T.TimestampType())])


def _sequential_matches(df: DataFrame, key: str, ts: str, ties: Sequence[str], hot: Column,
                        limit_seconds: float, per_run: bool, bucket_seconds: int) -> DataFrame:
    cols = df.columns
    limit_us = _interval_micros(limit_seconds)
    base = df
    group_cols = [key]
    if per_run:
        base = with_run_numbers(df, key, ts, ties, hot, bucket_seconds)
        group_cols = [key, "_run"]
    else:
        base = base.withColumn("_hot", hot)
    base = base.where(F.col("_hot")).withColumn("_us", F.unix_micros(F.col(ts)))
    keep = cols + ["_us"] + (["_run"] if per_run else [])
    base = base.select(*keep)
    out_schema = _scan_schema(df)
    n_group = len(group_cols)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key = None
        carry_t0 = None
        for pdf in batches:
            if pdf.empty:
                continue
            gkeys = pdf[group_cols].to_numpy()
            us = pdf["_us"].to_numpy(dtype=np.int64)
            if n_group == 1:
                change = np.r_[True, gkeys[1:, 0] != gkeys[:-1, 0]]
            else:
                change = np.r_[True, (gkeys[1:] != gkeys[:-1]).any(axis=1)]
            starts = np.flatnonzero(change)
            ends = np.r_[starts[1:], len(pdf)]
            picks, first_times = [], []
            for s, e in zip(starts, ends):
                gk = tuple(gkeys[s])
                pend = carry_t0 if carry_key == gk else None
                matches, open_t0 = _chain_matches(us[s:e], limit_us, pend)
                for j, t0 in matches:
                    picks.append(s + j)
                    first_times.append(t0)
                carry_key, carry_t0 = gk, open_t0
            if picks:
                res = pdf.iloc[picks][cols].copy()
                res["first_hot_ts"] = pd.to_datetime(np.array(first_times, dtype="int64"),
                                                     unit="us", utc=True)
                yield res

    order = [key] + (["_run"] if per_run else []) + [ts, *ties]
    return (base.repartition(*[F.col(c) for c in group_cols])
            .sortWithinPartitions(*order)
            .mapInPandas(scan, out_schema))


def hot_again(df: DataFrame, key: str, ts: str, ties: Sequence[str], hot: Column,
              limit_seconds: float = 2.0, chunk_seconds: int | None = 3600) -> DataFrame:
    """Chained matches over all hot readings of a key; cool readings are ignored.

    The scan is split by time chunks of ``chunk_seconds`` (see
    ``hot_again_by_chunks``), which keeps a dominant key parallel.  With
    ``chunk_seconds=None`` each key is one ordered scan, with the same rows.
    """
    if chunk_seconds:
        return hot_again_by_chunks(df, key, ts, ties, hot, limit_seconds, chunk_seconds)
    return _sequential_matches(df, key, ts, ties, hot, limit_seconds, per_run=False,
                               bucket_seconds=600)


def hot_streak_repeating(df: DataFrame, key: str, ts: str, ties: Sequence[str], hot: Column,
                         limit_seconds: float = 2.0, bucket_seconds: int = 600,
                         chunk_seconds: int | None = 3600,
                         max_rows_per_scan: int = 5_000_000) -> DataFrame:
    """Chained matches within runs of consecutive hot readings; a cool one cancels.

    Runs are numbered with a salted running count of cool readings, and each
    (key, run) is scanned on its own.  When the longest run exceeds
    ``max_rows_per_scan`` readings, runs are split by time chunks exactly as
    in ``hot_again_by_chunks``, so a key that stays hot for a very long time
    still spreads over many tasks.  The check uses the busiest key's hot
    readings, an upper bound of its longest run.
    """
    if chunk_seconds and max_rows_per_scan > 0:
        # A run is never longer than its key's hot readings: one small aggregate.
        busiest = (df.where(hot).groupBy(key).count()
                   .agg(F.max("count").alias("m")).first().m) or 0
        if busiest <= max_rows_per_scan:
            chunk_seconds = None
    if not chunk_seconds:
        return _sequential_matches(df, key, ts, ties, hot, limit_seconds, per_run=True,
                                   bucket_seconds=bucket_seconds)
    runs = (with_run_numbers(df, key, ts, ties, hot, bucket_seconds)
            .withColumn("_run_key", F.concat_ws(":", F.col(key).cast("string"),
                                                F.col("_run").cast("string")))
            .drop("_run"))
    split = hot_again_by_chunks(runs.drop("_hot"), "_run_key", ts, ties, hot, limit_seconds,
                                chunk_seconds)
    return split.select(*df.columns, "first_hot_ts")


def _chain_ends(times: np.ndarray, limit_us: int) -> tuple[np.ndarray, list, list]:
    """For every entry index e of a chunk, where the chain started at e ends.

    Returns the completion index of an attempt started at each index, and for
    each entry e in 0..n the end state: kind 0 (idle) or 1 (an attempt open
    since time t).
    """
    n = len(times)
    comp = np.maximum(np.searchsorted(times, times + limit_us, side="left"),
                      np.arange(1, n + 1))
    kind = [0] * (n + 1)
    t_end = [0] * (n + 1)
    for e in range(n - 1, -1, -1):
        j = int(comp[e])
        if j >= n:
            kind[e], t_end[e] = 1, int(times[e])
        else:
            kind[e], t_end[e] = kind[j + 1], t_end[j + 1]
    return comp, kind, t_end


def _chunk_batches(batches: Iterator[pd.DataFrame], keys: list[str]
                   ) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Sorted Arrow batches regrouped so that no chunk is split across frames.

    Yields (frame, chunk starts, chunk ends).  The last chunk of a batch is
    held back and prepended to the next one, so memory holds one batch plus
    one chunk, and per-chunk work is index arithmetic on numpy arrays.
    """
    carry = None
    for pdf in batches:
        if pdf.empty:
            continue
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        else:
            pdf = pdf.reset_index(drop=True)
        kc = pdf[keys].to_numpy()
        change = np.r_[True, (kc[1:] != kc[:-1]).any(axis=1)]
        starts = np.flatnonzero(change)
        ends = np.r_[starts[1:], len(pdf)]
        carry = pdf.iloc[starts[-1]:].reset_index(drop=True)
        if len(starts) > 1:
            yield pdf.iloc[:starts[-1]], starts[:-1], ends[:-1]
    if carry is not None:
        yield carry, np.array([0]), np.array([len(carry)])


def hot_again_by_chunks(df: DataFrame, key: str, ts: str, ties: Sequence[str], hot: Column,
                        limit_seconds: float = 2.0, chunk_seconds: int = 600) -> DataFrame:
    """``hot_again`` split by (key, time chunk), exact, for keys with very many readings.

    The matcher has no reset point: an attempt open at a chunk boundary
    changes the whole chunk.  But an attempt carried in from an earlier chunk
    can only complete among the readings in the chunk's first ``limit`` (a
    chunk is at least ``limit`` wide), so a chunk has few possible entries.

    1. Per chunk, the chain from every possible entry is summarized (its end
       state), in one pass over the chunk's sorted readings.
    2. Per key, the chunk summaries (one small row per chunk) are composed in
       time order, giving each chunk its actual entry and carried attempt.
    3. Per chunk, the chain is replayed from that entry and completions are
       emitted.
    """
    limit_us = _interval_micros(limit_seconds)
    width_us = max(chunk_seconds * 1_000_000, limit_us, 1)
    cols = df.columns
    rows = (df.withColumn("_hot", hot).where(F.col("_hot")).drop("_hot")
            .withColumn("_us", F.unix_micros(F.col(ts)))
            .withColumn("_c", F.floor(F.col("_us") / F.lit(width_us)).cast("long")))
    order = [key, "_c", "_us", *ties]
    key_type = df.schema[key].dataType
    summary_schema = T.StructType([
        T.StructField(key, key_type), T.StructField("_c", T.LongType()),
        T.StructField("idle_kind", T.IntegerType()), T.StructField("idle_t", T.LongType()),
        T.StructField("head_ts", T.ArrayType(T.LongType())),
        T.StructField("head_kind", T.ArrayType(T.IntegerType())),
        T.StructField("head_t", T.ArrayType(T.LongType()))])
    plan_schema = T.StructType([
        T.StructField(key, key_type), T.StructField("_c", T.LongType()),
        T.StructField("entry", T.IntegerType()), T.StructField("done_at", T.IntegerType()),
        T.StructField("carried", T.LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts, ends in _chunk_batches(batches, [key, "_c"]):
            us = frame["_us"].to_numpy(dtype=np.int64)
            ks, cs = frame[key].to_numpy(), frame["_c"].to_numpy()
            out = []
            for s0, e0 in zip(starts, ends):
                t = us[s0:e0]
                c = int(cs[s0])
                _, kind, t_end = _chain_ends(t, limit_us)
                h = min(int(np.searchsorted(t, c * width_us + limit_us, side="left")), len(t) - 1)
                out.append((ks[s0], c, kind[0], t_end[0], t[:h + 1].tolist(), kind[1:h + 2],
                            t_end[1:h + 2]))
            yield pd.DataFrame(out, columns=summary_schema.fieldNames())

    summaries = (rows.repartition(key, "_c").sortWithinPartitions(*order)
                 .mapInPandas(summarize, summary_schema))

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_c")
        open_t = None
        out = []
        for k, c, ik, it, head_ts, head_kind, head_t in zip(
                pdf[key], pdf["_c"], pdf["idle_kind"], pdf["idle_t"], pdf["head_ts"],
                pdf["head_kind"], pdf["head_t"]):
            if open_t is None:
                out.append((k, c, 0, -1, None))
                open_t = int(it) if ik == 1 else None
                continue
            j = int(np.searchsorted(np.asarray(head_ts, dtype=np.int64), open_t + limit_us,
                                    side="left"))
            if j >= len(head_ts):
                out.append((k, c, -1, -1, None))
                continue
            out.append((k, c, j + 1, j, open_t))
            open_t = int(head_t[j]) if head_kind[j] == 1 else None
        return pd.DataFrame(out, columns=plan_schema.fieldNames())

    plans = summaries.groupBy(key).applyInPandas(compose, plan_schema)
    out_schema = _scan_schema(df)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts, ends in _chunk_batches(batches, [key, "_c"]):
            us = frame["_us"].to_numpy(dtype=np.int64)
            entries = frame["entry"].to_numpy()
            dones = frame["done_at"].to_numpy()
            carried = frame["carried"].to_numpy()
            picks, firsts = [], []
            for s0, e0 in zip(starts, ends):
                t = us[s0:e0]
                entry, done_at = int(entries[s0]), int(dones[s0])
                if done_at >= 0:
                    picks.append(s0 + done_at)
                    firsts.append(int(carried[s0]))
                if entry < 0:
                    continue
                n = len(t)
                i = entry
                while i < n:
                    j = max(int(np.searchsorted(t, t[i] + limit_us, side="left")), i + 1)
                    if j >= n:
                        break
                    picks.append(s0 + j)
                    firsts.append(int(t[i]))
                    i = j + 1
            if picks:
                res = frame.iloc[picks][cols].copy()
                res["first_hot_ts"] = pd.to_datetime(np.array(firsts, dtype="int64"),
                                                     unit="us", utc=True)
                yield res

    with_plan = rows.join(plans, [key, "_c"])
    return (with_plan.repartition(key, "_c").sortWithinPartitions(*order)
            .mapInPandas(replay, out_schema))

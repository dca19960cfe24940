"""Event-time windows with allowed lateness and early firing, as keyed state.

Spark has one watermark per query, used both to fire and to evict, and it
drops rows behind it before a stateful function sees them.  These operators
therefore give Spark a watermark delay of ``delay + lateness + size`` (the
oldest row any open window can still accept) and keep their own logical
watermark, ``spark_watermark + lateness + size``, inside the function.  A
window fires when the logical watermark passes its end, fires again for
every late row until end + lateness, and is then evicted.  Event-time
timeouts make windows fire in batches without new rows for the key.

Keys are dealt into ``BUCKETS`` groups by their hash, and each group is worked
through as a table, so the cost follows the rows and not the number of keys.
State per key is a small list of open windows or sessions (a bounded number
per key: windows within the lateness horizon) and, where a job reports one, a
running total.  It never holds the key's history.  A group keeps its lists, and the
marks of rows that may be delivered again, as packed numbers, so that a batch of
millions of rows is not stored and read back value by value.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MS = 1000
BUCKETS = 256
"""Groups of keys.  A stream must be restarted with the number that its checkpoint was made with."""
STATE_PARTITIONS = 32
"""Enough partitions for the groups: each costs as much in a micro-batch as tens of thousands of rows."""

Tables = list[pd.DataFrame]


def _wm_ms(state: GroupState, shift_ms: int) -> int | None:
    try:
        wm = state.getCurrentWatermarkMs()
    except Exception:
        return None
    return None if wm is None or wm <= 0 else wm + shift_ms


def _by_bucket(events: DataFrame, key: str, ts: str, order: str, unique: str | None, shift: int, out: str, kept: list[list[str]],
               step: Callable[[pd.DataFrame, Tables, int | None], tuple[pd.DataFrame, Tables, pd.Series]]) -> DataFrame:
    """Apply ``step`` to the new rows and the kept tables of each bucket of keys.

    Of rows of a key with the same ``unique`` id and time, only one is new; the rest are redelivered.

    ``step`` takes rows of ``key``, ``at`` (epoch milliseconds) and ``order``, the kept tables and the
    logical watermark, which is ``shift`` ahead of Spark's.  It returns the output, the tables to
    keep and the logical times at which they need another look.  All columns are whole numbers, apart
    from text in the output; the output's timestamps are milliseconds.  Null keys form a bucket of their own.
    """
    names = [f.split()[0] for f in out.split(", ")]
    times = [f.split()[0] for f in out.split(", ") if f.endswith(" timestamp")]
    kept = [*kept, ["mark", "at"]]

    def fn(bucket, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        packed = state.get if state.exists else [b""] * len(kept)
        *tables, seen = (pd.DataFrame(np.frombuffer(p, "int64").reshape(-1, len(columns)), columns=columns) for p, columns in zip(packed, kept))
        new = [] if state.hasTimedOut else [b[["_key", "_at", "_order", "_mark"]] for b in batches]
        rows = pd.concat(new) if new else pd.DataFrame({c: np.array([], "int64") for c in ("_key", "_at", "_order", "_mark")})
        rows = rows.set_axis(["key", "at", "order", "mark"], axis=1)
        wm = _wm_ms(state, 0)
        if unique:
            marks = pd.concat([seen, rows[["mark", "at"]]], ignore_index=True)
            first = ~marks.duplicated()
            rows = rows[first.to_numpy()[len(seen):]]
            # Spark drops rows behind its watermark, also those delivered again
            seen = marks[first & (wm is None or marks["at"] >= wm)]
        result, tables, due = step(rows[["key", "at", "order"]], tables, None if wm is None else wm + shift)
        tables = [*tables, seen]
        if any(len(t) for t in tables):
            state.update(tuple(t[columns].to_numpy("int64").tobytes() for t, columns in zip(tables, kept)))
            if len(due) or len(seen):
                state.setTimeoutTimestamp(max(int(due.min()) - shift if len(due) else int(seen["at"].max()) + 1, 1))
        else:
            state.remove()
        if len(result):
            result = result.set_axis(names, axis=1)
            for c in times:
                result[c] = pd.to_datetime(result[c], unit="ms", utc=True)
            if bucket[0] < 0:
                result[names[0]] = pd.Series(None, result.index, "Int64")
            yield result

    dealt = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(BUCKETS))).otherwise(-1)
    rows = events.select(dealt.alias("_bucket"), F.coalesce(F.col(key), F.lit(0)).cast("long").alias("_key"),
                         F.unix_millis(ts).alias("_at"), F.unix_micros(order).alias("_order"),
                         (F.xxhash64(key, unique, ts) if unique else F.lit(0).cast("long")).alias("_mark"), ts)
    return rows.groupBy("_bucket").applyInPandasWithState(
        fn, out, ", ".join(f"table_{i} binary" for i in range(len(kept))), "append", GroupStateTimeout.EventTimeTimeout)


TUMBLE_OUT = ("user_id long, window_start timestamp, window_end timestamp, firing string, "
              "rows long, fired_rows_total long")


def tumble_with_lateness(events: DataFrame, key: str, ts: str, order: str, size_s: int = 10,
                         delay_s: int = 3, lateness_s: int = 5,
                         unique: str | None = None) -> DataFrame:
    """Tumbling counts per key that fire at the watermark and again for each late row.

    ``fired_rows_total`` adds the window's whole count at every firing, so a
    window that fires twice contributes twice (it totals fired rows, not distinct rows).
    The total is kept for good, also while a key has no open window.
    """
    size, lateness = size_s * MS, lateness_s * MS

    def step(rows: pd.DataFrame, kept: Tables, wm: int | None):
        windows, totals = kept
        rows = rows.sort_values(["key", "order", "at"])
        rows = pd.DataFrame({"key": rows["key"], "start": rows["at"] - rows["at"] % size, "count": 1, "fired": 0})
        if wm is not None:
            rows = rows[rows["start"] + size + lateness > wm]
        # what a window held before comes first, so running values go on from it
        seen = pd.concat([windows.assign(new=False), rows.assign(new=True)], ignore_index=True)
        window = seen.groupby(["key", "start"], sort=False)
        seen["count"], seen["fired"] = window["count"].cumsum(), window["fired"].cummax()
        windows = seen.drop_duplicates(["key", "start"], keep="last").sort_values(["key", "start"])
        late = seen[seen["new"] & (seen["fired"] == 1)].assign(firing="late")
        due = (windows["fired"] == 0) & (wm is not None and windows["start"] + size <= wm)
        fired = pd.concat([totals.rename(columns={"total": "count"}).assign(start=0, firing=""), late, windows[due].assign(firing="on_time")], ignore_index=True)
        fired["total"] = fired.groupby("key", sort=False)["count"].cumsum()
        totals = fired.drop_duplicates("key", keep="last")[["key", "total"]]
        fired = fired[fired["firing"] != ""]
        fired = fired.assign(end=fired["start"] + size)[["key", "start", "end", "firing", "count", "total"]]
        windows = windows.assign(fired=windows["fired"] | due)
        if wm is not None:
            windows = windows[windows["start"] + size + lateness > wm]
        return fired, [windows, totals], windows["start"] + size + lateness * windows["fired"]

    delay = f"{delay_s + lateness_s + size_s} seconds"
    return _by_bucket(events.withWatermark(ts, delay), key, ts, order, unique, lateness + size, TUMBLE_OUT,
                      [["key", "start", "count", "fired"], ["key", "total"]], step)


SESSION_OUT = ("user_id long, session_start timestamp, session_end timestamp, events long, "
               "op string")


def _revise(sessions: list[list[int]], times: list[int], gap: int, wm: int | None) -> tuple[list[list[int]], list[tuple]]:
    """Add rows one by one to a key's sessions, some of which were emitted before.

    A session is its first and last time, its count, and whether it is emitted and was retracted.
    Returns the sessions and the changes: a session's first three values and '-U' or '+U'.
    """
    sessions, changes = sorted(sessions), []
    for t in times:
        end = begin = bisect_right(sessions, t + gap, key=lambda s: s[0])
        while begin and sessions[begin - 1][1] + gap >= t:
            begin -= 1
        touched = sessions[begin:end]
        changes += [(*s[:3], "-U") for s in touched if s[3]]
        merged = [min([t, *(s[0] for s in touched)]), max([t, *(s[1] for s in touched)]), 1 + sum(s[2] for s in touched), 0,
                  int(any(s[3] or s[4] for s in touched))]
        if merged[4] and wm is not None and wm >= merged[1] + gap:
            merged[3] = 1
            changes.append((*merged[:3], "+U"))
        sessions[begin:end] = [merged]
    return sessions, changes


def session_with_lateness(events: DataFrame, key: str, ts: str, order: str, gap_s: int = 10,
                          delay_s: int = 3, lateness_s: int = 5,
                          unique: str | None = None) -> DataFrame:
    """Gap sessions that fire when closed and are revised when late rows extend or merge them.

    A first emission is '+I'; when a late row changes emitted sessions, each
    old emission is retracted with '-U' and the merged session re-emitted
    with '+U' once it is closed, at once or later.  Rows later than a session's end plus
    lateness are dropped.
    """
    gap, lateness = gap_s * MS, lateness_s * MS
    columns = ["key", "first", "last", "count", "emitted", "retracted"]

    def step(rows: pd.DataFrame, kept: Tables, wm: int | None):
        if wm is not None:
            rows = rows[rows["at"] + gap + lateness > wm]
        rows = pd.DataFrame({"key": rows["key"], "first": rows["at"], "last": rows["at"], "count": 1, "emitted": 0, "retracted": 0, "order": rows["order"], "new": True})
        seen = pd.concat([kept[0].assign(order=0, new=False), rows], ignore_index=True).sort_values(["key", "first"], ignore_index=True)
        reached = seen.groupby("key")["last"].cummax().groupby(seen["key"]).shift(fill_value=np.iinfo("int64").min // 2)
        seen["session"] = (seen["first"] > reached + gap).cumsum()
        # only where rows meet a session that was emitted does their order matter
        told = (seen["emitted"] | seen["retracted"]).groupby(seen["session"]).transform("max") == 1
        told &= seen["new"].groupby(seen["session"]).transform("max")
        sessions = seen[~told].groupby("session").agg({"key": "first", "first": "min", "last": "max", "count": "sum", "emitted": "max", "retracted": "max"})
        revised, changes = [], []
        for _, s in seen[told].groupby("session"):
            k, new = s["key"].iloc[0], s[s["new"]].sort_values(["order", "first"])
            after, changed = _revise(s.loc[~s["new"], columns[1:]].values.tolist(), new["first"].tolist(), gap, wm)
            revised += [(k, *x) for x in after]
            changes += [(k, *x) for x in changed]
        if revised:
            sessions = pd.concat([sessions, pd.DataFrame(revised, columns=columns)], ignore_index=True)
        closed = (sessions["emitted"] == 0) & (wm is not None and sessions["last"] + gap <= wm)
        out = sessions.loc[closed, columns[:4]].assign(op=np.where(sessions.loc[closed, "retracted"] == 1, "+U", "+I"))
        if changes:
            out = pd.concat([pd.DataFrame(changes, columns=[*columns[:4], "op"]), out], ignore_index=True)
        out["last"] += gap
        sessions = sessions.assign(emitted=sessions["emitted"] | closed)
        if wm is not None:
            sessions = sessions[sessions["last"] + gap + lateness > wm]
        return out, [sessions], sessions["last"] + gap + lateness * sessions["emitted"]

    delay = f"{delay_s + lateness_s + gap_s} seconds"
    return _by_bucket(events.withWatermark(ts, delay), key, ts, order, unique, lateness + gap, SESSION_OUT, [columns], step)


EARLY_OUT = ("user_id long, session_start timestamp, fired_at timestamp, events long, "
             "is_final boolean")


def session_early_firing(events: DataFrame, key: str, ts: str, gap_s: int = 180,
                         interval_s: int = 60, delay_s: int = 10,
                         unique: str | None = None) -> DataFrame:
    """Per-key sessions that report partial counts at aligned event-time intervals.

    While a session is open, each interval boundary b (a multiple of
    ``interval`` since the epoch) that the watermark passes emits the count of
    the session's rows before b; when the watermark passes last + gap, the
    final count is emitted and the session closes.  State keeps the count of
    rows before the next boundary and only the times of rows after it, which
    lie within the watermark delay.
    """
    gap, interval = gap_s * MS, interval_s * MS

    def step(rows: pd.DataFrame, kept: Tables, wm: int | None):
        opened, ahead = kept
        rows = rows.sort_values(["key", "at"])
        rows = pd.DataFrame({"key": rows["key"], "first": rows["at"], "last": rows["at"], "count": 1, "next": rows["at"] - rows["at"] % interval + interval, "new": True})
        # a key's open session comes before its rows
        seen = pd.concat([opened.assign(new=False), rows], ignore_index=True).sort_values("key", kind="stable", ignore_index=True)
        reached = seen.groupby("key")["last"].cummax().groupby(seen["key"]).shift(fill_value=np.iinfo("int64").min // 2)
        seen["session"] = (seen["last"] > reached + gap).cumsum() - 1
        sessions = seen.groupby("session").agg({"key": "first", "first": "min", "last": "max", "count": "sum", "next": "first"})

        # times of rows, those before an open session's next boundary as one
        old = seen[~seen["new"]]
        ahead = ahead.merge(old[["key", "session"]], on="key")
        points = pd.concat([
            pd.DataFrame({"session": old["session"], "at": old["next"] - 1, "count": old["below"]}),
            pd.DataFrame({"session": ahead["session"], "at": ahead["at"], "count": 1}),
            pd.DataFrame({"session": seen["session"], "at": seen["last"], "count": 1})[seen["new"]],
        ], ignore_index=True).astype("int64")

        # boundaries that the watermark has passed while the session was open
        passed = 0 if wm is None else ((np.minimum(wm, sessions["last"] + gap - 1) - sessions["next"]) // interval + 1).clip(lower=0)
        fired = sessions.loc[sessions.index.repeat(passed), ["key", "first", "next"]].rename_axis("session").reset_index()
        fired["at"] = fired["next"] + interval * fired.groupby("session").cumcount()
        marks = pd.concat([fired.assign(count=0, is_point=0), points.assign(is_point=1)], ignore_index=True).sort_values(["session", "at", "is_point"])
        marks["count"] = marks.groupby("session")["count"].cumsum()
        partial = marks.loc[marks["is_point"] == 0, ["key", "first", "at", "count"]].astype("int64").assign(final=False)

        sessions["next"] += interval * passed
        is_open = ~sessions["key"].duplicated(keep="last") & (wm is None or sessions["last"] + gap > wm)
        closed = sessions[~is_open]
        final = pd.DataFrame({"key": closed["key"], "first": closed["first"], "at": closed["last"] + gap, "count": closed["count"], "final": True})
        points = points.merge(sessions.loc[is_open, ["key", "next"]], left_on="session", right_index=True)
        before = points["at"] < points["next"]
        below = points[before].groupby("session")["count"].sum()
        opened = sessions[is_open].assign(below=below).fillna({"below": 0}).astype("int64")
        return pd.concat([partial, final]), [opened, points[~before]], np.minimum(opened["next"], opened["last"] + gap)

    return _by_bucket(events.withWatermark(ts, f"{delay_s} seconds"), key, ts, ts, unique, 0, EARLY_OUT,
                      [["key", "first", "last", "count", "next", "below"], ["key", "at"]], step)

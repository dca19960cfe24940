"""Hot-reading matchers over a stream, in event-time order per device.

Rows reach a stateful function unsorted and in several micro-batches.  Each
device's state buffers the readings that are not yet behind the watermark;
once the watermark passes them they are released in (time, partition,
offset) order into the matcher, whose own state is a few scalars.  With a
watermark delay at least as long as the latest arrival, the alerts equal
those of the batch jobs whatever the arrival order; the buffer holds at
most one delay's worth of a device's readings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERT_SCHEMA = ("device_id long, reading_ts timestamp, temperature long, src_partition int, "
                "src_offset long, first_hot_ts timestamp")
STATE_SCHEMA = ("ts array<long>, part array<int>, off array<long>, temp array<long>, "
                "mode_a boolean, mode_b boolean, start long, start_part int, start_off long")
KINDS = ("once", "again", "repeat")


def _step(kind: str, hot: bool, row: tuple, st: list, limit_us: int):
    """Advance one matcher by one reading; returns the start time when it alerts.

    ``st`` is [seen_cool, alerted, start_ts, start_part, start_off].
    """
    ts = row[0]
    if kind == "once":
        if not hot:
            st[0], st[1], st[2] = True, False, None
            return None
        if not st[0] or st[1]:
            return None
        if st[2] is None:
            st[2], st[3], st[4] = ts, row[1], row[2]
            return None
        if ts >= st[2] + limit_us and (ts, row[1], row[2]) > (st[2], st[3], st[4]):
            st[1] = True
            return st[2]
        return None
    if not hot:
        if kind == "repeat":
            st[2] = None
        return None
    if st[2] is None:
        st[2], st[3], st[4] = ts, row[1], row[2]
        return None
    if ts >= st[2] + limit_us:
        start, st[2] = st[2], None
        return start
    return None


def stream_hot_alerts(readings: DataFrame, kind: str = "once", limit_s: float = 2.0,
                      hot_at: int = 50, delay: str = "4 hours") -> DataFrame:
    """Alerts of one matcher over a stream of readings, deduplicated on (partition, offset).

    ``readings`` has device_id, reading_ts, temperature, src_partition and
    src_offset; null temperatures are ignored.  Output is append-only.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    limit_us = int(round(limit_s * 1_000_000))

    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            ts, part, off, temp, a, b, start, sp, so = state.get
            buf = list(zip(ts, part, off, temp))
            st = [bool(a), bool(b), start, sp, so]
        else:
            buf, st = [], [False, False, None, None, None]
        if not state.hasTimedOut:
            for pdf in batches:
                us = (pd.to_datetime(pdf["reading_ts"], utc=True).astype("int64") // 1000)
                buf.extend(zip(us.tolist(), pdf["src_partition"].tolist(),
                               pdf["src_offset"].tolist(), pdf["temperature"].tolist()))
        wm = state.getCurrentWatermarkMs() * 1000
        buf.sort()
        ready = [r for r in buf if r[0] < wm] if wm > 0 else []
        rest = buf[len(ready):]
        out = []
        for r in ready:
            start = _step(kind, r[3] >= hot_at, r, st, limit_us)
            if start is not None:
                out.append((key[0], r[0], r[3], r[1], r[2], start))
        if rest or st[2] is not None or st[0]:
            cols = list(zip(*rest)) if rest else [[], [], [], []]
            state.update((list(cols[0]), list(cols[1]), list(cols[2]), list(cols[3]),
                          st[0], st[1], st[2], st[3], st[4]))
            if rest:
                state.setTimeoutTimestamp(max(rest[0][0] // 1000 + 1, 1))
        else:
            state.remove()
        if out:
            res = pd.DataFrame(out, columns=["device_id", "reading_ts", "temperature",
                                             "src_partition", "src_offset", "first_hot_ts"])
            for c in ("reading_ts", "first_hot_ts"):
                res[c] = pd.to_datetime(np.array(res[c], dtype="int64"), unit="us", utc=True)
            yield res

    valued = (readings.where("temperature IS NOT NULL")
              .withWatermark("reading_ts", delay)
              .dropDuplicates(["src_partition", "src_offset", "reading_ts"]))
    return (valued.groupBy("device_id")
            .applyInPandasWithState(fn, ALERT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))

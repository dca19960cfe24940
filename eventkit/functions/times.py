"""Time conversions: epoch units, time of day at nanosecond precision, zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def nanos_of_day(ts: Column) -> Column:
    """Nanoseconds since UTC midnight of an instant (microsecond source precision)."""
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) * 1000).cast("long")


def time_text_nanos(ts: Column) -> Column:
    """``HH:mm:ss.fffffffff`` of an instant in UTC: nine fraction digits."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    secs = F.floor(micros / 1_000_000)
    frac = (F.pmod(micros, F.lit(1_000_000)) * 1000).cast("string")
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    return F.concat(hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), F.lpad(frac, 9, "0"))


def seconds_path(epoch_ms: Column) -> Column:
    """Instant of ``epoch_ms`` with milliseconds dropped (whole seconds since the epoch)."""
    return F.timestamp_seconds(F.floor(epoch_ms / 1000))


def millis_path(epoch_ms: Column) -> Column:
    """Exact instant of ``epoch_ms``."""
    return F.timestamp_millis(epoch_ms)


def wall_to_instant(wall: Column, zone: str) -> Column:
    """A wall-clock timestamp (no zone) read in ``zone``, as an instant."""
    return F.to_utc_timestamp(wall.cast("timestamp"), zone)


def instant_to_wall(instant: Column, zone: str) -> Column:
    """An instant as the wall clock of ``zone`` (timestamp without zone)."""
    return F.from_utc_timestamp(instant, zone).cast("timestamp_ntz")

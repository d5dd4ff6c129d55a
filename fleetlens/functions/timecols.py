"""Time columns that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

#: Device times outside [2000-01-01, 2100-01-01] are treated as missing (epoch milliseconds).
MIN_DEVICE_MILLIS = 946_684_800_000
MAX_DEVICE_MILLIS = 4_102_444_800_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds (a double) to a timestamp cut to whole milliseconds.

    Null for null, NaN, infinite or out-of-range values, so a seconds-based or zero clock never
    produces a plausible-looking time.
    """
    ms = col_(ms)
    ok = (ms.isNotNull() & ~F.isnan(ms)
          & (ms >= F.lit(float(MIN_DEVICE_MILLIS))) & (ms <= F.lit(float(MAX_DEVICE_MILLIS))))
    return F.when(ok, F.timestamp_millis(F.floor(ms).cast("long")))


def timestamp_to_millis(ts: str | Column) -> Column:
    """Timestamp to epoch milliseconds as a double, the wire type of `timeStamp`."""
    return F.unix_millis(col_(ts)).cast("double")


def floor_to(ts: str | Column, seconds: int) -> Column:
    """Timestamp truncated to a multiple of `seconds` since the epoch (UTC, any session zone)."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(col_(ts)) / F.lit(step)).cast("long") * F.lit(step))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def bucket(ts: str | Column, seconds: int) -> Column:
    """Integer index of the `seconds`-wide epoch-aligned bucket holding `ts`."""
    return F.floor(F.unix_micros(col_(ts)) / F.lit(seconds * MICROS_PER_SECOND)).cast("long")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in seconds, as a double with microsecond precision."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(float(MICROS_PER_SECOND))


def millis_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in whole milliseconds."""
    return F.unix_millis(col_(later)) - F.unix_millis(col_(earlier))

"""Date and time expressions: rounding to a frequency, parts, zones, parsing, durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from dockwatch.functions.scalars import epoch_seconds


def _from_epoch_seconds(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


def floor_to(ts: Column, step_seconds: int) -> Column:
    """Latest multiple of ``step_seconds`` since the epoch at or before ``ts``."""
    s = epoch_seconds(ts)
    return _from_epoch_seconds(s - F.pmod(s, F.lit(step_seconds)))


def ceil_to(ts: Column, step_seconds: int) -> Column:
    """Earliest multiple at or after ``ts`` (``ts`` itself on a boundary)."""
    s = epoch_seconds(ts)
    rem = F.pmod(s, F.lit(step_seconds))
    return _from_epoch_seconds(F.when(rem == 0, s).otherwise(s - rem + step_seconds))


def round_to(ts: Column, step_seconds: int) -> Column:
    """Nearer multiple; an exact half goes to the multiple with an even count since the epoch."""
    s = epoch_seconds(ts)
    rem = F.pmod(s, F.lit(step_seconds))
    down = s - rem
    count_even = F.pmod(F.floor(down / step_seconds), F.lit(2)) == 0
    twice = rem * 2
    up = (twice > step_seconds) | ((twice == step_seconds) & ~count_even)
    return _from_epoch_seconds(F.when(up, down + step_seconds).otherwise(down))


def is_leap_year(year: Column) -> Column:
    return ((F.pmod(year, F.lit(4)) == 0) & (F.pmod(year, F.lit(100)) != 0)) | (F.pmod(year, F.lit(400)) == 0)


def day_name(date: Column) -> Column:
    """English full weekday name."""
    return F.date_format(date, "EEEE")


def weekday_monday0(date: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(date).cast(IntegerType())


def last_business_day(date: Column) -> Column:
    """Latest Monday-to-Friday date on or before ``date``."""
    wd = F.weekday(date)
    return F.date_sub(date, F.when(wd == 5, 1).when(wd == 6, 2).otherwise(0))


def utc_to_local(ts_utc: Column, zone: Column) -> Column:
    """Wall-clock time in ``zone`` (IANA name, daylight saving applied) of a UTC timestamp."""
    return F.from_utc_timestamp(ts_utc.cast("timestamp"), zone).cast("timestamp_ntz")


ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]XXX"


def parse_offset_time_to_utc(text: Column) -> Column:
    """ISO-8601 local time with a UTC offset, as UTC; null when absent or unparsable, never an error."""
    return F.try_to_timestamp(text, F.lit(ISO_OFFSET_FORMAT)).cast("timestamp_ntz")


def floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast(LongType())

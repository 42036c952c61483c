"""Epoch-millisecond conversions and calendar fields, all zone-free.

The log stores event time as epoch milliseconds (UTC). Converting with
``timestamp_seconds`` would give wall-clock values that depend on the
session time zone, so every conversion here is plain arithmetic on a
``TIMESTAMP_NTZ`` epoch literal and gives the same answer in any zone. A time
outside the years 1 to 9999 has no date: reports count it under NULL, and the star
build stops and names the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Milliseconds of 0001-01-01 and of the last moment of 9999-12-31.
CALENDAR = (-62_135_596_800_000, 253_402_300_799_999)


def _dated(ts_ms: Column | str) -> Column:
    """ts, or NULL where it lies outside the calendar, as a time in microseconds does."""
    return F.when(_col(ts_ms).between(*CALENDAR), _col(ts_ms))


def epoch_seconds(ts_ms: Column | str) -> Column:
    """Whole seconds, floor(ts / 1000): milliseconds dropped, never rounded."""
    return F.floor(_col(ts_ms) / F.lit(1000)).cast("bigint")


def start_time(ts_ms: Column | str) -> Column:
    """1970-01-01 00:00:00 plus floor(ts / 1000) seconds, as TIMESTAMP_NTZ."""
    return epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), epoch_seconds(_dated(ts_ms)))


def utc_instant(ts_ms: Column | str) -> Column:
    """The exact UTC wall-clock time of ts (microsecond precision), zone-free."""
    return epoch() + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (_dated(ts_ms) / F.lit(1000)).cast("decimal(20,6)"))


def utc_date(ts_ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      F.floor(_dated(ts_ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_start(ts_ms: Column | str) -> Column:
    """ts truncated to the UTC hour, as TIMESTAMP_NTZ."""
    hours = F.floor(_dated(ts_ms) / F.lit(3_600_000)).cast("bigint")
    return epoch() + F.make_dt_interval(F.lit(0), hours)


def utc_hour(ts_ms: Column | str) -> Column:
    """Hour of the UTC day, 0-23."""
    return F.pmod(F.floor(_col(ts_ms) / F.lit(3_600_000)), F.lit(24)).cast("smallint")


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of week of a timestamp or date, Sunday = 0 to Saturday = 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("smallint")


def month_start(ts_ms: Column | str) -> Column:
    """First day of the UTC calendar month of ts."""
    return F.trunc(utc_date(ts_ms), "month")


def calendar_fields(start: Column | str) -> list[Column]:
    """hour, day, ISO week, month, calendar year, weekday (Sunday = 0) as smallint."""
    s = _col(start)
    return [
        F.hour(s).cast("smallint").alias("hour"),
        F.dayofmonth(s).cast("smallint").alias("day"),
        F.weekofyear(s).cast("smallint").alias("week"),
        F.month(s).cast("smallint").alias("month"),
        F.year(s).cast("smallint").alias("year"),
        weekday_sunday0(s).alias("weekday"),
    ]

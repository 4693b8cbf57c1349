"""Calendar parts of epoch-millisecond timestamps, computed in UTC with integer arithmetic.

Events carry ``ts`` as epoch milliseconds. The time dimension splits the UTC instant at whole second
``floor(ts / 1000)`` into hour, day, ISO week, month, year and weekday (0 = Sunday). Working from
``floor(ms / 86_400_000)`` as a DATE keeps every part independent of the session time zone and inside
whole-stage codegen (no timestamp conversion, no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, divisor: int) -> Column:
    """Integer division rounding towards negative infinity; exact for |c| below 2**53 (all epoch-ms values)."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """The UTC wall-clock time at whole second ``floor(ms / 1000)`` as TIMESTAMP_NTZ."""
    seconds = floor_div(ms, MS_PER_SECOND)
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """Hour of day, 0 to 23, of an epoch-millisecond value in UTC."""
    return (F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def utc_weekday(ms: Column | str) -> Column:
    """Day of week, 0 = Sunday to 6 = Saturday, in UTC."""
    return F.dayofweek(utc_date(ms)) - 1


def minute_start(ms: Column | str) -> Column:
    """Start of the UTC minute holding ``ms``, as epoch milliseconds."""
    return floor_div(ms, MS_PER_MINUTE) * MS_PER_MINUTE


def hour_start(ms: Column | str) -> Column:
    """Start of the UTC hour holding ``ms``, as epoch milliseconds."""
    return floor_div(ms, MS_PER_HOUR) * MS_PER_HOUR


def epoch_ms_to_utc_timestamp(ms: Column | str) -> Column:
    """A TIMESTAMP for an epoch-millisecond instant (the instant itself, shown in the session zone)."""
    return F.timestamp_millis(_col(ms))


def calendar_parts(ms: Column | str) -> list[Column]:
    """hour, day, week (ISO 8601), month, year and weekday (0 = Sunday) as SMALLINT columns."""
    d = utc_date(ms)
    return [
        utc_hour(ms).cast("smallint").alias("hour"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.weekofyear(d).cast("smallint").alias("week"),
        F.month(d).cast("smallint").alias("month"),
        F.year(d).cast("smallint").alias("year"),
        (F.dayofweek(d) - 1).cast("smallint").alias("weekday"),
    ]


def iso_week_monday(ms: Column | str) -> Column:
    """The Monday (UTC date) that starts the ISO week holding ``ms``."""
    d = utc_date(ms)
    # dayofweek: 1 = Sunday ... 7 = Saturday; days since Monday = (dayofweek + 5) mod 7.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))

"""UTC time parsing and calendar parts that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing zone designator: Z, or an offset such as +05:30, -0300 or +09.
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# Full English weekday names, Monday first (the order of Spark's weekday()).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def parse_utc(col: Column) -> Column:
    """Parse time text to a timestamp; text without a zone is taken as UTC.

    ``2015-01-01T23:30:00-02:00`` becomes 2015-01-02 01:30:00 UTC. Unparsable text and
    nulls give null. The result does not depend on the session time zone.
    """
    text = F.trim(col)
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, fractions kept, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional hours; negative when end comes first."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(_MICROS_PER_HOUR))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name of the UTC date."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(ts.isNotNull(), F.element_at(names, F.weekday(utc_date(ts)) + 1))

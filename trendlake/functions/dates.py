"""Tolerant parsing of trending dates and upload times, and time-zone-free UTC parts.

Every expression here gives the same answer whatever the session time zone is:
zone-less upload times are read as UTC, and UTC calendar parts are taken from the
epoch offset rather than from the session's local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yy.dd.mm: two-digit year, then day, then month, each of one or two digits.
TRENDING_DATE_PATTERN = r"^(\d{2})\.(\d{1,2})\.(\d{1,2})\z"

# ISO-8601 upload time: a date, an optional time with up to six fraction digits
# after 'T' or one space, and an optional 'Z' or +hh:mm / -hh:mm offset.
PUBLISH_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?\z"
)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_trending_date(col: Column) -> Column:
    """Parse 'yy.dd.mm' into a date; years 00-68 are 20xx and 69-99 are 19xx.

    Any other shape, or a day that does not exist in its month, gives null.
    """
    shaped = col.rlike(TRENDING_DATE_PATTERN)
    yy = F.regexp_extract(col, TRENDING_DATE_PATTERN, 1).try_cast("int")
    day = F.regexp_extract(col, TRENDING_DATE_PATTERN, 2)
    month = F.regexp_extract(col, TRENDING_DATE_PATTERN, 3)
    year = F.when(yy < 69, yy + 2000).otherwise(yy + 1900)
    iso = F.concat_ws(
        "-", year.cast("string"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")
    )
    return F.when(shaped, iso.try_cast("date"))


def parse_publish_time(col: Column, extra_formats: tuple[str, ...] = ()) -> Column:
    """Parse ISO-8601 upload-time text into a timestamp; text without a zone is UTC.

    Impossible calendar or clock values and every other shape give null, unless
    one of ``extra_formats`` (Spark datetime patterns, read as UTC wall-clock
    time when they carry no zone) accepts the text.
    """
    p = PUBLISH_TIME_PATTERN
    shaped = col.rlike(p)
    date = F.regexp_extract(col, p, 1)
    clock = F.coalesce(F.nullif(F.regexp_extract(col, p, 2), F.lit("")), F.lit("00:00:00"))
    fraction = F.regexp_extract(col, p, 3)
    zone = F.coalesce(F.nullif(F.regexp_extract(col, p, 4), F.lit("")), F.lit("Z"))
    canonical = F.concat(date, F.lit("T"), clock, fraction, zone)
    parsed = F.when(shaped, canonical.try_cast("timestamp"))
    for fmt in extra_formats:
        # The pattern reads wall-clock time in the session zone; shift it to UTC.
        local = F.try_to_timestamp(col, F.lit(fmt))
        parsed = F.coalesce(parsed, F.to_utc_timestamp(local, F.current_timezone()))
    return parsed


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour, 0-23, of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(date: Column) -> Column:
    """Day of week of a date, 1 = Monday to 7 = Sunday."""
    return (F.pmod(F.dayofweek(date) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def month_start(date: Column) -> Column:
    """The first day of the date's month."""
    return F.trunc(date, "month")

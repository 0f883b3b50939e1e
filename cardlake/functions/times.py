"""Time conversions.  The session time zone is UTC (see ``cardlake.session``),
so dates, day and hour truncation below are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text: date, 'T' or space, hours and minutes, optional
# seconds and fraction, optional zone ('Z' or a numeric offset).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$"
# The same with the zone required.
ISO_ZONED_PATTERN = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)$"
# A calendar date written YYYY-MM-DD.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with 'Z' or an offset as a UTC instant; text without a
    zone is read as UTC; anything else is NULL."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_zoned_instant(text: Column) -> Column:
    """ISO-8601 text with 'Z' or an offset as a UTC instant; text without a zone
    and anything else is NULL."""
    return F.when(text.rlike(ISO_ZONED_PATTERN), text.try_cast("timestamp"))


def is_zoned_instant(text: Column) -> Column:
    return text.rlike(ISO_ZONED_PATTERN) & text.try_cast("timestamp").isNotNull()


def parse_date(text: Column) -> Column:
    """YYYY-MM-DD text that names a real calendar day, else NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def iso_utc_text(ts: Column) -> Column:
    """A timestamp written as ISO-8601 UTC text with a 'Z'."""
    return F.date_format(ts, ISO_UTC_FORMAT)


def hour_boundaries_between(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (00:59 to 01:01 is 1)."""
    return F.timestamp_diff("HOUR", F.date_trunc("hour", start), F.date_trunc("hour", end))


def elapsed_hours(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in hours, with fractions."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def utc_day(ts: Column) -> Column:
    """Midnight UTC of the timestamp's day, as a timestamp."""
    return F.date_trunc("day", ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)

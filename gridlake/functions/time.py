"""Time expressions that give the same answer whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text with an optional fraction of up to six digits and an
# optional offset such as Z or +00:00.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with_offset(text: Column) -> Column:
    # Text without an offset is UTC; the session zone must play no part.
    # An offset is a trailing Z or a trailing +hh:mm / -hh:mm.
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))


def parse_utc(text: Column | str) -> Column:
    """ISO text to a timestamp instant; malformed text raises under ANSI mode.

    Uses Spark's built-in ISO-8601 cast, several times faster than a
    pattern-based parse; it also accepts a space for the ``T``.
    """
    text = _as_col(text)
    return _with_offset(text).cast("timestamp")


# The shape of ISO text accepted by try_parse_utc (same as ISO_PATTERN).
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def try_parse_utc(text: Column | str) -> Column:
    """Strict ISO text to a timestamp instant, null when it does not parse.

    The text must have the ``ISO_PATTERN`` shape; the values are then
    checked by Spark's ISO cast, so a month 13 or a 25th hour is null too.
    """
    text = _as_col(text)
    return F.when(text.rlike(_ISO_SHAPE), F.try_to_timestamp(_with_offset(text)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC (unlike to_date, which follows the session)."""
    micros = F.unix_micros(_as_col(ts))
    day = F.lit(MICROS_PER_DAY)
    days = ((micros - F.pmod(micros, day)) / day).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the instant's UTC month."""
    return F.trunc(utc_date(ts), "month")


def is_whole_utc_hour(ts: Column | str) -> Column:
    return F.pmod(F.unix_micros(_as_col(ts)), F.lit(MICROS_PER_HOUR)) == 0


def date_partition_columns(ts: Column | str) -> list[Column]:
    """year (int), month and day (tinyint) of the instant's UTC date."""
    d = utc_date(ts)
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("tinyint").alias("month"),
        F.dayofmonth(d).cast("tinyint").alias("day"),
    ]

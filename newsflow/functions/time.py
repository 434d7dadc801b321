"""Time expressions on zone-less (``timestamp_ntz``) columns holding UTC.

All of them avoid session-zone timestamps, so results do not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First instant of the calendar month of ``ts``, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(ts), "MM").cast("timestamp_ntz")


def day_start(ts: Column) -> Column:
    """Midnight of the calendar day of ``ts``, as ``timestamp_ntz``."""
    return F.to_date(ts).cast("timestamp_ntz")


def iso_weekday(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(F.to_date(ts)) + F.lit(1)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` (negative if ``end`` is earlier), as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000)).cast("bigint")


def parse_iso_utc(text: Column, spark: SparkSession) -> Column:
    """Parse ISO-8601 text to a UTC wall-clock ``timestamp_ntz``; bad text, and a time
    without a date, give null.

    An explicit offset such as ``+02:00`` or ``Z`` is honoured; text without an
    offset is taken as UTC already. The instant goes through its microseconds since
    1970, so the session's zone and its clock changes do not matter.
    """
    text = F.trim(text)
    day = text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$")
    has_offset = text.rlike(r"(?i)[t ]\d.*(z|[+-]\d\d(:?\d\d)?)$")
    zoned = F.when(day, F.concat(text, F.lit("T00:00:00Z"))).when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    micros = F.unix_micros(F.try_to_timestamp(F.when(text.rlike(r"^\d{4}-"), zoned)))
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def utc_iso_text(ts: Column) -> Column:
    """Format a UTC wall-clock ``timestamp_ntz`` as ISO-8601 text with a ``Z``."""
    plain = ts.cast("string")
    micros = F.rpad(F.substring(plain, 21, 6), 6, "0")
    return F.concat(F.substring(plain, 1, 10), F.lit("T"), F.substring(plain, 12, 8), F.lit("."), micros, F.lit("Z"))

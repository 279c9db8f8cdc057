"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
_EPOCH = date(1970, 1, 1)

_ISO_PREFIX_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d"
_COMMON_ISO_PATTERN = _ISO_PREFIX_PATTERN + r":\d\d(?:\.\d+)?\z"
_FULL_ISO_PATTERN = (
    _ISO_PREFIX_PATTERN + r"(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def to_seconds(duration: timedelta) -> int:
    """Convert a duration to whole seconds."""
    return duration // timedelta(seconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    Spark's cast is too lenient for validation: it also accepts ``2024`` or ``10:00``.
    """
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    with_zone = F.regexp_replace(with_seconds, r"(T[\d:.]+)\z", "$1Z")
    return (
        F.when(text.rlike(_COMMON_ISO_PATTERN), F.concat(text, F.lit("Z")))
        .when(text.rlike(_FULL_ISO_PATTERN), with_zone)
        .try_cast("timestamp")
    )


def format_iso(timestamp: Column | str) -> Column:
    """UTC text with six fraction digits, like ``2024-03-04T10:00:00.120000``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    iso_seconds = F.replace(utc_string, F.lit(" "), F.lit("T"))
    fraction = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000)).cast("string")
    return F.concat(iso_seconds, F.lit("."), F.lpad(fraction, 6, "0"))


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / to_seconds(duration))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return F.timestamp_seconds(
        period_number(timestamp, duration) * to_seconds(duration)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def is_on_dates(timestamp_col: str, dates: Iterable[str]) -> Column:
    """Check whether a timestamp column falls on one of the given UTC dates, e.g. 2024-03-04.

    Includes a redundant range predicate so the scan can skip files outside the date range.
    """
    days = sorted((date.fromisoformat(day) - _EPOCH).days for day in dates)
    if not days:
        return F.lit(False)
    start, end = (
        F.timestamp_seconds(F.lit(day * to_seconds(DAY)))
        for day in (days[0], days[-1] + 1)
    )
    in_range = (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)
    return in_range & period_number(timestamp_col, DAY).isin(days)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def compute_watermark(max_event_time: Column | str, delay: timedelta) -> Column:
    """Compute the watermark as Spark does, truncating the maximum event time to milliseconds."""
    return F.timestamp_micros(F.unix_millis(max_event_time) * 1000 - to_micros(delay))

"""Date and time helpers. Timestamps are timezone-naive UTC, so the session time zone has no effect."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.text import trim_whitespace

MOSCOW = "Europe/Moscow"

_ISO_DATETIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)
_ISO_IN_UTC = _ISO_DATETIME + r"Z?\z"
_ISO_WITH_OFFSET = _ISO_DATETIME + r"[+-][0-9]{2}(?::?[0-9]{2})?\z"

# Also matches less common formats: no separators, omitted seconds or minutes, or a decimal comma.
_ISO_ANY = (
    r"\A(?!0000)([0-9]{4})-?([0-9]{2})-?([0-9]{2})[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,]([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)

# Act dates are formatted as `"07" 09 2025 г.` or `07.09.2025 г.`.
_ACT_DATE_YEAR_SUFFIX = r"г\.?"
_DAY_MONTH_YEAR = r"\A([0-9]{1,2})[. ]([0-9]{1,2})[. ](?!0000)([0-9]{4})\z"


def utc_time(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time to UTC, or null if invalid. Assumes UTC when there is no offset."""
    naive_ts = F.replace(text, F.lit("Z")).try_cast("timestamp_ntz")
    zoned_text = F.when(text.rlike(_ISO_WITH_OFFSET), text).otherwise(
        _normalize_iso_timestamp(text)
    )
    converted_ts = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(zoned_text.try_cast("timestamp_ltz")),
        start_of_day(date(1970, 1, 1)),
    )
    return F.when(text.rlike(_ISO_IN_UTC), naive_ts).otherwise(converted_ts)


def _normalize_iso_timestamp(text: Column) -> Column:
    """Normalize an ``_ISO_ANY`` timestamp to include separators, seconds and a time zone, or null if it doesn't match."""
    expanded = F.regexp_replace(
        F.regexp_substr(text, F.lit(_ISO_ANY)), _ISO_ANY, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    return F.regexp_replace(
        F.regexp_replace(expanded, ":(?=[:.])", ":00"), r"\.[0-9]+\z", "$0Z"
    )


def to_moscow_time(utc_ts: Column | str) -> Column:
    """Convert UTC to Moscow local time using historical time zone rules; the offset was not always UTC+3."""
    return F.convert_timezone(F.lit("UTC"), F.lit(MOSCOW), utc_ts)


def parse_act_date(text: Column | str) -> Column:
    """Parse an act's day-first date. Returns null for other formats or invalid dates."""
    cleaned = trim_whitespace(
        F.regexp_replace(F.translate(text, '"', ""), _ACT_DATE_YEAR_SUFFIX, "")
    )
    matched = F.regexp_substr(cleaned, F.lit(_DAY_MONTH_YEAR))
    return F.regexp_replace(matched, _DAY_MONTH_YEAR, "$3-$2-$1").try_cast("date")


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for 00:00:00 on ``day``."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal, so sums are independent of row order."""
    return (end - start).cast("decimal(18,6)")


def get_lookback_range(as_of: date, days: int) -> tuple[date, date]:
    """Return the inclusive start and end dates of the ``days`` full days before ``as_of``."""
    if days < 1:
        raise ValueError("a period needs at least one day")
    return as_of - timedelta(days=days), as_of - timedelta(days=1)

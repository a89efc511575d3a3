"""Helpers for parsing, truncating and formatting timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.basics import as_column

MINUTE = 60
HOUR = 3600

# Spark's built-in cast is too lenient: it parses "60000" as a year and accepts times without an offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)
_EPOCH_MILLIS_PATTERN = r"\A\d{1,13}\z"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset; return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_minute_bucket(text: Column | str) -> Column:
    """Parse a serving table's minute bucket from epoch milliseconds or ISO-8601; return null otherwise."""
    text = as_column(text)
    from_millis = F.timestamp_millis(text.try_cast("long"))
    return F.when(text.rlike(_EPOCH_MILLIS_PATTERN), from_millis).otherwise(
        parse_instant(text)
    )


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other period."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """The instant spelled like ``2026-05-10T14:30:00.000000Z``."""
    return _format_in_utc(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def format_minute_label(timestamp: Column | str) -> Column:
    """Format a timestamp as a chart label, e.g. ``14:30 UTC``."""
    return _format_in_utc(timestamp, "HH:mm 'UTC'")


def _format_in_utc(timestamp: Column | str, pattern: str) -> Column:
    # date_format always uses the session time zone, whereas to_csv accepts an explicit one.
    timestamp = as_column(timestamp)
    options = {"timestampFormat": pattern, "timeZone": "UTC"}
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))

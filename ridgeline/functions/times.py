"""Timestamp and date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds, when

_ISO_WITH_ZONE = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-]\d\d:\d\d)\z"
)
_SECONDS_PER_DAY = 86_400


def instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a zone offset; return null for other text."""
    return when(text.rlike(_ISO_WITH_ZONE), text.try_cast("timestamp"))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")

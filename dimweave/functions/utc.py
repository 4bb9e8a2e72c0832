"""UTC date and time helpers, independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def hours_since_epoch(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole hours since the Unix epoch."""
    return expr(f"floor(unix_seconds({timestamp_col}) / 3600)")


def hour_start(epoch_hour_col: str) -> Column:
    """Convert an :func:`hours_since_epoch` value to the timestamp at the start of that hour."""
    return expr(f"timestamp_seconds({epoch_hour_col} * 3600)")


def time_since_epoch(dt: datetime) -> timedelta:
    """Return the time from the Unix epoch to ``dt``. Naive datetimes are treated as UTC."""
    return (dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - _EPOCH


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal. Naive datetimes are treated as UTC."""
    return expr(
        f"timestamp_micros({time_since_epoch(dt) // timedelta(microseconds=1)})"
    )

"""Timestamp helpers, independent of the session time zone. The warehouse stores UTC as TIMESTAMP_NTZ."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr


def timestamp(dt: datetime | None = None) -> Column:
    """Return a timestamp literal, defaulting to the current time. The value is stable across task retries."""
    dt = dt or datetime.now(timezone.utc)
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return expr(f"CAST({end} - {start} AS decimal(20, 6))")

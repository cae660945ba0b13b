"""Truncate timestamps to UTC periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_month(timestamp: str) -> Column:
    """Return the UTC month of a timestamp, formatted as YYYY-MM."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")

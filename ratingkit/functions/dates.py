"""Calendar dates in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_day(ts), "month")

"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone.

    Used as the partition value of date-partitioned tables, so that a
    partition filter derived from a UTC cutoff never skips a folder holding
    rows the row filter would keep.
    """
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the instant's UTC calendar month (a date), the partition value of monthly tables."""
    return F.trunc(utc_date(ts), "month")

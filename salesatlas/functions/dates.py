"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def year_start(d: Column) -> Column:
    """1 January of the date's year, as a DATE."""
    return F.trunc(d, "year")


def year_start_timestamp(year: Column) -> Column:
    """Midnight of 1 January of ``year`` as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def in_years(d: Column, start_year: int, end_year: int) -> Column:
    """``start_year <= year(d) <= end_year`` written as a date range.

    A range on the raw column can be pushed to the Parquet reader, unlike a
    predicate on ``year(d)``.
    """
    return (d >= F.lit(f"{start_year:04d}-01-01").cast("date")) & (
        d < F.lit(f"{end_year + 1:04d}-01-01").cast("date")
    )

"""Date and timestamp column expressions."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    lit,
    sequence,
    trunc,
    when,
)


def date_range(start: Column | date, end: Column | date) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, empty if ``end < start``."""
    start, end = lit(start), lit(end)
    return when(start <= end, sequence(start, end)).otherwise(
        array().cast("array<date>")
    )


def period_label(date_col: str, grain: str) -> Column:
    """Return the date truncated to day, week or month as a string, or 'undated' if null."""
    start = col(date_col) if grain == "day" else trunc(date_col, grain)
    return coalesce(start.cast("string"), lit("undated"))


def to_ntz_timestamp(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def delivered_before(cutoff: date | datetime) -> Column:
    return col("delivered_at") < to_ntz_timestamp(cutoff)


def delivery_lag_days(date_col: str) -> Column:
    """Return the days from a row's date to its delivery date, negative for future-dated rows."""
    return datediff(col("delivered_at").cast("date"), date_col)

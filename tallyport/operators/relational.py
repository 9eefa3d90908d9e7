"""Relational helpers shared by the data quality checks and cleansing steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnotnull,
    lag,
    length,
    lit,
    raise_error,
    struct,
    when,
)

from tallyport.functions.change import exceeds_threshold
from tallyport.functions.fingerprint import fingerprint
from tallyport.functions.quoting import identifier
from tallyport.layout import Field, Layout, key_columns
from tallyport.settings import MEASURES, VARIATION_THRESHOLD, CheckWindow


def filter_date_range(
    df: DataFrame, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows dated between ``start_date`` and ``end_date``, inclusive."""
    return df.where(col(date_col).between(start_date, end_date))


def filter_lookback(df: DataFrame, date_col: str, window: CheckWindow) -> DataFrame:
    """Keep rows in the lookback period ending on ``window.last_day``, plus any dated later."""
    return df.where(
        col(date_col) > window.last_day - timedelta(days=window.lookback_days)
    )


def filter_outside_band(
    df: DataFrame, column: str, threshold: float = VARIATION_THRESHOLD
) -> DataFrame:
    """Keep rows where ``column`` is strictly above ``threshold`` or below ``-threshold``."""
    return df.where(exceeds_threshold(col(column), threshold))


def select_key_columns(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Select the row key columns."""
    return df.select(*map(identifier, key_columns(df.columns, measures)))


def fingerprint_keys(
    df: DataFrame, keep_cols: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Replace the row key columns, except ``keep_cols``, with a fingerprint.

    Keys can be thousands of characters long, and most jobs only compare them for equality.
    """
    hash_cols = [
        name for name in key_columns(df.columns, measures) if name not in keep_cols
    ]
    passthrough_cols = [
        identifier(name) for name in df.columns if name not in hash_cols
    ]
    return df.select(
        *passthrough_cols, *fingerprint([identifier(name) for name in hash_cols])
    )


def conform_projection(
    df: DataFrame, layout: Layout, constants: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast columns and constants to match ``layout``.

    A column value that can't be cast fails the job, regardless of the session's ANSI mode.
    """
    source_types, columns = dict(df.dtypes), []
    for field in layout:
        if constants and field.name in constants:
            columns.append(
                lit(constants[field.name]).cast(field.spark_type).alias(field.name)
            )
        elif source_types.get(field.name) == field.spark_type:
            columns.append(identifier(field.name))
        else:
            value = col(identifier(field.name))
            cast_value = value.try_cast(field.spark_type)
            error = raise_error(f"a value of {field.name} doesn't fit {field.sql_type}")
            cast_failed = value.isNotNull() & cast_value.isNull()
            columns.append(
                when(cast_failed, error).otherwise(cast_value).alias(field.name)
            )
    return df.select(*columns)


def enforce_column_lengths(df: DataFrame, layout: Layout) -> DataFrame:
    """Select the columns of ``layout``, failing the job if a string exceeds its maximum length."""

    def enforce_length(field: Field) -> Column:
        value = col(identifier(field.name))
        if field.max_length is None:
            return value
        error = raise_error(f"a value of {field.name} doesn't fit {field.sql_type}")
        return (
            when(length(value) > field.max_length, error)
            .otherwise(value)
            .alias(field.name)
        )

    return df.select(*map(enforce_length, layout))


def select_layout_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Select the columns of ``layout`` by exact name, filling missing columns with null."""
    missing_cols = {field.name for field in layout} - set(df.columns)
    return conform_projection(df, layout, dict.fromkeys(missing_cols))


def anti_join_on_key(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose join key has no match in ``other_df``, using null-safe equality."""
    other_keys = other_df.select(struct(*key_cols).alias("taken key"))
    return df.join(other_keys, struct(*key_cols) == col("taken key"), "left_anti")


def select_distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def sum_by_dimensions(
    df: DataFrame, dimensions: Sequence[str], measure: str
) -> DataFrame:
    """Sum ``measure`` by ``dimensions``. The sum is null if all values in the group are null."""
    return df.groupBy(*dimensions).agg(F.sum(measure).alias(measure))


def daily_totals(
    df: DataFrame, date_col: str, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Return total ``visitors`` for each series and date in ``df``, excluding null dates."""
    totals = sum_by_dimensions(
        df.where(isnotnull(date_col)), [*series_cols, date_col], "uniquevisitors"
    )
    return totals.withColumnRenamed("uniquevisitors", "visitors")


def with_previous_value(
    daily_df: DataFrame, date_col: str, value_col: str, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``prev_date`` and ``prev_<value_col>`` from the previous available date in each series.

    ``daily_df`` has one row per series and date, so the date count bounds each window partition.
    """
    series_window = Window.partitionBy(*series_cols).orderBy(date_col)
    return daily_df.withColumns(
        {
            "prev_date": lag(date_col).over(series_window),
            f"prev_{value_col}": lag(value_col).over(series_window),
        }
    )


def order_findings(
    findings: DataFrame,
    date_col: str,
    group_cols: Sequence[str] = (),
    newest_first: bool = False,
) -> DataFrame:
    """Sort findings for display by ``group_cols`` and then by date, with null dates last."""
    return findings.orderBy(
        *group_cols, (desc_nulls_last if newest_first else asc_nulls_last)(date_col)
    )

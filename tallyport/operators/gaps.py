"""Detect missing dates and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    try_divide,
    when,
)

from tallyport.functions.dates import date_range, delivery_lag_days
from tallyport.functions.measures import is_recurring, sum_or_zero
from tallyport.operators.relational import filter_date_range, select_distinct_values
from tallyport.settings import CheckWindow


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a calendar with one row per date in the inclusive range, in the column ``days``."""
    single_row = spark.range(1, numPartitions=1)
    return single_row.select(explode(date_range(start_date, end_date)).alias("days"))


def build_spanning_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Build a calendar from the earliest through the latest date in ``df``."""
    span = df.agg(date_range(F.min(date_col), F.max(date_col)).alias("span"))
    return span.select(explode("span").alias("days"))


def find_calendar_gaps(calendar: DataFrame, df: DataFrame, date_col: str) -> DataFrame:
    """Return calendar dates missing from ``df``, deduplicating its dates before the anti join."""
    return calendar.join(
        select_distinct_values(df, date_col).toDF("days"), "days", "left_anti"
    )


def fill_calendar(
    daily_df: DataFrame, date_col: str, series_cols: Sequence[str], window: CheckWindow
) -> DataFrame:
    """Return one row per series and date in the check window, with null values for missing dates.

    Each row is exploded to fill the gap before it. A series' last row also fills the trailing gap.
    """
    series_window, (start, end) = Window.partitionBy(*series_cols).orderBy(
        date_col
    ), map(lit, window.span)
    fill_start = greatest(date_add(lag(date_col).over(series_window), 1), start)
    is_last = lead(lit(False), 1, True).over(series_window)
    fill_end = when(is_last | (col(date_col) > end), end).otherwise(col(date_col))
    value_exprs = [
        when(col(date_col) == col("filled_day"), col(name)).alias(name)
        for name in daily_df.columns
        if name not in (*series_cols, date_col)
    ]
    return (
        daily_df.withColumn("stretch", date_range(fill_start, fill_end))
        .withColumn("filled_day", explode("stretch"))
        .select(*series_cols, col("filled_day").alias(date_col), *value_exprs)
    )


def find_missing_date_ranges(
    df: DataFrame, date_col: str, series_cols: Sequence[str], window: CheckWindow
) -> DataFrame:
    """Return contiguous ranges of missing dates per series, for supplier backfill requests."""
    start = lit(window.first_day)
    end = lit(window.last_day)
    date_in_range = when(col(date_col).between(start, end), col(date_col))
    # Add a sentinel date on each side of the range so every gap lies between two adjacent rows.
    padded_dates = explode(array(date_sub(start, 1), "present", date_add(end, 1)))
    is_leading = col("gap_start") == start
    is_trailing = col("gap_end") == end
    return (
        df.select(*series_cols, date_in_range.alias("present"))
        .distinct()
        .select(*series_cols, padded_dates.alias("present"))
        .where("present IS NOT NULL")
        .select(
            *series_cols,
            date_add("present", 1).alias("gap_start"),
            date_sub(
                lead("present").over(
                    Window.partitionBy(*series_cols).orderBy("present")
                ),
                1,
            ).alias("gap_end"),
        )
        .where("gap_start <= gap_end")
        .withColumns(
            {
                "n_days": datediff("gap_end", "gap_start") + 1,
                "kind": when(is_leading & is_trailing, "whole")
                .when(is_leading, "leading")
                .when(is_trailing, "trailing")
                .otherwise("inner"),
            }
        )
    )


def find_segment_outages(
    traffic: DataFrame, segment_col: str, window: CheckWindow
) -> DataFrame:
    """Find dates on which a topic has data but a segment seen both earlier and later has none.

    ``coverage`` is the fraction of the topic's dates on which the segment has data. A value near 1
    means a gap is unusual.
    """
    segment_dates = (
        filter_date_range(traffic, "date", *window.span)
        .groupBy("topic", segment_col, "date")
        .agg(bool_or(isnotnull(segment_col)).alias("is_named"))
    )
    segment_window = Window.partitionBy("topic", segment_col)
    missing_dates = (
        segment_dates.where("is_named")
        .select(
            "topic",
            segment_col,
            col("date").alias("last_seen"),
            lead("date").over(segment_window.orderBy("date")).alias("next_seen"),
            count("*").over(segment_window).alias("segment_days"),
        )
        .withColumn(
            "date",
            explode(date_range(date_add("last_seen", 1), date_sub("next_seen", 1))),
        )
    )
    topic_dates = (
        segment_dates.select("topic", "date")
        .distinct()
        .withColumn("topic_days", count("*").over(Window.partitionBy("topic")))
    )
    return missing_dates.join(topic_dates, ["topic", "date"]).selectExpr(
        "topic",
        segment_col,
        "date AS missing_date",
        "last_seen",
        "next_seen",
        "segment_days / topic_days AS coverage",
    )


def compute_delivery_completeness(traffic: DataFrame) -> DataFrame:
    """Compute the cumulative share of each topic's recurring data by delivery lag in days."""
    topic_window = Window.partitionBy("topic")
    cumulative_window = topic_window.orderBy("lag_days")
    return (
        traffic.where(is_recurring() & isnotnull("date"))
        .groupBy("topic", delivery_lag_days("date").alias("lag_days"))
        .agg(
            count("*").alias("n_rows"), sum_or_zero("uniquevisitors").alias("visitors")
        )
        .withColumns(
            {
                share_col: try_divide(
                    F.sum(count_col).over(cumulative_window),
                    F.sum(count_col).over(topic_window),
                )
                for share_col, count_col in (
                    ("row_share", "n_rows"),
                    ("visitor_share", "visitors"),
                )
            }
        )
    )

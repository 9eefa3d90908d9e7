"""Daily data quality checks (missing dates, duplicates, variation) and reports built on them.

Each check returns its findings as rows and passes if there are none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    size,
)

from tallyport.functions.change import exceeds_threshold
from tallyport.functions.dates import date_range
from tallyport.functions.fingerprint import FINGERPRINT_COLUMNS
from tallyport.functions.measures import month_start, sum_or_zero
from tallyport.layout import Dataset, day_column
from tallyport.operators.duplicates import find_duplicate_dates
from tallyport.operators.gaps import build_calendar, find_calendar_gaps, fill_calendar
from tallyport.operators.relational import (
    filter_date_range,
    filter_lookback,
    fingerprint_keys,
    filter_outside_band,
)
from tallyport.operators.swings import find_variation_days, with_daily_changes
from tallyport.runtime import local_frame, union_all
from tallyport.settings import MEASURES, RUN_HOUR, CheckWindow

FINDING_SCHEMA = "check_name string, table_name string, finding_date date, pct_diff double, detail string"


def missing_dates(tables: Mapping[str, DataFrame], window: CheckWindow) -> DataFrame:
    """Return ``table_name`` and ``missing_date`` for each expected date with no rows."""

    def find_gaps(name: str, df: DataFrame) -> DataFrame:
        date_col = day_column(df.columns)
        calendar = build_calendar(df.sparkSession, *window.span)
        gaps = find_calendar_gaps(
            calendar, filter_date_range(df, date_col, *window.span), date_col
        )
        return gaps.select(
            lit(name).alias("table_name"), col("days").alias("missing_date")
        )

    return union_all(find_gaps(name, df) for name, df in tables.items())


def duplicated_dates(
    tables: Mapping[str, DataFrame], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return ``table_name`` and ``duplicate_date`` for all historical dates with duplicate keys."""

    def find_duplicates(name: str, df: DataFrame) -> DataFrame:
        dates = find_duplicate_dates(df, day_column(df.columns), measures).toDF(
            "duplicate_date"
        )
        return dates.select(lit(name).alias("table_name"), "duplicate_date")

    return union_all(find_duplicates(name, df) for name, df in tables.items())


def recent_swings(
    df: DataFrame, window: CheckWindow, date_col: str = "udate"
) -> DataFrame:
    """Find dates in the lookback period whose change in visitors exceeds the threshold.

    The first date of the period has no previous value to compare against.
    """
    recent_df = filter_lookback(df, date_col, window)
    return find_variation_days(recent_df, date_col, threshold=window.threshold).drop(
        "prev_date"
    )


def run_all_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    variation_tables: Mapping[str, DataFrame],
    window: CheckWindow,
) -> DataFrame:
    """Run all three checks and return their findings in ``FINDING_SCHEMA``.

    Each check skips tables that lack its required columns.
    """
    findings = [local_frame(spark, [], FINDING_SCHEMA)]
    if dated := {name: df for name, df in tables.items() if day_column(df.columns)}:
        results = {
            "missing_date": missing_dates(dated, window),
            "duplicate": duplicated_dates(dated),
        }
        findings += [
            result.toDF("table_name", "finding_date").selectExpr(
                "*",
                f"'{check_name}' AS check_name",
                "NULL AS pct_diff",
                "NULL AS detail",
            )
            for check_name, result in results.items()
        ]
    detail = format_string(
        "Visitors = %s, Prior day's visitors = %d, %%Change = %.2f",
        expr("coalesce(string(visitors), 'None')"),
        "prev_visitors",
        "pct_diff",
    )
    findings += [
        recent_swings(df, window).select(
            lit("variation").alias("check_name"),
            lit(name).alias("table_name"),
            col("udate").alias("finding_date"),
            "pct_diff",
            detail.alias("detail"),
        )
        for name, df in variation_tables.items()
        if {"udate", "uniquevisitors"} <= set(df.columns)
    ]
    return union_all(findings)


def check_datasets(
    row_keys: DataFrame, datasets: Sequence[Dataset], window: CheckWindow
) -> DataFrame:
    """Count missing and duplicate dates per dataset from the row keys of its valid lines.

    ``row_keys`` has ``table_name``, ``day`` and a fingerprint, regardless of the dataset's schema.
    """
    date_cols = {
        (dataset.name, day_column(dataset.column_names)) for dataset in datasets
    }
    daily_counts = (
        row_keys.groupBy("table_name", "day", *FINGERPRINT_COLUMNS)
        .count()
        .groupBy("table_name", "day")
        .agg(F.sum("count").alias("n_rows"), expr("sum(count - 1) AS n_surplus"))
    )
    is_expected = col("day").between(window.first_day, window.last_day)
    return (
        local_frame(
            row_keys.sparkSession,
            sorted(date_cols),
            "table_name string, day_column string",
        )
        .unionByName(daily_counts, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.max("day_column").alias("day_column"),
            sum_or_zero("n_rows").alias("n_rows"),
            (window.n_days - count_if(is_expected)).alias("n_missing_days"),
            expr("count_if(n_surplus > 0) AS n_duplicate_days"),
            sum_or_zero("n_surplus").alias("n_surplus"),
        )
    )


def quality_scorecard(
    df: DataFrame, series_keys: Sequence[str], window: CheckWindow
) -> DataFrame:
    """Count missing, duplicate, anomalous and clean dates per series and month of the window."""
    date_col = day_column(df.columns)
    daily_stats = (
        fingerprint_keys(df, [*series_keys, date_col])
        .groupBy(*series_keys, date_col, *FINGERPRINT_COLUMNS)
        .agg(count("*").alias("n_rows"), F.sum("uniquevisitors").alias("visitors"))
        .groupBy(*series_keys, date_col)
        .agg(
            expr("max(n_rows) > 1 AS is_duplicated"),
            F.sum("visitors").alias("visitors"),
        )
    )
    # Null dates sort first. They keep the series in the report but don't count as a previous day.
    is_anomaly = isnotnull("prev_date") & exceeds_threshold(
        col("pct_diff"), window.threshold
    )
    quality_flags = with_daily_changes(daily_stats, date_col, series_keys).select(
        *series_keys, date_col, "is_duplicated", is_anomaly.alias("is_swinging")
    )
    return (
        fill_calendar(quality_flags, date_col, series_keys, window)
        .groupBy(*series_keys, month_start(date_col))
        .agg(
            count("*").alias("n_days"),
            count_if(isnull("is_duplicated")).alias("n_missing"),
            count_if("is_duplicated").alias("n_duplicate"),
            count_if("is_swinging").alias("n_swing"),
            expr("count_if(NOT is_duplicated AND NOT is_swinging) AS n_clean"),
        )
    )


def replay_checks(df: DataFrame, first_run: date, window: CheckWindow) -> DataFrame:
    """Count point-in-time findings for each run from ``first_run`` through ``window.run_date``.

    Each run sees all the data of the previous run. Instead of checking the table once per run, it
    is therefore enough to find the first run in which a date has data and the first in which it
    has duplicates.
    """
    date_col = day_column(df.columns)
    last_run = window.run_date
    seen_on = expr(f"date(delivered_at - INTERVAL {RUN_HOUR} HOURS) + 1")
    keyed_df = fingerprint_keys(df, [date_col]).withColumn(
        "seen_on", greatest(seen_on, lit(first_run))
    )

    def explode_runs(
        dates: DataFrame, start: Column, end: Column | date = last_run
    ) -> DataFrame:
        return dates.withColumn("run_date", explode(date_range(start, end)))

    loaded_dates = explode_runs(
        filter_date_range(keyed_df, date_col, *window.span)
        .groupBy(date_col)
        .agg(F.min("seen_on").alias("seen_on")),
        greatest("seen_on", date_add(date_col, window.lag_days)),
    )
    arrival_rank = row_number().over(
        Window.partitionBy(*FINGERPRINT_COLUMNS, date_col).orderBy("seen_on")
    )
    duplicates = explode_runs(
        keyed_df.withColumn("arrival", arrival_rank)
        .where("arrival = 2")
        .groupBy(date_col)
        .agg(F.min("seen_on").alias("seen_on")),
        col("seen_on"),
    )
    last_run_in_lookback = date_add(
        date_col, window.lag_days + window.lookback_days - 1
    )
    totals = (
        explode_runs(
            keyed_df.where(isnotnull(date_col))
            .groupBy(date_col, "seen_on")
            .agg(F.sum("uniquevisitors").alias("visitors")),
            col("seen_on"),
            least(last_run_in_lookback, lit(last_run)),
        )
        .groupBy("run_date", date_col)
        .agg(F.sum("visitors").alias("visitors"))
    )
    anomalies = filter_outside_band(
        with_daily_changes(totals, date_col, ["run_date"]), "pct_diff", window.threshold
    )
    runs = build_calendar(df.sparkSession, first_run, last_run).toDF("run_date")
    facts = {
        "run": runs,
        "filled": loaded_dates,
        "duplicated": duplicates,
        "swinging": anomalies,
    }
    n_expected = size(
        date_range(window.first_day, date_sub("run_date", window.lag_days))
    )
    return (
        union_all(
            dates.selectExpr("run_date", f"'{fact}' AS fact")
            for fact, dates in facts.items()
        )
        .groupBy("run_date")
        .agg(
            (n_expected - expr("count_if(fact = 'filled')")).alias("n_missing_days"),
            expr("count_if(fact = 'duplicated') AS n_duplicate_days"),
            expr("count_if(fact = 'swinging') AS n_swing_days"),
        )
    )

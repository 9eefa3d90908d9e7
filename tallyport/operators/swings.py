"""Detect and explain anomalous changes in daily visitor totals.

Rows are aggregated by day before windowing, so window size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    expr,
    row_number,
    size,
    sort_array,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tallyport.functions.change import exceeds_threshold, pct_change
from tallyport.functions.measures import sum_or_zero
from tallyport.operators.merging import latest_rows
from tallyport.operators.relational import (
    daily_totals,
    fingerprint_keys,
    filter_outside_band,
    with_previous_value,
)
from tallyport.settings import VARIATION_THRESHOLD


def with_daily_changes(
    totals: DataFrame, date_col: str, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``prev_date``, ``prev_visitors`` and ``pct_diff`` to daily totals of ``visitors``."""
    pct_diff = pct_change(col("visitors"), col("prev_visitors"))
    return with_previous_value(totals, date_col, "visitors", series_cols).withColumn(
        "pct_diff", pct_diff
    )


def find_variation_days(
    df: DataFrame,
    date_col: str,
    series_cols: Sequence[str] = (),
    threshold: float = VARIATION_THRESHOLD,
) -> DataFrame:
    """Find days whose change from the series' previous available day exceeds the threshold."""
    changes = with_daily_changes(
        daily_totals(df, date_col, series_cols), date_col, series_cols
    )
    return filter_outside_band(changes, "pct_diff", threshold)


def compute_changes_by_basis(
    df: DataFrame, date_col: str, threshold: float = VARIATION_THRESHOLD
) -> DataFrame:
    """Compute daily changes over all 'delivered' rows and over the 'latest' row per key.

    A change flagged only on the 'delivered' basis is caused by duplicates rather than real traffic.
    """
    latest = latest_rows(fingerprint_keys(df, [date_col]), ["uniquevisitors"])
    combined = df.selectExpr("'delivered' AS basis", date_col, "uniquevisitors").union(
        latest.selectExpr("'latest' AS basis", date_col, "uniquevisitors")
    )
    changes = with_daily_changes(
        daily_totals(combined, date_col, ["basis"]), date_col, ["basis"]
    )
    return changes.withColumn("flagged", exceeds_threshold(col("pct_diff"), threshold))


def attribute_variation(
    df: DataFrame,
    date_col: str,
    dimensions: Sequence[str],
    threshold: float = VARIATION_THRESHOLD,
) -> DataFrame:
    """For each flagged day and dimension, return the value with the largest change in visitors."""
    # Two rows per calendar day at most, so it is safe to broadcast.
    comparison_days = find_variation_days(df, date_col, threshold=threshold).selectExpr(
        f"{date_col} AS swing_day",
        "prev_date",
        f"explode(array({date_col}, prev_date)) AS {date_col}",
    )
    visitors = col("uniquevisitors")
    is_variation_day = col(date_col) == col("swing_day")
    delta_rank_window = Window.partitionBy("swing_day", "dimension").orderBy(
        F.abs("delta").desc(), asc_nulls_last("top_value")
    )
    return (
        df.join(broadcast(comparison_days), date_col)
        .unpivot(
            [*comparison_days.columns, "uniquevisitors"],
            list(dimensions),
            "dimension",
            "top_value",
        )
        .groupBy("swing_day", "dimension", "prev_date", "top_value")
        .agg(
            sum_or_zero(when(is_variation_day, visitors)).alias("visitors"),
            sum_or_zero(when(~is_variation_day, visitors)).alias("prev_visitors"),
        )
        .withColumn("delta", expr("visitors - prev_visitors"))
        .withColumn("place", row_number().over(delta_rank_window))
        .where("place = 1")
        .drop("place")
        .withColumnRenamed("swing_day", date_col)
    )


def find_weekday_anomalies(
    df: DataFrame,
    date_col: str,
    series_cols: Sequence[str],
    lookback_weeks: int = 4,
    min_weeks: int = 2,
    threshold: int = VARIATION_THRESHOLD,
) -> DataFrame:
    """Find days whose total deviates from the median of the same weekday in the preceding weeks.

    Unlike the day-over-day check, this doesn't flag weekends or the day after an outage.
    """
    weekday_window = (
        Window.partitionBy(*series_cols, weekday(date_col))
        .orderBy(unix_date(date_col))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    # Twice the median is an integer, which keeps the comparison exact.
    doubled_median = "CAST(get(earlier, (n_weeks - 1) DIV 2) AS DECIMAL(20)) + get(earlier, n_weeks DIV 2)"
    return (
        daily_totals(df, date_col, series_cols)
        .where("visitors IS NOT NULL")
        .withColumn(
            "earlier", sort_array(collect_list("visitors").over(weekday_window))
        )
        .withColumn("n_weeks", size("earlier"))
        .withColumn("doubled", expr(doubled_median))
        .where(col("n_weeks") >= min_weeks)
        .where(
            expr("abs(doubled - visitors - visitors) * 100")
            > F.abs("doubled") * threshold
        )
        .withColumn("baseline", expr("double(doubled) / 2"))
        .select(*series_cols, date_col, "visitors", "baseline", "n_weeks")
        .withColumn("ratio", try_divide("visitors", "baseline"))
    )

"""Baselines, forecasts and alert thresholds for daily visitor time series.

Rows are pre-aggregated by day, so each model receives at most one row per series and date.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    datediff,
    exp,
    explode,
    expr,
    get,
    isnotnull,
    lag,
    least,
    lit,
    median,
    pandas_udf,
    regr_slope,
    size,
    unix_date,
    weekday,
    when,
)

from tallyport.functions.dates import date_range
from tallyport.operators.gaps import fill_calendar
from tallyport.operators.relational import (
    daily_totals,
    filter_date_range,
    with_previous_value,
)
from tallyport.settings import CheckWindow

_LOG_VISITORS = "if(visitors > 0, ln(visitors), NULL)"


def fit_baseline(
    traffic: DataFrame, window: CheckWindow, min_days: int = 14
) -> DataFrame:
    """Estimate ``expected`` visitors per topic for every day of the window, including missing days.

    Fits the log of the positive totals by least squares, with one intercept per weekday and a
    shared slope. The closed-form solution fits the slope to values centred on their weekday means.
    Topics with fewer than ``min_days`` positive totals, or none for some weekday, are excluded.
    """
    by_topic = Window.partitionBy("topic")
    by_weekday = Window.partitionBy("topic", "weekday")
    totals = daily_totals(
        filter_date_range(traffic, "date", *window.span), "date", ["topic"]
    )
    day = unix_date("date")
    log_visitors = expr(_LOG_VISITORS)
    return (
        fill_calendar(totals, "date", ["topic"], window)
        .withColumn("weekday", weekday("date"))
        .withColumns(
            {
                "mean_level": avg(log_visitors).over(by_weekday),
                "days_off": day
                - avg(when(log_visitors.isNotNull(), day)).over(by_weekday),
            }
        )
        .withColumns(
            {
                "slope": regr_slope(log_visitors - col("mean_level"), "days_off").over(
                    by_topic
                ),
                "n_days": F.count(log_visitors).over(by_topic),
                "has_all_weekdays": bool_and(isnotnull("mean_level")).over(by_topic),
            }
        )
        .where((col("n_days") >= min_days) & col("has_all_weekdays"))
        .withColumn("expected", expr("exp(mean_level + slope * days_off)"))
        .selectExpr(
            "topic",
            "date",
            "visitors",
            "expected",
            "try_divide(visitors, expected) ratio",
        )
    )


def forecast(
    traffic: DataFrame,
    start_date: date,
    n_days: int = 28,
    trend_weeks: int = 12,
    recent_days: int = 56,
) -> DataFrame:
    """Forecast each topic's visitors from ``start_date`` using earlier data, and join the actuals.

    On a log scale, the forecast is the sum of trend, weekly seasonality and a recent level shift.
    All three use medians for robustness to duplicate and partial deliveries. Forecasts are capped
    at twice the topic's highest daily total, and a topic without a positive total gets 0.
    """
    end_date = start_date + timedelta(days=n_days - 1)
    by_topic = Window.partitionBy("topic")
    by_weekday = Window.partitionBy("topic", "weekday")
    day = datediff("date", lit(start_date))
    log_visitors = expr(_LOG_VISITORS)

    def seasonal_diff(value: Column) -> Column:
        return value - lag(value, trend_weeks).over(by_weekday.orderBy("date"))

    is_recent = (
        day > F.max(when(log_visitors.isNotNull(), day)).over(by_topic) - recent_days
    )
    weekday_effects = (
        expr(f"max(rhythm) FILTER (WHERE weekday = {dow})") for dow in range(7)
    )
    models = (
        daily_totals(traffic.where(col("date") < start_date), "date", ["topic"])
        .repartition("topic")
        .withColumn("weekday", weekday("date"))
        .withColumn("growth", seasonal_diff(log_visitors) / seasonal_diff(day))
        .withColumn("slope", coalesce(median("growth").over(by_topic), lit(0.0)))
        .withColumns(
            {"detrended": log_visitors - col("slope") * day, "is_recent": is_recent}
        )
        .withColumn("rhythm", median("detrended").over(by_weekday))
        .groupBy("topic", "slope")
        .agg(
            array(*weekday_effects).alias("week"),
            median("detrended").alias("any_weekday"),
            expr("median(detrended - rhythm) FILTER (WHERE is_recent) AS shift"),
            (F.max(log_visitors) + math.log(2)).alias("ceiling"),
        )
    )
    seasonality = coalesce(get("week", weekday("date")), "any_weekday")
    predicted = exp(least(seasonality + col("shift") + col("slope") * day, "ceiling"))
    actual = daily_totals(
        filter_date_range(traffic, "date", start_date, end_date), "date", ["topic"]
    )
    return (
        models.withColumn("date", explode(date_range(start_date, end_date)))
        .select("topic", "date", coalesce(predicted, lit(0.0)).alias("forecast"))
        .join(actual, ["topic", "date"], "left")
        .selectExpr("topic", "date", "visitors AS actual", "forecast")
    )


def alert_bands(
    traffic: DataFrame, series_keys: Sequence[str], n_sigma: float = 3.0
) -> DataFrame:
    """Compute lower and upper alert thresholds for each series' day-over-day ratio.

    Thresholds use the mean and standard deviation of the log ratios after iterative sigma
    clipping, so that past incidents don't widen the band and mask future ones.
    """

    def sigma_clip(log_ratios: np.ndarray) -> tuple[int, int, float, float]:
        for n_iter in count():
            mean = log_ratios.mean()
            margin = n_sigma * log_ratios.std()
            inliers = log_ratios[np.abs(log_ratios - mean) <= margin + 1e-9]
            if len(inliers) == len(log_ratios):
                return (
                    len(inliers),
                    n_iter,
                    math.exp(mean - margin),
                    math.exp(mean + margin),
                )
            log_ratios = inliers

    @pandas_udf("n_kept bigint, n_rounds int, low_ratio double, high_ratio double")
    def compute_band(log_ratios: pd.Series) -> pd.DataFrame:
        columns = ["n_kept", "n_rounds", "low_ratio", "high_ratio"]
        return pd.DataFrame(map(sigma_clip, log_ratios), columns=columns)

    positive_totals = daily_totals(traffic, "date", series_keys).where("visitors > 0")
    return (
        with_previous_value(positive_totals, "date", "visitors", series_keys)
        .where("datediff(date, prev_date) = 1")
        .groupBy(*series_keys)
        .agg(expr("collect_list(ln(visitors / prev_visitors)) AS changes"))
        .withColumn("n_changes", size("changes").cast("bigint"))
        .where("n_changes >= 2")
        .withColumn("band", compute_band("changes"))
        .select(*series_keys, "n_changes", "band.*")
    )

"""Queries that fit baselines, forecasts, alert thresholds, panel weights and classifiers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyport.models import addresses, loans, raking, visitors
from tallyport.queries.defaults import WINDOW, read_hits_and_rules
from tallyport.sources.tables import read_table

TRAINING_CUTOFF = date(2014, 10, 1)
FORECAST_START = date(2014, 11, 1)


def visitor_baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each topic's trend and weekly seasonality to impute missing days and measure deviations.

    ``ratio`` is the observed ``visitors`` divided by ``expected``, or null for a missing day.
    """
    return visitors.fit_baseline(read_table(spark, folder, "site_traffic"), WINDOW)


def visitor_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each topic's daily visitors four weeks ahead, as a baseline for new deliveries.

    ``forecast`` is trained only on dates before November. ``actual`` is the value later delivered.
    """
    return visitors.forecast(read_table(spark, folder, "site_traffic"), FORECAST_START)


def robust_swing_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Derive alert thresholds per topic and country from history, instead of using a fixed 10%.

    A day is anomalous if its day-over-day visitor ratio is outside ``low_ratio`` to ``high_ratio``.
    Of the ``n_changes`` ratios, ``n_kept`` remain after ``n_rounds`` of outlier clipping.
    """
    return visitors.alert_bands(
        read_table(spark, folder, "site_traffic"), ["topic", "countrycode"]
    )


def panel_raking_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly raking weights to match each topic's overall platform, gender and age mix."""
    traffic_df = read_table(spark, folder, "site_traffic")
    return raking.raking_weights(traffic_df, ["platform", "gender", "age"])


def loan_approval_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the approval probability for each application profile delivered since October."""
    return loans.predict_approval_probabilities(
        read_table(spark, folder, "loan_applications"), TRAINING_CUTOFF
    )


def checkout_url_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each URL first seen since October is to be a checkout.

    ``matched`` flags a URL rule match. An unmatched URL with a high ``score`` may need a new rule.
    """
    return addresses.score_new_addresses(
        *read_hits_and_rules(spark, folder), TRAINING_CUTOFF
    )


def suggest_checkout_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest URL patterns for unmatched purchase confirmations, by descending hit count."""
    suggestions_df = addresses.suggest_rules(*read_hits_and_rules(spark, folder))
    return suggestions_df.orderBy(
        desc("n_rows"), "domain_like", "path_like", "params_equals"
    )

"""Approximate queries for distinct keys, distinct values, quantiles and frequent URLs."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.url_rules import URL_COLUMNS, is_matched
from tallyport.operators import sketches
from tallyport.queries.defaults import TYPED_TABLES, read_hits_and_rules, read_tables
from tallyport.sinks.warehouse import Warehouse
from tallyport.sources.tables import read_table


def approx_duplicate_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate duplicate rates per table and month to see where the exact check is worth running.

    ``n_rows`` is exact and ``approx_keys`` is accurate to within a few percent. ``surplus_share``
    is the fraction of rows that duplicate an existing key.
    """
    return sketches.estimate_duplicate_rates(read_tables(spark, folder, TYPED_TABLES))


def approx_dimension_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and 28-day host, path and parameter cardinality from stored daily sketches.

    A spike in ``approx_day`` or ``approx_28_days`` indicates that the site's URLs have
    changed. ``n_values`` is the exact count of non-null values for the day.
    """
    hits = read_table(spark, folder, "checkout_hits")
    warehouse = Warehouse.scratch(spark, "main")
    warehouse.replace(
        "address_sketches", sketches.build_daily_sketches(hits, "udate", URL_COLUMNS)
    )
    return sketches.estimate_trailing_cardinality(
        warehouse.read("address_sketches"), "udate"
    )


def approx_visitor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of per-row visitor counts to detect changes in the supplier's scaling."""
    return sketches.estimate_visitor_quantiles(
        read_table(spark, folder, "site_traffic")
    )


def approx_frequent_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Find URLs that account for at least 0.1% of the hits not matched by any checkout rule.

    The error in ``approx_rows`` is less than 0.05% of the unmatched hits.
    """
    hits, rules = read_hits_and_rules(spark, folder)
    return sketches.find_frequent_values(
        hits.where(~is_matched(rules)), ["domain", "path"]
    )

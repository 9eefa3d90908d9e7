"""Identify completed checkouts in page hits, report on them and monitor rule coverage.

Rules are applied as scan predicates rather than joined, so a hit matching several counts once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    grouping,
    lit,
    struct,
    try_divide,
    when,
)

from tallyport.functions.measures import month_start, sum_or_zero
from tallyport.functions.url_rules import (
    UrlRule,
    is_matched,
    matches_any,
    matching_rule_ids,
)
from tallyport.layout import Field
from tallyport.operators.relational import conform_projection, sum_by_dimensions
from tallyport.settings import AUDIENCE

# Schema shared by the page hit tables and the clean table.
HIT_LAYOUT = (
    Field("udate", "date"),
    Field("domainname", "string"),
    Field("countrycode", "string"),
    Field("platform", "string"),
    Field("browsertype", "string"),
    Field("gender", "string"),
    Field("age", "string"),
    Field("domain", "string"),
    Field("path", "string"),
    Field("params", "string"),
    Field("uniqueguids", "int"),
    Field("pageviews", "int"),
)

# Placeholders for the columns that the clean table aggregates over. 'CHROME' means all browsers.
_COLLAPSED_COLUMN_DEFAULTS = {
    "browsertype": "CHROME",
    "domain": "",
    "path": "",
    "params": "",
    "pageviews": 0,
}


def match_url_rules(hits: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return hits that match a rule, with the lowest matching rule ID and the match count."""
    return (
        hits.where(matches_any(rules))
        .withColumn("rule_ids", matching_rule_ids(rules))
        .selectExpr(
            "*",
            "array_min(rule_ids) AS first_rule",
            "bigint(size(rule_ids)) AS n_rules",
        )
        .drop("rule_ids")
    )


def checkout_totals(hits: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Sum the devices that completed a checkout, by day and audience segment."""
    return sum_by_dimensions(
        hits.where(matches_any(rules)), ["udate", *AUDIENCE], "uniqueguids"
    )


def to_hit_layout(totals: DataFrame, site: str) -> DataFrame:
    """Conform daily audience totals to the hit schema so that the same queries work on both."""
    return conform_projection(
        totals, HIT_LAYOUT, {"domainname": site, **_COLLAPSED_COLUMN_DEFAULTS}
    )


def clean_checkouts(hits: DataFrame, rules: Sequence[UrlRule], site: str) -> DataFrame:
    """Build a site's checkout totals for publishing. A 32-bit overflow fails the job."""
    return to_hit_layout(checkout_totals(hits, rules), site)


def audience_cube(hits: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Cube monthly checkouts over the audience columns; ``grouped_by`` names the grouping set.

    Hits are pre-aggregated at the finest grain, so only the aggregates are expanded into the
    sixteen grouping sets.
    """
    grouping_sets = [
        ["month_start", *subset]
        for size in range(len(AUDIENCE) + 1)
        for subset in combinations(AUDIENCE, size)
    ]
    grouped_by = concat_ws(",", *(when(grouping(name) == 0, name) for name in AUDIENCE))
    return (
        hits.where(matches_any(rules))
        .groupBy(month_start("udate"), *AUDIENCE)
        .agg(F.sum("uniqueguids").alias("uniqueguids"))
        .groupingSets(grouping_sets, "month_start", *AUDIENCE)
        .agg(
            grouped_by.alias("grouped_by"),
            sum_or_zero("uniqueguids").alias("uniqueguids"),
        )
        .select("month_start", "grouped_by", *AUDIENCE, "uniqueguids")
    )


def conversion(
    hits: DataFrame, traffic: DataFrame, rules: Sequence[UrlRule]
) -> DataFrame:
    """Compute a site's conversion rate by day, country and platform. Missing totals stay null."""
    dimensions = ("countrycode", "platform")
    checkouts = hits.where(matches_any(rules)).select(
        "udate", *dimensions, "uniqueguids"
    )
    visits = traffic.select(col("date").alias("udate"), *dimensions, "uniquevisitors")
    return (
        checkouts.unionByName(visits, allowMissingColumns=True)
        .groupBy("udate", *dimensions)
        .agg(
            F.sum("uniqueguids").alias("checkouts"),
            F.sum("uniquevisitors").alias("visitors"),
        )
        .withColumn("conversion", try_divide("checkouts", "visitors"))
    )


def rule_coverage(hits: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Report each rule's monthly matches, both in total and exclusive to that rule."""
    all_ids = array(*(lit(rule.rule_id) for rule in rules)).cast("array<bigint>")
    is_match = array_contains("rule_ids", col("rule_id"))
    is_sole_match = is_match & (F.size("rule_ids") == 1)
    return (
        hits.groupBy(month_start("udate"), matching_rule_ids(rules).alias("rule_ids"))
        .agg(count("*").alias("n_rows"), F.sum("uniqueguids").alias("uniqueguids"))
        .withColumn("rule_id", explode(all_ids))
        .groupBy("rule_id", "month_start")
        .agg(
            sum_or_zero(when(is_match, col("n_rows"))).alias("n_rows"),
            sum_or_zero(when(is_match, col("uniqueguids"))).alias("uniqueguids"),
            sum_or_zero(when(is_sole_match, col("n_rows"))).alias("n_sole_rows"),
            sum_or_zero(when(is_sole_match, col("uniqueguids"))).alias(
                "sole_uniqueguids"
            ),
        )
    )


def near_misses(hits: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Count unmatched hits that fail exactly one condition of a multi-condition rule.

    Results are grouped by rule, failed condition and observed value.
    """
    miss_type = (
        "array<struct<rule_id: bigint, failed_condition: string, found_value: string>>"
    )
    misses = array(
        *(_single_failed_condition(rule) for rule in rules if len(rule.conditions) > 1)
    )
    return (
        hits.where(~is_matched(rules))
        .select(explode(misses.cast(miss_type)).alias("miss"), "uniqueguids")
        .where("miss IS NOT NULL")
        .groupBy("miss.rule_id", "miss.failed_condition", "miss.found_value")
        .agg(
            count("*").alias("n_rows"), sum_or_zero("uniqueguids").alias("uniqueguids")
        )
    )


def _single_failed_condition(rule: UrlRule) -> Column:
    """Return the only condition that an unmatched hit fails, or null if it fails several."""
    return coalesce(
        *(
            when(
                rule.without(condition).matches(),
                struct(
                    lit(rule.rule_id).cast("bigint").alias("rule_id"),
                    lit(condition.name).alias("failed_condition"),
                    col(condition.column).alias("found_value"),
                ),
            )
            for condition in rule.conditions
        )
    )

"""Queries for completed checkouts on the auction site and URL rule coverage."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import checkouts, relational
from tallyport.plans.publishing import publish_clean_checkouts
from tallyport.queries.defaults import RUN_DATE, read_hits_and_rules, scratch_targets
from tallyport.queries.terms import ANY_RULE_HOLDS_SQL, HIT_KEY, RULE_HOLDS_SQL
from tallyport.settings import AUDIENCE, DELIVERY_COLUMNS
from tallyport.sources.tables import read_table


def clean_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish completed checkouts per day and audience to two targets and read back one copy."""
    hits_df, rules = read_hits_and_rules(spark, folder)
    targets = scratch_targets(spark)
    published, *_ = publish_clean_checkouts(
        "auction$checkouts_qp", hits_df, rules, targets, RUN_DATE
    )
    return targets[published.target].read(published.table_name)


CLEAN_CHECKOUTS_SQL = f"""
SELECT udate, 'auction' AS domainname, countrycode, platform, 'CHROME' AS browsertype, gender, age,
    '' AS domain, '' AS path, '' AS params, sum(uniqueguids)::int AS uniqueguids, 0 AS pageviews
FROM checkout_hits hits WHERE {ANY_RULE_HOLDS_SQL}
GROUP BY udate, countrycode, platform, gender, age"""


def match_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per page hit that matches a checkout rule, with the first matching rule."""
    return checkouts.match_url_rules(*read_hits_and_rules(spark, folder)).drop(
        *DELIVERY_COLUMNS
    )


MATCH_URL_RULES_SQL = f"""
SELECT {HIT_KEY}, uniqueguids, pageviews, first_rule, n_rules
FROM checkout_hits hits, LATERAL (
    SELECT min(rule_id) AS first_rule, count(*) AS n_rules
    FROM checkout_rules rules WHERE {RULE_HOLDS_SQL})
WHERE n_rules > 0"""


def sum_by_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Sum device counts by day and audience over all page hits, including non-checkout hits."""
    hits_df = read_table(spark, folder, "checkout_hits")
    return relational.sum_by_dimensions(hits_df, ["udate", *AUDIENCE], "uniqueguids")


SUM_BY_DIMENSIONS_SQL = """
SELECT udate, countrycode, platform, gender, age, sum(uniqueguids)::bigint AS uniqueguids
FROM checkout_hits GROUP BY ALL"""


def conform_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Conform site-wide device counts to the clean checkouts schema for comparison."""
    return checkouts.to_hit_layout(sum_by_dimensions(spark, folder), "auction")


CONFORM_PROJECTION_SQL = f"""
SELECT udate, 'auction' AS domainname, countrycode, platform, 'CHROME' AS browsertype, gender, age,
    '' AS domain, '' AS path, '' AS params, uniqueguids::int AS uniqueguids, 0 AS pageviews
FROM ({SUM_BY_DIMENSIONS_SQL})"""


def checkout_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each URL rule's total and exclusive matches per month."""
    return checkouts.rule_coverage(*read_hits_and_rules(spark, folder))


CHECKOUT_RULE_COVERAGE_SQL = f"""
WITH verdicts AS (
    SELECT rule_id, date_trunc('month', udate)::date AS month_start, uniqueguids AS devices,
        {RULE_HOLDS_SQL} AS holds,
        holds AND count(*) FILTER (holds) OVER (PARTITION BY hit_no) = 1 AS alone
    FROM (SELECT *, row_number() OVER () AS hit_no FROM checkout_hits) hits, checkout_rules rules
)
SELECT rule_id, month_start, count(*) FILTER (holds) AS n_rows,
    coalesce(sum(devices) FILTER (holds), 0)::bigint AS uniqueguids,
    count(*) FILTER (alone) AS n_sole_rows,
    coalesce(sum(devices) FILTER (alone), 0)::bigint AS sole_uniqueguids
FROM verdicts GROUP BY ALL"""


def checkout_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched hits that fail a rule by one condition, a possible sign of a changed URL."""
    return checkouts.near_misses(*read_hits_and_rules(spark, folder))


CHECKOUT_NEAR_MISSES_SQL = f"""
WITH unmatched AS (
    SELECT *, row_number() OVER () AS hit_no FROM checkout_hits hits WHERE NOT {ANY_RULE_HOLDS_SQL}
), conditions AS (
    UNPIVOT checkout_rules ON COLUMNS(* EXCLUDE rule_id) INTO NAME failed_condition VALUE wanted
), tests AS (
    SELECT *, CASE split_part(failed_condition, '_', 1)
                  WHEN 'domain' THEN domain WHEN 'path' THEN path ELSE params END AS found_value,
        coalesce(if(ends_with(failed_condition, 'like'), found_value ILIKE wanted,
                    found_value = wanted), false) AS holds
    FROM unmatched, conditions
), misses AS (
    FROM tests WINDOW pair AS (PARTITION BY hit_no, rule_id)
    QUALIFY NOT holds AND count(*) OVER pair > 1 AND count(*) FILTER (NOT holds) OVER pair = 1
)
SELECT rule_id, failed_condition, found_value, count(*) AS n_rows,
    coalesce(sum(uniqueguids), 0)::bigint AS uniqueguids
FROM misses GROUP BY ALL"""


def checkout_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the auction site's completed checkouts per visitor by day, country and platform."""
    hits_df, rules = read_hits_and_rules(spark, folder)
    visits_df = read_table(spark, folder, "site_traffic").where("topic = 'auction'")
    return checkouts.conversion(hits_df, visits_df, rules)


CHECKOUT_CONVERSION_SQL = f"""
WITH purchases AS (
    SELECT struct_pack(udate, countrycode, platform) AS cell, sum(uniqueguids)::bigint AS checkouts
    FROM checkout_hits hits WHERE {ANY_RULE_HOLDS_SQL} GROUP BY ALL
), visits AS (
    SELECT struct_pack(udate := date, countrycode, platform) AS cell,
        sum(uniquevisitors)::bigint AS visitors
    FROM site_traffic WHERE topic = 'auction' GROUP BY ALL
)
SELECT unnest(coalesce(purchases.cell, visits.cell)), checkouts, visitors,
    checkouts / nullif(visitors, 0) AS conversion
FROM purchases FULL JOIN visits ON purchases.cell IS NOT DISTINCT FROM visits.cell"""


def checkout_audience_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of monthly completed checkouts over country, platform, gender and age."""
    return checkouts.audience_cube(*read_hits_and_rules(spark, folder))


CHECKOUT_AUDIENCE_CUBE_SQL = f"""
SELECT date_trunc('month', udate)::date AS month_start,
    concat_ws(',', if(grouping(countrycode) = 0, 'countrycode', NULL),
        if(grouping(platform) = 0, 'platform', NULL), if(grouping(gender) = 0, 'gender', NULL),
        if(grouping(age) = 0, 'age', NULL)) AS grouped_by,
    countrycode, platform, gender, age, coalesce(sum(uniqueguids), 0)::bigint AS uniqueguids
FROM checkout_hits hits WHERE {ANY_RULE_HOLDS_SQL}
GROUP BY month_start, CUBE (countrycode, platform, gender, age)"""

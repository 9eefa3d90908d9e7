"""Queries for duplicate row keys, their causes and their conflicting values."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import duplicates, reconciliation, relational
from tallyport.queries.defaults import TYPED_TABLES, read_admitted_lines, read_tables
from tallyport.queries.terms import (
    HIT_KEY,
    LINES_SQL,
    LOAN_KEY,
    TRAFFIC_KEY,
    TV_KEY,
    VIDEO_KEY,
)
from tallyport.sources.tables import read_table


def key_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the loan applications' key columns. The amount is part of the key, not a measure."""
    return relational.select_key_columns(read_table(spark, folder, "loan_applications"))


KEY_PROJECTION_SQL = f"SELECT {LOAN_KEY} FROM loan_applications"


def duplicate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates with duplicate loan application keys."""
    return duplicates.find_duplicate_dates(
        read_table(spark, folder, "loan_applications"), "udate"
    )


DUPLICATE_DATES_SQL = f"""
SELECT DISTINCT udate FROM loan_applications GROUP BY {LOAN_KEY} HAVING count(*) > 1"""


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each duplicate row key in ``video_stream`` and whether its measures conflict."""
    return duplicates.find_duplicate_groups(read_table(spark, folder, "video_stream"))


DUPLICATE_GROUPS_SQL = f"""
SELECT {VIDEO_KEY}, count(*) AS n_rows, count(DISTINCT feed) AS n_feeds,
    count(DISTINCT [uniquevisitors, pageviews]) AS n_variants,
    min(uniquevisitors) AS min_visitors, max(uniquevisitors) AS max_visitors
FROM video_stream GROUP BY ALL HAVING n_rows > 1"""


def duplicate_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys by table, day and cause: feed overlap, redelivery or same delivery."""
    return duplicates.count_duplicates_by_cause(
        read_tables(spark, folder, TYPED_TABLES)
    )


def _duplicate_keys_sql(table: str, date_column: str, key: str, measures: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, {date_column} AS data_day, count(*) AS n,
        CASE WHEN count(DISTINCT feed) > 1 THEN 'both_feeds'
             WHEN count(DISTINCT delivered_at) > 1 THEN 'redelivered'
             ELSE 'same_delivery' END AS cause,
        count(DISTINCT [{measures}]) > 1 AS conflicting
    FROM {table} GROUP BY {key} HAVING n > 1"""


DUPLICATE_CAUSES_SQL = f"""
SELECT table_name, data_day, cause, count(*) AS n_keys, sum(n - 1)::bigint AS n_surplus,
    count(*) FILTER (conflicting) AS n_conflicting
FROM ({_duplicate_keys_sql("video_stream", "udate", VIDEO_KEY, "uniquevisitors, pageviews")}
    UNION ALL {_duplicate_keys_sql("tv_streaming", "date", TV_KEY, "uniqueguids, pageviews")}
    UNION ALL {_duplicate_keys_sql("checkout_hits", "udate", HIT_KEY, "uniqueguids, pageviews")}
    UNION ALL {_duplicate_keys_sql("site_traffic", "date", TRAFFIC_KEY, "uniquevisitors, pageviews")}
    UNION ALL {_duplicate_keys_sql("loan_applications", "udate", LOAN_KEY, "uniqueguids")})
GROUP BY ALL"""


def duplicate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates by the file that first delivered a row key and the file that repeats it."""
    objects_df = read_table(spark, folder, "feed_objects")
    return duplicates.count_duplicates_by_source(
        read_admitted_lines(spark, folder).row_keys(), objects_df
    )


DUPLICATE_SOURCES_SQL = f"""{LINES_SQL}, ranked AS (
    SELECT *, row_number() OVER arrival AS place, first(object_key) OVER arrival AS first_file
    FROM lines WHERE admitted AND valid
    WINDOW arrival AS (PARTITION BY table_name, row_key ORDER BY modified_at, object_key, line_no)
)
SELECT table_name, first_file, object_key AS repeat_file, count(*) AS n_repeats,
    count(DISTINCT row_key) AS n_keys
FROM ranked WHERE place > 1 GROUP BY ALL"""


def feed_overlap_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the two feeds' traffic by row key for each topic and date present in both."""
    traffic_df = read_table(spark, folder, "site_traffic")
    return reconciliation.reconcile_feeds(traffic_df, ["topic", "date"])


FEED_OVERLAP_RECONCILIATION_SQL = f"""
WITH sums AS (
    SELECT feed, {TRAFFIC_KEY}, [sum(uniquevisitors), sum(pageviews)] AS measures
    FROM site_traffic WHERE date IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT {TRAFFIC_KEY}, any_value(measures) FILTER (feed = 'batch') AS batch,
        any_value(measures) FILTER (feed = 'auto_upload') AS upload
    FROM sums GROUP BY ALL
)
SELECT topic, date, count(*) FILTER (upload IS NULL) AS n_batch_only,
    count(*) FILTER (batch IS NULL) AS n_upload_only,
    count(*) FILTER (batch IS NOT DISTINCT FROM upload) AS n_equal,
    count(*) - n_batch_only - n_upload_only - n_equal AS n_different,
    coalesce(sum(batch[1]), 0)::bigint AS batch_visitors,
    coalesce(sum(upload[1]), 0)::bigint AS upload_visitors
FROM sides GROUP BY topic, date HAVING count(batch) > 0 AND count(upload) > 0"""

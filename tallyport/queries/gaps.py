"""Queries for date dimensions, missing dates and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import gaps, relational
from tallyport.queries.defaults import WINDOW
from tallyport.queries.terms import DUE_DAYS_SQL
from tallyport.sources.tables import read_table


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a date dimension from the first through the last date in ``video_stream``."""
    return gaps.build_spanning_calendar(
        read_table(spark, folder, "video_stream"), "udate"
    )


CALENDAR_SQL = """
SELECT unnest(generate_series(min(udate), max(udate), INTERVAL 1 DAY))::date AS days
FROM video_stream"""


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing dates in the full date range of ``video_stream``, ignoring the check window."""
    video_df = read_table(spark, folder, "video_stream")
    return gaps.find_calendar_gaps(
        gaps.build_spanning_calendar(video_df, "udate"), video_df, "udate"
    )


CALENDAR_GAPS_SQL = f"FROM ({CALENDAR_SQL}) EXCEPT SELECT udate FROM video_stream"


def date_between(spark: SparkSession, folder: str) -> DataFrame:
    """Filter ``video_stream`` to the date range covered by the missing-date check."""
    video_df = read_table(spark, folder, "video_stream")
    return relational.filter_date_range(
        video_df, "udate", WINDOW.first_day, WINDOW.last_day
    )


DATE_BETWEEN_SQL = "FROM video_stream WHERE udate BETWEEN '2014-01-02' AND '2014-12-29'"


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct dates in ``video_stream``, including null."""
    return relational.select_distinct_values(
        read_table(spark, folder, "video_stream"), "udate"
    )


DISTINCT_VALUES_SQL = "SELECT DISTINCT udate FROM video_stream"


def missing_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Group each topic's missing dates into contiguous ranges to re-request from the supplier."""
    traffic_df = read_table(spark, folder, "site_traffic")
    return gaps.find_missing_date_ranges(traffic_df, "date", ["topic"], WINDOW)


MISSING_DATE_RANGES_SQL = f"""
WITH missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY topic ORDER BY day))::int AS streak
    FROM (FROM (SELECT DISTINCT topic FROM site_traffic), {DUE_DAYS_SQL}
          EXCEPT SELECT topic, date FROM site_traffic)
)
SELECT topic, min(day) AS gap_start, max(day) AS gap_end, count(*)::int AS n_days,
    CASE WHEN n_days = 362 THEN 'whole' WHEN gap_start = '2014-01-02' THEN 'leading'
         WHEN gap_end = '2014-12-29' THEN 'trailing' ELSE 'inner' END AS kind
FROM missing GROUP BY topic, streak"""


def segment_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates that pass the missing-date check but have no rows for a country."""
    return gaps.find_segment_outages(
        read_table(spark, folder, "site_traffic"), "countrycode", WINDOW
    )


SEGMENT_OUTAGES_SQL = """
WITH present AS (
    SELECT DISTINCT topic, countrycode, date FROM site_traffic
    WHERE date BETWEEN '2014-01-02' AND '2014-12-29'
), topic_days AS (
    SELECT topic, date AS missing_date, count(*) OVER (PARTITION BY topic) AS n_days
    FROM present GROUP BY topic, date
)
SELECT topic, countrycode, missing_date,
    max(date) FILTER (date <= missing_date) AS last_seen,
    min(date) FILTER (date >= missing_date) AS next_seen, count(*) / n_days AS coverage
FROM topic_days JOIN present USING (topic) WHERE countrycode IS NOT NULL
GROUP BY topic, countrycode, missing_date, n_days HAVING last_seen < next_seen"""


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative completeness by topic and days of delay, to tune the checks' lag."""
    return gaps.compute_delivery_completeness(read_table(spark, folder, "site_traffic"))


DELIVERY_COMPLETENESS_SQL = """
SELECT *, sum(n_rows) OVER so_far / sum(n_rows) OVER whole AS row_share,
    sum(visitors) OVER so_far / nullif(sum(visitors) OVER whole, 0) AS visitor_share
FROM (
    SELECT topic, (delivered_at::date - date)::int AS lag_days, count(*) AS n_rows,
        coalesce(sum(uniquevisitors), 0)::bigint AS visitors
    FROM site_traffic WHERE feed = 'auto_upload' AND date IS NOT NULL GROUP BY ALL)
WINDOW whole AS (PARTITION BY topic), so_far AS (PARTITION BY topic ORDER BY lag_days)"""

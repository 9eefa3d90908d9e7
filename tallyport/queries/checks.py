"""The three daily quality checks, run individually, combined, across datasets or as a backfill."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyport.layout import day_column
from tallyport.operators import checks
from tallyport.operators.relational import order_findings
from tallyport.plans.journal import Journal
from tallyport.queries.defaults import (
    RUN_DATE,
    VIEWING_TABLES,
    WINDOW,
    read_admitted_lines,
    read_tables,
)
from tallyport.queries.terms import (
    DUE_DAYS_SQL,
    LINES_SQL,
    PCT_DIFF_SQL,
    TRAFFIC_KEY,
    TV_KEY,
    VIDEO_KEY,
)
from tallyport.sinks.warehouse import Warehouse
from tallyport.sources.tables import read_table

FIRST_REPLAYED_RUN = date(2014, 8, 1)


def qa_missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected dates on which a viewing table has no rows, oldest first."""
    findings_df = checks.missing_dates(
        read_tables(spark, folder, VIEWING_TABLES), WINDOW
    )
    return order_findings(findings_df, "missing_date", ["table_name"])


QA_MISSING_DATES_SQL = f"""
SELECT 'video_stream' AS table_name, day AS missing_date
FROM (FROM {DUE_DAYS_SQL} EXCEPT SELECT udate FROM video_stream)
UNION ALL SELECT 'tv_streaming', day FROM (FROM {DUE_DAYS_SQL} EXCEPT SELECT date FROM tv_streaming)
ORDER BY ALL"""


def qa_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates on which a viewing table has duplicate row keys, oldest first."""
    findings_df = checks.duplicated_dates(read_tables(spark, folder, VIEWING_TABLES))
    return order_findings(findings_df, "duplicate_date", ["table_name"])


QA_DUPLICATES_SQL = f"""
SELECT 'video_stream' AS table_name, udate AS duplicate_date
FROM video_stream GROUP BY {VIDEO_KEY} HAVING count(*) > 1
UNION SELECT 'tv_streaming', date FROM tv_streaming GROUP BY {TV_KEY} HAVING count(*) > 1
ORDER BY ALL NULLS LAST"""


def qa_daily_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Return recent dates on which daily video visitors changed by more than 10%, newest first."""
    findings_df = checks.recent_swings(
        read_table(spark, folder, "video_stream"), WINDOW
    )
    return order_findings(findings_df, "udate", newest_first=True)


QA_DAILY_VARIATION_SQL = f"""
SELECT *, {PCT_DIFF_SQL} AS pct_diff
FROM (
    SELECT udate, sum(uniquevisitors)::bigint AS visitors,
        lag(visitors) OVER (ORDER BY udate) AS prev_visitors
    FROM video_stream WHERE udate > '2014-12-28' GROUP BY udate)
WHERE abs(pct_diff) > 10 ORDER BY udate DESC"""


def qa_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three checks, store the findings and write a report for each check with findings."""
    tables = read_tables(spark, folder, VIEWING_TABLES)
    findings_df = checks.run_all_checks(
        spark, tables, {"video_stream": tables["video_stream"]}, WINDOW
    )
    journal = Journal(Warehouse.scratch(spark, "home"))
    return journal.record_findings(RUN_DATE, findings_df).drop("pct_diff")


QA_FINDINGS_SQL = f"""
SELECT 'missing_date' AS check_name, table_name, missing_date AS finding_date, NULL AS detail
FROM ({QA_MISSING_DATES_SQL})
UNION ALL SELECT 'duplicate', *, NULL FROM ({QA_DUPLICATES_SQL})
UNION ALL SELECT 'variation', 'video_stream', udate,
    'Visitors = ' || coalesce(visitors::varchar, 'None') || ', Prior day''s visitors = '
    || prev_visitors || ', %Change = ' || pct_diff::decimal(30, 2)
FROM ({QA_DAILY_VARIATION_SQL})"""


def qa_all_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing dates and dates with duplicates per selected dataset, using its own schema."""
    lines = read_admitted_lines(
        spark, folder, lambda dataset: day_column(dataset.column_names)
    )
    return checks.check_datasets(lines.row_keys(), lines.datasets, WINDOW)


QA_ALL_DATASETS_SQL = f"""{LINES_SQL}, keys AS (
    SELECT table_name, day, row_key, count(*) AS n FROM lines WHERE admitted AND valid GROUP BY ALL
)
SELECT table_name, day_column, coalesce(sum(n), 0)::bigint AS n_rows,
    362 - count(DISTINCT day) FILTER (day BETWEEN '2014-01-02' AND '2014-12-29') AS n_missing_days,
    count(DISTINCT [day]) FILTER (n > 1) AS n_duplicate_days, n_rows - count(n) AS n_surplus
FROM (SELECT DISTINCT table_name, day_column FROM layouts
      WHERE admitted AND NOT broken AND day_column IS NOT NULL)
LEFT JOIN keys USING (table_name) GROUP BY table_name, day_column"""


def backfill_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the checks for each past run date, using only the data delivered as of that run."""
    video_df = read_table(spark, folder, "video_stream")
    return checks.replay_checks(video_df, FIRST_REPLAYED_RUN, WINDOW)


BACKFILL_QUALITY_CHECKS_SQL = f"""
WITH runs AS (
    SELECT range::date AS run_date FROM range(DATE '2014-08-01', DATE '2015-01-02', INTERVAL 1 DAY)
), keys AS (
    SELECT run_date, {VIDEO_KEY}, count(*) AS n, sum(uniquevisitors) AS key_visitors
    FROM runs JOIN video_stream ON delivered_at < run_date + INTERVAL 5 HOUR GROUP BY ALL
), recent AS (
    SELECT run_date, sum(key_visitors) AS visitors,
        lag(visitors) OVER (PARTITION BY run_date ORDER BY udate) AS prev_visitors
    FROM keys WHERE udate > run_date - 4 GROUP BY run_date, udate
), swings AS (
    SELECT run_date, count(*) AS n_swings FROM recent WHERE abs({PCT_DIFF_SQL}) > 10 GROUP BY ALL
)
SELECT run_date,
    run_date - DATE '2014-01-04'
        - count(DISTINCT udate) FILTER (udate BETWEEN '2014-01-02' AND run_date - 3)
        AS n_missing_days,
    count(DISTINCT [udate]) FILTER (n > 1) AS n_duplicate_days,
    coalesce(max(n_swings), 0) AS n_swing_days
FROM runs LEFT JOIN keys USING (run_date) LEFT JOIN swings USING (run_date) GROUP BY run_date"""


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, duplicate, high-variation and clean days per topic and month."""
    return checks.quality_scorecard(
        read_table(spark, folder, "site_traffic"), ["topic"], WINDOW
    )


QUALITY_SCORECARD_SQL = f"""
WITH days AS (
    SELECT topic, date AS day, count(*) > count(DISTINCT ({TRAFFIC_KEY})) AS duplicated,
        sum(uniquevisitors) AS visitors,
        lag(visitors) OVER (PARTITION BY topic ORDER BY date) AS prev_visitors
    FROM site_traffic WHERE date IS NOT NULL GROUP BY topic, date
), faults AS (
    SELECT *, coalesce(abs({PCT_DIFF_SQL}) > 10, false) AS swings FROM days
)
SELECT topic, date_trunc('month', day)::date AS month_start, count(*) AS n_days,
    count(*) FILTER (duplicated IS NULL) AS n_missing, count(*) FILTER (duplicated) AS n_duplicate,
    count(*) FILTER (swings) AS n_swing, count(*) FILTER (NOT duplicated AND NOT swings) AS n_clean
FROM (FROM (SELECT DISTINCT topic FROM site_traffic), {DUE_DAYS_SQL})
LEFT JOIN faults USING (topic, day) GROUP BY ALL"""

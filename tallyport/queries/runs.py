"""End-to-end daily runs and the tables, logs and reports they produce."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyport.functions.measures import sum_or_zero
from tallyport.plans import outcomes
from tallyport.plans.daily import DailyRun, RunOptions
from tallyport.plans.publishing import summarize_published_days
from tallyport.plans.verdicts import VERDICT_SCHEMA
from tallyport.queries.defaults import restore_bucket, scratch_run
from tallyport.queries.terms import (
    ANY_RULE_HOLDS_SQL,
    DUE_DAYS_SQL,
    HIT_CELLS_SQL,
    LINES_SQL,
    PCT_DIFF_SQL,
    as_of_sql,
)
from tallyport.runtime import local_frame
from tallyport.settings import CheckWindow, run_start

EARLIER_RUN_DATE = date(2014, 10, 1)


def _create_two_runs(spark: SparkSession, folder: str) -> tuple[DailyRun, DailyRun]:
    """Create two runs sharing a home and target; the earlier sees the bucket as of its start."""
    later = scratch_run(spark, folder, targets=["main"])
    bucket = later.bucket.as_of(run_start(EARLIER_RUN_DATE))
    return (
        replace(
            later, bucket=bucket, options=RunOptions(CheckWindow(EARLIER_RUN_DATE))
        ),
        later,
    )


def _both_runs_sql(statement: str) -> str:
    return f"""(
        SELECT DATE '2014-10-01' AS run_date, * FROM {as_of_sql(statement, "2014-10-01 05:00:00")}
        UNION ALL SELECT DATE '2015-01-01', * FROM ({statement}))"""


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stage, merge and cleanse the source files, and return the data quality findings.

    ``check_name`` is 'missing_date', 'duplicate' or 'variation'; ``pct_diff`` is set only for
    'variation'. Checks are skipped for datasets that could not be published.
    """
    run = scratch_run(spark, folder, bucket=restore_bucket(spark, folder))
    return run.refresh().drop("detail")


DAILY_REFRESH_SQL = f"""{LINES_SQL}, checked AS (
    SELECT DISTINCT table_name FROM merges JOIN layouts USING (table_name)
    WHERE merged AND day_column IS NOT NULL AND table_name IN ('video$stream', 'tv$streaming_qp')
), viewing AS (
    FROM lines JOIN checked USING (table_name)
), totals AS (
    SELECT table_name, udate, sum(cells['uniquevisitors']::int) AS visitors,
        lag(visitors) OVER (ORDER BY udate) AS prev_visitors
    FROM (SELECT *, cells['udate']::date AS udate FROM viewing)
    WHERE table_name = 'video$stream' AND udate > '2014-12-28' GROUP BY table_name, udate
)
SELECT 'missing_date' AS check_name, table_name, day AS finding_date, NULL::double AS pct_diff
FROM (FROM checked, {DUE_DAYS_SQL} EXCEPT SELECT table_name, day FROM viewing)
UNION SELECT 'duplicate', table_name, day, NULL FROM viewing
GROUP BY table_name, day, row_key HAVING count(*) > 1
UNION SELECT 'variation', table_name, udate, {PCT_DIFF_SQL} AS change FROM totals
WHERE abs(change) > 10"""


def run_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from source files and return each table's result per stage and check.

    ``verdict`` is 'passed', 'failed' or, for a check of an unpublished table, 'unchecked'.
    Failures and all check results are also printed.
    """
    run = scratch_run(spark, folder, bucket=restore_bucket(spark, folder))
    run.echo = print
    run.refresh()
    return local_frame(spark, run.verdicts, VERDICT_SCHEMA).where("step != 'cleanse'")


# SQL equivalent of ``run_verdicts``, excluding the message text.
STEP_VERDICTS_SQL = f"""{LINES_SQL}, steps AS (
    SELECT 'create' AS step, feed, table_name, NOT broken AS ok, NULL AS n_faults
    FROM loads WHERE admitted
    UNION ALL SELECT 'load', feed, table_name, loaded, if(broken, NULL, n_invalid)
    FROM loads WHERE admitted
    UNION ALL SELECT 'merge', NULL, table_name, merged, NULL FROM merges
    UNION ALL SELECT check_name, NULL, table_name, if(merged, count(found) = 0, NULL),
        if(merged, count(found), NULL)
    FROM (VALUES ('missing_date', 'video$stream'), ('missing_date', 'tv$streaming_qp'),
        ('duplicate', 'video$stream'), ('duplicate', 'tv$streaming_qp'),
        ('variation', 'video$stream')) checks(check_name, table_name)
    LEFT JOIN merges USING (table_name)
    LEFT JOIN (SELECT *, 1 AS found FROM ({DAILY_REFRESH_SQL})) USING (check_name, table_name)
    GROUP BY check_name, table_name, merged
)
SELECT step, feed, table_name,
    CASE WHEN ok THEN 'passed' WHEN NOT ok THEN 'failed' ELSE 'unchecked' END AS verdict, n_faults
FROM steps"""


def daily_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the main target after a run is interrupted at its first table and restarted."""
    run = scratch_run(spark, folder)
    run.create()
    run.load()
    run.merge_first(1)
    restarted = DailyRun(run.bucket, run.settings, run.home, run.targets, run.options)
    restarted.refresh()
    return summarize_published_days(spark, {"main": restarted.main}).drop("target")


DAILY_REFRESH_RESTART_SQL = f"""{LINES_SQL}, published AS (
    FROM lines JOIN merges USING (table_name) WHERE merged
), hits AS (
    SELECT {HIT_CELLS_SQL} FROM published WHERE table_name = 'auction$checkouts_qp'
)
SELECT table_name, day AS data_day, count(*) AS n_rows,
    coalesce(sum(measure_total), 0)::bigint AS measure_total
FROM (
    SELECT table_name, day, measure_total FROM published
    UNION ALL SELECT 'auction$checkouts_qp_clean', udate, sum(uniqueguids) FROM hits
    WHERE {ANY_RULE_HOLDS_SQL} GROUP BY udate, countrycode, platform, gender, age)
GROUP BY ALL"""


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and merge both feeds, then summarize each table in both targets."""
    run = scratch_run(spark, folder)
    run.create()
    run.load()
    is_merged = col("status") == outcomes.OK
    return (
        outcomes.outcome_frame(spark, run.merge())
        .join(
            summarize_published_days(spark, run.targets),
            ["table_name", "target"],
            "left",
        )
        .groupBy("table_name", "target", "status")
        .agg(
            when(is_merged, sum_or_zero("n_rows")).alias("n_rows"),
            F.min("data_day").alias("first_day"),
            F.max("data_day").alias("last_day"),
            when(is_merged, sum_or_zero("measure_total")).alias("measure_total"),
        )
        .replace(outcomes.OK, "merged", "status")
    )


MERGE_FEEDS_SQL = f"""{LINES_SQL}
SELECT merges.table_name, unnest(['main', 'second']) AS target,
    if(merged, 'merged', 'skipped') AS status, if(merged, count(line), NULL) AS n_rows,
    min(day) AS first_day, max(day) AS last_day,
    if(merged, coalesce(sum(measure_total), 0), NULL)::bigint AS measure_total
FROM merges LEFT JOIN lines ON merged AND lines.table_name = merges.table_name
GROUP BY merges.table_name, merged"""


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which tables succeeded or failed at the create, load and merge stages."""
    run = scratch_run(spark, folder, targets=["main"])
    results = [*run.create(), *run.load(), *run.merge()]
    return outcomes.build_run_report(outcomes.outcome_frame(spark, results))


RUN_REPORT_SQL = f"""{LINES_SQL}, results AS (
    SELECT 'create' AS stage, feed || '.' || table_name AS name, NOT broken AS ok
    FROM loads WHERE admitted
    UNION ALL SELECT 'load', feed || '.' || table_name, loaded FROM loads WHERE admitted
    UNION ALL SELECT 'merge', table_name, merged FROM merges
)
SELECT stage, if(ok, 'ok', 'failed') AS status, count(name) AS n_tables,
    coalesce(string_agg(name, ', ' ORDER BY name), '') AS table_names
FROM (FROM unnest(['create', 'load', 'merge']) stages(stage), unnest([true, false]) verdicts(ok))
LEFT JOIN results USING (stage, ok) GROUP BY ALL"""


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log of created and loaded tables after two runs three months apart."""
    earlier, later = _create_two_runs(spark, folder)
    for run in (earlier, later):
        run.create()
        run.load()
        run.staging.clear()
    return later.journal.load_log.read()


_ACTIONS_SQL = f"""{LINES_SQL}
SELECT feed, table_name, unnest(if(loaded, ['create', 'load'], ['create'])) AS action_type
FROM loads WHERE admitted AND NOT broken"""

LOAD_LOG_SQL = f"""
SELECT run_date AS udate, feed AS action_source, action_type, table_name AS tablename
FROM {_both_runs_sql(_ACTIONS_SQL)}"""


def refresh_keeps_last_good(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a target after two runs; a dataset that became invalid keeps its prior version."""
    earlier, later = _create_two_runs(spark, folder)
    for run in (earlier, later):
        run.create()
        run.load()
        run.merge()
    versions = [
        (name, date.fromisoformat(properties["published_on"]))
        for name, properties in later.main.tables().items()
    ]
    return (
        local_frame(spark, versions, "table_name string, published_on date")
        .join(summarize_published_days(spark, later.targets), "table_name", "left")
        .groupBy("table_name", "published_on")
        .agg(sum_or_zero("n_rows").alias("n_rows"), F.max("data_day").alias("last_day"))
    )


_PUBLISHED_SQL = f"""{LINES_SQL}
SELECT table_name, count(line) AS n_rows, max(day) AS last_day
FROM merges LEFT JOIN lines USING (table_name) WHERE merged GROUP BY ALL"""

REFRESH_KEEPS_LAST_GOOD_SQL = f"""
SELECT table_name, run_date AS published_on, n_rows, last_day FROM {_both_runs_sql(_PUBLISHED_SQL)}
QUALIFY run_date = max(run_date) OVER (PARTITION BY table_name)"""

"""Tests comparing each job's output with its DuckDB reference query, where one is defined."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyport import queries
from tallyport.queries import layouts, runs
from tests.support import assert_matches_sql, assert_rows, run_sql

JOBS = queries.discover_jobs()

STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def results(request, spark, any_tables):
    """Run the selected jobs concurrently in separate sessions and yield their futures by name."""
    selected_jobs = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.originalname == "test_job_matches_its_statement"
    }

    def run_job(name):
        result_df = JOBS[name](spark.newSession(), any_tables)
        return result_df.columns, result_df.collect()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_its_statement(results, any_tables, name):
    columns, rows = results[name].result()
    expected = run_sql(any_tables, STATEMENTS[name])
    assert columns == [column[0] for column in expected.description]
    assert_rows(rows, expected.fetchall())
    assert rows


@pytest.mark.parametrize(
    "name",
    ["qa_missing_dates", "qa_duplicates", "qa_daily_variation", "order_findings"],
)
def test_findings_match_reference_sort_order(spark, awkward_tables, name):
    actual = [tuple(row) for row in JOBS[name](spark, awkward_tables).collect()]
    assert len(actual) > 1
    assert actual == run_sql(awkward_tables, STATEMENTS[name]).fetchall()


def test_create_staging_tables_reports_status_and_errors(spark, any_tables):
    outcomes_df = layouts.create_staging_tables(spark, any_tables)
    assert_matches_sql(
        outcomes_df.drop("error"), any_tables, layouts.CREATE_OUTCOMES_SQL
    )
    assert all(
        (row.error is None) == (row.status == "created")
        for row in outcomes_df.collect()
    )


def test_run_verdicts_reports_step_status_and_messages(spark, any_tables):
    verdicts_df = runs.run_verdicts(spark, any_tables)
    assert_matches_sql(verdicts_df.drop("message"), any_tables, runs.STEP_VERDICTS_SQL)
    assert all(
        (row.message is None) == (row.verdict == "passed")
        for row in verdicts_df.collect()
    )

"""Track and report the status of each table at each stage of a run."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count,
    sort_array,
    when,
)

from tallyport.runtime import local_frame

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"

OUTCOME_SCHEMA = (
    "stage string, table_name string, status string, feed string, target string, error string, "
    "n_lines bigint, n_invalid bigint"
)


class Outcome(NamedTuple):
    """A stage result. Staging sets ``feed``, publishing sets ``target``; only loads count lines."""

    stage: str
    table_name: str
    status: str = OK
    feed: str | None = None
    target: str | None = None
    error: str | None = None
    n_lines: int | None = None
    n_invalid: int | None = None

    @property
    def n_staged(self) -> int | None:
        """The number of rows staged by a successful load, or None for any other outcome."""
        is_loaded = self.stage == "load" and self.status == OK
        return self.n_lines - self.n_invalid if is_loaded else None

    def failed(self, error: str) -> Outcome:
        return self._replace(status=FAILED, error=error)


class StageFailed(RuntimeError):
    """Raised when a table fails at a required stage of the job."""


def raise_failures(outcomes: Iterable[Outcome]) -> None:
    if failures := [outcome for outcome in outcomes if outcome.status != OK]:
        raise StageFailed(
            "; ".join(f"{o.stage} of {o.table_name}: {o.error}" for o in failures)
        )


def outcome_frame(spark: SparkSession, outcomes: Iterable[Outcome]) -> DataFrame:
    return local_frame(spark, outcomes, OUTCOME_SCHEMA)


def build_run_report(outcomes: DataFrame) -> DataFrame:
    """Summarize which tables succeeded and failed in the create, load and merge stages.

    A merge counts as failed if it was skipped or failed on any target.
    """
    report_keys = [
        (stage, status)
        for stage in ("create", "load", "merge")
        for status in (FAILED, OK)
    ]
    table_statuses = outcomes.groupBy(
        "stage", concat_ws(".", "feed", "table_name").alias("name")
    ).agg(when(bool_and(col("status") == OK), OK).otherwise(FAILED).alias("status"))
    return (
        local_frame(outcomes.sparkSession, report_keys, "stage string, status string")
        .unionByName(table_statuses, allowMissingColumns=True)
        .groupBy("stage", "status")
        .agg(
            count("name").alias("n_tables"),
            array_join(sort_array(collect_list("name")), ", ").alias("table_names"),
        )
    )

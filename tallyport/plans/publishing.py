"""Merge staged feeds and publish tables to multiple targets."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyport.functions.measures import day_value, measure_total, sum_or_zero
from tallyport.functions.url_rules import UrlRule
from tallyport.layout import Layout, day_column, get_layout
from tallyport.operators.checkouts import clean_checkouts
from tallyport.operators.merging import union_feeds
from tallyport.plans.outcomes import SKIPPED, Outcome, raise_failures
from tallyport.plans.staging import Load, Staging
from tallyport.runtime import (
    run_concurrently,
    format_error,
    local_frame,
    persisted,
    union_by_position,
    unique_token,
)
from tallyport.settings import FEEDS
from tallyport.sinks.database import Database
from tallyport.sinks.target import Target
from tallyport.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

_MIN_ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class Publication:
    """A table to publish. Targets already at this version (``edition``) are not rewritten."""

    name: str
    rows: DataFrame
    layout: Layout | None = None
    edition: str = field(default_factory=unique_token)
    published_on: date | None = None
    by_month_of: str | None = None


def write_to_targets(
    publications: Sequence[Publication],
    targets: Mapping[str, Target],
    stage: str = "publish",
) -> list[Outcome]:
    """Overwrite every table on every target and return each outcome, continuing past failures."""
    writes = [
        (publication, *target, stage)
        for publication in publications
        for target in targets.items()
    ]
    if not writes:
        return []
    return run_concurrently(
        publications[0].rows.sparkSession, lambda args: _write_to_target(*args), writes
    )


def _write_to_target(
    publication: Publication, target_name: str, target: Target, stage: str
) -> Outcome:
    outcome = Outcome(stage, publication.name, target=target_name)
    properties = {
        "edition": publication.edition,
        "published_on": publication.published_on or "",
    }
    try:
        if target.properties(publication.name).get("edition") != publication.edition:
            target.replace(
                publication.name,
                publication.rows,
                publication.layout,
                properties,
                publication.by_month_of,
            )
    except Exception as error:
        log.warning(
            "could not publish %s to %s: %s",
            publication.name,
            target_name,
            format_error(error),
        )
        return outcome.failed(format_error(error))
    return outcome


def merge_feeds(
    staging: Staging,
    targets: Mapping[str, Target],
    run_date: date,
    limit: int | None = None,
) -> list[Outcome]:
    """Publish history plus recurring rows for tables staged in both feeds, up to ``limit`` tables.

    A table that failed to load from either feed is skipped and keeps its published version. A
    merged table's ``edition`` is derived from its two load IDs, so retrying an interrupted merge
    writes only what is missing.
    """
    loads = {feed: staging.loads(feed) for feed in FEEDS}
    table_names = sorted(set.intersection(*map(set, loads.values())))[:limit]

    def prepare_table(name: str) -> Publication | Outcome:
        return _build_merged_table(
            staging, name, {feed: loads[feed][name] for feed in FEEDS}, run_date
        )

    results = run_concurrently(staging.spark, prepare_table, table_names)
    unmerged_outcomes = [
        outcome._replace(target=target_name)
        for outcome in results
        if isinstance(outcome, Outcome)
        for target_name in targets
    ]
    publications = [result for result in results if isinstance(result, Publication)]
    return unmerged_outcomes + write_to_targets(publications, targets, "merge")


def _build_merged_table(
    staging: Staging, name: str, loads: Mapping[str, Load | None], run_date: date
) -> Publication | Outcome:
    """Return the merged table as a ``Publication``, or a skipped or failed ``Outcome``."""
    if missing_feeds := [feed for feed, load in loads.items() if load is None]:
        return Outcome(
            "merge",
            name,
            SKIPPED,
            error=f"not loaded from {' or '.join(missing_feeds)}",
        )
    try:
        merged = union_feeds(*(staging.read(feed, name) for feed in FEEDS))
    except Exception as error:
        return Outcome("merge", name).failed(format_error(error))
    n_files = sum(load.n_lines for load in loads.values()) // _MIN_ROWS_PER_FILE + 1
    version = "+".join(load.load_id for load in loads.values())
    date_col = day_column(
        [column for column, dtype in merged.dtypes if dtype == "date"]
    )
    return Publication(
        name, merged.coalesce(n_files), None, version, run_date, by_month_of=date_col
    )


def publish_clean_checkouts(
    source_table: str,
    hits: DataFrame,
    rules: Sequence[UrlRule],
    targets: Mapping[str, Target],
    run_date: date,
) -> list[Outcome]:
    """Compute ``<source_table>_clean`` once from ``hits`` and publish it to every target.

    Unlike a merge, this raises if any write fails.
    """
    checkouts = clean_checkouts(hits, rules, site=source_table.split("$")[0])
    source_fields = {column.name: column for column in get_layout(hits)}
    layout = tuple(
        source_fields.get(column.name, column) for column in get_layout(checkouts)
    )
    with persisted(checkouts):
        publication = Publication(
            f"{source_table}_clean", checkouts, layout, published_on=run_date
        )
        outcomes = write_to_targets([publication], targets, "cleanse")
    raise_failures(outcomes)
    return outcomes


def summarize_published_days(
    spark: SparkSession, targets: Mapping[str, Warehouse]
) -> DataFrame:
    """Return the row count and the sum of all measures per target, table and day."""

    def read_measures(table_ref: tuple[str, str]) -> DataFrame:
        target_name, table_name = table_ref
        df = targets[target_name].read(table_name)
        columns = df.columns
        return df.select(
            lit(target_name),
            lit(table_name),
            day_value(columns),
            measure_total(columns),
        )

    table_refs = [
        (target, name) for target in targets for name in targets[target].tables()
    ]
    schema = "target string, table_name string, data_day date, total bigint"
    return (
        union_by_position(
            spark, run_concurrently(spark, read_measures, table_refs), schema
        )
        .groupBy("target", "table_name", "data_day")
        .agg(count("*").alias("n_rows"), F.sum("total").alias("measure_total"))
    )


def describe_databases(
    spark: SparkSession, targets: Mapping[str, Database]
) -> DataFrame:
    """Read each published table's schema name, columns, row count and total from its database."""

    def describe_table(table_ref: tuple[str, str]) -> tuple:
        database = targets[table_ref[0]]
        table_name = table_ref[1]
        df = database.read(table_name)
        totals = df.agg(count("*"), sum_or_zero(measure_total(df.columns))).first()
        return (
            *table_ref,
            database.schema_of(table_name).lower(),
            "|".join(df.columns).lower(),
            *totals,
        )

    table_refs = [
        (target, name) for target in targets for name in targets[target].tables()
    ]
    return local_frame(
        spark,
        run_concurrently(spark, describe_table, table_refs),
        "target string, table_name string, schema_name string, column_names string, "
        "n_rows bigint, measure_total bigint",
    )

"""Default run date, tables and scratch targets shared by the built-in jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.url_rules import UrlRule
from tallyport.layout import Dataset, merge_across_feeds, filter_valid_datasets
from tallyport.operators.mixed_lines import MixedLines
from tallyport.plans.daily import DailyRun, RunOptions
from tallyport.plans.registry import filter_selected_datasets, find_datasets
from tallyport.runtime import scratch_folder
from tallyport.settings import FEEDS, HISTORY_FEED, CheckWindow
from tallyport.sinks.partitioned import PeriodTable
from tallyport.sinks.warehouse import Warehouse
from tallyport.sources.bucket import Bucket
from tallyport.sources.folder import FolderBucket
from tallyport.sources.snapshot import SnapshotBucket
from tallyport.sources.tables import SettingTables, read_table

RUN_DATE = date(2015, 1, 1)
WINDOW = CheckWindow(RUN_DATE)

TARGETS = ("main", "second")
VIEWING_TABLES = ("video_stream", "tv_streaming")
TYPED_TABLES = (*VIEWING_TABLES, "checkout_hits", "site_traffic", "loan_applications")


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def read_hits_and_rules(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, list[UrlRule]]:
    return (
        read_table(spark, folder, "checkout_hits"),
        SettingTables(spark, folder).checkout_rules,
    )


def scratch_period_table(
    spark: SparkSession, name: str, date_column: str
) -> PeriodTable:
    """Return a table partitioned by month in a new scratch warehouse."""
    return PeriodTable(Warehouse.scratch(spark, "main"), name, date_column)


def scratch_targets(
    spark: SparkSession, names: Iterable[str] = TARGETS
) -> dict[str, Warehouse]:
    return {name: Warehouse.scratch(spark, name) for name in names}


def scratch_run(
    spark: SparkSession,
    folder: str,
    options: RunOptions = RunOptions(WINDOW),
    bucket: Bucket | None = None,
    targets: Iterable[str] = TARGETS,
) -> DailyRun:
    """Build a daily run with new scratch warehouses, reading the folder's snapshot by default."""
    return DailyRun(
        bucket or SnapshotBucket.read(spark, folder),
        SettingTables(spark, folder),
        Warehouse.scratch(spark, "home"),
        scratch_targets(spark, targets),
        options,
    )


def restore_bucket(spark: SparkSession, folder: str) -> FolderBucket:
    """Restore the folder's snapshot as files in a scratch directory."""
    return SnapshotBucket.read(spark, folder).restore(scratch_folder(spark))


def _dataset_folders(name: str) -> tuple[str, ...]:
    return tuple(f"{feed}/{name.replace('$', '/')}/" for feed in FEEDS)


def dataset_snapshot(spark: SparkSession, folder: str, name: str) -> SnapshotBucket:
    """Return the folder's snapshot filtered to one dataset's prefixes in both feeds."""
    return SnapshotBucket.read(spark, folder).below(_dataset_folders(name))


def _find_all_datasets(bucket: Bucket, folder: str) -> list[Dataset]:
    return find_datasets(bucket, SettingTables(bucket.objects.sparkSession, folder))


def find_admitted_datasets(bucket: Bucket, folder: str) -> list[Dataset]:
    return filter_selected_datasets(_find_all_datasets(bucket, folder))


def read_admitted_lines(
    spark: SparkSession,
    folder: str,
    predicate: Callable[[Dataset], object] | None = None,
) -> MixedLines:
    """Read snapshot lines for selected datasets with a valid schema that pass any ``predicate``."""
    bucket = SnapshotBucket.read(spark, folder)
    return bucket.mixed_lines(
        list(
            filter(
                predicate, filter_valid_datasets(find_admitted_datasets(bucket, folder))
            )
        )
    )


def get_dataset_by_name(bucket: Bucket, folder: str, name: str) -> Dataset:
    """Return the dataset merged across feeds, or one with no folders or columns if not found."""
    matches = merge_across_feeds(
        dataset
        for dataset in _find_all_datasets(bucket, folder)
        if dataset.name == name
    )
    return matches[0] if matches else Dataset(HISTORY_FEED, name, folders=(), layout=())

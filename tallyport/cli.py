"""Load, merge, publish and check daily web-panel feeds."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tallyport import queries
from tallyport.layout import Dataset
from tallyport.operators.parsing import SOURCE_COLUMNS
from tallyport.plans.archive import archive_deliveries
from tallyport.plans.daily import STAGES, DailyRun, RunOptions
from tallyport.plans.registry import filter_selected_datasets, find_datasets
from tallyport.plans.sync import SyncedTables
from tallyport.runtime import session_builder
from tallyport.settings import (
    DEFAULT_SIDECAR,
    FEEDS,
    CheckWindow,
    Selection,
    TextFormat,
)
from tallyport.sinks.database import Database
from tallyport.sinks.target import Target
from tallyport.sinks.warehouse import Warehouse
from tallyport.sources.folder import FolderBucket
from tallyport.sources.snapshot import write_snapshot
from tallyport.sources.tables import SettingTables
from tallyport.streaming.deliveries import BATCH_BYTES, LineTables, ingest_new_files


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily refresh, resume an interrupted run, or run individual stages."""
    window = CheckWindow(
        args.run_date, args.first_day, args.lag_days, args.lookback_days, args.threshold
    )
    options = RunOptions(
        window,
        _build_selection(args),
        _build_text_format(args),
        max_errors=None if args.max_errors < 0 else args.max_errors,
        checkout_table=args.checkout_table,
        checked_tables=tuple(args.checked_tables),
        swing_tables=tuple(args.swing_tables),
    )
    run = DailyRun(
        FolderBucket(spark, args.bucket),
        _load_settings(spark, args),
        Warehouse(spark, *args.home),
        {
            name: _build_target(spark, name, location, args.schema)
            for name, location in args.targets
        },
        options,
        echo=print,
    )
    for stage in args.stages or ["refresh"]:
        getattr(run, stage)()
    print(f"Reports are in {run.journal.reports}/{args.run_date}")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append records from new files to their dataset tables, quarantining invalid records."""
    bucket = FolderBucket(spark, args.bucket)
    warehouse = Warehouse(spark, *args.into)
    outputs = LineTables(
        warehouse,
        _select_datasets(bucket, args),
        SOURCE_COLUMNS,
        _build_text_format(args),
    )
    ingest_new_files(bucket, outputs, args.checkpoint, args.batch_megabytes * 2**20)


def sync(spark: SparkSession, args: Namespace) -> None:
    """Incrementally sync typed tables with the bucket, reading only new and overwritten files."""
    bucket = FolderBucket(spark, args.bucket)
    warehouse = Warehouse(spark, *args.into)
    tables = SyncedTables(
        warehouse, _select_datasets(bucket, args), _build_text_format(args), args.grain
    )
    for change_type, n_files in sorted(
        tables.update(bucket).groupBy("change").count().collect()
    ):
        print(f"{change_type}: {n_files}")


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the delivered files as typed tables organized by month."""
    bucket = FolderBucket(spark, args.bucket)
    warehouse = Warehouse(spark, *args.into)
    datasets = _select_datasets(bucket, args)
    file_bytes = args.file_megabytes * 2**20
    archive_deliveries(
        bucket, datasets, warehouse, file_bytes, text_format=_build_text_format(args)
    )


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the bucket and settings as tables for the jobs that audit delivered files."""
    write_snapshot(FolderBucket(spark, args.bucket), args.tables)
    SettingTables(spark, args.settings).copy_to(args.tables)


def job(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a directory of Parquet tables."""
    result_df = queries.discover_jobs()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List orphaned warehouse directories that no table references. Nothing is deleted."""
    for folder in Warehouse(spark, *args.warehouse).unused_folders():
        print(folder)


def _build_selection(args: Namespace) -> Selection:
    return Selection(tuple(args.only), tuple(args.skip_feeds))


def _build_text_format(args: Namespace) -> TextFormat:
    format_args = (args.delimiter, args.null_marker, args.quote)
    return TextFormat(*format_args, args.count_bytes, args.strip_bom)


def _load_settings(spark: SparkSession, args: Namespace) -> SettingTables:
    return SettingTables(spark, args.settings, args.default_columns)


def _select_datasets(bucket: FolderBucket, args: Namespace) -> list[Dataset]:
    settings = _load_settings(bucket.spark, args)
    return filter_selected_datasets(
        find_datasets(
            bucket, settings, _build_selection(args), _build_text_format(args)
        )
    )


def _build_target(
    spark: SparkSession, name: str, location: str, schema: str | None
) -> Target:
    if location.startswith("jdbc:"):
        return Database.configured(
            spark, name, url=location, **({"schema": schema} if schema else {})
        )
    return Warehouse(spark, name, location)


def _named_place(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not (name and location):
        raise ArgumentTypeError(f"{text!r} is not DATABASE=LOCATION")
    return name, location


_LOCATION_ARG_OPTIONS = {
    "required": True,
    "type": _named_place,
    "metavar": "DATABASE=LOCATION",
}


def _add_bucket_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--bucket", required=True, help="the folder that holds the two feeds")
    add(
        "--settings",
        required=True,
        help="the folder of the types, allow-list and URL rules",
    )


def _add_load_arguments(parser: ArgumentParser) -> None:
    _add_bucket_arguments(parser)
    add = parser.add_argument
    add(
        "--only",
        nargs="+",
        default=(),
        metavar="DATASET",
        help="take these datasets only",
    )
    add("--skip-feeds", nargs="+", default=(), choices=FEEDS)
    add("--delimiter", default=TextFormat.delimiter)
    add("--null-marker", default=TextFormat.null_marker)
    add("--quote", help="the character that encloses fields, if any does")
    add(
        "--count-bytes",
        action="store_true",
        help="measure varchar(n) in bytes, not characters",
    )
    add(
        "--strip-bom",
        action="store_true",
        help="drop a U+FEFF that starts a line or a sidecar",
    )
    add(
        "--default-columns",
        default=DEFAULT_SIDECAR,
        help="for datasets without a sidecar",
    )


def _add_run_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--run-date", required=True, type=date.fromisoformat)
    add(
        "--home",
        **_LOCATION_ARG_OPTIONS,
        help="where staging, logs, findings and reports are kept",
    )
    add(
        "--targets",
        nargs="+",
        **_LOCATION_ARG_OPTIONS,
        help="folders or JDBC URLs; the first is the main one",
    )
    add(
        "--schema",
        help="where database targets keep the tables, if not in their default one",
    )
    add("--stages", nargs="+", choices=STAGES, help="run only these")
    add(
        "--max-errors",
        type=int,
        default=0,
        help="invalid lines allowed per table; -1 for any",
    )
    add("--checkout-table", default=RunOptions.checkout_table)
    add("--checked-tables", nargs="*", default=RunOptions.checked_tables)
    add("--swing-tables", nargs="*", default=RunOptions.swing_tables)
    add("--first-day", type=date.fromisoformat, default=CheckWindow.first_day)
    add("--lag-days", type=int, default=CheckWindow.lag_days)
    add("--lookback-days", type=int, default=CheckWindow.lookback_days)
    add(
        "--threshold",
        type=float,
        default=CheckWindow.threshold,
        help="of a swing, in percent",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyport", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (refresh, ingest, sync, archive, snapshot, job, unused):
        commands[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__
        )
        commands[command].set_defaults(command=command)
    for command in (refresh, ingest, sync, archive):
        _add_load_arguments(commands[command])
    _add_run_arguments(commands[refresh])
    commands[ingest].add_argument("--into", **_LOCATION_ARG_OPTIONS)
    commands[ingest].add_argument(
        "--checkpoint", required=True, help="where progress is kept"
    )
    commands[ingest].add_argument(
        "--batch-megabytes", type=int, default=BATCH_BYTES // 2**20
    )
    commands[sync].add_argument("--into", **_LOCATION_ARG_OPTIONS)
    commands[sync].add_argument(
        "--grain", choices=("day", "week", "month"), default="month"
    )
    commands[archive].add_argument("--into", **_LOCATION_ARG_OPTIONS)
    commands[archive].add_argument("--file-megabytes", type=int, default=256)
    _add_bucket_arguments(commands[snapshot])
    commands[snapshot].add_argument(
        "--tables", required=True, help="the folder to write them to"
    )
    commands[job].add_argument(
        "name", choices=sorted(queries.discover_jobs()), metavar="NAME"
    )
    commands[job].add_argument(
        "--tables", required=True, help="the folder of NAME.parquet tables"
    )
    commands[job].add_argument(
        "--output", help="a new folder for the result; else a preview"
    )
    commands[unused].add_argument("--warehouse", **_LOCATION_ARG_OPTIONS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyport").setLevel(logging.INFO)
    # Every command except the built-in jobs requires a persistent catalog (Hive metastore).
    builder = (
        session_builder()
        if args.command is job
        else session_builder().enableHiveSupport()
    )
    args.command(builder.getOrCreate(), args)

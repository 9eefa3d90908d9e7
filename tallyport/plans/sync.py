"""Incrementally sync typed tables to match a full reload as files are added, replaced or removed."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    get,
    lit,
    struct,
    to_date,
    when,
)

from tallyport.functions import object_keys as keys
from tallyport.functions.dates import period_label
from tallyport.layout import Dataset, merge_across_feeds, filter_valid_datasets
from tallyport.operators.parsing import SOURCE_COLUMNS, ParsedLines, parsed_layout
from tallyport.runtime import (
    collect_bounded,
    run_concurrently,
    local_frame,
    session_settings,
    materialize,
)
from tallyport.settings import TextFormat
from tallyport.sinks.partitioned import PeriodTable
from tallyport.sinks.warehouse import Warehouse
from tallyport.sources.folder import FolderBucket

_MANIFEST_TABLE = "loaded_files"
_MANIFEST_SCHEMA = (
    "table_name string, object_key string, size_bytes long, modified_at timestamp_ntz"
)

_LINEAGE_COLUMNS = (*SOURCE_COLUMNS, "arrived_on")

# A task writes rows unsorted and only falls back to sorting once it reaches a second partition.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 2}


class SyncedTables:
    """Tables of the given datasets' valid lines, with a persistent manifest of their source files.

    The leading columns are the source file's feed, key and arrival date. Tables are partitioned by
    that date at the given ``grain``, so a changed file rewrites only its old and new partitions.
    A file's partition is known from the listing, so files are grouped by it before being read.
    A file counts as changed if its size or modification time differs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        datasets: Sequence[Dataset],
        text_format: TextFormat = TextFormat(),
        grain: str = "month",
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.datasets = merge_across_feeds(filter_valid_datasets(datasets))
        self.text_format = text_format
        self.grain = grain
        self.tables = {
            dataset.name: PeriodTable(
                warehouse,
                dataset.name,
                parsed_layout(dataset, _LINEAGE_COLUMNS)[2].name,
                grain,
            )
            for dataset in self.datasets
        }

    def loaded_files(self) -> DataFrame:
        """Return the manifest. A null size marks a file that may be only partially loaded."""
        if self.warehouse.has(_MANIFEST_TABLE):
            return self.warehouse.read(_MANIFEST_TABLE)
        return local_frame(self.spark, [], _MANIFEST_SCHEMA)

    def update(self, bucket: FolderBucket) -> DataFrame:
        """Load only new and changed files, and return every file with its ``change``.

        ``change`` is 'added', 'replaced', 'removed' or 'kept'. Pending files are written to the
        manifest before any table is modified, so the next update recovers from an interrupted one,
        even if the files change again in between.
        """
        manifest = self.loaded_files()
        dataset_index = keys.dataset_index(self.datasets)
        table_names = lit(list(self.tables)).cast("array<string>")
        listing = bucket.objects.where(
            (keys.kind() == keys.DATA) & (dataset_index >= 0)
        )
        listing = listing.withColumn(
            "table_name", get(table_names, dataset_index)
        ).select(*manifest.columns)
        is_synced_table = col("table_name").isin(*self.tables)
        files = materialize(
            _detect_file_changes(manifest.where(is_synced_table), listing)
        )
        changed_files = files.where("change != 'kept'")
        pending_entries = changed_files.selectExpr(
            "table_name", "object_key", "explode(times) AS modified_at"
        )
        affected_days = pending_entries.withColumn("day", to_date("modified_at"))
        affected_periods = affected_days.groupBy("table_name").agg(
            collect_set(period_label("day", self.grain))
        )
        if periods_by_table := dict(
            collect_bounded(affected_periods, "changed tables")
        ):
            self.warehouse.replace(
                _MANIFEST_TABLE,
                manifest.unionByName(pending_entries, allowMissingColumns=True),
            )
            changed_datasets = [
                dataset for dataset in self.datasets if dataset.name in periods_by_table
            ]
            files_to_load = listing.join(changed_files, "object_key", "left_semi")
            files_to_load = files_to_load.withColumn(
                "arrived_on", to_date("modified_at").cast("string")
            )
            period = period_label("arrived_on", self.grain)
            read_lines = bucket.reader_of(
                files_to_load, changed_datasets, keep=["arrived_on"], group_by=period
            )
            with session_settings(self.spark, _UNSORTED_WRITE_SETTINGS):
                run_concurrently(
                    self.spark,
                    lambda dataset: self._apply(
                        dataset,
                        read_lines(dataset),
                        changed_files,
                        periods_by_table[dataset.name],
                    ),
                    changed_datasets,
                )
            self.warehouse.replace(
                _MANIFEST_TABLE, manifest.where(~is_synced_table).unionByName(listing)
            )
        return files.select(
            keys.feed().alias("feed"), "table_name", "object_key", "change"
        )

    def _apply(
        self,
        dataset: Dataset,
        lines: DataFrame,
        changed_files: DataFrame,
        periods: Collection[str],
    ) -> None:
        table = self.tables[dataset.name]
        df = ParsedLines(lines, dataset, self.text_format, _LINEAGE_COLUMNS).rows()
        if table.exists() and table.read().dtypes != df.dtypes:
            raise ValueError(
                f"{dataset.name} exists with other columns; load it into a new table"
            )
        stale_keys = changed_files.where(col("table_name") == dataset.name).select(
            "object_key"
        )

        def merge_rows(
            existing: DataFrame, incoming: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            return (
                existing.join(
                    stale_keys.toDF(incoming.columns[1]),
                    incoming.columns[1],
                    "left_anti",
                ),
                incoming,
            )

        table.merge(df, merge_rows, periods, is_grouped=True)


def _detect_file_changes(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the ``change`` type and both sides' modification ``times`` per table and file."""
    combined = manifest.withColumn("is_listed", lit(False)).unionByName(
        listing.withColumn("is_listed", lit(True))
    )
    file_state = struct("size_bytes", "modified_at")
    change_type = (
        when(bool_and("is_listed"), "added")
        .when(~bool_or("is_listed"), "removed")
        .when(F.min(file_state) == F.max(file_state), "kept")
        .otherwise("replaced")
    )
    return combined.groupBy("table_name", "object_key").agg(
        change_type.alias("change"), collect_set("modified_at").alias("times")
    )

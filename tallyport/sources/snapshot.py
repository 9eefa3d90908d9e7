"""A delivery bucket snapshot stored as three tables: object listing, sidecars and lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
)

from tallyport import storage
from tallyport.functions import object_keys as keys
from tallyport.functions.barrier import once
from tallyport.functions.dates import to_ntz_timestamp
from tallyport.layout import Dataset
from tallyport.operators.mixed_lines import MixedLines
from tallyport.operators.skew import splittable_join
from tallyport.runtime import (
    local_frame,
    scan_bytes,
    session_settings,
    shared_folder,
    spread,
    task_count,
    materialize,
)
from tallyport.sources import file_tasks
from tallyport.sources.bucket import LINE_SCHEMA, LineReader
from tallyport.sources.folder import FolderBucket
from tallyport.sources.tables import read_table, write_table
from tallyport.storage import ManagedFolder

_TABLES = ("objects", "sidecars", "lines")

# Roughly the size of a 200,000-object listing in Parquet.
_MAX_BROADCAST_LISTING_BYTES = 2 * 2**20

# Above this many folders, filtering the scan costs more than it saves.
_MAX_FILTERED_FOLDERS = 8

# A file's lines are sorted in independent blocks of this many line numbers.
_LINES_PER_BLOCK = 4096

# Lines compress about 10x and are slow to parse, so use smaller row groups and splits than usual.
_LINES_PER_ROW_GROUP = 65_536
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": _LINES_PER_ROW_GROUP}
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "1m"}


@dataclass(frozen=True)
class SnapshotBucket:
    """Emulates a directory tree using tables. Bodies and lines of unlisted keys are ignored."""

    objects: DataFrame
    sidecars: DataFrame
    all_lines: DataFrame
    address: str

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, prefix: str = "feed"
    ) -> SnapshotBucket:
        """Load a snapshot from the tables whose names start with ``prefix``."""
        tables = (read_table(spark, folder, f"{prefix}_{name}") for name in _TABLES)
        return cls(*tables, address=f"{storage.qualify_path(spark, folder)}/{prefix}")

    def where(self, condition: Column) -> SnapshotBucket:
        """Return the bucket with its object listing filtered by ``condition``."""
        address = f"{self.address} where {condition}"
        return replace(self, objects=self.objects.where(condition), address=address)

    def as_of(self, cutoff: datetime) -> SnapshotBucket:
        """Return the bucket with only the objects modified before ``cutoff``."""
        return self.where(col("modified_at") < to_ntz_timestamp(cutoff))

    def below(self, folders: Sequence[str]) -> SnapshotBucket:
        """Restrict the bucket to ``folders``, pushing the filter down to the lines scan."""
        in_folders = keys.is_under_folders(folders)
        return replace(
            self.where(in_folders), all_lines=self.all_lines.where(in_folders)
        )

    def without_content(self) -> SnapshotBucket:
        """Return a bucket with the same listing but no sidecar bodies or lines."""
        return replace(
            self, sidecars=self.sidecars.limit(0), all_lines=self.all_lines.limit(0)
        )

    def with_bodies(self, df: DataFrame) -> DataFrame:
        return df.join(self.sidecars, "object_key", "left").fillna({"body": ""})

    @property
    def data_files(self) -> DataFrame:
        return self.objects.where(keys.is_file_path() & (keys.kind() == keys.DATA))

    def lines(self, dataset: Dataset) -> DataFrame:
        return self._numbered_lines([dataset]).drop("dataset_no")

    def mixed_lines(self, datasets: Sequence[Dataset]) -> MixedLines:
        """Read the lines of all ``datasets`` in a single scan."""
        return MixedLines(self._numbered_lines(datasets), datasets)

    @contextmanager
    def line_reader(self, datasets: Sequence[Dataset]) -> Iterator[LineReader]:
        """Stage the lines partitioned by dataset and yield a reader. Staging is removed on exit."""
        spark = self.objects.sparkSession
        lines = self._numbered_lines(datasets)
        staging = ManagedFolder(spark, shared_folder(spark))

        def read_dataset_lines(dataset: Dataset) -> DataFrame:
            path = f"{staging.path}/dataset_no={datasets.index(dataset)}"
            if not storage.exists(spark, path):
                return local_frame(spark, [], LINE_SCHEMA)
            return spark.read.schema(LINE_SCHEMA).parquet(path)

        try:
            lines.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
                staging.path, partitionBy="dataset_no"
            )
            with session_settings(spark, _SMALL_SPLIT_SETTINGS):
                yield read_dataset_lines
        finally:
            staging.remove()

    def _numbered_lines(self, datasets: Sequence[Dataset]) -> DataFrame:
        """Return the lines of ``datasets``, each with its dataset's index as ``dataset_no``."""
        dataset_no = once(keys.dataset_index(datasets))
        folders = [folder for dataset in datasets for folder in dataset.folders]
        bucket = self.below(folders) if len(folders) <= _MAX_FILTERED_FOLDERS else self
        tagged_lines = bucket._listed_lines(
            lambda df: df.withColumn("dataset_no", dataset_no)
        )
        return tagged_lines.where("dataset_no >= 0")

    def _listed_lines(
        self, add_columns: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the lines of listed data files, with key-derived columns from ``add_columns``.

        A small listing is broadcast. Joining a large one would shuffle every line, so anti-join
        against the unlisted keys instead. There are usually few enough to broadcast, or none.
        """
        # Without the optimizer barrier, Spark would evaluate the file name filters for every line.
        files = self.data_files.select(once(col("object_key")).alias("object_key"))
        if scan_bytes(self.objects) <= _MAX_BROADCAST_LISTING_BYTES:
            return self.all_lines.join(broadcast(add_columns(files)), "object_key")
        keys_with_lines = self.all_lines.select("object_key").distinct()
        unmatched_keys = materialize(
            keys_with_lines.join(files, "object_key", "left_anti")
        )
        return add_columns(
            splittable_join(self.all_lines, unmatched_keys, ["object_key"], "left_anti")
        )

    def restore(self, root: str) -> FolderBucket:
        """Write the listed objects as files under ``root``, gzipped if their key ends in .gz.

        Keys with an empty segment are not valid file paths and are skipped. A large file's lines
        are sorted and concatenated in blocks across the cluster; its final task only copies bytes.
        """
        spark = self.objects.sparkSession
        files = self.objects.where(keys.is_file_path()).select(
            "object_key", "modified_at"
        )
        blocks = (
            self._listed_lines()
            .groupBy("object_key", expr(f"line_no DIV {_LINES_PER_BLOCK} AS block"))
            .agg(sort_array(collect_list(struct("line_no", "line"))).alias("lines"))
            .selectExpr(
                "object_key", "block", r"array_join(lines.line, '\n') || '\n' AS body"
            )
        )
        (
            self.with_bodies(files)
            .withColumn(
                "body", when(keys.kind() == keys.SIDECAR, col("body")).otherwise("")
            )
            .unionByName(blocks, allowMissingColumns=True)
            .repartition(task_count(spark, scan_bytes(self.all_lines)), "object_key")
            .sortWithinPartitions("object_key", "block")
            .selectExpr("object_key", "modified_at", "CAST(body AS BINARY) AS text")
            .mapInArrow(
                partial(file_tasks.write_files, storage.qualify_path(spark, root)),
                "object_key string",
            )
            .write.format("noop")
            .mode("append")
            .save()
        )
        return FolderBucket(spark, root)


def write_snapshot(bucket: FolderBucket, folder: str) -> None:
    """Write a snapshot of the bucket's feeds as three new tables in ``folder``."""
    sidecars = bucket.objects.where(keys.kind() == keys.SIDECAR).select("object_key")
    tables = (
        bucket.objects,
        bucket.with_bodies(spread(sidecars)),
        bucket.numbered_lines(),
    )
    for name, df in zip(_TABLES, tables):
        write_table(df, folder, f"feed_{name}")

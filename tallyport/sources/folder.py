"""A delivery bucket backed by a directory tree on a local or distributed file system."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyport import storage
from tallyport.functions import object_keys as keys
from tallyport.functions.quoting import string_literal
from tallyport.layout import Dataset
from tallyport.runtime import (
    collect_bounded,
    local_frame,
    spread,
    task_count,
    materialize,
)
from tallyport.settings import FEEDS
from tallyport.sources import file_tasks
from tallyport.sources.bucket import LINE_SCHEMA, LineReader

PIECE_BYTES = 32 * 2**20

# Read cost ("work") is estimated in uncompressed bytes, plus a fixed cost for opening each file.
_GZIP_RATIO = 8
_OPEN_BYTES = 2 * 2**10

# Minimum task size when splitting work across idle cores, since each task writes its own file.
_MIN_WORK_PER_TASK = 4 * 2**20


def estimate_read_cost() -> Column:
    """Estimate the cost of reading a listed file, in uncompressed bytes."""
    ratio = when(col("object_key").endswith(".gz"), _GZIP_RATIO).otherwise(1)
    return col("size_bytes") * ratio + _OPEN_BYTES


class FileGroups(NamedTuple):
    """Files to read together: ``label`` is the grouping key, ``work`` the read cost per group."""

    label: Column
    work: Mapping[str, int]

    def share_out(self, df: DataFrame, n_tasks: int, salt: Column) -> DataFrame:
        """Repartition each group by ``salt`` over its share of ``n_tasks``, rounded up.

        Groups share a partition only if they are too small to justify a task of their own.
        """
        cost_per_task = sum(self.work.values()) // n_tasks + 1
        entries, n_allocated, capacity = [], 0, 0
        for label, cost in sorted(self.work.items()):
            n_needed = cost // cost_per_task + 1
            if cost >= capacity:
                n_allocated = n_allocated + n_needed
                capacity = min(cost_per_task, _MIN_WORK_PER_TASK)
            capacity -= cost
            entries.append(
                f"{string_literal(label)}, ({n_allocated - n_needed} AS first, {n_needed} AS n)"
            )
        tasks = expr(f"map({', '.join(entries)})")[self.label]
        return df.repartitionById(
            n_allocated, (tasks["first"] + pmod(salt, tasks["n"])).cast("int")
        )


class FolderBucket:
    """Reads a bucket's files in place, the same way regardless of file names, count or size.

    Executors list the files and build a table of input splits ("pieces"): one per gzipped file,
    and one per ``piece_bytes`` of an uncompressed file. File names are never collected in a single
    process. Lines are split on line feeds, keep all other characters and are numbered from 1 in
    each file.
    """

    def __init__(self, spark: SparkSession, root: str, piece_bytes: int = PIECE_BYTES):
        self.spark = spark
        self.root = storage.qualify_path(spark, root).rstrip("/")
        self.piece_bytes = piece_bytes

    @property
    def address(self) -> str:
        return self.root

    def list_files(self, folders: Sequence[str]) -> DataFrame:
        """Recursively list the files currently under ``folders``, including hidden and empty ones.

        Executors first list down to the delivery folders, which are then repartitioned so that
        even a single large dataset is listed in parallel.
        """
        roots = _top_level_folders(folders)
        levels = max(
            keys.SUBTABLE_DEPTH - min((root.count("/") for root in roots), default=0), 1
        )
        root_entries = [(root.rstrip("/"), True, None, None) for root in roots]
        schema = file_tasks.ENTRY_SCHEMA
        return (
            local_frame(self.spark, root_entries, schema)
            .mapInArrow(partial(file_tasks.list_folders, self.root, levels), schema)
            .transform(spread, "object_key")
            .mapInArrow(partial(file_tasks.list_folders, self.root, None), schema)
            .drop("is_folder")
        )

    @cached_property
    def objects(self) -> DataFrame:
        """The listing of all feeds' files, materialized in the shared folder on first access."""
        return materialize(self.list_files([f"{feed}/" for feed in FEEDS]))

    def with_bodies(self, df: DataFrame) -> DataFrame:
        schema = StructType([*df.schema, StructField("body", StringType())])
        return df.mapInArrow(partial(file_tasks.add_bodies, self.root), schema)

    @contextmanager
    def line_reader(self, datasets: Sequence[Dataset]) -> Iterator[LineReader]:
        yield self.reader_of(self.objects, datasets)

    def lines(self, dataset: Dataset) -> DataFrame:
        return self.reader_of(self.objects, [dataset])(dataset)

    def reader_of(
        self,
        files: DataFrame,
        datasets: Sequence[Dataset],
        keep: Sequence[str] = (),
        group_by: Column | None = None,
    ) -> LineReader:
        """Build a per-dataset line reader for ``files``, retaining the string columns in ``keep``.

        Files with the same ``group_by`` value share tasks. It must be a non-null string expression
        over the ``keep`` columns.
        """
        tagged_files = files.withColumn("dataset_no", keys.dataset_index(datasets))
        splits = materialize(self.pieces(tagged_files.where("dataset_no >= 0")))
        totals = splits.groupBy("dataset_no").agg(F.sum("work"), F.max("work"))
        costs = {
            datasets[row[0]]: row[1:] for row in collect_bounded(totals, "datasets")
        }
        groups = {} if group_by is None else _groups_by_dataset(splits, group_by)

        def read_dataset_lines(dataset: Dataset) -> DataFrame:
            index = datasets.index(dataset)
            dataset_splits = splits.where(col("dataset_no") == index)
            return self.read_pieces(
                dataset_splits, *costs.get(dataset, (0, 0)), keep, groups.get(index)
            )

        return read_dataset_lines

    def numbered_lines(self) -> DataFrame:
        """Read the lines of all data files under the feeds, including files in no dataset."""
        splits = materialize(self.pieces(self.objects))
        return self.read_pieces(splits, splits.agg(F.sum("work")).first()[0] or 0)

    def pieces(self, files: DataFrame) -> DataFrame:
        """Return one row per data file split, adding the ``PIECE_SCHEMA`` columns and ``work``.

        Files with multiple splits need an initial pass that counts line feeds to number the lines.
        """
        size, start = col("size_bytes"), col("start")
        is_gzipped = col("object_key").endswith(".gz")
        max_offset = when(is_gzipped, 0).otherwise(greatest(size - 1, lit(0)))
        ranges = (
            files.where(keys.kind() == keys.DATA)
            .withColumn(
                "start", explode(sequence(lit(0), max_offset, lit(self.piece_bytes)))
            )
            .withColumn(
                "end",
                when(start + self.piece_bytes <= max_offset, start + self.piece_bytes),
            )
            .withColumn("work", coalesce("end", estimate_read_cost()) - start)
        )
        line_counts = spread(ranges, "object_key", "start").mapInArrow(
            partial(file_tasks.count_lines, self.root),
            f"{ranges.schema.toDDL()}, n_lines bigint",
        )
        file_window = Window.partitionBy("object_key").orderBy("start")
        n_before = F.sum("n_lines").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return line_counts.withColumn("n_lines_before", zeroifnull(n_before)).drop(
            "n_lines"
        )

    def read_pieces(
        self,
        splits: DataFrame,
        total_cost: int,
        max_split_cost: int = 0,
        keep: Sequence[str] = (),
        groups: FileGroups | None = None,
    ) -> DataFrame:
        """Read the lines of ``splits``, balancing their ``total_cost`` in bytes across tasks.

        If the largest split, a gzipped file, would cause a straggler, repartition after reading.
        """
        n_cores = task_count(self.spark)
        n_tasks = max(
            -(-total_cost // self.piece_bytes),
            min(n_cores, total_cost // _MIN_WORK_PER_TASK + 1),
        )
        # Assign a file's splits to consecutive partitions to avoid hash collisions between them.
        partition_key = F.hash("object_key") + expr(f"start DIV {self.piece_bytes}")
        schema = ", ".join([LINE_SCHEMA, *(f"{name} string" for name in keep)])
        splits = splits.select(
            *StructType.fromDDL(file_tasks.PIECE_SCHEMA).names, *keep
        )
        if groups:
            partitioned = groups.share_out(splits, n_tasks, partition_key)
        else:
            partitioned = splits.repartitionById(
                n_tasks, pmod(partition_key, n_tasks).cast("int")
            )
        lines = partitioned.mapInArrow(
            partial(file_tasks.read_lines, self.root, keep), schema
        )
        is_skewed = max_split_cost > max(
            4 * self.piece_bytes, 2 * total_cost // n_cores
        )
        if is_skewed and groups:
            return groups.share_out(
                lines, n_tasks, F.hash("object_key") + col("line_no")
            )
        return lines.repartition(n_tasks) if is_skewed else lines


def _groups_by_dataset(splits: DataFrame, label: Column) -> dict[int, FileGroups]:
    totals = (
        splits.groupBy("dataset_no", label.alias("label"))
        .agg(F.sum("work").alias("work"))
        .groupBy("dataset_no")
        .agg(collect_list(struct("label", "work")))
    )
    return {
        row[0]: FileGroups(label, dict(row[1]))
        for row in collect_bounded(totals, "datasets")
    }


def _top_level_folders(folders: Sequence[str]) -> list[str]:
    """Return the folders that are not nested under any of the others."""
    roots: list[str] = []
    for folder in sorted(folders):
        if not roots or not folder.startswith(roots[-1]):
            roots.append(folder)
    return roots

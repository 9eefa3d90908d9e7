"""Spark session setup and shared DataFrame utilities."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Row limit for the layouts, rules and date lists collected to the driver to plan a job.
MAX_PLANNING_ROWS = 100_000

# Maximum number of concurrent table writes. Each write is itself distributed across the cluster.
MAX_CONCURRENT_JOBS = 8

_PARQUET_BYTES_PER_TASK = 16 * 2**20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM won't JIT-compile larger methods, and a wide layout's parser would exceed this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run generates one parser per layout, quickly overflowing the default 100-class cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tallyport") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. They also run in any other session."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


def unique_token() -> str:
    return uuid.uuid4().hex[:16]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which all executors must be able to access."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyport-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/tallyport-{unique_token()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer the actual data size.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    # Without this, a cached plan keeps all its shuffle partitions however few rows they hold.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(df.sparkSession, coalesce_conf):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def scan_bytes(df: DataFrame) -> int:
    """Return the size of a scan's input files from plan statistics, without reading them."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def task_count(spark: SparkSession, parquet_bytes: int = 0) -> int:
    """Derive a task count from Parquet size: up to shuffle partitions, at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks_by_size = min(parquet_bytes // _PARQUET_BYTES_PER_TASK, shuffle_partitions)
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def spread(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition across all cores before work that is expensive relative to its input size."""
    return df.repartition(task_count(df.sparkSession), *partition_cols)


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_PLANNING_ROWS
) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it launches no Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_by_position(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union zero or more DataFrames, matching their columns to ``schema`` by position."""
    return reduce(lambda acc, df: acc.union(df), dfs, local_frame(spark, [], schema))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so small tables don't leave executors idle."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def format_error(error: Exception) -> str:
    """Format an exception as a single line, without the stack trace that Spark appends."""
    message = str(error).split("\n\tat ")[0].split("\nJVM stacktrace")[0]
    return " ".join(f"{type(error).__name__}: {message}".split())

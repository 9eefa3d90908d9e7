"""Run streaming jobs, either indefinitely or until all available data is processed.

A job is a mapping from names to stream writers, one per query. The names determine the queries'
checkpoint locations, so they must be stable across restarts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyport.runtime import session_settings

StreamJob = Mapping[str, DataStreamWriter]

# Rows can arrive arbitrarily late, so state never expires and must be on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession,
    job: StreamJob,
    checkpoint: str,
    state_partitions: int | None = None,
    **trigger: object,
) -> list[StreamingQuery]:
    """Start a job's queries from their checkpoints, with a trigger such as ``processingTime``.

    ``state_partitions`` is fixed on the first run and defaults to ``spark.sql.shuffle.partitions``.
    """
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with session_settings(spark, STATE_SETTINGS | shuffle_conf):
        return [
            writer.trigger(**trigger).start(checkpointLocation=f"{checkpoint}/{name}")
            for name, writer in job.items()
        ]


def catch_up(
    spark: SparkSession,
    job: StreamJob,
    checkpoint: str,
    state_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    queries = start(spark, job, checkpoint, state_partitions, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()

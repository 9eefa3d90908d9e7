"""Replay a stored table through a streaming job, to backfill its tables or test a change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from tallyport.runtime import scan_bytes, scratch_folder, task_count
from tallyport.streaming.runner import StreamJob, catch_up


def replay(
    df: DataFrame, is_early: Column, build_job: Callable[[DataFrame], StreamJob]
) -> None:
    """Stream the rows matching ``is_early``, then the rest, restarting the job in between."""
    spark = df.sparkSession
    folder = scratch_folder(df.sparkSession)
    state_partitions = task_count(spark, scan_bytes(df))
    for delivery in (df.where(is_early), df.where(~is_early.eqNullSafe(True))):
        delivery.write.mode("append").parquet(f"{folder}/inbox")
        stream = spark.readStream.schema(df.schema).parquet(f"{folder}/inbox")
        catch_up(spark, build_job(stream), f"{folder}/progress", state_partitions)

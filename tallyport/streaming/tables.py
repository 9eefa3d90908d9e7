"""Streaming jobs that keep tables current. None has a watermark, so late rows are never dropped.

Batches write running totals or the latest row per key, never increments, so retrying a batch
after a failure is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when
from pyspark.sql.streaming import DataStreamWriter

from tallyport.functions.dates import delivery_lag_days
from tallyport.functions.measures import is_recurring, sum_or_zero
from tallyport.functions.url_rules import UrlRule, matches_any
from tallyport.operators.skew import deduplicate_stream
from tallyport.plans.updates import upsert_latest
from tallyport.runtime import persisted
from tallyport.settings import AUDIENCE, DELIVERY_COLUMNS, LAG_DAYS
from tallyport.sinks.partitioned import PeriodTable
from tallyport.sinks.target import Target
from tallyport.streaming.runner import StreamJob


def build_append_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to the Parquet table in ``folder``."""
    return df.writeStream.format("parquet").option("path", folder)


def maintain_checkout_totals(
    hits: DataFrame, rules: Sequence[UrlRule], table: PeriodTable
) -> StreamJob:
    """Aggregate completed checkouts by day and audience. Each batch upserts the changed totals."""
    key_cols = ["udate", *AUDIENCE]
    totals = (
        hits.where(matches_any(rules))
        .groupBy(*key_cols)
        .agg(count("*").alias("n_rows"), F.sum("uniqueguids").alias("uniqueguids"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            table.upsert(batch_df, key_cols)

    return {"totals": totals.writeStream.outputMode("update").foreachBatch(write_batch)}


def maintain_latest_rows(df: DataFrame, table: PeriodTable) -> StreamJob:
    """Upsert the latest row for each row key. The table itself is the only state."""
    return {
        "latest": df.writeStream.foreachBatch(
            lambda batch_df, _: upsert_latest(table, batch_df)
        )
    }


def drop_repeats(df: DataFrame, folder: str) -> StreamJob:
    """Deduplicate rows across feeds and deliveries, appending each distinct row once."""
    return {
        "distinct": build_append_writer(
            deduplicate_stream(df.drop(*DELIVERY_COLUMNS)), folder
        )
    }


def with_timing(df: DataFrame, date_col: str, lag_days: int = LAG_DAYS) -> DataFrame:
    """Add ``timing``: 'misdated', 'late' or 'on_time'. Historical feed rows are never 'late'."""
    lag = delivery_lag_days(date_col)
    timing = (
        when(lag.isNull() | (lag < 0), "misdated")
        .when(is_recurring() & (lag > lag_days), "late")
        .otherwise("on_time")
    )
    return df.withColumn("timing", timing)


def aggregate_by_timing(classified_df: DataFrame, date_col: str) -> DataFrame:
    return classified_df.groupBy(date_col, "timing").agg(
        count("*").alias("n_rows"), sum_or_zero("uniquevisitors").alias("visitors")
    )


def route_late_rows(
    df: DataFrame, date_col: str, target: Target, table_name: str, side_folder: str
) -> StreamJob:
    """Maintain daily totals of on-time rows, and append late or misdated rows to a side table."""
    classified_df = with_timing(df, date_col)
    totals = aggregate_by_timing(classified_df.where("timing = 'on_time'"), date_col)
    return {
        "totals": totals.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: target.replace(table_name, batch_df)
        ),
        "set_aside": build_append_writer(
            classified_df.where("timing != 'on_time'").drop("timing"), side_folder
        ),
    }

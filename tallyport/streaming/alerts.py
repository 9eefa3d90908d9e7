"""Streaming data quality checks whose results are updated no matter how late rows arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, struct, when

from tallyport.functions.dates import delivery_lag_days
from tallyport.functions.fingerprint import FINGERPRINT_COLUMNS
from tallyport.functions.joined_texts import serialize_columns, deserialize_columns
from tallyport.functions.measures import in_both_feeds, is_recurring
from tallyport.layout import key_columns, make_unique_name
from tallyport.operators.gaps import fill_calendar
from tallyport.operators.relational import (
    daily_totals,
    fingerprint_keys,
    filter_outside_band,
)
from tallyport.operators.skew import deduplicate_stream
from tallyport.operators.swings import with_daily_changes
from tallyport.runtime import persisted
from tallyport.settings import VARIATION_THRESHOLD, CheckWindow
from tallyport.sinks.partitioned import PeriodTable
from tallyport.sinks.target import Target
from tallyport.streaming.runner import StreamJob
from tallyport.streaming.tables import build_append_writer


def monitor_duplicates(df: DataFrame, findings: PeriodTable) -> StreamJob:
    """Maintain daily counts of duplicate keys, surplus rows and keys present in both feeds.

    State is keyed by row key, so a high-volume day is spread over all partitions. Duplicate keys
    are upserted into a sibling table of ``findings``, from which affected periods are recomputed.
    """
    key_cols = [findings.day, *FINGERPRINT_COLUMNS]
    duplicates_table = findings.sibling("keys")
    counts = (
        fingerprint_keys(df, [findings.day])
        .groupBy(*key_cols)
        .agg(expr("count(*) - 1 AS n_surplus"), in_both_feeds().alias("is_cross_feed"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            periods = duplicates_table.upsert(batch_df, key_cols)
        daily_counts = (
            duplicates_table.read(periods)
            .groupBy(findings.day)
            .agg(
                count("*").alias("n_keys"),
                F.sum("n_surplus").alias("n_surplus"),
                count_if("is_cross_feed").alias("n_cross_feed"),
            )
        )
        findings.overwrite(daily_counts, periods)

    duplicates = counts.where("n_surplus > 0")
    return {
        "duplicates": duplicates.writeStream.outputMode("update").foreachBatch(
            write_batch
        )
    }


def monitor_variation(
    df: DataFrame,
    date_col: str,
    series_cols: Sequence[str],
    target: Target,
    table_name: str,
    threshold: float = VARIATION_THRESHOLD,
) -> StreamJob:
    """Maintain a table of active day-over-day alerts.

    State is one total per series and day. Alerts are recomputed from it after each batch, so a
    late row can raise or clear alerts for its own day and the next.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = filter_outside_band(
            with_daily_changes(batch_df, date_col, series_cols), "pct_diff", threshold
        )
        target.replace(table_name, alerts.drop("prev_date"))

    totals = daily_totals(df, date_col, series_cols)
    return {
        "variation": totals.writeStream.outputMode("complete").foreachBatch(write_batch)
    }


def monitor_gaps(
    df: DataFrame,
    date_col: str,
    series_cols: Sequence[str],
    window: CheckWindow,
    target: Target,
    table_name: str,
) -> StreamJob:
    """Track the days in each series that missed their deadline, as 'open' or 'filled_late'."""
    tracked_day = when(col(date_col).between(*window.span), col(date_col))
    arrivals = df.groupBy(*series_cols, tracked_day.alias("gap_date")).agg(
        bool_or(
            ~is_recurring() | (delivery_lag_days(date_col) <= window.lag_days)
        ).alias("is_on_time"),
        F.min("delivered_at").alias("filled_at"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        gaps = fill_calendar(batch_df, "gap_date", series_cols, window).where(
            "is_on_time IS NOT TRUE"
        )
        status = "if(filled_at IS NULL, 'open', 'filled_late') AS status"
        target.replace(
            table_name, gaps.selectExpr(*series_cols, "gap_date", status, "filled_at")
        )

    return {
        "gaps": arrivals.writeStream.outputMode("complete").foreachBatch(write_batch)
    }


def monitor_conflicts(
    history: DataFrame, recurring: DataFrame, folder: str
) -> StreamJob:
    """Append the row keys for which the two feeds report different device counts.

    Both sides are deduplicated first, so duplicates neither grow the join state nor fan out its
    output. String key columns are serialized into one column for both shuffles and the state store.
    """
    key_cols = key_columns(history.columns)
    string_cols = [
        name for name, dtype in history.dtypes if name in key_cols and dtype == "string"
    ]
    serialized_col = make_unique_name("texts", key_cols)
    join_cols = [
        *(name for name in key_cols if name not in string_cols),
        serialized_col,
    ]

    def prepare_join_side(df: DataFrame, value_col: str) -> DataFrame:
        projected = df.withColumn(
            serialized_col, serialize_columns(string_cols)
        ).select(*join_cols, "uniqueguids")
        deduplicated = deduplicate_stream(projected)
        return deduplicated.select(
            struct(*join_cols).alias("key"), col("uniqueguids").alias(value_col)
        )

    conflicts = (
        prepare_join_side(history, "batch_guids")
        .join(prepare_join_side(recurring, "upload_guids"), "key")
        .where("batch_guids IS DISTINCT FROM upload_guids")
        .select("key.*", "batch_guids", "upload_guids")
        .withColumns(deserialize_columns(serialized_col, string_cols))
        .select(*key_cols, "batch_guids", "upload_guids")
    )
    return {"conflicts": build_append_writer(conflicts, folder)}

"""Reconcile two versions of the same data.

Both sides are unioned and aggregated by key instead of joined. This takes one shuffle, treats
nulls as equal and avoids join fan-out on duplicate keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, expr, lit, struct, when

from tallyport.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from tallyport.functions.measures import in_both_feeds, is_recurring, sum_or_zero
from tallyport.functions.quoting import identifier
from tallyport.layout import key_columns, measure_columns
from tallyport.runtime import union_all


def reconcile_feeds(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count matching and mismatched keys for each group that has data from both feeds.

    ``group_cols`` must end with the date column. The feeds overlap on only a few dates, so those
    are found first to avoid shuffling the rest of the table.
    """
    date_col = group_cols[-1]
    measures = measure_columns(df.columns)
    # At most one row per calendar day, so it is safe to broadcast.
    overlap_dates = (
        df.groupBy(date_col).agg(in_both_feeds().alias("is_shared")).where("is_shared")
    )
    feed_filters = {"batch": ~is_recurring(), "upload": is_recurring()}
    feed_totals = [
        when(
            bool_or(in_feed),
            struct(*(F.sum(when(in_feed, col(name))).alias(name) for name in measures)),
        ).alias(feed)
        for feed, in_feed in feed_filters.items()
    ]
    return (
        df.join(broadcast(overlap_dates), date_col, "left_semi")
        .groupBy(*key_columns(df.columns))
        .agg(*feed_totals)
        .groupBy(*group_cols)
        .agg(
            expr("count_if(upload IS NULL) AS n_batch_only"),
            expr("count_if(batch IS NULL) AS n_upload_only"),
            expr("count_if(batch = upload) AS n_equal"),
            expr("count_if(batch != upload) AS n_different"),
            *(
                sum_or_zero(f"{feed}.uniquevisitors").alias(f"{feed}_visitors")
                for feed in feed_filters
            ),
        )
        .where("n_equal + n_different + least(n_batch_only, n_upload_only) > 0")
    )


def reconcile_copies(
    main_df: DataFrame, secondary_df: DataFrame, date_col: str
) -> DataFrame:
    """Return the dates on which two copies of a table differ, compared as multisets of rows."""
    row_fingerprint = fingerprint([identifier(name) for name in main_df.columns])
    unioned = union_all(
        df.select(date_col, *row_fingerprint, lit(in_main).alias("in_main"))
        for df, in_main in ((main_df, True), (secondary_df, False))
    )
    return (
        unioned.groupBy(date_col, *FINGERPRINT_COLUMNS)
        .agg(
            expr("count_if(in_main) AS n_main"),
            expr("count_if(NOT in_main) AS n_second"),
        )
        .groupBy(date_col)
        .agg(
            expr("sum(n_main) AS n_main"),
            expr("sum(n_second) AS n_second"),
            expr("sum(greatest(n_main - n_second, 0)) AS only_main"),
            expr("sum(greatest(n_second - n_main, 0)) AS only_second"),
        )
        .where("only_main + only_second > 0")
    )

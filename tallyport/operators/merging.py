"""Union the history and recurring feeds, and deduplicate by row key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    lag,
    lead,
    row_number,
    struct,
    xxhash64,
)

from tallyport.functions.measures import is_recurring
from tallyport.functions.quoting import identifier
from tallyport.layout import key_columns, get_layout, measure_columns
from tallyport.operators.relational import conform_projection


def union_feeds(history: DataFrame, recurring: DataFrame) -> DataFrame:
    """Union both feeds by column position, using the history layout and keeping duplicates."""
    if len(history.columns) != len(recurring.columns):
        raise ValueError(
            f"the history has {len(history.columns)} columns "
            f"but the recurring feed has {len(recurring.columns)}"
        )
    if history.dtypes != recurring.dtypes:
        recurring = conform_projection(
            recurring.toDF(*history.columns), get_layout(history)
        )
    return history.union(recurring)


def _with_key_hash(df: DataFrame) -> DataFrame:
    """Add the hash column that ``_key_window`` sorts by.

    Layout column names never contain spaces, so ``key hash`` can't collide with them.
    """
    return df.withColumn(
        "key hash", xxhash64(*map(identifier, key_columns(df.columns)))
    )


def _key_window(key_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the key hash and ``key_cols``.

    The leading hash doesn't change the window partitions. It lets the sort resolve nearly every
    comparison on an eight-byte prefix, whereas the first key column, a date, would mostly tie.
    """
    return Window.partitionBy("key hash", *map(identifier, key_cols))


def _first_row_per_key(df: DataFrame, window: WindowSpec) -> DataFrame:
    ranked = df.withColumn("row place", row_number().over(window))
    return ranked.where("`row place` = 1").drop("row place")


def latest_rows(df: DataFrame, tie_breakers: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate by row key, keeping the most recently delivered row with all its columns.

    Ties are broken by preferring the recurring feed, then by ``tie_breakers`` (all measures by
    default) in descending order with nulls last. Spark keeps only each task's top row per key
    before the shuffle, so a hot key doesn't overload any task.
    """
    sort_cols = measure_columns(df.columns) if tie_breakers is None else tie_breakers
    dedup_window = _key_window(key_columns(df.columns)).orderBy(
        desc("delivered_at"), is_recurring().desc(), *map(desc_nulls_last, sort_cols)
    )
    return _first_row_per_key(_with_key_hash(df), dedup_window).drop("key hash")


def build_restatement_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's measures, with ``valid_from`` and ``valid_to``.

    A delivery with unchanged measures doesn't create a new version. Rows are deduplicated first,
    so each key's window holds at most one row per delivery.
    """
    key_cols = key_columns(df.columns)
    measures = measure_columns(df.columns)
    dedup_window = _key_window([*key_cols, "delivered_at"]).orderBy(
        *map(desc_nulls_last, measures)
    )
    version_window = _key_window(key_cols).orderBy("delivered_at")
    values = struct(*measures)
    return (
        _first_row_per_key(_with_key_hash(df), dedup_window)
        .withColumn("is_repeat", lag(values).over(version_window).eqNullSafe(values))
        .where("NOT is_repeat")
        .select(
            *key_cols,
            row_number().over(version_window).alias("version_no"),
            *measures,
            col("delivered_at").alias("valid_from"),
            lead("delivered_at").over(version_window).alias("valid_to"),
        )
    )

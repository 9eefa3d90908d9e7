"""Joins and deduplication that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyport.runtime import spread

# Target number of group members per slice in a salted join.
_SLICE_MEMBERS = 64


def shuffled(df: DataFrame) -> DataFrame:
    """Hint that the next join of ``df`` should be a sort-merge join, broadcasting neither side.

    Spark estimates a side's size from its compressed source files, even if each row has since been
    exploded into dozens, and would collect millions of rows in one process. Skewed keys are still
    split.
    """
    return df.hint("merge")


def splittable_join(
    df: DataFrame, others: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join in which adaptive query execution (AQE) can split skewed keys of ``df``.

    AQE won't split them if an aggregation before or after the join shares its shuffle. Adding the
    key's hash to the join key leaves the result unchanged but gives the join its own partitioning.
    """
    left, right = (side.withColumn("key hash", xxhash64(*key)) for side in (df, others))
    return left.join(right, ["key hash", *key], how).drop("key hash")


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, dropping rows with a null key.

    Uses a join because a window function would process each group in a single task.
    """
    return splittable_join(df, df.groupBy(*key).agg(*aggregates), key)


def with_salt_slices(members: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Add each group's ``n_members`` and ``n_slices``, and each member's salt value, ``slice``."""
    return (
        with_group_aggregates(members, [group_col], count("*").alias("n_members"))
        .withColumn("n_slices", ceil(col("n_members") / _SLICE_MEMBERS))
        .withColumn("slice", pmod(xxhash64(member_col), "n_slices"))
    )


def salted_join(df: DataFrame, salted_members: DataFrame, group_col: str) -> DataFrame:
    """Replicate each row across its ``n_slices`` and join to the output of ``with_salt_slices``.

    Slices are repartitioned explicitly, since Spark sizes tasks by input rather than output.
    """
    exploded_slices = explode(sequence(lit(0), col("n_slices") - 1))
    replicated = spread(df.withColumn("slice", exploded_slices), group_col, "slice")
    return replicated.join(salted_members, [group_col, "slice"])


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Streaming deduplication shuffles every row, sending all copies of a row to one task. To limit
    that skew, each Arrow batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()

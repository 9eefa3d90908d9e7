"""Sketch-based estimates for monitoring tables that are too large to check exactly.

Each task emits one fixed-size sketch per group, so shuffle size doesn't grow with the row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyport.functions.measures import month_start
from tallyport.functions.quoting import identifier
from tallyport.layout import day_column, key_columns
from tallyport.runtime import union_all

# A HyperLogLog sketch with 2**14 registers takes 8 kB and has a standard error of 0.8 percent.
_REGISTER_BITS = 14

# Frequent-item sketches are pre-merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def _distinct_sketch(hash_col: Column) -> Column:
    return hll_sketch_agg(hash_col, _REGISTER_BITS)


def estimate_duplicate_rates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, estimated distinct keys and duplicate rate per table and month."""

    def hash_row_keys(table_name: str, df: DataFrame) -> DataFrame:
        key_cols = [identifier(column) for column in key_columns(df.columns)]
        # Spark's hash skips nulls, so include a null indicator for each key column.
        key_hash = xxhash64(*key_cols, *map(isnull, key_cols))
        month = month_start(day_column(df.columns))
        return df.select(
            lit(table_name).alias("table_name"), month, key_hash.alias("key_hash")
        )

    estimate = hll_sketch_estimate(_distinct_sketch(col("key_hash")))
    return (
        union_all(hash_row_keys(table_name, df) for table_name, df in tables.items())
        .groupBy("table_name", "month_start")
        .agg(
            count("*").alias("n_rows"), least(estimate, count("*")).alias("approx_keys")
        )
        .withColumn("surplus_share", expr("1 - approx_keys / n_rows"))
    )


def build_daily_sketches(
    df: DataFrame, date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the non-null count and a HyperLogLog ``sketch`` per day and column."""

    def summarize_column(name: str) -> Column:
        # Hash values first because the sketch ignores empty strings.
        sketch = _distinct_sketch(when(isnotnull(name), xxhash64(name)))
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            sketch.alias("sketch"),
        )

    return (
        df.where(isnotnull(date_col))
        .groupBy(date_col)
        .agg(array(*map(summarize_column, columns)).alias("summaries"))
        .select(date_col, inline("summaries"))
    )


def estimate_trailing_cardinality(
    sketches: DataFrame, date_col: str, n_days: int = 28
) -> DataFrame:
    """Estimate daily and trailing ``n_days`` distinct counts from ``build_daily_sketches`` output."""
    is_current_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(n_days - 1))))
        .groupBy(date_add(date_col, col("days_later")).alias(date_col), "column_name")
        .agg(
            F.max(when(is_current_day, col("n_values"))).alias("n_values"),
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "approx_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"approx_{n_days}_days"),
        )
        .where("n_values IS NOT NULL")
    )


def estimate_visitor_quantiles(traffic: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return the approximate p50, p90, p99 and the max of visitors per row, by topic, feed and month.

    The relative rank error of each percentile is at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("uniquevisitors", [0.5, 0.9, 0.99], accuracy)
    return (
        traffic.where("uniquevisitors IS NOT NULL")
        .groupBy("topic", "feed", month_start("date"))
        .agg(
            count("*").alias("n_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
            F.max("uniquevisitors").alias("max_visitors"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 1000
) -> DataFrame:
    """Find value combinations with frequency >= ``1 / inverse_support``, with their ``approx_rows``.

    The sketch has enough counters to keep its error below a quarter of that frequency. A cutoff
    at three quarters of it therefore has no false negatives and reports nothing half as frequent.
    """
    n_counters = 16 * inverse_support
    top_k = 2 * inverse_support
    values = df.select(*columns)
    merge_group = spark_partition_id() % _MERGE_GROUPS
    partial_sketches = (
        values.select(
            to_json(struct(*columns)).alias("item"), merge_group.alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {n_counters}) sketch"),
            expr("count(*) total"),
        )
    )
    # Group by a constant so that empty input yields no row; a global merge would fail on it.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters}) sketch"),
        expr("sum(total) total"),
    )
    return (
        merged_sketch.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .where(f"count * {4 * inverse_support} >= total * 3")
        .select(from_json("item", values.schema).alias("item"), "count")
        .selectExpr("item.*", "count AS approx_rows")
    )

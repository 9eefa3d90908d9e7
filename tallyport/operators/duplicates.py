"""Find duplicate row keys and trace them to their source.

Every step pre-aggregates before shuffling, so a hot key contributes only one row per task.
Keys that aren't needed in the output are shuffled as fingerprints.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from tallyport.functions.fingerprint import FINGERPRINT_COLUMNS
from tallyport.functions.measures import has_conflicting_values, in_both_feeds
from tallyport.functions.quoting import string_literal
from tallyport.layout import day_column, key_columns, measure_columns
from tallyport.operators.relational import select_distinct_values, fingerprint_keys
from tallyport.operators.skew import with_group_aggregates
from tallyport.runtime import union_all, materialize
from tallyport.settings import DELIVERY_COLUMNS, FEEDS, MEASURES


def find_duplicate_dates(
    df: DataFrame, date_col: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the distinct dates, including null, that have duplicate row keys."""
    key_counts = (
        fingerprint_keys(df, [date_col], measures)
        .groupBy(date_col, *FINGERPRINT_COLUMNS)
        .count()
    )
    return select_distinct_values(key_counts.where("count > 1"), date_col)


def find_duplicate_groups(df: DataFrame) -> DataFrame:
    """Return each duplicate key with its row, feed and measure variant counts and visitor range."""
    key_cols = key_columns(df.columns)
    variants = df.groupBy(*key_cols, *measure_columns(df.columns)).agg(
        count("*").alias("n_rows"),
        *(
            F.max((col("feed") == feed).cast("long")).alias(f"in_{feed}")
            for feed in FEEDS
        ),
    )
    return (
        variants.groupBy(*key_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum(F.max(f"in_{feed}") for feed in FEEDS).alias("n_feeds"),
            count("*").alias("n_variants"),
            F.min("uniquevisitors").alias("min_visitors"),
            F.max("uniquevisitors").alias("max_visitors"),
        )
        .where("n_rows > 1")
    )


def count_duplicates_by_cause(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate keys by table, date and cause.

    The cause is 'both_feeds', 'redelivered' or 'same_delivery'.
    """

    def to_common_schema(table_name: str, df: DataFrame) -> DataFrame:
        date_col = day_column(df.columns)
        measures = measure_columns(df.columns)
        return fingerprint_keys(df, [date_col]).selectExpr(
            f"{string_literal(table_name)} AS table_name",
            f"{date_col} AS data_day",
            *FINGERPRINT_COLUMNS,
            *DELIVERY_COLUMNS,
            *(
                name if name in measures else f"int(NULL) AS {name}"
                for name in MEASURES
            ),
        )

    cause = (
        when(in_both_feeds(), "both_feeds")
        .when(F.min("delivered_at") < F.max("delivered_at"), "redelivered")
        .otherwise("same_delivery")
    )
    return (
        union_all(to_common_schema(table_name, df) for table_name, df in tables.items())
        .groupBy("table_name", "data_day", *FINGERPRINT_COLUMNS)
        .agg(
            expr("count(*) - 1 AS n_surplus"),
            cause.alias("cause"),
            has_conflicting_values(MEASURES).alias("is_conflicting"),
        )
        .where("n_surplus > 0")
        .groupBy("table_name", "data_day", "cause")
        .agg(
            count("*").alias("n_keys"),
            F.sum("n_surplus").alias("n_surplus"),
            count_if("is_conflicting").alias("n_conflicting"),
        )
    )


def count_duplicates_by_file(keyed_lines: DataFrame) -> DataFrame:
    """Count the lines per file (``n_lines``) for each duplicate fingerprint.

    Most fingerprints are unique. Filtering them out by count is far cheaper than comparing files.
    """
    file_counts = keyed_lines.groupBy(*keyed_lines.columns).agg(
        count("*").alias("n_lines")
    )
    with_totals = with_group_aggregates(
        file_counts, FINGERPRINT_COLUMNS, F.sum("n_lines").alias("n_copies")
    )
    return materialize(with_totals.where("n_copies > 1").drop("n_copies"))


def count_duplicates_by_source(row_keys: DataFrame, objects: DataFrame) -> DataFrame:
    """Count duplicates by the file that first delivered the key and the file that duplicates it.

    ``row_keys`` holds each line's ``table_name``, ``object_key`` and fingerprint. Each file is
    paired only with the key's earliest file, not with every other file containing the key.
    """
    duplicates = count_duplicates_by_file(
        row_keys.select("table_name", "object_key", *FINGERPRINT_COLUMNS)
    )
    with_metadata = duplicates.join(objects, "object_key")
    first_file = F.min(struct("modified_at", "object_key"))["object_key"].alias(
        "first_file"
    )
    return (
        with_group_aggregates(with_metadata, FINGERPRINT_COLUMNS, first_file)
        .selectExpr(
            "table_name",
            "first_file",
            "object_key AS repeat_file",
            "n_lines - if(object_key = first_file, 1, 0) AS n_repeats",
        )
        .where("n_repeats > 0")
        .groupBy("table_name", "first_file", "repeat_file")
        .agg(F.sum("n_repeats").alias("n_repeats"), count("*").alias("n_keys"))
    )

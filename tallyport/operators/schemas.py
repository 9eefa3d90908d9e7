"""Resolve dataset schemas and detect schema drift in the supplier's sidecar files.

A sidecar lists column names delimited by ``|``. Types are looked up by name in a
``(column_name, sql_type)`` dictionary and are never inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    translate,
    when,
    zip_with,
)

from tallyport.functions import object_keys as keys
from tallyport.functions.fields import remove_bom
from tallyport.operators.discovery import dataset_folders, get_dataset_objects
from tallyport.settings import DEFAULT_SIDECAR, FALLBACK_TYPE, HISTORY_FEED, TextFormat
from tallyport.sources.bucket import Bucket


def _parse_column_names(body: Column) -> Column:
    """Split a sidecar into column names, removing spaces and line breaks. Empty names are kept."""
    return split(translate(body, " \n\r", ""), r"\|")


def _explode_typed_columns(layouts: DataFrame, column_types: DataFrame) -> DataFrame:
    """Explode the ``names`` array into one row per column, with its ordinal and type."""
    return (
        layouts.select("*", posexplode("names").alias("ordinal", "column_name"))
        .drop("names")
        .join(column_types.select("column_name", "sql_type"), "column_name", "left")
        .withColumns(
            {
                "ordinal": col("ordinal") + 1,
                "is_new": isnull("sql_type"),
                "sql_type": coalesce("sql_type", lit(FALLBACK_TYPE)),
            }
        )
    )


def parse_sidecar_columns(sidecars: DataFrame, column_types: DataFrame) -> DataFrame:
    """Parse each ``(object_key, body)`` into one row per column, with its ordinal and type."""
    layouts = sidecars.select(
        "object_key", _parse_column_names(col("body")).alias("names")
    )
    return _explode_typed_columns(layouts, column_types).select(
        "object_key", "ordinal", "column_name", "sql_type", "is_new"
    )


def resolve_dataset_layouts(
    bucket: Bucket,
    default_sidecar: str = DEFAULT_SIDECAR,
    text_format: TextFormat = TextFormat(),
) -> DataFrame:
    """Return one row per feed and dataset, with its column ``names`` and their ``origin``.

    The history sidecar with the maximum object key defines the layout for both feeds. The recurring
    feed's sidecars are ignored because its rows are appended to the history by column position.
    """
    is_history = col("feed") == HISTORY_FEED
    history_sidecar_key = F.max(when(is_history, col("sidecar_key"))).over(
        Window.partitionBy("table_name")
    )
    datasets = (
        dataset_folders(bucket.objects)
        .withColumn("object_key", history_sidecar_key)
        .groupBy("table_name", "feed", "object_key")
        .agg(
            sort_array(collect_list("source_prefix")).alias("folders"),
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("n_bytes"),
        )
    )
    no_sidecar = isnull("object_key")
    body = expr(remove_bom("body", text_format))
    return bucket.with_bodies(datasets).select(
        "feed",
        "table_name",
        "folders",
        "n_files",
        "n_bytes",
        when(no_sidecar, "default")
        .when(is_history, "sidecar")
        .otherwise("inherited")
        .alias("origin"),
        col("object_key").alias("sidecar_key"),
        _parse_column_names(when(no_sidecar, default_sidecar).otherwise(body)).alias(
            "names"
        ),
    )


def resolve_schemas(
    bucket: Bucket,
    column_types: DataFrame,
    default_sidecar: str = DEFAULT_SIDECAR,
    text_format: TextFormat = TextFormat(),
) -> DataFrame:
    """Build the schema registry by exploding ``resolve_dataset_layouts`` to one row per column.

    Invalid layouts are included.
    """
    return _explode_typed_columns(
        resolve_dataset_layouts(bucket, default_sidecar, text_format), column_types
    )


def _join_sidecars_to_layouts(bucket: Bucket) -> DataFrame:
    """Return every dataset sidecar with its column ``names`` and the dataset's ``layout``."""
    layouts = resolve_dataset_layouts(bucket).selectExpr(
        "feed", "table_name", "names AS layout"
    )
    return (
        bucket.with_bodies(get_dataset_objects(bucket.objects, keys.SIDECAR))
        .withColumn("names", _parse_column_names(col("body")))
        .join(layouts, ["feed", "table_name"])
    )


def find_new_columns(bucket: Bucket, column_types: DataFrame) -> DataFrame:
    """Find column names in history feed sidecars that are missing from the type dictionary."""
    return (
        _join_sidecars_to_layouts(bucket)
        .where(col("feed") == HISTORY_FEED)
        .withColumn("column_name", explode(array_distinct("names")))
        .groupBy("table_name", "column_name")
        .agg(
            count("*").alias("n_sidecars"),
            F.min("modified_at").alias("first_seen"),
            bool_or(array_contains("layout", col("column_name"))).alias("in_layout"),
        )
        .join(column_types, "column_name", "left_anti")
        .select("table_name", "column_name", "n_sidecars", "first_seen", "in_layout")
    )


def detect_schema_drift(bucket: Bucket) -> DataFrame:
    """Find sidecars that differ from the layout used to load their dataset.

    Fields are mapped by position, so files described by such a sidecar may load into the wrong
    columns.
    """

    def format_difference(left_col: str, right_col: str) -> Column:
        return array_join(sort_array(array_except(left_col, right_col)), "|")

    mismatches = zip_with(
        "names", "layout", lambda actual, expected: actual != expected
    )
    return (
        _join_sidecars_to_layouts(bucket)
        .where("names != layout")
        .select(
            "feed",
            "table_name",
            "object_key",
            format_difference("names", "layout").alias("added"),
            format_difference("layout", "names").alias("missing"),
            size(F.filter(mismatches, lambda is_mismatch: is_mismatch)).alias(
                "n_shifted"
            ),
        )
    )

"""Discover datasets in a bucket listing and assign objects to them.

A data file at ``feed/topic/table/dir/name`` defines the dataset ``topic$table``, and one at
``feed/topic/table/sub/dir/name`` defines ``topic$table$sub``. Objects at any depth are assigned
to a dataset by longest-prefix match on the object key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from tallyport.functions import object_keys as keys
from tallyport.functions.measures import in_both_feeds, is_recurring, sum_or_zero
from tallyport.settings import Selection


def feed_manifest(objects: DataFrame) -> DataFrame:
    """Filter the listing to files under a feed prefix and add ``feed``, ``depth`` and ``kind``."""
    return objects.where(keys.is_under_feed() & keys.is_file_path()).withColumns(
        {"feed": keys.feed(), "depth": keys.depth(), "kind": keys.kind()}
    )


def dataset_folders(objects: DataFrame) -> DataFrame:
    """Return one row per dataset folder, with data file statistics and the maximum sidecar key.

    All objects in a subfolder of ``feed/topic/table/`` belong to the same dataset, so the listing
    is aggregated by subfolder and then by dataset folder. This takes one scan and no joins.
    """
    is_data = col("kind") == keys.DATA

    def defines_dataset(folder_depth: int) -> Column:
        return bool_or(is_data & (col("depth") == folder_depth + 2))

    subfolders = (
        feed_manifest(objects)
        .groupBy(
            keys.folder(keys.TABLE_DEPTH).alias("parent"),
            keys.folder(keys.SUBTABLE_DEPTH).alias("subfolder"),
        )
        .agg(
            defines_dataset(keys.TABLE_DEPTH).alias("reveals_parent"),
            defines_dataset(keys.SUBTABLE_DEPTH).alias("is_dataset"),
            struct(
                count_if(is_data).alias("n_files"),
                F.sum(when(is_data, col("size_bytes"))).alias("total_bytes"),
                F.max(when(is_data, col("modified_at"))).alias("last_modified"),
                F.max(when(col("kind") == keys.SIDECAR, col("object_key"))).alias(
                    "sidecar"
                ),
            ).alias("content"),
        )
    )
    candidates = subfolders.selectExpr(
        """stack(2, parent, reveals_parent, if(is_dataset, NULL, content),
                    if(is_dataset, subfolder, NULL), is_dataset, content)
           AS (source_prefix, revealed, content)"""
    )
    return (
        candidates.where("source_prefix IS NOT NULL")
        .groupBy("source_prefix")
        .agg(
            bool_or("revealed").alias("revealed"),
            sum_or_zero("content.n_files").alias("n_files"),
            sum_or_zero("content.total_bytes").alias("total_bytes"),
            F.max("content.last_modified").alias("last_modified"),
            F.max("content.sidecar").alias("sidecar_key"),
        )
        .where("revealed")
        .drop("revealed")
        .selectExpr(
            "substring_index(source_prefix, '/', 1) AS feed",
            "replace(regexp_extract(source_prefix, '(?s)/(.*)/', 1), '/', '$') AS table_name",
            "*",
        )
    )


def discover_tables(objects: DataFrame) -> DataFrame:
    """Return one row per feed and dataset, with its source prefix and data file statistics."""
    return (
        dataset_folders(objects)
        .groupBy("feed", "table_name")
        .agg(
            F.min("source_prefix").alias("source_prefix"),
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def with_owning_table(df: DataFrame, folders: DataFrame) -> DataFrame:
    """Add the ``table_name`` of the dataset each ``object_key`` belongs to, or null if unmatched.

    A key has only two candidate prefixes, so the longest-prefix match reduces to equi-joins.
    """
    joined = df
    for owner_col, depth in (
        ("nested_owner", keys.SUBTABLE_DEPTH),
        ("outer_owner", keys.TABLE_DEPTH),
    ):
        lookup = folders.selectExpr(
            "source_prefix AS owner_folder", f"table_name AS {owner_col}"
        )
        joined = joined.join(lookup, keys.folder(depth) == col("owner_folder"), "left")
        joined = joined.drop("owner_folder")
    table_name = when(keys.is_file_path(), coalesce("nested_owner", "outer_owner"))
    return joined.select(*df.columns, table_name.alias("table_name"))


def get_dataset_objects(objects: DataFrame, kind: str) -> DataFrame:
    """Return objects of ``kind`` that belong to a dataset, adding ``feed`` and ``table_name``."""
    filtered = objects.where(keys.kind() == kind).withColumn("feed", keys.feed())
    return with_owning_table(filtered, dataset_folders(objects)).where(
        "table_name IS NOT NULL"
    )


def with_exclusion_reason(
    tables: DataFrame, allowlist: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Add ``exclusion``: the first reason to exclude a dataset from a run, or null if included.

    The allowlist applies only to the recurring feed.
    """
    allowed = allowlist.select("table_name", lit(True).alias("allowed")).distinct()
    is_requested = (
        col("table_name").isin(*selection.only) if selection.only else lit(True)
    )
    exclusion = (
        when(is_recurring() & col("allowed").isNull(), "not_allowed")
        .when(~is_requested, "not_requested")
        .when(col("feed").isin(*selection.skip_feeds), "feed_skipped")
    )
    return tables.join(allowed, "table_name", "left").select(
        *tables.columns, exclusion.alias("exclusion")
    )


def find_common_tables(tables: DataFrame) -> DataFrame:
    """Return the table names present in both feeds. Only these tables can be merged."""
    return (
        tables.groupBy("table_name")
        .agg(in_both_feeds().alias("in_both"))
        .where("in_both")
        .select("table_name")
    )

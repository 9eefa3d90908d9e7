"""Audit supplier deliveries: file locations, freshness and field contents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    lit,
    octet_length,
    when,
)

from tallyport.functions import fields
from tallyport.functions import object_keys as keys
from tallyport.functions.measures import is_recurring, sum_or_zero
from tallyport.operators.discovery import (
    find_common_tables,
    dataset_folders,
    get_dataset_objects,
    with_exclusion_reason,
    with_owning_table,
)
from tallyport.operators.mixed_lines import MixedLines
from tallyport.runtime import local_frame
from tallyport.settings import LAG_DAYS

# The varchar lengths used in the type dictionary.
STANDARD_VARCHAR_LENGTHS = (5, 20, 255, 3000)


def unpublished_files(
    objects: DataFrame, lines: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """List data files whose location excludes them from every merged table, with the reason."""
    folders = dataset_folders(objects)
    allowed_folders = with_exclusion_reason(folders, allowlist).where(
        "exclusion IS NULL"
    )
    mergeable = find_common_tables(allowed_folders).withColumn(
        "is_mergeable", lit(True)
    )
    files = objects.where(keys.kind() == keys.DATA).withColumn("feed", keys.feed())
    reason = coalesce(
        when(~keys.is_under_feed(), "outside_feeds").when(
            isnull("table_name"), "no_dataset"
        ),
        "exclusion",
        when(isnull("is_mergeable"), "one_feed"),
    )
    return (
        with_exclusion_reason(with_owning_table(files, folders), allowlist)
        .join(mergeable, "table_name", "left")
        .select("object_key", "table_name", reason.alias("reason"), "size_bytes")
        .where("reason IS NOT NULL")
        .join(
            lines.groupBy("object_key").agg(F.count("*").alias("n_lines")),
            "object_key",
            "left",
        )
        .fillna({"n_lines": 0})
    )


def feed_freshness(
    objects: DataFrame, allowlist: DataFrame, run_date: date, lag_days: int = LAG_DAYS
) -> DataFrame:
    """Report each allowlisted dataset's recurring feed as 'fresh', 'stale' or 'never' delivered.

    Empty files don't count as deliveries.
    """
    previous_day = lag("day").over(Window.partitionBy("table_name").orderBy("day"))
    daily_deliveries = (
        get_dataset_objects(objects, keys.DATA)
        .where(is_recurring() & (col("size_bytes") > 0))
        .groupBy("table_name", col("modified_at").cast("date").alias("day"))
        .agg(F.count("*").alias("n_files"), F.max("modified_at").alias("last_delivery"))
        .withColumn("pause", datediff("day", previous_day))
    )
    age_days = col("days_silent")
    status = (
        when(age_days.isNull(), "never")
        .when(age_days > lag_days, "stale")
        .otherwise("fresh")
    )
    return (
        allowlist.select("table_name")
        .distinct()
        .join(daily_deliveries, "table_name", "left")
        .groupBy("table_name")
        .agg(
            sum_or_zero("n_files").alias("n_files"),
            F.max("last_delivery").alias("last_delivery"),
            datediff(lit(run_date), F.max("day")).alias("days_silent"),
            F.max("pause").alias("longest_pause"),
        )
        .withColumn("status", status)
    )


def _layout_columns(lines: MixedLines) -> DataFrame:
    """Map each ``dataset_no`` and ``position`` to its feed, table, column name and SQL type."""
    return local_frame(
        lines.spark,
        (
            (dataset_no, position, dataset.feed, dataset.name, *column)
            for dataset_no, dataset in enumerate(lines.datasets)
            for position, column in enumerate(dataset.layout)
        ),
        "dataset_no int, position int, feed string, table_name string, column_name string, "
        "sql_type string",
    )


def profile_columns(lines: MixedLines) -> DataFrame:
    """Profile each column's nulls, empty values, type mismatches and maximum length.

    Only lines with the expected number of fields are included.
    """
    field = col("field")
    is_null = field == lines.text_format.null_marker
    counts = {
        "n_fields": F.count("*"),
        "n_null": count_if(is_null),
        "n_empty": count_if(field == ""),
        "n_misfit": count_if("is_misfit"),
    }
    profile = (
        lines.raw_fields()
        .groupBy("dataset_no", "position")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(when(~is_null, F.length(field))).alias("max_chars"),
            F.max(when(~is_null, octet_length(field))).alias("max_bytes"),
        )
    )
    return (
        _layout_columns(lines)
        .join(profile, ["dataset_no", "position"], "left")
        .drop("dataset_no", "position")
        .fillna(0, list(counts))
    )


def suggest_column_types(lines: MixedLines, column_types: DataFrame) -> DataFrame:
    """Infer the narrowest SQL type for each column name missing from the type dictionary.

    A column name has one type across all datasets, so their values are pooled. Text gets the
    smallest standard varchar length that fits. Columns without values get no suggestion.
    """
    has_value = ~col("field").isin("", lines.text_format.null_marker)
    castable_counts = (
        F.count(expr(fields.cast_field("field", dtype, lines.text_format))).alias(
            f"n_{dtype}"
        )
        for dtype in fields.TYPE_PATTERNS
    )
    column_stats = (
        lines.raw_fields()
        .where(has_value)
        .groupBy("dataset_no", "position")
        .agg(
            F.count("*").alias("n_values"),
            F.max(F.length("field")).alias("max_chars"),
            *castable_counts,
        )
    )
    max_chars = F.max("max_chars")
    length = coalesce(
        *(when(max_chars <= size, size) for size in STANDARD_VARCHAR_LENGTHS), max_chars
    )
    inferred_type = coalesce(
        *(
            when(F.sum(f"n_{dtype}") == F.sum("n_values"), dtype)
            for dtype in fields.TYPE_PATTERNS
        ),
        concat(lit("varchar("), length, lit(")")),
    )
    return (
        _layout_columns(lines)
        .join(column_types, "column_name", "left_anti")
        .join(column_stats, ["dataset_no", "position"], "left")
        .groupBy("column_name")
        .agg(
            inferred_type.alias("sql_type"),
            sum_or_zero("n_values").alias("n_values"),
            max_chars.alias("max_chars"),
        )
    )


def find_blocking_files(lines: MixedLines) -> DataFrame:
    """Find files whose invalid lines would fail a load, with the first invalid line number."""
    return (
        lines.verdicts()
        .groupBy("table_name", "object_key")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(NOT is_valid) AS n_invalid"),
            expr("min(line_no) FILTER (WHERE NOT is_valid) AS first_invalid_line"),
        )
        .where("n_invalid > 0")
    )

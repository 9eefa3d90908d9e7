"""Compact delivered files of any size into a typed archive, partitioned by dataset and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.measures import day_value, month_start
from tallyport.layout import (
    Dataset,
    Field,
    merge_across_feeds,
    filter_valid_datasets,
    make_unique_name,
)
from tallyport.operators.parsing import SOURCE_COLUMNS, ParsedLines
from tallyport.runtime import run_concurrently, session_settings
from tallyport.settings import TextFormat
from tallyport.sinks.warehouse import Warehouse
from tallyport.sources.bucket import Bucket


def archive_deliveries(
    bucket: Bucket,
    datasets: Sequence[Dataset],
    archive: Warehouse,
    target_file_bytes: int = 256 * 2**20,
    max_file_rows: int = 20_000_000,
    text_format: TextFormat = TextFormat(),
) -> list[str]:
    """Overwrite each dataset's archive table with its valid lines, and return the table names.

    The leading columns are the source feed and object key. Spark rebalances each month into
    partitions of about ``target_file_bytes``, so a large month is written by many tasks.
    """

    def write_dataset(dataset: Dataset, lines: DataFrame) -> None:
        parsed = ParsedLines(lines, dataset, text_format, keep=SOURCE_COLUMNS)
        df = parsed.rows()
        month_field = Field(make_unique_name("month_start", df.columns), "date")
        with_month = df.withColumn(month_field.name, month_start(day_value(df.columns)))
        rebalanced = with_month.hint("rebalance", month_field.name)
        folder = archive.write_folder(dataset.name, rebalanced, [month_field.name])
        archive.switch(
            dataset.name, parsed.layout, folder.path, partitioned_by=(month_field,)
        )

    tables = merge_across_feeds(filter_valid_datasets(datasets))
    file_size_conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_file_bytes,
        "spark.sql.files.maxRecordsPerFile": max_file_rows,
    }
    with bucket.line_reader(tables) as read_lines, session_settings(
        archive.spark, file_size_conf
    ):
        run_concurrently(
            archive.spark,
            lambda dataset: write_dataset(dataset, read_lines(dataset)),
            tables,
        )
    return [dataset.name for dataset in tables]

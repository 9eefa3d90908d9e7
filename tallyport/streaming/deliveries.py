"""Streaming ingestion: write each delivered line exactly once to its typed table or quarantine."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyport import storage
from tallyport.functions import object_keys as keys
from tallyport.layout import Dataset, merge_across_feeds
from tallyport.operators.parsing import REJECT_LAYOUT, ParsedLines, parsed_layout
from tallyport.runtime import run_concurrently, materialize
from tallyport.settings import TextFormat
from tallyport.sinks.partitioned import BatchTable
from tallyport.sinks.warehouse import Warehouse, physical_name
from tallyport.sources.file_tasks import PIECE_SCHEMA
from tallyport.sources.folder import FolderBucket, estimate_read_cost
from tallyport.sources.snapshot import SnapshotBucket
from tallyport.streaming.runner import StreamJob, catch_up

BATCH_BYTES = 256 * 2**30


class LineTables:
    """The outputs of one stream: a typed table per dataset and a shared quarantine table.

    Every append is labelled with its batch ID, so a retried batch adds only what is still missing.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        datasets: Sequence[Dataset],
        keep: Sequence[str],
        text_format: TextFormat = TextFormat(),
    ):
        self.datasets = merge_across_feeds(datasets)
        self.keep = keep
        self.text_format = text_format
        self.quarantine = BatchTable(warehouse, "quarantine").create(REJECT_LAYOUT)
        self.tables = {
            dataset.name: BatchTable(warehouse, dataset.name).create(
                parsed_layout(dataset, keep)
            )
            for dataset in self.datasets
        }

    def append(self, dataset: Dataset, lines: DataFrame, batch_id: int) -> None:
        """Write one dataset's lines for a batch. Lines are read again only if some are invalid."""
        table = self.tables[dataset.name]
        label = f"{batch_id:010d}.{physical_name(dataset.name)}"
        if label in table.labels():
            return
        parsed = ParsedLines(lines, dataset, self.text_format, self.keep)
        metrics = Observation()
        folder = table.warehouse.write_folder(table.name, parsed.rows(metrics))
        if metrics.get["n_invalid"]:
            self.quarantine.append(label, parsed.rejects())
        if metrics.get["n_invalid"] < metrics.get["n_lines"]:
            table.commit(label, folder.path)
        else:
            folder.remove()


def route_lines(
    lines: DataFrame, bucket: SnapshotBucket, outputs: LineTables
) -> StreamJob:
    """Route a stream of the whole bucket's lines to their datasets using its object listing."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with replace(bucket, all_lines=batch_df).line_reader(
            outputs.datasets
        ) as read_dataset_lines:
            run_concurrently(
                bucket.objects.sparkSession,
                lambda dataset: outputs.append(
                    dataset, read_dataset_lines(dataset), batch_id
                ),
                outputs.datasets,
            )

    return {"routing": lines.writeStream.foreachBatch(write_batch)}


def ingest_new_files(
    bucket: FolderBucket,
    outputs: LineTables,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Ingest the files that have arrived in the datasets' folders since the last call.

    Executors list the files and append new ones to an arrivals table, which is the stream's source.
    That table also records which files have been seen, so a failure cannot enqueue a file twice.
    A backlog is processed in separately committed batches of about ``batch_bytes``, uncompressed.
    """
    folders = [folder for dataset in outputs.datasets for folder in dataset.folders]
    files = materialize(bucket.list_files(folders).where(keys.kind() == keys.DATA))
    job = {}
    for dataset in outputs.datasets:
        name = physical_name(dataset.name)
        dataset_files = files.where(keys.belongs_to_dataset(dataset))
        arrivals = _enqueue_new_files(
            bucket, dataset_files, f"{checkpoint}/{name}.arrivals", batch_bytes
        )
        job[name] = arrivals.writeStream.foreachBatch(
            partial(_ingest_pieces, bucket, outputs, dataset)
        )
    catch_up(bucket.spark, job, checkpoint)


def _enqueue_new_files(
    bucket: FolderBucket, files: DataFrame, folder: str, batch_bytes: int
) -> DataFrame:
    """Append the splits of new files, one Parquet file per batch, and return them as a stream."""
    spark = bucket.spark
    schema = StructType.fromDDL(f"{PIECE_SCHEMA}, work bigint")
    storage.make_folder(spark, folder)
    enqueued = spark.read.schema(schema).parquet(folder)
    new_files = materialize(files.join(enqueued, "object_key", "left_anti"))
    if total_cost := new_files.agg(F.sum(estimate_read_cost())).first()[0]:
        batches = bucket.pieces(new_files).repartition(
            -(-total_cost // batch_bytes), "object_key"
        )
        batches.select(*schema.names).write.mode("append").parquet(folder)
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    )


def _ingest_pieces(
    bucket: FolderBucket,
    outputs: LineTables,
    dataset: Dataset,
    splits: DataFrame,
    batch_id: int,
) -> None:
    total_cost, max_split_cost = splits.agg(F.sum("work"), F.max("work")).first()
    if total_cost:
        outputs.append(
            dataset, bucket.read_pieces(splits, total_cost, max_split_cost), batch_id
        )

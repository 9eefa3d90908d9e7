"""DataFrame helpers for adding operator results to documents and checkpointing between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tallyport.functions.barrier import once
from tallyport.runtime import unique_token
from tallyport.steps import Steps

Arrays = Iterator[pa.Array]
Batches = Iterator[pa.RecordBatch]

# Composite key identifying a document across passes. The text hash disambiguates duplicate ids.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 2 MB, unless a limit is already configured.

    Tasks allocate several numbers per byte of text, so Spark's 64 MB default would use gigabytes
    of memory. The setting is not restored because Spark reads it at execution time.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df


def apply_arrow_udf(
    func: Callable[[Arrays], Arrays], column: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to each task's batches of ``column`` as an iterator Arrow UDF."""

    @arrow_udf(return_type)
    def map_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(arrays)

    return map_batches(column)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    temp_name = f"record_{unique_token()}"
    df = df.withColumn(temp_name, struct_col).withColumn(
        temp_name, once(col(temp_name))
    )
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Replace invalid UTF-8, which Spark strings allow, with U+FFFD for character operations."""
    return make_valid_utf8(text_or_empty(column))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and ``text``, replacing null text with an empty string."""
    text = text_or_empty()
    return docs.select("doc_id", xxhash64(text).alias("text_hash"), text.alias("text"))


def join_findings(
    docs: DataFrame, findings: DataFrame, **defaults: object
) -> DataFrame:
    """Left join ``findings`` to ``docs`` on ``DOC_KEY_COLUMNS``.

    Unmatched documents get each column's value from ``defaults``, or else an empty array. Text is
    hashed before the join, so it is only shuffled if the caller uses it downstream.
    """
    suffix = unique_token()
    doc_hash = f"own_hash_{suffix}"
    aliases = {name: f"{name}_{suffix}" for name in findings.columns}
    join_condition = col("doc_id").eqNullSafe(col(aliases["doc_id"])) & (
        col(doc_hash) == col(aliases["text_hash"])
    )
    result_columns = {
        name: coalesce(
            aliases[name], lit(defaults[name]) if name in defaults else array()
        )
        for name in aliases
        if name not in DOC_KEY_COLUMNS
    }
    hashed_docs = docs.withColumn(doc_hash, xxhash64(text_or_empty()))
    joined = hashed_docs.join(
        findings.withColumnsRenamed(aliases), join_condition, "left"
    )
    return joined.withColumns(result_columns).drop(doc_hash, *aliases.values())


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, read it back and release its upstream shuffle files.

    Losing an executor then reruns at most the current step, and local disks hold only its data.
    """
    return Steps().advance(df)

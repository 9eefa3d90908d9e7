"""Helpers for building small synthetic corpora and checking results against DuckDB."""

import re
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyport.runtime import local_frame
from tests.support import assert_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Twice the same text.",
    "Twice the same text.",
    "ÉCOLE École école İstanbul ΣΟΦΟΣ straße 日本語のテキスト 🙂🙂 é",
    "no break em\x85next\x1cseparator.\x1f \x00nul ﻿mark",
    "it's  they'll 'tis I'M don't'd 3.14 1,000!!! ''s\n\n\n  indented\r\nend  ",
    "<|endoftext|> a<|endoftext|><|endoftext|>  b  <|endoftext|",
    "x" * 30_000,
    " ".join(f"w{i * i % 1009}" for i in range(30_000)),
]


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return local_frame(spark, rows, "doc_id long, text string")


def collect_sorted_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values sorted by ``doc_id``: scalars for one column, tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_sample_column(folder: str, table: str, column: str) -> dict:
    """Read a sample table column into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the leading columns of ``result_df`` match the result of ``sql`` in DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        if (path := Path(folder, f"{name}.parquet")).exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    ids = list(read_sample_column(folder, "documents", "doc_id"))
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    connection.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
    expected = connection.execute(sql)
    columns = [column[0] for column in expected.description]
    assert result_df.columns[: len(columns)] == columns
    assert_rows(result_df.select(*columns), expected.fetchall())

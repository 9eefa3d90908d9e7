"""Helpers for building small test inputs without Spark and comparing results."""

import gzip
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyport.sources.tables import SCHEMAS, table_layout

EXAMPLE_SETTINGS = str(Path(__file__).parent.parent / "examples" / "settings")

SMALL_BUCKET = {
    "batch/video/stream/.schema": "udate|episodeid|uniquevisitors\n",
    "batch/video/stream/d1/a.txt.gz": "2014-12-29|e|100\n2014-12-30|e|100\n",
    "auto_upload/video/stream/d2/a.txt": "2014-12-30|e|100\n",
    "batch/auction/checkouts_qp/d1/a.schema": (
        "udate|countrycode|platform|gender|age|domain|path|params|uniqueguids"
    ),
    "batch/auction/checkouts_qp/d1/a.txt": "2014-12-29|US|m|f|18|www|/xo/view|success|2\n"
    * 2,
    "auto_upload/auction/checkouts_qp/d2/a.txt": "2014-12-29|US|m|f|18|www|/cart||9\n",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_schema(table: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in table_layout(table)
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all known tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name in SCHEMAS:
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), arrow_schema(name)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def write_files(root: Path, files: Mapping[str, str]) -> str:
    """Write each text to ``root / key``, gzip-compressed if the key ends in .gz."""
    for key, text in files.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if key.endswith(".gz") else text.encode()
        )
    return str(root)


def run_sql(folder: str, query: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.execute(query)


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by the repr of their non-float values."""
    tuples = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(
        tuples, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    expected_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in to_sorted_tuples(expected)
    ]
    assert to_sorted_tuples(actual) == expected_rows


def assert_matches_sql(actual_df: DataFrame, folder: str, query: str) -> None:
    expected = run_sql(folder, query)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_rows(actual_df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

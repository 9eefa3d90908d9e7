"""Dataset metadata, schemas and column roles."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyport.functions.quoting import identifier
from tallyport.settings import DAY_COLUMNS, DELIVERY_COLUMNS, MEASURES

# Spark reads varchar(n) columns as strings and keeps the declared type under this metadata key.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"


class Field(NamedTuple):
    """A column's name and its declared SQL type."""

    name: str
    sql_type: str

    @property
    def max_length(self) -> int | None:
        """Return n for varchar(n), or None for any other type."""
        match = re.fullmatch(r"varchar\((\d+)\)", self.sql_type)
        return int(match[1]) if match else None

    @property
    def spark_type(self) -> str:
        return self.sql_type if self.max_length is None else "string"


Layout = tuple[Field, ...]


@dataclass(frozen=True)
class Dataset:
    """A table's files from a single feed, with the schema that maps their fields by position.

    ``nested_folders`` lists subdirectories that belong to other datasets. ``exclusion`` is the
    reason the dataset is excluded from a run, if any.
    """

    feed: str
    name: str
    folders: tuple[str, ...]
    layout: Layout
    nested_folders: tuple[str, ...] = ()
    origin: str = "sidecar"
    n_files: int = 0
    n_bytes: int = 0
    exclusion: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [field.name for field in self.layout]

    @property
    def flaw(self) -> str | None:
        """Return the schema validation error, or None if the schema is valid."""
        if not self.layout:
            return "the layout has no columns"
        if "" in self.column_names:
            return f"column {self.column_names.index('') + 1} of the layout has no name"
        for name, count in Counter(name.lower() for name in self.column_names).items():
            if count > 1:
                return f"the layout names the column {name!r} {count} times"
        return None


def filter_valid_datasets(datasets: Iterable[Dataset]) -> list[Dataset]:
    """Return the datasets that have a valid schema."""
    return [dataset for dataset in datasets if dataset.flaw is None]


def merge_across_feeds(datasets: Iterable[Dataset]) -> list[Dataset]:
    """Merge datasets by name across feeds. Datasets with the same name always share a schema."""
    merged: dict[str, Dataset] = {}
    for dataset in datasets:
        if existing := merged.get(dataset.name):
            dataset = replace(
                existing,
                feed=f"{existing.feed}+{dataset.feed}",
                folders=existing.folders + dataset.folders,
                nested_folders=existing.nested_folders + dataset.nested_folders,
                n_files=existing.n_files + dataset.n_files,
                n_bytes=existing.n_bytes + dataset.n_bytes,
            )
        merged[dataset.name] = dataset
    return list(merged.values())


def get_layout(df: DataFrame) -> Layout:
    """Return a DataFrame's schema, including any column lengths declared by its source table."""
    return tuple(
        Field(
            field.name,
            field.metadata.get(_DECLARED_TYPE_KEY, field.dataType.simpleString()),
        )
        for field in df.schema
    )


def column_ddl(layout: Iterable[Field]) -> str:
    return ", ".join(f"{identifier(field.name)} {field.sql_type}" for field in layout)


def day_column(columns: Sequence[str]) -> str | None:
    """Return the date column name, preferring ``date`` over ``udate``, or None if absent."""
    return next((name for name in DAY_COLUMNS if name in columns), None)


def measure_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in MEASURES if name in columns]


def key_columns(
    columns: Sequence[str], measures: Sequence[str] = MEASURES
) -> list[str]:
    """Return the composite key columns that should uniquely identify a row."""
    return [name for name in columns if name not in (*measures, *DELIVERY_COLUMNS)]


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it does not collide with an existing column."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate in lowercase_names:
        candidate += "_"
    return candidate

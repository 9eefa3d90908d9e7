"""Discover the datasets in a bucket and resolve their schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tallyport.functions.fields import TYPE_PATTERNS
from tallyport.layout import Dataset, Field, Layout
from tallyport.operators.discovery import with_exclusion_reason
from tallyport.operators.schemas import resolve_schemas
from tallyport.runtime import collect_bounded
from tallyport.settings import FALLBACK_TYPE, Selection, TextFormat
from tallyport.sources.bucket import Bucket
from tallyport.sources.tables import SettingTables


def find_datasets(
    bucket: Bucket,
    settings: SettingTables,
    selection: Selection = Selection(),
    text_format: TextFormat = TextFormat(),
) -> list[Dataset]:
    """Return the datasets of both feeds, sorted by name and feed, with any ``exclusion`` reason.

    Only one row per dataset and column is collected to the driver, regardless of the file count.
    """
    schemas = resolve_schemas(
        bucket, settings.column_types, settings.default_sidecar, text_format
    )
    registry = with_exclusion_reason(schemas, settings.allowlist, selection)
    columns_by_dataset: dict[tuple[str, str], list[Row]] = defaultdict(list)
    for row in collect_bounded(registry, "columns in all datasets"):
        columns_by_dataset[row.table_name, row.feed].append(row)
    folders = sorted(
        folder for rows in columns_by_dataset.values() for folder in rows[0].folders
    )
    return [
        _build_dataset(columns_by_dataset[key], folders)
        for key in sorted(columns_by_dataset)
    ]


def filter_selected_datasets(datasets: list[Dataset]) -> list[Dataset]:
    """Return the datasets that are valid and included in the run's selection."""
    return [dataset for dataset in datasets if dataset.exclusion is None]


def declared_layout(column_names: Sequence[str], column_types: DataFrame) -> Layout:
    """Build a layout for the given columns, looking up each type in ``column_types``."""
    type_rows = collect_bounded(column_types, "column types")
    type_by_column = {row.column_name: row.sql_type for row in type_rows}
    return tuple(
        Field(name, type_by_column.get(name, FALLBACK_TYPE)) for name in column_names
    )


def _build_dataset(column_rows: list[Row], all_folders: list[str]) -> Dataset:
    first_row = column_rows[0]
    layout = tuple(
        Field(row.column_name, row.sql_type)
        for row in sorted(column_rows, key=lambda row: row.ordinal)
    )
    for field in layout:
        if field.sql_type not in TYPE_PATTERNS and field.max_length is None:
            raise ValueError(
                f"{field.name} is declared {field.sql_type}: use date, int or varchar(n)"
            )
    folders = tuple(first_row.folders)
    nested_folders = tuple(
        path for path in all_folders if path.startswith(folders) and path not in folders
    )
    return Dataset(
        feed=first_row.feed,
        name=first_row.table_name,
        folders=folders,
        layout=layout,
        nested_folders=nested_folders,
        origin=first_row.origin,
        n_files=first_row.n_files,
        n_bytes=first_row.n_bytes,
        exclusion=first_row.exclusion,
    )

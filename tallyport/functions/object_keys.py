"""Expressions for parsing object keys (paths relative to the bucket root).

The expressions read the ``object_key`` column.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, size, split, substring_index

from tallyport.functions.quoting import string_literal
from tallyport.layout import Dataset
from tallyport.settings import FEEDS

DATA = "data"
SIDECAR = "sidecar"
MARKER = "marker"

# A dataset's prefix is feed/topic/table/, or feed/topic/table/sub/ for a nested dataset.
TABLE_DEPTH = 3
SUBTABLE_DEPTH = 4


def feed() -> Column:
    return substring_index("object_key", "/", 1)


def depth() -> Column:
    """Return the number of path segments in the key."""
    return size(split("object_key", "/"))


def is_under_folders(prefixes: Iterable[str]) -> Column:
    predicates = [
        f"startswith(object_key, {string_literal(prefix)})" for prefix in prefixes
    ]
    return expr(" OR ".join(predicates) or "false")


def is_under_feed() -> Column:
    return is_under_folders(f"{name}/" for name in FEEDS)


def belongs_to_dataset(dataset: Dataset) -> Column:
    return is_under_folders(dataset.folders) & ~is_under_folders(dataset.nested_folders)


def is_file_path() -> Column:
    """Check whether the key has no empty segments and can therefore be a file path."""
    return expr("NOT contains(concat('/', object_key, '/'), '//')")


def kind(key_col: str = "object_key") -> Column:
    """Classify the object as marker, sidecar or data based on its file name."""
    filename = f"substring_index({key_col}, '/', -1)"
    return expr(
        f"""CASE WHEN {filename} IN ('', '_SUCCESS') OR endswith({key_col}, '.crc') THEN '{MARKER}'
                 WHEN contains({filename}, '.schema') THEN '{SIDECAR}'
                 ELSE '{DATA}' END"""
    )


def folder(n_segments: int) -> Column:
    """Return the first ``n_segments`` with a trailing slash, or null if the key is no deeper."""
    return expr(
        f"concat(nullif(substring_index(object_key, '/', {n_segments}), object_key), '/')"
    )


def dataset_index(datasets: Sequence[Dataset]) -> Column:
    """Return the index of the key's dataset in ``datasets``, or null or -1 if none matches."""
    index_by_prefix = {
        nested: -1 for dataset in datasets for nested in dataset.nested_folders
    }
    for index, dataset in enumerate(datasets):
        index_by_prefix.update(dict.fromkeys(dataset.folders, index))
    entries = ", ".join(
        f"{string_literal(prefix)}, {index}"
        for prefix, index in index_by_prefix.items()
    )
    lookup = expr(f"CAST(map({entries}) AS map<string, int>)")
    return coalesce(lookup[folder(SUBTABLE_DEPTH)], lookup[folder(TABLE_DEPTH)])

"""The interface that jobs use to read a supplier's delivery bucket."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from typing import Protocol

from pyspark.sql import DataFrame

from tallyport.layout import Dataset

LINE_SCHEMA = "object_key string, line_no bigint, line string"

LineReader = Callable[[Dataset], DataFrame]


class Bucket(Protocol):
    """A delivery bucket, backed by a directory tree or by a snapshot stored as tables."""

    @property
    def address(self) -> str:
        """The unique identifier of this bucket."""

    @property
    def objects(self) -> DataFrame:
        """The object listing: ``object_key``, ``size_bytes`` and ``modified_at``."""

    def with_bodies(self, df: DataFrame) -> DataFrame:
        """Add a ``body`` column with the sidecar text at ``object_key``, or '' for a null key."""

    def lines(self, dataset: Dataset) -> DataFrame:
        """Read the lines of a dataset's data files as a DataFrame with ``LINE_SCHEMA``."""

    def line_reader(
        self, datasets: Sequence[Dataset]
    ) -> AbstractContextManager[LineReader]:
        """Open a reader like ``lines`` that avoids scanning the bucket once per dataset."""

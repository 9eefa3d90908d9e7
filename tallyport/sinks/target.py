"""The interface for sinks that tables are published to."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from tallyport.layout import Layout


class Target(Protocol):
    """A warehouse or relational database whose tables are replaced atomically."""

    @property
    def address(self) -> str:
        """The unique identifier of this target."""

    def has(self, name: str) -> bool:
        """Return whether the table is published."""

    def read(self, name: str) -> DataFrame:
        """Read the published table."""

    def read_from(self, name: str, date_col: str, start_date: date) -> DataFrame:
        """Read rows where ``date_col >= start_date``, scanning as little data as possible."""

    def properties(self, name: str) -> Mapping[str, str]:
        """Return the table properties of the published version."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        properties: Mapping[str, object] | None = None,
        by_month_of: str | None = None,
    ) -> None:
        """Replace the whole table with ``df``. A failure leaves the previous version readable.

        ``by_month_of`` names the date column that file-based targets use for monthly partitioning.
        """

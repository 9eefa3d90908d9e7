"""Catalog tables updated one partition at a time by setting its location to a new folder."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyport.functions.dates import period_label
from tallyport.functions.quoting import string_literal
from tallyport.layout import Field, Layout, get_layout, make_unique_name
from tallyport.operators.relational import anti_join_on_key
from tallyport.runtime import collect_bounded
from tallyport.sinks.warehouse import Warehouse

Combine = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


class _PartitionedTable:
    """A table partitioned by its last column, which ``read`` omits."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name

    def exists(self) -> bool:
        return self.warehouse.has(self.name)

    def labels(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        if not self.exists():
            return []
        df = self.warehouse.spark.sql(
            f"SHOW PARTITIONS {self.warehouse.sql_name(self.name)}"
        )
        return sorted(unquote(row.partition.split("=", 1)[1]) for row in df.collect())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only ``partitions``. Pruned partitions' files are not listed."""
        df = self.warehouse.read(self.name)
        partition_col = df.columns[-1]
        return (
            df if partitions is None else df.where(col(partition_col).isin(*partitions))
        ).drop(partition_col)

    def _create(self, layout: Layout, partition_col: str, **properties: str) -> None:
        column = Field(
            make_unique_name(partition_col, (field.name for field in layout)), "string"
        )
        self.warehouse.create(self.name, layout, (column,), properties)

    def _point(self, locations: Mapping[str, str | None]) -> None:
        """Add or relocate each partition, or drop it if its location is None."""
        spark = self.warehouse.spark
        table = self.warehouse.sql_name(self.name)
        partition_col = self.warehouse.read(self.name).columns[-1]
        existing = set(self.labels())
        add_clauses = []
        for value, folder in locations.items():
            partition = f"PARTITION ({partition_col} = {string_literal(value)})"
            if folder is None:
                spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
            elif value in existing:
                spark.sql(
                    f"ALTER TABLE {table} {partition} SET LOCATION {string_literal(folder)}"
                )
            else:
                add_clauses.append(f"{partition} LOCATION {string_literal(folder)}")
        if add_clauses:
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")


class BatchTable(_PartitionedTable):
    """An append-only table partitioned by batch ID. Each batch is appended at most once."""

    def create(self, layout: Layout) -> BatchTable:
        """Create the table if missing. Raise ValueError if it exists with a different layout."""
        if not self.exists():
            self._create(layout, "batch")
        elif get_layout(self.read()) != layout:
            raise ValueError(
                f"{self.name} exists with other columns; load it into a new table"
            )
        return self

    def append(self, batch_id: str, df: DataFrame) -> None:
        """Append ``df`` atomically, unless a batch with this ID already exists."""
        if batch_id not in self.labels():
            self.commit(batch_id, self.warehouse.write_folder(self.name, df).path)

    def commit(self, batch_id: str, folder: str) -> None:
        """Register an already written folder as the batch's partition."""
        self._point({batch_id: folder})


class PeriodTable(_PartitionedTable):
    """A table partitioned by a period (day, week, month, ...) of a date column.

    Choose the finest ``grain`` that still gives each partition a few full-sized files. Partitions
    are committed independently, so an interrupted update must be rerun, which is always safe.
    The date column and grain are stored as table properties and must match when it is opened.
    """

    def __init__(self, warehouse: Warehouse, name: str, day: str, grain: str = "month"):
        if grain not in ("day", "week", "month", "quarter", "year"):
            raise ValueError(f"{grain!r} is not a length of period")
        super().__init__(warehouse, name)
        self.day = day
        self.grain = grain
        self._check_arrangement()

    def period(self) -> Column:
        return period_label(self.day, self.grain)

    def periods_of(self, df: DataFrame) -> list[str]:
        return [
            row[0]
            for row in collect_bounded(df.select(self.period()).distinct(), "periods")
        ]

    def sibling(self, suffix: str) -> PeriodTable:
        """Return the table ``<name>_<suffix>`` with the same warehouse and partitioning."""
        return PeriodTable(
            self.warehouse, f"{self.name}_{suffix}", self.day, self.grain
        )

    def overwrite(
        self, df: DataFrame, periods: Collection[str] | None = None
    ) -> list[str]:
        """Overwrite the partitions in ``df`` and drop any others in ``periods`` (default: all).

        Like ``merge`` and ``upsert``, this returns the periods that changed.
        """
        self._create_for(df)
        return self._store(
            self._evened(df), self.labels() if periods is None else periods
        )

    def merge(
        self,
        df: DataFrame,
        combine: Combine,
        periods: Collection[str] | None = None,
        is_grouped: bool = False,
    ) -> list[str]:
        """Rewrite the partitions affected by ``df`` using ``combine(existing_df, df)``.

        ``combine`` returns the existing rows to retain, which are not rebalanced, and the new rows.
        Pass the affected ``periods``, or a superset of them, to avoid an extra scan of ``df``.
        Set ``is_grouped`` to skip the shuffle when the new rows are already clustered by period.
        """
        self._create_for(df)
        if periods is None:
            periods = self.periods_of(df) if self.labels() else ()
        retained_df, new_df = combine(self.read(periods), df)
        with_period_df = retained_df.withColumn(self._label_for(df), self.period())
        return self._store(
            self._evened(new_df, is_grouped).unionByName(with_period_df), periods
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Upsert ``df`` on ``keys``, which must include the date column."""
        return self.merge(
            df, lambda existing, new: (anti_join_on_key(existing, new, keys), new)
        )

    def _label_for(self, df: DataFrame) -> str:
        return make_unique_name("period", df.columns)

    def _evened(self, df: DataFrame, is_grouped: bool = False) -> DataFrame:
        """Append the period column and, unless ``is_grouped``, rebalance for even file sizes."""
        partition_col = self._label_for(df)
        with_period_df = df.withColumn(partition_col, self.period())
        return (
            with_period_df
            if is_grouped
            else with_period_df.hint("rebalance", partition_col)
        )

    def _store(self, df: DataFrame, replaced_periods: Collection[str]) -> list[str]:
        folder = self.warehouse.write_folder(self.name, df, df.columns[-1:])
        locations = dict.fromkeys(replaced_periods) | self.warehouse.partition_folders(
            folder.path
        )
        self._point(locations)
        return list(locations)

    def _create_for(self, df: DataFrame) -> None:
        self._create(get_layout(df), "period", day=self.day, grain=self.grain)
        self._check_arrangement()

    def _check_arrangement(self) -> None:
        properties = self.warehouse.properties(self.name)
        if properties and (properties.get("day"), properties.get("grain")) != (
            self.day,
            self.grain,
        ):
            raise ValueError(
                f"{self.name} is arranged by {properties.get('grain')} of {properties.get('day')}, "
                f"not by {self.grain} of {self.day}"
            )

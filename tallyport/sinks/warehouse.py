"""Copy-on-write Parquet tables in the Spark catalog.

Files are never overwritten. New rows go to a new folder, and one catalog statement then points
the table or partition at it, so readers see either the old or the new data and a failed write has
no effect. All tables are external: dropping one removes its catalog entry but keeps its files.
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyport import storage
from tallyport.functions.dates import period_label
from tallyport.functions.quoting import string_literal
from tallyport.layout import Field, Layout, column_ddl, get_layout, make_unique_name
from tallyport.runtime import (
    run_concurrently,
    scratch_folder,
    session_settings,
    unique_token,
)
from tallyport.storage import ManagedFolder

_PROPERTY_PREFIX = "tallyport."
_SUBSTITUTION_LOCK = threading.Lock()


def physical_name(name: str) -> str:
    """The catalog name for a table: ``video$stream`` becomes ``video__stream``.

    Catalogs ignore case and allow few characters. A name that would lose something gets a digest
    as well, so that ``Video$stream`` never takes the place of ``video$stream``.
    """
    if re.fullmatch(r"[a-z0-9]+([_$][a-z0-9]+)*", name) and len(name) <= 64:
        return name.replace("$", "__")
    slug = "_".join(re.findall("[a-z0-9]+", name.lower()))[:48] or "table"
    return f"{slug}___{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def _properties_sql(properties: Mapping[str, object]) -> str:
    pairs = (
        f"'{_PROPERTY_PREFIX}{k}' = {string_literal(str(v))}"
        for k, v in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _run_sql_without_substitution(spark: SparkSession, statement: str) -> None:
    """Run SQL without variable substitution, preserving ``${env:X}`` in supplier column names."""
    if "${" not in statement:
        spark.sql(statement)
        return
    with _SUBSTITUTION_LOCK, session_settings(
        spark, {"spark.sql.variable.substitute": "false"}
    ):
        spark.sql(statement)


class Warehouse:
    """A catalog database and the storage location of its tables."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a database name")
        self.spark = spark
        self.database = database
        self.location = storage.qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {string_literal(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, f"{prefix}_{unique_token()}", scratch_folder(spark))

    @property
    def address(self) -> str:
        return f"{self.database}={self.location}"

    def sql_name(self, name: str) -> str:
        """Return the table's qualified SQL identifier."""
        return f"{self.database}.`{physical_name(name)}`"

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.sql_name(name))

    def read_from(self, name: str, date_col: str, start_date: date) -> DataFrame:
        """Read rows where ``date_col >= start_date``, pruning earlier monthly partitions."""
        df = self.read(name)
        ddl = self.spark.sql(f"SHOW CREATE TABLE {self.sql_name(name)}").first()[0]
        if match := re.search(rf" FROM ({self.database}\.`\w+____v\d+`)\s*\Z", ddl):
            if self._properties(match[1]).get("by_month_of") == date_col:
                version_df = self.spark.table(match[1])
                in_range = (
                    col(version_df.columns[-1]) >= start_date.replace(day=1).isoformat()
                )
                df = version_df.where(in_range).drop(version_df.columns[-1])
        return df.where(col(date_col) >= start_date)

    def properties(self, name: str) -> dict[str, str]:
        """Return a table's properties, or an empty dict if the table does not exist."""
        return self._properties(self.sql_name(name)) if self.has(name) else {}

    def tables(self) -> dict[str, dict[str, str]]:
        """Return the properties of every tallyport table in this target, keyed by logical name."""
        results = run_concurrently(
            self.spark, self._properties, self._listed(self.database)
        )
        return {
            properties["name"]: properties
            for properties in results
            if "name" in properties
        }

    def own_folder(self, name: str, token: str | None = None) -> ManagedFolder:
        """Return a new data folder for a table, or the one identified by ``token``."""
        return ManagedFolder(
            self.spark, f"{self.location}/{physical_name(name)}", token
        )

    def write_folder(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> ManagedFolder:
        """Write ``df`` to a new data folder that is not yet visible to the table's readers."""
        folder = self.own_folder(name)
        try:
            df.write.parquet(folder.path, partitionBy=list(partition_by))
        except Exception:
            folder.remove()
            raise
        return folder

    def partition_folders(self, folder: str) -> dict[str, str]:
        """Map partition values to their subfolders, for data partitioned by a single column."""
        paths = {
            path.rpartition("/")[2]: path
            for path in storage.list_children(self.spark, folder)
        }
        return {
            unquote(name.split("=")[1]): path
            for name, path in paths.items()
            if "=" in name
        }

    def create(
        self,
        name: str,
        layout: Layout,
        partitioned_by: Layout = (),
        properties: Mapping[str, object] | None = None,
    ) -> None:
        """Create an empty table if it does not exist."""
        folder = f"{self.location}/{physical_name(name)}/empty"
        storage.make_folder(self.spark, folder)
        table_properties = {**(properties or {}), "name": name}
        self._create_table(
            self.sql_name(name), layout, partitioned_by, folder, table_properties
        )

    def fill(self, name: str, folder: str, properties: Mapping[str, object]) -> None:
        """Set the data location and properties of a table made by ``create``."""
        self.spark.sql(
            f"ALTER TABLE {self.sql_name(name)} SET LOCATION {string_literal(folder)}"
        )
        self.spark.sql(
            f"ALTER TABLE {self.sql_name(name)} SET {_properties_sql(properties)}"
        )

    def drop(self, name: str) -> None:
        """Drop a table made by ``create`` from the catalog."""
        self.spark.sql(f"DROP TABLE {self.sql_name(name)}")

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        properties: Mapping[str, object] | None = None,
        by_month_of: str | None = None,
    ) -> None:
        """Replace the whole table with ``df``. The schema may differ from the previous version's.

        Monthly partitioning adds no visible column and no shuffle: each task writes one file per
        month it holds, and deliveries already arrive grouped by day.
        """
        layout = layout or get_layout(df)
        if by_month_of is None:
            self.switch(name, layout, self.write_folder(name, df).path, properties)
            return
        month_col = make_unique_name("period", df.columns)
        with_month_df = df.withColumn(month_col, period_label(by_month_of, "month"))
        folder = self.write_folder(name, with_month_df, [month_col]).path
        version = self._new_version(
            name, layout, (Field(month_col, "string"),), folder, by_month_of
        )
        if partitions := self.partition_folders(folder):
            specs = (
                f"PARTITION ({month_col} = {string_literal(value)})"
                for value in partitions
            )
            self.spark.sql(f"ALTER TABLE {version} ADD {' '.join(specs)}")
        self._show(name, f"SELECT * EXCEPT ({month_col}) FROM {version}", properties)

    def switch(
        self,
        name: str,
        layout: Layout,
        folder: str,
        properties: Mapping[str, object] | None = None,
        partitioned_by: Layout = (),
    ) -> None:
        """Publish an already written folder as the table's new version."""
        version = self._new_version(name, layout, partitioned_by, folder)
        if partitioned_by and storage.exists(self.spark, folder):
            self.spark.sql(f"ALTER TABLE {version} RECOVER PARTITIONS")
        self._show(name, f"SELECT * FROM {version}", properties)

    def unused_folders(self) -> list[str]:
        """Return orphaned data folders that no table references, for a retention job to expire.

        Call this between runs: a folder that is still being written also appears orphaned.
        """
        referenced_segments = {
            segment
            for table in self._listed(self.database)
            for location in self._locations(table)
            for segment in location.split("/")
        }
        folders = {
            folder.rpartition("/")[2]: folder
            for table in storage.list_children(self.spark, self.location)
            for folder in storage.list_children(self.spark, table)
            if re.search(r"/[0-9a-f]{16}\Z", folder)
        }
        return [
            folder
            for token, folder in folders.items()
            if token not in referenced_segments
        ]

    def _locations(self, sql_name: str) -> list[str]:
        """Return the table and partition locations from the catalog, without listing files."""

        def describe(target: str) -> dict[str, str]:
            return dict(
                row[:2]
                for row in self.spark.sql(f"DESCRIBE EXTENDED {target}").collect()
            )

        entries = [describe(sql_name)]
        if "# Partition Information" in entries[0]:
            for row in self.spark.sql(f"SHOW PARTITIONS {sql_name}").collect():
                column, value = map(unquote, row.partition.split("="))
                partition = f"PARTITION ({column} = {string_literal(value)})"
                entries.append(describe(f"{sql_name} {partition}"))
        return [entry["Location"] for entry in entries if "Location" in entry]

    def _new_version(
        self,
        name: str,
        layout: Layout,
        partitioned_by: Layout,
        folder: str,
        by_month_of: str = "",
    ) -> str:
        versions = self._versions(name)
        version_number = int(versions[-1][-9:-1]) + 1 if versions else 1
        version = f"{self.database}.`{physical_name(name)}____v{version_number:08d}`"
        properties = {"version_of": name, "by_month_of": by_month_of}
        self._create_table(version, layout, partitioned_by, folder, properties)
        return version

    def _show(
        self, name: str, query: str, properties: Mapping[str, object] | None
    ) -> None:
        """Create or update the published view to select from the latest version.

        Altering a view changes data and schema atomically. The previous version is retained for
        readers that have just resolved the view, and older versions are dropped.
        """
        view = self.sql_name(name)
        properties_sql = _properties_sql({**(properties or {}), "name": name})
        if self.has(name):
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
            self.spark.sql(f"ALTER VIEW {view} SET {properties_sql}")
        else:
            self.spark.sql(f"CREATE VIEW {view} {properties_sql} AS {query}")
        for old_version in self._versions(name)[:-2]:
            self.spark.sql(f"DROP TABLE {old_version}")

    def _create_table(
        self,
        sql_name: str,
        layout: Layout,
        partitioned_by: Layout,
        folder: str,
        properties: Mapping[str, object],
    ) -> None:
        partition_sql = (
            f"PARTITIONED BY ({column_ddl(partitioned_by)})" if partitioned_by else ""
        )
        _run_sql_without_substitution(
            self.spark,
            f"CREATE TABLE IF NOT EXISTS {sql_name} ({column_ddl(layout)}) USING parquet {partition_sql} "
            f"LOCATION {string_literal(folder)} {_properties_sql(properties)}",
        )

    def _versions(self, name: str) -> list[str]:
        return self._listed(f"{self.database} LIKE '{physical_name(name)}____v*'")

    def _listed(self, scope: str) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN {scope}").collect()
        return sorted(
            f"{self.database}.`{row.tableName}`" for row in rows if not row.isTemporary
        )

    def _properties(self, sql_name: str) -> dict[str, str]:
        return {
            row.key.removeprefix(_PROPERTY_PREFIX): row.value
            for row in self.spark.sql(f"SHOW TBLPROPERTIES {sql_name}").collect()
            if row.key.startswith(_PROPERTY_PREFIX)
        }

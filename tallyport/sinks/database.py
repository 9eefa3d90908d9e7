"""JDBC sink for tables in a relational database."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when

from tallyport import storage
from tallyport.layout import Field, Layout, day_column, get_layout
from tallyport.operators.relational import conform_projection, enforce_column_lengths
from tallyport.runtime import is_local, scratch_folder, unique_token
from tallyport.settings import FALLBACK_TYPE
from tallyport.sinks.warehouse import physical_name

log = logging.getLogger(__name__)

# Spark config prefix for the database schema and JDBC options (url, user, ...).
SETTINGS_PREFIX = "spark.tallyport.jdbc."

# Prefix for per-target overrides of the same settings.
TARGET_PREFIX = "spark.tallyport.target.{}."

_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}
_LOAD_ATTEMPTS = 3

# Only used in staging tables. Layout column names never contain spaces, so it cannot collide.
_TASK_MARKER_COLUMN = "task mark"

# Stores the properties of each published table. No published table can have this name.
_METADATA_TABLE = "tallyport____records"


class Database:
    """A JDBC target that replaces each table in one transaction. Requires transactional DDL.

    Tables are stored in ``schema`` (created if missing) or in the connection's default schema.
    Table writes are serialized, so the ``numPartitions`` option limits the open connections.
    """

    def __init__(
        self, spark: SparkSession, url: str, schema: str | None = None, **options: str
    ):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.options = _DEFAULT_OPTIONS | options
        self._turn = threading.RLock()

    @classmethod
    def configured(
        cls, spark: SparkSession, target: str = "main", **overrides: str
    ) -> Database:
        """Build the database for ``target`` from the Spark session config.

        Without a URL, a local session gets a new embedded Derby database in its scratch folder.
        Only one process can use an embedded database at a time, so a cluster requires a URL.
        """
        settings = spark.conf.getAll
        options = {
            key.removeprefix(prefix): value
            for prefix in (SETTINGS_PREFIX, TARGET_PREFIX.format(target))
            for key, value in settings.items()
            if key.startswith(prefix)
        } | overrides
        if "url" in options:
            return cls(spark, **options)
        scheme, _, folder = storage.qualify_path(
            spark, scratch_folder(spark)
        ).partition(":")
        if not is_local(spark) or scheme != "file":
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        # By default, Derby logs to the working directory and times out writers waiting on a lock.
        system = spark._jvm.java.lang.System
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        system.setProperty("derby.locks.waitTimeout", "-1")
        return cls(spark, f"jdbc:derby:{folder};create=true", **options)

    @property
    def address(self) -> str:
        return f"{self.schema}={self.url}"

    def has(self, name: str) -> bool:
        return self.schema_of(name) is not None

    def schema_of(self, name: str) -> str | None:
        """Return the name of the table's database schema, or None if it is not in this target."""
        with self._transaction() as stmt:
            return self._locate(stmt, physical_name(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, partitioning the JDBC read by its date column if it has one."""
        table = self._qualified(physical_name(name))
        df = self.spark.read.jdbc(self.url, table, properties=self.options)
        if (date_col := day_column(df.columns)) is None:
            return df
        with self._transaction() as stmt:
            bounds = stmt.executeQuery(
                f"SELECT min({_quote_identifier(date_col)}), max({_quote_identifier(date_col)}) FROM {table}"
            )
            ((min_date, max_date),) = _fetch(bounds, 1, 2)
        if min_date is None:
            return df
        partitioning = {
            "partitionColumn": date_col,
            "lowerBound": min_date,
            "upperBound": max_date,
        }
        return self.spark.read.jdbc(
            self.url, table, properties=self.options | partitioning
        )

    def read_from(self, name: str, date_col: str, start_date: date) -> DataFrame:
        return self.read(name).where(col(date_col) >= start_date)

    def properties(self, name: str) -> dict[str, str]:
        """Return a table's properties, or an empty dict if the table does not exist."""
        return (
            dict(self._records("table_name", physical_name(name)))
            if self.has(name)
            else {}
        )

    def tables(self) -> dict[str, dict[str, str]]:
        """Return the properties of every tallyport table in this target, keyed by logical name."""
        by_name = {
            name: self.properties(name) for _, name in self._records("property", "name")
        }
        return {name: properties for name, properties in by_name.items() if properties}

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        properties: Mapping[str, object] | None = None,
        by_month_of: str | None = None,
    ) -> None:
        """Replace the table with ``df`` using the layout's types. Fails if a value is too long.

        Rows are first written to a staging table. A task lost just after committing is retried and
        writes duplicates, so each task marks its first row, and a staging table with a duplicate
        marker is not published. ``by_month_of`` is ignored: the database manages physical storage.
        """
        layout = tuple(
            Field(name, FALLBACK_TYPE if sql_type == "string" else sql_type)
            for name, sql_type in layout or get_layout(df)
        )
        validated_df = enforce_column_lengths(conform_projection(df, layout), layout)
        # The low 33 bits are the row index within the partition; the high bits are its ID.
        indexed_df = validated_df.withColumn(
            _TASK_MARKER_COLUMN, monotonically_increasing_id()
        )
        row_id = col(_TASK_MARKER_COLUMN)
        marked_df = indexed_df.withColumn(
            _TASK_MARKER_COLUMN, when(row_id % 2**33 == 0, row_id)
        )
        for _ in range(_LOAD_ATTEMPTS):
            with self._turn, self._landing_table() as staging:
                marked_df.write.jdbc(self.url, staging, properties=self.options)
                with self._transaction() as stmt:
                    if self._swap(stmt, physical_name(name), layout, staging):
                        self._record(
                            stmt,
                            physical_name(name),
                            {**(properties or {}), "name": name},
                        )
                        return
            log.warning("a task has sent its rows of %s twice", name)
        raise RuntimeError(f"{_LOAD_ATTEMPTS} loads of {name} ended with repeated rows")

    def _swap(self, stmt: JavaObject, table: str, layout: Layout, staging: str) -> bool:
        marker = _quote_identifier(_TASK_MARKER_COLUMN)
        duplicates = stmt.executeQuery(
            f"SELECT count({marker}) - count(DISTINCT {marker}) FROM {staging}"
        )
        if _fetch(duplicates, 1) != [("0",)]:
            return False
        if self.url.startswith("jdbc:derby:"):
            layout = _widen_for_surrogates(stmt, layout, staging)
        column_names = ", ".join(_quote_identifier(field.name) for field in layout)
        column_defs = ", ".join(
            f"{_quote_identifier(field.name)} {field.sql_type}" for field in layout
        )
        self._drop(stmt, table)
        stmt.execute(f"CREATE TABLE {self._qualified(table)} ({column_defs})")
        stmt.execute(
            f"INSERT INTO {self._qualified(table)} SELECT {column_names} FROM {staging}"
        )
        return True

    def _record(
        self, stmt: JavaObject, table: str, properties: Mapping[str, object]
    ) -> None:
        metadata_table = self._qualified(_METADATA_TABLE)
        if self._locate(stmt, _METADATA_TABLE) is None:
            column_defs = (
                "table_name varchar(128), property varchar(128), content varchar(3000)"
            )
            stmt.execute(f"CREATE TABLE {metadata_table} ({column_defs})")
        _prepare_statement(
            stmt, f"DELETE FROM {metadata_table} WHERE table_name = ?", table
        ).execute()
        for entry in properties.items():
            _prepare_statement(
                stmt, f"INSERT INTO {metadata_table} VALUES (?, ?, ?)", table, *entry
            ).execute()

    def _records(self, column: str, value: str) -> list[tuple[str, ...]]:
        query = f"SELECT property, content FROM {self._qualified(_METADATA_TABLE)} WHERE {column} = ?"
        with self._transaction() as stmt:
            if self._locate(stmt, _METADATA_TABLE) is None:
                return []
            return _fetch(_prepare_statement(stmt, query, value).executeQuery(), 1, 2)

    def _qualified(self, table: str) -> str:
        return ".".join(map(_quote_identifier, filter(None, [self.schema, table])))

    def _locate(self, stmt: JavaObject, table: str) -> str | None:
        """Return the name of the table's database schema, or None if the table does not exist.

        JDBC treats names as LIKE patterns, so the results are filtered for an exact match.
        """
        connection = stmt.getConnection()
        identifier = (self.schema or connection.getSchema(), table)
        result_set = connection.getMetaData().getTables(
            connection.getCatalog(), *identifier, None
        )
        candidates = _fetch(result_set, "TABLE_SCHEM", "TABLE_NAME")
        return next(
            (entry[0] or "" for entry in candidates if entry == identifier), None
        )

    def _drop(self, stmt: JavaObject, table: str) -> None:
        if self._locate(stmt, table) is not None:
            stmt.execute(f"DROP TABLE {self._qualified(table)}")

    @contextmanager
    def _landing_table(self) -> Iterator[str]:
        name = f"landing_{unique_token()}"
        if self.schema:
            with self._transaction() as stmt:
                schemas = (
                    stmt.getConnection().getMetaData().getSchemas(None, self.schema)
                )
                if (self.schema,) not in _fetch(schemas, "TABLE_SCHEM"):
                    stmt.execute(f"CREATE SCHEMA {_quote_identifier(self.schema)}")
        try:
            yield self._qualified(name)
        finally:
            with self._transaction() as stmt:
                self._drop(stmt, name)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        connection_props = java.util.Properties()
        connection_props.putAll(self.options)
        with self._turn:
            connection = java.sql.DriverManager.getConnection(
                self.url, connection_props
            )
            try:
                connection.setAutoCommit(False)
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
            finally:
                connection.close()


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _widen_for_surrogates(stmt: JavaObject, layout: Layout, staging: str) -> Layout:
    """Widen varchar columns as needed, since Derby counts characters above U+FFFF as two."""
    length_exprs = (
        f"max(length({_quote_identifier(f.name)}))" if f.max_length else "max(0)"
        for f in layout
    )
    (required_lengths,) = _fetch(
        stmt.executeQuery(f"SELECT {', '.join(length_exprs)} FROM {staging}"),
        *range(1, len(layout) + 1),
    )
    return tuple(
        (
            Field(field.name, f"varchar({n})")
            if int(n or 0) > (field.max_length or 0)
            else field
        )
        for field, n in zip(layout, required_lengths)
    )


def _prepare_statement(stmt: JavaObject, sql: str, *values: object) -> JavaObject:
    prepared_stmt = stmt.getConnection().prepareStatement(sql)
    for index, value in enumerate(values, start=1):
        prepared_stmt.setString(index, str(value))
    return prepared_stmt


def _fetch(result_set: JavaObject, *columns: int | str) -> list[tuple[str, ...]]:
    rows = []
    while result_set.next():
        rows.append(tuple(map(result_set.getString, columns)))
    return rows

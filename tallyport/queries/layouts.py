"""Queries that parse sidecar files, resolve schemas and create empty staging tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import schemas
from tallyport.plans.outcomes import OK
from tallyport.plans.registry import filter_selected_datasets
from tallyport.queries.defaults import scratch_run
from tallyport.queries.terms import LAYOUTS_SQL
from tallyport.runtime import local_frame
from tallyport.sinks.warehouse import Warehouse
from tallyport.sources.snapshot import SnapshotBucket
from tallyport.sources.tables import SettingTables, read_table


def sidecar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each sidecar into ordered, typed column definitions."""
    sidecars_df = read_table(spark, folder, "feed_sidecars")
    return schemas.parse_sidecar_columns(
        sidecars_df, SettingTables(spark, folder).column_types
    )


SIDECAR_COLUMNS_SQL = r"""
SELECT object_key, ordinal::int AS ordinal, column_name,
    coalesce(column_types.sql_type, 'varchar(3000)') AS sql_type,
    column_types.sql_type IS NULL AS is_new
FROM (
    SELECT object_key, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal
    FROM (SELECT *, string_split(regexp_replace(body, '[ \n\r]', '', 'g'), '|') AS names
          FROM feed_sidecars))
LEFT JOIN column_types USING (column_name)"""


def resolve_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the schema registry: each dataset's columns and source sidecar, if any."""
    bucket = SnapshotBucket.read(spark, folder)
    settings = SettingTables(spark, folder)
    metadata_columns = (
        "ordinal",
        "column_name",
        "sql_type",
        "is_new",
        "origin",
        "sidecar_key",
    )
    registry_df = schemas.resolve_schemas(bucket, settings.column_types)
    warehouse = Warehouse.scratch(spark, "registry")
    warehouse.replace(
        "schema_registry", registry_df.select("feed", "table_name", *metadata_columns)
    )
    return warehouse.read("schema_registry")


RESOLVE_SCHEMAS_SQL = f"""{LAYOUTS_SQL}
SELECT feed, table_name, ordinal::int AS ordinal, column_name, sql_type, is_new, origin, sidecar_key
FROM layout_columns"""


def new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns in the history feed's sidecars that are missing from the column type mapping."""
    bucket = SnapshotBucket.read(spark, folder)
    return schemas.find_new_columns(bucket, SettingTables(spark, folder).column_types)


NEW_COLUMNS_SQL = f"""{LAYOUTS_SQL}
SELECT table_name, column_name, count(DISTINCT object_key) AS n_sidecars,
    min(modified_at) AS first_seen, bool_or(list_contains(layout, column_name)) AS in_layout
FROM (SELECT *, unnest(names) AS column_name FROM sidecars WHERE feed = 'batch')
JOIN layouts USING (feed, table_name)
WHERE column_name NOT IN (SELECT column_name FROM column_types)
GROUP BY ALL"""


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find sidecars that differ from the schema used to load their dataset."""
    return schemas.detect_schema_drift(SnapshotBucket.read(spark, folder))


SCHEMA_DRIFT_SQL = f"""{LAYOUTS_SQL}
SELECT feed, table_name, object_key,
    coalesce(array_to_string(list_sort(list_distinct(
        [name FOR name IN names IF NOT list_contains(layout, name)])), '|'), '') AS added,
    coalesce(array_to_string(list_sort(list_distinct(
        [name FOR name IN layout IF NOT list_contains(names, name)])), '|'), '') AS missing,
    len([pair FOR pair IN list_zip(names, layout) IF pair[1] != pair[2]])::int AS n_shifted
FROM sidecars JOIN layouts USING (feed, table_name) WHERE names != layout"""


def create_staging_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty typed staging table per selected dataset and return each table's status."""
    run = scratch_run(spark, folder, targets=())
    results = []
    for dataset, outcome in zip(
        filter_selected_datasets(run.datasets), run.create(), strict=True
    ):
        columns = ", ".join(
            f"{field.name} {field.sql_type}" for field in dataset.layout
        )
        status_and_columns = (
            ("created", columns) if outcome.status == OK else ("failed", None)
        )
        results.append(
            (
                dataset.feed,
                dataset.name,
                dataset.origin,
                *status_and_columns,
                outcome.error,
            )
        )
    return local_frame(
        spark,
        results,
        "feed string, table_name string, origin string, status string, column_list string, "
        "error string",
    )


# SQL equivalent of create_staging_tables, without the error messages.
CREATE_OUTCOMES_SQL = f"""{LAYOUTS_SQL}
SELECT feed, table_name, origin, if(broken, 'failed', 'created') AS status,
    string_agg(column_name || ' ' || sql_type, ', ' ORDER BY ordinal) FILTER (NOT broken)
        AS column_list
FROM layout_columns WHERE admitted GROUP BY ALL"""


def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored columns of all staging tables with their roles in the quality checks."""
    run = scratch_run(spark, folder, targets=())
    run.staging.create(filter_selected_datasets(run.datasets))
    return run.staging.describe()


CATALOG_COLUMNS_SQL = f"""{LAYOUTS_SQL}
SELECT feed, table_name, ordinal::int AS ordinal, column_name, sql_type,
    CASE WHEN column_name IN ('uniqueguids', 'uniquevisitors', 'pageviews') THEN 'measure'
         WHEN column_name = day_column THEN 'day' ELSE 'dimension' END AS column_role
FROM layout_columns WHERE admitted AND NOT broken"""

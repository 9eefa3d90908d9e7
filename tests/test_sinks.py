"""Tests for atomic table writes to catalog and database sinks."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallyport import storage
from tallyport.layout import Field, get_layout
from tallyport.plans.publishing import Publication, write_to_targets
from tallyport.queries.defaults import scratch_targets
from tallyport.runtime import local_frame
from tallyport.sinks.database import SETTINGS_PREFIX, TARGET_PREFIX, Database
from tallyport.sinks.partitioned import BatchTable, PeriodTable
from tallyport.sinks.warehouse import physical_name
from tests.support import assert_rows, physical_plan

LAYOUT = (
    Field("udate", "date"),
    Field("city", "varchar(4)"),
    Field("pageviews", "int"),
)
ROWS = [
    (date(2014, 1, 5), "Öde ", 1),
    (date(2014, 2, 5), "", None),
    (None, None, 3),
] * 2


def make_df(spark, rows=ROWS):
    return local_frame(spark, rows, "udate date, city string, pageviews int")


@pytest.fixture(params=["warehouse", "database"])
def target(request, spark, warehouse):
    return warehouse if request.param == "warehouse" else Database.configured(spark)


def test_replace_overwrites_rows_and_schema(spark, target):
    assert not target.has("a$b")
    target.replace("a$b", spark.range(3))
    target.replace("a$b", make_df(spark), LAYOUT)
    assert_rows(target.read("a$b"), ROWS)


def test_failed_write_preserves_previous_version(spark, target):
    target.replace("a$b", make_df(spark), LAYOUT)
    failing_df = spark.range(4, numPartitions=2).selectExpr(
        "if(id < 3, id, raise_error('no')) AS id"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        target.replace("a$b", failing_df)
    assert_rows(target.read("a$b"), ROWS)


def test_table_properties_update_atomically_with_data(spark, target):
    for edition in ("one", "it's two"):
        target.replace("A$b", make_df(spark, []), LAYOUT, {"edition": edition})
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        target.replace(
            "A$b", spark.sql("SELECT int(raise_error('no')) n"), None, {"edition": 3}
        )
    assert target.tables() == {"A$b": {"name": "A$b", "edition": "it's two"}}


def test_read_from_prunes_partitions_or_pushes_down_date_filter(spark, target):
    target.replace("a$b", make_df(spark), LAYOUT, by_month_of="udate")
    assert get_layout(target.read("a$b")) == LAYOUT
    assert_rows(target.read("a$b"), ROWS)
    recent_df = target.read_from("a$b", "udate", date(2014, 2, 5))
    assert_rows(recent_df, ROWS[1::3])
    filters = (
        "PartitionFilters: [isnotnull(period",
        "PushedFilters: [*IsNotNull(udate), *Greater",
    )
    assert filters[isinstance(target, Database)] in physical_plan(recent_df)


def test_replace_does_not_affect_same_named_tables_in_other_schemas(spark):
    default_db = Database.configured(spark)
    named_db, similar_db = (
        Database(spark, default_db.url, name) for name in ("my_feeds", "myxfeeds")
    )
    for db in (default_db, similar_db):
        db.replace("t", spark.range(1))
    assert not named_db.has("t") and not named_db.tables()
    for _ in range(2):
        named_db.replace("t", make_df(spark), LAYOUT)
    assert_rows(named_db.read("t"), ROWS)
    assert [db.schema_of("t") for db in (default_db, named_db)] == ["APP", "my_feeds"]
    assert [db.read("t").count() for db in (default_db, similar_db)] == [1, 1]


def test_physical_names_do_not_collide():
    names = [
        "a$b",
        "A$b",
        "a__b",
        "a_$b",
        "a$_b",
        "a b",
        "a.b",
        "é",
        "ü",
        "x" * 200,
        "x" * 201,
    ]
    assert len({physical_name(name).lower() for name in names}) == len(names)


def test_failed_write_does_not_block_other_writes(spark):
    targets = scratch_targets(spark)
    storage.write_text(
        spark, f"{targets['second'].location}/one", "a file where a folder belongs"
    )
    outcomes = write_to_targets(
        [Publication(n, make_df(spark)) for n in ("one", "two")], targets
    )
    assert [(o.table_name, o.target) for o in outcomes if o.error] == [
        ("one", "second")
    ]
    assert [sorted(target.tables()) for target in targets.values()] == [
        ["one", "two"],
        ["two"],
    ]


def test_database_raises_instead_of_truncating_trailing_spaces(spark):
    database = Database.configured(spark)
    with pytest.raises(Exception, match=r"city doesn't fit varchar\(4\)"):
        database.replace("t", make_df(spark, [(None, "Öde  ", 1)]), LAYOUT)
    assert not database.has("t")


def test_duplicates_from_task_retry_are_not_published(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    staging_tables = []

    def duplicate_first_write(writer, url, table, **options):
        staging_tables.append(table)
        for _ in range(2 if len(staging_tables) == 1 else 1):
            original_jdbc(writer, url, table, mode="append", **options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database = Database.configured(spark)
    database.replace("t", make_df(spark), LAYOUT)
    assert_rows(database.read("t"), ROWS)
    assert get_layout(database.read("t")) == LAYOUT
    assert len(staging_tables) == 2 and not any(
        database.has(name.strip('"')) for name in staging_tables
    )


def test_reads_connection_settings_from_session_config(spark):
    session = spark.newSession()
    session.conf.set(f"{SETTINGS_PREFIX}url", "jdbc:derby:memory:named;create=true")
    session.conf.set(f"{SETTINGS_PREFIX}numPartitions", "2")
    database = Database.configured(session)
    assert ("named" in database.url, database.options["numPartitions"]) == (True, "2")
    session.conf.set(TARGET_PREFIX.format("second") + "schema", "feeds")
    schemas = [
        Database.configured(session, target).schema for target in ("main", "second")
    ]
    assert schemas == [None, "feeds"]


def test_batch_append_is_idempotent(spark, warehouse):
    table = BatchTable(warehouse, "log").create(LAYOUT)
    for label in ("first", "second", "first"):
        table.append(label, make_df(spark))
    assert_rows(table.read(), ROWS * 2)
    with pytest.raises(ValueError, match="other columns"):
        table.create(LAYOUT[:2])


@pytest.mark.parametrize("grain", ["day", "month"])
def test_upsert_rewrites_only_affected_partitions(spark, warehouse, grain):
    table = PeriodTable(warehouse, "views", "udate", grain)
    table.overwrite(make_df(spark))
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(spark, [(None, None, 9)]), ["udate", "city"])
    assert_rows(table.read(), [*ROWS[:2] * 2, (None, None, 9)])
    (replaced_file,) = files_before - set(table.read().inputFiles())
    assert "period=undated" in replaced_file


@pytest.mark.parametrize("day, grain", [("udate", "week"), ("city", "month")])
def test_table_cannot_be_reopened_with_different_partitioning(
    spark, warehouse, day, grain
):
    stale_table = PeriodTable(warehouse, "views", day, grain)
    PeriodTable(warehouse, "views", "udate", "month").overwrite(make_df(spark))
    with pytest.raises(ValueError, match="arranged by month of udate"):
        PeriodTable(warehouse, "views", day, grain)
    with pytest.raises(ValueError, match="arranged by month of udate"):
        stale_table.upsert(make_df(spark, ROWS[:1]), ["udate"])
    assert_rows(PeriodTable(warehouse, "views", "udate").read(), ROWS)


def test_unused_folders_lists_only_unreachable_versions(spark, warehouse):
    files = []
    for _ in range(3):
        warehouse.replace("t", spark.range(1, numPartitions=1))
        files += warehouse.read("t").inputFiles()
    (unused_folder,) = warehouse.unused_folders()
    assert unused_folder.rpartition("/")[2] in files[0]

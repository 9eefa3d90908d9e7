"""Tests that incremental sync matches a full reload, even after an interrupted update."""

import os

import pytest
from pyspark.sql.functions import input_file_name

from tallyport.layout import Dataset, Field
from tallyport.plans.sync import SyncedTables
from tallyport.sources.folder import PIECE_BYTES, FolderBucket
from tests.support import assert_rows, physical_plan, write_files

FOLDER = "batch/a/b/d"
DATASET = Dataset("batch", "a$b", ("batch/a/b/",), (Field("period", "int"),))
MONTH_SECONDS = 31 * 24 * 3600


@pytest.fixture
def update(spark, warehouse, tmp_path_factory):
    """Return a function that syncs a bucket of files given as name=(content, modification month).

    Each call uses a fresh SyncedTables instance to simulate a new application.
    """

    def run_sync(piece_bytes=PIECE_BYTES, grain="month", **files):
        root = tmp_path_factory.mktemp("bucket")
        for name, (content, month) in files.items():
            write_files(root, {f"{FOLDER}/{name}": content})
            os.utime(root / FOLDER / name, (month * MONTH_SECONDS,) * 2)
        bucket = FolderBucket(spark, str(root), piece_bytes)
        changes_df = SyncedTables(warehouse, [DATASET], grain=grain).update(bucket)
        return {
            row.object_key.rpartition("/")[2]: row.change
            for row in changes_df.collect()
        }

    return run_sync


def read_stored_rows(warehouse):
    return warehouse.read("a$b").selectExpr(
        "substring_index(object_key, '/', -1)", "period"
    )


def test_reads_only_changed_files_and_rewrites_only_affected_partitions(
    update, warehouse
):
    update(old=("1\n", 1), gone=("2\n", 2), twin=("2\n", 2), redone=("3\nbad\n", 3))
    files_before = set(warehouse.read("a$b").inputFiles())
    # "old" has new content but the same size and mtime, so rereading it would change the result.
    updated_files = {
        "old": ("9\n", 1),
        "twin": ("2\n", 2),
        "redone": ("4\n4\n", 4),
        "new": ("5", 4),
    }
    assert update(**updated_files) == {
        "old": "kept",
        "gone": "removed",
        "twin": "kept",
        "redone": "replaced",
        "new": "added",
    }
    assert_rows(
        read_stored_rows(warehouse),
        [("old", 1), ("twin", 2), *[("redone", 4)] * 2, ("new", 5)],
    )
    files_after = set(warehouse.read("a$b").inputFiles())
    assert len(files_before & files_after) == 1
    assert set(update(**updated_files).values()) == {"kept"}
    assert set(warehouse.read("a$b").inputFiles()) == files_after


def test_removes_rows_of_file_deleted_after_interrupted_update(
    update, warehouse, monkeypatch
):
    def apply_and_fail(*args):
        original_apply(*args)
        raise RuntimeError("cut short")

    original_apply = SyncedTables._apply
    update(stays=("1", 1))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="cut short"):
        patch.setattr(SyncedTables, "_apply", apply_and_fail)
        update(stays=("1", 1), fleeting=("2", 2))
    assert read_stored_rows(warehouse).count() == 2
    assert update(stays=("1", 1)) == {"stays": "kept", "fleeting": "removed"}
    assert_rows(read_stored_rows(warehouse), [("stays", 1)])


def count_rows_per_file(warehouse):
    counts_df = warehouse.read("a$b").groupBy(input_file_name()).count()
    return sorted(row["count"] for row in counts_df.collect())


def test_compacts_small_files_per_partition_without_shuffle(
    update, warehouse, monkeypatch
):
    def capture_plan_and_write(name, df, *args):
        plans[name] = physical_plan(df)
        return original_write(name, df, *args)

    plans, original_write = {}, warehouse.write_folder
    monkeypatch.setattr(warehouse, "write_folder", capture_plan_and_write)
    update(**{f"f{number}": ("1\n2\n", 1 + number % 3) for number in range(30)})
    post_read_plan, _ = plans["a$b"].split("MapInArrow")
    assert "Exchange" not in post_read_plan
    assert count_rows_per_file(warehouse) == [20, 20, 20]


@pytest.mark.parametrize("name", ["huge.txt", "huge.gz"])
def test_splits_only_skewed_partitions_into_multiple_files(update, warehouse, name):
    large_content = "".join(f"{number}\n" for number in range(10_000, 50_000))
    small_files = {f"f{number}": ("1\n2\n", 1 + number % 2 * 2) for number in range(6)}
    update(piece_bytes=30_000, **{name: (large_content, 2)}, **small_files)
    counts = count_rows_per_file(warehouse)
    assert counts[:2] == [6, 6] and counts[2] >= 1000 and counts[-1] <= 5000
    small_file_rows = [(file, number) for file in small_files for number in (1, 2)]
    assert_rows(
        read_stored_rows(warehouse),
        [*small_file_rows, *((name, n) for n in range(10_000, 50_000))],
    )


@pytest.mark.parametrize("grain", ["day", "month"])
def test_syncs_nulls_duplicates_and_files_without_valid_rows(update, warehouse, grain):
    # The line "bad" is intentionally invalid so that it is rejected.
    files = {"empty": ("", 1), "invalid": ("bad\n", 2), "odd": ("\\N\n\n7\n7", 3)}
    assert update(grain=grain, **files) == dict.fromkeys(files, "added")
    assert_rows(read_stored_rows(warehouse), [("odd", None), ("odd", 7)] * 2)
    assert update(grain=grain) == dict.fromkeys(files, "removed")
    assert read_stored_rows(warehouse).isEmpty()

"""Test that dataset discovery and reads match between a snapshot and its restored files."""

import gzip
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tallyport.functions import object_keys as keys
from tallyport.layout import Dataset, Field
from tallyport.operators.parsing import ParsedLines
from tallyport.plans.registry import filter_selected_datasets, find_datasets
from tallyport.runtime import union_all
from tallyport.settings import Selection, TextFormat
from tallyport.sources.folder import PIECE_BYTES, FolderBucket
from tallyport.sources.snapshot import SnapshotBucket, write_snapshot
from tallyport.sources.tables import SettingTables
from tests import awkward
from tests.support import assert_rows, physical_plan, write_files, write_tables


@pytest.fixture(scope="module")
def snapshot(spark, awkward_tables):
    return SnapshotBucket.read(spark, awkward_tables)


@pytest.fixture(scope="module")
def tree(snapshot, tmp_path_factory):
    return snapshot.restore(str(tmp_path_factory.mktemp("tree") / "a bucket {1}"))


@pytest.fixture(scope="module")
def find(spark, awkward_tables):
    return partial(find_datasets, settings=SettingTables(spark, awkward_tables))


def test_both_feeds_use_layout_from_max_history_sidecar(snapshot, find):
    datasets = {(d.feed, d.name): d for d in find(snapshot)}
    history = datasets["batch", "video$stream"]
    recurring = datasets["auto_upload", "video$stream"]
    assert history.column_names == [
        "udate",
        "countrycode",
        "episodeid",
        "uniquevisitors",
    ]
    assert (recurring.layout, recurring.origin) == (history.layout, "inherited")
    assert datasets["batch", "Video$stream"].origin == "default"
    assert datasets["batch", "market$checkouts"].nested_folders == (
        "batch/market/checkouts/app/",
    )
    assert datasets["auto_upload", "not$listed"].exclusion == "not_allowed"
    assert ("batch", "no$data") not in datasets


def test_selection_matches_dataset_names_exactly(snapshot, find):
    selection = Selection(
        only=("market$checkouts", "VIDEO$stream"), skip_feeds=("auto_upload",)
    )
    selected = filter_selected_datasets(find(snapshot, selection=selection))
    assert [(d.feed, d.name) for d in selected] == [("batch", "market$checkouts")]


def union_dataset_lines(read_lines, datasets):
    return union_all(read_lines(d).withColumn("name", lit(d.name)) for d in datasets)


@pytest.mark.parametrize("piece_bytes", [PIECE_BYTES, 20])
def test_restored_files_match_snapshot_lines(
    snapshot, tree, find, monkeypatch, piece_bytes
):
    monkeypatch.setattr(tree, "piece_bytes", piece_bytes)
    monkeypatch.setattr("tallyport.sources.folder._OPEN_BYTES", 0)
    monkeypatch.setattr("tallyport.sources.folder._GZIP_RATIO", 1)
    datasets = find(tree)
    assert [(d.name, d.folders, d.layout, d.n_files) for d in datasets] == [
        (d.name, d.folders, d.layout, d.n_files) for d in find(snapshot)
    ]
    with snapshot.line_reader(datasets) as snapshot_reader, tree.line_reader(
        datasets
    ) as file_reader:
        # Snapshot line numbers only define ordering, whereas lines read from files are numbered from 1.
        row_number = F.row_number().over(
            Window.partitionBy("object_key").orderBy("line_no")
        )
        expected_df = union_dataset_lines(snapshot_reader, datasets).withColumn(
            "line_no", row_number
        )
        assert_rows(union_dataset_lines(file_reader, datasets), expected_df)


@pytest.mark.parametrize("n_files, n_lines_before", [(5, 2), (5000, 2), (5, 700_000)])
def test_locates_rejected_line_regardless_of_file_count_and_size(
    spark, tmp_path, n_files, n_lines_before
):
    files = {f"batch/a/b/d/{number}.txt": "1\n" for number in range(n_files)}
    # The line "bad" is deliberately invalid so that it is rejected.
    files["batch/a/b/d/3.txt"] = "1234567\n" * n_lines_before + "bad\n1"
    dataset = Dataset("batch", "a$b", ("batch/a/b/",), (Field("n", "int"),))
    lines_df = FolderBucket(spark, write_files(tmp_path, files), 2**20).lines(dataset)
    expected = (
        "batch",
        "a$b",
        "batch/a/b/d/3.txt",
        n_lines_before + 1,
        "bad",
        "int",
        "n",
    )
    assert_rows(ParsedLines(lines_df, dataset).rejects(), [expected])
    partition_sizes = [
        row[1] for row in lines_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == n_files + n_lines_before + 1
        and max(partition_sizes) < 140_000
    )


@pytest.mark.parametrize("strip_bom, mark", [(False, "\ufeff"), (True, "")])
def test_files_and_snapshots_handle_bom_consistently(
    spark, find, tmp_path, strip_bom, mark
):
    files = {
        "batch/a/b/.schema": "\ufeffcity",
        "batch/a/b/d/f.txt": "\ufeffRome\nOslo\r\n",
    }
    folder_bucket = FolderBucket(spark, write_files(tmp_path / "bucket", files))
    write_snapshot(folder_bucket, str(tmp_path))
    text_format = TextFormat(strip_bom=strip_bom)
    for bucket in (folder_bucket, SnapshotBucket.read(spark, str(tmp_path))):
        (dataset,) = find(bucket, text_format=text_format)
        assert dataset.column_names == [f"{mark}city"]
        parsed_df = ParsedLines(bucket.lines(dataset), dataset, text_format).rows()
        assert_rows(parsed_df, [(f"{mark}Rome",), ("Oslo\r",)])


def test_listing_too_large_to_broadcast_does_not_shuffle_lines(
    snapshot, find, monkeypatch
):
    dataset = next(d for d in find(snapshot) if d.folders == ("batch/video/stream/",))
    expected_df = snapshot.lines(dataset)
    monkeypatch.setattr("tallyport.sources.snapshot._MAX_BROADCAST_LISTING_BYTES", 0)
    lines_df = snapshot.lines(dataset)
    assert_rows(lines_df, expected_df)
    assert "hashpartitioning" not in physical_plan(lines_df)


def read_bucket_contents(bucket):
    """Return each sidecar's text and each feed data file's ordered lines, by object key."""
    lines_df = bucket.all_lines.join(
        bucket.data_files.where(keys.is_under_feed()), "object_key"
    )
    files = defaultdict(list, bucket.sidecars.collect())
    for row in lines_df.orderBy("line_no").collect():
        files[row.object_key].append(row.line)
    return files


def test_snapshot_of_restored_files_matches_original(spark, snapshot, tree, tmp_path):
    write_snapshot(tree, str(tmp_path))
    assert read_bucket_contents(
        SnapshotBucket.read(spark, str(tmp_path))
    ) == read_bucket_contents(snapshot)


def test_preserves_line_numbers_across_splits_and_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyport.sources.file_tasks._BYTES_PER_BATCH", 70)
    lines = [""] * 700 + ["é" * 500] + [str(number) for number in range(300)]
    files = dict.fromkeys(["batch/split.txt", "batch/whole.gz"], "\n".join(lines))
    lines_df = FolderBucket(
        spark, write_files(tmp_path, files), piece_bytes=300
    ).numbered_lines()
    assert_rows(
        lines_df, [(key, *line) for key in files for line in enumerate(lines, start=1)]
    )


def make_single_file_snapshot(spark, folder, key, lines):
    object_rows = [{"object_key": key, "size_bytes": 1, "modified_at": awkward.EARLY}]
    line_rows = [
        {"object_key": key, "line_no": n, "line": line} for n, line in enumerate(lines)
    ]
    write_tables(folder, feed_objects=object_rows, feed_lines=reversed(line_rows))
    return SnapshotBucket.read(spark, str(folder))


def test_restore_preserves_line_order_in_large_file(spark, tmp_path):
    key = "batch/a/b/d/long.gz"
    lines = [f"line {number}" for number in range(10_000)]
    make_single_file_snapshot(spark, tmp_path, key, lines).restore(
        str(tmp_path / "bucket")
    )
    assert (
        gzip.decompress((tmp_path / "bucket" / key).read_bytes()).decode().splitlines()
        == lines
    )


def test_only_skewed_gzip_input_is_shuffled_before_parsing(spark, tmp_path):
    text = "".join(f"{number}\n" for number in range(4000))
    files = {"batch/a/packed/d/f.gz": text, "batch/a/plain/d/f.txt": text}
    bucket = FolderBucket(spark, write_files(tmp_path, files), piece_bytes=3500)
    gzip_df, plain_df = (
        bucket.lines(Dataset("batch", name, (f"batch/a/{name}/",), ()))
        for name in ("packed", "plain")
    )
    for lines_df in (gzip_df, plain_df):
        assert (
            lines_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 1000
        )
    assert "Exchange" not in physical_plan(plain_df).split("MapInArrow")[0]


def test_restore_rejects_path_traversal(spark, tmp_path):
    bucket = make_single_file_snapshot(spark, tmp_path, "batch/../../outside", ["x"])
    with pytest.raises(Exception, match="not a path inside the bucket"):
        bucket.restore(str(tmp_path / "bucket"))
    assert not (tmp_path / "outside").exists()


def test_rejects_unsupported_type_in_default_layout(spark, snapshot, tmp_path):
    files = {
        "column_types.csv": "column_name,sql_type\nat,timestamp",
        "upload_allowlist.csv": "table_name",
    }
    with pytest.raises(ValueError, match="at is declared timestamp"):
        find_datasets(
            snapshot, SettingTables(spark, write_files(tmp_path, files), "at|pageviews")
        )

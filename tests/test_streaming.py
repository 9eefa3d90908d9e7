"""Tests that streaming output is unaffected by out-of-order data and replayed micro-batches."""

import os
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from tallyport.functions.dates import delivered_before
from tallyport.layout import Dataset, Field
from tallyport.queries import streams
from tallyport.runtime import local_frame
from tallyport.settings import CheckWindow, run_start
from tallyport.sinks.partitioned import BatchTable
from tallyport.sources.folder import FolderBucket
from tallyport.streaming import alerts, replay
from tallyport.streaming.deliveries import LineTables, ingest_new_files
from tallyport.streaming.runner import catch_up, start
from tests.support import to_sorted_tuples, assert_matches_sql, assert_rows, write_files


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest commit to simulate a crash just after a batch's output was written."""
    for commits_dir in Path(checkpoint_dir).glob("*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        for commit_file in commits_dir.glob(f"*{last_commit.name}*"):
            commit_file.unlink()


@pytest.mark.parametrize(
    "name",
    [
        "stream_route_datasets",
        "stream_clean_checkouts",
        "stream_upsert_latest",
        "stream_late_rows",
        "stream_duplicate_alerts",
        "stream_feed_conflicts",
    ],
)
def test_output_is_unaffected_by_out_of_order_rows_and_batch_replay(
    spark, awkward_tables, monkeypatch, name
):
    crashed = []

    def catch_up_and_crash_once(session, job, checkpoint, state_partitions):
        catch_up(session, job, checkpoint, 2)
        if not crashed:
            crashed.append(delete_last_commit(checkpoint))

    monkeypatch.setattr(replay, "catch_up", catch_up_and_crash_once)
    monkeypatch.setattr(
        streams, "delivered_before", lambda _: ~delivered_before(date(2014, 11, 2))
    )
    result_df = getattr(streams, name)(spark, awkward_tables)
    assert_matches_sql(
        result_df, awkward_tables, getattr(streams, f"{name.upper()}_SQL")
    )


def test_late_rows_retract_alerts_and_fill_gaps(spark, warehouse, tmp_path):
    schema = "feed string, delivered_at timestamp_ntz, topic string, date date, uniquevisitors int"
    may = {day: date(2014, 5, day) for day in range(1, 10)}
    input_dir = str(tmp_path / "inbox")
    window = CheckWindow(may[7], first_day=may[1])

    def ingest_batch(run_day, visitors):
        rows = [
            ("auto_upload", run_start(may[run_day]), "t", may[d], n)
            for d, n in visitors.items()
        ]
        local_frame(spark, rows, schema).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        job = alerts.monitor_variation(
            stream_df, "date", ["topic"], warehouse, "alerts"
        )
        job |= alerts.monitor_gaps(
            stream_df, "date", ["topic"], window, warehouse, "gaps"
        )
        catch_up(spark, job, str(tmp_path / "progress"), 1)

    ingest_batch(4, {1: 100, 2: 50, 4: 100})
    assert to_sorted_tuples(warehouse.read("alerts").select("date")) == [
        (may[2],),
        (may[4],),
    ]
    assert_rows(warehouse.read("gaps"), [("t", may[3], "open", None)])
    ingest_batch(9, {2: 50, 3: 101})
    assert warehouse.read("alerts").isEmpty()
    assert_rows(
        warehouse.read("gaps"), [("t", may[3], "filled_late", run_start(may[9]))]
    )


def run_conflict_alerts(df, folder):
    history_df = df.where("feed = 'batch'")
    recurring_df = df.where("feed = 'auto_upload'")
    return alerts.monitor_conflicts(history_df, recurring_df, str(folder))


def test_conflict_alerts_distinguish_edge_case_keys_and_ignore_duplicates(
    spark, tmp_path
):
    schema = "feed string, city binary, date date, texts string, uniqueguids int"
    # Synthetic values chosen to expose key collisions. The last two cities aren't valid UTF-8.
    edge_cases = [
        None,
        "",
        " ",
        "|",
        "a",
        "A",
        "a|",
        "|a",
        "%",
        "%25",
        "%7C",
        "%|",
        "\\N",
        "é\0\n",
    ]
    cities = [
        *(None if text is None else text.encode() for text in edge_cases),
        b"\xf0",
        b"\xff",
    ]
    keys = list(product(cities, [None, date(2014, 5, 1)], edge_cases))
    feed_values = [
        ("batch", 1),
        ("batch", None),
        ("auto_upload", 1),
        ("auto_upload", None),
    ] * 2
    df = local_frame(
        spark, [(feed, *key, n) for key in keys for feed, n in feed_values], schema
    )
    df = df.withColumn("city", df.city.cast("string"))
    replay.replay(
        df,
        df.uniqueguids == 1,
        lambda stream_df: run_conflict_alerts(stream_df, tmp_path),
    )
    conflicts_df = spark.read.parquet(str(tmp_path))
    expected = [(*key, *pair) for key in keys for pair in [(1, None), (None, 1)]]
    assert_rows(
        conflicts_df.withColumn("city", conflicts_df.city.cast("binary")), expected
    )


@pytest.mark.parametrize("texts", [("city", "platform", "gender"), ()])
def test_string_key_columns_are_not_shuffled_individually(spark, tmp_path, texts):
    schema = "feed string, uniqueguids int, date date" + "".join(
        f", {n} string" for n in texts
    )
    input_dir = str(tmp_path / "inbox")
    key = (date(2014, 5, 1), *texts)
    local_frame(
        spark, [("batch", 1, *key), ("auto_upload", 2, *key)], schema
    ).write.parquet(input_dir)
    job = run_conflict_alerts(
        spark.readStream.schema(schema).parquet(input_dir), tmp_path / "found"
    )
    (query,) = start(spark, job, str(tmp_path / "progress"), 1, availableNow=True)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False).splitlines()
    shuffle_lines = [line for line in plan if "Exchange" in line or " AS key#" in line]
    assert shuffle_lines and not any(
        name in line for line in shuffle_lines for name in texts
    )
    assert_rows(spark.read.parquet(str(tmp_path / "found")), [(*key, 1, 2)])


def test_ingests_each_line_exactly_once_across_failures(
    spark, warehouse, tmp_path, monkeypatch
):
    root = tmp_path / "bucket"
    checkpoint_dir = str(tmp_path / "progress")
    dataset = Dataset(
        "batch", "a$b", ("batch/a/b/", "auto_upload/a/b/"), (Field("n", "int"),)
    )
    outputs = LineTables(warehouse, [dataset], keep=())
    # The line "x" is intentionally invalid so that it is rejected.
    initial_files = {
        "batch/a/b/d/1.txt": "1\nx\n",
        "batch/a/b/d/_2": "2\n",
        "batch/a/b/d/a.schema": "n",
    }
    bucket = FolderBucket(spark, write_files(root, initial_files))
    original_commit = BatchTable.commit

    def fail_after_quarantine_commit(table, label, folder):
        assert table.name == "quarantine"
        original_commit(table, label, folder)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="AssertionError"
    ):
        patch.setattr(BatchTable, "commit", fail_after_quarantine_commit)
        ingest_new_files(bucket, outputs, checkpoint_dir)

    write_files(
        root, {"auto_upload/a/b/d/old.gz": "3\n3\n", "auto_upload/a/b/.d/4.txt": "4\n"}
    )
    os.utime(root / "auto_upload/a/b/d/old.gz", (1, 1))
    for _ in range(2):
        ingest_new_files(bucket, outputs, checkpoint_dir)
        assert to_sorted_tuples(outputs.tables["a$b"].read()) == [
            (1,),
            (2,),
            (3,),
            (3,),
            (4,),
        ]
        assert to_sorted_tuples(outputs.quarantine.read().select("line", "reason")) == [
            ("x", "int")
        ]


def test_ingests_full_backlog_in_multiple_batches(spark, warehouse, tmp_path):
    files = {f"batch/a/b/d/{n}.txt": f"{n}\n" * 1000 for n in range(10, 30)}
    bucket = FolderBucket(spark, write_files(tmp_path / "bucket", files))
    dataset = Dataset("batch", "a$b", ("batch/a/b/",), (Field("n", "int"),))
    outputs = LineTables(warehouse, [dataset], keep=())
    ingest_new_files(bucket, outputs, str(tmp_path / "progress"), batch_bytes=40_000)
    assert len(outputs.tables["a$b"].labels()) == 3
    counts_df = outputs.tables["a$b"].read().groupBy("n").count()
    assert_rows(counts_df, [(n, 1000) for n in range(10, 30)])

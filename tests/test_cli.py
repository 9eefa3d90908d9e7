"""End-to-end CLI tests that load a bucket of small synthetic files into tables."""

import pytest

from tallyport.cli import main
from tallyport.sinks.database import Database
from tests.support import EXAMPLE_SETTINGS, SMALL_BUCKET, assert_rows, write_files


@pytest.fixture
def bucket(spark, tmp_path):
    root = write_files(tmp_path / "bucket", SMALL_BUCKET)
    return ["--bucket", root, "--settings", EXAMPLE_SETTINGS]


def test_stages_run_separately_and_publish_to_folder_and_database(
    spark, bucket, tmp_path
):
    url = "jdbc:derby:memory:cli;create=true"
    output_args = [
        "--home",
        f"cli_home={tmp_path}/h",
        "--targets",
        f"cli={tmp_path}/m",
        f"db={url}",
    ]
    for stage_args in (["--stages", "create"], ["--stages", "load", "merge"], []):
        main(
            ["refresh", *bucket, *output_args, "--run-date", "2015-01-01", *stage_args]
        )
    clean_df = spark.table("cli.auction__checkouts_qp_clean")
    assert [row.uniqueguids for row in clean_df.collect()] == [4]
    assert_rows(Database(spark, url).read("auction$checkouts_qp_clean"), clean_df)
    assert (
        spark.table("cli_home.findings").where("check_name = 'missing_date'").count()
        == 361
    )


def test_ingest_sync_and_archive_write_the_same_rows(spark, bucket, tmp_path):
    source_args = [*bucket, "--only", "video$stream"]
    main(
        [
            "ingest",
            *source_args,
            "--into",
            f"taken={tmp_path}/taken",
            "--checkpoint",
            f"{tmp_path}/c",
        ]
    )
    main(["archive", *source_args, "--into", f"kept={tmp_path}/kept"])
    ingested_df = spark.table("taken.video__stream").drop("batch")
    assert ingested_df.count() == 3
    assert_rows(ingested_df, spark.table("kept.video__stream").drop("month_start"))
    main(
        ["sync", *source_args, "--into", f"synced={tmp_path}/synced", "--grain", "day"]
    )
    assert_rows(
        ingested_df, spark.table("synced.video__stream").drop("arrived_on", "period")
    )


def test_job_writes_output_and_fails_if_path_exists(spark, data_folder, tmp_path):
    output_path = str(tmp_path / "result")
    args = [
        "job",
        "daily_totals",
        "--tables",
        f"{data_folder}/sf0.001",
        "--output",
        output_path,
    ]
    main(args)
    assert spark.read.parquet(output_path).columns == ["topic", "date", "visitors"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(args)

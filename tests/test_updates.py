"""Tests for idempotent table updates and archive file sizing."""

from tallyport.functions.measures import is_recurring
from tallyport.layout import Dataset, Field
from tallyport.operators.merging import latest_rows
from tallyport.plans import updates
from tallyport.plans.archive import archive_deliveries
from tallyport.sinks.partitioned import PeriodTable
from tallyport.sources.folder import FolderBucket
from tallyport.sources.tables import read_table
from tests.support import to_sorted_tuples, assert_rows, write_files


def test_out_of_order_upsert_preserves_latest_rows(spark, warehouse, awkward_tables):
    viewing_df = read_table(spark, awkward_tables, "video_stream")
    table = PeriodTable(warehouse, "viewing", "udate", "week")
    for batch_filter in ("delivered_at >= '2014-10-01'", "delivered_at < '2014-10-01'"):
        updates.upsert_latest(table, viewing_df.where(batch_filter))
    assert_rows(table.read(), latest_rows(viewing_df))


def test_upsert_ranks_only_keys_in_incoming_batch(spark, warehouse, monkeypatch):
    def make_views_df(n_keys, visitors):
        return spark.range(n_keys).selectExpr(
            "'batch' AS feed",
            "TIMESTAMP_NTZ '2014-06-01' AS delivered_at",
            "DATE '2014-05-01' AS udate",
            "id AS episodeid",
            f"{visitors} AS uniquevisitors",
        )

    def spy_latest_rows(df):
        ranked_counts.append(df.count())
        return latest_rows(df)

    table = PeriodTable(warehouse, "viewing", "udate")
    ranked_counts = []
    updates.upsert_latest(table, make_views_df(1000, visitors=1))
    monkeypatch.setattr(updates, "latest_rows", spy_latest_rows)
    updates.upsert_latest(table, make_views_df(3, visitors=2))
    assert ranked_counts == [3, 6]
    assert_rows(table.read().groupBy("uniquevisitors").count(), [(1, 997), (2, 3)])


def test_replace_days_is_idempotent_with_null_dates(spark, warehouse, awkward_tables):
    traffic_df = read_table(spark, awkward_tables, "site_traffic")
    table = PeriodTable(warehouse, "traffic", "date")
    table.overwrite(traffic_df.where(~is_recurring()))
    snapshots = []
    for _ in range(2):
        updates.replace_days(table, traffic_df.where(is_recurring()), ["topic"])
        snapshots.append(to_sorted_tuples(table.read()))
    assert snapshots[0] == snapshots[1]
    assert_rows(table.read().where("date IS NULL"), traffic_df.where("date IS NULL"))


def test_archive_compacts_and_splits_files_and_overwrites_on_rerun(
    spark, warehouse, tmp_path
):
    files = {f"batch/a/b/d/{number}.txt": "2014-01-05|1\n" for number in range(20)}
    files["batch/a/b/d/large.txt.gz"] = "2014-02-05|1\n" * 250
    bucket = FolderBucket(spark, write_files(tmp_path, files))
    layout = (Field("udate", "date"), Field("pageviews", "int"))
    for _ in range(2):
        datasets = [Dataset("batch", "a$b", ("batch/a/b/",), layout)]
        archive_deliveries(bucket, datasets, warehouse, max_file_rows=100)
    archived_df = warehouse.read("a$b")
    partitions = sorted(file.split("/")[-2] for file in archived_df.inputFiles())
    assert partitions == ["month_start=2014-01-01", *["month_start=2014-02-01"] * 3]
    assert archived_df.count() == 270

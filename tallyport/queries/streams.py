"""Streaming jobs, each run by replaying a full table in two batches with a restart in between."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tallyport.functions import object_keys as keys
from tallyport.functions.dates import delivered_before, to_ntz_timestamp
from tallyport.functions.measures import is_recurring, measure_total, sum_or_zero
from tallyport.operators.checkouts import HIT_LAYOUT
from tallyport.operators.parsing import SOURCE_COLUMNS, select_with_source_columns
from tallyport.queries.defaults import (
    WINDOW,
    find_admitted_datasets,
    dataset_snapshot,
    get_dataset_by_name,
    scratch_period_table,
)
from tallyport.queries.swings import OUTSIDE_BAND_SQL
from tallyport.queries.terms import (
    ANY_RULE_HOLDS_SQL,
    DUE_DAYS_SQL,
    HIT_CELLS_SQL,
    LINES_SQL,
    LOAN_KEY,
    TV_KEY,
    VIDEO_KEY,
)
from tallyport.runtime import run_concurrently, scratch_folder, union_by_position
from tallyport.settings import DELIVERY_COLUMNS, HISTORY_FEED
from tallyport.sinks.partitioned import BatchTable
from tallyport.sinks.warehouse import Warehouse
from tallyport.sources.snapshot import SnapshotBucket
from tallyport.sources.tables import SettingTables, read_table
from tallyport.streaming import alerts, tables
from tallyport.streaming.deliveries import LineTables, ingest_new_files, route_lines
from tallyport.streaming.replay import replay
from tallyport.streaming.runner import StreamJob

RESTART_ON = date(2014, 8, 6)


def _replay_table(
    spark: SparkSession,
    folder: str,
    name: str,
    build_job: Callable[[DataFrame], StreamJob],
) -> None:
    replay(read_table(spark, folder, name), delivered_before(RESTART_ON), build_job)


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally ingest marketplace checkout rows from files that arrive in two deliveries."""
    name = "market$checkouts"
    root = scratch_folder(spark)
    snapshot = dataset_snapshot(spark, folder, name)
    dataset = get_dataset_by_name(snapshot, folder, name)
    outputs = LineTables(Warehouse.scratch(spark, "ingest"), [dataset], SOURCE_COLUMNS)
    is_before_restart = col("modified_at") < to_ntz_timestamp(RESTART_ON)
    for delivery_filter in (is_before_restart, ~is_before_restart):
        bucket = snapshot.where(delivery_filter).restore(f"{root}/bucket")
        ingest_new_files(bucket, outputs, f"{root}/progress")
    return select_with_source_columns(outputs.tables[name].read(), HIT_LAYOUT)


INGEST_INCREMENTAL_SQL = f"""{LINES_SQL}
SELECT feed, object_key, {HIT_CELLS_SQL} FROM lines
WHERE valid AND table_name = 'market$checkouts'"""


def stream_route_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bucket into dataset and quarantine tables, then summarize their contents."""
    bucket = SnapshotBucket.read(spark, folder)
    warehouse = Warehouse.scratch(spark, "routed")
    outputs = LineTables(warehouse, find_admitted_datasets(bucket, folder), ["feed"])
    is_history = keys.feed() == HISTORY_FEED
    replay(
        bucket.all_lines, is_history, lambda lines: route_lines(lines, bucket, outputs)
    )

    def read_accepted(table: BatchTable) -> DataFrame:
        df = table.read()
        return df.select(df.columns[0], lit(table.name), measure_total(df.columns))

    rejected_df = outputs.quarantine.read().select("feed", "table_name", lit(None))
    dfs = [
        rejected_df,
        *run_concurrently(spark, read_accepted, outputs.tables.values()),
    ]
    return (
        union_by_position(spark, dfs, "feed string, table_name string, total bigint")
        .groupBy("feed", "table_name")
        .agg(
            count("total").alias("n_accepted"),
            count_if(isnull("total")).alias("n_rejected"),
            sum_or_zero("total").alias("measure_total"),
        )
    )


STREAM_ROUTE_DATASETS_SQL = f"""{LINES_SQL}
SELECT feed, table_name, count(*) FILTER (valid) AS n_accepted,
    count(*) FILTER (NOT valid) AS n_rejected,
    coalesce(sum(measure_total) FILTER (valid), 0)::bigint AS measure_total
FROM lines WHERE admitted GROUP BY ALL"""


def stream_clean_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the stored checkout totals as page hits arrive."""
    rules = SettingTables(spark, folder).checkout_rules
    table = scratch_period_table(spark, "checkout_hits", "udate")
    _replay_table(
        spark,
        folder,
        "checkout_hits",
        lambda hits: tables.maintain_checkout_totals(hits, rules, table),
    )
    return table.read()


STREAM_CLEAN_CHECKOUTS_SQL = f"""
SELECT udate, countrycode, platform, gender, age, count(*) AS n_rows,
    sum(uniqueguids)::bigint AS uniqueguids
FROM checkout_hits hits WHERE {ANY_RULE_HOLDS_SQL} GROUP BY ALL"""


def stream_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert ``tv_streaming`` revisions as they arrive, keeping the latest row per key."""
    table = scratch_period_table(spark, "tv_streaming", "date")
    _replay_table(
        spark, folder, "tv_streaming", lambda df: tables.maintain_latest_rows(df, table)
    )
    latest_df = table.read()
    return latest_df.select(
        *latest_df.drop(*DELIVERY_COLUMNS).columns, *DELIVERY_COLUMNS
    )


STREAM_UPSERT_LATEST_SQL = f"""
SELECT {TV_KEY}, uniqueguids, pageviews, feed, delivered_at FROM tv_streaming
QUALIFY row_number() OVER (PARTITION BY {TV_KEY} ORDER BY delivered_at DESC, feed,
    uniqueguids DESC NULLS LAST, pageviews DESC NULLS LAST) = 1"""


def stream_drop_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the loan stream, emitting each distinct row once however late it is resent."""
    output = scratch_folder(spark)
    _replay_table(
        spark, folder, "loan_applications", partial(tables.drop_repeats, folder=output)
    )
    return spark.read.parquet(output)


STREAM_DROP_REPEATS_SQL = (
    f"SELECT DISTINCT {LOAN_KEY}, uniqueguids FROM loan_applications"
)


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize on-time rows and the side output of late or misdated rows by viewing date."""
    target = Warehouse.scratch(spark, "main")
    side_output = scratch_folder(spark)
    _replay_table(
        spark,
        folder,
        "video_stream",
        lambda df: tables.route_late_rows(df, "udate", target, "on_time", side_output),
    )
    side_output_df = tables.with_timing(spark.read.parquet(side_output), "udate")
    return target.read("on_time").unionByName(
        tables.aggregate_by_timing(side_output_df, "udate")
    )


STREAM_LATE_ROWS_SQL = """
SELECT udate,
    CASE WHEN udate IS NULL OR udate > delivered_at::date THEN 'misdated'
         WHEN feed = 'auto_upload' AND delivered_at::date > udate + 3 THEN 'late'
         ELSE 'on_time' END AS timing,
    count(*) AS n_rows, coalesce(sum(uniquevisitors), 0)::bigint AS visitors
FROM video_stream GROUP BY ALL"""


def stream_duplicate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate alerts per viewing date, stored as soon as a duplicate key arrives."""
    table = scratch_period_table(spark, "video_stream", "udate")
    _replay_table(
        spark, folder, "video_stream", lambda df: alerts.monitor_duplicates(df, table)
    )
    return table.read()


STREAM_DUPLICATE_ALERTS_SQL = f"""
SELECT udate, count(*) AS n_keys, sum(n - 1)::bigint AS n_surplus,
    count(*) FILTER (n_feeds > 1) AS n_cross_feed
FROM (SELECT udate, count(*) AS n, count(DISTINCT feed) AS n_feeds
      FROM video_stream GROUP BY {VIDEO_KEY} HAVING n > 1)
GROUP BY ALL"""


def stream_variation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return active day-over-day alerts per topic; alerts resolved by late rows are retracted."""
    target = Warehouse.scratch(spark, "main")
    _replay_table(
        spark,
        folder,
        "site_traffic",
        lambda df: alerts.monitor_variation(df, "date", ["topic"], target, "alerts"),
    )
    return target.read("alerts")


STREAM_VARIATION_ALERTS_SQL = f"SELECT * EXCLUDE (prev_date) FROM ({OUTSIDE_BAND_SQL})"


def stream_gap_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Track each topic's dates that missed the three-day deadline and when each gap was filled."""
    target = Warehouse.scratch(spark, "main")
    _replay_table(
        spark,
        folder,
        "site_traffic",
        lambda df: alerts.monitor_gaps(df, "date", ["topic"], WINDOW, target, "gaps"),
    )
    return target.read("gaps")


STREAM_GAP_TRACKING_SQL = f"""
SELECT tracked.topic, day AS gap_date, if(count(feed) = 0, 'open', 'filled_late') AS status,
    min(delivered_at) AS filled_at
FROM (FROM (SELECT DISTINCT topic FROM site_traffic), {DUE_DAYS_SQL}) tracked
LEFT JOIN site_traffic ON site_traffic.topic = tracked.topic AND date = day
GROUP BY 1, 2 HAVING count(*) FILTER (feed = 'batch' OR delivered_at::date <= day + 3) = 0"""


def stream_feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find ``tv_streaming`` keys whose values conflict between the two feeds' streams."""
    output = scratch_folder(spark)

    def build_job(df: DataFrame) -> StreamJob:
        history_df = df.where(~is_recurring())
        recurring_df = df.where(is_recurring())
        return alerts.monitor_conflicts(history_df, recurring_df, output)

    _replay_table(spark, folder, "tv_streaming", build_job)
    return spark.read.parquet(output)


STREAM_FEED_CONFLICTS_SQL = f"""
WITH reports AS (
    SELECT {TV_KEY}, list(DISTINCT uniqueguids) FILTER (feed = 'batch') AS in_history,
        list(DISTINCT uniqueguids) FILTER (feed = 'auto_upload') AS in_uploads
    FROM tv_streaming GROUP BY ALL
)
SELECT {TV_KEY}, batch_guids, upload_guids
FROM reports, unnest(in_history) history(batch_guids), unnest(in_uploads) uploads(upload_guids)
WHERE batch_guids IS DISTINCT FROM upload_guids"""

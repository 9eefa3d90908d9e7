"""Queries over the bucket listing: file manifest, dataset discovery and delivery status."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import deliveries, discovery
from tallyport.queries.defaults import RUN_DATE
from tallyport.queries.terms import LISTING_SQL
from tallyport.runtime import scratch_folder
from tallyport.sources.snapshot import SnapshotBucket
from tallyport.sources.tables import SettingTables, read_table


def feed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List and classify all files on disk under both feeds, including hidden and empty files."""
    bucket = (
        SnapshotBucket.read(spark, folder)
        .without_content()
        .restore(scratch_folder(spark))
    )
    return discovery.feed_manifest(bucket.objects).select(
        "feed", "object_key", "depth", "kind"
    )


FEED_MANIFEST_SQL = f"""{LISTING_SQL}
SELECT feed, object_key, depth::int AS depth, kind FROM objects WHERE under_feed AND is_file"""


def discover_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List each feed's datasets with their source prefix, file count and total size."""
    return discovery.discover_tables(read_table(spark, folder, "feed_objects"))


DISCOVER_TABLES_SQL = f"""{LISTING_SQL}
SELECT feed, table_name, folder AS source_prefix, count(*) AS n_files,
    sum(size_bytes)::bigint AS total_bytes, max(modified_at) AS last_modified
FROM owned WHERE kind = 'data' GROUP BY ALL"""


def select_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Select the datasets to load: all history datasets and the allowlisted recurring ones."""
    allowlist = SettingTables(spark, folder).allowlist
    tables_df = discovery.with_exclusion_reason(
        discover_tables(spark, folder), allowlist
    )
    return tables_df.where("exclusion IS NULL").select(
        "feed", "table_name", "source_prefix"
    )


SELECT_TABLES_SQL = f"""{LISTING_SQL}
SELECT feed, table_name, folder AS source_prefix FROM datasets WHERE admitted"""


def common_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the datasets selected in both feeds. Only these can be merged."""
    return discovery.find_common_tables(select_tables(spark, folder))


COMMON_TABLES_SQL = f"""{LISTING_SQL}
SELECT table_name FROM datasets WHERE feed = 'batch'
INTERSECT SELECT table_name FROM datasets WHERE feed = 'auto_upload' AND admitted"""


def unpublished_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the data files whose path excludes them from every merged table, with the reason."""
    bucket = SnapshotBucket.read(spark, folder)
    allowlist = SettingTables(spark, folder).allowlist
    return deliveries.unpublished_files(bucket.objects, bucket.all_lines, allowlist)


UNPUBLISHED_FILES_SQL = f"""{LISTING_SQL}
SELECT object_key, table_name,
    CASE WHEN NOT under_feed THEN 'outside_feeds'
         WHEN table_name IS NULL THEN 'no_dataset'
         WHEN NOT admitted THEN 'not_allowed'
         WHEN n_feeds < 2 THEN 'one_feed' END AS reason,
    objects.size_bytes, coalesce(n_lines, 0) AS n_lines
FROM objects LEFT JOIN owned USING (object_key)
LEFT JOIN (SELECT table_name, count(*) AS n_feeds FROM datasets WHERE admitted GROUP BY ALL)
    USING (table_name)
LEFT JOIN (SELECT object_key, count(*) AS n_lines FROM feed_lines GROUP BY ALL) USING (object_key)
WHERE objects.kind = 'data' AND reason IS NOT NULL"""


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each allowlisted recurring dataset as fresh, stale or never delivered."""
    objects_df = read_table(spark, folder, "feed_objects")
    return deliveries.feed_freshness(
        objects_df, SettingTables(spark, folder).allowlist, RUN_DATE
    )


FEED_FRESHNESS_SQL = f"""{LISTING_SQL}, deliveries AS (
    SELECT table_name, modified_at, modified_at::date
        - lag(modified_at::date) OVER (PARTITION BY table_name ORDER BY modified_at) AS pause
    FROM owned WHERE kind = 'data' AND feed = 'auto_upload' AND size_bytes > 0
)
SELECT table_name, count(modified_at) AS n_files, max(modified_at) AS last_delivery,
    (DATE '2015-01-01' - last_delivery::date)::int AS days_silent,
    nullif(max(pause), 0)::int AS longest_pause,
    CASE WHEN n_files = 0 THEN 'never' WHEN days_silent > 3 THEN 'stale' ELSE 'fresh' END AS status
FROM (SELECT DISTINCT table_name FROM upload_allowlist) LEFT JOIN deliveries USING (table_name)
GROUP BY table_name"""

"""Queries for duplicate, near-duplicate and overlapping delivered files."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import similarity
from tallyport.sources.tables import read_table


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate files delivered under different object keys, ignoring line order."""
    return similarity.twin_files(read_table(spark, folder, "feed_lines"))


RESENT_FILES_SQL = """
SELECT object_key, min(object_key) OVER twins AS group_key, count(*) OVER twins AS n_copies,
    len(lines) AS n_lines, lines = arg_min(lines, object_key) OVER twins AS same_order
FROM (SELECT object_key, list(line ORDER BY line_no) AS lines FROM feed_lines GROUP BY ALL)
WINDOW twins AS (PARTITION BY list_sort(lines)) QUALIFY n_copies > 1"""


def near_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate file pairs, such as a file and its slightly truncated redelivery.

    ``similarity`` is the Jaccard similarity of the two files' distinct non-empty lines. The result
    is exact: it contains all pairs with a similarity of at least 0.8 and no others.
    """
    return similarity.similar_files(read_table(spark, folder, "feed_lines"))


def overlapping_file_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of files sharing lines, to deduplicate or re-request together."""
    return similarity.overlap_groups(read_table(spark, folder, "feed_lines"))


OVERLAPPING_FILE_GROUPS_SQL = """
WITH RECURSIVE shared AS (
    SELECT object_key, line FROM feed_lines WHERE line != '' GROUP BY object_key, line
    QUALIFY count(*) OVER (PARTITION BY line) > 1
), links AS (
    SELECT DISTINCT one.object_key, other.object_key AS neighbour
    FROM shared one JOIN shared other USING (line)
), reach AS (
    SELECT object_key, neighbour AS reached FROM links
    UNION SELECT reach.object_key, neighbour FROM reach JOIN links ON links.object_key = reached
)
FROM (SELECT object_key, min(reached) AS group_key, count(*) AS n_files FROM reach GROUP BY ALL)
JOIN (SELECT object_key, count(*) AS n_shared FROM shared GROUP BY ALL) USING (object_key)"""

"""Test that fingerprints distinguish different values, including crafted xxhash64 collisions."""

from datetime import date

from tallyport.functions.fingerprint import fingerprint
from tallyport.operators import similarity
from tallyport.operators.duplicates import find_duplicate_dates
from tallyport.operators.reconciliation import reconcile_copies
from tallyport.runtime import local_frame
from tallyport.sources.bucket import LINE_SCHEMA
from tests.support import assert_rows

# Crafted to collide under Spark's xxhash64.
COLLIDING_STRINGS = (
    "U9z99Z99{0}9999W9y6{0}".format("x" * 24),
    "9lATaEqi{0}99999Z9z{0}".format("x" * 24),
)

DAY = date(2014, 5, 1)


def views(spark, *episode_ids):
    rows = [(DAY, episode_id, 1) for episode_id in episode_ids]
    return local_frame(spark, rows, "udate date, episodeid string, pageviews int")


def test_colliding_keys_are_not_duplicates(spark):
    assert find_duplicate_dates(views(spark, *COLLIDING_STRINGS), "udate").isEmpty()
    assert_rows(
        find_duplicate_dates(
            views(spark, *COLLIDING_STRINGS, COLLIDING_STRINGS[0]), "udate"
        ),
        [(DAY,)],
    )


def test_reconciliation_detects_mismatch_despite_hash_collision(spark):
    primary_df, replica_df = (
        views(spark, episode_id) for episode_id in COLLIDING_STRINGS
    )
    assert_rows(reconcile_copies(primary_df, replica_df, "udate"), [(DAY, 1, 1, 1, 1)])


def test_colliding_lines_do_not_produce_file_matches(spark):
    lines_df = local_frame(spark, zip("ab", (1, 1), COLLIDING_STRINGS), LINE_SCHEMA)
    for find_matches in (
        similarity.twin_files,
        similarity.similar_files,
        similarity.overlap_groups,
    ):
        assert find_matches(lines_df).isEmpty()


def test_fingerprint_encodes_nulls_and_field_boundaries_unambiguously(spark):
    values = [None, "", "-", "0:", "a", "1:a", "a1:", "a-"]
    pairs_df = local_frame(
        spark, [(a, b) for a in values for b in values], "a string, b string"
    )
    assert (
        pairs_df.select(*fingerprint(["a", "b"])).distinct().count() == len(values) ** 2
    )

"""Tests that the pre-shuffle Bloom filter has no false negatives and few false positives."""

import pytest

from tallyport.llm import decontamination, licenses, queries
from tallyport.llm.sieve import SLOT_BITS, apply_bloom_filter
from tallyport.runtime import local_frame
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("slot_bits", "most_others"), [(SLOT_BITS, 5), (10, 2000), (1, 100_000)]
)
def test_keeps_each_matching_row_once_at_any_filter_saturation(
    spark, slot_bits, most_others
):
    filtered_df = apply_bloom_filter(
        spark.range(105_000), spark.range(5000), "id", slot_bits
    )
    retained_ids = [row.id for row in filtered_df.collect()]
    assert sorted(retained_ids)[:5000] == list(range(5000))
    assert len(retained_ids) - 5000 <= most_others


def test_handles_duplicates_null_keys_and_empty_build_side(spark):
    df = local_frame(
        spark, [("a", 1), ("a", 1), (None, 2), ("b", 3)], "key string, n int"
    )
    assert_rows(apply_bloom_filter(df, df.where("n < 3"), "key"), df.where("n < 3"))
    assert apply_bloom_filter(df, df.where("n > 3"), "key").isEmpty()


def test_benchmark_over_broadcast_limit_gives_same_matches(spark, sample_tables):
    docs_df, benchmark_df = (
        queries.read_table(spark, sample_tables, name)
        for name in ("documents", "benchmark")
    )
    expected_df = decontamination.find_contamination(docs_df, benchmark_df)
    actual_df = decontamination.find_contamination(
        docs_df, benchmark_df, max_broadcast_bytes=0
    )
    assert_rows(actual_df.drop("text"), expected_df.drop("text"))


def test_templates_over_broadcast_limit_give_same_notices(spark, data_folder):
    docs_df = queries.read_table(spark, str(data_folder / "sf0.001"), "documents")
    expected = licenses.scan_licenses(docs_df).drop("text").collect()
    assert any(row.notices for row in expected)
    assert_rows(
        licenses.scan_licenses(docs_df, max_broadcast_words=0).drop("text"), expected
    )

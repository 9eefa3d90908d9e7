"""Tests for word-level benchmark contamination detection, ignoring case and punctuation."""

import pytest

from tallyport.llm import decontamination, queries
from tallyport.runtime import local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    collect_sorted_by_doc_id,
)

ITEM_SCHEMA = "item_id long, text string"


def test_sample_matches_reference_sql(spark, sample_tables):
    result_df = queries.benchmark_overlap(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, queries.BENCHMARK_OVERLAP_SQL)
    assert not result_df.where("contaminated").isEmpty()


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    items = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (20, "SAME text"),
        (20, "w1 w4"),
        (None, "École"),
    ]
    local_frame(spark, items, ITEM_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.benchmark_overlap(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), queries.BENCHMARK_OVERLAP_SQL)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, decontamination.MAX_BROADCAST_BYTES]
)
def test_detects_and_removes_contamination(spark, max_broadcast_bytes):
    items = [
        (10, "a b c d e"),
        (9, "b c d e"),
        (9, "Z!"),
        (3, "..."),
        (4, None),
        (None, "y"),
    ]
    texts = [
        "Keep: A-B, c D e; this.",
        "a b c",
        "x " * 19 + "z",
        "x " * 20 + "z",
        "y Z",
        None,
    ]
    flagged_df = decontamination.find_contamination(
        documents(spark, texts),
        local_frame(spark, items, ITEM_SCHEMA),
        window=4,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert collect_sorted_by_doc_id(
        flagged_df, "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    ) == [
        (7, 5, [(1, 6)], ["10", "9"], True),
        (3, 0, [], [], False),
        (20, 1, [(19, 20)], ["9"], True),
        (21, 1, [(20, 21)], ["9"], False),
        (2, 2, [(0, 2)], ["9"], True),
        (0, 0, [], [], False),
    ]
    cleaned_texts = collect_sorted_by_doc_id(
        decontamination.remove_contaminated_spans(flagged_df), "text"
    )
    assert cleaned_texts == ["Keep: this.", "a b c", "x " * 19, "x " * 20, "", None]
    assert collect_sorted_by_doc_id(
        decontamination.drop_contaminated(flagged_df), "doc_id"
    ) == [1, 3, 5]


def test_empty_benchmark_produces_no_matches(spark):
    docs_df = documents(spark, ["a"])
    benchmark_df = local_frame(spark, [], ITEM_SCHEMA)
    flagged_df = decontamination.find_contamination(docs_df, benchmark_df)
    assert collect_sorted_by_doc_id(flagged_df, "n_words", "n_hit", "contaminated") == [
        (1, 0, False)
    ]

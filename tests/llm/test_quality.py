"""Tests that quality signals are exact and default thresholds reject only low-quality text."""

import pytest

from tallyport.llm import quality, queries
from tallyport.llm.quality import QualityRule
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    collect_sorted_by_doc_id,
    read_sample_column,
)
from tests.support import physical_plan


def test_sample_matches_reference_sql_and_labels(spark, sample_tables):
    result_df = queries.document_quality(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, queries.BASE_QUALITY_SQL)
    labels = read_sample_column(sample_tables, "labels", "quality")
    labeled_rows = [
        row
        for row in result_df.where("n_words >= 50").collect()
        if row.doc_id in labels
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labeled_rows) >= 0.99 * len(
        labeled_rows
    )


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c a b",
        "l\n \nl\n \nl\r\nl",
        "a b",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.document_quality(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), queries.BASE_QUALITY_SQL)


def test_each_default_rule_flags_only_its_violation(spark):
    words = [f"word{a}{b}" for a in "abcdefgh" for b in "abcde"]
    phrases = [f"the {word}" for word in words]
    failing_texts = {
        "n_words": " ".join(phrases[:24]),
        "mean_word_length": " ".join(phrase + "z" * 15 for phrase in phrases),
        "symbol_ratio": "# ".join(phrases),
        "capital_ratio": " ".join(phrases).upper(),
        "digit_ratio": "12345 ".join(phrases),
        "stop_word_ratio": " and- ".join(words),
        "repeat_word_ratio": " ".join(phrases * 2),
        "dup_line_ratio": " ".join(phrases) + "\nsame\nsame\nsame",
        "bullet_line_ratio": "\n• ".join(phrases),
        "ellipsis_line_ratio": "... \n".join(phrases),
    }
    result_df = quality.judge_quality(
        documents(spark, [" ".join(phrases[:25]), *failing_texts.values()])
    )
    expected = [([], True), *(([signal], False) for signal in failing_texts)]
    assert collect_sorted_by_doc_id(result_df, "failed_rules", "kept") == expected


def test_bounds_are_inclusive_and_empty_rules_keep_all_rows(spark):
    docs_df = documents(spark, ["a", "a b", "a b c", "a b c d"])
    result_df = quality.judge_quality(docs_df, [QualityRule("n_words", 2, 3)])
    assert collect_sorted_by_doc_id(result_df, "kept") == [False, True, True, False]
    assert all(
        collect_sorted_by_doc_id(
            quality.judge_quality(docs_df, [], stop_words=[]), "kept"
        )
    )
    with pytest.raises(ValueError, match="unknown signals: charm"):
        quality.judge_quality(docs_df, [QualityRule("charm", 1)])


def test_plan_tokenizes_once_without_shuffle_or_python_udf(spark, sample_tables):
    plan = physical_plan(queries.document_quality(spark, sample_tables).where("kept"))
    assert plan.count("array_remove") == 1
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))

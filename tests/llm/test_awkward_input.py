"""Contract tests for document operators: nulls, duplicates, empty tables and name collisions."""

from functools import partial

import pytest
from pyspark.sql.functions import expr, lit

from tallyport.llm import (
    byte_bpe,
    decontamination,
    language_model,
    licenses,
    quality,
    queries,
    simhash,
    substrings,
    token_counts,
    toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents

# Maps each operator to an output column and its expected value for null or empty text.
EMPTY_TEXT_RESULTS = {
    "count_tokens": ("n_tokens", 0),
    "encode": ("token_ids", []),
    "score_texts": ("n_tokens", 1),
    "scan_licenses": ("licenses", []),
    "remove_repeats": ("n_words", 0),
    "find_contamination": ("contaminated", False),
    "judge_quality": ("kept", False),
    "score_toxicity": ("toxic_spans", []),
    "near_duplicate_groups": ("fingerprint", 0),
}

INTERNAL_COLUMN_NAMES = [
    "words",
    "start",
    "text_hash",
    "window",
    "row",
    "value",
    "anchor",
    "odd.name",
]


@pytest.fixture(scope="module")
def operators(spark, sample_tables):
    rules = token_counts.read_merge_rules(queries.tokenizer_file("byte_bpe_50k.json"))
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    model = language_model.fit_language_model(documents(spark, EDGE_CASE_TEXTS))
    benchmark_df = queries.read_table(spark, sample_tables, "benchmark")
    bound_operators = [
        partial(token_counts.count_tokens, rules=rules),
        partial(byte_bpe.encode, ranks=ranks),
        partial(language_model.score_texts, model=model),
        partial(licenses.scan_licenses),
        partial(substrings.remove_repeats),
        partial(decontamination.find_contamination, benchmark=benchmark_df),
        partial(quality.judge_quality),
        partial(
            toxicity.score_toxicity, model=queries.toxicity_model(spark, sample_tables)
        ),
        partial(simhash.near_duplicate_groups),
    ]
    return {operator.func.__name__: operator for operator in bound_operators}


@pytest.mark.parametrize("name", EMPTY_TEXT_RESULTS)
def test_returns_one_row_per_edge_case_input_row(spark, operators, name):
    column, empty_text_value = EMPTY_TEXT_RESULTS[name]
    texts = [*EDGE_CASE_TEXTS, "same row", "same row", "same id", "no id", None]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None, None]
    extra_columns = {
        col_name: lit("mine") for col_name in [*INTERNAL_COLUMN_NAMES, column.upper()]
    }
    # Deliberately corrupt one document with invalid UTF-8 bytes.
    extra_columns["text"] = expr("if(doc_id = 3, text || string(X'20FFC320E2'), text)")
    result_df = operators[name](documents(spark, texts, ids).withColumns(extra_columns))
    rows = result_df.collect()
    assert sorted((row.doc_id for row in rows), key=str) == sorted(ids, key=str)
    assert [row[column] for row in rows if row.doc_id in (0, 1)] == [
        empty_text_value
    ] * 2
    assert len({col_name.lower() for col_name in result_df.columns}) == len(
        result_df.columns
    )
    assert all(
        rows[0][col_name] == "mine"
        for col_name in INTERNAL_COLUMN_NAMES
        if "text" in result_df.columns
    )


@pytest.mark.parametrize("texts", [[], [None]], ids=["no rows", "no words"])
@pytest.mark.parametrize("name", EMPTY_TEXT_RESULTS)
def test_handles_empty_and_null_only_input(spark, operators, name, texts):
    assert len(operators[name](documents(spark, texts)).collect()) == len(texts)

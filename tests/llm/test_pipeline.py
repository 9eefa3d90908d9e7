"""Tests that each stage processes the previous stage's output and preserves clean documents."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyport.llm import byte_bpe, queries
from tallyport.llm.frames import checkpoint_step
from tallyport.runtime import local_frame, session_settings
from tests.llm.support import documents, collect_sorted_by_doc_id, read_sample_column
from tests.support import assert_rows, physical_plan

# The last two column names deliberately collide with operator output columns.
DOC_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, score string, n_words string"
)


def test_each_stage_removes_only_targeted_content(spark, sample_tables):
    rng = random.Random(0)

    def generate_text(n_words):
        return " ".join(f"th{rng.randrange(10**6)}" for _ in range(n_words))

    texts = read_sample_column(sample_tables, "documents", "text")
    labels = read_sample_column(sample_tables, "labels", "toxic")
    toxic_text = next(
        texts[doc_id]
        for doc_id in labels
        if labels[doc_id] and "idiot" in texts[doc_id]
    )
    benchmark_text = max(
        read_sample_column(sample_tables, "benchmark", "text").values(), key=len
    )
    passage = generate_text(60)
    unique_text = generate_text(200)
    original_text = f"{generate_text(200)} {passage}"
    contaminated_text = f"{generate_text(50)} {benchmark_text}"
    corpus = [
        original_text,
        toxic_text,
        original_text.upper(),
        f"{passage}\n{unique_text}",
        contaminated_text,
        None,
        passage,
    ]
    rows = [
        (i, text, None, text and len(text), "a", "b") for i, text in enumerate(corpus)
    ]
    docs_df = local_frame(spark, rows, DOC_SCHEMA)
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_step(stage(spark, docs_df, sample_tables))
        assert docs_df.dtypes == local_frame(spark, [], DOC_SCHEMA).dtypes
        retained_ids_by_stage.append(collect_sorted_by_doc_id(docs_df, "doc_id"))
    assert retained_ids_by_stage == [
        [0, 2, 3, 4, 5, 6],
        [0, 3, 4, 5, 6],
        [0, 3, 4, 5],
        [0, 3, 5],
    ]
    trimmed_row = (3, unique_text, None, len(unique_text), "a", "b")
    assert collect_sorted_by_doc_id(docs_df, *docs_df.columns) == [
        rows[0],
        trimmed_row,
        rows[5],
    ]

    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded_df = byte_bpe.decode(
        corpus_pipeline.encode_tokens(spark, docs_df, sample_tables), ranks
    )
    assert collect_sorted_by_doc_id(decoded_df, "decoded") == [
        original_text.encode(),
        unique_text.encode(),
        b"",
    ]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows(spark, sample_tables, name):
    long_text = " ".join(f"th{i}" for i in range(30_000))
    ids_and_texts = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, long_text),
        (None, None),
        (4, "th5 th7"),
    ]
    rows = [(doc_id, text, None, None, None, "b") for doc_id, text in ids_and_texts]
    docs_df = local_frame(spark, [*rows, rows[-1]], DOC_SCHEMA).withColumnRenamed(
        "lang", "row"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_tables)
    if name == "byte_bpe_encoding":
        digests_df = docs_df.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)")
        assert_rows(result_df.select("doc_id", "decoded_sha256"), digests_df)
    else:
        assert result_df.columns == docs_df.columns
        assert_rows(
            result_df, [rows[0], *rows[2:]] if name == "simhash_near_dedup" else docs_df
        )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, sample_tables, stage):
    assert not stage(spark, local_frame(spark, [], DOC_SCHEMA), sample_tables).collect()


def test_dropping_few_near_duplicates_does_not_shuffle_text(spark, tmp_path):
    docs_df = checkpoint_step(documents(spark, ["a b c", "A b c", "other"]))
    deduped_df = corpus_pipeline.drop_near_copies(spark, docs_df, str(tmp_path))
    assert "hashpartitioning" not in physical_plan(deduped_df)
    assert_rows(deduped_df, [(0, "a b c"), (2, "other")])


def test_dropping_many_near_duplicates_does_not_broadcast_ids(spark, tmp_path):
    docs_df = spark.range(300_000).selectExpr(
        "id AS doc_id", "concat('th', id % 3) AS text"
    )
    fail_on_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.maxBroadcastTableSize": 1,
    }
    with session_settings(spark, fail_on_broadcast_conf):
        deduped_df = corpus_pipeline.drop_near_copies(spark, docs_df, str(tmp_path))
        assert_rows(deduped_df, [(0, "th0"), (1, "th1"), (2, "th2")])


def test_end_to_end_run_retains_most_sample_documents(
    spark, sample_tables, empty_shared_folder
):
    retained_ids = collect_sorted_by_doc_id(
        corpus_pipeline.run(spark, sample_tables), "doc_id"
    )
    labels = read_sample_column(sample_tables, "labels", "toxic")
    assert 700 < len(retained_ids) < 900
    assert sum(labels.get(doc_id, 0) for doc_id in retained_ids) <= 0.1 * sum(
        labels.values()
    )
    checkpoint_columns = [
        pq.read_schema(file).names for file in empty_shared_folder.rglob("*.parquet")
    ]
    assert checkpoint_columns and not any(
        "text" in columns for columns in checkpoint_columns
    )


def test_cli_writes_token_ids_and_refuses_to_overwrite(
    spark, data_folder, tmp_path, caplog
):
    arguments = [
        "--tables",
        str(data_folder / "sf0.001"),
        "--output",
        str(tmp_path / "tokens"),
    ]
    corpus_pipeline.main(arguments)
    output_rows = pq.read_table(tmp_path / "tokens").to_pylist()
    assert output_rows and all(
        len(row["token_ids"]) == row["n_tokens"] for row in output_rows
    )
    assert f"byte_bpe_encoding left {len(output_rows)} documents" in caplog.messages
    with pytest.raises(SystemExit):
        corpus_pipeline.main(arguments)

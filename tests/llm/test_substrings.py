"""Tests that seed-and-extend substring deduplication matches a brute-force window comparison."""

import random
from hashlib import sha256
from itertools import product

import pytest

from tallyport.llm import queries, substrings
from tallyport.runtime import local_frame, union_all
from tallyport.steps import Steps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    collect_sorted_by_doc_id,
    words_of,
)
from tests.support import assert_rows


def brute_force_deduplicate(ids, texts, window_size):
    def enumerate_windows(words):
        return enumerate(zip(*(words[i:] for i in range(window_size))))

    min_id_by_window = {}
    for doc_id, text in zip(ids, texts):
        for _, window in enumerate_windows(
            words_of(text) if doc_id is not None else []
        ):
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    for doc_id, words in zip(ids, map(words_of, texts)):
        starts = [
            pos
            for pos, w in enumerate_windows(words)
            if doc_id is not None and min_id_by_window[w] < doc_id
        ]
        removed_positions = {pos + i for pos in starts for i in range(window_size)}
        yield doc_id, len(words), len(removed_positions), [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]


def test_sample_matches_reference_sql(spark, sample_tables):
    result_df = queries.repeated_passages(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, queries.REPEATED_PASSAGES_SQL)
    assert result_df.where("n_removed BETWEEN 1 AND n_words - 1").count() > 50


@pytest.mark.parametrize("min_words, seed_words", [(13, 6), (8, 2), (5, 5)])
def test_overlapping_repeats_and_hash_collisions_match_brute_force(
    spark, min_words, seed_words
):
    rng = random.Random(min_words)
    # The two long words have the same hash, so some seeds collide and must be compared by text.
    vocabulary = ["a", "b", "sameprefix1", "sameprefix2"]
    passage = rng.choices(vocabulary, k=60)
    variants = [
        [w if rng.random() > 0.05 else "b" for w in passage] for _ in range(100)
    ]
    noise = [
        rng.choices(vocabulary, [9, 3, 1, 1], k=rng.randrange(70)) for _ in range(200)
    ]
    texts = [
        *map(" ".join, variants + noise),
        *["a " * 40] * 3,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1],
    ]
    ids = [rng.choice([None, *range(-50, 200)]) for _ in texts]
    ids, texts = ids + ids[:20], texts + texts[:20]
    actual = substrings.remove_repeats(
        documents(spark, texts, ids), min_words, seed_words
    ).collect()
    assert_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
            for row in actual
        ],
        brute_force_deduplicate(ids, texts, min_words),
    )


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    texts = [
        "a b c d e f",
        " Title\n\nb  c\td e f\nown  words\n",
        "p q r s p q r s",
        "a b c x a b c d",
        "A b c d",
    ]
    deduped_df = substrings.remove_repeats(
        documents(spark, texts), min_words=4, seed_words=2
    )
    assert collect_sorted_by_doc_id(deduped_df, "repeats", "text") == [
        ([], texts[0]),
        ([(1, 6)], " Title\n\nown  words\n"),
        ([], texts[2]),
        ([(4, 8)], "a b c x "),
        ([], texts[4]),
    ]


def test_retains_only_repeats_checkpoint(spark, empty_shared_folder):
    passage = " ".join(f"w{i}" for i in range(20))
    deduped_df = substrings.remove_repeats(
        documents(spark, [passage, f"new {passage}"])
    )
    assert collect_sorted_by_doc_id(deduped_df, "n_removed") == [0, 20]
    assert len(list(empty_shared_folder.iterdir())) == 1


def assert_matches_brute_force(docs_df, min_words=13, seed_words=6):
    actual = substrings.remove_repeats(docs_df, min_words, seed_words).collect()
    assert_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
            for row in actual
        ],
        brute_force_deduplicate(*zip(*docs_df.collect()), min_words),
    )


def test_long_duplicate_checkpoints_far_fewer_rows_than_anchors(spark, monkeypatch):
    row_counts = []

    class RowCountingSteps(Steps):
        def advance(self, df, keep=()):
            checkpoint_df = super().advance(df, keep)
            row_counts.append(checkpoint_df.count())
            return checkpoint_df

    monkeypatch.setattr(substrings, "Steps", RowCountingSteps)
    text = " ".join(f"w{i}" for i in range(10_000))
    deduped_df = substrings.remove_repeats(documents(spark, [text, f"new {text}"]))
    assert collect_sorted_by_doc_id(deduped_df, "n_removed") == [0, 10_000]
    assert max(row_counts) < 400


def test_span_removal_and_digest_use_single_python_eval_node(
    spark, sample_tables, capsys
):
    queries.repeated_passages(spark, sample_tables).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_digest_ignores_only_whitespace_differences(spark):
    texts = [
        bytes(byte_values)
        for n in range(7)
        for byte_values in product(b"a \t", repeat=n)
    ]
    # The last text is synthetic and deliberately contains invalid UTF-8 bytes.
    texts += [
        None,
        "\n\x00é\v\f\r\xa0\x85 \x1f".encode(),
        b" \xff\xc3  \xe2\n\xf0 b \xe2 ",
    ]
    docs_df = local_frame(spark, enumerate(texts), "doc_id long, text binary")
    docs_df = docs_df.withColumn("text", docs_df["text"].cast("string"))
    digests = collect_sorted_by_doc_id(
        docs_df.withColumn("digest", substrings.words_digest()), "digest"
    )
    assert digests == [
        sha256(b" ".join((text or b"").split())).hexdigest() for text in texts
    ]


@pytest.mark.parametrize("min_words, seed_words", [(13, 6), (70, 20), (1, 1)])
def test_long_excerpts_match_brute_force_at_any_offset(spark, min_words, seed_words):
    rng = random.Random(min_words)
    source = [f"w{rng.randrange(500)}" for _ in range(300)] * 2

    def sample_excerpt():
        start, end = sorted(rng.sample(range(len(source)), 2))
        return " ".join(w if rng.random() > 0.01 else "x y" for w in source[start:end])

    texts = [f"{sample_excerpt()}\n{sample_excerpt()}" for _ in range(25)]
    assert_matches_brute_force(documents(spark, texts), min_words, seed_words)


@pytest.mark.parametrize("step", [1, -1], ids=["first alone", "first in a crowd"])
def test_passage_skewed_across_partitions_matches_brute_force(spark, step):
    rng = random.Random(step)
    passage = [f"w{i}" for i in range(150)]
    texts = [
        " ".join(w if rng.random() > 0.02 else "x" for w in passage) for _ in range(404)
    ]
    ids = list(range(len(texts)))[::step]
    partition_slices = [slice(0, 1), slice(1, 4), slice(4, None)]
    assert_matches_brute_force(
        union_all(documents(spark, texts[part], ids[part]) for part in partition_slices)
    )

"""Test the CRF tagger's marginal probabilities and toxicity detection on unseen text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tallyport.llm import queries, toxicity
from tallyport.llm.crf import TokenSequence, Crf
from tallyport.runtime import local_frame
from tests.llm.support import documents, collect_sorted_by_doc_id, read_sample_column

LABEL_SCHEMA = "doc_id long, toxic int"


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(f"w{rng.randrange(300)}" for _ in range(n_words))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 2, 9]
    model = Crf(rng.normal(0, 2, sum(lengths)), rng.normal(0, 2, (3, 2)))
    is_start = np.concatenate([np.arange(n) == 0 for n in lengths])
    expected = []
    for weights in np.split(model.weights, np.cumsum(lengths)[:-1]):
        tag_sequences = np.array(list(product([0, 1], repeat=len(weights))))
        transition_scores = [
            sum(model.transitions[pair] for pair in pairwise([2, *tags]))
            for tags in tag_sequences
        ]
        potentials = np.exp(tag_sequences @ weights + transition_scores)
        expected += list(potentials @ tag_sequences / potentials.sum())
    actual = model.marginals(TokenSequence(np.arange(sum(lengths))[None], is_start))
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("scale, least_recall", [("sf0.01", 0.8), ("sf0.1", 0.98)])
def test_predicts_held_out_labels(spark, data_folder, scale, least_recall):
    folder = str(data_folder / scale)
    is_toxic, is_prose = (
        read_sample_column(folder, "labels", name) for name in ("toxic", "quality")
    )
    scored_rows = queries.document_toxicity(spark, folder).where("held_out").collect()
    clean_predictions = [
        row.predicted for row in scored_rows if is_toxic.get(row.doc_id) == 0
    ]
    # Some low-quality documents are labelled toxic but have no toxic words, so measure recall on prose.
    toxic_predictions = [
        row.predicted
        for row in scored_rows
        if is_toxic.get(row.doc_id) and is_prose[row.doc_id]
    ]
    assert sum(toxic_predictions) >= least_recall * len(toxic_predictions) > 0
    assert sum(clean_predictions) <= 0.002 * len(clean_predictions)


def test_learns_labelled_spans_and_returns_character_offsets(spark):
    # "blorp snik" is an insult made up for this test.
    rng = random.Random(0)
    prefixes = [f"é {random_text(rng, 10)} " for _ in range(120)]
    texts = [
        prefix + i % 2 * "blorp snik " + random_text(rng, 9)
        for i, prefix in enumerate(prefixes)
    ]
    label_rows = [
        (i, i % 2, [{"start": len(prefix), "end": len(prefix) + 10}] if i % 2 else None)
        for i, prefix in enumerate(prefixes)
    ]
    labels_df = local_frame(
        spark, label_rows, f"{LABEL_SCHEMA}, spans array<struct<start:int, end:int>>"
    )
    model = toxicity.fit_toxicity(documents(spark, texts), labels_df)
    eval_texts = ["w1 w2 w3", "İ🙂 w1 “Blorp, SNIK”! w2 w3 blorp snik", None]
    scored_df = toxicity.score_toxicity(documents(spark, eval_texts).coalesce(1), model)
    clean, toxic, empty = collect_sorted_by_doc_id(scored_df, "score", "toxic_spans")
    assert [eval_texts[1][span.start : span.end] for span in toxic[1]] == [
        "Blorp, SNIK",
        "blorp snik",
    ]
    assert toxic[0] > 0.9 and max(clean[0], empty[0]) < 0.1
    assert clean[1] == empty[1] == []


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    # "blorp" is an insult made up for this test.
    rng = random.Random(1)
    clean_texts = [random_text(rng, 30) for _ in range(300)]
    toxic_texts = [
        f"{random_text(rng, 15)} blorp {random_text(rng, 15)}" for _ in range(40)
    ]
    near_duplicates = [
        f"quiet harbour lights blorp over water {random_text(rng, 1)}"
        for _ in range(200)
    ]
    texts = [*clean_texts, *toxic_texts, *near_duplicates]
    label_rows = [
        *((i, int(i >= len(clean_texts))) for i in range(len(texts))),
        (None, 1),
        (0, None),
    ]
    model = toxicity.fit_toxicity(
        documents(spark, texts), local_frame(spark, label_rows, LABEL_SCHEMA)
    )
    scored_df = toxicity.score_toxicity(
        documents(spark, ["quiet harbour lights", "a blorp"]), model
    )
    assert [score >= 0.5 for score in collect_sorted_by_doc_id(scored_df, "score")] == [
        False,
        True,
    ]


@pytest.mark.parametrize("marks", [[], [(0, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, marks):
    docs_df = documents(spark, ["some words here", ""])
    model = toxicity.fit_toxicity(docs_df, local_frame(spark, marks, LABEL_SCHEMA))
    assert (
        max(collect_sorted_by_doc_id(toxicity.score_toxicity(docs_df, model), "score"))
        < 0.5
    )

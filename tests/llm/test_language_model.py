"""Language model tests: exact counts, normalised probabilities and held-out gain from context."""

import math
import random

import numpy as np
import pytest

from tallyport.llm import queries
from tallyport.llm.language_model import TrainingConfig, fit_language_model, score_texts
from tallyport.llm.log_bilinear import LogBilinear
from tests.llm.support import assert_matches_sql, documents, collect_sorted_by_doc_id


def test_sample_priors_match_sql_and_held_out_scores_beat_baseline(
    spark, sample_tables
):
    scores_df = queries.language_model_scores(spark, sample_tables)
    assert_matches_sql(scores_df, sample_tables, queries.UNIGRAM_SCORES_SQL)
    held_out = scores_df.where("held_out").collect()
    gain = sum(row.score - row.base_score for row in held_out) / sum(
        r.n_tokens for r in held_out
    )
    assert gain > 0.03
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


@pytest.mark.parametrize("max_common", [0, 1, 100])
def test_priors_are_independent_of_common_vocabulary_size(spark, max_common):
    long_word = "x" * 100
    corpus_df = documents(spark, [f"A a b {long_word}", "a", None])
    model = fit_language_model(
        corpus_df, TrainingConfig(max_common=max_common, mixings_per_epoch=1)
    )
    assert (model.n_tokens, model.n_distinct) == (8, 4)
    scores_df = score_texts(documents(spark, [f"a B new {long_word}", ""]), model)
    assert collect_sorted_by_doc_id(scores_df, "n_tokens", "n_known", "base_score") == [
        (5, 4, pytest.approx(math.log10(4 * 2 * 1 * 2 * 4 / 13**5))),
        (1, 1, pytest.approx(math.log10(4 / 13))),
    ]


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    scores_df = score_texts(
        documents(spark, ["a b"]), fit_language_model(documents(spark, []))
    )
    assert collect_sorted_by_doc_id(
        scores_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0, 0)]


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    cycles = [[f"w{(start + i) % 20}" for i in range(40)] for start in range(1500)]
    model = fit_language_model(
        documents(spark, map(" ".join, cycles)), TrainingConfig(epochs=2)
    )
    eval_sequences = [cycles[0], rng.sample(cycles[0], 40)]
    scores_df = score_texts(documents(spark, map(" ".join, eval_sequences)), model)
    (ordered_score, base_score), (shuffled_score, _) = collect_sorted_by_doc_id(
        scores_df, "score", "base_score"
    )
    assert ordered_score > base_score + 10 and shuffled_score < base_score


def test_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(0)
    priors = rng.dirichlet(np.ones(23))
    network = LogBilinear(priors, width=6, dimensions=5, context=2)
    weights = rng.normal(size=network.initial_weights().shape).astype(np.float32)
    for context in rng.integers(23, size=(10, 2)):
        examples = network.examples(
            np.arange(23), [np.full(23, token) for token in context]
        )
        gains = network.log_gains(weights, examples)
        assert gains.std() > 0.1
        assert priors @ np.exp(gains) == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_estimation_recovers_known_distribution():
    rng = np.random.default_rng(0)
    true_probs = np.array([[0.7, 0.1, 0.1, 0.1], [0.05, 0.15, 0.5, 0.3]])
    network = LogBilinear(true_probs.mean(axis=0), width=2, dimensions=4, context=1)
    contexts = rng.integers(2, size=400_000)
    tokens = (
        rng.random((len(contexts), 1)) > true_probs.cumsum(axis=1)[contexts, :-1]
    ).sum(axis=1)
    weights = network.initial_weights()
    n_seen = network.train(
        weights, np.split(network.examples(tokens, [contexts]), 200), 3, 0.3
    )
    assert n_seen == len(tokens)
    for context, expected in enumerate(true_probs):
        gains = network.log_gains(
            weights, network.examples(np.arange(4), [np.full(4, context)])
        )
        assert true_probs.mean(axis=0) * np.exp(gains) == pytest.approx(
            expected, abs=0.03
        )

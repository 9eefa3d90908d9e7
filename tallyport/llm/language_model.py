"""Train a log-bilinear language model on a full corpus with Spark and use it to score texts.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated by an end-of-sequence (EOS)
token. A token's prior is its add-one smoothed training frequency, with all unseen words treated as
one extra token. The most frequent tokens have their own embeddings. The rest share one and split
its probability in proportion to their priors, so the model is normalized over the full vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyport.llm.buffers import (
    Words,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
)
from tallyport.llm.frames import (
    Arrays,
    Batches,
    checkpoint_step,
    limit_arrow_batch_size,
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
)
from tallyport.llm.log_bilinear import LogBilinear

# Token ids: EOS (also used as left padding), one id shared by all rare words, then common words.
_END, _RARE, _FIRST_WORD = 0, 1, 2

# Longer words are not sent to tasks with the model, so its size in bytes is bounded too.
_MAX_COMMON_WORD_BYTES = 64

_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, gain double, others array<string>"
)


class TrainingConfig(NamedTuple):
    """``width ** 2`` tokens get embeddings. Tasks hold counts for up to ``max_common`` words."""

    width: int = 48
    dimensions: int = 16
    context: int = 2
    n_noise: int = 3
    rate: float = 0.1
    epochs: int = 1
    mixings_per_epoch: int = 2
    max_common: int = 2**18


class Scorer(NamedTuple):
    """Model state sent to every task. Common words are sorted by descending frequency."""

    common_words: pa.StringArray
    common_counts: np.ndarray
    n_texts: int
    network: LogBilinear
    weights: np.ndarray


class LanguageModel(NamedTuple):
    """A trained model. ``word_counts`` stays in shared storage because it grows with the corpus."""

    scorer: Scorer
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig(), column: str = "text"
) -> LanguageModel:
    """Count the tokens in ``docs``, then train on each token once per epoch.

    Uses iterative parameter mixing (McDonald et al., 2010): each task trains a copy of the network,
    and the copies are averaged, weighted by token count. Results vary slightly with partitioning.
    """
    texts = limit_arrow_batch_size(docs).select(text_or_empty(column).alias("text"))
    batch_counts = texts.mapInArrow(_count_tokens, "word string, n long")
    word_counts = checkpoint_step(
        batch_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    histogram = _frequency_histogram(word_counts)
    n_tokens = sum(bucket.n_tokens for bucket in histogram)
    n_distinct = sum(bucket.n_words for bucket in histogram)
    n_texts = sum(bucket.n_ends for bucket in histogram)
    common = _select_common_words(word_counts, histogram, config.max_common)
    common_counts = common["n"].to_numpy()
    priors = (
        np.concatenate([[n_texts, 0], common_counts[: config.width**2 - _FIRST_WORD]])
        + 1.0
    )
    priors[_RARE] += n_tokens + n_distinct + 1 - priors.sum()
    priors[_RARE] = max(priors[_RARE], 1)
    network = LogBilinear(priors, config.width, config.dimensions, config.context)
    common_words = common["word"].combine_chunks()
    scorer = Scorer(
        common_words, common_counts, n_texts, network, network.initial_weights()
    )
    shard_id = pmod(xxhash64("text"), config.mixings_per_epoch)
    for iteration in range(config.epochs * config.mixings_per_epoch):
        shard = texts.where(shard_id == iteration % config.mixings_per_epoch)
        learning_rate = config.rate / math.sqrt(1 + iteration)
        scorer = scorer._replace(
            weights=_train_and_average_weights(
                shard, scorer, config.n_noise, learning_rate
            )
        )
    return LanguageModel(scorer, word_counts, n_tokens, n_distinct)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    column: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and each text's log10 probability as ``score``.

    ``base_score`` is the score from priors alone, ``n_tokens`` includes EOS, and ``n_known`` counts
    the tokens seen in training. Null or empty text is scored as a single EOS token. Common words
    are looked up within each task; only the remaining words are joined to the word count table.
    """
    partial_scores = apply_arrow_udf(
        partial(_score_batches, model.scorer), "text", _PARTIAL_SCORE_SCHEMA
    )
    texts = docs.select(
        struct(*keep).alias("kept"), text_or_empty(column).alias("text")
    )
    scored = with_struct_fields(limit_arrow_batch_size(texts), partial_scores).drop(
        "text"
    )
    scored = checkpoint_step(scored.withColumn("row", monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", explode("others").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare"))
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    base_score = (
        col("log_counts") + zeroifnull("log_rare") - col("n_tokens") * log_total
    )
    result_columns = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known") + zeroifnull("n_rare"),
        "base_score": base_score,
        "score": base_score + col("gain"),
    }
    return scored.join(rare_word_stats, "row", "left").select(
        *(
            col("kept")[name].alias(name)
            for name in keep
            if name.lower() not in result_columns
        ),
        *(expr.alias(name) for name, expr in result_columns.items()),
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts))


def _count_tokens(batches: Batches) -> Batches:
    """Yield token counts for each batch, representing EOS as the empty string."""
    for batch in batches:
        counts = _tokenize(batch["text"]).strings().value_counts()
        yield pa.record_batch(
            {"word": counts.field("values"), "n": counts.field("counts")}
        )
        yield pa.record_batch({"word": [""], "n": [len(batch)]})


def _frequency_histogram(word_counts: DataFrame) -> list[Row]:
    """Collect totals per log-frequency bucket (16 per doubling, so about 1,000 rows at most)."""
    buckets = word_counts.groupBy(ceil(16 * log2("n"))).agg(
        F.max("n").alias("top_count"),
        count("*").alias("n_words"),
        F.sum("n").alias("n_tokens"),
        F.expr("sum(if(word = '', n, 0)) AS n_ends"),
    )
    return sorted(buckets.collect(), reverse=True)


def _select_common_words(
    word_counts: DataFrame, histogram: Sequence[Row], limit: int
) -> pa.Table:
    """Collect words from the top frequency buckets that together hold at most ``limit`` words."""
    threshold, cumulative_words = 0, 0
    for bucket in histogram:
        if (cumulative_words := cumulative_words + bucket.n_words) > limit:
            threshold = bucket.top_count
            break
    has_valid_length = octet_length("word").between(1, _MAX_COMMON_WORD_BYTES)
    common = word_counts.where((col("n") > threshold) & has_valid_length).toArrow()
    return common.sort_by([("n", "descending"), ("word", "ascending")])


def _ranks(strings: pa.StringArray, vocab: pa.StringArray) -> np.ndarray:
    """Return each word's index in ``vocab``, or ``len(vocab)`` if it is out of vocabulary."""
    return pc.index_in(strings, vocab).fill_null(len(vocab)).to_numpy()


def _build_examples(scorer: Scorer, tokens: Words, ranks: np.ndarray) -> np.ndarray:
    """Build one example per token, including EOS. Contexts never cross text boundaries."""
    network = scorer.network
    n_texts = len(tokens.counts)
    n_embedded = min(len(scorer.common_words), network.width**2 - _FIRST_WORD)
    targets = np.full(len(tokens) + n_texts, _END)
    positions = np.arange(len(tokens)) + tokens.text_of
    targets[positions] = np.where(ranks < n_embedded, _FIRST_WORD + ranks, _RARE)
    contexts = [np.roll(targets, 1)]
    while len(contexts) < network.context:
        contexts.append(np.where(contexts[-1] == _END, _END, np.roll(contexts[-1], 1)))
    return network.examples(targets, contexts)


def _train_and_average_weights(
    texts: DataFrame, scorer: Scorer, n_noise: int, learning_rate: float
) -> np.ndarray:
    """Train on each partition, then average the weight matrices row by row in a shuffle."""
    n_rows, dimensions = scorer.weights.shape
    dim_columns = [f"d{i}" for i in range(dimensions)]
    embedded_words = scorer.common_words[: scorer.network.width**2]

    def to_examples(batch: pa.RecordBatch) -> np.ndarray:
        tokens = _tokenize(batch["text"])
        return _build_examples(scorer, tokens, _ranks(tokens.strings(), embedded_words))

    def train(batches: Batches) -> Batches:
        weights = scorer.weights.copy()
        if n_seen := scorer.network.train(
            weights, map(to_examples, batches), n_noise, learning_rate
        ):
            sums = dict(zip(dim_columns, weights.T.astype(np.float64) * n_seen))
            yield pa.record_batch(
                {"row": np.arange(n_rows), "n": np.full(n_rows, n_seen), **sums}
            )

    schema = ", ".join(
        ["row long, n long", *(f"{name} double" for name in dim_columns)]
    )
    means = [(F.sum(name) / F.sum("n")).alias(name) for name in dim_columns]
    averaged = (
        texts.mapInArrow(train, schema)
        .groupBy("row")
        .agg(*means)
        .toArrow()
        .sort_by("row")
    )
    if not averaged.num_rows:
        return scorer.weights
    return np.column_stack([averaged[name] for name in dim_columns]).astype(np.float32)


def _score_batches(scorer: Scorer, batches: Arrays) -> Arrays:
    log_counts = np.log10(np.append(scorer.common_counts, 0) + 1.0)
    for texts in batches:
        tokens = _tokenize(texts)
        strings = tokens.strings()
        ranks = _ranks(strings, scorer.common_words)
        is_rare = ranks == len(scorer.common_words)
        n_rare = tokens.sum_per_text(is_rare).astype(np.int64)
        gains = scorer.network.log_gains(
            scorer.weights, _build_examples(scorer, tokens, ranks)
        )
        yield to_struct_array(
            n_tokens=tokens.counts + 1,
            n_known=tokens.counts - n_rare + (scorer.n_texts > 0),
            log_counts=tokens.sum_per_text(log_counts[ranks])
            + math.log10(scorer.n_texts + 1),
            gain=np.add.reduceat(gains, lengths_to_offsets(tokens.counts + 1)[:-1])
            / math.log(10),
            others=to_list_array(strings.filter(is_rare), n_rare),
        )

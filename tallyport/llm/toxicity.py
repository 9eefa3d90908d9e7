"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

The CRF is trained on token labels, taken from annotated spans when available. With only
document-level labels, tokens in toxic texts are weakly labelled using cues: words and stems that
are significantly overrepresented in toxic texts and rare in clean ones.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64

from tallyport.llm.buffers import (
    Words,
    to_list_array,
    to_struct_array,
    mix64,
    concat_ranges,
)
from tallyport.llm.crf import FEATURE_BITS, TokenSequence, Crf, fit_crf
from tallyport.llm.frames import (
    Arrays,
    limit_arrow_batch_size,
    apply_arrow_udf,
    valid_utf8_text,
    with_struct_fields,
)

_RESULT_TYPE = (
    "score double, toxic_spans array<struct<start:int, end:int, probability:double>>"
)

# Token features: prefixes of these byte lengths, the word, its 3-byte suffix and adjacent words.
_STEM_BYTES = (4, 5, 6)
_WORD_FEATURE_INDEX = len(_STEM_BYTES)

# Minimum toxic-to-clean frequency ratio for a cue, and maximum occurrences counted per text.
_CUE_RATIO = 10
_CUE_USES_PER_TEXT = 4

_TOKENS_PER_STEP = 8192
_EPOCHS = 3
_MIN_STEPS = 150

# Floor on text length, so one uncertain token can't inflate a short text's toxic percentage.
_SHORT_TEXT_TOKENS = 100
_RIDGE_PENALTY = 0.1


class ToxicityModel(NamedTuple):
    """A CRF tagger and the logistic regression weights that map pooled marginals to a score."""

    tagger: Crf
    pooling: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 2000,
    max_bytes: int = 3 * 2**20,
) -> ToxicityModel:
    """Train a model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``toxic``).

    ``labels`` may include ``spans``, the ``start`` and ``end`` character offsets of toxic passages.
    Whole texts are sampled in id hash order, up to ``max_texts`` and ``max_bytes`` per class.
    Duplicates count once, null labels are ignored, and conflicting labels resolve to toxic. A model
    trained without toxic examples flags nothing as toxic.
    """
    sample, class_sizes = _sample_training_data(docs, labels, max_texts, max_bytes)
    tokens = _tokenize(sample["text"].combine_chunks())
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    sequence = _build_token_sequence(tokens)
    if "spans" in sample.column_names:
        tags = _tags_from_spans(tokens, sample["spans"].combine_chunks())
    else:
        tags = _tags_from_cues(tokens, sequence, is_toxic)
    target_offsets = np.arange(0, len(tokens), _TOKENS_PER_STEP)
    batch_bounds = np.unique(
        [*tokens.offsets[np.searchsorted(tokens.offsets, target_offsets)], len(tokens)]
    )
    batches = [
        (
            TokenSequence(
                sequence.features[:, start:end], sequence.is_start[start:end]
            ),
            tags[start:end],
        )
        for start, end in pairwise(batch_bounds)
    ]
    tagger = fit_crf(batches, max(_EPOCHS * len(batches), _MIN_STEPS))
    marginals = np.concatenate([[], *(tagger.marginals(batch) for batch, _ in batches)])
    return ToxicityModel(
        tagger, _fit_pooling(_pool_marginals(tokens, marginals), is_toxic, class_sizes)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability that the full text is toxic) and ``toxic_spans`` columns.

    A span is a run of tokens with toxicity probability above 0.5. It has zero-based ``start`` and
    ``end`` character offsets and its maximum token ``probability``. Null and empty texts have no
    spans and score as fully clean text. Reads only the text column and requires no shuffle.
    """
    scored = apply_arrow_udf(
        partial(_score_batches, model), valid_utf8_text(column), _RESULT_TYPE
    )
    return with_struct_fields(limit_arrow_batch_size(docs), scored)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the labelled training sample and the size of each class before sampling."""
    span_aggs = [F.max("spans").alias("spans")] if "spans" in labels.columns else []
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        expr("max(boolean(toxic)) AS toxic"), *span_aggs
    )
    counts = dict(valid_labels.groupBy("toxic").count().collect())
    class_sizes = np.array([counts.get(False, 0), counts.get(True, 0)])
    valid_labels = valid_labels.withColumn("lot", xxhash64("doc_id"))
    clean, toxic = (
        valid_labels.where(col("toxic") == is_toxic).orderBy("lot").limit(max_texts)
        for is_toxic in (False, True)
    )
    sampled_labels = docs.sparkSession.createDataFrame(clean.union(toxic).toArrow())
    texts = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = texts.withColumn("text_hash", xxhash64("text", "toxic"))
    sizes = texts.groupBy("toxic", "text_hash", octet_length("text")).agg(
        expr("min(lot) lot")
    )
    remaining_bytes = [max_bytes, max_bytes]
    selected_hashes = []
    for is_toxic, text_hash, n_bytes, _ in sizes.orderBy("lot", "text_hash").take(
        2 * max_texts
    ):
        if n_bytes <= remaining_bytes[is_toxic]:
            remaining_bytes[is_toxic] -= n_bytes
            selected_hashes.append(text_hash)
    sample_keys = docs.sparkSession.createDataFrame(
        pa.table({"text_hash": pa.array(selected_hashes, "int64")})
    )
    sample = (
        texts.join(broadcast(sample_keys), "text_hash")
        .dropDuplicates(["text_hash"])
        .toArrow()
    )
    return sample.sort_by("text_hash"), class_sizes


def _is_token_byte(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of a-z, 0-9 and non-ASCII characters outside U+0080-U+00BF and U+2000-U+207F."""
    mask = (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )
    c2_positions = np.flatnonzero(data == 0xC2)
    e2_positions = np.flatnonzero(data == 0xE2)
    mask[c2_positions[:, None] + np.arange(2)] = False
    mask[e2_positions[data[e2_positions + 1] <= 0x81][:, None] + np.arange(3)] = False
    return mask


def _tokenize(texts: pa.Array) -> Words:
    """Lowercase and tokenize texts. Arrow lowercases per character, preserving character offsets."""
    return Words(pc.utf8_lower(texts), _is_token_byte)


def _build_token_sequence(tokens: Words) -> TokenSequence:
    is_start = np.diff(tokens.text_of, prepend=-1) != 0
    prefixes = tokens.heads()
    word_hashes = tokens.hashes()
    features = np.empty((_WORD_FEATURE_INDEX + 4, len(tokens)), np.int32)

    def set_feature(template: int, values: np.ndarray) -> None:
        salt = mix64(np.array([template + 1], np.uint64))
        features[template] = mix64(values + salt) >> np.uint64(64 - FEATURE_BITS)

    for template, n_bytes in enumerate(_STEM_BYTES):
        set_feature(template, prefixes & np.uint64(256**n_bytes - 1))
    set_feature(_WORD_FEATURE_INDEX, word_hashes)
    set_feature(_WORD_FEATURE_INDEX + 1, tokens.tails() >> np.uint64(40))
    set_feature(_WORD_FEATURE_INDEX + 2, np.where(is_start, 0, np.roll(word_hashes, 1)))
    set_feature(
        _WORD_FEATURE_INDEX + 3,
        np.where(np.roll(is_start, -1), 0, np.roll(word_hashes, -1)),
    )
    return TokenSequence(features, is_start)


def _char_offsets(tokens: Words, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets to character offsets, both relative to the batch."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(tokens.data & 0xC0 == 0x80), byte_offsets
    )


def _tags_from_spans(tokens: Words, spans: pa.ListArray) -> np.ndarray:
    """Tag each token 1 if it overlaps an annotated span, otherwise 0."""
    flat_spans = spans.flatten()
    text_indices = pc.list_parent_indices(spans).to_numpy()
    bounds = _char_offsets(tokens, tokens.text_starts)
    span_offsets = [
        flat_spans.field(name).fill_null(0).to_numpy() for name in ("start", "end")
    ]
    starts, ends = np.clip(
        bounds[text_indices] + span_offsets,
        bounds[text_indices],
        bounds[text_indices + 1],
    )
    start_tokens = np.searchsorted(
        _char_offsets(tokens, tokens.ends), starts, side="right"
    )
    end_tokens = np.searchsorted(_char_offsets(tokens, tokens.starts), ends)
    tags = np.zeros(len(tokens), np.int8)
    tags[concat_ranges(start_tokens, np.maximum(end_tokens - start_tokens, 0))] = 1
    return tags


def _tags_from_cues(
    tokens: Words, sequence: TokenSequence, is_toxic: np.ndarray
) -> np.ndarray:
    """Tag each token 1 if it is in a toxic text and its word or stem is a cue, otherwise 0.

    An occurrence counts only if both neighbours are new for that word and class, so near-duplicates
    of a toxic text don't turn its harmless words into cues. The likelihood-ratio test threshold is
    adjusted for vocabulary size.
    """
    in_toxic = is_toxic[tokens.text_of]
    toxic_share = (in_toxic.sum() + 1) / (len(tokens) + 2)
    word_class_keys = (
        sequence.features[_WORD_FEATURE_INDEX].astype(np.int64) * 2 + in_toxic
    )
    is_new = [
        _count_prior_occurrences(word_class_keys << FEATURE_BITS | neighbour) == 0
        for neighbour in sequence.features[-2:]
    ]
    novel_indices = np.flatnonzero(is_new[0] & is_new[1])
    has_cue = np.zeros(len(tokens), bool)
    for feature in sequence.features[: _WORD_FEATURE_INDEX + 1]:
        prior_counts = _count_prior_occurrences(
            tokens.text_of[novel_indices] << FEATURE_BITS | feature[novel_indices]
        )
        counted_indices = novel_indices[prior_counts < _CUE_USES_PER_TEXT]
        vocab, vocab_indices, n_total = np.unique(
            feature[counted_indices], False, True, True
        )
        n_toxic = np.bincount(vocab_indices, in_toxic[counted_indices])
        n_clean = n_total - n_toxic
        log_likelihood_ratio = sum(
            n * np.log(np.maximum(n, 1) / (n_total * share))
            for n, share in ((n_toxic, toxic_share), (n_clean, 1 - toxic_share))
        )
        is_overrepresented = n_toxic / toxic_share >= _CUE_RATIO * n_clean / (
            1 - toxic_share
        )
        has_cue |= np.isin(
            feature,
            vocab[is_overrepresented & (log_likelihood_ratio > np.log(len(vocab) + 1))],
        )
    return (has_cue & in_toxic).astype(np.int8)


def _count_prior_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return, for each position, the number of earlier occurrences of its key."""
    order = np.argsort(keys, kind="stable")
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.arange(len(keys)) - np.searchsorted(keys[order], keys[order])
    return counts


def _pool_marginals(tokens: Words, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, max marginal, and log1p toxic token count and percent.

    Tokens are weighted by their squared marginal so low probabilities don't add up in long texts.
    """
    max_marginals = np.zeros(len(tokens.counts))
    n_toxic = tokens.sum_per_text(marginals**2)
    np.maximum.at(max_marginals, tokens.text_of, marginals)
    percent = 100 * n_toxic / np.maximum(tokens.counts, _SHORT_TEXT_TOKENS)
    return np.column_stack(
        [
            np.ones_like(max_marginals),
            max_marginals,
            np.log1p(n_toxic),
            np.log1p(percent),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_pooling(
    features: np.ndarray, is_toxic: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, weighted to the true class proportions."""
    n_sampled = np.bincount(is_toxic, minlength=2)
    class_weights = (
        class_sizes
        / max(class_sizes.sum(), 1)
        * len(features)
        / np.maximum(n_sampled, 1)
    )
    weighted = features.T * class_weights[is_toxic.astype(int)]
    # The prior's negative intercept keeps scores low in the absence of evidence.
    prior = np.array([-2.0, 0, 0, 0])
    weights = np.zeros(4)
    ridge = _RIDGE_PENALTY * np.eye(4)
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        gradient = weighted @ (is_toxic - probs) - ridge @ (weights - prior)
        weights += np.linalg.solve(
            (weighted * probs * (1 - probs)) @ features + ridge, gradient
        )
    return weights


def _score_batches(model: ToxicityModel, batches: Arrays) -> Arrays:
    for texts in batches:
        tokens = _tokenize(texts)
        sequence = _build_token_sequence(tokens)
        marginals = model.tagger.marginals(sequence)
        scores = _sigmoid(_pool_marginals(tokens, marginals) @ model.pooling)
        yield to_struct_array(
            score=scores,
            toxic_spans=_extract_toxic_spans(tokens, sequence.is_start, marginals),
        )


def _extract_toxic_spans(
    tokens: Words, is_start: np.ndarray, marginals: np.ndarray
) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals > 0.5)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | is_start[toxic_indices]
    first_tokens = toxic_indices[is_span_start]
    last_tokens = toxic_indices[np.roll(is_span_start, -1)]
    text_indices = tokens.text_of[first_tokens]
    byte_offsets = np.array(
        [
            tokens.text_starts[text_indices],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ]
    )
    text_starts, starts, ends = _char_offsets(tokens, byte_offsets).astype(np.int32)
    max_marginals = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_span_start)
    )
    spans = to_struct_array(
        start=starts - text_starts, end=ends - text_starts, probability=max_marginals
    )
    return to_list_array(spans, np.bincount(text_indices, minlength=len(tokens.counts)))

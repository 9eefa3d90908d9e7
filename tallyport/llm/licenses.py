"""Detect license notices with MinHash LSH and exact containment, using built-in Spark functions.

Texts and templates are split into overlapping windows of word trigrams, and each window is hashed
into MinHash bands. A band collision between a text and a template produces a candidate. The region
around it is then verified: it must contain a minimum fraction of the template's shingles.

Any qualifying notice shares a full shingle with its template, which gives a lower bound on the
similarity of at least one window pair. The banding is chosen to meet the recall at that bound.
"""

from __future__ import annotations

import json
import math
import random
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    bool_or,
    broadcast,
    col,
    collect_set,
    exists,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from tallyport.llm import words
from tallyport.llm.frames import (
    DOC_KEY_COLUMNS,
    checkpoint_step,
    select_keyed_text,
    join_findings,
)
from tallyport.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyport.llm.sieve import apply_bloom_filter

_SEPARATORS = words.ASCII_PUNCTUATION + "\u00a0©®«»–—‘’“”"

_GRAM_WORDS = 3
_WINDOW_GRAMS = 16
_SECTION_WORDS = 128

# Maximum hash functions per window when lengthening bands to reduce the number of candidates.
_HASH_BUDGET = 128

# Use 31-bit hashes so the product of two never overflows. An odd multiplier permutes them.
_HASH_MASK = 2**31 - 1

# Above this many template words, broadcast only a Bloom filter of the templates' band keys and
# use a shuffle join for the keys that pass it.
MAX_BROADCAST_WORDS = 250_000


class LshBanding(NamedTuple):
    n_bands: int
    n_rows: int

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands


def choose_banding(similarity: float, recall: float) -> LshBanding:
    """Choose the longest bands the hash budget allows that reach ``recall`` at ``similarity``."""

    def build_banding(n_rows: int) -> LshBanding:
        return LshBanding(
            math.ceil(math.log1p(-recall) / math.log1p(-(similarity**n_rows))), n_rows
        )

    banding = build_banding(1)
    while math.prod(candidate := build_banding(banding.n_rows + 1)) <= _HASH_BUDGET:
        banding = candidate
    return banding


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add ``notices`` and sorted ``licenses`` columns to documents with ``doc_id`` and ``text``.

    A notice has ``start`` and ``end`` word offsets, ``license_id``, ``terms`` and ``containment``.
    Matching ignores ASCII case and punctuation, and a template shorter than a shingle must match
    in full. Each notice is retrieved with probability at least ``recall``. When notices overlap,
    the one with the highest score (matched minus missing shingles) is kept; tied licenses are all
    kept. Null and empty texts have no notices.
    """
    if not _GRAM_WORDS <= shingle_words <= _WINDOW_GRAMS:
        raise ValueError(f"a shingle must have {_GRAM_WORDS} to {_WINDOW_GRAMS} words")
    word_pattern = re.compile(f"[^{re.escape(_SEPARATORS)}]+")
    lengths = [len(word_pattern.findall(template.text)) for template in templates]
    if min(lengths, default=0) < _GRAM_WORDS:
        raise ValueError(
            f"there must be templates, each of {_GRAM_WORDS} words or more"
        )
    banding = choose_banding(
        min(_min_window_similarity(n, shingle_words) for n in lengths), recall
    )
    stride = _WINDOW_GRAMS - shingle_words + 1

    template_df = _build_template_df(docs.sparkSession, templates, shingle_words)
    lsh_index = _explode_band_keys(template_df, banding, stride).select(
        "band_key",
        "template",
        col("window").alias("lead"),
        size("words").alias("n_words"),
    )
    tokenized_docs = select_keyed_text(docs).select(
        *DOC_KEY_COLUMNS, _normalized_words()
    )
    windows = _explode_band_keys(tokenized_docs, banding, stride)
    template_df = template_df.drop("words")
    if sum(lengths) <= max_broadcast_words:
        collisions = windows.join(broadcast(lsh_index), "band_key")
        template_df = broadcast(template_df)
    else:
        filtered_windows = apply_bloom_filter(
            windows.drop("words"), lsh_index, "band_key"
        )
        positions = (
            filtered_windows.join(lsh_index, "band_key").drop("band_key").distinct()
        )
        collisions = _join_words(positions, tokenized_docs)
    candidates = _candidate_regions(collisions).join(template_df, "template")
    best_matches = _resolve_overlapping_matches(
        _verify_candidates(candidates, shingle_words, min_containment)
    )
    notices = best_matches.groupBy(*DOC_KEY_COLUMNS).agg(
        expr("sort_array(collect_set(notice)) AS notices")
    )
    licenses = sort_array(array_distinct(col("notices")["license_id"]))
    return join_findings(docs, checkpoint_step(notices)).withColumn(
        "licenses", licenses
    )


def _min_window_similarity(n_words: int, shingle_words: int) -> float:
    """Return the Jaccard similarity of windows sharing one shingle of an ``n_words`` template."""
    n_shared = min(n_words, shingle_words) - _GRAM_WORDS + 1
    return n_shared / (
        _WINDOW_GRAMS + min(n_words - _GRAM_WORDS + 1, _WINDOW_GRAMS) - n_shared
    )


def _normalized_words() -> Column:
    return words.normalized_words(col("text"), _SEPARATORS).alias("words")


def _build_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate], shingle_words: int
) -> DataFrame:
    templates_json = json.dumps(
        [{"template": i, **t._asdict()} for i, t in enumerate(templates)]
    )
    fields = "template: int, license_id: string, terms: string, text: string"
    return (
        spark.range(1, numPartitions=1)
        .select(inline(from_json(lit(templates_json), f"array<struct<{fields}>>")))
        .select("template", "license_id", "terms", _normalized_words())
        .withColumn(
            "shingles", array_distinct(words.shingles(col("words"), shingle_words))
        )
    )


def _explode_band_keys(df: DataFrame, banding: LshBanding, stride: int) -> DataFrame:
    """Explode each row's ``words`` into one row per ``window`` and LSH ``band_key``.

    The exploded rows are never materialized: Spark compiles both explodes and the following lookup
    into one nested loop. A window that runs past the end is padded with the last n-gram.
    """
    randrange = random.Random(0).randrange
    factors = [
        [randrange(1, _HASH_MASK, 2) for _ in range(banding.n_rows)]
        for _ in range(banding.n_bands)
    ]
    last_start = greatest(size("words") - _GRAM_WORDS, lit(0))

    def hash_ngram(start: Column) -> Column:
        hashed = xxhash64(*(get("words", start + i) for i in range(_GRAM_WORDS)))
        return hashed.bitwiseAND(_HASH_MASK)

    ngram_hashes = transform(sequence(lit(0), last_start), hash_ngram)
    ngram_columns = {
        f"gram_{i}": col("grams")[least(col("window") + i, size("grams") - 1)]
        for i in range(_WINDOW_GRAMS)
    }
    factor_columns = [f"factor_{row}" for row in range(banding.n_rows)]
    bands = ", ".join(
        f"struct({', '.join(f'{factor}L' for factor in band)})" for band in factors
    )
    minhashes = [
        least(
            *(
                (col(name) * col(factor)).bitwiseAND(_HASH_MASK)
                for name in ngram_columns
            )
        )
        for factor in factor_columns
    ]
    return (
        df.withColumn("grams", ngram_hashes)
        .withColumn("window", explode(sequence(lit(0), size("grams") - 1, lit(stride))))
        .withColumns(ngram_columns)
        .select("*", inline(expr(f"array({bands})")).alias(*factor_columns))
        .select(
            *df.columns,
            "window",
            xxhash64(factor_columns[0], *minhashes).alias("band_key"),
        )
    )


def _join_words(positions: DataFrame, tokenized_docs: DataFrame) -> DataFrame:
    """Add each document's ``words``, using a struct join key so that null ids match."""
    doc_key = struct(*DOC_KEY_COLUMNS).alias("identity")
    return positions.select("*", doc_key).join(
        tokenized_docs.select(doc_key, "words"), "identity"
    )


def _max_inserted_words() -> Column:
    """Return the number of extra words, such as names and years, allowed within a notice."""
    return floor(col("n_words") / 2).cast("int")


def _candidate_regions(collisions: DataFrame) -> DataFrame:
    """Return the distinct text regions aligned with each collision's template, plus a margin."""
    margin = _WINDOW_GRAMS + _max_inserted_words()
    expected_start = col("window") - col("lead")
    start = greatest(expected_start - margin, lit(0))
    length = greatest(expected_start + col("n_words") + margin - start, lit(0))
    region = words.join_word_range(col("words"), start, length)
    return collisions.select(
        *DOC_KEY_COLUMNS,
        "template",
        "n_words",
        start.alias("origin"),
        region.alias("region"),
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Check containment at each position in a region where a run of template shingles starts."""
    shingle_size = least(col("n_words"), lit(shingle_words))
    n_shingles = size("shingles")

    def find_spans(shingles: Column) -> Column:
        def is_match(i: Column) -> Column:
            return array_contains("shingles", get(shingles, i)).eqNullSafe(True)

        def to_span(i: Column) -> Column:
            span_shingles = F.slice(shingles, i + 1, n_shingles + _max_inserted_words())
            return struct(
                (col("origin") + i).alias("start"), span_shingles.alias("stretch")
            )

        positions = words.window_starts(size(shingles), 1)
        return transform(
            F.filter(positions, lambda i: is_match(i) & ~is_match(i - 1)), to_span
        )

    shingles = words.let(
        split("region", " "), lambda region: words.shingles(region, shingle_size)
    )
    last_match_offset = array_position("stretch", try_element_at("found", lit(-1))) - 1
    notice = struct(
        "start",
        (col("start") + last_match_offset + shingle_size).cast("int").alias("end"),
        "license_id",
        "terms",
        (size("found") / n_shingles).alias("containment"),
        (2 * size("found") - n_shingles).alias("weight"),
    )
    return (
        candidates.select("*", inline(words.let(shingles, find_spans)))
        .withColumn("found", array_intersect("stretch", "shingles"))
        .select(*DOC_KEY_COLUMNS, notice.alias("notice"))
        .where(col("notice.containment") >= min_containment)
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that overlap a higher-ranked one, comparing only those that share a section."""

    def tiebreak_key(notice: Column) -> Column:
        return array(notice["end"] - notice["start"], notice["start"])

    def flag_outranked(notice: Column) -> Column:
        def outranks(other: Column) -> Column:
            overlaps = (other["start"] < notice["end"]) & (
                notice["start"] < other["end"]
            )
            is_duplicate = (other.weight == notice.weight) & (
                other.license_id == notice.license_id
            )
            wins_tiebreak = is_duplicate & (tiebreak_key(other) < tiebreak_key(notice))
            return overlaps & ((other.weight > notice.weight) | wins_tiebreak)

        return struct(
            notice.alias("notice"), exists("rivals", outranks).alias("is_beaten")
        )

    first, last = (
        expr(f"notice.{bound} DIV {_SECTION_WORDS}") for bound in ("start", "end")
    )
    return (
        matches.withColumn("section", explode(sequence(first, last)))
        .groupBy(*DOC_KEY_COLUMNS, "section")
        .agg(collect_set("notice").alias("rivals"))
        .select(*DOC_KEY_COLUMNS, inline(transform("rivals", flag_outranked)))
        .groupBy(*DOC_KEY_COLUMNS, "notice")
        .agg(bool_or("is_beaten").alias("is_beaten"))
        .where("NOT is_beaten")
        .select(*DOC_KEY_COLUMNS, col("notice").dropFields("weight").alias("notice"))
    )

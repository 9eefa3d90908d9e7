"""Detect and remove benchmark contamination in training texts using built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    xxhash64,
)

from tallyport.llm import words
from tallyport.llm.frames import (
    DOC_KEY_COLUMNS,
    checkpoint_step,
    select_keyed_text,
    text_or_empty,
    join_findings,
)
from tallyport.llm.sieve import apply_bloom_filter

MAX_BROADCAST_BYTES = 128 * 2**20

# Per-window overhead in the two broadcast tables, excluding the window's text and item ids.
_ENTRY_BYTES = 128

_PREFIX_WORDS = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Match documents (``doc_id``, ``text``) against benchmark items (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. Each item is split into sliding windows of
    ``window`` words; a shorter item is one window, and an item without words has none. Adds:

    - ``hit_spans``: the merged word spans covered by matching windows;
    - ``item_ids``: the distinct ids of matching items, as sorted strings, excluding nulls;
    - ``n_words`` and ``n_hit``: total and matched word counts, both 0 for null or empty text;
    - ``contaminated``: whether there are matches covering at least ``min_percent`` of the words.

    If the windows fit in ``max_broadcast_bytes``, they are broadcast and only matches are shuffled.
    For a larger benchmark, only a bounded-size Bloom filter is broadcast, and the few windows that
    pass it are verified with a shuffle join. Both strategies give the same result.
    """
    matches = _find_window_matches(
        select_keyed_text(docs),
        _build_benchmark_windows(benchmark, window),
        max_broadcast_bytes,
    )
    match_span = words.span(col("start"), col("start") + col("length"))
    findings = (
        matches.groupBy(*DOC_KEY_COLUMNS, "n_words")
        .agg(
            words.merge_spans(collect_set(match_span)).alias("hit_spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("n_hit", words.count_span_words(col("hit_spans")))
        .withColumn("contaminated", 100 * col("n_hit") >= min_percent * col("n_words"))
        .drop("n_words")
    )
    docs_with_counts = docs.withColumn(
        "n_words", size(_normalized_words()).cast("long")
    )
    return join_findings(
        docs_with_counts, checkpoint_step(findings), n_hit=0, contaminated=False
    )


def drop_contaminated(annotated_docs: DataFrame) -> DataFrame:
    """Drop contaminated rows from the output of ``find_contamination``."""
    return annotated_docs.where(~col("contaminated"))


def remove_contaminated_spans(annotated_docs: DataFrame) -> DataFrame:
    """Remove the matched spans from ``text`` in the output of ``find_contamination``."""
    cleaned_text = words.remove_spans(
        col("text"), col("hit_spans"), words.ASCII_PUNCTUATION
    )
    return annotated_docs.withColumn("text", cleaned_text)


def _normalized_words() -> Column:
    return words.normalized_words(text_or_empty()).alias("words")


def _window_text() -> Column:
    return words.join_word_range(col("words"), col("start"), col("length")).alias(
        "window"
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``window`` with its ``length`` and the ``item_ids`` that contain it."""
    return checkpoint_step(
        benchmark.select(col("item_id").cast("string"), _normalized_words())
        .withColumn("length", least(size("words"), lit(window)))
        .where("length > 0")
        .withColumn("start", explode(words.window_starts(size("words"), col("length"))))
        .groupBy(_window_text(), "length")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return one row per match: document key, ``n_words``, ``start``, ``length``, ``item_ids``.

    Each word position is looked up once against the hashed window prefixes. This yields candidate
    window lengths, which are then verified by comparing the actual words.
    """
    entry_bytes = octet_length("window") + octet_length(concat_ws(" " * 16, "item_ids"))
    lengths, estimated_bytes = windows.agg(
        collect_set("length"), F.sum(entry_bytes + _ENTRY_BYTES)
    ).first()
    prefix_length = min([_PREFIX_WORDS, *lengths])
    # A plain explode would make Spark tokenize each text again to filter out empty arrays.
    positions = docs.select(*DOC_KEY_COLUMNS, _normalized_words()).withColumn(
        "start", explode_outer(words.window_starts(size("words"), prefix_length))
    )

    def hash_prefix(tokens: Column, start: Column) -> Column:
        return xxhash64(*(get(tokens, start + i) for i in range(prefix_length))).alias(
            "lead"
        )

    prefixes = windows.select(hash_prefix(split("window", " "), lit(0)), "length")
    positions = positions.withColumn("lead", hash_prefix(col("words"), col("start")))
    if (estimated_bytes or 0) <= max_broadcast_bytes:
        candidates = positions.join(broadcast(prefixes.distinct()), "lead")
        return _add_window_text(candidates).join(broadcast(windows), "window")
    candidates = apply_bloom_filter(positions, prefixes, "lead").withColumn(
        "length", explode(lit(lengths))
    )
    return apply_bloom_filter(_add_window_text(candidates), windows, "window").join(
        windows, "window"
    )


def _add_window_text(candidates: DataFrame) -> DataFrame:
    """Add the ``window`` text for each ``start`` and ``length``, dropping out-of-bounds rows."""
    in_bounds = candidates.where(col("start") + col("length") <= size("words"))
    n_words = size("words").cast("long").alias("n_words")
    return in_bounds.select(*DOC_KEY_COLUMNS, n_words, "start", _window_text())

"""Evaluate text quality with threshold rules compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyport.llm.frames import text_or_empty, with_struct_fields
from tallyport.llm.words import let, join_word_range, split_words, window_starts


class QualityRule(NamedTuple):
    """Inclusive bounds that ``signal`` must satisfy for a text to pass. None means unbounded."""

    signal: str
    at_least: float | None = None
    at_most: float | None = None


# A signal is a count or one of these ratios of two counts. A zero denominator yields 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = frozenset(name for pair in RATIOS.values() for name in pair)

DEFAULT_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("mean_word_length", at_least=3, at_most=10),
    QualityRule("symbol_ratio", at_most=0.1),
    QualityRule("capital_ratio", at_most=0.3),
    QualityRule("digit_ratio", at_most=0.3),
    QualityRule("stop_word_ratio", at_least=0.02),
    QualityRule("repeat_word_ratio", at_most=0.5),
    QualityRule("dup_line_ratio", at_most=0.4),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for with be have".split(),
    *"der die und den von zu das mit ist nicht ein".split(),
    *"de la le et les des un une du dans pour".split(),
    *"el que y en los del se las por con".split(),
)

_REPEAT_NGRAM_SIZE = 3
_POSITION_MASK = 2**31 - 1


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    column: str = "text",
) -> DataFrame:
    """Add document-level ``COUNTS``, the signal names of ``failed_rules`` and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. Every signal is 0 for null or
    empty text. Requires no shuffle or Python UDF.
    """
    if unknown := {rule.signal for rule in rules} - COUNTS - RATIOS.keys():
        raise ValueError(f"unknown signals: {', '.join(sorted(unknown))}")
    text = text_or_empty(column)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    tokenized = struct(split_words(text).alias("words"), lines.alias("lines"))
    counts = let(
        tokenized,
        lambda doc: _compute_text_counts(text, doc["words"], doc["lines"], stop_words),
    )
    return with_struct_fields(
        docs, let(counts, lambda doc_counts: _evaluate_rules(doc_counts, rules))
    )


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def get_signal(name: str) -> Column:
        if name in COUNTS:
            return counts[name]
        numerator, denominator = RATIOS[name]
        return coalesce(try_divide(counts[numerator], counts[denominator]), lit(0.0))

    failures = [
        when(
            (get_signal(name) < lit(at_least)) | (get_signal(name) > lit(at_most)), name
        )
        for name, at_least, at_most in rules
    ]
    failed_rules = array_compact(array(*failures).cast("array<string>"))
    return struct(
        *(counts[name].alias(name) for name in sorted(COUNTS)),
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    stop_word_forms = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_digits": count_matches(r"\d"),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(sorted(stop_word_forms)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦▪]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram is first packed into a long, with its hash in the high bits and its position in
    the low bits. Only trigrams that share a hash are materialized and compared as strings.
    """

    def encode_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(*(words[start + i] for i in range(_REPEAT_NGRAM_SIZE)))
        return ngram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            join_word_range(words, start, _REPEAT_NGRAM_SIZE).alias("words"),
            start.alias("start"),
        )

    codes = transform(window_starts(size(words), _REPEAT_NGRAM_SIZE), encode_ngram)
    candidates = _items_with_duplicate_keys(
        codes, lambda code: code.bitwiseAND(~_POSITION_MASK)
    )
    starts = _items_with_duplicate_keys(
        transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )["start"]
    positions = transform(
        starts, lambda start: array(*(start + i for i in range(_REPEAT_NGRAM_SIZE)))
    )
    return size(array_distinct(flatten(positions)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose ``key`` is not unique. Sorting the items must also sort their keys."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return let(sort_array(items), filter_sorted)

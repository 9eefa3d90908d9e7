"""Word-level column expressions. Spans are zero-based, half-open ``(start, end)`` word ranges."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_remove,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

# Word delimiters.
ASCII_WHITESPACE = " \t\n\v\f\r"
ASCII_PUNCTUATION = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. A regex takes more than twice as long."""
    for space in ASCII_WHITESPACE[1:]:
        text = replace(text, lit(space), lit(" "))
    return array_remove(split(text, " "), "")


def normalized_words(text: Column, separators: str = ASCII_PUNCTUATION) -> Column:
    """Split text into words on ``separators``, lowercasing ASCII letters only."""
    spaces = " " * len(separators)
    text = translate(
        text, string.ascii_uppercase + separators, string.ascii_lowercase + spaces
    )
    return array_remove(split(text, " "), "")


def window_starts(n_items: Column, length: Column | int) -> Column:
    """Return the zero-based start index of every sliding window of ``length`` items."""
    starts = sequence(lit(0), n_items - length)
    return when(n_items >= length, starts).otherwise(array())


def join_word_range(words: Column, start: Column, length: Column | int) -> Column:
    """Join up to ``length`` words, starting at index ``start``, with single spaces."""
    return concat_ws(" ", F.slice(words, start + 1, length))


def shingles(words: Column, length: Column | int) -> Column:
    """Return all ``length``-word shingles in order: one for shorter input, none for empty input.

    ``words`` is evaluated once per shingle, so pass a column reference or bind it with ``let``.
    """
    window_size = greatest(least(size(words), lit(length)), lit(1))
    return transform(
        window_starts(size(words), window_size),
        lambda start: join_word_range(words, start, length),
    )


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent non-empty ``spans`` into sorted, disjoint spans.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        return zip_with(
            F.filter(starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))),
            F.filter(
                ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
            ),
            span,
        )

    return let(
        array(sort_array(spans["start"]), sort_array(spans["end"])), merge_sorted
    )


def count_span_words(spans: Column) -> Column:
    """Count the words covered by ``spans``, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def remove_spans(
    text: Column, spans: Column, separators: str = ASCII_WHITESPACE
) -> Column:
    """Remove the words in merged ``spans`` from ``text``, along with their trailing separators."""

    def join_remaining(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        gaps = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return concat_ws("", flatten(gaps))

    char_class = "".join(rf"\x{{{ord(c):x}}}" for c in separators)
    token_pattern = f"[{char_class}]*+[^{char_class}]++[{char_class}]*+"
    cleaned = let(regexp_extract_all(text, lit(token_pattern), 0), join_remaining)
    return when(size(spans) > 0, cleaned).otherwise(text)

"""Deduplicate exact substrings across documents using seed-and-extend matching.

1. Align anchors shared by multiple documents with their first occurrence, and chain them into
   aligned runs (see ``seeds``).
2. Join each run to its section of the first document, and extend its seeds word by word to the
   ends of their windows. A passage shared by a million documents produces a million pairs, which
   adaptive query execution splits across tasks.
3. A window that fails to match the first occurrence may still match a later one. The earliest
   document containing it also fails to match, so comparing only unmatched runs is still exact.
   Compare full contexts first to resolve duplicates, then each distinct context window by window.
4. Merge each document's overlapping matches into maximal repeated spans.

Hashes only generate candidates; matches are always verified against the actual words.
"""

from __future__ import annotations

from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    replace,
    sequence,
    sha2,
    split,
    struct,
    trim,
    when,
)

from tallyport.llm import seeds, words
from tallyport.llm.buffers import (
    Words,
    to_struct_array,
    lengths_to_offsets,
    join_word_ranges,
    concat_ranges,
    find_runs,
)
from tallyport.llm.frames import (
    DOC_KEY_COLUMNS,
    Arrays,
    Batches,
    select_keyed_text,
    limit_arrow_batch_size,
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
    join_findings,
)
from tallyport.operators.skew import splittable_join, with_group_aggregates
from tallyport.runtime import union_all
from tallyport.steps import Steps

_SECTION = ["first_id", "first_hash", "section"]

_PASSAGE_SCHEMA = """doc_id long, text_hash long, start int, n_windows int,
    first_id long, first_hash long, section int, offset int, passage string"""
_EXTENDED_SCHEMA = (
    "doc_id long, text_hash long, reach struct<start int, end int>, context string"
)


def find_repeats(
    docs: DataFrame, min_words: int = 13, seed_words: int = 6
) -> DataFrame:
    """Add a ``repeats`` column to ``docs``, which must have an integer ``doc_id`` and ``text``.

    Repeats are the maximal word spans covered by windows of ``min_words`` words that also occur in
    a document with a smaller id. Words are split on ASCII whitespace and compared exactly. Passages
    repeated only within one document, or across rows with the same id, are ignored. Null and short
    texts have no repeats, and rows with a null id are excluded from matching. ``seed_words``
    affects performance only.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("windows and seeds need at least one word")
    seed_words = min(seed_words, min_words)
    texts = select_keyed_text(limit_arrow_batch_size(docs)).where("doc_id IS NOT NULL")
    texts = texts.withColumn("doc_id", col("doc_id").cast("long"))
    steps = Steps()
    aligned_runs = steps.advance(seeds.find_aligned_runs(texts, min_words, seed_words))
    passages = steps.advance(_extract_passages(texts, aligned_runs, min_words))
    extended = steps.advance(_extend_matches(passages, min_words))
    rechecked = steps.advance(_match_equal_contexts(extended), keep=[extended])
    resolved = (
        df.where("context IS NULL").drop("context") for df in (extended, rechecked)
    )
    repeats = (
        union_all([*resolved, _match_unresolved_windows(rechecked, min_words)])
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(words.merge_spans(collect_set("reach")).alias("repeats"))
    )
    return join_findings(docs, steps.advance(repeats))


def remove_repeats(
    docs: DataFrame, min_words: int = 13, seed_words: int = 6
) -> DataFrame:
    """Run ``find_repeats`` and remove the repeated spans from ``text``, leaving the rest unchanged.

    Adds ``n_words`` (the original word count) and ``n_removed`` (the number of words removed).
    """
    cleaned = apply_arrow_udf(
        _remove_repeats_batches,
        struct("text", "repeats"),
        "text string, n_words long, n_removed long",
    )
    return with_struct_fields(find_repeats(docs, min_words, seed_words), cleaned)


def words_digest(column: str = "text") -> Column:
    """Return the hex SHA-256 of the text with whitespace trimmed and collapsed to single spaces."""
    text = text_or_empty(column)
    for space in words.ASCII_WHITESPACE[1:]:
        text = replace(text, lit(space), lit(" "))
    # No tabs remain, so use them to mark extra spaces. Unlike a regex, this preserves invalid UTF-8.
    for old, new in (("  ", " \t"), ("\t ", ""), ("\t", "")):
        text = replace(text, lit(old), lit(new))
    return sha2(trim(text), 256)


def _remove_repeats_batches(batches: Arrays) -> Arrays:
    """Remove each repeated span's bytes, up to the word after the span or the end of the text."""
    for batch in batches:
        texts = batch.field("text")
        repeats = batch.field("repeats")
        tokens, text_indices = Words(texts), pc.list_parent_indices(repeats).to_numpy()
        spans = repeats.flatten()
        span_starts, span_ends = (
            tokens.offsets[text_indices] + spans.field(name)
            for name in ("start", "end")
        )
        word_starts = np.append(tokens.starts, len(tokens.data))
        text_ends = tokens.text_starts[1:] - 1
        byte_starts = word_starts[span_starts]
        byte_ends = np.minimum(word_starts[span_ends], text_ends[text_indices])
        cleaned = texts.cast(pa.binary()).to_pylist()
        for i, text_spans in groupby(
            zip(text_indices, byte_starts, byte_ends), itemgetter(0)
        ):
            bounds = [
                tokens.text_starts[i],
                *(pos for span in text_spans for pos in span[1:]),
                text_ends[i],
            ]
            cleaned[i] = b"".join(
                tokens.data[start:end] for start, end in batched(bounds, 2)
            )
        yield to_struct_array(
            text=pa.array(cleaned, pa.binary()).view(pa.string()),
            n_words=tokens.counts,
            n_removed=np.bincount(
                text_indices, span_ends - span_starts, len(cleaned)
            ).astype(np.int64),
        )


def _extract_passages(
    texts: DataFrame, aligned_runs: DataFrame, min_words: int
) -> DataFrame:
    """Extract the ``passage`` for each aligned run and each referenced section (null offset)."""
    sections = aligned_runs.where("section IS NOT NULL").select(*_SECTION).distinct()
    sections = sections.withColumns(
        {
            "doc_id": col("first_id"),
            "text_hash": col("first_hash"),
            "start": col("section") * seeds.SECTION_WINDOWS,
            "n_windows": lit(seeds.SECTION_WINDOWS),
        }
    )
    ranges_by_doc = (
        aligned_runs.unionByName(sections, allowMissingColumns=True)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            collect_list(struct("start", "n_windows", *_SECTION, "offset")).alias(
                "wanted"
            )
        )
    )
    return texts.join(ranges_by_doc, list(DOC_KEY_COLUMNS)).mapInArrow(
        partial(_extract_passage_batches, min_words), _PASSAGE_SCHEMA
    )


def _extract_passage_batches(min_words: int, batches: Batches) -> Batches:
    for batch in batches:
        tokens = Words(batch["text"])
        ranges = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        text_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
        starts = tokens.offsets[text_indices] + ranges["start"].to_numpy()
        ends = starts + ranges["n_windows"].to_numpy() + min_words - 1
        starts, ends = (
            np.minimum(pos, tokens.offsets[text_indices + 1]) for pos in (starts, ends)
        )
        yield pa.record_batch(
            {name: batch[name].take(text_indices) for name in DOC_KEY_COLUMNS}
            | {name: ranges[name] for name in ranges.schema.names}
            | {"passage": join_word_ranges(tokens.strings(), starts, ends)}
        )


def _extend_matches(passages: DataFrame, min_words: int) -> DataFrame:
    """Return the span (``reach``) of each run of windows, with a ``context`` for unmatched runs."""
    sections = passages.where("offset IS NULL").select(
        *_SECTION, col("passage").alias("first")
    )
    pairs = passages.where("offset IS NOT NULL").join(sections, _SECTION, "left")
    return pairs.mapInArrow(partial(_extend_match_batches, min_words), _EXTENDED_SCHEMA)


def _extend_match_batches(min_words: int, batches: Batches) -> Batches:
    for batch in batches:
        candidate = Words(batch["passage"])
        reference = Words(batch["first"])
        candidate_words = candidate.strings()
        positions = concat_ranges(batch["offset"].to_numpy(), candidate.counts)
        out_of_bounds = positions >= reference.counts[candidate.text_of]
        reference_words = reference.strings().take(
            pa.array(
                reference.offsets[candidate.text_of] + positions, mask=out_of_bounds
            )
        )
        is_match = pc.equal(candidate_words, reference_words).fill_null(False)
        cumulative_matches = lengths_to_offsets(is_match.to_numpy(zero_copy_only=False))
        windows = concat_ranges(candidate.offsets[:-1], batch["n_windows"].to_numpy())
        is_unmatched = (
            cumulative_matches[windows + min_words] - cumulative_matches[windows]
            < min_words
        )
        run_starts, run_lengths = find_runs(candidate.text_of[windows], is_unmatched)
        starts, is_unmatched = windows[run_starts], is_unmatched[run_starts]
        ends, row_indices = (
            starts + run_lengths + min_words - 1,
            candidate.text_of[starts],
        )
        doc_offsets = (batch["start"].to_numpy() - candidate.offsets[:-1])[row_indices]
        start, end = ((pos + doc_offsets).astype(np.int32) for pos in (starts, ends))
        contexts = join_word_ranges(
            candidate_words, starts, np.where(is_unmatched, ends, starts)
        )
        is_later = batch["first_id"].to_numpy() < batch["doc_id"].to_numpy()
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS}
            | {"reach": to_struct_array(start=start, end=end)}
            | {"context": pc.if_else(is_unmatched, contexts, None)}
        ).filter(is_unmatched | is_later[row_indices])


def _match_equal_contexts(extended: DataFrame) -> DataFrame:
    """Return the unmatched runs, nulling ``context`` in all but the first document that has it."""
    unmatched = extended.where("context IS NOT NULL")
    context = when(col("doc_id") == col("first_id"), col("context"))
    return with_group_aggregates(
        unmatched, ["context"], F.min("doc_id").alias("first_id")
    ).select(*DOC_KEY_COLUMNS, "reach", context.alias("context"))


def _match_unresolved_windows(rechecked: DataFrame, min_words: int) -> DataFrame:
    """Return unresolved windows that also occur, unresolved, in a document with a smaller id."""
    contexts = rechecked.where("context IS NOT NULL").withColumn(
        "words", split("context", " ")
    )
    start, span = col("start"), col("reach")
    starts = explode(sequence(span["start"], span["end"] - min_words))
    window = words.join_word_range(col("words"), start - span["start"], min_words)
    windows = contexts.withColumn("start", starts).select(
        *DOC_KEY_COLUMNS, start, window.alias("window")
    )
    shared_windows = (
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
    )
    duplicates = splittable_join(windows, shared_windows, ["window"]).where(
        "first_id < doc_id"
    )
    return duplicates.select(
        *DOC_KEY_COLUMNS, words.span(start, start + min_words).alias("reach")
    )

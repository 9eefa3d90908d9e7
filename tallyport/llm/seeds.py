"""Find candidate duplicate spans and their positions in earlier documents.

Winnowing (Schleimer et al., 2003) assigns every window of ``min_words`` words an anchor: the seed
(a short word n-gram) with the lowest hash. Identical windows have the same anchor, and adjacent
windows usually do. When an anchor appears in several documents, each occurrence is aligned with
the first, and adjacent hits with the same alignment are chained into one run.

There is one seed every few words, and a row per seed would cost far more than computing them.
Seeds are therefore shuffled in packed blocks, to buckets whose count scales with the corpus.

A passage repeated in a million documents must not skew one bucket. For a hot anchor, each chunk of
the corpus aligns its occurrences with its local first occurrence, and sends only that one, flagged,
to the anchor's bucket. This leaves several first occurrences, which are emitted as unaligned
candidates for a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tallyport.llm.buffers import (
    HASH_MULTIPLIER,
    Words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from tallyport.llm.frames import DOC_KEY_COLUMNS, Batches

# Runs are split at multiples of this many windows in the source text, so that all documents aligned
# with that text look up the same few sections of it.
SECTION_WINDOWS = 64

# A task holds one chunk or one bucket in memory at a time, each about 10 MB of seeds.
_SEEDS_PER_CHUNK = 2**18
_TEXT_BYTES_PER_BUCKET = 8 * 2**20

# Buckets are hash-partitioned, so each partition needs several for the load to be balanced.
_MIN_BUCKETS_PER_PARTITION = 4

# An anchor is hot (``is_crowded``) in a chunk where it occurs more than this many times.
_HOT_ANCHOR_THRESHOLD = 16

_DOC_KEY_FIELDS = [("doc_id", "i8"), ("text_hash", "i8")]
_ALIGNMENT_FIELDS = [("first_id", "i8"), ("first_hash", "i8"), ("shift", "i4")]
_WINDOW_FIELDS = [("start", "i4"), ("n_windows", "i4")]
_SEED_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        *_DOC_KEY_FIELDS,
        *_WINDOW_FIELDS,
        ("n_before", "i4"),
        ("is_crowded", "?"),
    ]
)
_HIT_DTYPE = np.dtype([*_DOC_KEY_FIELDS, *_ALIGNMENT_FIELDS, *_WINDOW_FIELDS])

_BLOCK_SCHEMA = "bucket long, records binary"
_ALIGNED_RUN_SCHEMA = """doc_id long, text_hash long, start int, n_windows int,
    first_id long, first_hash long, section int, offset int"""


def find_aligned_runs(texts: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Return runs of ``n_windows`` windows from ``start`` whose anchors other documents may share.

    Each run maps to a word ``offset`` in a ``section`` of the source text identified by
    ``first_id`` and ``first_hash``. ``section`` is null for unaligned runs. Only hashes are
    compared, so the candidates still need verification.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        _MIN_BUCKETS_PER_PARTITION * n_partitions, n_bytes // _TEXT_BYTES_PER_BUCKET
    )
    # Sort so that chunking is deterministic across task retries.
    return (
        texts.sortWithinPartitions(*DOC_KEY_COLUMNS)
        .mapInArrow(
            partial(_build_seed_blocks, min_words, seed_words, n_buckets), _BLOCK_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda blocks: _align_seeds(_records(blocks, _SEED_DTYPE), n_buckets),
            _BLOCK_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda blocks: _chain_hits(_records(blocks, _HIT_DTYPE)),
            _ALIGNED_RUN_SCHEMA,
        )
    )


def _winnow(batch: pa.RecordBatch, min_words: int, seed_words: int) -> np.ndarray:
    """Return the seeds selected as anchors. ``n_before`` is a seed's offset in its first window."""
    words = Words(batch["text"])
    n_words = len(words)
    word_hashes = np.pad(
        mix64(words.heads() + words.n_bytes.view(np.uint64)), (0, 2 * min_words)
    )
    hashes = np.zeros(n_words + min_words, np.uint64)
    for i in range(seed_words):
        hashes += word_hashes[i : i + len(hashes)]
        hashes *= HASH_MULTIPLIER
    # Store the seed's position in the window in the low bits, so ties resolve to the leftmost seed.
    seeds_per_window = min_words - seed_words + 1
    position_mask = np.uint64(2 ** seeds_per_window.bit_length() - 1)
    masked_hashes = hashes & ~position_mask
    min_hashes = masked_hashes[:n_words].copy()
    for i in range(1, seeds_per_window):
        np.minimum(
            min_hashes, masked_hashes[i : i + n_words] | np.uint64(i), out=min_hashes
        )
    windows = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    anchor_positions = windows + (min_hashes[windows] & position_mask).astype(np.int64)
    run_starts, n_windows = find_runs(anchor_positions)
    positions = anchor_positions[run_starts]
    starts = windows[run_starts]
    text_indices = words.text_of[positions]
    seeds = np.zeros(len(positions), _SEED_DTYPE)
    for name in DOC_KEY_COLUMNS:
        seeds[name] = batch[name].to_numpy()[text_indices]
    # Rehash, because the selected hashes are biased low and would skew the buckets.
    seeds["anchor"], seeds["n_before"] = mix64(hashes[positions]), positions - starts
    seeds["start"], seeds["n_windows"] = starts - words.offsets[text_indices], n_windows
    return seeds


def _iter_chunks(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        if (n_buffered := n_buffered + len(array)) >= _SEEDS_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _build_seed_blocks(
    min_words: int, seed_words: int, n_buckets: int, batches: Batches
) -> Batches:
    """Bucket seeds by anchor. Each chunk's hot anchors go to a dedicated bucket with a negative id."""
    for seeds in _iter_chunks(
        _winnow(batch, min_words, seed_words) for batch in batches
    ):
        hot_bucket = -1 - int(_hash_doc_keys(seeds[:1])[0] >> np.uint64(1))
        seeds = seeds.take(np.argsort(seeds["anchor"], kind="stable"))
        run_starts, sizes = find_runs(seeds["anchor"])
        seeds["is_crowded"] = is_hot = np.repeat(sizes > _HOT_ANCHOR_THRESHOLD, sizes)
        is_global = ~is_hot
        is_global[run_starts] = True
        global_seeds = seeds.compress(is_global)
        hot_seeds = seeds.compress(is_hot)
        yield _pack_blocks(
            global_seeds, _assign_buckets(global_seeds["anchor"], n_buckets)
        )
        yield _pack_blocks(hot_seeds, np.full(len(hot_seeds), hot_bucket))


def _align_seeds(seeds: np.ndarray, n_buckets: int) -> pa.Table:
    """Pair each seed with its anchor's first occurrence, and bucket the hits by document key.

    A seed that needs a full comparison is paired with itself.
    """
    order = np.argsort(seeds["anchor"])
    _, sizes = find_runs(seeds["anchor"][order])
    seeds = seeds.take(order[np.repeat(sizes > 1, sizes)])
    seeds = _sort_records(seeds, "anchor", *DOC_KEY_COLUMNS, "start")
    run_starts, sizes = find_runs(seeds["anchor"])
    doc_ids = seeds["doc_id"]
    first_indices = np.repeat(run_starts, sizes)
    is_shared = np.repeat(doc_ids[run_starts] < doc_ids[run_starts + sizes - 1], sizes)
    is_hot = np.repeat(np.logical_or.reduceat(seeds["is_crowded"], run_starts), sizes)
    needs_full_comparison = is_hot & (doc_ids == doc_ids[first_indices])
    sources = seeds.take(
        np.where(needs_full_comparison, np.arange(len(seeds)), first_indices)
    )
    hits = np.zeros(len(seeds), _HIT_DTYPE)
    for name, _ in _DOC_KEY_FIELDS + _WINDOW_FIELDS:
        hits[name] = seeds[name]
    hits["first_id"], hits["first_hash"] = sources["doc_id"], sources["text_hash"]
    hits["shift"] = (
        sources["start"] + sources["n_before"] - seeds["start"] - seeds["n_before"]
    )
    hits = hits.compress(needs_full_comparison | (is_shared & _is_aligned(hits)))
    buckets = _assign_buckets(_hash_doc_keys(hits), n_buckets)
    order = np.argsort(buckets)
    return pa.table(_pack_blocks(hits.take(order), buckets[order]))


def _chain_hits(hits: np.ndarray) -> pa.Table:
    """Merge adjacent hits with the same alignment, then split the chains at section boundaries."""
    hits = _sort_records(hits, *DOC_KEY_COLUMNS, "start")
    ends = hits["start"] + hits["n_windows"]
    n_gaps = np.cumsum(hits["start"] > np.roll(ends, 1))
    run_starts, sizes = find_runs(
        n_gaps, *(hits[name] for name, _ in _DOC_KEY_FIELDS + _ALIGNMENT_FIELDS)
    )
    chains = hits.take(run_starts)
    # The bounds are window indices in the source text. A chain may extend past either end of it.
    lower, upper = (
        chains["start"] + chains["shift"],
        ends[run_starts + sizes - 1] + chains["shift"],
    )
    n_sections = (upper - 1) // SECTION_WINDOWS - lower // SECTION_WINDOWS + 1
    sections = concat_ranges(lower // SECTION_WINDOWS, n_sections).astype(np.int32)
    chains, lower, upper = (
        np.repeat(values, n_sections) for values in (chains, lower, upper)
    )
    section_starts = sections * SECTION_WINDOWS
    lower, upper = np.maximum(lower, section_starts), np.minimum(
        upper, section_starts + SECTION_WINDOWS
    )
    return pa.table(
        {
            "doc_id": chains["doc_id"],
            "text_hash": chains["text_hash"],
            "start": lower - chains["shift"],
            "n_windows": upper - lower,
            "first_id": chains["first_id"],
            "first_hash": chains["first_hash"],
            "section": pa.array(sections, mask=(sections < 0) | ~_is_aligned(chains)),
            "offset": lower - section_starts,
        }
    )


def _is_aligned(hits: np.ndarray) -> np.ndarray:
    is_same_doc = (hits["first_id"] == hits["doc_id"]) & (
        hits["first_hash"] == hits["text_hash"]
    )
    return ~is_same_doc | (hits["shift"] != 0)


def _sort_records(records: np.ndarray, *fields: str) -> np.ndarray:
    return records.take(np.lexsort([records[name] for name in reversed(fields)]))


def _hash_doc_keys(records: np.ndarray) -> np.ndarray:
    return mix64((records["doc_id"] ^ records["text_hash"]).view(np.uint64))


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket hashes into equal-width ranges, so that sorting by hash also sorts by bucket."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(n_buckets) >> shift).view(np.int64)


def _pack_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack each run of records with the same bucket into one binary row."""
    run_starts, sizes = find_runs(buckets)
    offsets = lengths_to_offsets(sizes * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    packed = pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)
    return pa.record_batch({"bucket": buckets[run_starts], "records": packed})


def _records(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blocks["records"].to_pylist()), dtype)

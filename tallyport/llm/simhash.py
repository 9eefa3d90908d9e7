"""Group near-duplicate documents by the SimHash of their word shingles (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, explode
from xxhash import xxh64_intdigest

from tallyport.functions.quoting import identifier
from tallyport.llm.buffers import Words, join_word_ranges, concat_ranges
from tallyport.llm.frames import (
    Arrays,
    checkpoint_step,
    limit_arrow_batch_size,
    apply_arrow_udf,
    text_or_empty,
)
from tallyport.llm.pigeonhole import find_spanning_edges
from tallyport.operators.components import connected_components
from tallyport.operators.skew import shuffled, with_group_aggregates

_SEED = 42

# An id takes about 100 bytes in a broadcast, but only a few in Spark's file-based size estimate.
_MAX_BROADCAST_IDS = 250_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bitwise majority of its shingles' XXH64 hashes (seed 42).

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count
    once per occurrence. A text shorter than ``shingle_words`` forms a single shingle. Ties yield a
    0 bit, and a text with no words has fingerprint 0.
    """
    return apply_arrow_udf(partial(_fingerprint_batches, shingle_words), text, "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Null and empty texts have fingerprint 0 and are
    linked like any other. Rows with a null id are included, but never supply a ``component_id``.
    """
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = checkpoint_step(
        limit_arrow_batch_size(docs).select("doc_id", fingerprint_col)
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the search.
    """
    distinct = checkpoint_step(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    members = components.select(
        "parent", explode(array("node", "parent")).alias("fingerprint")
    )
    with_roots = distinct.join(
        shuffled(members.distinct()), "fingerprint", "left"
    ).select("fingerprint", "first_id", coalesce("parent", "fingerprint").alias("root"))
    component_ids = with_group_aggregates(
        shuffled(with_roots), ["root"], F.min("first_id").alias("component_id")
    )
    grouped = fingerprints.join(shuffled(component_ids), "fingerprint")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id are kept or dropped together, and deduplicated by text. Rows with a null
    id are always kept. The ids to drop are broadcast only if there are few enough; otherwise
    ``docs`` is shuffled.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    id_stats = groups.groupBy("doc_id").agg(is_canonical, count("*").alias("n_rows"))
    duplicates = checkpoint_step(id_stats.where("NOT leads OR n_rows > 1"))
    if duplicates.count() > _MAX_BROADCAST_IDS:
        docs = shuffled(docs)
    result = docs.join(duplicates.select("doc_id"), "doc_id", "left_anti")
    if not (repeated_ids := duplicates.where("leads").select("doc_id")).isEmpty():
        deduplicated = docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
        result = result.union(deduplicated)
    return result.select(*map(identifier, docs.columns))


def _fingerprint_batches(shingle_words: int, batches: Arrays) -> Arrays:
    for texts in batches:
        words = Words(pc.ascii_lower(texts))
        n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], n_shingles)
        ends = np.minimum(
            starts + shingle_words, np.repeat(words.offsets[1:], n_shingles)
        )
        shingles = (
            join_word_ranges(words.strings(), starts, ends)
            .cast(pa.binary())
            .to_numpy(False)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(starts)
        )
        yield pa.array(_majority_bits(hashes, n_shingles))


def _majority_bits(hashes: np.ndarray, n_hashes: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, computed from per-byte histograms."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = np.repeat(np.arange(len(n_hashes)) * 256, n_hashes)
    bit_counts = [
        np.bincount(bin_offsets + octet, minlength=256 * len(n_hashes)).reshape(-1, 256)
        @ byte_to_bits
        for octet in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > n_hashes[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )

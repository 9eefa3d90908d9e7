"""Tests that SimHash fingerprints and groups match a brute-force, all-pairs reference."""

import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyport.llm import pigeonhole, queries, simhash
from tallyport.runtime import local_frame, session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_sorted_by_doc_id,
    read_sample_column,
    words_of,
)
from tests.support import assert_rows


def plain_fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints: list[int], max_distance: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_sample_and_edge_case_texts_match_brute_force(spark, sample_tables, tmp_path):
    texts = [
        *read_sample_column(sample_tables, "documents", "text").values(),
        *EDGE_CASE_TEXTS,
        "a b c d",
    ]
    texts += [f"{text} and more" for text in texts[:100]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(plain_fingerprint, texts))
    expected = list(
        zip(
            (f"{value:016x}" for value in fingerprints),
            brute_force_components(fingerprints, 3),
        )
    )
    groups_df = queries.near_duplicate_documents(spark, str(tmp_path))
    assert (
        collect_sorted_by_doc_id(groups_df, "fingerprint", "component_id") == expected
    )
    assert len({component for _, component in expected}) < len(set(fingerprints))


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_chains_dense_clusters_and_skewed_bits_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre, chain = rng.getrandbits(64), [2**63]
    while len(chain) < 12:
        chain.append(flip_bits(chain[-1], max_distance))
    dense = [flip_bits(centre, rng.randrange(5)) for _ in range(900)]
    skewed = [rng.getrandbits(36) for _ in range(2500)]
    near_threshold = [
        flip_bits(value, max_distance + i % 2) for i, value in enumerate(skewed[:400])
    ]
    fingerprints = rng.sample(
        combined := chain + dense + skewed + near_threshold, len(combined)
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = local_frame(
        spark, enumerate(signed), "doc_id long, fingerprint long"
    )
    actual = collect_sorted_by_doc_id(
        simhash.group_fingerprints(fingerprints_df, max_distance), "component_id"
    )
    assert actual == brute_force_components(fingerprints, max_distance)


def test_grouping_avoids_broadcast_despite_small_size_estimates(spark):
    rng = random.Random(0)
    chain = [2 ** (3 * i) - 1 for i in range(12)]
    fingerprints = [*chain, *chain, *(rng.getrandbits(63) for _ in range(500))]
    fingerprints_df = local_frame(
        spark, enumerate(fingerprints), "doc_id long, fingerprint long"
    )
    fail_on_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.maxBroadcastTableSize": 1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, fail_on_broadcast_conf):
        actual = collect_sorted_by_doc_id(
            simhash.group_fingerprints(fingerprints_df), "component_id"
        )
    assert actual == brute_force_components(fingerprints, 3)


def test_threshold_allocation_minimizes_cost_at_full_recall():
    costs = np.random.default_rng(0).lognormal(0, 2, (3, 4, 200)).cumsum(axis=1)
    valid_allocations = [
        t for t in product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    actual = list(map(tuple, pigeonhole.allocate_thresholds(costs).T))
    assert actual == [
        min(
            valid_allocations,
            key=lambda ts: sum(
                query_costs[part, t] for part, t in enumerate(ts) if t >= 0
            ),
        )
        for query_costs in costs.transpose(2, 0, 1)
    ]
    assert len(set(actual)) > 10


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(5000, 64))
    bits[:, ::4] = bits[:, :1]
    partitions = pigeonhole.partition_bits(np.corrcoef(bits.T), 3)
    assert set(range(0, 64, 4)) <= set(partitions[0])
    assert sorted(sum(partitions, [])) == list(range(64))


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A  b c"),
        (7, "other"),
        (8, None),
        (9, ""),
        (None, "a b c"),
    ]
    rows += rows[:3]
    docs_df = local_frame(spark, rows, "doc_id long, text string").selectExpr(
        "*", "0 AS fingerprint"
    )
    expected = [(2, "A  b c", 0), (7, "other", 0), (8, None, 0), (None, "a b c", 0)]
    assert_rows(simhash.drop_near_duplicates(docs_df), expected)

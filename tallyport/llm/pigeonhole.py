"""Link 64-bit values within a Hamming distance using the general pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1. If the thresholds sum to
``max_distance - m + 1``, any two values within ``max_distance`` are within the threshold of some
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are allocated
per value, to search widely in partitions where it is rare and skip those where it is common. The
allocation affects only cost, not recall.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tallyport.llm.frames import Batches, limit_arrow_batch_size
from tallyport.operators.skew import shuffled, splittable_join

N_BITS = 64

# Bits per histogram block within a partition. Blocks are assumed to be independent.
_BLOCK_BITS = 11

# A probe is a shuffled row, and costs about as much as verifying this many candidates.
_PROBE_COST = 100

# Buckets are salted into slices of about this many members to spread verification across tasks.
_SLICE_MEMBERS = 256

_ROWS_PER_BATCH = 200_000


def find_spanning_edges(
    values: DataFrame, max_distance: int, n_parts: int | None = None
) -> DataFrame:
    """Return edges (``node``, ``parent``) spanning the similarity graph of distinct values.

    Every candidate is verified, but each task reduces its matches to a spanning forest, so a dense
    component yields about as many edges as it has nodes. ``n_parts`` affects only cost and defaults
    to the cheapest choice for the number of values. Only fixed-size bit counts are collected to the
    driver, and no table is broadcast.
    """
    values = limit_arrow_batch_size(values.toDF("value"))
    n_values, correlation = _bit_correlation(values)
    parts = partition_bits(
        correlation, n_parts or _choose_partition_count(n_values, max_distance)
    )
    neighbours = _neighbour_counts(values, parts, max_distance)
    probes = values.mapInArrow(
        partial(_generate_probes, parts, neighbours, n_values),
        "part int, key long, value long",
    )
    keys = array(
        *(
            col("value").bitwiseAND(int(_bit_mask(bits).view(np.int64)))
            for bits in parts
        )
    )
    members = values.select("value", posexplode(keys).alias("part", "key"))
    bucket_cols = ["part", "key"]
    slice_counts = members.groupBy(*bucket_cols).agg(
        ceil(count("*") / _SLICE_MEMBERS).alias("n_slices")
    )
    slices = (
        splittable_join(members, shuffled(slice_counts), bucket_cols)
        .groupBy(*bucket_cols, pmod(xxhash64("value"), "n_slices").alias("slice"))
        .agg(collect_list("value").alias("candidates"))
    )
    return (
        splittable_join(probes, shuffled(slice_counts), bucket_cols)
        .withColumn("slice", explode(sequence(lit(0), col("n_slices") - 1)))
        .transform(splittable_join, shuffled(slices), [*bucket_cols, "slice"])
        .select("value", "candidates")
        .mapInArrow(partial(_verify_candidates, max_distance), "node long, parent long")
    )


def partition_bits(correlation: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split the bits into equal-sized partitions, greedily grouping the most correlated bits.

    This confines skew to a few partitions, which common values can then skip.
    """
    abs_correlation = np.abs(correlation)
    unassigned = list(range(len(abs_correlation)))
    parts = []
    for n_remaining in range(n_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // n_remaining):
            scores = abs_correlation[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for each partition and value.

    ``costs`` is indexed by ``[partition, threshold, value]``. A threshold t uses t + 1 of a budget
    of ``max_distance + 1``; -1 costs nothing. In the dynamic programming table, ``min_cost[b]`` is
    the minimum cost of allocating b to the partitions processed so far.
    """
    n_parts, budget, n_values = costs.shape
    min_cost = np.full((budget + 1, n_values), np.inf)
    min_cost[0] = 0
    choices = np.zeros((n_parts, budget + 1, n_values), np.int64)
    for part in range(n_parts):
        part_costs = np.vstack([np.zeros(n_values), costs[part]])
        for total in range(budget, 0, -1):
            options = min_cost[total::-1] + part_costs[: total + 1]
            choices[part, total], min_cost[total] = options.argmin(axis=0), options.min(
                axis=0
            )
    remaining = np.full(n_values, budget)
    allocated = np.zeros((n_parts, n_values), np.int64)
    for part in reversed(range(n_parts)):
        allocated[part] = choices[part, remaining, np.arange(n_values)]
        remaining -= allocated[part]
    return allocated - 1


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(comb(n_bits, distance) for distance in range(radius + 1))


def _choose_partition_count(n_values: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer partitions need more probes, but their longer keys keep buckets small. The count stays
    below the threshold budget, as beyond that each bucket would hold a fixed fraction of the values.
    """

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        budgets = map(len, np.array_split(range(max_distance + 1), n_parts))
        n_probes = sum(_hamming_ball_size(width, budget - 1) for budget in budgets)
        return n_probes * (_PROBE_COST + n_values / 2**width)

    return min(range(1, max(max_distance, 2) + 1), key=estimate_cost)


def _to_uint64(values: pa.Array) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _bit_matrix(values: np.ndarray) -> np.ndarray:
    octets = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little")


def _bit_mask(bits: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _block_codes(matrix: np.ndarray, bits: Sequence[int]) -> list[np.ndarray]:
    """Encode each value's bits as one integer per block of the partition."""
    blocks = (bits[i : i + _BLOCK_BITS] for i in range(0, len(bits), _BLOCK_BITS))
    return [matrix[:, block] @ (1 << np.arange(len(block))) for block in blocks]


def _aggregate_bit_counts(values: DataFrame, count_batch) -> np.ndarray:
    """Apply ``count_batch`` to each batch's bit matrix and sum the fixed-size results."""
    total = count_batch(np.zeros((0, N_BITS), np.uint8)).astype(np.int64)
    shape = total.shape

    def accumulate_counts(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            counts += count_batch(_bit_matrix(_to_uint64(batch["value"]))).astype(
                np.int64
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    sums = (
        values.mapInArrow(accumulate_counts, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _bit_correlation(values: DataFrame) -> tuple[int, np.ndarray]:
    """Return the value count and the bit correlation matrix, with 0 for constant bits."""

    def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([matrix, np.ones(len(matrix))])
        return augmented.T @ augmented

    sums = _aggregate_bit_counts(values, compute_gram_matrix)
    n_values = int(sums[-1, -1])
    moments = sums / max(n_values, 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return n_values, covariance / np.outer(stddev, stddev)


def _neighbour_counts(
    values: DataFrame, parts: Sequence[Sequence[int]], max_distance: int
) -> np.ndarray:
    """Count values by Hamming distance from each code, indexed by ``[block, distance, code]``."""

    def compute_histograms(matrix: np.ndarray) -> np.ndarray:
        codes = (code for bits in parts for code in _block_codes(matrix, bits))
        return np.array([np.bincount(code, minlength=2**_BLOCK_BITS) for code in codes])

    exact_counts = _aggregate_bit_counts(values, compute_histograms)
    counts = np.zeros((len(exact_counts), max_distance + 1, 2**_BLOCK_BITS))
    counts[:, 0] = exact_counts
    for bit in range(_BLOCK_BITS):
        counts[:, 1:] += counts[:, :-1, np.arange(2**_BLOCK_BITS) ^ (1 << bit)]
    return counts


def _estimate_costs(
    values: np.ndarray,
    parts: Sequence[Sequence[int]],
    neighbours: np.ndarray,
    n_values: int,
) -> np.ndarray:
    """Return expected candidates plus probe cost, indexed by ``[partition, threshold, value]``."""
    matrix = _bit_matrix(values)
    blocks = iter(neighbours)
    costs = []
    distances = range(neighbours.shape[1])
    for bits in parts:
        distance_counts, *other_blocks = (
            next(blocks)[:, code] for code in _block_codes(matrix, bits)
        )
        for counts in other_blocks:
            convolved = [
                (distance_counts[: d + 1] * counts[d::-1]).sum(axis=0)
                for d in distances
            ]
            distance_counts = np.array(convolved) / n_values
        n_probes = np.array(
            [[_hamming_ball_size(len(bits), d)] for d in distances], float
        )
        costs.append(distance_counts.cumsum(axis=0) + _PROBE_COST * n_probes)
    return np.array(costs)


def _generate_probes(
    parts: Sequence[Sequence[int]],
    neighbours: np.ndarray,
    n_values: int,
    batches: Batches,
) -> Batches:
    """For each value and partition, yield all keys within the threshold of the value's key."""
    for batch in batches:
        values = _to_uint64(batch["value"])
        thresholds = allocate_thresholds(
            _estimate_costs(values, parts, neighbours, n_values)
        )
        for part, bits in enumerate(parts):
            for distance in range(thresholds[part].max(initial=-1) + 1):
                yield from _keys_at_distance(
                    values[thresholds[part] >= distance], part, bits, distance
                )


def _keys_at_distance(
    values: np.ndarray, part: int, bits: Sequence[int], distance: int
) -> Iterator[pa.RecordBatch]:
    flip_masks = np.array(
        [_bit_mask(flipped) for flipped in combinations(bits, distance)], np.uint64
    )
    for chunk in np.array_split(
        values, len(values) * len(flip_masks) // _ROWS_PER_BATCH + 1
    ):
        keys = ((chunk & _bit_mask(bits))[:, None] ^ flip_masks).ravel().view(np.int64)
        probe_values = np.repeat(chunk, len(flip_masks)).view(np.int64)
        parts = np.full(len(keys), part, np.int32)
        yield pa.record_batch({"part": parts, "key": keys, "value": probe_values})


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        candidates = batch["candidates"].flatten().to_numpy()
        values = np.repeat(
            batch["value"].to_numpy(), batch["candidates"].value_lengths().to_numpy()
        )
        distances = np.bitwise_count((values ^ candidates).view(np.uint64))
        is_match = (distances <= max_distance) & (candidates < values)
        yield _spanning_forest(values[is_match], candidates[is_match])


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})

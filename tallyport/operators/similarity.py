"""Find delivered files that are exact duplicates, near duplicates, or connected by shared lines.

The input has ``object_key``, ``line_no`` and ``line``. Whole lines are hashed map-side, so their
text is never shuffled, and no step needs all of a file's lines in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    log2,
    pmod,
    row_number,
    xxhash64,
)

from tallyport.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from tallyport.operators.components import connected_components
from tallyport.operators.duplicates import count_duplicates_by_file
from tallyport.operators.skew import (
    salted_join,
    with_salt_slices,
    splittable_join,
    with_group_aggregates,
)
from tallyport.runtime import materialize
from tallyport.steps import Steps

_LINES_PER_BLOCK = 65_536

# Blocks with a similar document frequency are hashed into this many tiers.
_TIERS_PER_LEVEL = 64


def _multiset_digest(hash_exprs: Iterable[str]) -> Column:
    """Aggregate hashes into an order-independent digest, summing 21-bit chunks to avoid overflow."""
    sums = (
        f"sum(shiftright({h}, {shift}) & {2**21 - 1})"
        for h in hash_exprs
        for shift in (0, 21, 42)
    )
    return expr(f"concat_ws(' ', {', '.join(f'hex({sum_expr})' for sum_expr in sums)})")


def twin_files(lines: DataFrame) -> DataFrame:
    """Find files with the same multiset of lines, and flag whether the line order also matches."""
    return _find_identical_files(
        lines.select("object_key", "line_no", *fingerprint(["line"]))
    )


def _find_identical_files(hashed_lines: DataFrame) -> DataFrame:
    """Compare duplicates in one pass if their line numbers match; renumber and recheck the rest."""
    file_digests = hashed_lines.groupBy("object_key").agg(
        count("*").alias("n_lines"),
        _multiset_digest(FINGERPRINT_COLUMNS).alias("content"),
        _multiset_digest(["xxhash64(line_no)"]).alias("numbers"),
        _multiset_digest(
            f"xxhash64({column}, line_no)" for column in FINGERPRINT_COLUMNS
        ).alias("sequence"),
    )
    grouped = with_group_aggregates(
        materialize(file_digests),
        ["content", "n_lines"],
        count("*").alias("n_copies"),
        expr("min(struct(object_key, sequence)) AS original"),
        expr("min(numbers) = max(numbers) AS numbered_alike"),
    )
    duplicates = materialize(
        grouped.where("n_copies > 1").selectExpr(
            "object_key",
            "original.object_key AS group_key",
            "n_copies",
            "n_lines",
            "if(numbered_alike, sequence = original.sequence, NULL) AS same_order",
        )
    )
    unresolved = duplicates.where("same_order IS NULL")
    if unresolved.isEmpty():
        return duplicates
    return duplicates.where("same_order IS NOT NULL").union(
        _find_identical_files(_renumber_lines(hashed_lines, unresolved))
    )


def _renumber_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Renumber the given files' lines from 1, using per-block row numbers plus block offsets."""
    blocks = lines.withColumn("block", expr(f"line_no DIV {_LINES_PER_BLOCK}"))
    running_count = F.sum("count").over(
        Window.partitionBy("object_key").orderBy("block")
    )
    offsets = (
        blocks.groupBy("object_key", "block")
        .count()
        .join(files, "object_key")
        .select("object_key", "block", (running_count - col("count")).alias("n_before"))
    )
    row_in_block = row_number().over(
        Window.partitionBy("object_key", "block").orderBy("line_no")
    )
    with_offsets = blocks.join(offsets, ["object_key", "block"])
    return with_offsets.withColumn("line_no", col("n_before") + row_in_block).select(
        *lines.columns
    )


def similar_files(lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find all file pairs whose sets of non-empty lines have Jaccard similarity >= ``threshold``.

    Files with identical sets are deduplicated before comparison. Candidate pairs are generated
    from the rarest lines, so a header common to all files yields none, and are then scored exactly.
    """
    files, blocks = build_contents_and_blocks(lines)
    other_blocks = blocks.selectExpr("content AS other", "block")
    pairs = (
        find_candidate_pairs(blocks, threshold)
        .join(blocks.select("content", "block", "n_lines"), "content")
        .join(other_blocks, ["other", "block"])
        .groupBy("content", "other", "sizes")
        .agg(expr("sum(n_lines) / (sizes - sum(n_lines)) AS similarity"))
        .where(col("similarity") >= threshold)
        .drop("sizes")
    )
    salted_files = with_salt_slices(
        files.select("object_key", "content"), "content", "object_key"
    )
    slice_counts = salted_files.select("content", "n_members", "n_slices").distinct()
    matches = (
        pairs.join(slice_counts, "content")
        .unionByName(
            slice_counts.where("n_members > 1").selectExpr(
                "*", "content other", "1D similarity"
            )
        )
        .join(files.selectExpr("content AS other", "object_key AS other_key"), "other")
    )
    return (
        salted_join(
            matches, salted_files.select("content", "slice", "object_key"), "content"
        )
        .where("content != other OR object_key < other_key")
        .selectExpr(
            "least(object_key, other_key) AS file_a",
            "greatest(object_key, other_key) AS file_b",
            "similarity",
        )
    )


def build_contents_and_blocks(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each file's ``content`` digest, and each distinct content's ``size`` and line blocks.

    A ``block`` groups the ``n_lines`` lines that occur in exactly the same ``n_holders`` contents,
    so a million lines shared by two files collapse to one row per file.
    """
    hashed_lines = lines.where("line != ''").select(
        "object_key", *fingerprint(["line"])
    )
    steps = Steps()
    hashed_lines = steps.advance(hashed_lines.distinct())
    files = steps.advance(
        hashed_lines.groupBy("object_key").agg(
            _multiset_digest(FINGERPRINT_COLUMNS).alias("content"),
            count("*").alias("size"),
        ),
        keep=[hashed_lines],
    )
    canonical_files = files.groupBy("content", "size").agg(
        F.min("object_key").alias("object_key")
    )
    canonical_lines = splittable_join(
        hashed_lines, canonical_files.select("object_key"), ["object_key"]
    )
    file_hash_cols = dict(zip(("holder_a", "holder_b"), fingerprint(["object_key"])))
    aggregates = (
        _multiset_digest(file_hash_cols).alias("block"),
        count("*").alias("n_holders"),
    )
    blocks = (
        with_group_aggregates(
            count_duplicates_by_file(canonical_lines).withColumns(file_hash_cols),
            FINGERPRINT_COLUMNS,
            *aggregates,
        )
        .groupBy("object_key", "block", "n_holders")
        .agg(count("*").alias("n_lines"))
        .join(canonical_files, "object_key")
    )
    return files, steps.advance(blocks.drop("object_key"), keep=[files])


def find_candidate_pairs(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return ``content``, ``other`` and their summed ``sizes`` for pairs that may meet the threshold.

    Blocks are ordered in tiers, rarest first. A qualifying pair shares at least ``threshold`` of
    each side's lines, so both have that many remaining from the first tier in which they overlap.
    This is the prefix filter of Bayardo et al. (2007), which has no false negatives.
    """
    frequency_level = ceil(log2("n_holders"))
    tiered_blocks = blocks.withColumn(
        "tier",
        frequency_level * _TIERS_PER_LEVEL + pmod(xxhash64("block"), _TIERS_PER_LEVEL),
    )
    tier_desc_window = Window.partitionBy("content").orderBy(desc("tier"))
    prefix_tiers = (
        tiered_blocks.groupBy("content", "size", "tier")
        .agg(F.sum(F.sum("n_lines")).over(tier_desc_window).alias("n_left"))
        .where(col("n_left") / col("size") >= threshold)
    )
    prefix_blocks = tiered_blocks.join(prefix_tiers, ["content", "tier"], "left_semi")
    salted_blocks = materialize(
        with_salt_slices(
            prefix_blocks.select("block", "content", "size"), "block", "content"
        )
    )
    other_blocks = salted_blocks.selectExpr(
        "block", "slice", "content AS other", "size AS other_size"
    )
    return (
        salted_join(salted_blocks, other_blocks, "block")
        .where("content < other")
        .where(
            expr("least(size, other_size) / greatest(size, other_size)") >= threshold
        )
        .selectExpr("content", "other", "size + other_size AS sizes")
        .distinct()
    )


def overlap_groups(lines: DataFrame) -> DataFrame:
    """Group files that share a non-empty line into connected components.

    Each line links its files only to the one with the lowest key, so a line that appears in every
    file adds one edge per file rather than one per pair.
    """
    occurrences = lines.where("line != ''").select("object_key", *fingerprint(["line"]))
    aggregates = (F.min("object_key").alias("parent"), count("*").alias("n_files"))
    edges = materialize(
        with_group_aggregates(
            count_duplicates_by_file(occurrences), FINGERPRINT_COLUMNS, *aggregates
        )
        .where("n_files > 1")
        .groupBy(col("object_key").alias("node"), "parent")
        .agg(count("*").alias("n_shared"))
    )
    roots = connected_components(edges.where("parent < node").select("node", "parent"))
    members = (
        edges.groupBy("node")
        .agg(F.sum("n_shared").alias("n_shared"))
        .join(roots, "node", "left")
        .selectExpr(
            "node AS object_key", "coalesce(parent, node) AS group_key", "n_shared"
        )
    )
    with_group_size = with_group_aggregates(
        members, ["group_key"], count("*").alias("n_files")
    )
    return with_group_size.select("object_key", "group_key", "n_files", "n_shared")

"""Tests comparing file similarity matching with brute-force results on synthetic files."""

import random
from itertools import combinations, pairwise

from tallyport.operators import similarity, skew
from tallyport.operators.components import connected_components
from tallyport.queries import files as jobs
from tallyport.runtime import local_frame
from tallyport.sources.bucket import LINE_SCHEMA
from tests.support import assert_rows, run_sql


def make_lines_df(spark, files, step=lambda key: 1):
    rows = [
        (key, index * step(key), str(line))
        for key, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return local_frame(spark, rows, LINE_SCHEMA)


def assert_matches_brute_force(pairs_df, files):
    line_sets = {key: set(map(str, lines)) - {""} for key, lines in files.items()}
    jaccard_scores = {
        (a, b): len(line_sets[a] & line_sets[b]) / len(line_sets[a] | line_sets[b])
        for a, b in combinations(sorted(filter(line_sets.get, line_sets)), 2)
    }
    assert any(0.8 <= score < 1 for score in jaccard_scores.values())
    assert_rows(
        pairs_df,
        [(*pair, score) for pair, score in jaccard_scores.items() if score >= 0.8],
    )


def test_finds_near_duplicate_files_in_sample_data(spark, sample_tables):
    files = run_sql(
        sample_tables, "SELECT object_key, list(line) FROM feed_lines GROUP BY ALL"
    )
    pairs_df = jobs.near_duplicate_files(spark, sample_tables)
    assert_matches_brute_force(pairs_df, dict(files.fetchall()))


def test_similar_files_handles_many_duplicates_and_mixed_file_sizes(spark, monkeypatch):
    monkeypatch.setattr(skew, "_SLICE_MEMBERS", 4)
    files = {f"copy {n}": ["header", *range(30), *[7] * n, ""] for n in range(25)}
    files |= {f"cut {n}": ["header", *range(n, 30)] for n in range(1, 20)}
    files |= {f"tiny {n}": ["header", f"own {n}"] for n in range(20)}
    files |= {
        "long": range(9000),
        "long and cut": range(8000),
        "blank": [""],
        "also blank": [""],
    }
    assert_matches_brute_force(
        similarity.similar_files(make_lines_df(spark, files)), files
    )


def test_shared_header_does_not_generate_candidate_pairs(spark):
    files = {f"lone {n}": ["header", f"own {n}"] for n in range(10_000)}
    files |= {
        f"chained {n}": ["header", f"link {n}", f"link {n + 1}"] for n in range(10_000)
    }
    _, blocks_df = similarity.build_contents_and_blocks(make_lines_df(spark, files))
    assert similarity.find_candidate_pairs(blocks_df, 0.8).count() < 10_000


def test_duplicate_files_match_on_line_multiset_regardless_of_line_numbers(spark):
    files = {
        "a": "xxyz",
        "sparse": "xxyz",
        "shuffled": "xyxz",
        "more y": "xyyz",
        "set": "xyz",
    }
    lines_df = make_lines_df(
        spark, files, step=lambda key: 40_000 if key == "sparse" else 1
    )
    expected = [
        (key, "a", 3, 4, key != "shuffled") for key in ("a", "sparse", "shuffled")
    ]
    assert_rows(similarity.twin_files(lines_df), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    groups = [
        range(200),
        rng.sample(range(200, 300), 100),
        range(300, 400),
        range(400, 450),
    ]
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *((399, n) for n in range(300, 399)),
    ]
    edges += [*pairwise(groups[3]), *(rng.sample(groups[3], 2) for _ in range(200))]
    edges_df = local_frame(
        spark, [(max(e), min(e)) for e in edges], "node int, parent int"
    )
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert_rows(connected_components(edges_df), expected)

"""Tests that license notices are detected at any offset and agree with a brute-force scan."""

import random

import pytest

from tallyport.llm import licenses, queries
from tallyport.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.support import documents, collect_sorted_by_doc_id, read_sample_column

SAMPLE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "Released under the MIT License",
}


def random_words(rng: random.Random, n: int) -> list[str]:
    return [f"f{rng.randrange(10**6)}" for _ in range(n)]


def test_detects_licenses_in_sample(spark, sample_tables):
    texts = read_sample_column(sample_tables, "documents", "text")
    expected = [
        ",".join(
            name for name, notice in SAMPLE_NOTICES.items() if notice in texts[doc_id]
        )
        for doc_id in sorted(texts)
    ]
    assert (
        collect_sorted_by_doc_id(
            queries.document_licenses(spark, sample_tables), "licenses"
        )
        == expected
    )
    assert set(expected) > set(SAMPLE_NOTICES)


def test_identifies_each_template_at_any_offset(spark):
    rng = random.Random(0)
    cases = [(template, offset) for template in TEMPLATES for offset in (0, 5, 11, 40)]
    texts = [
        " ".join(
            [
                *random_words(rng, offset),
                f"“{template.text.upper()}”",
                *random_words(rng, offset),
            ]
        )
        for template, offset in cases
    ]
    actual = collect_sorted_by_doc_id(
        licenses.scan_licenses(documents(spark, texts)), "notices"
    )
    assert [
        [(n.license_id, n.start, n.containment) for n in notices] for notices in actual
    ] == [[(template.license_id, offset, 1.0)] for template, offset in cases]


@pytest.mark.parametrize("max_broadcast_words", [0, licenses.MAX_BROADCAST_WORDS])
def test_edited_notices_match_by_exact_containment(spark, max_broadcast_words):
    def build_shingles(words):
        return set(zip(*(words[i:] for i in range(5))))

    rng = random.Random(1)
    template_words = random_words(rng, 84)
    variants = [
        [w if rng.random() > 0.04 else "x" for w in template_words] for _ in range(80)
    ]
    texts = [
        " ".join(random_words(rng, i) + words + random_words(rng, 9))
        for i, words in enumerate(variants)
    ]
    containment_scores = [
        len(build_shingles(words) & build_shingles(template_words)) / 80
        for words in variants
    ]
    scanned_df = licenses.scan_licenses(
        documents(spark, texts),
        [LicenseTemplate("Made-Up", "restricted", " ".join(template_words))],
        max_broadcast_words=max_broadcast_words,
    )
    actual = [
        [notice.containment for notice in row]
        for row in collect_sorted_by_doc_id(scanned_df, "notices")
    ]
    assert actual == [[score] if score >= 0.8 else [] for score in containment_scores]
    assert 10 < sum(map(bool, actual)) < 70


def test_reports_non_overlapping_notices_and_ignores_near_misses(spark):
    texts = [
        "All rights reserved. Released under the MIT License. All rights reserved.",
        "all rights are reserved under the MIT rules",
    ]
    actual = collect_sorted_by_doc_id(
        licenses.scan_licenses(documents(spark, texts)), "notices"
    )
    assert [[(n.start, n.end) for n in notices] for notices in actual] == [
        [(0, 3), (3, 8), (8, 11)],
        [],
    ]


def test_reports_every_occurrence_of_repeated_notice(spark):
    scanned_df = licenses.scan_licenses(
        documents(spark, ["All rights reserved.\n" * 5000])
    )
    (notices,) = collect_sorted_by_doc_id(scanned_df, "notices")
    assert [notice.start for notice in notices] == list(range(0, 15_000, 3))


@pytest.mark.parametrize("similarity", [1 / 16, 0.3, 0.8])
def test_lsh_banding_meets_target_recall_with_fewest_bands(similarity):
    banding = licenses.choose_banding(similarity, 0.999)
    assert banding.collision_chance(similarity) >= 0.999
    assert (
        banding._replace(n_bands=banding.n_bands - 1).collision_chance(similarity)
        < 0.999
    )

"""Test token counts and token IDs against the reference tokenizer libraries."""

import hashlib
import json
import random
import struct

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyport.llm import byte_bpe, queries, token_counts
from tallyport.runtime import local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    read_sample_column,
)
from tests.support import assert_rows, physical_plan

# Includes letters added in recent Unicode versions and characters only Python treats as whitespace.
ALPHABET = [*"aaabeést  \n\t'.!1٣日🙂՘\x1c\x85 ", "'ll", "the", "<|endoftext|>"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(ALPHABET, k=rng.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def rules():
    return token_counts.read_merge_rules(queries.tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(ranks):
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_counts_match_reference_on_edge_case_and_random_texts(
    spark, tokenizer, rules
):
    texts = [*EDGE_CASE_TEXTS, *random_texts(3000)]
    counts_df = token_counts.count_tokens(documents(spark, texts), rules, limit=6)
    lengths = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    expected = [
        (len((text or "").encode()), n, n > 6) for text, n in zip(texts, lengths)
    ]
    assert (
        collect_sorted_by_doc_id(counts_df, "n_bytes", "n_tokens", "over_limit")
        == expected
    )
    assert "Exchange" not in physical_plan(counts_df)


def test_token_counts_match_reference_on_sample_data(spark, sample_tables, tokenizer):
    expected = [
        (doc_id, len(text.encode()), n := len(tokenizer.encode(text)), n > 1024)
        for doc_id, text in read_sample_column(
            sample_tables, "documents", "text"
        ).items()
    ]
    assert_rows(queries.document_token_counts(spark, sample_tables), expected)


def test_merges_apply_by_rank_then_left_to_right(spark, tmp_path):
    spec = {
        "normalizer": None,
        "added_tokens": [],
        "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False},
        "model": {"type": "BPE", "merges": ["b c", "a b", "ab c", "a a", "aa a"]},
    }
    (tmp_path / "tiny.json").write_text(json.dumps(spec))
    merge_rules = token_counts.read_merge_rules(str(tmp_path / "tiny.json"))
    counts_df = token_counts.count_tokens(
        documents(spark, ["abc", "ab", "aaa", "aaaaa"]), merge_rules
    )
    assert collect_sorted_by_doc_id(counts_df, "n_tokens") == [2, 1, 1, 2]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        token_counts.read_merge_rules(queries.tokenizer_file("word_bpe_49k.json"))


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.sampled_from(ALPHABET)).map("".join), st.integers(1, 12))
def test_segmenting_preserves_pretokenization(text, size):
    pretokenize = regex.compile(byte_bpe.SPLIT_PATTERN).findall
    assert [
        p
        for segment in byte_bpe.split_segments(text, size)
        for p in pretokenize(segment)
    ] == pretokenize(text)


@pytest.mark.parametrize("segment_chars", [7, 50_000])
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, encoding, segment_chars):
    texts = [*EDGE_CASE_TEXTS, *random_texts(500)]
    encoded_df = byte_bpe.encode(
        documents(spark, texts), ranks, segment_chars=segment_chars
    )
    expected = [
        (encoding.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert (
        collect_sorted_by_doc_id(
            byte_bpe.decode(encoded_df, ranks), "token_ids", "decoded"
        )
        == expected
    )


def test_long_character_runs_round_trip(spark, ranks):
    texts = ["a" + " " * 1_200_000 + "b", "z" * 1_200_000]
    decoded_df = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), ranks), ranks)
    assert decoded_df.where("decoded = CAST(text AS BINARY)").count() == 2


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, ranks):
    token_id_lists = [[ranks[b"\xe6"]], None, [], [10**6], [-5], [ranks[b"a"], None]]
    encoded_df = local_frame(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = collect_sorted_by_doc_id(byte_bpe.decode(encoded_df, ranks), "decoded")
    assert decoded == [b"\xe6", b"", b"", None, None, None]


def test_digests_match_reference_on_sample_data(spark, sample_tables, encoding):
    def compute_count_and_digests(text):
        ids = encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (packed, text.encode())
        )

    texts = read_sample_column(sample_tables, "documents", "text")
    expected = [
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in texts.items()
    ]
    assert_rows(queries.encoded_documents(spark, sample_tables), expected)

"""Byte-level BPE encoding and decoding using tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from tallyport.llm.buffers import to_list_array, to_struct_array, lengths_to_offsets
from tallyport.llm.frames import (
    Arrays,
    limit_arrow_batch_size,
    apply_arrow_udf,
    valid_utf8_text,
    with_struct_fields,
)

Ranks = dict[bytes, int]

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Whitespace never follows non-whitespace within a pre-token, so it is safe to split there.
_NEXT_BOUNDARY_RE = regex.compile(r"\S\s")
_LAST_BOUNDARY_RE = regex.compile(r"\S\s", regex.REVERSE)
_WHITESPACE_PIECE_RE = regex.compile(r"\s+(?!\S)")

_SEGMENT_CHARS = 50_000


def read_ranks(path: str) -> Ranks:
    """Read a rank file with one Base64-encoded token and its ID per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    column: str = "text",
    segment_chars: int = _SEGMENT_CHARS,
) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation. Null or empty text yields no tokens.

    Special tokens are treated as ordinary text. Long texts are passed to tiktoken in segments of
    about ``segment_chars`` characters, which bounds memory usage without changing the IDs.
    """
    batch_fn = partial(_encode_batches, ranks, segment_chars)
    token_ids = apply_arrow_udf(batch_fn, valid_utf8_text(column), "array<int>")
    return limit_arrow_batch_size(docs).withColumn("token_ids", token_ids)


def decode(df: DataFrame, ranks: Ranks, column: str = "token_ids") -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column. Partial sequences may not be valid UTF-8.

    A null list decodes to empty bytes. A list containing a null or unknown ID decodes to null.
    """
    decoded = apply_arrow_udf(partial(_decode_batches, ranks), column, "binary")
    return limit_arrow_batch_size(df).withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame,
    ranks: Ranks,
    column: str = "text",
    segment_chars: int = _SEGMENT_CHARS,
) -> DataFrame:
    """Encode and then decode, using one Python worker per task instead of two.

    Also adds ``packed_ids``: the token IDs as little-endian uint32, as stored in training shards.
    """
    batch_fn = partial(_round_trip_batches, ranks, segment_chars)
    result_schema = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_struct_fields(
        limit_arrow_batch_size(docs),
        apply_arrow_udf(batch_fn, valid_utf8_text(column), result_schema),
    )


def split_segments(text: str, size: int) -> Iterator[str]:
    """Split text at pre-token boundaries. Segments exceed ``size`` only if no safe split exists."""
    start = 0
    while len(text) - start > size:
        if whitespace := _WHITESPACE_PIECE_RE.match(text, start):
            end = whitespace.end()
        else:
            boundary = _LAST_BOUNDARY_RE.search(
                text, start, start + size
            ) or _NEXT_BOUNDARY_RE.search(text, start)
            end = boundary.start() + 1 if boundary else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


class _Codec:
    """A per-task tokenizer that encodes and decodes Arrow arrays."""

    def __init__(self, ranks: Ranks):
        build_encoding = partial(
            tiktoken.Encoding, "local", mergeable_ranks=ranks, special_tokens={}
        )
        # The split pattern overflows tiktoken's stack on very long whitespace runs. Such a run
        # is a single pre-token, so it needs no splitting.
        self._splitting = build_encoding(pat_str=SPLIT_PATTERN)
        self._whole = build_encoding(pat_str=r"\s+")

    def encode(self, texts: pa.StringArray, segment_chars: int) -> pa.ListArray:
        id_lists = [
            np.concatenate(
                [
                    self._ids_of(segment)
                    for segment in split_segments(text, segment_chars)
                ]
            )
            for text in texts.to_pylist()
        ]
        return to_list_array(
            np.concatenate(id_lists).astype(np.int32), [len(ids) for ids in id_lists]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        return pa.array(
            [self._bytes_of(ids) for ids in _iter_id_arrays(id_lists)], pa.binary()
        )

    def _ids_of(self, segment: str) -> np.ndarray:
        encoding = (
            self._whole if _WHITESPACE_PIECE_RE.fullmatch(segment) else self._splitting
        )
        return encoding.encode_to_numpy(segment, disallowed_special=())

    def _bytes_of(self, ids: np.ndarray) -> bytes | None:
        try:
            return self._splitting.decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None


def _encode_batches(ranks: Ranks, segment_chars: int, batches: Arrays) -> Arrays:
    return map(partial(_Codec(ranks).encode, segment_chars=segment_chars), batches)


def _decode_batches(ranks: Ranks, batches: Arrays) -> Arrays:
    return map(_Codec(ranks).decode, batches)


def _round_trip_batches(ranks: Ranks, segment_chars: int, batches: Arrays) -> Arrays:
    codec = _Codec(ranks)
    for texts in batches:
        id_lists = codec.encode(texts, segment_chars)
        packed_ids = pa.array(
            [ids.astype("<u4").tobytes() for ids in _iter_id_arrays(id_lists)],
            pa.binary(),
        )
        yield to_struct_array(
            token_ids=id_lists, packed_ids=packed_ids, decoded=codec.decode(id_lists)
        )


def _iter_id_arrays(id_lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each token ID list as a NumPy array, replacing null IDs with -1."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return (ids[start:end] for start, end in pairwise(offsets))

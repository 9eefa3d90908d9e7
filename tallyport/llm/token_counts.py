"""Count BPE tokens without materializing them, to size a corpus or find texts over a limit."""

from __future__ import annotations

import json
import re
import string
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, struct
from tokenizers.pre_tokenizers import ByteLevel

from tallyport.llm.frames import (
    Arrays,
    limit_arrow_batch_size,
    apply_arrow_udf,
    valid_utf8_text,
    with_struct_fields,
)

# A run is whitespace plus the non-whitespace characters after it. Pre-tokens never span two runs.
# Python treats U+001C to U+001F as whitespace, but the tokenizer does not.
_RUN_RE = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]++|\s++")

# Per-task cache limits: the number of entries, and the length of a cached run in characters.
_MAX_CACHED_RUNS = 600_000
_MAX_CACHED_RUN_LENGTH = 40

_NO_MERGE = -1


class MergeRules(NamedTuple):
    """BPE ``merges`` as (left, right, result), ordered by rank. Symbols 0 to 255 are raw bytes."""

    merges: list[tuple[int, int, int]]
    special_strings: list[str]


def read_merge_rules(path: str) -> MergeRules:
    """Load byte-level BPE rules from a ``tokenizers`` JSON file, rejecting other tokenizer types."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    symbols = {char: byte for byte, char in enumerate(_byte_alphabet())}
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    for left, right in pairs:
        symbols.setdefault(left + right, len(symbols))
    merges = [
        (symbols[left], symbols[right], symbols[left + right]) for left, right in pairs
    ]
    return MergeRules(merges, [token["content"] for token in added_tokens])


def count_tokens(
    docs: DataFrame, rules: MergeRules, limit: int = 1024, column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for each text, without truncation.

    Special tokens in the text count as one token each, and none are added. Null and empty texts
    have zero tokens. Requires no shuffle and takes O(n log n) time for a word of n bytes.
    """
    text = valid_utf8_text(column)
    n_tokens = apply_arrow_udf(partial(_count_batches, rules), text, "long")
    sizes = struct(
        octet_length(text).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    counted = with_struct_fields(limit_arrow_batch_size(docs), sizes)
    return counted.withColumn("over_limit", col("n_tokens") > limit)


def _count_batches(rules: MergeRules, batches: Arrays) -> Arrays:
    count_run = _TokenCountCache(rules).__getitem__
    longest_first = sorted(rules.special_strings, key=len, reverse=True)
    special_token_re = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count_text(text: str) -> int:
        parts = special_token_re.split(text)
        return (
            len(parts)
            - 1
            + sum(sum(map(count_run, _RUN_RE.findall(part))) for part in parts)
        )

    for texts in batches:
        yield pa.array([count_text(text) for text in texts.to_pylist()], pa.int64())


class _TokenCountCache(dict):
    """Cache of token counts per run of text, computed on first lookup."""

    def __init__(self, rules: MergeRules):
        # Merge ranks indexed as [left][right]. The last entry is for the end sentinel.
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(256 + len(rules.merges) + 1)
        ]
        for rank, (left, right, _) in enumerate(rules.merges):
            self._ranks[left][right] = rank
        self._results = [result for _, _, result in rules.merges]
        # Use the library's pre-tokenizer, since what counts as a letter varies by Unicode version.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __missing__(self, run: str) -> int:
        word = run.rstrip(string.punctuation)
        if word.removeprefix(" ").isalpha():
            pre_tokens = [run] if word == run else [word, run[len(word) :]]
        else:
            pre_tokens = [run[start:end] for _, (start, end) in self._split(run)]
        if len(pre_tokens) == 1:
            symbols = run.encode()
            count = len(symbols) - self._count_merges(symbols)
        else:
            count = sum(map(self.__getitem__, pre_tokens))
        if len(self) >= _MAX_CACHED_RUNS:
            self.clear()
        if len(run) <= _MAX_CACHED_RUN_LENGTH:
            self[run] = count
        return count

    def _count_merges(self, pre_token: bytes) -> int:
        """Apply all BPE merges, lowest rank first and leftmost on ties, and return their count.

        Symbols form a doubly linked list with a sentinel at both ends. Each heap entry packs a rank
        and a position into one integer. Entries that no longer match ``pair_ranks`` are stale and
        are skipped.
        """
        ranks = self._ranks
        results = self._results
        size = len(pre_token)
        symbols = [*pre_token, -1]
        pair_ranks = [_NO_MERGE] * (size + 1)
        heap = []
        prev_pos = [*range(-1, size)]
        next_pos = [*range(1, size + 1)]
        for pos in range(size - 1):
            pair_ranks[pos] = rank = ranks[symbols[pos]].get(
                symbols[pos + 1], _NO_MERGE
            )
            if rank != _NO_MERGE:
                heap.append(rank * size + pos)
        heapify(heap)
        n_merges = 0
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if pair_ranks[pos] != rank:
                continue
            n_merges += 1
            left, removed = prev_pos[pos], next_pos[pos]
            symbols[pos] = merged = results[rank]
            next_pos[pos] = right = next_pos[removed]
            prev_pos[right], pair_ranks[removed] = pos, _NO_MERGE
            pair_ranks[left] = rank = ranks[symbols[left]].get(merged, _NO_MERGE)
            if rank != _NO_MERGE:
                heappush(heap, rank * size + left)
            pair_ranks[pos] = rank = ranks[merged].get(symbols[right], _NO_MERGE)
            if rank != _NO_MERGE:
                heappush(heap, rank * size + pos)
        return n_merges


def _byte_alphabet() -> list[str]:
    """Map each byte to its BPE character: itself if visible, else a code point from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]

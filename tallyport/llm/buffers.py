"""Vectorized word splitting and hashing for Arrow batches, without per-word Python objects."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PADDING = np.full(8, ord(" "), np.uint8)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Odd multiplier for Fibonacci hashing: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive identical rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def join_word_ranges(
    strings: pa.StringArray, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Join ``strings[start:end]`` with single spaces for each (start, end) pair."""
    lengths = ends - starts
    return pc.binary_join(
        to_list_array(strings.take(concat_ranges(starts, lengths)), lengths), " "
    )


def _is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


class Words:
    """A flat index of the words in a batch of texts. Text ``i`` starts at word ``offsets[i]``.

    A word is a run of UTF-8 bytes accepted by ``is_word_byte``, which must reject spaces.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = _is_not_space,
    ):
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        _, byte_offsets, content = padded_texts.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int32, len(texts) + 1)
        content = np.frombuffer(content, np.uint8, byte_offsets[-1])
        self.data = np.concatenate([_PADDING, content, _PADDING])
        self.text_starts = byte_offsets + len(_PADDING)
        self._inside = is_word_byte(self.data)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.n_bytes = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.StringArray:
        offsets = pa.py_buffer(lengths_to_offsets(self.n_bytes).astype(np.int32))
        content = pa.py_buffer(self.data[self._inside])
        return pa.StringArray.from_buffers(len(self), offsets, content)

    def heads(self) -> np.ndarray:
        """Return each word's prefix of up to 8 bytes, with the first byte in the lowest bits."""
        return (
            self._eight_bytes(self.starts)
            & _LOW_BYTE_MASKS[np.minimum(self.n_bytes, 8)]
        )

    def tails(self) -> np.ndarray:
        """Return each word's suffix of up to 8 bytes, with the last byte in the highest bits."""
        return (
            self._eight_bytes(self.ends - 8)
            & ~_LOW_BYTE_MASKS[np.maximum(8 - self.n_bytes, 0)]
        )

    def hashes(self) -> np.ndarray:
        """Hash each word's length, prefix and suffix. Equal hashes are only candidate matches."""
        return mix64(
            mix64(self.heads()) + self.tails() + self.n_bytes.astype(np.uint64)
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_of, values, len(self.counts)).astype(np.float64)

    def _eight_bytes(self, byte_offsets: np.ndarray) -> np.ndarray:
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[
            byte_offsets
        ]

"""``mapInArrow`` tasks that list, read and write a bucket's files.

Spark's text source is unsuitable for a lossless load. It skips names that start with a dot or an
underscore, strips a leading BOM (U+FEFF), lists all files in one process and can't number lines.
"""

from __future__ import annotations

import gzip
import io
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

ENTRY_SCHEMA = (
    "object_key string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
)

# A file split holds the lines that begin in the byte range [start, end). A null ``end`` means EOF.
PIECE_SCHEMA = "object_key string, start bigint, end bigint, n_lines_before bigint"

_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2**20


def open_path(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(//[^/]*)?(.*)", root.rstrip("/")
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    arrow_scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    filesystem, base = fs.FileSystem.from_uri(f"{arrow_scheme}:{authority or '//'}/")
    return filesystem, base.rstrip("/") + path


def _open(filesystem: fs.FileSystem, path: str) -> pa.NativeFile:
    if path.endswith(".gz"):
        return filesystem.open_input_stream(path, compression="gzip")
    return filesystem.open_input_file(path)


def list_folders(root: str, max_depth: int | None, batches: Batches) -> Batches:
    """Expand each folder entry into its contents, down to ``max_depth`` (unlimited if None)."""
    filesystem, base = open_path(root)

    def walk(key: str, depth: int) -> Iterator[dict]:
        selector = fs.FileSelector(
            f"{base}/{key}", allow_not_found=True, recursive=max_depth is None
        )
        for info in filesystem.get_file_info(selector):
            child = info.path[len(base) + 1 :]
            is_folder = info.type == fs.FileType.Directory
            if not is_folder or depth == max_depth:
                yield {
                    "object_key": child,
                    "is_folder": is_folder,
                    "size_bytes": info.size,
                    "modified_at": info.mtime,
                }
            elif max_depth is not None:
                yield from walk(child, depth + 1)

    for batch in batches:
        entries = (
            expanded_entry
            for entry in batch.to_pylist()
            for expanded_entry in (
                walk(entry["object_key"], 1) if entry["is_folder"] else [entry]
            )
        )
        while chunk := list(islice(entries, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, batch.schema)


def add_bodies(root: str, batches: Batches) -> Batches:
    """Append a ``body`` column with the text of the small file at each ``object_key``."""
    filesystem, base = open_path(root)

    def read_body(key: str | None) -> str:
        if key is None:
            return ""
        with _open(filesystem, f"{base}/{key}") as stream:
            return stream.read().decode(errors="replace")

    for batch in batches:
        bodies = [read_body(key) for key in batch["object_key"].to_pylist()]
        yield batch.append_column("body", pa.array(bodies, pa.string()))


def _read_blocks(filesystem: fs.FileSystem, base: str, split: dict) -> Iterator[bytes]:
    """Read a file split in large blocks, each ending on a line boundary."""
    key = split["object_key"]
    offset = split["start"]
    end = split["end"] or float("inf")
    try:
        with io.BufferedReader(_open(filesystem, f"{base}/{key}")) as stream:
            if offset:
                offset = stream.seek(offset - 1) + len(stream.readline())
            while offset < end and (
                block := stream.read(min(_BYTES_PER_BATCH, end - offset))
            ):
                if not block.endswith(b"\n"):
                    block += stream.readline()
                offset += len(block)
                yield block
    except OSError as error:
        raise type(error)(f"could not read {key}: {error}") from error


def count_lines(root: str, batches: Batches) -> Batches:
    """Append each split's ``n_lines``. A file's last split is not read and gets a null count."""
    filesystem, base = open_path(root)

    def count_split_lines(split: dict) -> int:
        try:
            return sum(
                block.count(b"\n") for block in _read_blocks(filesystem, base, split)
            )
        except (FileNotFoundError, PermissionError):
            # Defer the error to the actual read, where it fails only this file's dataset.
            return 0

    for batch in batches:
        counts = [
            split["end"] and count_split_lines(split) for split in batch.to_pylist()
        ]
        yield batch.append_column("n_lines", pa.array(counts, pa.int64()))


def read_lines(root: str, keep: Sequence[str], batches: Batches) -> Batches:
    """Read numbered lines from file splits. Python handles whole blocks; Arrow extracts lines."""
    filesystem, base = open_path(root)
    buffer, n_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for block in _read_blocks(filesystem, base, split):
            buffer.append(
                {**split, "text": block.removesuffix(b"\n").decode(errors="replace")}
            )
            split["n_lines_before"] += block.count(b"\n")
            if (n_bytes := n_bytes + len(block)) >= _BYTES_PER_BATCH:
                yield _split_blocks(pa.RecordBatch.from_pylist(buffer), keep)
                buffer, n_bytes = [], 0
    if buffer:
        yield _split_blocks(pa.RecordBatch.from_pylist(buffer), keep)


def _split_blocks(blocks: pa.RecordBatch, keep: Sequence[str]) -> pa.RecordBatch:
    lines = pc.split_pattern(blocks["text"], "\n")
    block_indices = pc.list_parent_indices(lines).to_numpy()
    line_offsets = (
        blocks["n_lines_before"].to_numpy() + 1 - lines.offsets.to_numpy()[:-1]
    )
    return pa.record_batch(
        {
            "object_key": blocks["object_key"].take(block_indices),
            "line_no": np.arange(len(block_indices)) + line_offsets[block_indices],
            "line": lines.values,
            **{name: blocks[name].take(block_indices) for name in keep},
        }
    )


def write_files(root: str, batches: Batches) -> Batches:
    """Stream consecutive ``(object_key, text)`` rows into their files and yield the keys written.

    Each file is written to a temporary path and moved into place when complete, so a failed or
    retried task leaves no partial file in the bucket. On a local filesystem, the file's mtime is
    set to the ``modified_at`` of its first row.
    """
    filesystem, base = open_path(root)
    staging_dir = f"{base}.unfinished"
    filesystem.create_dir(staging_dir)
    parts = (part for batch in batches for part in batch.to_pylist())
    written_keys = []
    for key, file_parts in groupby(parts, itemgetter("object_key")):
        if {".", ".."} & set(key.split("/")):
            raise ValueError(f"{key!r} is not a path inside the bucket")
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
        modified_at = None
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for part in file_parts:
                text, modified_at = part["text"], modified_at or part["modified_at"]
                stream.write(
                    gzip.compress(text, compresslevel=1)
                    if key.endswith(".gz")
                    else text
                )
        if modified_at and isinstance(filesystem, fs.LocalFileSystem):
            os.utime(temp_path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)
        filesystem.create_dir(f"{base}/{key}".rpartition("/")[0])
        filesystem.move(temp_path, f"{base}/{key}")
        written_keys.append(key)
    yield pa.record_batch({"object_key": pa.array(written_keys, pa.string())})

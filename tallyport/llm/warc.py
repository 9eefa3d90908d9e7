"""Write web pages to WARC archives with payload deduplication, and read archives back."""

from __future__ import annotations

import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyport import storage
from tallyport.llm import warc_records
from tallyport.llm.frames import (
    Batches,
    checkpoint_step,
    limit_arrow_batch_size,
    text_or_empty,
)
from tallyport.operators.skew import splittable_join
from tallyport.runtime import task_count
from tallyport.sources.file_tasks import open_path
from tallyport.steps import Steps

# WARC extension fields that link a record, and the original it revisits, to page table rows.
PAGE_ID_FIELD = "page-id"
REVISITED_ID_FIELD = "refers-to-page-id"

RECORD_SCHEMA = """path string, offset long, stored_bytes long, headers map<string, string>,
    http_headers map<string, string>, payload binary, error string"""

_ARCHIVE_LIST_SCHEMA = "path string, n_bytes long, n_records long"

# Temporary suffix that an archive keeps until Spark marks the task that wrote it as successful.
_OPEN_SUFFIX = ".open"

_ARCHIVE_BYTES = 128 * 2**20
_BUFFER_BYTES = 2 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = _ARCHIVE_BYTES,
    level: int = 4,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to new archives in ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the smallest
    id become response records and the rest become revisit records. A page with a null id is always
    a response, null HTML is written as empty, and a missing URL defaults to ``about:blank``. The
    writer rolls over to a new file once it reaches ``archive_bytes``.

    Returns the ``path``, ``n_bytes`` and ``n_records`` of each archive. Files are renamed to their
    final paths only after all are written, so failed or retried tasks leave no extra ``*.warc.gz``
    files and each record appears exactly once. Leftover ``.open`` files can be safely expired.
    """
    folder = storage.qualify_path(pages.sparkSession, folder)
    storage.make_folder(pages.sparkSession, folder)
    payload = text_or_empty("html").cast("binary")
    captures = limit_arrow_batch_size(pages).select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    revisits = _find_revisits(captures.where(length("payload") >= min_revisit_bytes))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = captures.join(revisits, ["page_id", "digest"], "left")
    steps = Steps()
    write_partition = partial(
        _write_archive_batches, folder, date, archive_bytes, level
    )
    staged_archives = steps.advance(
        records.mapInArrow(write_partition, _ARCHIVE_LIST_SCHEMA)
    )
    return steps.advance(
        staged_archives.mapInArrow(_commit_archives, _ARCHIVE_LIST_SCHEMA)
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``n_bytes`` of non-empty ``*.warc.gz`` files in a folder."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path", col("length").alias("n_bytes"))


def read_archives(
    archives: DataFrame, max_record_bytes: int = 256 * 2**20
) -> DataFrame:
    """Read archives into one ``RECORD_SCHEMA`` row per record, streaming each file in one task.

    Header names are lowercased, and ``payload`` is the content block without its HTTP header.
    Lengths and digests are verified. A record that fails validation or exceeds ``max_record_bytes``
    has only its location and an ``error``; other records are unaffected.
    """
    n_bytes = archives.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = max(task_count(archives.sparkSession), n_bytes // _ARCHIVE_BYTES)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read_partition = partial(_read, to_arrow_schema(schema), max_record_bytes)
    return (
        archives.select("path")
        .dropna()
        .repartition(n_tasks)
        .mapInArrow(read_partition, schema)
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each duplicate (``page_id``, ``digest``) to its ``original`` without shuffling payloads."""
    digests = checkpoint_step(captures.where("page_id IS NOT NULL").drop("payload"))
    originals = digests.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original")
    )
    joined = splittable_join(digests.drop("url"), originals, ["digest"])
    return checkpoint_step(joined.where("page_id > original.page_id").distinct())


def _encode_field_value(value: object) -> str | None:
    """Percent-encode line breaks, spaces and non-ASCII characters to prevent header injection."""
    return None if value is None else quote(str(value), safe=string.punctuation)


def _record_id(page_id: object, digest: str, date: str) -> str:
    """Return a deterministic record id, or a random one if ``page_id`` is None.

    This lets a revisit derive the id of its original, which another task may have written.
    """
    deterministic_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}/{digest}/{date}")
    return f"<{(uuid.uuid4() if page_id is None else deterministic_id).urn}>"


def _serialize_page(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_field_value(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID_FIELD: _encode_field_value(page["page_id"]),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original["page_id"], digest, date),
            "WARC-Refers-To-Target-URI": _encode_field_value(
                original["url"] or "about:blank"
            ),
            "WARC-Refers-To-Date": date,
            REVISITED_ID_FIELD: _encode_field_value(original["page_id"]),
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_records.build_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    return warc_records.build_gzip_member(fields, block, level)


def _write_archive_batches(
    folder: str, date: str, archive_bytes: int, level: int, batches: Batches
) -> Batches:
    fs, base_path = open_path(folder)
    members = (
        _serialize_page(page, date, level)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_member in members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        n_bytes = 0
        n_records = 0
        staging_path = f"{base_path}/{name}{_OPEN_SUFFIX}"
        with fs.open_output_stream(staging_path, None, _BUFFER_BYTES) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                n_bytes, n_records = n_bytes + len(member), n_records + 1
                if n_bytes >= archive_bytes:
                    break
        archive_info = {
            "path": f"{folder}/{name}",
            "n_bytes": n_bytes,
            "n_records": n_records,
        }
        yield pa.RecordBatch.from_pylist([archive_info])


def _commit_archives(batches: Batches) -> Batches:
    """Rename staged archives to their final paths. Retries skip files that are already committed."""
    for batch in batches:
        for fs, path in map(open_path, batch["path"].to_pylist()):
            if not fs.get_file_info(path).is_file:
                fs.move(path + _OPEN_SUFFIX, path)
        yield batch


def _read(schema: pa.Schema, max_record_bytes: int, batches: Batches) -> Batches:
    def read_archive(path: str) -> Iterator[dict]:
        fs, fs_path = open_path(path)
        with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as stream:
            for record in warc_records.read_records(stream, max_record_bytes):
                yield {"path": path, **record}

    paths = (path for batch in batches for path in batch["path"].to_pylist())
    buffer, n_bytes = [], 0
    for record in chain.from_iterable(map(read_archive, paths)):
        buffer.append(record)
        n_bytes += record["stored_bytes"] + len(record.get("payload", b""))
        if n_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)

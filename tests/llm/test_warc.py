"""Test WARC round trips and corrupt record detection and isolation. All corruption is synthetic."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from tallyport.llm import queries, warc, warc_records
from tallyport.runtime import local_frame
from tallyport.steps import Steps
from tests.llm.support import EDGE_CASE_TEXTS, assert_matches_sql
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes) -> bytes:
    return warc_records.build_gzip_member({"WARC-Type": "resource"}, block, 1)


def read(archive: bytes, max_record_bytes: int = 2**20) -> list[dict]:
    return list(warc_records.read_records(io.BytesIO(archive), max_record_bytes))


def test_archived_pages_match_reference_sql(spark, sample_tables):
    pages_df = queries.archived_pages(spark, sample_tables)
    assert_matches_sql(pages_df, sample_tables, queries.ARCHIVED_PAGES_SQL)


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path
):
    long_html, short_html = "é" * 50, "x" * 99
    rows = [
        (7, long_html),
        (3, long_html),
        (3, long_html),
        (9, long_html),
        (9, long_html),
        (9, short_html),
        (1, short_html),
    ]
    rows += [(None, long_html), (2, None), (4, "")]
    pages_df = local_frame(
        spark, [(page_id, None, html) for page_id, html in rows], PAGE_SCHEMA
    )
    pages_df.selectExpr("*", "1 AS digest", "2 AS payload").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = [
        *[(3, 100, "response", None)] * 2,
        *[(9, 100, "revisit", 3)] * 2,
        (7, 100, "revisit", 3),
        (None, 100, "response", None),
        (9, 99, "response", None),
        (1, 99, "response", None),
        (2, 0, "response", None),
        (4, 0, "response", None),
    ]
    assert_rows(
        queries.archived_pages(spark, str(tmp_path)).drop("payload_digest"), expected
    )


def test_payloads_round_trip_across_multiple_archives(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        EDGE_CASE_TEXTS[-1],
    ]
    url = "http://example.org/ä b\r\nWARC-Type: forged"
    pages_df = local_frame(
        spark, [(i, url, text) for i, text in enumerate(texts)], PAGE_SCHEMA
    )
    folder = tmp_path / "two words"
    archives_df = warc.write_archives(
        pages_df.coalesce(1), str(folder), archive_bytes=1500
    )
    listing_df = warc.list_archives(spark, str(folder))
    assert_rows(listing_df, archives_df.drop("n_records"))
    assert listing_df.count() > 2
    records_by_id = {
        int(row.headers["page-id"]): row
        for row in warc.read_archives(listing_df).collect()
    }
    *responses, revisit = (records_by_id[i] for i in range(len(texts)))
    assert [row.payload.decode() for row in responses] == [
        text or "" for text in texts[:-1]
    ]
    assert {row.headers["warc-type"] for row in responses} == {"response"}
    assert revisit.payload == b""
    assert revisit.headers["warc-refers-to"] == responses[-2].headers["warc-record-id"]
    for row in records_by_id.values():
        gzip_member = Path(row.path.removeprefix("file:")).read_bytes()[row.offset :][
            : row.stored_bytes
        ]
        assert gzip.decompress(gzip_member).endswith(row.payload + b"\r\n\r\n")


def test_task_retries_do_not_duplicate_records(spark, tmp_path, monkeypatch):
    original_advance = Steps.advance

    def advance_with_simulated_retry(steps, rows, keep=()):
        rows.collect()
        return original_advance(steps, rows, keep)

    monkeypatch.setattr(Steps, "advance", advance_with_simulated_retry)
    pages_df = local_frame(
        spark, [(i, None, f"page {i}") for i in range(5)], PAGE_SCHEMA
    )
    archives_df = warc.write_archives(pages_df, str(tmp_path))
    assert len(list(tmp_path.glob("*.open"))) == archives_df.count()
    records = warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()
    assert sorted(row.payload.decode() for row in records) == [
        f"page {i}" for i in range(5)
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = warc.write_archives(
        local_frame(spark, [], PAGE_SCHEMA), str(tmp_path)
    )
    assert warc.read_archives(archives_df).isEmpty()


@pytest.mark.parametrize(
    "old, new, error",
    [
        (b"middle", b"muddle", "warc-block-digest doesn't match"),
        (
            b"Content-Length: 6",
            b"Content-Length: 5",
            "Content-Length doesn't frame the block",
        ),
        (b"Content-Length: 6", b"Other: 6", "Content-Length doesn't frame the block"),
        (b"sha256:", b"crc0:", "warc-block-digest has an unknown algorithm"),
        (b"WARC/1.1", b"<html>", "not a WARC record"),
    ],
)
def test_corrupt_record_is_reported_without_affecting_others(old, new, error):
    corrupt_record = gzip.compress(
        gzip.decompress(make_warc_record(b"middle")).replace(old, new)
    )
    records = read(
        make_warc_record(b"first") + corrupt_record + make_warc_record(b"last")
    )
    assert [row.get("payload") or row["error"] for row in records] == [
        b"first",
        error,
        b"last",
    ]


def test_reading_resumes_after_truncated_gzip_member():
    large_record = make_warc_record(random.Random(0).randbytes(100_000))
    archive = (
        make_warc_record(b"first")
        + large_record[:50_000]
        + make_warc_record(b"second")
        + large_record
        + large_record[:-3]
    )
    records = read(archive)
    assert [len(row.get("payload", "")) for row in records] == [5, 0, 6, 100_000, 0]
    assert all(records[i]["error"].startswith("broken gzip member") for i in (1, 4))
    assert sum(row["stored_bytes"] for row in records) == len(archive)


def test_skips_oversized_record():
    records = read(make_warc_record(bytes(10**7)) + make_warc_record(b"small"))
    assert (records[0]["error"], records[1]["payload"]) == (
        "larger than max_record_bytes",
        b"small",
    )


def test_verifies_base32_payload_digests():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    valid_record, corrupt_record = (
        read(
            warc_records.build_gzip_member(
                headers, b"HTTP/1.0 200 OK\r\nA: b\r\n c\r\n\r\n" + body, 1
            )
        )[0]
        for body in (b"body", b"bodY")
    )
    assert (valid_record["payload"], valid_record["http_headers"]) == (
        b"body",
        {"a": "b c"},
    )
    assert corrupt_record["error"] == "warc-payload-digest doesn't match"

"""Tests for WARC I/O and capture assembly. All pages and records, including malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    PAGE_SCHEMA,
    table,
    with_conflicting_columns,
)
from tillflow.llm.captures import assemble_captures, build_warc_records
from tillflow.llm.warc import UNREADABLE, parse_records, read_archives, write_archives

RECORD_LINKS_SCHEMA = pa.schema(
    {
        "record_id": pa.utf8(),
        "record_type": pa.utf8(),
        "concurrent_to": pa.list_(pa.utf8()),
        "refers_to": pa.utf8(),
    }
)
THIRD_PARTY_RECORD = (
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <a>\r\nWARC-Concurrent-To: <b>\r\nWARC-Concurrent-To: <c>\r\n"
    b"X-Note: folded\r\n  line\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: 25\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\n\xff\r\n\r\n\x00\r\n\r\n"
)


def summarize_captures(captures_df):
    record_id_columns = (
        F.col(f"{name}.record_id").alias(name) for name in captures_df.columns[2:]
    )
    return captures_df.select(*record_id_columns)


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "x" * (17 << 20),
        "one",
    ]
    pages = [(i, f"http://example.org/é{i}", html) for i, html in enumerate(bodies)]
    pages += [
        pages[-1],
        (None, None, "one"),
        (20, "http://example.org/\r\nWARC-Type: forged", "last"),
    ]
    records_df = build_warc_records(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, pages)),
        "2025-01-01T00:00:00Z",
    )
    write_archives(records_df, str(tmp_path / "crawl"), archive_bytes=500)

    captures_df = assemble_captures(
        read_archives(spark, str(tmp_path / "crawl"))
    ).selectExpr(
        "bigint(response.other_fields['Page-ID']) AS page_id",
        "response.target_uri",
        "original.payload",
        "response.payload_digest",
        "bigint(original.other_fields['Page-ID']) AS holder",
    )
    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        original_page_id = max(
            other_id or 0 for other_id, _, body in pages if (body or "") == (html or "")
        )
        expected.append(
            (
                page_id,
                url and url.replace("\r\n", "%0D%0A"),
                payload,
                digest,
                original_page_id,
            )
        )
    assert_same_rows(captures_df, expected)

    gzip_members = []
    for archive_path in (tmp_path / "crawl").rglob("part-*.warc.gz"):
        remaining_bytes = archive_path.read_bytes()
        while remaining_bytes:
            decompressor = zlib.decompressobj(31)
            gzip_members.append(decompressor.decompress(remaining_bytes))
            remaining_bytes = decompressor.unused_data
    record_types = sorted(
        record["record_type"]
        for member in gzip_members
        for record in parse_records(member)
    )
    assert record_types == ["response"] * 10 + ["revisit"] * 4 and sum(
        map(bool, gzip_members)
    ) == len(pages)


@pytest.mark.parametrize("stored", [bytes, gzip.compress])
def test_parses_third_party_record(stored):
    [record, _] = parse_records(stored(THIRD_PARTY_RECORD * 2))
    assert (record["record_type"], record["concurrent_to"]) == (
        "response",
        ["<b>", "<c>"],
    )
    assert (record["http_head"], record["payload"]) == (
        "HTTP/1.1 200 OK",
        b"\xff\r\n\r\n\x00",
    )
    assert record["other_fields"] == {"X-Note": "folded line"}


@pytest.mark.parametrize(
    "archive",
    [
        THIRD_PARTY_RECORD + THIRD_PARTY_RECORD[:-10],
        THIRD_PARTY_RECORD + b"noise",
        THIRD_PARTY_RECORD + THIRD_PARTY_RECORD.replace(b": 25", b": many"),
        THIRD_PARTY_RECORD + THIRD_PARTY_RECORD.replace(b": 25", b": 999999999999999"),
        gzip.compress(THIRD_PARTY_RECORD) + gzip.compress(THIRD_PARTY_RECORD)[:40],
    ],
    ids=["cut off", "noise", "no length", "absurd length", "cut gzip"],
)
def test_corrupt_archive_yields_valid_records_then_unreadable_marker(archive):
    assert [record["record_type"] for record in parse_records(archive)] == [
        "response",
        UNREADABLE,
    ]


def test_assembly_follows_links_in_both_directions_and_preserves_all_records(spark):
    records = [
        ("r1", "response", None),
        ("q1", "request", ["r1", "r2"]),
        ("m1", "metadata", ["q1"]),
        ("m1", "metadata", ["q1"]),
        ("r2", "revisit", ["q2", None], "r1"),
        ("q2", "request", []),
        ("c2", None, ["r2"]),
        ("r3", "revisit", None, "elsewhere"),
        ("r4", "response", None),
        ("r4", "response", None),
        ("q5", "request", ["absent"]),
        (None, "metadata", None),
        (None, "metadata", None),
    ]
    expected = [
        ("r1", "r1", ("q1",), ("m1", "m1"), ()),
        ("r2", "r1", ("q2",), (), ("c2",)),
        ("r3", None, (), (), ()),
        ("r4", "r4", (), (), ("r4",)),
        (None, None, ("q5",), (), ()),
        *[(None, None, (), (None,), ())] * 2,
    ]
    assert_same_rows(
        summarize_captures(
            assemble_captures(
                with_conflicting_columns(table(spark, RECORD_LINKS_SCHEMA, records))
            )
        ),
        expected,
    )


def test_oversized_capture_is_split_across_rows(spark):
    records = [("r", "response"), *((f"m{i}", "metadata", ["r"]) for i in range(1000))]
    captures_df = assemble_captures(
        table(spark, RECORD_LINKS_SCHEMA, records), records_per_row=100
    )
    parts = collect_sorted_rows(
        captures_df.selectExpr(
            "part", "capture_id", "response.record_id", "size(metadata) AS size"
        )
    )
    assert [row[:3] for row in parts] == [
        (0, "r", "r"),
        *((part, "r", None) for part in range(1, 11)),
    ]
    assert sum(row[3] for row in parts) == 1000 and max(row[3] for row in parts) < 150


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_archives(
        build_warc_records(table(spark, PAGE_SCHEMA, []), "2025-01-01T00:00:00Z"),
        str(tmp_path / "crawl"),
    )
    assert assemble_captures(read_archives(spark, str(tmp_path / "crawl"))).isEmpty()

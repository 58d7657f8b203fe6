"""Test writing pages to WARC archives and reading them back. All pages and URLs are synthetic."""

import gzip
from datetime import datetime, timezone
from pathlib import Path

import pytest

from clickloom.llm.queries import archived_pages
from clickloom.llm.warc import (
    coalesce_ranges,
    read_records,
    resolve_responses,
    write_archives,
)
from clickloom.llm.warc_records import decode_record, encode_record, payload_digest
from tests.llm.corpus import assert_matches_sql, with_extra_columns, random_text
from tests.support import make_df, collect_tuples

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

# Pairs of (page, original page ID). The original ID is None unless a revisit record is expected.
EDGE_CASE_PAGES = [
    ((1, None, None), 2),
    ((2, "", ""), None),
    (
        (
            3,
            "http://a.example/é x\r\nWARC-Type: revisit",
            "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00",
        ),
        None,
    ),
    ((4, "http://a.example/long", random_text(4, 200_000)), None),
    *[((5, "http://a.example/twice", "twice"), None)] * 2,
    ((None, "http://a.example/nameless", "twice"), 5),
    ((None, "http://a.example/alone", "alone"), None),
    *[
        ((page_id, f"http://b.example/{page_id}", "copy"), 400)
        for page_id in range(100, 400)
    ],
    ((400, "http://b.example/", "copy"), None),
]


def write_test_archives(spark, pages, folder, **kwargs):
    return write_archives(
        with_extra_columns(make_df(spark, PAGE_SCHEMA, pages).repartition(2)),
        folder,
        **kwargs,
    )


def test_edge_case_pages_round_trip(either_session, tmp_path):
    folder = f"{tmp_path}/with space"
    records_df = read_records(
        write_test_archives(
            either_session, [page for page, _ in EDGE_CASE_PAGES], folder
        ),
        folder,
    )
    expected = []
    for (page_id, _, html), original_id in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (
                page_id,
                record_type,
                payload_digest(payload),
                len(payload),
                original_id,
                stored_payload,
            )
        )
    assert collect_tuples(records_df.drop("url")) == sorted(expected, key=repr)


def test_archives_are_valid_gzip_and_fully_indexed(spark, tmp_path):
    pages = [
        (page_id, f"http://a.example/{page_id}", random_text(page_id % 50, 5000))
        for page_id in range(60)
    ]
    captured_at = datetime(2024, 3, 1, tzinfo=timezone.utc)
    index_df = write_test_archives(
        spark, pages, str(tmp_path), archive_bytes=50_000, captured_at=captured_at
    )
    files = list(Path(tmp_path, "archives").iterdir())
    assert len(files) > 2
    assert dict(collect_tuples(index_df.groupBy("archive").sum("length"))) == {
        file.name: file.stat().st_size for file in files
    }
    text = "".join(gzip.decompress(file.read_bytes()).decode() for file in files)
    assert text.count("WARC/1.1\r\nWARC-Type: revisit\r\n") == 10
    assert text.count("WARC-Date: 2024-03-01T00:00:00Z") == 60

    responses_df = resolve_responses(index_df.where("page_id IN (3, 20)"), index_df)
    actual = collect_tuples(
        read_records(responses_df, str(tmp_path)), "page_id", "url", "payload"
    )
    assert actual == [
        (page_id, url, html.encode()) for page_id, url, html in (pages[20], pages[53])
    ]


def test_small_payloads_are_not_stored_as_revisits(spark, tmp_path):
    pages = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    index_df = write_test_archives(spark, pages, str(tmp_path), min_revisit_bytes=4)
    assert collect_tuples(index_df.where("record_type = 'revisit'"), "page_id") == [
        (3,)
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert read_records(
        write_test_archives(spark, [], str(tmp_path)), str(tmp_path)
    ).isEmpty()


def test_coalesces_nearby_byte_ranges():
    ranges = [(0, 10), (10, 20), (24, 30), (40, 50), (50, 200), (200, 210)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_read=100)) == [
        ranges[:3],
        *([byte_range] for byte_range in ranges[3:]),
    ]


def test_decode_record_rejects_digest_mismatch():
    page = {
        "page_id": 1,
        "url": "http://a.example/",
        "payload": b"changed",
        "original": None,
    }
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    with pytest.raises(ValueError, match="digest"):
        decode_record(
            encode_record(page, payload_digest(b"written"), "2024-03-01T00:00:00Z")
        )


def test_archived_pages(spark, small_dir):
    assert_matches_sql(spark, archived_pages, small_dir)

"""Tests for WARC archives and capture assembly. All crawls and corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from hashlib import sha1

import pytest

from checklake.llm import queries
from checklake.llm.captures import assemble_captures
from checklake.llm.warc import read_records, write_archives
from checklake.llm.warc_format import DamagedArchive, decode_records, encode_record
from checklake.session import create_report_df
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

FAKE_RECORD_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    (7, "http://a.example/1", "<p>é 東京</p>"),
    (3, "http://b.example/x y\r\nInjected: 1", "<p>é 東京</p>"),
    (9, None, None),
    (8, "no url", ""),
    (-5, "http://c.example/", FAKE_RECORD_HEADER),
    (2**62, "http://d.example/", "long " * 800_000),
    (None, "http://e.example/", "no id"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_report_df(spark, rows, "page_id long, url string, html string")
    )


def record(record_type: str, record_id: str | None, *concurrent_ids: str) -> bytes:
    headers = "".join(
        f"WARC-Concurrent-To: {other_id}\r\n" for other_id in concurrent_ids
    )
    headers += f"warc-record-id:\r\n {record_id}\r\n" if record_id else ""
    return f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{headers}Content-Length: 2\r\n\r\nok\r\n\r\n".encode()


def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    make_pages_df(spark, [*PAGES, PAGES[0], PAGES[1]]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = {7: 3, 9: 8}.get(page_id)
        digest = b32encode(sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.append((page_id, len(payload), digest, record_type, original_id, 1))
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)).drop("target_uri"), expected
    )


def test_payloads_round_trip_through_size_limited_archives(spark, tmp_path):
    output_dir = tmp_path / "my archives"
    write_archives(
        make_pages_df(spark, PAGES),
        str(output_dir),
        min_revisit_bytes=100,
        archive_bytes=1,
    )
    archives = list((output_dir / "archives").glob("*.warc.gz"))
    assert len(archives) == len(PAGES)
    assert all(
        gzip.decompress(a.read_bytes()).startswith(b"WARC/1.1\r\n") for a in archives
    )

    (output_dir / "archives" / "part-000000-lost.warc.gz").write_bytes(
        archives[0].read_bytes()[:50]
    )
    responses = (
        read_records(spark, str(output_dir)).where("http_status = 200").collect()
    )
    assert sorted(bytes(r.payload).decode() for r in responses) == sorted(
        p[2] or "" for p in PAGES
    )
    assert not any("\n" in response.target_uri for response in responses)


def test_concurrent_to_links_resolve_in_both_directions_and_across_archives(
    spark, tmp_path
):
    first_archive = [
        record("warcinfo", "info"),
        record("response", "A"),
        record("request", "b-request"),
        record("metadata", "b-notes", "b-request"),
        record("metadata", "a-more", "a-request"),
        record("request", "lost-request", "lost"),
        record("metadata", "lost-notes", "lost-request"),
        record("resource", None),
    ]
    second_archive = [
        record("request", "a-request", "A"),
        record("metadata", "a-notes", "A", "a-request"),
        record("revisit", "B", "b-request", "never-written"),
        record("response", "A"),
        record("request", "a-request", "A"),
        record("response", "crowded"),
        *(record("metadata", f"note-{i:02}", "crowded") for i in range(40)),
    ]
    (tmp_path / "one + 100%.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, second_archive)))
    rows = assemble_captures(
        with_conflicting_columns(read_records(spark, str(tmp_path))), 10
    ).collect()

    def get_record_ids(records) -> list[str]:
        return [nested.record_id for nested in records]

    captures = {
        r.capture_id: (
            r.response and r.response.record_type,
            get_record_ids(r.requests),
            get_record_ids(r.metadata),
        )
        for r in rows
    }
    assert captures["A"] == ("response", ["a-request"], ["a-more", "a-notes"])
    assert captures["B"] == ("revisit", ["b-request"], ["b-notes"])
    assert captures["lost"] == (None, ["lost-request"], ["lost-notes"])
    assert ("resource", [], []) in captures.values() and len(captures) == 5
    capture_parts = sorted(
        (row for row in rows if row.capture_id == "crowded"), key=lambda r: r.part
    )
    assert [row.response is not None for row in capture_parts] == [
        True,
        False,
        False,
        False,
    ]
    metadata_ids = sorted(
        record_id for row in capture_parts for record_id in get_record_ids(row.metadata)
    )
    assert metadata_ids == [f"note-{i:02}" for i in range(40)]


def test_corrupt_archive_raises_with_file_name(spark, tmp_path):
    valid_record = record("response", "A")
    for corrupt_record in (
        valid_record[:-5],
        valid_record + b"stray",
        valid_record.replace(b"Length: 2", b"Length: x"),
    ):
        with pytest.raises(DamagedArchive):
            list(decode_records(io.BytesIO(corrupt_record)))
    encoded_record = encode_record({"WARC-Type": "response"}, b"x" * 999)
    (tmp_path / "cut.warc.gz").write_bytes(encoded_record[:-12])
    with pytest.raises(Exception, match="DamagedArchive.*cut.warc.gz"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_captures(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []

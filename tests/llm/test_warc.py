"""Tests for reading and writing WARC files. All pages, URLs and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import re

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, run_query, rows
from tests.llm.corpus import create_documents_df
from tracklode.llm import jobs, warc
from tracklode.llm.__main__ import main

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
HTML_WITH_WARC_HEADER = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
PAGES = [
    (1, "http://example.org/a", "<p>same</p>"),
    (7, "http://example.org/ü b\r\nWARC-Type: revisit", "<p>same</p>"),
    (7, "http://example.org/ü b\r\nWARC-Type: revisit", "<p>same</p>"),
    (None, "http://example.org/c", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (-4, "http://example.org/d", HTML_WITH_WARC_HEADER),
    (5, "http://example.org/e", "<p>long</p>" * 1_000_000),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_resolved_archives(spark, folder):
    return warc.resolve_revisits(warc.read_archives(spark, folder))


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("web archives")
    warc.write_archives(
        create_documents_df(spark, PAGES, PAGE_SCHEMA), folder, archive_bytes=1000
    )
    return folder


def test_pages_round_trip_with_duplicate_payloads_stored_under_max_id(spark, archives):
    original_ids = [7, None, 7, 7, 3, None, None, None]
    expected = [
        (
            page_id,
            "revisit" if original_id else "response",
            original_id,
            len(payload),
            digest(payload),
            payload,
        )
        for (page_id, _, html), original_id in zip(PAGES, original_ids)
        for payload in [(html or "").encode()]
    ]
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert_rows_equal(
        read_resolved_archives(spark, archives).select(*columns), expected
    )


def test_archives_conform_to_warc_spec(archives):
    records = []
    for path in archives.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        first_index = len(records)
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode("ascii").split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            block = remaining[:length]
            terminator = remaining[length : length + 4]
            remaining = remaining[length + 4 :]
            assert (version, terminator, len(fields)) == (
                "WARC/1.1",
                b"\r\n\r\n",
                len(lines),
            )
            assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
            assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
            records.append(fields | {"block": block})
        assert records[first_index]["WARC-Filename"] == path.name
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    assert len(records_by_id) == len(records) > len(PAGES) + 2
    assert sum(record["block"].count(b"<p>same</p>") for record in records) == 1
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        original = records_by_id[revisit["WARC-Refers-To"]]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert original["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_payloads_below_min_size_are_not_deduplicated(spark, tmp_path):
    pages = [
        (1, "u", "abc"),
        (2, "u", "abc"),
        (2, "u", "abc"),
        (3, "u", "abcd"),
        (4, "u", "abcd"),
    ]
    warc.write_archives(
        create_documents_df(spark, pages, PAGE_SCHEMA), tmp_path, min_payload_bytes=4
    )
    expected = [(1, None), (2, None), (2, None), (3, 4), (4, None)]
    assert_rows_equal(
        read_resolved_archives(spark, tmp_path).select("page_id", "refers_to"), expected
    )


def test_third_party_revisits_are_resolved_by_digest(spark, tmp_path):
    def make_record(
        record_id: str, record_type: str, payload: bytes, block: bytes
    ) -> bytes:
        fields = f"warc-type: {record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Payload-Digest:\r\n sha1:{digest(payload)}"
        return (
            f"WARC/1.0\r\n{fields}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    (tmp_path / "a.warc").write_bytes(
        make_record("a", "request", b"", b"GET /")
        + make_record("b", "response", b"x", b"x")
    )
    (tmp_path / "b.warc").write_bytes(
        make_record("c", "revisit", b"x", b"")
        + make_record("d", "revisit", b"lost", b"")
    )
    assert_rows_equal(
        read_resolved_archives(spark, tmp_path).select("record_id", "payload"),
        [("b", b"x"), ("c", b"x"), ("d", None)],
    )


def test_truncated_archive_raises_error(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nshort"
    )
    with pytest.raises(Exception, match="cut short"):
        warc.read_archives(spark, tmp_path).collect()


def test_existing_archives_are_never_overwritten(spark, archives):
    with pytest.raises(FileExistsError):
        warc.write_archives(create_documents_df(spark, [], PAGE_SCHEMA), archives)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        rows(warc.write_archives(create_documents_df(spark, [], PAGE_SCHEMA), tmp_path))
        == rows(read_resolved_archives(spark, tmp_path))
        == []
    )


def test_archive_pages_job_lists_every_page(spark, typical):
    pages = run_query(
        typical,
        "SELECT page_id, encode(html), max(page_id) OVER (PARTITION BY html) FROM pages",
    )
    expected = [
        (page_id, len(html), digest(html), None if page_id == max_id else max_id)
        for page_id, html, max_id in pages
    ]
    manifest_df = jobs.archive_pages(spark, typical).select(
        "page_id", "payload_bytes", "payload_digest", "refers_to"
    )
    assert_rows_equal(manifest_df, expected)


def test_cli_writes_archives_and_manifest(spark, data_root, tmp_path):
    archive_dir = tmp_path / "files"
    output_path = str(tmp_path / "listing")
    main(
        [
            "archive_pages",
            "--data",
            str(data_root / "sf0.001"),
            "--files",
            str(archive_dir),
            "--output",
            output_path,
        ]
    )
    assert (
        warc.read_archives(spark, archive_dir).count()
        == spark.read.parquet(output_path).count()
        > 0
    )

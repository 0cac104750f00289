"""Read and write web archives (WARC 1.1, ISO 28500) with payload deduplication.

One capture of a payload is stored as a `response` record, and duplicates as `revisit` records that
reference it. Only headers are shuffled to assign record types. Every record is its own gzip member.
"""

import base64
import gzip
import hashlib
import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    sha1,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tracklode.llm.frames import replicate_rows, deduplicate_by_key, encode_utf8
from tracklode.llm.shards import (
    create_output_folder,
    create_shard,
    open_shard,
    shard_name,
)
from tracklode.operators.joins import lookup_join, union_all
from tracklode.operators.ranking import top_n_per_key
from tracklode.sources.files import Folder
from tracklode.sources.workspace import materialize

ARCHIVE_BYTES = 1 << 30
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
UNKNOWN_URL = "about:blank"

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "original_record_id": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 4
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime = UNKNOWN_TIME,
    min_payload_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to an empty folder.

    Payloads of at least `min_payload_bytes` are deduplicated: the page with the largest id becomes the
    response (nulls last, ties broken by URL), and the rest, including duplicates of that row, become
    revisits. Smaller payloads are always responses. Null html is written as an empty payload, and a null
    or empty URL as about:blank. URL characters that are invalid in a header are percent-encoded. Other
    columns are ignored, and empty input produces no archives.

    Archives roll over once they reach `archive_bytes`. Returns a manifest with each archive's `file`,
    `records` and `bytes`, which is also saved to `_manifest` in the folder.
    """
    output_folder = create_output_folder(pages.sparkSession, folder)
    records = _plan_records(pages, min_payload_bytes).sortWithinPartitions(
        "capture", "copy"
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_partition, folder=output_folder, date=date, archive_bytes=archive_bytes
    )
    records.mapInArrow(
        write, "file string, records bigint, bytes bigint"
    ).write.parquet(f"{output_folder}/_manifest")
    return pages.sparkSession.read.parquet(f"{output_folder}/_manifest/*.parquet")


def read_archives(
    spark: SparkSession, folder: Folder, payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a folder's .warc and .warc.gz files, using `RECORD_SCHEMA`.

    A response's digest and size are computed from its payload. A revisit has its declared digest,
    and no size or payload. Files are streamed, and a corrupt file raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(str(folder))
    )
    return files.select("path").mapInArrow(
        partial(_read_files, payloads=payloads), from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's `payload` and `payload_bytes` from its response, and add that page id as `refers_to`.

    Revisits are joined on the referenced record id, or on the digest if they have none, in which case the
    largest page id is chosen. All three columns are null for unmatched revisits. Responses have a null `refers_to`.
    """
    records = materialize(records)
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit).withColumn(
        "link", coalesce("original_record_id", "payload_digest")
    )
    keyed_responses = responses.withColumn(
        "link", explode(array("record_id", "payload_digest"))
    )
    referenced_responses = lookup_join(
        keyed_responses, revisits.select("link").distinct(), ["link"], "left_semi"
    )
    originals = top_n_per_key(
        referenced_responses, ["link"], [desc("page_id"), "record_id"], 1
    )
    payload_lookup = originals.select(
        "link", "payload_bytes", "payload", col("page_id").alias("refers_to")
    )
    resolved = lookup_join(
        revisits.drop("payload_bytes", "payload"), payload_lookup, ["link"], "left"
    )
    return union_all(responses, resolved.drop("link"))


def _content_key(payload: Column) -> Column:
    """Build a payload's deduplication key. A second hash guards against data loss from crafted SHA-1 collisions."""
    return struct(
        unhex(sha1(payload)).alias("digest"),
        F.length(payload).alias("bytes"),
        xxhash64(payload).alias("check"),
    )


def _plan_records(pages: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return one row per page: its `capture` header, `copy` index, and `payload` (response) or `original` (revisit)."""
    capture = struct(
        col("page_id").cast("bigint").alias("page_id"),
        "url",
        _content_key(encode_utf8("html")).alias("content"),
    )
    captures = pages.select(
        capture.alias("capture"), encode_utf8("html").alias("payload")
    )
    headers = materialize(captures.groupBy("capture").count()).withColumn(
        "content", col("capture.content")
    )
    dedup_candidates = headers.where(col("content.bytes") >= min_payload_bytes)
    originals = dedup_candidates.groupBy("content").agg(
        F.max("capture").alias("original")
    )
    copies = replicate_rows(headers)
    records = materialize(
        lookup_join(copies, originals, ["content"], "left").select(
            "capture", "copy", "original"
        )
    )

    is_response = col("original").isNull() | (
        (col("original") == col("capture")) & (col("copy") == 0)
    )
    payloads = deduplicate_by_key(captures, "capture")
    return union_all(
        records.where(is_response).drop("original").join(payloads, "capture"),
        records.where(~is_response),
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_page_record(date, **row.as_py())
        for batch in batches
        for row in batch.to_struct_array()
    )
    for shard_index, first_record in enumerate(records):
        filename = shard_name(shard_index, ".warc.gz")
        with create_shard(folder, filename) as archive:
            count, size = 0, archive.write(_build_warcinfo_record(filename, date))
            for record in chain([first_record], records):
                count, size = count + 1, size + archive.write(record)
                if size >= archive_bytes:
                    break
        yield pa.record_batch({"file": [filename], "records": [count], "bytes": [size]})


def _record_id(*parts: object) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts)).urn}>"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _encode_target_uri(url: str | None) -> str:
    return quote(
        url or UNKNOWN_URL, safe=string.punctuation.replace("<", "").replace(">", "")
    )


def _build_record(fields: dict[str, object], block: bytes) -> bytes:
    digest = _base32(hashlib.sha1(block).digest())
    fields = fields | {
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n",
        _GZIP_LEVEL,
        mtime=0,
    )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: tracklode\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str, capture: dict, copy: int, payload: bytes | None, original: dict | None
) -> bytes:
    content = capture["content"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, capture, copy),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{_base32(content['digest'])}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original, 0),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {content['bytes']}\r\n\r\n"
    return _build_record(fields, http_header.encode() + (payload or b""))


def _read_files(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_shard(path) as file:
            for fields, block in _parse_records(
                gzip.open(file) if path.endswith(".gz") else io.BufferedReader(file),
                path,
            ):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(fields, block, payloads))
                    buffered_bytes += len(block) + sum(map(len, fields.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_records(
    archive: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for version_line in archive:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"{path}: a record starts with {version_line[:20]!r}")
        header_lines = []
        while (line := archive.readline()).strip():
            header_lines.append(line)
        unfolded = re.sub(
            r"\r?\n[ \t]+", " ", b"".join(header_lines).decode(errors="replace")
        )
        fields = {
            name.lower(): value.strip()
            for name, value in re.findall(r"([^:\n]+):(.*)", unfolded)
        }
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := archive.read(length)) < length:
            raise ValueError(
                f"{path}: record {fields.get('warc-record-id')} is cut short"
            )
        yield fields, block


def _record_to_row(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    page_id = fields.get("warc-page-id", "")
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if re.fullmatch(r"-?\d+", page_id) else None,
        "url": fields.get("warc-target-uri", UNKNOWN_URL).strip("<>"),
        "date": fields.get("warc-date"),
    }
    if row["record_type"] == "revisit":
        digest = fields.get("warc-payload-digest", "").partition(":")[2].upper()
        return row | {
            "payload_digest": digest or None,
            "original_record_id": fields.get("warc-refers-to"),
        }
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = (
        b"".join(re.split(rb"\r?\n\r?\n", block, maxsplit=1)[1:]) if is_http else block
    )
    digest = _base32(hashlib.sha1(payload).digest())
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload if payloads else None,
    }

"""Compressed token id files with random access to individual documents.

Files use the Zstandard seekable format, so any zstd tool can decompress them to raw token ids:

    one zstd frame per document   little-endian token ids of 2 bytes, or 4 if the vocabulary requires it
    a skippable frame             bytes per token id, then each document's id and a non-null flag
    the seek table                each frame's compressed size, uncompressed size and checksum

Each folder has a Parquet `_manifest` that records every file's document id range and global token offset.
"""

import struct
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import chain, islice
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from tracklode.llm.frames import or_empty, set_default_arrow_batch_size, with_offset
from tracklode.llm.shards import (
    create_output_folder,
    create_shard,
    open_shard,
    shard_name,
)
from tracklode.llm.text_encoder import TextEncoder
from tracklode.llm.words import text_chunk_slices
from tracklode.operators.joins import repartition_for_fanout
from tracklode.sources.files import Folder, Location
from tracklode.sources.workspace import materialize

DOCUMENTS_PER_FILE = 1 << 18

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "documents": pa.int64(),
        "tokens": pa.int64(),
    }
)

# Magic numbers and layouts for the Zstandard seekable format and the document directory frame.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?")])

_BATCH_TOKENS = 1 << 20


class CorruptFileError(ValueError):
    """Raised when a token file is malformed or fails checksum validation."""


class TokenFile:
    """Reader for a token file. Only the trailing metadata is loaded up front; `ids` reads and validates one frame."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - struct.calcsize(_FOOTER)
        num_frames, flags, magic = (
            struct.unpack(
                _FOOTER, file.read_at(file.size() - footer_offset, footer_offset)
            )
            if footer_offset > 0
            else (0, 0, 0)
        )
        seek_table_size = num_frames * _SEEK_ENTRY.itemsize
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        ) or not 0 < seek_table_size < footer_offset:
            raise CorruptFileError("The file does not end in a seek table")
        self._frames = np.frombuffer(
            file.read_at(seek_table_size, footer_offset - seek_table_size), _SEEK_ENTRY
        )
        self._offsets = (
            np.cumsum(self._frames["packed"], dtype=np.int64) - self._frames["packed"]
        )

        directory = self._packed(num_frames - 1)[struct.calcsize(_SKIPPABLE_HEADER) :]
        if directory[-4:] != _checksum(directory[:-4]).to_bytes(4, "little"):
            raise CorruptFileError("The list of documents fails its checksum")
        self._id_type = np.dtype(f"<u{directory[0]}")
        entries = np.frombuffer(directory[1:-4], _DIRECTORY_ENTRY).tolist()
        token_counts = (
            self._frames["plain"][:-1].astype(np.int64) // self._id_type.itemsize
        )
        self.doc_ids: list[int | None] = [
            doc_id if has_id else None for doc_id, has_id in entries
        ]
        self.starts: list[int] = (np.cumsum(token_counts) - token_counts).tolist()

    def ids(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index` in `doc_ids`."""
        try:
            raw_bytes = zstandard.decompress(self._packed(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {index} cannot be unpacked") from error
        if _checksum(raw_bytes) != self._frames["checksum"][index]:
            raise CorruptFileError(f"Frame {index} fails its checksum")
        return np.frombuffer(raw_bytes, self._id_type)

    def _packed(self, index: int) -> bytes:
        return self._file.read_at(
            int(self._frames["packed"][index]), int(self._offsets[index])
        )


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_file: str | PathLike,
    end_id: int,
    file_documents: int = DOCUMENTS_PER_FILE,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write the token ids to an empty folder in `doc_id` order.

    Null and empty texts produce only `end_id`. Null ids sort last, ties are broken by text hash, and
    duplicate rows are preserved. Other columns are ignored, and empty input produces no token files.

    Texts are sorted before tokenization, because sampling for range partitioning would otherwise tokenize them twice.
    Returns the manifest: one row per `file` with `first_id`, `last_id`, `documents`, `tokens` and `start`.
    """
    spark = docs.sparkSession
    set_default_arrow_batch_size(spark)
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    output_uri = create_output_folder(spark, folder)
    write_partition = partial(
        _write_partition,
        folder=output_uri,
        encoder=spark.sparkContext.broadcast(_PickleByValue(encoder)),
        end=np.array(
            [end_id], "<u2" if max(encoder.largest_id, end_id) <= 0xFFFF else "<u4"
        ),
        file_documents=file_documents,
    )
    texts_df = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(or_empty("text")).alias("text")
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    manifest_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    with_offset(materialize(manifest_df), ["file"], "tokens", "start").write.parquet(
        f"{output_uri}/_manifest"
    )
    return _read_manifest(spark, output_uri)


def read_token_files(
    spark: SparkSession,
    folder: Folder,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id`, `ids` and `start` (the global token offset) for all documents, or only those in `doc_ids`.

    `ids` is an array, or little-endian uint32 bytes if `packed` is set. Only the files and frames needed
    for the requested documents are read, and document ids that are not found are skipped.
    A frame checksum mismatch raises `CorruptFileError`.
    """
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )
    ids_type = pa.binary() if packed else pa.list_(pa.int32())
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": ids_type})
    input_uri = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, num_tokens = [], 0
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            for doc_id, start, ids in _read_file(
                input_uri, manifest_entry, requested_ids
            ):
                ids_value = (
                    ids.astype("<u4").tobytes() if packed else ids.astype(np.int32)
                )
                rows.append({"doc_id": doc_id, "start": start, "ids": ids_value})
                num_tokens += len(ids)
                if num_tokens >= _BATCH_TOKENS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, num_tokens = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return repartition_for_fanout(_read_manifest(spark, folder), "file").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def write_frames(
    stream: pa.NativeFile, documents: Iterable[tuple[int | None, np.ndarray]]
) -> dict:
    """Write a token file and return its summary. Requires at least one (doc_id, ids) pair, all of one unsigned dtype."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    seek_entries, doc_ids, num_tokens = [], [], 0
    for doc_id, ids in documents:
        raw_bytes = ids.tobytes()
        bytes_per_id = ids.itemsize
        seek_entries.append(
            (
                stream.write(compressor.compress(raw_bytes)),
                len(raw_bytes),
                _checksum(raw_bytes),
            )
        )
        doc_ids.append(doc_id)
        num_tokens += len(ids)

    directory_entries = np.array(
        [(doc_id or 0, doc_id is not None) for doc_id in doc_ids], _DIRECTORY_ENTRY
    )
    directory = bytes([bytes_per_id]) + directory_entries.tobytes()
    directory += _checksum(directory).to_bytes(4, "little")
    seek_entries.append(
        (
            stream.write(_build_skippable_frame(_DIRECTORY_MAGIC, directory)),
            0,
            _checksum(b""),
        )
    )
    footer = struct.pack(_FOOTER, len(seek_entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
    stream.write(
        _build_skippable_frame(
            _SEEK_TABLE_MAGIC, np.array(seek_entries, _SEEK_ENTRY).tobytes() + footer
        )
    )

    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
    id_range = {
        "first_id": min(non_null_ids, default=None),
        "last_id": max(non_null_ids, default=None),
    }
    return id_range | {"documents": len(doc_ids), "tokens": num_tokens}


class _PickleByValue:
    """Wrapper to broadcast an object with its code. Workers deserialize it once, so its cache persists across tasks."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


def _read_manifest(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.parquet(f"{folder}/_manifest/*.parquet")


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Broadcast,
    end: np.ndarray,
    file_documents: int,
) -> Iterator[pa.RecordBatch]:
    def encode_documents() -> Iterator[tuple[int | None, np.ndarray]]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in text_chunk_slices(batch["text"])
        ):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.value.encode(chunk["text"])
            ):
                yield doc_id, np.concatenate(
                    [ids.values.to_numpy().astype(end.dtype), end]
                )

    documents = encode_documents()
    for shard_index, first_doc in enumerate(documents):
        file_name = shard_name(shard_index, ".tokens.zst")
        with create_shard(folder, file_name) as stream:
            summary = write_frames(
                stream, chain([first_doc], islice(documents, file_documents - 1))
            )
        yield pa.RecordBatch.from_pylist(
            [summary | {"file": file_name}], _MANIFEST_SCHEMA
        )


def _read_file(
    folder: str, manifest_entry: dict, requested_ids: np.ndarray | None
) -> Iterator[tuple]:
    """Yield (doc_id, global token offset, token ids) for each requested document in the manifest entry's file."""
    if requested_ids is not None:
        if manifest_entry["first_id"] is None:
            return
        requested_ids = set(
            requested_ids[
                requested_ids.searchsorted(
                    manifest_entry["first_id"]
                ) : requested_ids.searchsorted(manifest_entry["last_id"], "right")
            ]
        )
        if not requested_ids:
            return
    with open_shard(f"{folder}/{manifest_entry['file']}") as file:
        token_file = TokenFile(file)
        for index, (doc_id, start) in enumerate(
            zip(token_file.doc_ids, token_file.starts)
        ):
            if requested_ids is None or doc_id in requested_ids:
                yield doc_id, manifest_entry["start"] + start, token_file.ids(index)

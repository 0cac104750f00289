import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.compare import assert_rows_equal, run_query, rows
from tests.faults import force_partitions
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tracklode.llm import jobs, shards, token_files
from tracklode.llm.text_encoder import TextEncoder

FRAGMENTS = [
    *" \n\xa0.,!'<>9éİΣßǅſ东̸́각가",
    "'s",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def load(name: str) -> tuple[Tokenizer, TextEncoder]:
    tokenizer_json = jobs.get_tokenizer_path(name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), TextEncoder(tokenizer_json)


def serialize_documents(*documents: tuple) -> bytes:
    stream = pa.BufferOutputStream()
    token_files.write_frames(
        stream,
        [(doc_id, np.array(token_ids, "<u2")) for doc_id, token_ids in documents],
    )
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_encoder_matches_tokenizers_library(name):
    tokenizer, encoder = load(name)

    @settings(max_examples=1000, deadline=None)
    @given(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
    def assert_encodings_match(text):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]

    assert_encodings_match()


def test_plain_word_fast_path_matches_library_for_every_letter():
    tokenizer, encoder = load(jobs.WORD_TOKENIZER)
    text = " ".join(
        f"a{letter}{letter}." for letter in map(chr, range(0x20000)) if letter.isalpha()
    )
    assert encoder.encode(pa.array([text])).to_pylist() == [tokenizer.encode(text).ids]


def test_token_file_is_valid_zstd_with_standard_seek_table():
    content = serialize_documents((5, [1, 2, 3]), (None, [4]))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(content), read_across_frames=True)
        .read()
    )
    assert decompressed == struct.pack("<4H", 1, 2, 3, 4)
    assert struct.unpack("<IBI", content[-9:]) == (3, 0x80, 0x8F92EAB1)
    assert struct.unpack("<II", content[-53:-45]) == (0x184D2A5E, 45)
    seek_entries = list(struct.iter_unpack("<III", content[-45:-9]))
    payloads = decompressed[:6], decompressed[6:], b""
    assert [entry[1:] for entry in seek_entries] == [
        (len(payload), xxh64_intdigest(payload) % 2**32) for payload in payloads
    ]
    assert sum(entry[0] for entry in seek_entries) == len(content) - 53


def test_corrupt_frame_is_detected_without_affecting_other_frames():
    content = bytearray(serialize_documents((1, range(100)), (2, [7, 8])))
    content[40] ^= 1  # Flip a bit to corrupt the first frame.
    token_file = token_files.TokenFile(pa.BufferReader(bytes(content)))
    assert (
        token_file.doc_ids == [1, 2]
        and token_file.starts == [0, 100]
        and token_file.ids(1).tolist() == [7, 8]
    )
    with pytest.raises(token_files.CorruptFileError):
        token_file.ids(0)
    for truncated in (b"", bytes(content[:-1])):
        with pytest.raises(token_files.CorruptFileError):
            token_files.TokenFile(pa.BufferReader(truncated))


def test_failed_task_leaves_no_shard_and_retry_overwrites_existing_shard(tmp_path):
    with pytest.raises(ZeroDivisionError), shards.create_shard(
        f"file:{tmp_path}", "part"
    ) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert not (tmp_path / "part").exists()
    for content in (b"first", b"second"):
        with shards.create_shard(f"file:{tmp_path}", "part") as stream:
            stream.write(content)
    assert (tmp_path / "part").read_bytes() == b"second"


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path, end_id):
    tokenizer = load(jobs.WORD_TOKENIZER)[0]
    docs = make_edge_case_documents()
    with force_partitions(spark, 3):
        tokenizer_path = jobs.get_tokenizer_path(jobs.WORD_TOKENIZER)
        assert (
            token_files.write_token_files(
                create_documents_df(spark, docs), tmp_path, tokenizer_path, end_id, 2
            ).count()
            > 7
        )
    tokens_df = token_files.read_token_files(spark, tmp_path)
    assert_rows_equal(
        tokens_df.drop("start"),
        [
            (doc_id, [*tokenizer.encode(text or "").ids, end_id])
            for doc_id, text, _ in docs
        ],
    )
    sorted_rows = sorted(tokens_df.collect(), key=lambda row: row.start)
    assert [row.doc_id for row in sorted_rows] == [
        -10,
        *range(1, 9),
        9,
        9,
        9,
        2**62,
        None,
        None,
    ]
    assert [row.start for row in sorted_rows] == list(
        accumulate((len(row.ids) for row in sorted_rows[:-1]), initial=0)
    )


def test_read_opens_only_files_containing_requested_documents(spark, tmp_path):
    docs_df = create_documents_df(spark, [(doc_id, "a") for doc_id in range(10)])
    manifest_df = token_files.write_token_files(
        docs_df, tmp_path, jobs.get_tokenizer_path(jobs.WORD_TOKENIZER), 2, 3
    )
    for entry in manifest_df.filter("NOT 4 BETWEEN first_id AND last_id").collect():
        (tmp_path / entry.file).write_bytes(
            b"Deliberately ruined, so that opening this file fails."
        )
    assert_rows_equal(
        token_files.read_token_files(spark, tmp_path, [4, 99]).drop("ids"), [(4, 8)]
    )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    tokenizer_path = jobs.get_tokenizer_path(jobs.WORD_TOKENIZER)
    manifest_df = token_files.write_token_files(
        create_documents_df(spark, []), tmp_path, tokenizer_path, 2
    )
    assert (
        rows(manifest_df) == rows(token_files.read_token_files(spark, tmp_path)) == []
    )


def test_export_tokens_job_matches_tokenizers_library(spark, data_root):
    tokenizer = load(jobs.WORD_TOKENIZER)[0]
    expected = []
    offset = 0
    for doc_id, text in run_query(
        data_root / "sf0.001", "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        token_ids = [*tokenizer.encode(text).ids, 2]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    assert_rows_equal(jobs.export_tokens(spark, data_root / "sf0.001"), expected)

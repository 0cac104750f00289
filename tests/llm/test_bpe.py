import hashlib
import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, run_query, rows
from tests.faults import configured
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_documents,
    table,
)
from tracklode.llm import bpe, jobs
from tracklode.llm.words import split_words

FRAGMENTS = [
    *" \n\t\r\xa0\x85 \x1c'.,<|é9东",
    "  ",
    "'s",
    "'ll",
    "word",
    "Über",
    "<|endoftext|>",
    "🙂",
    "́",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(jobs.get_tokenizer_path(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@pytest.mark.parametrize("common_words", [0, 300])
def test_encode_matches_reference_tokenizer_regardless_of_broadcast_size(
    spark, vocabulary, tokenizer, common_words
):
    rng = random.Random(common_words)
    docs = make_edge_case_documents() + [
        (n, "".join(rng.choices(FRAGMENTS, k=12)), "a") for n in range(100, 1100)
    ]
    expected = [
        (n, source, *CONFLICTING_COLUMNS, tokenizer.encode(text or "").ids)
        for n, text, source in docs
    ]
    assert_rows_equal(
        bpe.encode(
            create_documents_df(spark, docs), vocabulary, common_words=common_words
        ),
        expected,
    )


def test_split_words_respects_pre_tokenizer_boundaries_across_unicode(tokenizer):
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x1FC00))
    ]
    chunks = (
        characters[start : start + 500] for start in range(0, len(characters), 500)
    )
    texts = ["".join(f"a{c}a{c} {c}  {c}\n{c}." for c in chunk) for chunk in chunks]

    def pre_tokenize(text: str) -> list[str]:
        return [token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    for text, words in zip(texts, split_words(pa.array(texts)).to_pylist()):
        assert [
            token for word in words for token in pre_tokenize(word)
        ] == pre_tokenize(text)


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, tokenizer, batch_rows
):
    rng = random.Random(0)
    invalid_utf8_ids = [
        rng.choices(range(90, 260), k=rng.randrange(9)) for _ in range(200)
    ]
    id_lists = [None, [], [50256], [None, 64, 10**6], *invalid_utf8_ids]
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
    expected = [
        tokenizer.decode(
            [n for n in ids or [] if n is not None], skip_special_tokens=False
        )
        for ids in id_lists
    ]
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        decoded_df = bpe.decode(
            table(spark, schema, list(enumerate(id_lists))), vocabulary
        )
        assert_rows_equal(decoded_df.drop("ids"), list(enumerate(expected)))


def test_round_trip_job_digests_match_reference_ids_and_original_text(
    spark, data_root, tokenizer
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = run_query(data_root / "sf0.001", "SELECT doc_id, text FROM documents")
    encoded = [(doc_id, tokenizer.encode(text).ids, text) for doc_id, text in docs]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encoded
    ]
    assert_rows_equal(jobs.bpe_round_trip(spark, data_root / "sf0.001"), expected)


def test_encode_and_decode_handle_empty_input(spark, vocabulary):
    assert (
        rows(
            bpe.decode(
                bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
            )
        )
        == []
    )


def test_load_rejects_tokenizers_with_cross_word_dependencies(vocabulary, tmp_path):
    definition = json.loads(vocabulary.definition)
    definition["added_tokens"][0]["content"] = "<two words>"
    (tmp_path / "spaced.json").write_text(json.dumps(definition))
    for path in (
        tmp_path / "spaced.json",
        jobs.get_tokenizer_path(jobs.WORD_TOKENIZER),
    ):
        with pytest.raises(ValueError, match="byte-level"):
            bpe.Vocabulary.load(path)

"""Byte-level BPE tokenization using a lookup table of distinct words.

Words repeat across a corpus, so BPE merges run once per distinct word and the ids are joined back. The
most frequent words, which would also skew a shuffle, use a size-bounded broadcast join. The remaining
(rare) words use a shuffle join, and their ids replace the placeholders in each document's packed array
of common word indices, which is about a third of the size of the text.

The broadcast joins (words to ids and ids to pieces) are vectorized over Arrow columns within each task.
Each document stays in one row, since exploding to a row per token would cost more than all the other work.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    log2,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tracklode.llm.frames import (
    dropping_shuffle_files,
    or_empty,
    set_default_arrow_batch_size,
)
from tracklode.llm.words import (
    group_ids_by_text,
    split_words,
    stays_whole,
    chunk_slices,
    text_chunk_slices,
)
from tracklode.operators.joins import lookup_join
from tracklode.sources.workspace import LoopState

# Limits on the number of words in the broadcast table and the size of each word.
MAX_COMMON_WORDS = 500_000
_MAX_COMMON_WORD_BYTES = 32

# Approximate number of token ids a task decodes at a time.
_IDS_PER_CHUNK = 1 << 20

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer in the JSON format of the `tokenizers` library, and its `id` to `piece` table."""

    definition: str
    pieces: pa.Table

    @classmethod
    def load(cls, tokenizer_file: str | PathLike) -> "Vocabulary":
        """Load a tokenizer file. Raises ValueError if the tokenizer cannot encode words independently."""
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        if not _supports_per_word_encoding(json.loads(definition)):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        token_to_id = Tokenizer.from_str(definition).get_vocab()
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in token_to_id
        ]
        return cls(
            definition,
            pa.table(
                {"id": pa.array(token_to_id.values(), pa.int32()), "piece": pieces}
            ),
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Replace each row's `text` with its token `ids`, without adding special tokens.

    Truncation and padding are disabled. Null and empty texts produce no ids. Null and duplicate `doc_id`s are
    supported, and all other columns are preserved. `common_words` limits the broadcast size and does not
    affect the result. The texts are read three times and never shuffled.

    With `round_trip`, also return the `text` that `decode` would produce, without a second Python worker per task.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    text = make_valid_utf8(or_empty("text"))
    keyed_docs = docs.select(
        struct("doc_id", xxhash64(text).alias("content")).alias("key"),
        struct("*").dropFields("text").alias("row"),
        text.alias("text"),
    )
    with dropping_shuffle_files(docs.sparkSession):
        common, rare_ids_df = _encode_distinct_words(
            keyed_docs.select("key", "text"), vocabulary, common_words
        )
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    def pack_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _pack_word_indices(texts[chunk], common.value)
                for chunk in text_chunk_slices(texts)
            ]
        )

    def assemble_batch(packed_indices: pa.Array, rare_ids: pa.Array) -> pa.Array:
        ids = _assemble_token_ids(packed_indices, rare_ids, common.value)
        decoded = (
            _decode_token_ids(ids, pieces.value)
            if round_trip
            else pa.nulls(len(ids), pa.string())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

    packed_docs = keyed_docs.select(
        "key", "row", arrow_udf(pack_batch, "binary")("text").alias("outline")
    )
    # The number of rare words grows with the corpus, so never broadcast them.
    joined = lookup_join(packed_docs, rare_ids_df.hint("merge"), ["key"], "left")
    encoded = joined.withColumn(
        "new",
        arrow_udf(assemble_batch, "ids array<int>, text string")("outline", "rare"),
    )
    row = col("row").withField("ids", col("new.ids"))
    if round_trip:
        row = row.withField("text", col("new.text"))
    return encoded.select(row.alias("row")).select("row.*")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a `text` column, including special tokens. Requires no shuffle.

    A null or empty array produces an empty text. Null and unknown ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD. All other columns are preserved.
    """
    set_default_arrow_batch_size(encoded.sparkSession)
    pieces = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(ids, pieces.value)

    return encoded.withColumn(
        "text", arrow_udf(decode_batch, "string")(coalesce("ids", array()))
    )


def build_word_table(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` in the non-null `text`s, with its `count` and token `ids`."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    encode_words = partial(_encode_words, definition=vocabulary.definition)
    return word_counts.mapInArrow(
        encode_words, "word string, count bigint, ids array<int>"
    )


def _encode_distinct_words(
    texts: DataFrame, vocabulary: Vocabulary, common_words: int
) -> tuple[Broadcast, DataFrame]:
    """Return a broadcast of common words and their ids, most frequent first, and the `rare` word ids per text `key`."""
    # Stores the word table, then the ids per rare occurrence, then those ids grouped by text. Each replaces the last.
    state = LoopState(build_word_table(texts, vocabulary))
    is_common = _build_common_word_filter(state.rows, common_words)
    common_table = (
        state.rows.filter(is_common).toArrow().sort_by([("count", "descending")])
    )
    common = texts.sparkSession.sparkContext.broadcast(
        common_table.drop_columns("count").combine_chunks()
    )

    occurrence_schema = f"key {dict(texts.dtypes)['key']}, position bigint, word string"
    rare_words = texts.mapInArrow(
        partial(_extract_rare_words, common=common), occurrence_schema
    )
    state.advance(
        lookup_join(rare_words, state.rows.filter(~is_common), ["word"]).select(
            "key", "position", "ids"
        )
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    state.advance(state.rows.groupBy("key").agg(ordered_ids.alias("rare")))
    return common, state.rows


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether splitting a text with `split_words` is guaranteed to preserve its token ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not model["dropout"]
        and all(map(stays_whole, config["added_tokens"]))
    )


def _build_common_word_filter(word_table: DataFrame, word_budget: int) -> Column:
    """Build a predicate that selects at most `word_budget` of the most frequent short words."""
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    # Log-scale histogram with eight buckets per doubling of the count, so at most 512 rows are collected.
    bucket = floor(8 * log2("count"))
    for bucket_id, num_words in sorted(
        word_table.filter(is_short).groupBy(bucket).agg(count("*")).collect(),
        reverse=True,
    ):
        word_budget -= num_words
        if word_budget < 0:
            return is_short & (bucket > bucket_id)
    return is_short


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"]):
            counts = split_words(batch["text"][chunk]).values.value_counts()
            yield pa.record_batch(counts.flatten(), names=["word", "count"])


def _encode_words(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for batch in batches:
        ids = [
            tokenizer.encode(word, add_special_tokens=False).ids
            for word in batch["word"].to_pylist()
        ]
        yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))


def _extract_rare_words(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the text `key`, `position` and `word` for each occurrence of a word that is not in `common`."""
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"]):
            words = split_words(batch["text"][chunk])
            rare_indices = np.flatnonzero(
                pc.invert(pc.is_in(words.values, common.value["word"]))
            )
            offsets = words.offsets.to_numpy()
            row_indices = offsets.searchsorted(rare_indices, "right") - 1
            columns = (
                batch["key"][chunk].take(row_indices),
                rare_indices - offsets[row_indices],
                words.values.take(rare_indices),
            )
            yield pa.record_batch(list(columns), names=["key", "position", "word"])


def _pack_word_indices(texts: pa.Array, common: pa.Table) -> pa.BinaryArray:
    """Encode each text as a compressed array of 1-based indices into `common`, with 0 for rare words.

    Most indices are small, so grouping their bytes by significance (byte shuffling) compresses well.
    """
    words = split_words(texts)
    compressor = zstandard.ZstdCompressor(level=1)
    word_indices = (
        pc.index_in(words.values, common["word"]).fill_null(-1).to_numpy() + 1
    )
    bytes_by_text = np.split(
        word_indices.astype("<u4").view(np.uint8).reshape(-1, 4),
        words.offsets.to_numpy()[1:-1],
    )
    return pa.array(
        [compressor.compress(index_bytes.T.tobytes()) for index_bytes in bytes_by_text],
        pa.binary(),
    )


def _assemble_token_ids(
    packed_indices: pa.BinaryArray, rare_ids: pa.ListArray, common: pa.Table
) -> pa.ListArray:
    """Build each text's token ids by looking up common words and filling placeholders from `rare_ids` in order."""
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, packed_indices.to_pylist()
    )
    bytes_by_text = [
        np.frombuffer(index_bytes, np.uint8).reshape(4, -1).T
        for index_bytes in decompressed
    ]
    word_indices = (
        np.ascontiguousarray(np.concatenate(bytes_by_text)).view("<i4").ravel() - 1
    )
    rare_ids = rare_ids.flatten()
    word_indices[word_indices < 0] = len(common) + np.arange(len(rare_ids))
    ids_by_word = pa.concat_arrays(
        [*common["ids"].cast(rare_ids.type).chunks, rare_ids]
    ).take(word_indices)
    return group_ids_by_text(np.cumsum([0, *map(len, bytes_by_text)]), ids_by_word)


def _decode_token_ids(ids: pa.ListArray, piece_table: pa.Table) -> pa.StringArray:
    """Decode each list of ids by hash joining to `piece_table` on `id` and concatenating the `piece` values."""
    texts = []
    pieces = piece_table["piece"].combine_chunks()
    for chunk_ids in (
        ids[chunk] for chunk in chunk_slices(pc.list_value_length(ids), _IDS_PER_CHUNK)
    ):
        joined = pieces.take(
            pc.index_in(chunk_ids.flatten(), piece_table["id"])
        ).fill_null(b"")
        pieces_by_text = pa.ListArray.from_arrays(
            pc.subtract(chunk_ids.offsets, chunk_ids.offsets[0]), joined
        )
        texts += [
            text.decode(errors="replace")
            for text in pc.binary_join(pieces_by_text, b"").to_pylist()
        ]
    return pa.array(texts, pa.string())

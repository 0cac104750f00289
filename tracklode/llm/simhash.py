"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and a Gray-order index."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from tracklode.llm.frames import (
    join_documents,
    with_row_key,
    apply_row_udf,
    encode_utf8,
)
from tracklode.llm.gray_index import find_spanning_edges
from tracklode.operators.components import connected_components
from tracklode.operators.joins import lookup_join
from tracklode.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42
# Maximum number of shingle hashes to unpack into bits at a time.
_SHINGLES_PER_CHUNK = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint in which each bit is 1 if it is set in more than half of the shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    `shingle_words` words is a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return apply_row_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words),
        "bigint",
        encode_utf8(text),
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for every input row.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. Each connected
    component is identified by its smallest id, which is null only if all of its ids are null.
    Texts with no words are linked like any others. Duplicate rows are preserved and other columns are
    ignored. Fingerprints are deduplicated before the search, so each is indexed only once.
    """
    fingerprints_df = _fingerprint_docs(docs.select("doc_id", "text"), shingle_words)
    components_df = _find_components(fingerprints_df, max_distance)
    component_lookup_df = lookup_join(
        components_df.select("code", "component"),
        _select_representatives(components_df),
        ["component"],
    )
    return lookup_join(fingerprints_df, component_lookup_df, ["code"]).select(
        "key.doc_id",
        col("code").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hash.
    """
    representatives_df = _select_representatives(
        _find_components(_fingerprint_docs(docs, shingle_words), max_distance)
    )
    return join_documents(
        docs, representatives_df.select(col("leader").alias("key"))
    ).select("row.*")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _fingerprint_docs(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        with_row_key(docs).select(
            "key", simhash("row.text", shingle_words).alias("code")
        )
    )


def _find_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `code` with its `component`, row count (`rows`) and smallest sort key (`first`)."""
    sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    codes_df = materialize(
        fingerprints_df.groupBy("code").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    components_df = connected_components(
        find_spanning_edges(codes_df, max_distance)
    ).withColumnRenamed("node", "code")
    return materialize(
        codes_df.join(components_df, "code", "left").withColumn(
            "component", coalesce("component", "code")
        )
    )


def _select_representatives(components_df: DataFrame) -> DataFrame:
    representative_key = F.min("first")["key"].alias("leader")
    return components_df.groupBy("component").agg(
        representative_key, F.sum("rows").alias("component_size")
    )

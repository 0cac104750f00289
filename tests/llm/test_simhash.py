import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string, shiftrightunsigned, xxhash64
from xxhash import xxh64_intdigest

from tests.compare import assert_rows_equal, run_query, rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.test_operators import reference_components
from tracklode.llm import gray_index, jobs, simhash


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def reference_groups(docs: list[tuple]) -> list[tuple]:
    """Return each row's ID, fingerprint, and its connected component's minimum ID and size, by comparing all pairs."""
    codes = [reference_simhash(text) for _, text, *_ in docs]
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if (codes[a] ^ codes[b]).bit_count() <= 3
    ]
    group_by_index = {i: group for group in reference_components(edges) for i in group}
    groups = [group_by_index.get(i, {i}) for i in range(len(docs))]
    min_ids = [
        min((docs[i][0] for i in group if docs[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (doc[0], f"{code:016x}", min_id, len(group))
        for doc, code, min_id, group in zip(docs, codes, min_ids, groups)
    ]


def create_codes_df(spark, codes):
    return spark.createDataFrame(
        pa.table({"code": np.array(sorted(codes), np.uint64).view(np.int64)})
    )


def test_gray_rank_inverts_gray_code(spark):
    ranks_df = spark.range(500).select(xxhash64("id").alias("rank"))
    code = col("rank").bitwiseXOR(shiftrightunsigned("rank", 1))
    assert ranks_df.filter(gray_index.gray_rank(code) != col("rank")).isEmpty()


@pytest.mark.parametrize(
    "max_distance, segment_codes", [(3, 17), (6, 400), (1, 10_000)]
)
def test_index_connected_components_match_brute_force(
    spark, max_distance, segment_codes
):
    rng = random.Random(max_distance)
    codes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    while len(codes) < 1500:
        bits_to_flip = rng.sample(range(64), rng.randint(1, max_distance + 2))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in bits_to_flip))
    edges = gray_index.find_spanning_edges(
        create_codes_df(spark, set(codes)), max_distance, segment_codes
    ).collect()
    reference_edges = (
        (a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= max_distance
    )
    assert reference_components(
        (a % 2**64, b % 2**64) for a, b in edges
    ) == reference_components(reference_edges)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster = {1 << a | 1 << b for a in range(64) for b in range(64)}
    edges = gray_index.find_spanning_edges(
        create_codes_df(spark, cluster), 4, segment_codes=700
    ).collect()
    assert [len(group) for group in reference_components(edges)] == [len(cluster)]
    assert len(edges) < 7 * len(cluster)


def test_upper_index_levels_prune_most_segment_pairs(spark):
    codes_df = spark.range(32_000).select(xxhash64("id").alias("code"))
    assert (
        gray_index.find_candidate_segment_pairs(codes_df, 3, segment_codes=32).count()
        < 0.1 * 1000**2
    )


def test_groups_match_reference_for_edge_cases_and_chained_edits(spark):
    rng = random.Random(1)
    words, edited_docs = prose(rng, 1500).split(), []
    for doc_id in range(160, 100, -1):
        words[rng.randrange(len(words))] = "changed"
        edited_docs.append((doc_id, " ".join(words), "a"))
    docs = make_edge_case_documents() + edited_docs
    groups_df = simhash.near_duplicates(create_documents_df(spark, docs))
    assert_rows_equal(
        groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint")),
        reference_groups(docs),
    )


def test_near_duplicate_groups_job_matches_brute_force(spark, typical):
    expected = reference_groups(
        run_query(typical, "SELECT doc_id, text FROM documents")
    )
    assert_rows_equal(jobs.near_duplicate_groups(spark, typical), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs = make_edge_case_documents()
    deduplicated_df = simhash.drop_near_duplicates(
        create_documents_df(spark, docs + docs)
    )
    assert_rows_equal(
        deduplicated_df,
        with_conflicting_columns([docs[i] for i in (0, 3, 4, 5, 6, 7, 10, 11, 13, 14)]),
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash.near_duplicates(create_documents_df(spark, []))) == []

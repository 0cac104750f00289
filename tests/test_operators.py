"""Test the distributed operators against brute-force reference implementations."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.compare import assert_rows_equal, rows
from tests.samples import create_df
from tracklode.operators import cooccurrence, joins, ranking, similarity
from tracklode.operators.components import connected_components
from tracklode.operators.medians import exact_median
from tracklode.operators.overlap_index import OverlapIndex


@pytest.fixture
def chance() -> random.Random:
    return random.Random(0)


def reference_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def create_memberships_df(spark, sets: dict, key_col: str):
    return create_df(
        spark,
        f"{key_col} int, item int",
        [(key, item) for key, items in sets.items() for item in items],
    )


def make_near_duplicate_sets(chance: random.Random) -> dict[int, set]:
    """Mutate a few template sets, leaving many pairs exactly at a similarity threshold and one item in nearly all sets."""
    sets = [{0, *chance.sample(range(60), size)} for size in (0, 1, 3, 4, 7, 9, 19, 50)]
    while len(sets) < 160:
        variant = set(chance.choice(sets))
        variant ^= set(
            chance.sample(
                [*variant, chance.randrange(200)], chance.choice([0, 1, 1, 2])
            )
        )
        sets.append(variant or {1})
    return dict(enumerate(sets))


def reference_similar_pairs(sets: dict, threshold: Fraction) -> list[tuple]:
    pairs = combinations(sets.items(), 2)
    return [
        (a, b, len(x), len(y), len(x & y))
        for (a, x), (b, y) in pairs
        if len(x & y) >= threshold * len(x | y)
    ]


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    left_df = create_df(spark, "key int, x int", [(1, 1), (None, 2)])
    right_df = create_df(spark, "key int, y int", [(1, 3), (None, 4)])
    assert_rows_equal(joins.lookup_join(left_df, right_df, ["key"]), [(1, 1, 3)])
    assert_rows_equal(
        joins.lookup_join(left_df, right_df, ["key"], null_safe=True),
        [(1, 1, 3), (None, 2, 4)],
    )


def test_tiled_join_matches_inner_join(spark, chance):
    left_df, right_df = (
        create_df(
            spark,
            f"key int, {value_col} int",
            [
                (chance.choice([0, 0, 0, 1, unmatched_key, None]), n % 50)
                for n in range(90)
            ],
        )
        for value_col, unmatched_key in (("x", 2), ("y", 3))
    )
    assert rows(joins.tiled_join(left_df, right_df, ["key"], tile_rows=7)) == rows(
        left_df.join(right_df, "key")
    )


def test_first_and_last_per_key_return_whole_rows(spark):
    df = create_df(
        spark,
        "key int, at int, x int, y int",
        [(0, 2, 5, 5), (0, 1, None, 4), (0, 3, 6, None)],
    )
    assert_rows_equal(ranking.first_per_key(df, ["key"], ["at"]), [(0, 1, None, 4)])
    assert_rows_equal(ranking.last_per_key(df, ["key"], ["at"]), [(0, 3, 6, None)])


def test_number_rows_is_consecutive_across_range_partitions(
    spark, chance, many_partitions
):
    values = [chance.choice([0, chance.randrange(500)]) for _ in range(2000)]
    numbered_df = ranking.number_rows(
        create_df(spark, "x int", [(x,) for x in values]), [desc("x")], "n", start=7
    )
    assert_rows_equal(
        numbered_df.select("n", "x"), list(enumerate(sorted(values, reverse=True), 7))
    )


@pytest.mark.parametrize("salts", [1, 5, 1024])
def test_take_within_budget_stops_at_first_row_over_budget(spark, chance, salts):
    costs = {key: chance.choices([1, 1, 1, 2, 9, 31], k=40) for key in range(30)}
    costs_df = create_df(
        spark,
        "key int, at int, cost int",
        [(key, *row) for key in costs for row in enumerate(costs[key])],
    )
    expected = [
        (key, position, cost, running_total - cost, position + 1)
        for key in costs
        for position, (cost, running_total) in enumerate(
            zip(costs[key], accumulate(costs[key]))
        )
        if running_total <= 30
    ]
    assert_rows_equal(
        ranking.take_within_budget(costs_df, ["key"], ["at"], "cost", 30, salts),
        expected,
    )


def test_exact_median_across_bucket_boundaries(spark, chance):
    boundary_values = [
        -(2**31),
        -65_537,
        -1,
        0,
        1,
        65_535,
        65_536,
        65_537,
        200_000,
        2**31 - 1,
    ]
    groups = {key: chance.choices(boundary_values, k=key % 9 + 1) for key in range(90)}
    values_df = create_df(
        spark,
        "key int, x int",
        [(key, x) for key in groups for x in [*groups[key], None]] + [(-1, None)],
    )
    expected = [(key, float(statistics.median(group))) for key, group in groups.items()]
    assert_rows_equal(exact_median(values_df, ["key"], "x", "median"), expected)


@pytest.mark.parametrize("chunk_edges", [1, 100_000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, chance, many_partitions, chunk_edges
):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1000, 1100)]
        + [(5000, 5000)]
    )
    edges += [
        (chance.randrange(2000, 2200), chance.randrange(2000, 2200)) for _ in range(100)
    ]
    nodes_by_component = defaultdict(set)
    for node, component_id in connected_components(
        create_df(spark, "a int, b int", edges * 2), chunk_edges
    ).collect():
        nodes_by_component[component_id].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_similar_pairs_matches_brute_force(spark, chance, threshold):
    sets = make_near_duplicate_sets(chance)
    assert_rows_equal(
        similarity.similar_pairs(create_memberships_df(spark, sets, "set"), threshold),
        reference_similar_pairs(sets, threshold),
    )


def test_minhash_has_no_false_positives_and_always_finds_identical_sets(spark, chance):
    sets = make_near_duplicate_sets(chance)
    threshold = Fraction(1, 2)
    pairs = set(
        rows(
            similarity.minhash_similar_pairs(
                create_memberships_df(spark, sets, "set"), threshold, bands=1, rows=8
            )
        )
    )
    assert (
        set(reference_similar_pairs(sets, Fraction(1)))
        <= pairs
        < set(reference_similar_pairs(sets, threshold))
    )


def test_minhash_finds_all_pairs_in_skewed_buckets(spark, chance):
    sets = make_near_duplicate_sets(chance)
    threshold = Fraction(4, 5)
    pairs_df = similarity.minhash_similar_pairs(
        create_memberships_df(spark, sets, "set"), threshold
    )
    assert_rows_equal(pairs_df, reference_similar_pairs(sets, threshold))


@pytest.mark.parametrize("crowd", [3, 1000])
def test_spanning_edges_preserve_connected_components(spark, chance, crowd):
    sets = make_near_duplicate_sets(chance)
    threshold = Fraction(4, 5)
    edges = similarity.spanning_edges(
        create_memberships_df(spark, sets, "set"), threshold, crowd
    ).collect()
    assert reference_components(edges) == reference_components(
        pair[:2] for pair in reference_similar_pairs(sets, threshold)
    )


def test_spanning_edge_count_is_linear_for_large_cluster(spark):
    sets = {i: {*range(30), 1000 + i} - {i % 30} for i in range(600)}
    edges = similarity.spanning_edges(
        create_memberships_df(spark, sets, "set"), Fraction(4, 5)
    ).collect()
    assert reference_components(edges) == {frozenset(sets)}
    assert len(edges) < 6 * len(sets)


@pytest.fixture
def groups(chance) -> dict[int, set]:
    """Generate many small groups and a few large ones, three of which are identical."""
    sizes = [70, 60, 55, 40, *chance.choices(range(1, 12), k=60)]
    return dict(
        enumerate(
            [set(range(30, 110))] * 3
            + [set(chance.sample(range(80), size)) for size in sizes]
        )
    )


def reference_overlaps(groups: dict, min_shared: int) -> list[tuple]:
    groups_by_item = {
        item: {key for key in groups if item in groups[key]}
        for item in set().union(*groups.values())
    }
    return [
        (a, len(x), b, len(y), len(x & y))
        for a, x in groups_by_item.items()
        for b, y in groups_by_item.items()
        if a != b and len(x & y) >= min_shared
    ]


@pytest.mark.parametrize("min_shared, large_group", [(2, 1000), (7, 1000), (4, 8)])
def test_frequent_pairs(spark, groups, min_shared, large_group):
    pairs = rows(
        cooccurrence.frequent_pairs(
            create_memberships_df(spark, groups, "group"), min_shared, large_group
        )
    )
    reversed_pairs = [(*pair[2:4], *pair[:2], pair[4]) for pair in pairs]
    assert sorted(pairs + reversed_pairs) == sorted(
        reference_overlaps(groups, min_shared)
    )


@pytest.mark.parametrize(
    "large_group, most_set_aside", [(1000, 64), (30, 64), (3, 64), (3, 4)]
)
def test_top_cooccurring_items_are_independent_of_large_group_handling(
    spark, groups, monkeypatch, large_group, most_set_aside
):
    monkeypatch.setattr(cooccurrence, "MOST_SET_ASIDE", most_set_aside)
    ranked_pairs = defaultdict(list)
    for pair in sorted(
        reference_overlaps(groups, 3), key=lambda pair: (-pair[4], pair[3], pair[2])
    ):
        ranked_pairs[pair[0]].append(pair)
    result_df = cooccurrence.top_cooccurring_items(
        create_memberships_df(spark, groups, "group"), 4, 3, large_group
    )
    assert_rows_equal(
        result_df,
        [
            (*pair, rank)
            for pairs in ranked_pairs.values()
            for rank, pair in enumerate(pairs[:4], 1)
        ],
    )


def test_large_dissimilar_groups_use_index_search_instead_of_all_pairs(
    spark, monkeypatch
):
    num_items = 5000
    candidate_counts = []
    original_candidates = OverlapIndex.candidates
    membership_matrix = np.random.default_rng(0).integers(2, size=(num_items, 24))

    def spy_candidates(index, queries):
        candidates_df = original_candidates(index, queries)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(OverlapIndex, "candidates", spy_candidates)
    result_df = cooccurrence.top_cooccurring_items(
        create_df(
            spark, "item int, group int", np.argwhere(membership_matrix).tolist()
        ),
        10,
        3,
    )
    expected = []
    groups_per_item = membership_matrix.sum(axis=1)
    for a in range(num_items):
        overlaps = (
            membership_matrix @ membership_matrix[a] * (np.arange(num_items) != a)
        )
        top_items = np.lexsort((groups_per_item, -overlaps))[:10].tolist()
        expected += [
            (a, b, int(overlaps[b]), rank)
            for rank, b in enumerate(top_items, 1)
            if overlaps[b] >= 3
        ]
    assert_rows_equal(result_df.select("a", "b", "shared", "place"), expected)
    assert sum(candidate_counts) < 10_000_000

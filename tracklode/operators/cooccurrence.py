"""Exact item co-occurrence counts that avoid self-joining large groups.

The input has one distinct row per `group` and `item`. It is read several times, so materialize it first.

Each item defers its large groups, always including its `min_shared` - 1 largest. A group generates a pair
only if at least one of the two items has not deferred it. Groups deferred by both items are then counted
by intersecting their short deferred lists. Pairs that co-occur only in deferred groups are found by
searching an index of those lists.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    asc,
    bit_count,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from tracklode.operators.joins import lookup_join, tiled_join, union_all
from tracklode.operators.overlap_index import OverlapIndex
from tracklode.operators.ranking import number_rows, top_n_per_key, with_unique_id
from tracklode.sources.workspace import LoopState, materialize

# Groups larger than this are deferred instead of being expanded into pairs.
LARGE_GROUP_THRESHOLD = 1024
# Cap on deferred groups per item. Any further groups generate pairs as usual.
MOST_SET_ASIDE = 64

_PAIR_COLUMNS = ["a", "groups_a", "b", "groups_b"]
# Number of 64-bit words in each item's group membership bitmap.
_BITMAP_WORDS = 4


def frequent_pairs(
    members: DataFrame, min_shared: int, large_group: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return all item pairs `a` < `b` whose `shared` group count is at least `min_shared`.

    `groups_a` and `groups_b` hold each item's total group count.
    """
    items, postings = _split_large_groups(members, min_shared, large_group)
    direct_pairs = _count_cooccurring_pairs(items, postings, min_shared).filter(
        col("a") < col("b")
    )
    searchable_items = items.filter(size("list") >= min_shared)
    if searchable_items.isEmpty():
        return direct_pairs
    deferred_lists = _distinct_lists(searchable_items)
    index = OverlapIndex(deferred_lists.withColumnRenamed("query", "target"))
    matches = materialize(
        index.search(deferred_lists.withColumn("needed", lit(min_shared)))
    )
    query_items = materialize(
        lookup_join(searchable_items, deferred_lists, ["list"]).select(
            "query", "item", "groups"
        )
    )
    item_matches = materialize(
        tiled_join(matches, query_items.toDF("query", "a", "groups_a"), ["query"])
    )
    index_pairs = tiled_join(
        item_matches, query_items.toDF("target", "b", "groups_b"), ["target"]
    ).filter(col("a") < col("b"))
    return _merge_pair_counts(direct_pairs, index_pairs)


def top_cooccurring_items(
    members: DataFrame,
    count: int,
    min_shared: int,
    large_group: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """For each item `a`, return the top `count` items `b` that share at least `min_shared` groups with it.

    `place` ranks them by shared group count descending, then by total group count and item value ascending.
    """
    items, postings = _split_large_groups(members, min_shared, large_group)
    top_direct_pairs = top_n_per_key(
        _count_cooccurring_pairs(items, postings, min_shared),
        ["a"],
        _ranking_order(),
        count,
    )
    searchable_items = items.filter(size("list") >= min_shared)
    if searchable_items.isEmpty():
        return top_direct_pairs
    return top_n_per_key(
        _merge_pair_counts(
            top_direct_pairs, _top_by_list_overlap(searchable_items, count, min_shared)
        ),
        ["a"],
        _ranking_order(),
        count,
    )


def _ranking_order() -> list[Column]:
    return [desc("shared"), asc("groups_b"), asc("b")]


def _merge_pair_counts(direct_pairs: DataFrame, index_pairs: DataFrame) -> DataFrame:
    """Merge both sets of pairs, keeping the larger count, since the index undercounts pairs also found directly."""
    return (
        union_all(direct_pairs, index_pairs)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared"))
    )


def _distinct_lists(items: DataFrame) -> DataFrame:
    """Assign a `query` ID to each distinct `list`, since items with the same list get the same search results."""
    return with_unique_id(items.select("list").distinct(), "query")


def _split_large_groups(
    members: DataFrame, min_shared: int, large_group: int
) -> tuple[DataFrame, DataFrame]:
    """Return items with their `groups` count and deferred `list`, and postings flagged `is_aside` if deferred.

    Items and groups get integer IDs to keep the many pair rows compact, with groups numbered by descending
    size. Each posting carries its item's `sketch`: the group bitmap and its collision count (`clashes`),
    plus a single-word bitmap and collision count for the deferred list alone.
    """
    if min_shared < 2:
        raise ValueError("Pairs must share at least two groups")
    frequent_items = (
        members.groupBy("item")
        .agg(F.count("*").alias("groups"))
        .filter(col("groups") >= min_shared)
    )
    frequent_members = materialize(lookup_join(members, frequent_items, ["item"]))
    group_sizes = materialize(
        frequent_members.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    groups = number_rows(group_sizes, [desc("size"), "group"], "group_no")
    encoded_members = materialize(
        lookup_join(frequent_members, groups, ["group"]).drop("group")
    )
    deferred_lists = (
        top_n_per_key(
            encoded_members, ["item"], ["group_no"], max(MOST_SET_ASIDE, min_shared)
        )
        .filter((col("place") < min_shared) | (col("size") > large_group))
        .groupBy("item", "groups")
        .agg(sort_array(collect_list("group_no")).alias("list"))
    )
    words = [
        expr(
            f"bit_or(if(group_no div 64 % {_BITMAP_WORDS} = {word}, shiftleft(1L, int(group_no % 64)), 0))"
        )
        for word in range(_BITMAP_WORDS)
    ]
    collisions = F.count("*") - reduce(add, map(bit_count, words))
    sketch = struct(
        collisions.alias("clashes"),
        *(bits.alias(f"bits{word}") for word, bits in enumerate(words)),
    )
    list_bitmap = expr(
        "aggregate(list, 0L, (bits, group_no) -> bits | shiftleft(1L, int(group_no % 64)))"
    )
    full_sketch = (
        col("sketch")
        .withField("listed", list_bitmap)
        .withField("list_clashes", size("list") - bit_count(list_bitmap))
    )
    item_sketches = deferred_lists.join(
        encoded_members.groupBy("item").agg(sketch.alias("sketch")), "item"
    )
    items = with_unique_id(item_sketches.withColumn("sketch", full_sketch), "item_no")
    postings = lookup_join(
        encoded_members.select("group_no", "item"), items, ["item"]
    ).select(
        "group_no",
        "item_no",
        "sketch",
        array_contains("list", col("group_no")).alias("is_aside"),
    )
    return items, materialize(postings)


def _count_cooccurring_pairs(
    items: DataFrame, postings: DataFrame, min_shared: int
) -> DataFrame:
    """Return qualifying pairs, in both directions, that share at least one group not deferred by both items.

    Most pairs co-occur once and have little other overlap. The bitmaps give an upper bound on the shared
    count, which prunes those pairs in the join, before they are shuffled. Most remaining candidates are
    filtered out after counting direct co-occurrences, before their deferred lists are joined in.
    """
    sketch = col("sketch")
    other_sketch = col("other_sketch")
    shared_bit_counts = (
        bit_count(sketch[f"bits{word}"].bitwiseAND(other_sketch[f"bits{word}"]))
        for word in range(_BITMAP_WORDS)
    )
    max_shared = reduce(
        add, shared_bit_counts, least(sketch["clashes"], other_sketch["clashes"])
    )
    shared_list_bits = bit_count(sketch["listed"].bitwiseAND(other_sketch["listed"]))
    max_shared_deferred = shared_list_bits + least(
        sketch["list_clashes"], other_sketch["list_clashes"]
    )
    active_postings = (
        postings.filter(~col("is_aside"))
        .drop("is_aside")
        .toDF("group_no", "other_no", "other_sketch")
    )
    pairs = (
        tiled_join(active_postings, postings, ["group_no"])
        .filter(
            (col("is_aside") | (col("other_no") < col("item_no")))
            & (max_shared >= min_shared)
        )
        .groupBy(
            least("item_no", "other_no").alias("no_a"),
            greatest("item_no", "other_no").alias("no_b"),
        )
        .agg(F.count("*").alias("met"), F.max(max_shared_deferred).alias("aside"))
        .filter(col("met") + col("aside") >= min_shared)
    )
    for side in "ab":
        item_lookup = items.select("item_no", "item", "groups", "list")
        pairs = lookup_join(
            pairs,
            item_lookup.toDF(f"no_{side}", side, f"groups_{side}", f"list_{side}"),
            [f"no_{side}"],
        )
    pair_counts = pairs.withColumn(
        "shared", col("met") + size(array_intersect("list_a", "list_b"))
    )
    swapped_columns = (
        col(old).alias(new)
        for old, new in zip(_PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2], _PAIR_COLUMNS)
    )
    both_directions = inline(array(struct(*_PAIR_COLUMNS), struct(*swapped_columns)))
    return pair_counts.filter(col("shared") >= min_shared).select(
        both_directions, "shared"
    )


def _top_by_list_overlap(items: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Return each item's top matches, counting only deferred groups.

    A search is cheap when few of a list's groups may be missing. The first iteration therefore requires all
    of them, and the threshold is relaxed only for lists that still have too few matches. Among items with
    the same list, only the top `count` + 1 can appear in any item's top `count`.
    """
    top_items = top_n_per_key(items, ["list"], ["groups", "item"], count + 1)
    target = struct(col("item").alias("b"), col("groups").alias("groups_b"))
    index = OverlapIndex(top_items.select(target.alias("target"), "list"))
    deferred_lists = _distinct_lists(items)
    pending = LoopState(deferred_lists)
    results = []
    max_missing = 0
    while not pending.rows.isEmpty():
        queries = pending.rows.withColumn(
            "needed", greatest(size("list") - max_missing, lit(min_shared))
        )
        matches = index.search(queries).select("query", "target.*", "shared")
        results.append(
            materialize(top_n_per_key(matches, ["query"], _ranking_order(), count + 1))
        )
        completed = results[-1].filter(col("place") > count)
        pending.advance(
            queries.filter(col("needed") > min_shared).join(
                completed, "query", "left_anti"
            )
        )
        max_missing += 1 + max_missing // 4
    query_items = (
        lookup_join(items, deferred_lists, ["list"])
        .select("query", "item", "groups")
        .toDF("query", "a", "groups_a")
    )
    return lookup_join(query_items, union_all(*results).distinct(), ["query"]).filter(
        col("a") != col("b")
    )

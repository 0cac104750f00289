"""Hamming-distance self-join on 64-bit codes, using a hierarchical index over their Gray order.

Codes that are adjacent in Gray order share their leading bits, even across a prefix boundary. Any
range of the sorted codes can therefore be summarised by a node: a `mask` of the bits on which the
whole range agrees, and their `pattern`. A parent holds the bits common to all its children, so the
distance between two nodes is a lower bound for their descendants, and node pairs that already exceed
the threshold are pruned. Based on Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", EDBT 2015.

Spark joins traverse the upper levels down to segments, which are of equal size regardless of skew.
The lower levels are traversed within a task for each remaining segment pair.

Two codes within distance d differ in at most d // 2 bits of one of their halves. The hierarchy is
built twice, once with each half leading, and each also prunes by that tighter bound. For d = 3 a
segment is then compared with about log n others rather than log³ n, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    floor,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from tracklode.operators.joins import repartition_for_fanout
from tracklode.operators.ranking import number_rows
from tracklode.sources.workspace import materialize

SEGMENT_CODES = 8192

_HALF = 32
_UPPER_FANOUT = 8
_LOWER_FANOUT = 4
# Maximum number of node pairs that a task expands at a time.
_PAIRS_PER_CHUNK = 1 << 15

_Level = tuple[np.ndarray, np.ndarray]


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence. The sequence is cyclic, so signed ordering also works."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def find_spanning_edges(
    codes: DataFrame, max_distance: int, segment_codes: int = SEGMENT_CODES
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all `code` pairs within `max_distance`.

    Codes must be distinct and non-null. Each segment pair yields a spanning forest of its matches,
    so the edge count of a dense cluster is proportional to its size.
    """
    pairs = find_candidate_segment_pairs(codes, max_distance, segment_codes)
    forests = pairs.mapInArrow(
        partial(_build_spanning_forests, max_distance=max_distance),
        "turned boolean, a bigint, b bigint",
    )
    return forests.select(
        *(_swap_halves(col(side), col("turned")).alias(side) for side in "ab")
    )


def find_candidate_segment_pairs(
    codes: DataFrame, max_distance: int, segment_codes: int = SEGMENT_CODES
) -> DataFrame:
    """Return the segment pairs `a` <= `b` not pruned by the upper levels, with `codes_a` and `codes_b`."""
    num_codes = codes.count()
    segments = _build_segments(codes, num_codes, segment_codes)
    levels = [segments.drop("codes")]
    while segment_codes * _UPPER_FANOUT ** (len(levels) - 1) < num_codes:
        levels.append(_build_parent_level(levels[-1]))

    pairs = levels.pop().select(
        "turned", col("node").alias("a"), col("node").alias("b")
    )
    for level in reversed(levels):
        pairs = _expand_child_pairs(pairs, level, max_distance)
    for side in "ab":
        side_segments = segments.select("turned", "node", "codes").toDF(
            "turned", side, f"codes_{side}"
        )
        pairs = repartition_for_fanout(pairs, "turned", side).join(
            side_segments, ["turned", side]
        )
    return pairs


def _swap_halves(code: Column, should_swap: Column) -> Column:
    """Swap the upper and lower 32 bits of `code` where `should_swap` is true."""
    return when(
        should_swap, shiftleft(code, _HALF).bitwiseOR(shiftrightunsigned(code, _HALF))
    ).otherwise(code)


def _shared_bits(mask: Column, pattern: Column) -> list[Column]:
    """Return aggregate expressions for the `mask` and `pattern` of the bits common to all rows in a group."""
    differing_bits = bit_and(pattern).bitwiseXOR(bit_or(pattern))
    return [
        bit_and(mask).bitwiseAND(bitwise_not(differing_bits)).alias("mask"),
        bit_and(pattern).alias("pattern"),
    ]


def _build_segments(codes: DataFrame, num_codes: int, segment_codes: int) -> DataFrame:
    """Split both the original and half-swapped (`turned`) codes into Gray-ordered segments numbered by `node`."""
    variants = codes.select("code", explode(lit([False, True])).alias("turned"))
    ranked = variants.withColumn(
        "code", _swap_halves(col("code"), col("turned"))
    ).withColumn("rank", gray_rank(col("code")))
    position = col("place") - when(col("turned"), num_codes).otherwise(0)
    segmented = number_rows(ranked, ["turned", "rank"], "place", start=0).withColumn(
        "node", floor(position / segment_codes)
    )
    sorted_codes = sort_array(collect_list(struct("rank", "code")))["code"].alias(
        "codes"
    )
    return materialize(
        segmented.groupBy("turned", "node").agg(
            *_shared_bits(lit(-1), col("code")), sorted_codes
        )
    )


def _build_parent_level(level: DataFrame) -> DataFrame:
    groups = level.groupBy("turned", floor(col("node") / _UPPER_FANOUT).alias("node"))
    return groups.agg(*_shared_bits(col("mask"), col("pattern")))


def _expand_child_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: int
) -> DataFrame:
    """Expand node pairs into child pairs, pruning those that exceed the distance bounds."""
    for side in "ab":
        parent = floor(col("node") / _UPPER_FANOUT).alias(side)
        child_nodes = children.select(
            "turned", parent, struct("node", "mask", "pattern").alias(f"child_{side}")
        )
        pairs = pairs.join(child_nodes, ["turned", side])
    a, b = col("child_a"), col("child_b")
    diff = (
        a["pattern"]
        .bitwiseXOR(b["pattern"])
        .bitwiseAND(a["mask"])
        .bitwiseAND(b["mask"])
    )
    upper_diff = shiftrightunsigned(diff, _HALF)
    is_candidate = (bit_count(diff) <= max_distance) & (
        bit_count(upper_diff) <= max_distance // 2
    )
    return pairs.filter((a["node"] <= b["node"]) & is_candidate).select(
        "turned", a["node"].alias("a"), b["node"].alias("b")
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """For each segment pair, emit an edge from every non-root code to the root of its connected component."""
    for batch in batches:
        for is_swapped, *segments in zip(
            batch["turned"].to_pylist(), batch["codes_a"], batch["codes_b"]
        ):
            left, right = (
                segment.values.to_numpy().view(np.uint64) for segment in segments
            )
            same_segment = left[0] == right[0]
            codes = (left if same_segment else np.concatenate([left, right])).view(
                np.int64
            )
            root = np.arange(len(codes))
            for a, b in _find_near_pairs(left, right, same_segment, max_distance):
                root = _union_sets(root, a, b if same_segment else b + len(left))
            non_roots = np.flatnonzero(root != np.arange(len(codes)))
            edges = {"a": codes[non_roots], "b": codes[root[non_roots]]}
            yield pa.record_batch(
                {"turned": np.full(len(non_roots), is_swapped), **edges}
            )


def _build_hierarchy(codes: np.ndarray, capacity: int) -> list[_Level]:
    """Build the masks and patterns of each level, from the leaves up to a root that can cover `capacity` codes."""
    levels = [(~np.zeros_like(codes), codes)]
    while _LOWER_FANOUT ** (len(levels) - 1) < capacity:
        masks, patterns = levels[-1]
        starts = np.arange(0, len(masks), _LOWER_FANOUT)
        set_in_all = np.bitwise_and.reduceat(patterns, starts)
        set_in_any = np.bitwise_or.reduceat(patterns, starts)
        levels.append(
            (
                np.bitwise_and.reduceat(masks, starts) & ~(set_in_all ^ set_in_any),
                set_in_all,
            )
        )
    return levels


def _find_near_pairs(
    left: np.ndarray, right: np.ndarray, same_segment: bool, max_distance: int
) -> Iterator[_Level]:
    """Yield the indices of matching code pairs from two segments, in chunks of bounded size."""
    capacity = max(len(left), len(right))
    tree_a = _build_hierarchy(left, capacity)
    tree_b = _build_hierarchy(right, capacity)
    child_a, child_b = np.divmod(np.arange(_LOWER_FANOUT**2), _LOWER_FANOUT)
    stack = [(len(tree_a), np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            yield a, b
            continue
        (masks_a, patterns_a), (masks_b, patterns_b) = (
            tree_a[level - 1],
            tree_b[level - 1],
        )
        a, b = (
            np.add.outer(a * _LOWER_FANOUT, child_a).ravel(),
            np.add.outer(b * _LOWER_FANOUT, child_b).ravel(),
        )
        is_valid = (
            (a < len(masks_a))
            & (b < len(masks_b))
            & ((a <= b) if same_segment else True)
        )
        a, b = a[is_valid], b[is_valid]
        diff = (patterns_a[a] ^ patterns_b[b]) & masks_a[a] & masks_b[b]
        upper_diff = diff >> _HALF
        is_candidate = (np.bitwise_count(diff) <= max_distance) & (
            np.bitwise_count(upper_diff) <= max_distance // 2
        )
        a, b = a[is_candidate], b[is_candidate]
        stack += [
            (level - 1, a[i : i + _PAIRS_PER_CHUNK], b[i : i + _PAIRS_PER_CHUNK])
            for i in range(0, len(a), _PAIRS_PER_CHUNK)
        ]


def _union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of `a` and `b` pairwise. `root` maps each element to its set's smallest member."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root

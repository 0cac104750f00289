"""Jaccard set-similarity joins that avoid an all-pairs comparison.

Input is one distinct row per `set` and `item`. Sets stay in long format throughout, so their size is
not limited by task memory. Identical sets are deduplicated and compared once, via a canonical set.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    ifnull,
    least,
    lit,
    log2,
    max_by,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tracklode.functions.numbers import hash_bucket
from tracklode.operators.components import connected_components
from tracklode.operators.joins import lookup_join, tiled_join, union_all
from tracklode.sources.workspace import materialize

# An item's bucket counts as large while its set count exceeds this multiple of the current hub count.
LARGE_BUCKET_THRESHOLD = 32


def similar_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs `a` < `b` whose Jaccard index meets the threshold, with `size_a`, `size_b` and `shared`.

    Uses prefix and position filters (Xiao, Wang, Lin and Yu, WWW 2008) and a bitmap filter (Sandes,
    Teodoro and Melo, 2020), none of which produces false negatives.
    """
    set_mapping, canonical_members = _deduplicate_sets(members)
    prefixes = _build_prefixes(canonical_members, threshold)
    return _expand_duplicate_pairs(
        _verify_candidates(
            _generate_candidates(prefixes, prefixes, threshold),
            canonical_members,
            threshold,
        ),
        set_mapping,
    )


def minhash_similar_pairs(
    members: DataFrame, threshold: Fraction, bands: int = 48, rows: int = 3
) -> DataFrame:
    """Approximate `similar_pairs` by considering only sets that share a MinHash bucket with another set.

    A pair with index J is missed with probability at most (1 - J^rows)^bands: by default 0.2% at
    J = 1/2. Identical sets are never missed, and no pair below the threshold is returned. Buckets are
    not self-joined, because a very frequent item can put many unrelated sets in the same bucket.
    """
    set_mapping, canonical_members = _deduplicate_sets(members)
    candidate_sets = (
        minhash_buckets(canonical_members, bands, rows).select("set").distinct()
    )
    prefixes = _build_prefixes(
        lookup_join(canonical_members, candidate_sets, ["set"], "left_semi"), threshold
    )
    return _expand_duplicate_pairs(
        _verify_candidates(
            _generate_candidates(prefixes, prefixes, threshold),
            canonical_members,
            threshold,
        ),
        set_mapping,
    )


def spanning_edges(
    members: DataFrame,
    threshold: Fraction,
    bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return a sparse edge list `a`, `b` with the same connected components as `similar_pairs`.

    A large cluster of near-duplicates has quadratically many similar pairs, concentrated in the
    buckets of a few prefix items. Sets are first compared with a few hubs sampled from each large
    bucket, and those still unsettled with a larger sample each round. Sets in an item's largest
    cluster are flagged `settled` and need not be compared with each other. The remaining sets are
    compared with all of their candidates, so connectivity is preserved.
    """
    set_mapping, canonical_members = _deduplicate_sets(members)
    prefixes = _build_prefixes(canonical_members, threshold)

    def find_edges(*join_inputs: tuple[DataFrame, DataFrame]) -> DataFrame:
        candidates = union_all(
            *(
                _generate_candidates(smaller, larger, threshold)
                for smaller, larger in join_inputs
            )
        )
        cross_cluster_pairs = candidates.filter(col("family_a") != col("family_b"))
        return _verify_candidates(
            cross_cluster_pairs, canonical_members, threshold
        ).select("a", "b")

    bucket_sizes = prefixes.groupBy("item").agg(count("*").alias("sets"))
    max_bucket_size = bucket_sizes.agg(F.max("sets")).first()[0] or 0
    unsettled = labelled = prefixes.withColumn("family", col("set"))
    edges = set_mapping.select("set", "original").toDF("a", "b")
    hub_count = 2
    pending_joins = [(unsettled, labelled)]
    while max_bucket_size > bucket_threshold * hub_count:
        large_buckets = lookup_join(
            labelled,
            bucket_sizes.filter(col("sets") > bucket_threshold * hub_count),
            ["item"],
        )
        hubs = materialize(
            large_buckets.filter(
                hash_bucket(col("sets"), "set", "item") < hub_count
            ).drop("sets")
        )
        clusters = materialize(
            connected_components(
                edges.union(find_edges((unsettled, hubs), (hubs, unsettled)))
            )
        )
        # Replace the accumulated edges with one edge from each set to its cluster representative.
        edges = clusters.toDF("a", "b")
        labelled = _with_clusters(prefixes, clusters.toDF("set", "family"))
        unsettled = labelled.filter(~col("settled"))
        pending_joins = [(unsettled, labelled), (labelled.filter("settled"), unsettled)]
        hub_count *= 16
    return edges.union(find_edges(*pending_joins))


def minhash_buckets(members: DataFrame, bands: int, rows: int) -> DataFrame:
    """Return one row per `set` and `bucket`, excluding singleton buckets; `sets` is the bucket size.

    In each band, two sets with Jaccard index J hash to the same bucket with probability J^rows.
    Any extra input columns must be set-level attributes, and are passed through.
    """
    set_columns = [name for name in members.columns if name != "item"]
    # Rebalancing colocates a set's items for partial aggregation of its bands, while splitting skewed sets.
    hashed = members.withColumn("item", xxhash64("item")).hint("rebalance", "set")
    min_hashes = (F.min(xxhash64("band", lit(row), "item")) for row in range(rows))
    bucket_assignments = materialize(
        hashed.withColumn("band", explode(sequence(lit(1), lit(bands))))
        .groupBy(*set_columns, "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    shared_buckets = (
        bucket_assignments.groupBy("bucket")
        .agg(count("*").alias("sets"))
        .filter(col("sets") > 1)
    )
    return materialize(lookup_join(bucket_assignments, shared_buckets, ["bucket"]))


def _deduplicate_sets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a mapping of each `set` to its `size` and canonical `original`, and the canonical sets' members.

    Sets are treated as identical if their sizes and 128-bit fingerprints match; the lowest id is
    canonical. Each item flips one bit of the 64-bit bitmap `bits`, so the Hamming distance between
    two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    members = materialize(members)
    fingerprints = members.groupBy("set").agg(
        count("*").alias("size"),
        expr("bit_xor(shiftleft(1L, hash(item)))").alias("bits"),
        *(bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("high", "low")),
    )
    canonical_ids = fingerprints.groupBy("size", "high", "low").agg(
        F.min("set").alias("original")
    )
    set_mapping = materialize(
        lookup_join(fingerprints, canonical_ids, ["size", "high", "low"]).select(
            "set", "original", "size", "bits"
        )
    )
    return set_mapping, lookup_join(
        members,
        set_mapping.filter(col("set") == col("original")).drop("original"),
        ["set"],
    )


def _build_prefixes(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: enough of its rarest items that any similar set must share one.

    `rest` is an upper bound on the number of the set's items at or after this one, rarest first.
    Items are binned into frequency levels instead of being sorted. There are under 10,000 levels,
    so window partitions stay bounded regardless of set size.
    """
    # Items unique to one set sort first and can never match, so they are safe to drop.
    item_frequencies = (
        members.groupBy("item")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    level = floor(log2("holders") * 4) * 32 + hash_bucket(32, "item")
    shared_members = materialize(
        lookup_join(
            members, item_frequencies.select("item", level.alias("level")), ["item"]
        )
    )
    prefix_levels = (
        shared_members.groupBy("set", "size", "level")
        .agg(count("*").alias("items"))
        .withColumn(
            "rest",
            F.sum("items").over(Window.partitionBy("set").orderBy(desc("level"))),
        )
        .filter(
            col("rest") * threshold.denominator >= col("size") * threshold.numerator
        )
    )
    return materialize(
        lookup_join(shared_members, prefix_levels, ["set", "size", "level"]).select(
            "item", "set", "size", "bits", "rest"
        )
    )


def _with_clusters(prefixes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each set's cluster id as `family`, and flag rows in the item's largest cluster as `settled`."""
    labelled = lookup_join(prefixes, clusters, ["set"], "left").withColumn(
        "family", ifnull("family", "set")
    )
    largest_clusters = (
        labelled.groupBy("item", "family")
        .agg(count("*").alias("sets"))
        .groupBy("item")
        .agg(max_by("family", struct("sets", "family")).alias("largest"))
    )
    flagged = lookup_join(labelled, largest_clusters, ["item"]).withColumn(
        "settled", col("family") == col("largest")
    )
    return materialize(flagged.drop("largest"))


def _as_pair_side(df: DataFrame, join_key: str, end: str) -> DataFrame:
    """Rename all columns except the join key for one side of a pair: `a`, `size_a` and so on."""
    return df.toDF(
        *(
            {join_key: join_key, "set": end}.get(name, f"{name}_{end}")
            for name in df.columns
        )
    )


def _meets_threshold(
    overlap: Column,
    threshold: Fraction,
    size_columns: tuple[str, str] = ("size_a", "size_b"),
) -> Column:
    """Check whether the given overlap and set sizes meet the Jaccard threshold, using exact arithmetic."""
    return (
        overlap * threshold.denominator
        >= (col(size_columns[0]) + col(size_columns[1]) - overlap) * threshold.numerator
    )


def _may_be_similar(max_overlap: Column, threshold: Fraction) -> Column:
    """Check that a pair has its smaller set first and passes both the overlap bound and the bitmap filter."""
    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("a") < col("b")))
    bitmap_bound = shiftright(
        size_a + size_b - bit_count(col("bits_a").bitwiseXOR(col("bits_b"))), 1
    )
    return _meets_threshold(least(max_overlap, bitmap_bound), threshold) & is_ordered


def _generate_candidates(
    smaller: DataFrame, larger: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs that share a prefix item and pass the position and bitmap filters."""
    # The smaller set needs a shorter prefix, because the other set is at least as large.
    smaller = smaller.filter(_meets_threshold(col("rest"), threshold, ("size", "size")))
    joined = tiled_join(
        _as_pair_side(smaller, "item", "a"),
        _as_pair_side(larger, "item", "b"),
        ["item"],
    )
    return joined.filter(_may_be_similar(least("rest_a", "rest_b"), threshold))


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidates that meet the threshold, with their exact intersection size as `shared`."""
    pair_columns = ["a", "b", "size_a", "size_b"]
    items = members.select("set", "item")
    probes = tiled_join(
        items.toDF("a", "item"),
        materialize(candidates.select(pair_columns).distinct()),
        ["a"],
    )
    matches = lookup_join(probes, items.toDF("b", "item"), ["b", "item"], "left_semi")
    return (
        matches.groupBy(pair_columns)
        .agg(count("*").alias("shared"))
        .filter(_meets_threshold(col("shared"), threshold))
    )


def _expand_duplicate_pairs(pairs: DataFrame, set_mapping: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets to all of their duplicates, and add the pairs of identical sets."""
    duplicated_sets = (
        set_mapping.filter(col("set") != col("original"))
        .select("original", "size")
        .distinct()
    )
    self_pairs = duplicated_sets.select(
        "original", "original", "size", "size", "size"
    ).toDF("a", "b", "size_a", "size_b", "shared")
    set_ids = set_mapping.select("original", "set")
    left_expanded = materialize(
        lookup_join(set_ids.toDF("a", "copy_a"), union_all(pairs, self_pairs), ["a"])
    )
    expanded = tiled_join(left_expanded, set_ids.toDF("b", "copy_b"), ["b"])
    is_ordered = col("copy_a") < col("copy_b")
    return expanded.filter((col("a") != col("b")) | is_ordered).select(
        least("copy_a", "copy_b").alias("a"),
        greatest("copy_a", "copy_b").alias("b"),
        when(is_ordered, col("size_a")).otherwise(col("size_b")).alias("size_a"),
        when(is_ordered, col("size_b")).otherwise(col("size_a")).alias("size_b"),
        "shared",
    )

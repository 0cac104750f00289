"""Compute track embeddings from playlist order by iterated random projection (Chen et al., CIKM 2019).

Word2Vec keeps every track's vector in memory on each machine. Here the vectors are stored in a
block-partitioned table, and each training iteration is one shuffle and a sum.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from tracklode.functions.binding import evaluate_once
from tracklode.operators.joins import lookup_join, estimate_task_count
from tracklode.operators.propagation import VectorGraph
from tracklode.operators.ranking import number_rows
from tracklode.sources.schemas import PLAYLIST_TRACKS, PLAYLISTS
from tracklode.sources.workspace import materialize

_BLOCK_ROWS = 4096

# Between iterations, vectors are scaled to this norm and stored as integers so that sums do not depend on row order.
_QUANTIZATION_SCALE = 10_000


def find_neighbour_pairs(entries: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return track pairs `a` < `b` and the number of `playlists` where they co-occur within `max_distance` positions.

    Entries with a null position sort last, by `added_at`. Entries of long playlists are numbered
    globally and split into overlapping blocks, so no single task has to sort a whole long playlist.
    """
    entries = entries.select(*PLAYLIST_TRACKS.key, "position", "added_at")
    order = [asc_nulls_last("position"), "added_at", "track_id"]

    def build_pairs(df: DataFrame, window: WindowSpec) -> DataFrame:
        pair_columns = least("track_id", "other").alias("a"), greatest(
            "track_id", "other"
        ).alias("b")
        return (
            df.withColumn(
                "following",
                array(
                    *(lead("track_id", n + 1).over(window) for n in range(max_distance))
                ),
            )
            .select("playlist_id", "track_id", explode("following").alias("other"))
            .filter(col("other").isNotNull())
            .select("playlist_id", *pair_columns)
            .distinct()
        )

    lengths = entries.groupBy(*PLAYLISTS.key).count()
    long_playlists = materialize(
        lengths.filter(col("count") > _BLOCK_ROWS).select("playlist_id").distinct()
    )
    # Partition by playlist so that pairs are deduplicated across days without another shuffle.
    short_entries = lookup_join(
        entries, long_playlists, ["playlist_id"], "left_anti"
    ).repartition(estimate_task_count(entries), "playlist_id")
    numbered = number_rows(
        lookup_join(entries, long_playlists, ["playlist_id"], "left_semi"),
        [*PLAYLISTS.key, *order],
        "serial",
    )
    block_ids = sequence(
        floor((col("serial") - max_distance) / _BLOCK_ROWS),
        floor(col("serial") / _BLOCK_ROWS),
    )
    block_entries = numbered.withColumn("block", explode(block_ids))
    return (
        build_pairs(short_entries, Window.partitionBy(*PLAYLISTS.key).orderBy(*order))
        .union(
            build_pairs(
                block_entries,
                Window.partitionBy("block", *PLAYLISTS.key).orderBy("serial"),
            )
        )
        .groupBy("a", "b")
        .agg(count("playlist_id").alias("playlists"))
    )


def compute_track_embeddings(
    entries: DataFrame, dimensions: int = 32, iterations: int = 5, max_distance: int = 2
) -> DataFrame:
    """Return each track's unit-norm embedding and `neighbours` count. Co-occurring tracks get similar embeddings.

    Each track starts from a random sign vector seeded by its id, and each iteration replaces it with
    the weighted mean of itself and its neighbours. Popular tracks co-occur with everything and would
    bias all vectors in one direction, so vectors are mean-centred before each iteration. A track
    without neighbours stays near its initial vector, which is dissimilar to all other tracks.
    """
    initial_vector = transform(
        lit(list(range(dimensions))),
        lambda axis: pmod(xxhash64(axis, "track_id"), 2) * 2 - 1,
    )
    # Assign node ids in hash order to spread popular tracks across blocks.
    tracks = number_rows(
        entries.select("track_id").distinct(),
        [xxhash64("track_id"), "track_id"],
        "node",
        start=0,
    )
    tracks = materialize(tracks)
    pairs = find_neighbour_pairs(entries, max_distance)
    for endpoint in "ab":
        pairs = lookup_join(
            pairs, tracks.toDF(endpoint, f"node_{endpoint}"), [endpoint]
        )
    symmetric_edges = pairs.selectExpr(
        "stack(2, node_a, node_b, node_b, node_a) as (target, source)",
        "playlists as weight",
    )
    edges = symmetric_edges.union(tracks.select("node", "node", lit(1)))
    graph = VectorGraph(
        tracks.withColumn("vector", _quantize(initial_vector)), edges, dimensions
    )
    for _ in range(iterations):
        # Divide by n + 1 so that centring does not zero out the vectors when they are all identical.
        graph.advance(
            [int(Fraction(total, graph.nodes + 1)) for total in graph.totals()],
            _QUANTIZATION_SCALE,
        )
    neighbour_count = greatest(col("links") - 1, lit(0)).alias("neighbours")
    embedding = _scale_to_norm(col("vector"), 1).cast("array<float>").alias("embedding")
    return tracks.join(graph.rows().hint("merge"), "node").select(
        "track_id", neighbour_count, embedding
    )


def _scale_to_norm(vector: Column, target_norm: int) -> Column:
    def rescale(values: Column) -> Column:
        norm = sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))
        return evaluate_once(
            target_norm / greatest(norm, lit(1)),
            lambda factor: transform(values, lambda x: x * factor),
        )

    return evaluate_once(vector.cast("array<double>"), rescale)


def _quantize(vector: Column) -> Column:
    return _scale_to_norm(vector, _QUANTIZATION_SCALE).cast("array<int>")

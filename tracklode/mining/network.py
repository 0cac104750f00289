"""Analysis of the bipartite graph that connects each playlist to every track it has ever contained."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tracklode.catalog.membership import get_distinct_pairs
from tracklode.operators.joins import lookup_join, union_all
from tracklode.operators.ranking import with_unique_id
from tracklode.sources.workspace import LoopState, materialize

_OTHER_SIDE = {"playlist_id": "track_id", "track_id": "playlist_id"}

# Truncate the lineage after this many iterations. Iterations within one query plan reuse the shuffled edges.
_CHECKPOINT_INTERVAL = 7


def track_centrality(
    entries: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each track's PageRank over a fixed number of iterations, starting from uniform scores.

    A playlist divides its score among its tracks, so a very large playlist contributes little to each.
    The graph is bipartite, so each iteration updates only the side that the final track scores
    depend on. Scores start at 1 and are normalized by the node count at the end. Iterations use
    numeric surrogate keys, which are cheaper to shuffle and compare than the original ids.
    """
    edges = materialize(get_distinct_pairs(entries))
    degree = count("*").alias("links")
    nodes = {
        side: with_unique_id(edges.groupBy(side).agg(degree), "node")
        for side in _OTHER_SIDE
    }
    for side, id_mapping in nodes.items():
        edges = (
            lookup_join(edges, id_mapping.drop("links"), [side])
            .drop(side)
            .withColumnRenamed("node", side)
        )
    edges = materialize(edges)

    side = "playlist_id" if num_iterations % 2 else "track_id"
    checkpoint = LoopState(nodes[side].select("node", "links", lit(1.0).alias("score")))
    scores = checkpoint.rows
    for iteration in range(1, num_iterations + 1):
        contributions = scores.select(
            col("node").alias(side), (col("score") / col("links")).alias("share")
        )
        incoming = lookup_join(edges, contributions, [side]).groupBy(
            col(_OTHER_SIDE[side]).alias("node")
        )
        scores = incoming.agg(
            count("*").alias("links"),
            (1 - damping + damping * F.sum("share")).alias("score"),
        )
        side = _OTHER_SIDE[side]
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < num_iterations:
            checkpoint.advance(scores)
            scores = checkpoint.rows
    node_count = union_all(*nodes.values()).agg(count("*")).scalar()
    return (
        nodes["track_id"]
        .join(scores.select("node", "score"), "node")
        .select(
            "track_id",
            col("links").alias("playlists"),
            (col("score") / node_count).alias("score"),
        )
    )


def _compute_degrees(edges: DataFrame, side: str, output_col: str) -> DataFrame:
    node_type = lit(side.removesuffix("_id")).alias("node_type")
    return edges.groupBy(node_type, col(side).alias("node_id")).agg(
        count("*").alias(output_col)
    )


def compute_k_core(entries: DataFrame, min_links: int = 5) -> DataFrame:
    """Return the playlists and tracks in the k-core: the largest subgraph with all degrees at least `min_links`.

    Nodes below the threshold are pruned until none remain. Edges are materialized once. Each iteration
    only subtracts the edges of newly pruned nodes, and avoids shuffling edges once those nodes are few.
    """
    edges = materialize(get_distinct_pairs(entries))
    degrees = union_all(
        *(_compute_degrees(edges, side, "core_links") for side in _OTHER_SIDE)
    )
    nodes = LoopState(degrees.withColumn("all_links", col("core_links")))
    below_min_degree = col("core_links") < min_links
    pruned = LoopState(nodes.rows.filter(below_min_degree))
    while not pruned.rows.isEmpty():
        decrements = []
        for side, other_side in _OTHER_SIDE.items():
            pruned_ids = (
                pruned.rows.filter(col("node_type") == side.removesuffix("_id"))
                .select("node_id")
                .toDF(side)
            )
            decrements.append(
                _compute_degrees(
                    lookup_join(edges, pruned_ids, [side], "left_semi"),
                    other_side,
                    "lost",
                )
            )
        remaining = nodes.rows.filter(~below_min_degree).join(
            union_all(*decrements), ["node_type", "node_id"], "left"
        )
        nodes.advance(
            remaining.withColumn(
                "core_links", col("core_links") - zeroifnull("lost")
            ).drop("lost")
        )
        pruned.advance(nodes.rows.filter(below_min_degree))
    return nodes.rows

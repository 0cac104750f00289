"""Community detection for artists that appear in the same playlists.

Label propagation runs directly on the artist-playlist graph to optimize bipartite modularity
(Barber and Clark, 2009; Liu and Murata, 2010). It never generates artist pairs, so its cost is
linear in the number of edges regardless of playlist size.

A node's `strength` is its weighted degree, and `total_weight` is the sum of all edge weights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    ifnull,
    inline,
    max_by,
    min_by,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tracklode.catalog.facts import with_track
from tracklode.catalog.membership import get_distinct_pairs
from tracklode.operators.joins import lookup_join, union_all
from tracklode.operators.ranking import first_per_key, number_rows
from tracklode.sources.workspace import LoopState, materialize


def artist_communities(
    entries: DataFrame, tracks: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Assign each artist id that appears in a playlist to a community, identified by its member in the most playlists.

    Communities can merge into larger ones while each iteration improves modularity (at most 1) by more than
    `min_gain`. Individual artists and playlists are then relabelled until they converge by the same criterion.
    """
    tracks_with_artist = tracks.filter(col("artist_id").isNotNull())
    edges = _build_weighted_edges(
        with_track(get_distinct_pairs(entries), tracks_with_artist, "artist_id")
    )
    artists = _propagate_artist_labels(edges, min_gain)
    communities = artists.groupBy("label").agg(
        min_by("artist_id", struct(-col("links"), "artist_id")).alias("community_id"),
        count("*").alias("community_size"),
    )
    order_cols = ["first_seen_at", "track_id"]
    names = first_per_key(
        tracks_with_artist.select("artist_id", "artist_name", *order_cols),
        ["artist_id"],
        order_cols,
    )
    return (
        _shuffle_join(artists, communities, "label")
        .join(names.hint("merge"), "artist_id")
        .select(
            "artist_id",
            "artist_name",
            col("links").alias("playlists"),
            "community_id",
            "community_size",
        )
    )


def _propagate_artist_labels(edges: DataFrame, min_gain: float) -> DataFrame:
    """Compute each artist's community `label`. Iterations use numeric node indices that preserve id order."""
    indexed_nodes, states = {}, []
    for side in ("artist_id", "playlist_id"):
        nodes = edges.groupBy(side).agg(
            F.sum("weight").alias("strength"), count("*").alias("links")
        )
        nodes = indexed_nodes[side] = number_rows(nodes, [side], "number")
        edges = _shuffle_join(
            edges,
            nodes.select(side, "number", col("strength").alias(f"{side}_strength")),
            side,
        )
        edges = materialize(edges.drop(side).withColumnRenamed("number", side))
        states.append(
            LoopState(
                nodes.select("number", "strength", "number").toDF(
                    side, "strength", "label"
                )
            )
        )
    artists, playlists = states
    total_weight = artists.rows.agg(F.sum("strength")).first()[0] or 1
    modularity, merging = 0.0, True
    while True:
        playlists.advance(
            _update_labels(
                playlists.rows,
                "playlist_id",
                artists.rows,
                "artist_id",
                edges,
                total_weight,
            )
        )
        artists.advance(
            _update_labels(
                artists.rows,
                "artist_id",
                playlists.rows,
                "playlist_id",
                edges,
                total_weight,
            )
        )
        prev_modularity = modularity
        modularity = (artists.rows.agg(F.sum("gain")).first()[0] or 0) / total_weight
        if modularity - prev_modularity <= min_gain:
            if not merging:
                labels = artists.rows.select(col("artist_id").alias("number"), "label")
                return _shuffle_join(indexed_nodes["artist_id"], labels, "number")
            merging = False
        if merging:
            artists.advance(_merge(artists.rows, playlists.rows, edges, total_weight))


def _shuffle_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join. Broadcasting would collect all nodes to the driver every iteration."""
    return lookup_join(df, lookup_df.hint("merge"), [key], how)


def _build_weighted_edges(playlist_tracks: DataFrame) -> DataFrame:
    """Build playlist-artist edges weighted by the artist's track count over the square root of playlist length.

    Weights are integers so that sums, and therefore ties, do not depend on row order.
    """
    counts = playlist_tracks.groupBy("playlist_id", "artist_id").agg(
        count("*").alias("tracks")
    )
    lengths = counts.groupBy("playlist_id").agg(F.sum("tracks").alias("length"))
    weight = ceil(1000 * col("tracks") / sqrt("length")).alias("weight")
    return materialize(
        _shuffle_join(counts, lengths, "playlist_id").select(
            "playlist_id", "artist_id", weight
        )
    )


def _update_labels(
    nodes: DataFrame,
    side: str,
    other_nodes: DataFrame,
    other_side: str,
    edges: DataFrame,
    total_weight: int,
) -> DataFrame:
    """Assign each node the neighbouring label that maximizes observed minus expected edge weight.

    That difference is the node's `gain`. The gains on one side sum to modularity times `total_weight`.
    """
    label_strengths = other_nodes.groupBy("label").agg(F.sum("strength").alias("size"))
    neighbour_labels = _shuffle_join(
        other_nodes.select(other_side, "label"), label_strengths, "label"
    )
    label_weights = (
        _shuffle_join(edges, neighbour_labels, other_side)
        .groupBy(side, col(f"{side}_strength").alias("strength"), "label", "size")
        .agg(F.sum("weight").alias("pull"))
    )
    gain = col("pull") - col("strength") * (col("size") / total_weight)
    best_label_aggs = max_by("label", struct(gain, "label")).alias("label"), floor(
        F.max(gain)
    ).alias("gain")
    return label_weights.groupBy(side, "strength").agg(*best_label_aggs)


def _merge(
    artists: DataFrame, playlists: DataFrame, edges: DataFrame, total_weight: int
) -> DataFrame:
    """Merge each community's artists into the community with the best modularity gain, if that community is larger."""
    strength_shares = (
        union_all(
            artists.withColumnRenamed("strength", "artist"),
            playlists.withColumnRenamed("strength", "playlist"),
        )
        .groupBy("label")
        .agg(
            zeroifnull(F.sum("artist")) / total_weight,
            zeroifnull(F.sum("playlist")) / total_weight,
        )
    )
    labelled_edges = _shuffle_join(
        edges, artists.select("artist_id", col("label").alias("x")), "artist_id"
    )
    labelled_edges = _shuffle_join(
        labelled_edges,
        playlists.select("playlist_id", col("label").alias("y")),
        "playlist_id",
    )
    both_directions = array(
        struct("x", "y"), struct(col("y").alias("x"), col("x").alias("y"))
    )
    community_edges = (
        labelled_edges.filter(col("x") != col("y"))
        .select(inline(both_directions), "weight")
        .groupBy("x", "y")
        .agg((F.sum("weight") / total_weight).alias("linked"))
    )
    for end in "xy":
        community_edges = _shuffle_join(
            community_edges,
            strength_shares.toDF(end, f"artists_{end}", f"playlists_{end}"),
            end,
        )

    def size_sort_key(end: str) -> Column:
        return struct(
            (col(f"artists_{end}") + col(f"playlists_{end}")).alias("share"),
            col(end).alias("label"),
        )

    gain = (
        col("linked")
        - col("artists_x") * col("playlists_y")
        - col("artists_y") * col("playlists_x")
    )
    merge_targets = (
        community_edges.filter(gain > 0)
        .groupBy(col("x").alias("label"))
        .agg(
            max_by(
                when(size_sort_key("y") > size_sort_key("x"), col("y")),
                struct(gain, "y"),
            ).alias("joined")
        )
    )
    relabelled = _shuffle_join(artists, merge_targets, "label", "left").withColumn(
        "label", ifnull("joined", "label")
    )
    return relabelled.drop("joined")

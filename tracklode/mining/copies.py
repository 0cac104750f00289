"""Near-duplicate playlist detection, based on the tracks in each playlist's latest snapshot."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tracklode.catalog.facts import with_track
from tracklode.catalog.membership import get_current_pairs, get_distinct_pairs
from tracklode.operators.components import assign_clusters
from tracklode.operators.joins import lookup_join
from tracklode.operators.similarity import (
    minhash_similar_pairs,
    similar_pairs,
    spanning_edges,
)

# Minimum Jaccard similarity between the track sets of two playlists.
COPY_THRESHOLD = Fraction(4, 5)
LOOSE_SIMILARITY_THRESHOLD = Fraction(1, 2)


def _track_sets(entries: DataFrame) -> DataFrame:
    return get_current_pairs(entries).toDF("set", "item")


def _to_playlist_pairs(pairs: DataFrame) -> DataFrame:
    jaccard = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    column_mapping = {"a": "playlist_a", "b": "playlist_b", "shared": "shared_tracks"}
    return pairs.withColumn("jaccard", jaccard).withColumnsRenamed(column_mapping)


def find_copied_pairs(
    entries: DataFrame, threshold: Fraction = COPY_THRESHOLD
) -> DataFrame:
    """Return all playlist pairs with a Jaccard similarity of at least `threshold`."""
    return _to_playlist_pairs(similar_pairs(_track_sets(entries), threshold))


def approx_similar_pairs(
    entries: DataFrame, threshold: Fraction = LOOSE_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find nearly all similar pairs with MinHash, for low thresholds where exact search has too many candidates."""
    return _to_playlist_pairs(minhash_similar_pairs(_track_sets(entries), threshold))


def cluster_playlist_copies(
    entries: DataFrame, threshold: Fraction = COPY_THRESHOLD
) -> DataFrame:
    """Cluster near-duplicate playlists transitively, identifying each cluster by its earliest-seen member."""
    playlists = entries.groupBy("playlist_id").agg(
        F.min("snapshot_date").alias("first_date")
    )
    edges = spanning_edges(_track_sets(entries), threshold)
    return assign_clusters(
        playlists, "playlist_id", edges, ["first_date", "playlist_id"]
    ).select(
        "playlist_id",
        col("family").alias("family_id"),
        "family_size",
        (col("family") == col("playlist_id")).alias("is_first"),
    )


def deduplicated_reach(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count each artist's playlists, both in total and with each cluster of near-duplicates counted once."""
    clusters = cluster_playlist_copies(entries).select("playlist_id", "family_id")
    artist_playlists = (
        with_track(get_distinct_pairs(entries), tracks, "artist_name")
        .select("artist_name", "playlist_id")
        .distinct()
    )
    return (
        lookup_join(artist_playlists, clusters, ["playlist_id"])
        .groupBy("artist_name")
        .agg(
            count("*").alias("playlists"),
            count_distinct("family_id").alias("independent_playlists"),
        )
    )

"""Jobs for duplicate detection, playlist similarity, co-occurrence and graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from tracklode.mining import communities, companions, copies, network, recordings
from tracklode.sources.store import Dataset


def duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group track ids that share a normalised title and artist."""
    return recordings.duplicate_groups(Dataset(spark, data_dir).tracks)


def recording_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster re-releases of the same recording by shared recording codes and normalised names."""
    return recordings.recording_clusters(Dataset(spark, data_dir).tracks)


def match_track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match remixes, live versions, edits and spelling variants to their original tracks."""
    return recordings.track_versions(Dataset(spark, data_dir).tracks)


def copied_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of playlists that share at least 80% of their current tracks."""
    return copies.find_copied_pairs(Dataset(spark, data_dir).entries)


def approx_similar_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of playlists that share at least 50% of their current tracks; a few may be missed."""
    return copies.approx_similar_pairs(Dataset(spark, data_dir).entries).drop(
        "size_a", "size_b"
    )


def playlist_copy_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster playlists that are direct or transitive copies of each other."""
    return copies.cluster_playlist_copies(Dataset(spark, data_dir).entries)


def independent_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's playlist reach, both raw and with each cluster of copies counted once."""
    data = Dataset(spark, data_dir)
    return copies.deduplicated_reach(data.entries, data.tracks)


def track_cooccurrence(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the tracks that most often co-occur in playlists with each track."""
    return companions.top_cooccurring_tracks(Dataset(spark, data_dir).entries, count)


def frequent_artist_sets(
    spark: SparkSession, data_dir: str, min_playlists: int = 10
) -> DataFrame:
    """Find pairs and triples of artists that frequently appear in the same playlist."""
    data = Dataset(spark, data_dir)
    return companions.frequent_artist_sets(data.entries, data.tracks, min_playlists)


def track_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's centrality in the playlist-track graph."""
    return network.track_centrality(Dataset(spark, data_dir).entries)


def core_repertoire(
    spark: SparkSession, data_dir: str, min_links: int = 5
) -> DataFrame:
    """Return the k-core of the playlist-track graph, with k = `min_links`."""
    return network.compute_k_core(Dataset(spark, data_dir).entries, min_links)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that co-occur in playlists."""
    data = Dataset(spark, data_dir)
    return communities.artist_communities(data.entries, data.tracks)

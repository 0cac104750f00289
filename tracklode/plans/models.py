"""Machine learning jobs. Predictions include the held-out ground truth for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tracklode.learning import (
    categories,
    embeddings,
    popularity,
    recommend,
    removal,
    styles,
)
from tracklode.sources.store import Dataset


def predict_playlist_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of held-out and uncategorised playlists from their tracks."""
    data = Dataset(spark, data_dir)
    return categories.predict_categories(data.entries, data.playlists, data.tracks)


def predict_track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the popularity of held-out and unrated tracks from track, artist and playlist features."""
    data = Dataset(spark, data_dir)
    return popularity.predict_popularity(data.tracks, data.entries, data.artist_details)


def predict_track_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a track is removed from a held-out playlist by its next snapshot."""
    data = Dataset(spark, data_dir)
    return removal.predict_removals(data.entries, data.tracks)


def recommend_playlist_tracks(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Recommend additional tracks for each playlist, flagging those that match a held-out track."""
    return recommend.suggest_with_holdout(Dataset(spark, data_dir).entries, count)


def cluster_playlists(spark: SparkSession, data_dir: str, count: int = 8) -> DataFrame:
    """Cluster playlists into styles by the duration, popularity and explicitness of their tracks."""
    data = Dataset(spark, data_dir)
    return styles.playlist_styles(data.entries, data.tracks, count)


def track_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32
) -> DataFrame:
    """Learn an embedding for each track from its playlist neighbours, for similarity search and sequencing."""
    return embeddings.compute_track_embeddings(
        Dataset(spark, data_dir).entries, dimensions
    )

"""Approximate aggregation jobs that trade a small, bounded error for fixed memory usage."""

from pyspark.sql import DataFrame, SparkSession

from tracklode.analytics import sketches
from tracklode.sources.store import Dataset, Store


def approx_category_reach(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store a sketch per category and day, and estimate distinct tracks and playlists from the sketches alone."""
    data = Dataset(spark, data_dir)
    daily_sketches = sketches.build_reach_sketches(data.entries, data.playlists)
    return sketches.estimate_reach(
        Store(spark, store_dir).rebuild(sketches.REACH_SKETCHES, daily_sketches)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate track duration quantiles per category."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_duration_quantiles(
        data.entries, data.playlists, data.tracks
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per endpoint and day."""
    return sketches.estimate_latency_quantiles(Dataset(spark, data_dir).calls)


def approx_heavy_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: artists that account for at least 0.5% of a day's entries."""
    data = Dataset(spark, data_dir)
    return sketches.find_frequent_artists(data.entries, data.tracks)

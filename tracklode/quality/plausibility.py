"""Checks for values that are well formed but implausible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    when,
    zeroifnull,
)

from tracklode.catalog.membership import daily_window
from tracklode.functions.numbers import percent
from tracklode.sources.schemas import PLAYLISTS


def popularity_spikes(readings: DataFrame, threshold: int = 15) -> DataFrame:
    """Find readings at least `threshold` above, or below, both the track's previous and next readings."""
    popularity = col("popularity").cast("long")
    window = daily_window("track_id")
    neighbors = {
        "previous_popularity": lag("popularity").over(window),
        "next_popularity": lead("popularity").over(window),
    }
    return (
        readings.filter(popularity.isNotNull())
        .withColumns(neighbors)
        .dropna(subset=list(neighbors))
        .filter(
            (popularity - greatest(*neighbors) >= threshold)
            | (least(*neighbors) - popularity >= threshold)
        )
    )


def compute_completeness(playlists: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare stored entry counts with the playlist lengths reported by the API, per snapshot date."""
    key_cols = list(PLAYLISTS.key)
    stored_count = zeroifnull("stored")
    reported_count = col("total_tracks")
    covered_count = when(
        reported_count.isNotNull(), least(stored_count, reported_count)
    )
    return (
        playlists.join(
            entries.groupBy(key_cols).agg(count("*").alias("stored")), key_cols, "left"
        )
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("playlists"),
            count_if(stored_count == 0).alias("without_entries"),
            count_if((stored_count > 0) & (stored_count < reported_count)).alias(
                "partly_stored"
            ),
            percent(F.sum(covered_count), F.sum(reported_count)).alias("covered_pct"),
        )
    )

"""Record counts and daily growth metrics for the store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date

from tracklode.operators.joins import combine_summaries


def compute_overview(
    playlists: DataFrame, tracks: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return one row with counts of tracks, distinct playlists, entries and distinct artist names."""
    totals = combine_summaries(
        [],
        tracks.agg(
            count("*").alias("tracks"), count_distinct("artist_name").alias("artists")
        ),
        playlists.agg(count_distinct("playlist_id").alias("playlists")),
        entries.agg(count("*").alias("entries")),
    )
    return totals.select("tracks", "playlists", "entries", "artists")


def _count_per_day(df: DataFrame, time_column: str, output_column: str) -> DataFrame:
    return df.groupBy(to_date(time_column).alias("day")).agg(
        count("*").alias(output_column)
    )


def compute_daily_counts(
    playlists: DataFrame, tracks: DataFrame, entries: DataFrame
) -> DataFrame:
    """Count playlist snapshots, entries and newly seen tracks per day."""
    return combine_summaries(
        ["day"],
        _count_per_day(playlists, "snapshot_date", "playlists"),
        _count_per_day(entries, "snapshot_date", "entries"),
        _count_per_day(tracks, "first_seen_at", "new_tracks"),
    ).fillna(0)


def compute_daily_growth(tracks: DataFrame, entries: DataFrame) -> DataFrame:
    """Count new tracks and entries per day, with running totals."""
    daily_counts = combine_summaries(
        ["day"],
        _count_per_day(tracks, "first_seen_at", "new_tracks"),
        _count_per_day(entries, "snapshot_date", "new_entries"),
    ).fillna(0)
    cumulative_window = Window.orderBy(
        "day"
    )  # Unpartitioned, but holds only one row per calendar day.
    return daily_counts.withColumns(
        {
            "total_tracks": F.sum("new_tracks").over(cumulative_window),
            "total_entries": F.sum("new_entries").over(cumulative_window),
        }
    )

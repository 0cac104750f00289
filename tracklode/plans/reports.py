"""Reports on the store, its artists, categories, tracks and playlists, and the request log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tracklode.analytics import artists, calls, categories, overview, playlists, tracks
from tracklode.sources.store import Dataset, Store


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks, playlists, entries and artists."""
    data = Dataset(spark, data_dir)
    return overview.compute_overview(data.playlists, data.tracks, data.entries)


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily growth in track and entry counts."""
    data = Dataset(spark, data_dir)
    return overview.compute_daily_growth(data.tracks, data.entries)


def artist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute playlist reach, distinct track count and mean popularity per artist."""
    data = Dataset(spark, data_dir)
    return artists.artist_stats(data.tracks, data.entries)


def top_artists_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Write the report of top artists by playlist count, with the metrics needed for its charts."""
    chart_data = artists.chart_rows(artist_stats(spark, data_dir), count)
    return Store(spark, store_dir).rebuild(artists.TOP_ARTISTS, chart_data)


def top_artist_reach(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Compute the top artists' share of playlist appearances."""
    return artists.leaders_share(artist_stats(spark, data_dir), count)


def variety_reach_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate artists' playlist reach with their track count and track popularity."""
    return artists.reach_correlations(artist_stats(spark, data_dir))


def artist_rank_movement(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return each day's top artists with their day-over-day rank change."""
    data = Dataset(spark, data_dir)
    return artists.rank_movement(data.entries, data.tracks, count)


def artist_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists who are strongly overrepresented in one category relative to all playlists."""
    data = Dataset(spark, data_dir)
    return artists.specialists(data.entries, data.playlists, data.tracks)


def category_stats_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise categories, counting each entry once under its playlist's category on the snapshot date."""
    data = Dataset(spark, data_dir)
    return categories.compute_aligned_category_stats(
        data.playlists, data.entries, data.tracks
    )


def duration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean track duration per category."""
    data = Dataset(spark, data_dir)
    return categories.compute_durations_by_category(
        data.entries, data.playlists, data.tracks
    )


def duration_by_intensity(
    spark: SparkSession,
    data_dir: str,
    intensity: Mapping[str, str] = categories.CATEGORY_INTENSITY,
) -> DataFrame:
    """Compute mean track duration for high-intensity, low-intensity and other exercise."""
    data = Dataset(spark, data_dir)
    return categories.compute_durations_by_intensity(
        data.entries, data.playlists, data.tracks, intensity
    )


def explicit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of explicit entries in each category."""
    data = Dataset(spark, data_dir)
    return categories.compute_explicit_share(data.entries, data.playlists, data.tracks)


def category_release_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entries by category, release year and explicitness, with all subtotals."""
    data = Dataset(spark, data_dir)
    return categories.build_release_cube(data.entries, data.playlists, data.tracks)


def category_popularity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily mean popularity from the readings available as of that day."""
    data = Dataset(spark, data_dir)
    return categories.compute_popularity_as_of(
        data.entries, data.playlists, data.readings
    )


def top_tracks_per_category(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return each category's top tracks with their follower reach."""
    data = Dataset(spark, data_dir)
    return categories.get_top_tracks_by_category(
        data.entries, data.playlists, data.tracks, count
    )


def category_session_mix(
    spark: SparkSession, data_dir: str, length_ms: int = categories.HOUR_MS
) -> DataFrame:
    """Build a mix of each category's most frequent tracks, one per artist, an hour long by default."""
    data = Dataset(spark, data_dir)
    return categories.build_session_mixes(
        data.entries, data.playlists, data.tracks, length_ms
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the track overlap between each pair of categories."""
    data = Dataset(spark, data_dir)
    return categories.compute_category_overlap(data.entries, data.playlists)


def genre_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's genre distribution from the genres of its tracks' artists."""
    data = Dataset(spark, data_dir)
    return categories.compute_genre_shares(
        data.entries, data.playlists, data.tracks, data.artist_details
    )


def popularity_by_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the popularity of explicit and non-explicit tracks."""
    return tracks.compute_popularity_by_explicit(Dataset(spark, data_dir).tracks)


def release_recency(
    spark: SparkSession, data_dir: str, as_of_year: int = 2025, years: int = 3
) -> DataFrame:
    """Compute the share of recently released tracks, as of the given year."""
    return tracks.compute_release_recency(
        Dataset(spark, data_dir).tracks, as_of_year, years
    )


def track_versatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tracks appear in multiple categories, and the share that appear in three or more."""
    data = Dataset(spark, data_dir)
    return tracks.compute_category_count_distribution(
        data.entries, data.playlists, data.tracks
    )


def trending_tracks(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return each day's top tracks by playlist additions, net of removals."""
    data = Dataset(spark, data_dir)
    return tracks.get_trending_tracks(data.entries, data.tracks, count)


def playlist_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tracks added, removed and retained between consecutive playlist snapshots."""
    return playlists.compute_churn(Dataset(spark, data_dir).entries)


def track_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of added tracks still in their playlist, by days since they were added."""
    return playlists.compute_retention(Dataset(spark, data_dir).entries)


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each playlist's follower growth over the collection period."""
    return playlists.compute_follower_growth(Dataset(spark, data_dir).playlists)


def playlist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, explicitness, popularity and artist concentration per playlist snapshot."""
    data = Dataset(spark, data_dir)
    return playlists.build_playlist_profiles(data.entries, data.tracks)


def curator_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each curator's track additions, playlist count and the recency of the tracks they add."""
    data = Dataset(spark, data_dir)
    return playlists.compute_curator_activity(data.entries, data.tracks)


def api_call_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request volume, errors, throttling and latency per endpoint and minute."""
    return calls.compute_call_stats(Dataset(spark, data_dir).calls)


def api_call_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compliance with the 150 ms request interval and the peak request rate, per hour."""
    return calls.compute_request_pacing(Dataset(spark, data_dir).calls)

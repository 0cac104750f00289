"""Read-only jobs that flatten or summarise raw API pages."""

from pyspark.sql import DataFrame, SparkSession

from tracklode.ingest import hits, items
from tracklode.ingest.load import get_first_daily_items
from tracklode.ingest.rules import REQUEST_BUDGET_RULES
from tracklode.sources.store import Dataset


def flatten_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten search pages into one validated row per run, search phrase and playlist hit."""
    valid_hits = hits.get_valid_hits(Dataset(spark, data_dir).search_pages)
    return valid_hits.select(*hits.HIT_ORDER, "playlist_id", *hits.PLAYLIST_FIELDS)


def playlist_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the playlists to fetch per run: the first 200 distinct ones among each phrase's first 50 hits."""
    fetch_list = hits.build_fetch_list(
        hits.get_valid_hits(
            Dataset(spark, data_dir).search_pages, REQUEST_BUDGET_RULES
        ),
        REQUEST_BUDGET_RULES,
    )
    return fetch_list.select(
        *items.FETCH_KEY,
        "fetch_rank",
        "category",
        "playlist_name",
        "follower_count",
        "hit_count"
    )


def extended_playlist_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the playlist snapshot fields that a fast load skips: description, owner id, URL and search phrase."""
    valid_hits = hits.get_valid_hits(Dataset(spark, data_dir).search_pages)
    return hits.get_latest_daily_hits(valid_hits, *hits.EXTENDED_PLAYLIST_FIELDS).drop(
        *hits.HIT_ORDER
    )


def search_phrase_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the playlists matched by, unique to, and ultimately attributed to each search phrase."""
    return hits.compute_search_phrase_stats(Dataset(spark, data_dir).search_pages)


def playlist_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each playlist fetch completed, failed or has a pagination gap."""
    return items.compute_fetch_status(Dataset(spark, data_dir).track_pages)


def flatten_track_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten track pages into one validated row per playlist item, with defaults and release year."""
    return items.get_valid_items(
        Dataset(spark, data_dir).track_pages, items.TRACK_FIELDS
    ).drop("snapshot_date")


def extended_entry_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entry fields that a fast load skips: position, and when and by whom it was added."""
    valid_items = items.get_valid_items(
        Dataset(spark, data_dir).track_pages, items.EXTENDED_ENTRY_FIELDS
    )
    return get_first_daily_items(valid_items).drop("run_ts")


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items read, items submitted for loading, and their distinct tracks and playlists per run."""
    return items.summarise_runs(Dataset(spark, data_dir).track_pages)


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the playlists that the collector should retry, with the reason and the offset to resume from."""
    data = Dataset(spark, data_dir)
    return items.find_incomplete_fetches(
        hits.get_valid_hits(data.search_pages), data.track_pages
    )

"""Artist and album dimension tables, built from stored tracks and raw API lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from tracklode.functions.dates import release_date, release_precision, release_year
from tracklode.functions.text import clean_name
from tracklode.operators.ranking import first_per_key
from tracklode.sources.schemas import ALBUMS, ARTISTS

_TRACK_ORDER = ("first_seen_at", "track_id")


def get_latest_lookups(
    details: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the latest lookup per key, using the same columns to break ties deterministically."""
    latest = (
        details.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(struct("fetched_at", *columns)).alias("row"))
    )
    return latest.select(key, *(f"row.{name}" for name in columns))


def get_latest_artist_lookups(details: DataFrame) -> DataFrame:
    """Return the latest API lookup for each artist."""
    return get_latest_lookups(
        details,
        "artist_id",
        ["genres", "popularity", "follower_count", "image_url", "artist_url"],
    )


def get_latest_album_lookups(details: DataFrame) -> DataFrame:
    """Return the latest API lookup for each album, with the release date parsed."""
    latest = get_latest_lookups(
        details,
        "album_id",
        ["total_tracks", "label", "popularity", "album_url", "release_date"],
    )
    return latest.withColumn("release_date", release_date(col("release_date")))


def build_artist_dimension(tracks: DataFrame, details: DataFrame) -> DataFrame:
    """Build one row per artist ID, with the name from its first-seen track and details from its latest lookup."""
    return (
        tracks.filter(col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            min_by("artist_name", struct(*_TRACK_ORDER)).alias("artist_name"),
            count("*").alias("total_tracks_scraped"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_updated_at").alias("last_updated_at"),
        )
        .withColumn("artist_name_clean", clean_name("artist_name"))
        .join(get_latest_artist_lookups(details), "artist_id", "left")
        .select(*ARTISTS.types)
    )


def build_album_dimension(tracks: DataFrame, details: DataFrame) -> DataFrame:
    """Build one row per album ID, with attributes from its first-seen track and details from its latest lookup."""
    album_tracks = tracks.filter(col("album_id").isNotNull()).select(
        "album_id",
        "album_name",
        "album_type",
        "release_year",
        "artist_id",
        "artist_name",
        *_TRACK_ORDER,
    )
    earliest_tracks = first_per_key(album_tracks, ["album_id"], _TRACK_ORDER)
    return earliest_tracks.join(
        get_latest_album_lookups(details), "album_id", "left"
    ).select(*ALBUMS.types)


def parse_album_release_dates(album_details: DataFrame) -> DataFrame:
    """Parse each distinct release date reported for an album into a year, a date and a date precision."""
    raw_date = col("raw_date")
    distinct_dates = album_details.select(
        "album_id", col("release_date").alias("raw_date")
    ).distinct()
    return distinct_dates.withColumns(
        {
            "release_year": release_year(raw_date),
            "release_date": release_date(raw_date),
            "date_precision": release_precision(raw_date),
        }
    )

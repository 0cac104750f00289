"""Backfills and drift detection for the track master table, whose rows keep their first-seen values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    equal_null,
    struct,
)

from tracklode.catalog.dimensions import (
    get_latest_album_lookups,
    get_latest_artist_lookups,
)
from tracklode.functions.text import clean_name
from tracklode.ingest.items import EXTENDED_TRACK_FIELDS, get_valid_items
from tracklode.operators.joins import lookup_join
from tracklode.operators.ranking import first_per_key, last_per_key

# Fallback item ordering for when no search hits are available to determine the playlist fetch order.
_PAGE_ORDER = ("run_ts", "playlist_id", "item_pos")


def with_clean_names(tracks: DataFrame) -> DataFrame:
    """Add the normalised track and artist names used as deduplication keys."""
    return tracks.withColumns(
        {f"{name}_clean": clean_name(name) for name in ("track_name", "artist_name")}
    )


def _backfill_nulls(
    tracks: DataFrame, source: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Fill null `fields` from the matching `source` row and return only the tracks that changed."""
    joined = tracks.join(
        source.select("track_id", struct(*fields).alias("donor")), "track_id"
    )
    fillable = array(
        *(col(name).isNull() & col("donor")[name].isNotNull() for name in fields)
    )
    filled = {name: coalesce(col(name), col("donor")[name]) for name in fields}
    return (
        joined.filter(array_contains(fillable, True)).withColumns(filled).drop("donor")
    )


def backfill_from_pages(tracks: DataFrame, track_pages: DataFrame) -> DataFrame:
    """Return updates that fill null ids, album types, numbers, flags and codes from each track's first landed item."""
    source = first_per_key(
        get_valid_items(track_pages, EXTENDED_TRACK_FIELDS), ["track_id"], _PAGE_ORDER
    )
    return _backfill_nulls(tracks, source, EXTENDED_TRACK_FIELDS)


def backfill_from_lookups(
    tracks: DataFrame, artist_details: DataFrame, album_details: DataFrame
) -> DataFrame:
    """Return updates that derive missing clean names and fill null genres and release dates from the latest lookups."""
    genres = get_latest_artist_lookups(artist_details).select(
        "artist_id", col("genres").alias("artist_genres")
    )
    dates = get_latest_album_lookups(album_details).select("album_id", "release_date")
    source = with_clean_names(
        tracks.select("track_id", "track_name", "artist_name", "artist_id", "album_id")
    )
    source = lookup_join(
        lookup_join(source, genres, ["artist_id"], "left"), dates, ["album_id"], "left"
    )
    return _backfill_nulls(
        tracks,
        source,
        ["track_name_clean", "artist_name_clean", "artist_genres", "release_date"],
    )


def detect_attribute_drift(tracks: DataFrame, track_pages: DataFrame) -> DataFrame:
    """Return stored tracks whose title or popularity differs from their latest landed item."""
    latest = last_per_key(
        get_valid_items(track_pages, ["track_name", "popularity"]),
        ["track_id"],
        _PAGE_ORDER,
    )
    compared = (
        tracks.alias("stored")
        .join(latest.alias("landed"), "track_id")
        .select(
            "track_id",
            col("stored.track_name").alias("stored_name"),
            col("landed.track_name").alias("landed_name"),
            col("stored.popularity").alias("stored_popularity"),
            col("landed.popularity").alias("landed_popularity"),
            col("run_ts").alias("seen_at"),
        )
    )
    is_unchanged = equal_null("stored_name", "landed_name") & equal_null(
        "stored_popularity", "landed_popularity"
    )
    return compared.filter(~is_unchanged)

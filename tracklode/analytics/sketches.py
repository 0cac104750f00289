"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    xxhash64,
)

from tracklode.catalog.facts import join_playlist_category, with_track
from tracklode.sources.schemas import TableSpec

REACH_SKETCHES = TableSpec(
    "category_reach_sketches",
    "category string, snapshot_date date, entries bigint, tracks binary, playlists binary",
    split_by="snapshot_date",
)

# 2^14 HyperLogLog registers take 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# Tracking this many items keeps the count error below 0.03% of the total.
_MAX_ARTISTS_TRACKED = 10_000


def build_reach_sketches(entries: DataFrame, playlists: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct tracks and playlists per category and day."""
    return (
        join_playlist_category(entries, playlists)
        .groupBy("category", "snapshot_date")
        .agg(
            count("*").alias("entries"),
            # Hash the IDs first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("track_id"), _HLL_LG_CONFIG_K).alias("tracks"),
            hll_sketch_agg(xxhash64("playlist_id"), _HLL_LG_CONFIG_K).alias(
                "playlists"
            ),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per category and day from `build_reach_sketches`. A null date marks the all-days total."""
    return sketches.groupingSets(
        [["category", "snapshot_date"], ["category"]], "category", "snapshot_date"
    ).agg(
        F.sum("entries").alias("entries"),
        hll_sketch_estimate(hll_union_agg("tracks")).alias("approx_tracks"),
        hll_sketch_estimate(hll_union_agg("playlists")).alias("approx_playlists"),
    )


def estimate_duration_quantiles(
    entries: DataFrame,
    playlists: DataFrame,
    tracks: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate track duration percentiles across each category's entries."""
    entry_durations = with_track(
        join_playlist_category(entries, playlists),
        tracks.filter(col("duration_ms").isNotNull()),
        "duration_ms",
    )
    quantiles = percentile_approx(
        "duration_ms", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        entry_durations.groupBy("category")
        .agg(
            count("*").alias("entries"),
            lit(list(percentiles)).alias("percent"),
            quantiles.alias("duration_ms"),
        )
        .select("category", "entries", inline(arrays_zip("percent", "duration_ms")))
        .select("category", "percent", "entries", "duration_ms")
    )


def estimate_latency_quantiles(api_calls: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 response times per endpoint and day."""
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "response_time_ms",
        [percentile / 100 for percentile in percentiles],
        _RANK_ACCURACY,
    )
    return (
        api_calls.filter(col("response_time_ms").isNotNull())
        .groupBy("endpoint", to_date("called_at").alias("day"))
        .agg(
            count("*").alias("calls"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("response_time_ms").alias("max_ms"),
        )
    )


def find_frequent_artists(
    entries: DataFrame, tracks: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find artists with at least `min_share` of a day's entries, using a frequent-items sketch per day.

    The threshold is set 10% below `min_share` so that estimation error causes no false negatives.
    """
    threshold = 0.9 * min_share
    top_artists = call_function(
        "approx_top_k",
        "artist_name",
        lit(int(1.1 / threshold)),
        lit(_MAX_ARTISTS_TRACKED),
    )
    tracks_with_artist = tracks.filter(col("artist_name").isNotNull())
    return (
        with_track(
            entries.select("track_id", "snapshot_date"),
            tracks_with_artist,
            "artist_name",
        )
        .groupBy("snapshot_date")
        .agg(count("*").alias("day_entries"), top_artists.alias("artists"))
        .select(
            "snapshot_date",
            inline("artists").alias("artist_name", "approx_entries"),
            "day_entries",
        )
        .filter(col("approx_entries") >= col("day_entries") * threshold)
    )

"""Analytics cases that the SQL comparison tests are unlikely to cover."""

from pyspark.sql.functions import expr, lit

from tests.compare import assert_rows_equal
from tests.samples import RUN_DATE, make_entries, create_df, make_track
from tracklode.analytics import categories, sketches
from tracklode.sources.schemas import (
    API_CALL_LOG,
    PLAYLIST_TRACKS,
    PLAYLISTS,
    TRACKS,
    conform,
)


def test_accepts_custom_intensity_mapping(spark):
    entries_df = create_df(spark, PLAYLIST_TRACKS, make_entries({"p": "t"}))
    playlists_df = create_df(
        spark,
        PLAYLISTS,
        [{"playlist_id": "p", "snapshot_date": RUN_DATE, "category": "yoga"}],
    )
    tracks_df = create_df(spark, TRACKS, [make_track("t", duration_ms=1500)])
    for mapping, expected_intensity in (({"yoga": "calm"}, "calm"), ({}, "other")):
        assert_rows_equal(
            categories.compute_durations_by_intensity(
                entries_df, playlists_df, tracks_df, mapping
            ),
            [(expected_intensity, 1, 1, 1.5)],
        )


def test_frequent_artists_stay_within_error_bounds_after_sketch_overflow(spark):
    artist_expr = "CASE WHEN id % 1000 < 5 THEN 'heavy' WHEN id % 1000 < 8 THEN 'light' ELSE string(id) END"
    entries_df = spark.range(200_000, numPartitions=8).select(
        expr(artist_expr).alias("track_id"), lit(RUN_DATE)
    )
    tracks_df = (
        entries_df.select("track_id", "track_id")
        .distinct()
        .toDF("track_id", "artist_name")
    )
    [result] = sketches.find_frequent_artists(
        entries_df.toDF("track_id", "snapshot_date"), tracks_df
    ).collect()
    assert result.artist_name == "heavy" and abs(result.approx_entries - 1000) <= 200


def test_latency_quantiles_stay_within_error_bounds_after_sketch_compression(spark):
    latencies_df = spark.range(500_000, numPartitions=16).selectExpr(
        "id * 7919 % 500000 AS response_time_ms"
    )
    [result] = sketches.estimate_latency_quantiles(
        conform(latencies_df, API_CALL_LOG, lit(RUN_DATE))
    ).collect()
    assert all(
        abs(result[f"p{percentile}_ms"] - 5000 * percentile) <= 1000
        for percentile in (50, 95, 99)
    )

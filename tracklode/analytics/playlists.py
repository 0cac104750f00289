"""Playlist analytics: churn, follower growth, profiles, curator activity and track retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    ifnull,
    lag,
    max_by,
    min_by,
    product,
    to_date,
    try_divide,
    year,
)

from tracklode.catalog.facts import with_track
from tracklode.catalog.membership import (
    PAIR_KEY,
    daily_window,
    get_observed_days,
    build_membership_intervals,
)
from tracklode.functions.dates import EPOCH, time_literal
from tracklode.functions.numbers import percent, weighted_count
from tracklode.operators.joins import lookup_join
from tracklode.operators.medians import exact_median
from tracklode.sources.schemas import PLAYLIST_TRACKS, PLAYLISTS
from tracklode.sources.workspace import materialize


def compute_churn(entries: DataFrame) -> DataFrame:
    """Count tracks added, removed and kept between each playlist's consecutive observed days, with the churn rate."""
    # Pre-aggregate entries by last-seen date before joining the observed days, to avoid shuffling them twice.
    last_seen_counts = (
        entries.select(
            *PLAYLISTS.key,
            lag("snapshot_date").over(daily_window(*PAIR_KEY)).alias("last_seen"),
        )
        .groupBy(*PLAYLISTS.key, "last_seen")
        .agg(count("*").alias("tracks"))
    )
    changes = (
        last_seen_counts.join(
            get_observed_days(entries).filter(col("previous_date").isNotNull()),
            list(PLAYLISTS.key),
        )
        .groupBy(*PLAYLISTS.key, "previous_date", "size", "previous_size")
        .agg(
            weighted_count(col("last_seen") == col("previous_date"), "tracks").alias(
                "kept"
            )
        )
        .withColumns(
            {
                "added": col("size") - col("kept"),
                "removed": col("previous_size") - col("kept"),
            }
        )
    )
    change_count = col("added") + col("removed")
    churn_rate = change_count / (change_count + col("kept"))
    return changes.select(
        *PLAYLISTS.key,
        "previous_date",
        "added",
        "removed",
        "kept",
        churn_rate.alias("churn_rate"),
    )


def compute_follower_growth(playlists: DataFrame) -> DataFrame:
    """Compute follower growth between each playlist's first and last snapshots with a non-null follower count."""
    first_and_last = (
        playlists.filter(col("follower_count").isNotNull())
        .groupBy("playlist_id")
        .agg(
            max_by("category", "snapshot_date").alias("category"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            min_by("follower_count", "snapshot_date").alias("first_followers"),
            max_by("follower_count", "snapshot_date").alias("last_followers"),
        )
        .filter(col("first_date") < col("last_date"))
    )
    follower_gain = col("last_followers").cast("long") - col("first_followers")
    return first_and_last.withColumns(
        {
            "gain_per_day": follower_gain / datediff("last_date", "first_date"),
            "growth_pct": percent(follower_gain, col("first_followers")),
        }
    )


def build_playlist_profiles(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute duration, popularity, explicit share and artist concentration for each playlist snapshot."""
    snapshot_key = list(PLAYLISTS.key)
    track_columns = ("artist_name", "duration_ms", "popularity", "explicit")
    facts = materialize(
        with_track(
            entries.select(*PLAYLIST_TRACKS.key), tracks, *track_columns, how="left"
        ).drop("track_id")
    )
    per_artist = facts.groupBy(*snapshot_key, "artist_name").agg(
        count("*").alias("entries"),
        count("artist_name").alias("named"),
        F.sum("duration_ms").alias("duration"),
        F.sum("popularity").alias("popularity"),
        count("popularity").alias("scored"),
        count_if("explicit").alias("explicit"),
        count("explicit").alias("rated"),
    )
    totals = per_artist.groupBy(snapshot_key).agg(
        F.sum("entries").alias("entries"),
        (F.sum("duration") / 60_000).alias("total_minutes"),
        try_divide(F.sum("popularity"), F.sum("scored")).alias("avg_popularity"),
        percent(F.sum("explicit"), F.sum("rated")).alias("explicit_pct"),
        count("artist_name").alias("artists"),
        percent(F.max("named"), F.sum("named")).alias("top_artist_pct"),
    )
    return totals.join(
        exact_median(facts, snapshot_key, "duration_ms", "median_duration_ms"),
        snapshot_key,
        "left",
    ).select(
        *snapshot_key,
        "entries",
        "total_minutes",
        "median_duration_ms",
        "avg_popularity",
        "explicit_pct",
        "artists",
        "top_artist_pct",
    )


def compute_curator_activity(
    entries: DataFrame, tracks: DataFrame, lookback_years: int = 3
) -> DataFrame:
    """Count each curator's additions and playlists, with the share of tracks that were recent releases when added.

    The API returns 1970-01-01 when an addition has no timestamp; those additions are excluded.
    """
    additions = (
        entries.filter(
            col("added_by_id").isNotNull() & (col("added_at") > time_literal(EPOCH))
        )
        .select(*PAIR_KEY, "added_by_id", "added_at")
        .distinct()
    )
    is_recent_release = col("release_year").between(
        year("added_at") - lookback_years + 1, year("added_at")
    )
    return (
        with_track(additions, tracks, "release_year", how="left")
        .groupBy("added_by_id")
        .agg(
            count("*").alias("additions"),
            count_distinct("playlist_id").alias("playlists"),
            count_distinct(to_date("added_at")).alias("active_days"),
            F.min("added_at").alias("first_added_at"),
            F.max("added_at").alias("last_added_at"),
            percent(count_if(is_recent_release), count(is_recent_release)).alias(
                "fresh_pct"
            ),
        )
    )


def compute_retention(entries: DataFrame) -> DataFrame:
    """Estimate the percentage of added tracks still in their playlist by `days` since addition (Kaplan-Meier).

    Tracks still present in the last snapshot are right-censored at that date. Tracks already
    present in a playlist's first snapshot are excluded because their start date is unknown.
    """
    first_seen = entries.groupBy("playlist_id").agg(
        F.min("snapshot_date").alias("first_seen")
    )
    duration_counts = (
        lookup_join(build_membership_intervals(entries), first_seen, ["playlist_id"])
        .filter(col("first_date") > col("first_seen"))
        .groupBy(
            datediff(ifnull("removed_date", "last_date"), "first_date").alias("days")
        )
        .agg(count("*").alias("ended"), count("removed_date").alias("removed"))
    )
    # Both windows are unpartitioned, but hold only one row per distinct duration in days.
    at_risk = F.sum("ended").over(Window.orderBy(desc("days"))).alias("at_risk")
    survival_rate = product(1 - col("removed") / col("at_risk")).over(
        Window.orderBy("days")
    )
    return duration_counts.select("days", at_risk, "removed").withColumn(
        "retained_pct", survival_rate * 100
    )

"""Track analytics: playlist reach, release recency, category coverage and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    ifnull,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from tracklode.catalog.facts import CategoryTrackAggregator, with_track
from tracklode.catalog.membership import build_membership_timeline
from tracklode.functions.numbers import percent
from tracklode.operators.joins import TASK_COLUMN
from tracklode.operators.ranking import top_n_per_key
from tracklode.sources.schemas import PLAYLIST_TRACKS, TableSpec

TRACK_REACH = TableSpec(
    "track_reach",
    "track_id string, playlist_appearances bigint, last_seen_in_playlist date",
    key=("track_id",),
)


def with_reach(
    tracks: DataFrame, entries: DataFrame, one_per_pair: bool = False
) -> DataFrame:
    """Add each track's all-time distinct playlist count and the last date it appeared in a playlist.

    Set `one_per_pair` to skip the distinct aggregation if entries are already unique by playlist and track.
    """
    count_fn = count if one_per_pair else count_distinct
    reach = entries.groupBy("track_id").agg(
        count_fn("playlist_id").alias("playlist_appearances"),
        F.max("snapshot_date").alias("last_seen_in_playlist"),
    )
    return tracks.join(reach, "track_id", "left").fillna({"playlist_appearances": 0})


def track_stats(
    tracks: DataFrame,
    entries: DataFrame,
    sources: DataFrame,
    one_per_pair: bool = False,
) -> DataFrame:
    """Compute each track's playlist reach, distinct source type count, and when it was first and last seen.

    Entries and sources are each pre-aggregated to one row per track to avoid join fan-out.
    See `with_reach` for `one_per_pair`.
    """
    source_type_counts = sources.groupBy("track_id").agg(
        count_distinct("source_type").alias("source_diversity")
    )
    return (
        with_reach(tracks, entries, one_per_pair)
        .join(source_type_counts, "track_id", "left")
        .select(
            "track_id",
            "track_name",
            "artist_name",
            "popularity",
            "playlist_appearances",
            ifnull("source_diversity", lit(0)).alias("source_diversity"),
            col("first_seen_at").alias("first_discovered"),
            "last_seen_in_playlist",
        )
    )


def compute_popularity_by_explicit(tracks: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of popularity for explicit, clean and unrated tracks."""
    return tracks.groupBy("explicit").agg(
        count("*").alias("track_count"),
        count("popularity").alias("rated_tracks"),
        avg("popularity").alias("avg_popularity"),
        stddev_samp("popularity").alias("stddev_popularity"),
    )


def compute_release_recency(
    tracks: DataFrame, as_of_year: int, lookback_years: int = 3
) -> DataFrame:
    """Compute the percentage of dated tracks released in the `lookback_years` up to and including `as_of_year`."""
    release_year = col("release_year")
    counts = tracks.agg(
        lit(as_of_year).alias("as_of_year"),
        count(release_year).alias("dated_tracks"),
        count_if(release_year.isNull()).alias("undated_tracks"),
        count_if(
            release_year.between(as_of_year - lookback_years + 1, as_of_year)
        ).alias("recent_tracks"),
    )
    return counts.withColumn(
        "recent_pct", percent(col("recent_tracks"), col("dated_tracks"))
    )


def compute_category_count_distribution(
    entries: DataFrame, playlists: DataFrame, tracks: DataFrame, min_categories: int = 3
) -> DataFrame:
    """Compute a histogram of categories per track, with the percentage of tracks at or above each count."""
    aggregator = CategoryTrackAggregator(
        entries, playlists.filter(col("category").isNotNull()), tracks
    )
    category_counts = (
        aggregator.counts()
        .groupBy(TASK_COLUMN, "track_id")
        .agg(count("*").cast("int").alias("category_count"))
    )
    histogram = (
        aggregator.with_track(category_counts)
        .groupBy("category_count")
        .agg(count("*").alias("tracks"))
    )
    cumulative_window = Window.orderBy(
        desc("category_count")
    )  # Unpartitioned, but holds only one row per histogram bin.
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "pct_at_least": percent(
                F.sum("tracks").over(cumulative_window),
                F.sum("tracks").over(total_window),
            ),
            "versatile": col("category_count") >= min_categories,
        }
    )


def get_trending_tracks(
    entries: DataFrame, tracks: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each day's top tracks by net playlist additions (additions minus removals)."""
    change_events = array(
        struct(
            when(col("added"), col("snapshot_date")).alias("day"),
            lit(True).alias("is_add"),
        ),
        struct(
            when(col("removed"), col("next_date")).alias("day"),
            lit(False).alias("is_add"),
        ),
    )
    net_additions = (
        build_membership_timeline(entries.select(*PLAYLIST_TRACKS.key))
        .select("track_id", inline(change_events))
        .filter(col("day").isNotNull())
        .groupBy(col("day").alias("snapshot_date"), "track_id")
        .agg(count_if("is_add").alias("adds"), count_if(~col("is_add")).alias("drops"))
        .withColumn("net_adds", col("adds") - col("drops"))
        .filter(col("net_adds") > 0)
    )
    top_tracks = top_n_per_key(
        net_additions, ["snapshot_date"], [desc("net_adds"), "track_id"], top_n
    )
    return with_track(
        top_tracks, tracks, "track_name", "artist_name", how="left"
    ).select(
        "snapshot_date",
        "place",
        "track_id",
        "track_name",
        "artist_name",
        "adds",
        "drops",
        "net_adds",
    )

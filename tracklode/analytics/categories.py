"""Analytics by exercise category. A category is the exact search phrase that a playlist was recorded under."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    avg,
    bit_xor,
    col,
    count,
    count_distinct,
    create_map,
    datediff,
    desc,
    explode,
    grouping_id,
    ifnull,
    last,
    lit,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from tracklode.catalog.dimensions import get_latest_lookups
from tracklode.catalog.facts import (
    CategoryTrackAggregator,
    join_playlist_category,
    count_category_track_entries,
    with_track,
)
from tracklode.catalog.membership import PAIR_KEY, daily_window
from tracklode.functions.numbers import percent, weighted_count, weighted_mean
from tracklode.functions.text import split_genres
from tracklode.operators.joins import (
    TASK_COLUMN,
    assign_tasks,
    lookup_join,
    combine_summaries,
    tiled_join,
    union_all,
)
from tracklode.operators.ranking import (
    take_within_budget,
    first_per_key,
    number_rows,
    top_n_per_key,
)
from tracklode.sources.workspace import materialize

# Workout intensity by category. Unlisted categories default to 'other'.
CATEGORY_INTENSITY = {
    "HIIT": "high",
    "strength": "high",
    "yoga": "low",
    "stretching": "low",
}

HOUR_MS = 3_600_000


def _summarise_categories(playlists: DataFrame, entry_counts: DataFrame) -> DataFrame:
    playlist_counts = playlists.groupBy("category").agg(
        count_distinct("playlist_id").alias("playlist_count")
    )
    track_metrics = entry_counts.groupBy("category").agg(
        count("*").alias("unique_tracks"),
        weighted_mean("duration_ms", "entries").alias("avg_duration"),
        weighted_mean("popularity", "entries").alias("avg_popularity"),
    )
    return combine_summaries(["category"], playlist_counts, track_metrics).fillna(
        {"unique_tracks": 0}
    )


def category_stats(
    playlists: DataFrame,
    entries: DataFrame,
    tracks: DataFrame,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Compute playlist and track counts, mean duration and mean popularity per category, across all dates.

    Each playlist snapshot matches all of that playlist's entries, so a playlist with k snapshots has
    weight k. A direct join would be quadratic in the number of days, so both sides are pre-aggregated
    and their counts multiplied. Pass `pairs` to reuse an existing `summarise_pairs(entries)` result.
    """
    snapshot_counts = playlists.groupBy("playlist_id", "category").agg(
        count("*").alias("snapshots")
    )
    pair_counts = (
        entries.groupBy(*PAIR_KEY).agg(count("*").alias("days"))
        if pairs is None
        else pairs
    )
    entry_counts = (
        lookup_join(pair_counts, snapshot_counts, ["playlist_id"])
        .groupBy("category", "track_id")
        .agg(F.sum(col("days") * col("snapshots")).alias("entries"))
    )
    return _summarise_categories(
        playlists,
        with_track(entry_counts, tracks, "duration_ms", "popularity", how="left"),
    )


def compute_aligned_category_stats(
    playlists: DataFrame, entries: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Compute the `category_stats` metrics, counting each entry once under its playlist's same-day category."""
    return _summarise_categories(
        playlists,
        count_category_track_entries(
            entries, playlists, tracks, "duration_ms", "popularity", how="left"
        ),
    )


def compute_durations_by_category(
    entries: DataFrame, playlists: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Compute mean track duration per category and its difference from the lowest category mean."""
    avg_durations = materialize(
        count_category_track_entries(entries, playlists, tracks, "duration_ms")
        .groupBy("category")
        .agg(
            F.sum("entries").alias("entries"),
            (weighted_mean("duration_ms", "entries") / 1000).alias("avg_seconds"),
        )
    )
    return avg_durations.withColumn(
        "gap_seconds",
        col("avg_seconds") - avg_durations.agg(F.min("avg_seconds")).scalar(),
    )


def compute_durations_by_intensity(
    entries: DataFrame,
    playlists: DataFrame,
    tracks: DataFrame,
    intensity_by_category: Mapping[str, str] = CATEGORY_INTENSITY,
) -> DataFrame:
    """Compute mean track duration across the entries of each intensity class."""
    intensity_map = create_map(
        *(lit(text) for pair in intensity_by_category.items() for text in pair)
    ).cast("map<string,string>")
    return (
        with_track(join_playlist_category(entries, playlists), tracks, "duration_ms")
        .groupBy(
            ifnull(try_element_at(intensity_map, "category"), lit("other")).alias(
                "intensity"
            )
        )
        .agg(
            count("*").alias("entries"),
            count_distinct("playlist_id").alias("playlists"),
            (avg("duration_ms") / 1000).alias("avg_seconds"),
        )
    )


def compute_explicit_share(
    entries: DataFrame, playlists: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Compute the percentage of explicit entries per category, ignoring tracks with a null `explicit` flag."""
    return (
        count_category_track_entries(entries, playlists, tracks, "explicit")
        .groupBy("category")
        .agg(
            weighted_count(col("explicit").isNotNull(), "entries").alias(
                "rated_entries"
            ),
            weighted_count(col("explicit"), "entries").alias("explicit_entries"),
        )
        .withColumn(
            "explicit_pct", percent(col("explicit_entries"), col("rated_entries"))
        )
    )


def build_release_cube(
    entries: DataFrame, playlists: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Aggregate entries by category, release year and explicit flag, including all subtotals.

    `level` is a bitmask of the rolled-up dimensions: 4 for category, 2 for year and 1 for the explicit flag.
    Each track has one year and one flag, so only the rollup across categories needs to deduplicate tracks.
    """
    aggregator = CategoryTrackAggregator(entries, playlists, tracks)
    # Unlike grouping sets, explode preserves partitioning, so this aggregation needs no shuffle.
    per_track = (
        aggregator.counts()
        .withColumn("totalled", explode(lit([0, 1])))
        .groupBy(
            TASK_COLUMN,
            "track_id",
            "totalled",
            when(col("totalled") == 0, col("category")).alias("category"),
        )
        .agg(F.sum("entries").alias("entries"))
    )
    base_keys = ["totalled", "category"]
    grouping_sets = [
        [*base_keys, *extra_keys]
        for extra_keys in (
            ["release_year", "explicit"],
            ["release_year"],
            ["explicit"],
            [],
        )
    ]
    cube = (
        aggregator.with_track(
            per_track, "release_year", "explicit", "duration_ms", "popularity"
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grouping_id().alias("level"),
            F.sum("entries").alias("entries"),
            count("*").alias("unique_tracks"),
            weighted_mean("duration_ms", "entries").alias("avg_duration_ms"),
            weighted_mean("popularity", "entries").alias("avg_popularity"),
        )
    )
    level = (col("totalled") * 4 + col("level")).cast("int")
    return cube.select(
        level.alias("level"),
        *(name for name in cube.columns if name not in ("totalled", "level")),
    )


def get_top_tracks_by_category(
    entries: DataFrame, playlists: DataFrame, tracks: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each category's top tracks by playlist count, with the sum of those playlists' peak follower counts."""
    aggregator = CategoryTrackAggregator(entries, playlists, tracks)
    track_reach = aggregator.reach("follower_count").withColumnRenamed(
        "follower_count", "follower_reach"
    )
    order_by = [desc("playlists"), desc("follower_reach"), "track_id"]
    top_tracks = top_n_per_key(
        aggregator.with_track(track_reach, "track_name", "artist_name"),
        ["category"],
        order_by,
        top_n,
    )
    return top_tracks.select(
        "category",
        "place",
        "track_id",
        "track_name",
        "artist_name",
        "playlists",
        "follower_reach",
    )


def build_session_mixes(
    entries: DataFrame,
    playlists: DataFrame,
    tracks: DataFrame,
    max_duration_ms: int = HOUR_MS,
) -> DataFrame:
    """Build a mix per category from its top tracks by playlist count, one per artist, up to `max_duration_ms`."""
    aggregator = CategoryTrackAggregator(
        entries, playlists.filter(col("category").isNotNull()), tracks
    )
    eligible_tracks = aggregator.with_track(
        aggregator.reach(), "artist_name", "duration_ms"
    ).filter(col("duration_ms") > 0)
    artist_key = ["category", "artist_name"]
    order_by = [-col("playlists"), col("track_id")]
    # Deduplicate by artist within each task before shuffling, to avoid skew from artists with many tracks.
    candidates = assign_tasks(
        first_per_key(eligible_tracks, [TASK_COLUMN, *artist_key], order_by),
        aggregator.tasks,
        *artist_key,
    )
    one_per_artist = first_per_key(candidates, [TASK_COLUMN, *artist_key], order_by)
    mix = take_within_budget(
        one_per_artist,
        ["category"],
        order_by,
        "duration_ms",
        max_duration_ms,
        parts=TASK_COLUMN,
    )
    return mix.withColumnsRenamed({"place": "slot", "spent": "starts_at_ms"}).select(
        "category",
        "slot",
        "track_id",
        "artist_name",
        "playlists",
        "duration_ms",
        "starts_at_ms",
    )


def compute_category_overlap(entries: DataFrame, playlists: DataFrame) -> DataFrame:
    """Compute the shared track count and the Jaccard index of the track sets for every pair of categories.

    Tracks are first counted by their combination of categories. Pairs are generated from those
    combinations and from the category list, never from individual tracks or entries.
    Each combination is identified by a 128-bit hash, which avoids collecting a track's categories in one task.
    """
    categorised_playlists = playlists.filter(col("category").isNotNull())
    track_categories = materialize(
        join_playlist_category(entries, categorised_playlists)
        .select("track_id", "category")
        .distinct()
    )
    hash_exprs = {
        name: bit_xor(xxhash64(lit(name), "category")).alias(name)
        for name in ("high", "low")
    }
    combinations = (
        track_categories.groupBy("track_id")
        .agg(*hash_exprs.values())
        .groupBy(*hash_exprs)
        .agg(F.min("track_id").alias("track_id"), count("*").alias("tracks"))
    )
    combination_members = lookup_join(
        track_categories, combinations, ["track_id"]
    ).select("track_id", "category", "tracks")
    combination_members = materialize(
        combination_members.toDF("combination", "category_a", "tracks")
    )
    shared_counts = (
        tiled_join(
            combination_members,
            combination_members.drop("tracks").toDF("combination", "category_b"),
            ["combination"],
        )
        .filter(col("category_a") < col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("tracks").alias("shared_tracks"))
    )
    category_sizes = number_rows(
        combination_members.groupBy("category_a").agg(
            F.sum("tracks").alias("tracks_a")
        ),
        ["category_a"],
        "a",
    )
    pairs = (
        category_sizes.toDF("category_b", "tracks_b", "b")
        .filter(col("b") > 1)
        .withColumn("a", explode(sequence(lit(1), col("b") - 1)))
        .join(category_sizes, "a")
        .join(shared_counts, ["category_a", "category_b"], "left")
        .fillna({"shared_tracks": 0})
    )
    jaccard = col("shared_tracks") / (
        col("tracks_a") + col("tracks_b") - col("shared_tracks")
    )
    return pairs.select(
        "category_a",
        "category_b",
        "tracks_a",
        "tracks_b",
        "shared_tracks",
        jaccard.alias("jaccard"),
    )


def compute_genre_shares(
    entries: DataFrame,
    playlists: DataFrame,
    tracks: DataFrame,
    artist_details: DataFrame,
) -> DataFrame:
    """Compute each genre's percentage of a category's entries that have a genre. Percentages may sum to over 100."""
    artist_genres = get_latest_lookups(
        artist_details, "artist_id", ["genres"]
    ).withColumn("genres", split_genres("genres"))
    per_artist = (
        count_category_track_entries(entries, playlists, tracks, "artist_id")
        .groupBy("category", "artist_id")
        .agg(F.sum("entries").alias("entries"))
    )
    # Genre names are never empty, so '' is a safe sentinel for counting entries with at least one genre.
    genre_counts = materialize(
        lookup_join(
            per_artist, artist_genres.filter(array_size("genres") > 0), ["artist_id"]
        )
        .withColumn("genre", explode(array_append("genres", "")))
        .groupBy("category", "genre")
        .agg(F.sum("entries").alias("entries"))
    )
    totals = genre_counts.filter(col("genre") == "").select(
        "category", col("entries").alias("total")
    )
    shares = lookup_join(
        genre_counts.filter(col("genre") != ""), totals, ["category"], null_safe=True
    )
    return shares.select(
        "category",
        "genre",
        "entries",
        percent(col("entries"), col("total")).alias("share_pct"),
    )


def compute_popularity_as_of(
    entries: DataFrame, playlists: DataFrame, popularity_readings: DataFrame
) -> DataFrame:
    """Compute daily mean popularity per category, using each track's latest reading as of that day.

    Readings are forward-filled per track, which turns the as-of join into an equi-join.
    """
    track_day_key = ["track_id", "snapshot_date"]
    track_window = daily_window("track_id")
    filled_readings = (
        union_all(
            popularity_readings.select(*track_day_key, "popularity"),
            entries.select(track_day_key),
        )
        .groupBy(track_day_key)
        .agg(F.max("popularity").alias("reading"))
        .select(
            *track_day_key,
            last("reading", ignorenulls=True).over(track_window).alias("popularity"),
            F.max(when(col("reading").isNotNull(), col("snapshot_date")))
            .over(track_window)
            .alias("read_on"),
        )
    )
    entry_counts = (
        join_playlist_category(entries, playlists)
        .groupBy("category", *track_day_key)
        .agg(count("*").alias("entries"))
    )
    return (
        lookup_join(entry_counts, filled_readings, track_day_key)
        .withColumn("age", datediff("snapshot_date", "read_on"))
        .groupBy("category", "snapshot_date")
        .agg(
            F.sum("entries").alias("entries"),
            weighted_count(col("popularity").isNotNull(), "entries").alias(
                "rated_entries"
            ),
            weighted_mean("popularity", "entries").alias("avg_popularity"),
            weighted_mean("age", "entries").alias("avg_reading_age_days"),
        )
    )

"""Current and historical playlist-track membership.

Playlists are not fetched every day. A playlist's observed days are the dates on which its tracks are
known, and all changes are computed between consecutive observed days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode_outer,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    to_date,
    when,
)

from tracklode.ingest.items import assemble_fetches
from tracklode.operators.joins import lookup_join
from tracklode.sources.schemas import (
    PLAYLIST_TRACKS,
    PLAYLISTS,
    TRACK_SOURCES,
    TableSpec,
)
from tracklode.sources.workspace import materialize

PAIR_KEY = ("playlist_id", "track_id")

# Stored separately because reports treat every row in the entries table as a membership.
REMOVED_ENTRIES = TableSpec(
    "removed_entries",
    "playlist_id string, track_id string, snapshot_date date, last_seen_date date, is_removed boolean",
    key=PLAYLIST_TRACKS.key,
    split_by="snapshot_date",
)


def daily_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window partitioned by `keys`. With at most one row per key and day, even hot keys stay small."""
    return Window.partitionBy(*keys).orderBy("snapshot_date")


def get_distinct_pairs(entries: DataFrame) -> DataFrame:
    """Return the distinct playlist-track pairs across all dates."""
    return entries.select(*PAIR_KEY).distinct()


def get_current_pairs(entries: DataFrame) -> DataFrame:
    """Return the playlist-track pairs from each playlist's latest observed day."""
    latest_dates = entries.groupBy("playlist_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    return lookup_join(
        entries.select(*PLAYLIST_TRACKS.key), latest_dates, PLAYLISTS.key, "left_semi"
    ).select(*PAIR_KEY)


def get_observed_days(df: DataFrame) -> DataFrame:
    """Return each playlist's numbered observed days, with adjacent observed dates and current and previous row counts."""
    playlist_window = daily_window("playlist_id")
    return (
        df.groupBy(*PLAYLISTS.key)
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "day_number": row_number().over(playlist_window),
                "previous_date": lag("snapshot_date").over(playlist_window),
                "previous_size": lag("size").over(playlist_window),
                "next_date": lead("snapshot_date").over(playlist_window),
            }
        )
    )


def build_membership_timeline(
    entries: DataFrame, observed_days: DataFrame | None = None, distinct: bool = False
) -> DataFrame:
    """Add the `get_observed_days` columns and `added` and `removed` flags to each entry.

    `added` is true if the track was absent on the previous observed day, and `removed` is true if it is
    absent on the next. Each flag is null if that day does not exist.

    If `distinct` is set, entries are deduplicated using the shuffle that the flags already require.
    """
    observed_days = (
        get_observed_days(entries) if observed_days is None else observed_days
    )
    pair_window = daily_window(*PAIR_KEY)

    def is_absent_on(date_column: str, adjacent_entry_date: Column) -> Column:
        return when(
            col(date_column).isNotNull(),
            ~equal_null(date_column, adjacent_entry_date.over(pair_window)),
        )

    entries_with_days = lookup_join(entries, observed_days, PLAYLISTS.key)
    if distinct:
        entries_with_days = entries_with_days.repartition(*PAIR_KEY).dropDuplicates(
            list(PLAYLIST_TRACKS.key)
        )
    return entries_with_days.withColumns(
        {
            "added": is_absent_on("previous_date", lag("snapshot_date")),
            "removed": is_absent_on("next_date", lead("snapshot_date")),
        }
    )


def build_membership_intervals(entries: DataFrame) -> DataFrame:
    """Build the contiguous membership intervals for each playlist-track pair."""
    entries_with_days = lookup_join(
        entries.select(*PLAYLIST_TRACKS.key), get_observed_days(entries), PLAYLISTS.key
    )
    # Gaps and islands: the number of observed days a track has missed is constant within an interval.
    missed_days = col("day_number") - row_number().over(daily_window(*PAIR_KEY))
    return (
        entries_with_days.withColumn("missed", missed_days)
        .groupBy(*PAIR_KEY, "missed")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("snapshots"),
            max_by("next_date", "snapshot_date").alias("removed_date"),
        )
        .drop("missed")
    )


def find_removed_entries(entries: DataFrame, track_pages: DataFrame) -> DataFrame:
    """Find tracks removed from playlists, based on stored entries and complete fetches.

    Incomplete fetches are ignored because tracks on their missing pages would appear to be removed.
    A complete fetch with no tracks still counts as an observed day.
    """
    complete_fetches = assemble_fetches(track_pages, ["track_id"]).filter(
        col("status") == "complete"
    )
    fetched_entries = materialize(
        complete_fetches.select(
            "playlist_id",
            explode_outer("items.track_id").alias("track_id"),
            to_date("run_ts").alias("snapshot_date"),
        )
    )
    observations = entries.select(*PLAYLIST_TRACKS.key).unionByName(fetched_entries)
    memberships = observations.filter(col("track_id").isNotNull())
    return (
        build_membership_timeline(
            memberships, get_observed_days(observations), distinct=True
        )
        .filter("removed")
        .select(
            *PAIR_KEY,
            col("next_date").alias("snapshot_date"),
            col("snapshot_date").alias("last_seen_date"),
            lit(True).alias("is_removed"),
        )
    )


def summarise_pairs(entries: DataFrame) -> DataFrame:
    """Return the number of `days`, `first_date`, `last_date` and discovery time for each playlist-track pair."""
    return entries.groupBy(*PAIR_KEY).agg(
        count("*").alias("days"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        min_by("ingested_at", "snapshot_date").alias("discovered_at"),
    )


def build_playlist_lineage(
    entries: DataFrame, playlists: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """Build lineage rows for the first appearance of each track in each playlist.

    Pass `pairs` to reuse an existing `summarise_pairs(entries)` result.
    """
    first_appearances = (
        summarise_pairs(entries) if pairs is None else pairs
    ).withColumnRenamed("first_date", "snapshot_date")
    pairs_with_name = lookup_join(
        first_appearances,
        playlists.select(*PLAYLISTS.key, "playlist_name"),
        PLAYLISTS.key,
        "left",
    )
    sources = pairs_with_name.withColumnsRenamed(
        {"playlist_id": "source_id", "playlist_name": "source_name"}
    )
    return sources.withColumn("source_type", lit("playlist")).select(
        *TRACK_SOURCES.types
    )

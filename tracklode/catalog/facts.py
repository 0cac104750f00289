"""Entries enriched with playlist and track attributes. An entry is one track in one playlist on one day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    ifnull,
    inline_outer,
    lit,
    struct,
    trunc,
)

from tracklode.catalog.membership import PAIR_KEY
from tracklode.operators.joins import (
    TASK_COLUMN,
    assign_tasks,
    lookup_join,
    sized_lookup_join,
    estimate_task_count,
)
from tracklode.sources.schemas import PLAYLIST_TRACKS, PLAYLISTS, TableSpec
from tracklode.sources.workspace import materialize

ENTRY_FACTS = TableSpec(
    "entry_facts",
    """playlist_id string, track_id string, snapshot_date date, position int, playlist_name string,
    category string, follower_count int, track_name string, artist_name string, release_year int,
    duration_ms int, popularity int, explicit boolean, has_playlist boolean, has_track boolean""",
    key=PLAYLIST_TRACKS.key,
    split_by="snapshot_date",
    sort_by=("playlist_id",),
)


def with_track(
    rows: DataFrame, tracks: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the given track columns onto `rows`. The default inner join drops rows with no matching track."""
    return lookup_join(rows, tracks.select("track_id", *columns), ["track_id"], how)


def join_playlist_category(
    entries: DataFrame,
    playlists: DataFrame,
    *columns: str,
    together: Sequence[str] = ()
) -> DataFrame:
    """Inner-join entries to their same-day playlist snapshot, adding its category and the given columns.

    If `together` is given, entries with equal values in those columns get the same `TASK_COLUMN` value.
    """
    snapshots = playlists.select(*PLAYLISTS.key, "category", *columns)
    return sized_lookup_join(
        entries.select(*PLAYLIST_TRACKS.key),
        snapshots,
        PLAYLISTS.key,
        together=together,
    )


class CategoryTrackAggregator:
    """Aggregate entries by category and track, scaling the number of `tasks` with the input to bound task size.

    Partial aggregation runs in the same tasks as the category join, so even a track in every playlist yields
    only one row per category per task. The partial results are then repartitioned by track. Results keep
    `TASK_COLUMN`, so reports can aggregate them further and join tracks without another shuffle.
    """

    def __init__(self, entries: DataFrame, playlists: DataFrame, tracks: DataFrame):
        self._entries = entries
        self._playlists = playlists
        self._tracks = tracks
        self.tasks = estimate_task_count(entries.select().union(tracks.select()))

    def counts(self) -> DataFrame:
        """Count `entries` per category and track."""
        return self._totals(
            join_playlist_category(self._entries, self._playlists, together=PAIR_KEY),
            entries=count("*"),
        )

    def reach(self, *columns: str) -> DataFrame:
        """Count distinct `playlists` per category and track, and sum the given columns over those playlists.

        Each playlist contributes its maximum value over the days it contained the track, or 0 if all are null.
        """
        per_playlist = (
            join_playlist_category(
                self._entries, self._playlists, *columns, together=PAIR_KEY
            )
            .groupBy(TASK_COLUMN, "category", *PAIR_KEY)
            .agg(
                lit(1).alias("playlists"),
                *(ifnull(F.max(name), lit(0)).alias(name) for name in columns)
            )
        )
        return self._totals(
            per_playlist, **{name: F.sum(name) for name in ("playlists", *columns)}
        )

    def with_track(
        self, rows: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join the given track columns onto `rows`, whose `TASK_COLUMN` must still be assigned by track."""
        tracks = assign_tasks(
            self._tracks.select("track_id", *columns), self.tasks, "track_id"
        )
        return rows.join(
            tracks.hint("shuffle_hash") if self.tasks > 1 else tracks,
            ["track_id", TASK_COLUMN],
            how,
        )

    def _totals(self, rows: DataFrame, **agg_exprs: Column) -> DataFrame:
        group_keys = [TASK_COLUMN, "category", "track_id"]
        partial_totals = rows.groupBy(group_keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        return (
            assign_tasks(partial_totals, self.tasks, "track_id")
            .groupBy(group_keys)
            .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        )


def count_category_track_entries(
    entries: DataFrame,
    playlists: DataFrame,
    tracks: DataFrame,
    *columns: str,
    how: str = "inner"
) -> DataFrame:
    """Count `entries` per category and track, and add the given track columns.

    Tracks are joined after aggregation to avoid skew: even a track in every playlist
    contributes only one row per category to the join.
    """
    aggregator = CategoryTrackAggregator(entries, playlists, tracks)
    return aggregator.with_track(aggregator.counts(), *columns, how=how).drop(
        TASK_COLUMN
    )


def build_entry_facts(
    entries: DataFrame, playlists: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Enrich every entry with playlist and track attributes, plus flags for whether each join matched.

    Playlists are joined last, on playlist and month. This co-locates the daily rows of each playlist-track pair,
    so repeated values compress well in the shuffle. Tasks can then write their dates without repartitioning.
    """
    month = trunc("snapshot_date", "month").alias("month")
    join_keys = ["playlist_id", "month"]
    entries_with_month = entries.select(*PLAYLIST_TRACKS.key, "position", month)
    track_columns = (
        "track_name",
        "artist_name",
        "release_year",
        "duration_ms",
        "popularity",
        "explicit",
        "has_track",
    )
    entries_with_track = with_track(
        entries_with_month,
        tracks.withColumn("has_track", lit(True)),
        *track_columns,
        how="left"
    )
    playlist_columns = (
        "playlist_name",
        "category",
        "follower_count",
        lit(True).alias("has_playlist"),
    )
    snapshots = collect_list(
        struct(col("snapshot_date").alias("day"), *playlist_columns)
    ).alias("snapshots")
    snapshots_by_month = materialize(
        playlists.groupBy("playlist_id", month).agg(snapshots)
    )
    same_day_snapshot = inline_outer(
        F.filter("snapshots", lambda snapshot: snapshot["day"] == col("snapshot_date"))
    )
    facts = sized_lookup_join(
        entries_with_track,
        snapshots_by_month,
        join_keys,
        "left",
        like=entries_with_month,
        apart="month",
    ).select(*entries_with_track.columns, same_day_snapshot)
    return facts.fillna(False, ["has_playlist", "has_track"]).select(*ENTRY_FACTS.types)

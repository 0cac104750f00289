"""Jobs that load pages into a store. Each first copies any required tables that the store is missing."""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tracklode.analytics.overview import compute_daily_counts
from tracklode.functions.dates import EPOCH, time_literal
from tracklode.ingest import load
from tracklode.ingest.daily import update_store
from tracklode.ingest.hits import PLAYLIST_FIELDS, get_valid_hits
from tracklode.ingest.items import TRACK_FIELDS, get_track_observations
from tracklode.operators.joins import lookup_join, estimate_task_count
from tracklode.operators.ranking import number_rows
from tracklode.session import minimum_tasks, run_concurrently
from tracklode.sources.landing import Landing
from tracklode.sources.schemas import (
    LOADED_BY,
    PLAYLIST_TRACKS,
    PLAYLISTS,
    POPULARITY_HISTORY,
    TRACK_SOURCES,
    TRACKS,
    TableSpec,
)
from tracklode.sources.store import Dataset, Store
from tracklode.sources.workspace import materialize, scratch_folder, scratch_scope
from tracklode.streaming.loading import start_delivery_load_stream
from tracklode.streaming.replay import PARTS, WAVES

_LOADED_TABLES = (PLAYLISTS, TRACKS, PLAYLIST_TRACKS)


def _stage_inputs(data: Dataset, store: Store, specs: Sequence[TableSpec]) -> Landing:
    """Copy missing tables into the store, and stage all pages as one sealed delivery in a scratch directory."""
    landing = Landing(data.spark, scratch_folder(data.spark))
    run_concurrently(
        data.spark,
        lambda: store.copy_missing(data, specs),
        lambda: landing.write(
            "archive", data.search_pages, data.track_pages, compressed=True
        ),
    )
    landing.seal("archive")
    return landing


def collect_and_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stage the pages as JSON Lines, load them into playlists, tracks and entries, and return the totals."""
    data = Dataset(spark, data_dir)
    store = Store(spark, store_dir)
    with scratch_scope(spark):
        return load.load_landing(
            spark, _stage_inputs(data, store, _LOADED_TABLES).location, store.location
        )


def daily_store_update(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stage and load the pages, then update the popularity history, the lineage and both summary tables."""
    data = Dataset(spark, data_dir)
    store = Store(spark, store_dir)
    # The initial load sorts all imported entries, so scale the task count to their size.
    task_count = 1 if store.entries.exists() else estimate_task_count(data.entries)
    with scratch_scope(spark), minimum_tasks(spark, task_count):
        landing = _stage_inputs(
            data, store, (*_LOADED_TABLES, POPULARITY_HISTORY, TRACK_SOURCES)
        )
        return update_store(spark, landing.location, store.location)


def load_playlists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert search hits into the daily playlist snapshots, keeping the latest hit per playlist and day."""
    data = Dataset(spark, data_dir)
    table = Store(spark, store_dir).copy_missing(data, [PLAYLISTS]).playlists
    load.load_playlists(table, get_valid_hits(data.search_pages))
    return table.read().select(
        *PLAYLISTS.key, *PLAYLIST_FIELDS, "data_source", "ingested_at"
    )


def load_tracks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new tracks into the track master; later observations never overwrite the first."""
    data = Dataset(spark, data_dir)
    table = Store(spark, store_dir).copy_missing(data, [TRACKS]).tracks
    load.load_tracks(
        table,
        get_track_observations(
            get_valid_hits(data.search_pages), data.track_pages, TRACK_FIELDS
        ),
    )
    return table.read().select("track_id", *TRACK_FIELDS, "first_seen_at")


def load_playlist_entries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert each day's playlist memberships, skipping those already stored."""
    data = Dataset(spark, data_dir)
    table = Store(spark, store_dir).copy_missing(data, [PLAYLIST_TRACKS]).entries
    load.load_entries(
        table,
        get_track_observations(get_valid_hits(data.search_pages), data.track_pages),
    )
    return table.read().select(*PLAYLIST_TRACKS.key, "ingested_at")


def record_landed_popularity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the first popularity observed per track and day in the landed pages to the popularity history."""
    data = Dataset(spark, data_dir)
    store = Store(spark, store_dir).copy_missing(data, [POPULARITY_HISTORY])
    load.load_popularity(
        store.readings,
        get_track_observations(
            get_valid_hits(data.search_pages), data.track_pages, ["popularity"]
        ),
    )
    return Dataset(spark, store.location).readings


def backfill_late_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the earliest run last, as late-arriving data, and return the loaded tracks after the backfill."""
    data = Dataset(spark, data_dir)
    store = Store(spark, store_dir)
    is_late = col("run_ts") == time_literal(
        data.search_pages.agg(F.min("run_ts")).first()[0] or EPOCH
    )
    store.copy_missing(data, _LOADED_TABLES)
    for run_filter in (~is_late, is_late):
        load.load_pages(
            store,
            data.search_pages.filter(run_filter),
            data.track_pages.filter(run_filter),
        )
    loaded_tracks = store.tracks.stored().filter(col(LOADED_BY).isNotNull())
    return loaded_tracks.select("track_id", "track_name", "popularity", "first_seen_at")


def stream_collect_and_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay the runs in time order through the streaming load, with one restart, and return daily row counts.

    Runs are staged inside the store, so a later call resumes from the checkpoint and stages only new runs.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, store_dir)
    landing = Landing(spark, store.location / "replayed_runs")
    replay_id = uuid4().hex
    with scratch_scope(spark):
        landed_pages = landing.search_pages(landing.sealed())
        new_runs = number_rows(
            data.search_pages.select("run_ts").subtract(landed_pages.select("run_ts")),
            ["run_ts"],
            "run",
            0,
        )
        run_count = new_runs.count()
        new_runs = materialize(
            new_runs.withColumn("part", floor(col("run") * PARTS / max(run_count, 1)))
        )

        def write_delivery(part: int) -> None:
            part_runs = new_runs.filter(col("part") == part)
            page_dfs = (data.search_pages, data.track_pages)
            landing.write(
                f"{replay_id}-{part}",
                *(
                    lookup_join(df, part_runs, ["run_ts"], "left_semi")
                    for df in page_dfs
                ),
            )

        parts = range(PARTS if run_count else 0)
        run_concurrently(
            spark,
            lambda: store.copy_missing(data, _LOADED_TABLES),
            *(partial(write_delivery, n) for n in parts),
        )
    for part_group in WAVES:
        for part in part_group:
            if part in parts:
                landing.seal(f"{replay_id}-{part}")
        start_delivery_load_stream(
            landing, store, deliveries_per_batch=1
        ).awaitTermination()
    return compute_daily_counts(
        store.playlists.read(), store.tracks.read(), store.entries.read()
    )

"""Maintenance jobs that create a store, optimise its layout, refresh summaries and backfill the track master."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tracklode.analytics import categories, tracks
from tracklode.catalog import lookups, setup
from tracklode.catalog.tracks import backfill_from_lookups, backfill_from_pages
from tracklode.ingest.items import EXTENDED_TRACK_FIELDS
from tracklode.operators.joins import estimate_task_count, union_all
from tracklode.session import minimum_tasks, run_concurrently
from tracklode.sources import schemas
from tracklode.sources.store import Dataset, Store


def create_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create the nine declared tables and two summaries from existing data if missing, and list them."""
    store = Store(spark, store_dir)
    setup.create_tables(store, Dataset(spark, data_dir))
    return setup.describe_tables(store)


def write_lookup_layout(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster the tables for lookups by day, category, playlist, artist and source, and describe each partition."""
    data = Dataset(spark, data_dir)
    store = Store(spark, store_dir)

    def cluster_table(name: str, spec: schemas.TableSpec) -> DataFrame:
        table = store.table(spec)
        df, metadata = (table.stored(), {}) if table.exists() else data.for_import(spec)
        table.replace_clustered(df, metadata)
        return setup.describe_partitions(table).select(
            lit(name).alias("table_name"), "*"
        )

    steps = [
        partial(cluster_table, name, spec)
        for name, spec in schemas.EXPORTED.items()
        if spec.sort_by
    ]
    # The entries table has the most rows and compresses best, so its sorts are the first to exceed task memory.
    with minimum_tasks(
        spark,
        estimate_task_count(
            store.entries.read() if store.entries.exists() else data.entries
        ),
    ):
        partition_stats = union_all(*run_concurrently(spark, *steps))
        if (artists := store.table(schemas.ARTISTS)).exists():
            artists.replace_clustered(artists.stored())
        lookups.refresh_indexes(store)
    return partition_stats


def conform_entries(
    spark: SparkSession, data_dir: str, run_ts: datetime = datetime(2025, 12, 1, 6)
) -> DataFrame:
    """Conform membership keys to the entries schema, applying column defaults and the given run timestamp."""
    memberships = Dataset(spark, data_dir).entries.select(*schemas.PLAYLIST_TRACKS.key)
    return schemas.conform(memberships, schemas.PLAYLIST_TRACKS, run_ts)


def track_stats(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Store each track's playlist reach, distinct source count, and when it was first and last seen."""
    data = Dataset(spark, data_dir)
    summary = tracks.track_stats(data.tracks, data.entries, data.sources)
    return Store(spark, store_dir).table(schemas.TRACK_STATS).save(summary, refresh)


def category_stats(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Store each category's playlist and track counts, mean duration and mean popularity."""
    data = Dataset(spark, data_dir)
    summary = categories.category_stats(data.playlists, data.entries, data.tracks)
    return Store(spark, store_dir).table(schemas.CATEGORY_STATS).save(summary, refresh)


def refresh_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the stored track reach summary after each of three saves.

    The stages are 'created' (excluding the latest day), 'kept' (unchanged by a save without
    refresh) and 'refreshed' (recomputed from all entries).
    """
    data = Dataset(spark, data_dir)
    table = Store(spark, store_dir).table(tracks.TRACK_REACH)
    entries = data.entries
    earlier_entries = entries.filter(
        col("snapshot_date") < entries.agg(F.max("snapshot_date")).scalar()
    )

    def save_stage(stage: str, df: DataFrame, refresh: bool = False) -> DataFrame:
        stored = table.save(
            tracks.with_reach(data.tracks.select("track_id"), df), refresh
        )
        return stored.select(lit(stage).alias("stage"), "*")

    return union_all(
        save_stage("created", earlier_entries),
        save_stage("kept", entries),
        save_stage("refreshed", entries, refresh=True),
    )


def backfill_track_fields(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill null id, album, flag and code columns of stored tracks from pages, preserving existing values."""
    data = Dataset(spark, data_dir)
    table = Store(spark, store_dir).copy_missing(data, [schemas.TRACKS]).tracks
    table.upsert(backfill_from_pages(table.stored(), data.track_pages))
    return table.read().select("track_id", *EXTENDED_TRACK_FIELDS)


def enrich_tracks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill null normalised names, artist genres and release dates of stored tracks, preserving existing values."""
    data = Dataset(spark, data_dir)
    table = Store(spark, store_dir).copy_missing(data, [schemas.TRACKS]).tracks
    table.upsert(
        backfill_from_lookups(table.stored(), data.artist_details, data.album_details)
    )
    return table.read().select(
        "track_id",
        "track_name_clean",
        "artist_name_clean",
        "artist_genres",
        "release_date",
    )

"""Load raw pages from the landing folder into the store.

A playlist's latest search hit of each day overwrites that day's snapshot. Tracks and entries keep
their earliest observation. Ordering uses the run timestamp rather than arrival time, so loads are
idempotent and runs can be loaded in any order. The three tables are committed independently, and
a rerun completes any writes that an interrupted load missed.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from tracklode.analytics.overview import compute_overview
from tracklode.catalog.history import add_readings
from tracklode.catalog.tracks import with_clean_names
from tracklode.ingest.hits import (
    EXTENDED_PLAYLIST_FIELDS,
    PLAYLIST_FIELDS,
    get_latest_daily_hits,
    get_valid_hits,
)
from tracklode.ingest.items import (
    EXTENDED_ENTRY_FIELDS,
    EXTENDED_TRACK_FIELDS,
    OBSERVATION_ORDER,
    TRACK_FIELDS,
    get_track_observations,
)
from tracklode.ingest.progress import DeliveryCheckpoint
from tracklode.ingest.rules import DEFAULT_RULES, LoadRules
from tracklode.operators.joins import prefilter_by_keys
from tracklode.operators.ranking import first_per_key
from tracklode.session import run_concurrently
from tracklode.sources.files import Folder
from tracklode.sources.landing import Landing
from tracklode.sources.schemas import LOADED_BY, PLAYLIST_TRACKS, conform
from tracklode.sources.store import Store
from tracklode.sources.table import Table
from tracklode.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

_LATEST_RUN = "latest_run"


def load_landing(
    spark: SparkSession,
    landing_dir: Folder,
    store_dir: Folder,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally load new sealed deliveries and return the store's updated totals."""
    landing = Landing(spark, landing_dir)
    store = Store(spark, store_dir)
    checkpoint = DeliveryCheckpoint(store, landing)
    if deliveries := checkpoint.pending():
        load_pages(
            store,
            landing.search_pages(deliveries),
            landing.track_pages(deliveries),
            rules,
        )
        checkpoint.record(deliveries)
    totals = compute_overview(
        store.playlists.read(), store.tracks.read(), store.entries.read()
    )
    return totals.select("playlists", "tracks", "entries", "artists")


def load_pages(
    store: Store,
    search_pages: DataFrame,
    track_pages: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
    readings: bool = False,
) -> None:
    """Load pages from complete runs into the playlists, tracks and entries tables, and optionally `readings`."""
    extra_fields = (
        (*EXTENDED_TRACK_FIELDS, "release_date", *EXTENDED_ENTRY_FIELDS)
        if rules.extended
        else ()
    )

    def load_items(hits: DataFrame) -> None:
        observations = materialize(
            get_track_observations(
                hits, track_pages, TRACK_FIELDS + extra_fields, rules
            )
        )
        steps = [
            partial(load_tracks, store.tracks, observations),
            partial(load_entries, store.entries, observations, rules),
        ]
        if readings:
            steps.append(partial(load_popularity, store.readings, observations))
        run_concurrently(store.spark, *steps)

    with scratch_scope(store.spark):
        hits = materialize(get_valid_hits(search_pages, rules))
        run_concurrently(
            store.spark,
            partial(load_playlists, store.playlists, hits, rules),
            partial(load_items, hits),
        )


def load_playlists(
    table: Table, hits: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Upsert each playlist's latest daily hit as its snapshot, unless a later run already wrote that snapshot."""
    fields = PLAYLIST_FIELDS + (EXTENDED_PLAYLIST_FIELDS if rules.extended else ())
    staged = _StagedRows(
        table,
        get_latest_daily_hits(hits, *fields).withColumn(
            "data_source", lit(rules.data_source)
        ),
    )
    stored_is_newer = col(f"stored.{LOADED_BY}") > col(f"offered.{LOADED_BY}")
    stored_row, staged_row = (
        struct([f"{side}.{name}" for name in staged.rows.columns])
        for side in ("stored", "offered")
    )
    table.upsert(staged.unless_stored(stored_is_newer | (stored_row == staged_row)))


def load_tracks(table: Table, seen: DataFrame) -> None:
    """Store the earliest observation of each track."""
    _upsert_earliest(
        table, with_clean_names(first_per_key(seen, ["track_id"], OBSERVATION_ORDER))
    )


def load_entries(
    table: Table, seen: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Deduplicate observations and store one entry per playlist, track and day."""
    if rules.extended:
        entries = get_first_daily_items(seen)
    else:
        entries = seen.groupBy(*table.spec.key).agg(F.min("run_ts").alias("run_ts"))
    _upsert_earliest(table, entries)


def load_popularity(table: Table, seen: DataFrame) -> None:
    """Add each day's first observed popularity to the readings, since the track master never updates it."""
    key = table.spec.key
    add_readings(
        table,
        first_per_key(
            seen.select(*key, *OBSERVATION_ORDER, "popularity"), key, OBSERVATION_ORDER
        ),
    )


def get_first_daily_items(items: DataFrame) -> DataFrame:
    """Return each entry's first item of the day, with its position and when and by whom it was added."""
    entries = items.select(
        *PLAYLIST_TRACKS.key,
        "run_ts",
        col("item_pos").alias("position"),
        *EXTENDED_ENTRY_FIELDS,
    )
    return first_per_key(entries, PLAYLIST_TRACKS.key, ["run_ts", "position"])


class _StagedRows:
    """Rows staged for writing to a table, one per key, with the slices and run timestamp range they cover."""

    def __init__(self, table: Table, rows: DataFrame):
        self.table = table
        conformed = conform(
            rows.withColumn(LOADED_BY, col("run_ts")), table.spec, col("run_ts")
        )
        # Collect these metrics during the write. Task retries do not affect them.
        observation = Observation()
        metric_exprs = (
            collect_set(table.slice_column()).alias("slices"),
            F.min(LOADED_BY).alias("first_run"),
            F.max(LOADED_BY).alias("last_run"),
        )
        self.rows = materialize(conformed.observe(observation, *metric_exprs))
        metrics = observation.get
        self.slices = set(metrics["slices"])
        self.first_run = metrics["first_run"] or datetime.max
        self.last_run = metrics["last_run"] or datetime.min

    def unless_stored(self, keep_stored: Column) -> DataFrame:
        """Return staged rows (aliased `offered`) with no `stored` row that matches the key and `keep_stored`."""
        key = list(self.table.spec.key)
        stored = prefilter_by_keys(
            self.table.stored(self.slices), self.rows, key
        ).select(self.rows.columns)
        key_conditions = [
            col(f"offered.{name}") == col(f"stored.{name}") for name in key
        ]
        return self.rows.alias("offered").join(
            stored.alias("stored"), [*key_conditions, keep_stored], "left_anti"
        )


def _upsert_earliest(table: Table, rows: DataFrame) -> None:
    """Insert new keys. For late-arriving runs, also overwrite rows written by newer runs.

    Imported rows have no run timestamp and are never overwritten.
    """
    staged = _StagedRows(table, rows)
    high_watermark = datetime.fromisoformat(
        table.notes().get(_LATEST_RUN, datetime.min.isoformat())
    )
    metadata = {_LATEST_RUN: max(high_watermark, staged.last_run).isoformat()}
    if staged.first_run >= high_watermark:
        table.insert_new(staged.rows, staged.slices, metadata)
        return
    log.info(
        "Run %s is older than run %s in %s; correcting",
        staged.first_run,
        high_watermark,
        table.spec.name,
    )
    stored_run_ts = col(f"stored.{LOADED_BY}")
    table.upsert(
        staged.unless_stored(
            stored_run_ts.isNull() | (stored_run_ts <= col(f"offered.{LOADED_BY}"))
        ),
        metadata,
    )

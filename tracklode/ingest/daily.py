"""End-to-end daily update job for a store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracklode.catalog.history import count_playlists
from tracklode.catalog.membership import summarise_pairs, build_playlist_lineage
from tracklode.catalog.setup import write_summaries
from tracklode.ingest.load import load_pages
from tracklode.ingest.progress import DeliveryCheckpoint
from tracklode.ingest.rules import DEFAULT_RULES, LoadRules
from tracklode.operators.joins import estimate_task_count
from tracklode.session import minimum_tasks, run_concurrently
from tracklode.sources.files import Folder
from tracklode.sources.landing import Landing
from tracklode.sources.store import Store
from tracklode.sources.workspace import materialize, scratch_scope


def update_store(
    spark: SparkSession,
    landing_dir: Folder,
    store_dir: Folder,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Load new deliveries and their popularity readings, then update history, lineage and summaries.

    Every step is idempotent, so a rerun completes an interrupted update. Returns the popularity history.
    """
    landing = Landing(spark, landing_dir)
    store = Store(spark, store_dir)
    # A regular load does not record popularity readings, so this job keeps its own checkpoint.
    checkpoint = DeliveryCheckpoint(store, landing, "updated")
    if deliveries := checkpoint.pending():
        load_pages(
            store,
            landing.search_pages(deliveries),
            landing.track_pages(deliveries),
            rules,
            readings=True,
        )
        DeliveryCheckpoint(store, landing).record(deliveries)
        checkpoint.record(deliveries)
    entries = store.entries.read()

    def update_lineage_and_summaries() -> None:
        pairs = materialize(summarise_pairs(entries))
        store.sources.insert_new(
            build_playlist_lineage(entries, store.playlists.read(), pairs)
        )
        write_summaries(store, refresh=True, pairs=pairs)

    with scratch_scope(spark), minimum_tasks(spark, estimate_task_count(entries)):
        run_concurrently(
            spark,
            partial(count_playlists, store.readings, entries),
            update_lineage_and_summaries,
        )
    return store.readings.read()

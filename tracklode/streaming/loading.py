"""Load runs into the store as they arrive in the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tracklode.ingest.load import load_pages
from tracklode.ingest.progress import DeliveryCheckpoint
from tracklode.ingest.rules import DEFAULT_RULES, LoadRules
from tracklode.sources.landing import Landing
from tracklode.sources.store import Store
from tracklode.streaming.folding import start_batches


def start_delivery_load_stream(
    landing: Landing,
    store: Store,
    rules: LoadRules = DEFAULT_RULES,
    deliveries_per_batch: int = 100,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads each delivery once its manifest appears. The result matches a batch load.

    Whether a page is accepted depends on other pages in its run, so the stream reads manifests
    instead of page files. Loads are idempotent, so replaying a micro-batch is safe. Progress is
    checkpointed per landing folder and shared with the batch load, so the two can be run alternately.
    """
    checkpoint = DeliveryCheckpoint(store, landing)

    def process_batch(manifests: DataFrame, batch_id: int) -> None:
        deliveries = (
            row.delivery for row in manifests.collect()
        )  # At most `deliveries_per_batch` rows.
        if pending := [
            delivery for delivery in deliveries if not checkpoint.is_done(delivery)
        ]:
            load_pages(
                store,
                landing.search_pages(pending),
                landing.track_pages(pending),
                rules,
            )
            checkpoint.record(pending)

    return start_batches(
        landing.manifest_stream(deliveries_per_batch),
        process_batch,
        checkpoint.location / "stream",
        every,
    )

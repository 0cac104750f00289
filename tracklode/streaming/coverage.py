"""Reconcile the search page and track page streams to find playlists missing from either side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from tracklode.ingest.hits import explode_hits, parse_page_hits
from tracklode.ingest.items import FETCH_KEY, parse_page_items
from tracklode.sources.schemas import TableSpec
from tracklode.sources.store import Store
from tracklode.sources.workspace import materialize, scratch_scope
from tracklode.streaming.folding import start_batches

FETCH_COVERAGE = TableSpec(
    "fetch_coverage",
    "run_ts timestamp_ntz, playlist_id string, hits bigint, pages bigint, readable_pages bigint, state string",
    key=FETCH_KEY,
    split_by="day",
    bookkeeping="day date",
)

# Every valid hit and track page seen so far, so duplicates are detected however late they arrive.
FETCH_EVIDENCE = TableSpec(
    "fetch_evidence",
    "run_ts timestamp_ntz, playlist_id string, kind string, place string, readable boolean, day date",
    key=(*FETCH_KEY, "kind", "place"),
    split_by="day",
)


def _build_fetch_evidence(search_pages: DataFrame, track_pages: DataFrame) -> DataFrame:
    hits = explode_hits(
        search_pages.withColumn("hits", parse_page_hits("body"))
    ).filter(col("fault").isNull())
    hit_evidence = hits.select(
        *FETCH_KEY, lit("hit"), concat_ws(".", "query_rank", "result_pos"), lit(False)
    )
    is_readable = parse_page_items("body").isNotNull()
    page_evidence = track_pages.select(
        *FETCH_KEY, lit("page"), col("page_offset").cast("string"), is_readable
    )
    return (
        hit_evidence.union(page_evidence)
        .withColumn("day", to_date("run_ts"))
        .toDF(*FETCH_EVIDENCE.types)
    )


def _compute_coverage(evidence: DataFrame) -> DataFrame:
    counts = evidence.groupBy(*FETCH_KEY, "day").agg(
        count_if(col("kind") == "hit").alias("hits"),
        count_if(col("kind") == "page").alias("pages"),
        count_if("readable").alias("readable_pages"),
    )
    state = (
        when(col("hits") == 0, "unlisted")
        .when(col("pages") == 0, "not_fetched")
        .when(col("readable_pages") == 0, "unreadable")
        .otherwise("fetched")
    )
    return counts.withColumn("state", state)


def start_coverage_stream(
    search_pages: DataFrame,
    track_pages: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that marks each run's playlists as 'unlisted', 'not_fetched', 'unreadable' or 'fetched'.

    A stream-stream outer join requires a watermark, so the streams are reconciled in a table instead.
    Both writes in each micro-batch are idempotent.
    """
    evidence = store.table(FETCH_EVIDENCE)
    coverage = store.table(FETCH_COVERAGE)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            deduplicated_batch = materialize(batch.distinct(), store.spark)
            if affected_days := evidence.slices_of(deduplicated_batch):
                evidence.insert_new(deduplicated_batch, affected_days)
                coverage.replace(
                    _compute_coverage(evidence.stored(affected_days)), affected_days
                )

    return start_batches(
        _build_fetch_evidence(search_pages, track_pages),
        process_batch,
        coverage.location / "progress",
        trigger_interval,
    )

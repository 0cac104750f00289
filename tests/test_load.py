import logging
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import year

from tests.compare import assert_rows_equal, rows
from tests.faults import Stopped, stop_before_publishing
from tests.samples import (
    ABSENT,
    RUN_DATE,
    RUN_TS,
    create_df,
    make_hit,
    item,
    make_search_page,
    make_track,
    make_track_page,
    write_export,
)
from tracklode.analytics.categories import (
    compute_aligned_category_stats,
    category_stats,
)
from tracklode.ingest.daily import update_store
from tracklode.ingest.load import load_landing, load_pages
from tracklode.ingest.rules import DEFAULT_RULES, REQUEST_BUDGET_RULES, LoadRules
from tracklode.plans import loading
from tracklode.sources.landing import Landing
from tracklode.sources.schemas import SEARCH_PAGES, TRACK_PAGES, TRACK_STATS, TRACKS
from tracklode.sources.store import Dataset, Store
from tracklode.streaming.loading import start_delivery_load_stream

NEXT_WEEK = RUN_TS + timedelta(days=7, microseconds=1)

FIRST_RUN = (
    [
        make_search_page([make_hit("p1"), None, make_hit("p2")], 0, "workout"),
        make_search_page([make_hit("p3"), make_hit("p1")], 1, "gym"),
        make_search_page([make_hit("p4"), make_hit(None)], 2, "yoga"),
    ],
    [
        make_track_page(
            "p3",
            [
                item("t1", popularity=82),
                item("t4", artists=[], duration_ms=180_000, popularity=ABSENT),
            ],
        ),
        make_track_page(
            "p2",
            [
                item("t1", popularity=81),
                item("t3", artists=[{"name": "B"}], duration_ms=600_000, popularity=41),
            ],
        ),
        make_track_page(
            "p1",
            [
                item("t1", popularity=80),
                item("t2", duration_ms=30_000, popularity=60),
                item("t1", popularity=79),
            ],
        ),
        make_track_page("p4", []),
        make_track_page("not found by the search", [item("t7")]),
    ],
)
SECOND_RUN = (
    [make_search_page([make_hit("p1")], 0, "workout", NEXT_WEEK)],
    [
        make_track_page(
            "p1",
            [
                item("t1", popularity=90),
                item("t5", artists=[{"name": "B"}], duration_ms=240_000),
            ],
            run=NEXT_WEEK,
        )
    ],
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, tmp_path / "landing")


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Store:
    loaded_store = Store(spark, tmp_path_factory.mktemp("loaded"))
    load(loaded_store, FIRST_RUN)
    load(loaded_store, SECOND_RUN)
    return loaded_store


def create_page_dfs(spark, *runs):
    search_pages, track_pages = (sum(page_lists, []) for page_lists in zip(*runs))
    return create_df(spark, SEARCH_PAGES, search_pages), create_df(
        spark, TRACK_PAGES, track_pages
    )


def load(store: Store, *runs, rules: LoadRules = DEFAULT_RULES) -> None:
    load_pages(store, *create_page_dfs(store.spark, *runs), rules)


def collect_store_rows(store: Store) -> list:
    return [
        rows(table.stored()) for table in (store.playlists, store.tracks, store.entries)
    ]


def test_load_landing_is_idempotent(spark, landing, store, loaded):
    landing.write("both", *create_page_dfs(spark, FIRST_RUN, SECOND_RUN))
    landing.seal("both")
    assert_rows_equal(
        load_landing(spark, landing.location, store.location), [(4, 5, 8, 3)]
    )
    files_before = [
        table.read().inputFiles()
        for table in (store.playlists, store.tracks, store.entries)
    ]
    landing.write("again", *create_page_dfs(spark, FIRST_RUN, SECOND_RUN))
    landing.seal("again")
    assert_rows_equal(
        load_landing(spark, landing.location, store.location), [(4, 5, 8, 3)]
    )
    assert files_before == [
        table.read().inputFiles()
        for table in (store.playlists, store.tracks, store.entries)
    ]
    assert collect_store_rows(store) == collect_store_rows(loaded)


@pytest.mark.parametrize("table", ["playlists", "tracks", "playlist_tracks"])
def test_rerun_completes_interrupted_load(store, loaded, table):
    with stop_before_publishing(table), pytest.raises(Stopped):
        load(store, FIRST_RUN, SECOND_RUN)
    load(store, FIRST_RUN, SECOND_RUN)
    assert collect_store_rows(store) == collect_store_rows(loaded)


def test_late_run_is_detected_and_matches_in_order_load(store, loaded, caplog):
    load(store, SECOND_RUN)
    with caplog.at_level(logging.INFO, "tracklode"):
        load(store, FIRST_RUN)
    assert "is older than" in caplog.text
    assert collect_store_rows(store) == collect_store_rows(loaded)


def test_copied_store_detects_late_run(spark, tmp_path, loaded):
    earlier_ts = RUN_TS - timedelta(days=1)
    copied_store = Store(spark, tmp_path).copy_missing(
        Dataset(spark, loaded.location), [TRACKS]
    )
    load(
        copied_store,
        (
            [make_search_page([make_hit("p")], run=earlier_ts)],
            [make_track_page("p", [item("t1")], run=earlier_ts)],
        ),
    )
    assert_rows_equal(
        copied_store.tracks.read().filter("track_id = 't1'").select("first_seen_at"),
        [(earlier_ts,)],
    )


def test_late_same_day_run_overwrites_first_seen_rows_but_not_snapshots_or_imported_rows(
    spark, store
):
    evening_ts = RUN_TS + timedelta(hours=12)
    store.tracks.replace(
        create_df(
            spark,
            TRACKS,
            [make_track("imported", popularity=1, first_seen_at=evening_ts)],
        )
    )
    for run_ts, query in ((evening_ts, "yoga"), (RUN_TS, "gym")):
        items = [item("imported"), item("new", popularity=run_ts.hour)]
        load(
            store,
            (
                [make_search_page([make_hit("p")], 0, query, run_ts)],
                [make_track_page("p", items, run=run_ts)],
            ),
        )
    assert_rows_equal(
        store.playlists.read().select("category", "ingested_at"), [("yoga", evening_ts)]
    )
    assert_rows_equal(
        store.tracks.read().select("track_id", "popularity", "first_seen_at"),
        [("imported", 1, evening_ts), ("new", 6, RUN_TS)],
    )
    assert_rows_equal(
        store.entries.read().select("track_id", "ingested_at"),
        [("imported", RUN_TS), ("new", RUN_TS)],
    )


def test_request_budget_stores_all_playlists_but_fetches_only_200(store):
    search_pages = [
        make_search_page([make_hit(f"p{50 * rank + i}") for i in range(51)], rank)
        for rank in range(5)
    ]
    load(
        store,
        (search_pages, [make_track_page(f"p{i}", [item("t")]) for i in range(251)]),
        rules=REQUEST_BUDGET_RULES,
    )
    assert store.playlists.read().count() == 250
    assert_rows_equal(
        store.entries.read().select("playlist_id"), [(f"p{i}",) for i in range(200)]
    )


@pytest.mark.parametrize("extended", [False, True])
def test_only_extended_load_populates_optional_columns(store, extended):
    track_item = item("t", album={"id": "al", "release_date": "2013"}) | {
        "added_at": "2023-12-24T18:00:00Z"
    }
    run = (
        [make_search_page([make_hit("p", description="Fast")])],
        [make_track_page("p", [None, track_item, track_item])],
    )
    load(store, run, rules=LoadRules(extended=extended))
    stored_values = (
        *store.playlists.read().select("playlist_description", "search_query").first(),
        *store.tracks.read().select("album_id", year("release_date")).first(),
        *store.entries.read().select("position", "added_at").first(),
    )
    assert stored_values == (
        ("Fast", "gym", "al", 2013, 1, datetime(2023, 12, 24, 18))
        if extended
        else (None,) * 6
    )


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_landing(spark, tmp_path / "mistyped", tmp_path / "store")


def test_stream_waits_for_delivery_manifest(spark, landing, store, loaded):
    landing.write("first", *create_page_dfs(spark, FIRST_RUN))
    landing.seal("first")
    landing.write("second", *create_page_dfs(spark, (SECOND_RUN[0], [])))
    start_delivery_load_stream(landing, store).awaitTermination()
    assert store.playlists.read().count() == 4

    landing.write("second", *create_page_dfs(spark, ([], SECOND_RUN[1])))
    landing.seal("second")
    with stop_before_publishing("tracks"), pytest.raises(Exception, match="Stopped"):
        start_delivery_load_stream(landing, store).awaitTermination()
    start_delivery_load_stream(landing, store).awaitTermination()
    assert collect_store_rows(store) == collect_store_rows(loaded)


def test_batch_streaming_and_backfill_loads_produce_same_tables(spark, odd, tmp_path):
    results = []
    for job in (
        loading.collect_and_load,
        loading.stream_collect_and_load,
        loading.backfill_late_run,
    ):
        job(spark, str(odd), str(tmp_path / job.__name__))
        results.append(collect_store_rows(Store(spark, tmp_path / job.__name__)))
    assert results[0] == results[1] == results[2]


def test_partial_delivery_is_deferred_and_matches_fresh_load_once_complete(
    spark, landing, store, loaded, caplog
):
    landing.write(
        "both", *create_page_dfs(spark, (FIRST_RUN[0], FIRST_RUN[1][:1]), SECOND_RUN)
    )
    assert_rows_equal(
        load_landing(spark, landing.location, store.location), [(0, 0, 0, 0)]
    )
    assert "Waiting for the manifests of both" in caplog.text
    landing.write("both", *create_page_dfs(spark, ([], FIRST_RUN[1][1:])))
    landing.seal("both")
    load_landing(spark, landing.location, store.location)
    assert collect_store_rows(store) == collect_store_rows(loaded)


def test_incremental_load_reads_only_new_delivery_even_if_late(
    spark, tmp_path, landing, store, loaded
):
    for delivery_name, run in (("prompt", SECOND_RUN), ("late", FIRST_RUN)):
        for file in tmp_path.glob("landing/*_pages/*/*.json"):
            file.write_text("Deliberately ruined, so that opening this file fails.")
        landing.write(delivery_name, *create_page_dfs(spark, run))
        landing.seal(delivery_name)
        load_landing(spark, landing.location, store.location)
    assert collect_store_rows(store) == collect_store_rows(loaded)


def test_streaming_replay_resumes_on_rerun_and_store_accepts_new_deliveries(
    spark, tmp_path, landing, store, loaded
):
    export_path = str(
        write_export(tmp_path, search_pages=FIRST_RUN[0], track_pages=FIRST_RUN[1])
    )
    store.copy_missing(Dataset(spark, export_path), [TRACKS])
    with stop_before_publishing("tracks"), pytest.raises(Exception, match="Stopped"):
        loading.stream_collect_and_load(spark, export_path, str(store.location))
    for _ in range(2):
        assert_rows_equal(
            loading.stream_collect_and_load(spark, export_path, str(store.location)),
            [(RUN_DATE, 4, 6, 4)],
        )
    landing.write("second", *create_page_dfs(spark, SECOND_RUN))
    landing.seal("second")
    start_delivery_load_stream(landing, store).awaitTermination()
    assert collect_store_rows(store) == collect_store_rows(loaded)


def test_rerun_completes_interrupted_update_and_recomputes_day_with_new_entries(
    spark, landing, store
):
    evening_ts = RUN_TS + timedelta(hours=12)
    load(
        store,
        (
            [make_search_page([make_hit("p")])],
            [make_track_page("p", [item("t"), item("u")])],
        ),
    )
    landing.location.make_folder()
    assert_rows_equal(
        update_store(spark, landing.location, store.location),
        [("t", RUN_DATE, None, 1), ("u", RUN_DATE, None, 1)],
    )

    second_run = [make_search_page([make_hit("q")], run=evening_ts)], [
        make_track_page("q", [item("t")], run=evening_ts)
    ]
    landing.write("a", *create_page_dfs(spark, second_run))
    landing.seal("a")
    with stop_before_publishing("track_sources"), pytest.raises(Stopped):
        update_store(spark, landing.location, store.location)
    assert_rows_equal(
        update_store(spark, landing.location, store.location),
        [("t", RUN_DATE, 50, 2), ("u", RUN_DATE, None, 1)],
    )
    stats_df = (
        store.table(TRACK_STATS)
        .read()
        .select("track_id", "playlist_appearances", "source_diversity")
    )
    assert_rows_equal(stats_df, [("t", 2, 1), ("u", 1, 1)])

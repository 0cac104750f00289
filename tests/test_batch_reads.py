"""Tests for how many times a load scans its input batch. All rows are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from unittest.mock import patch

import pytest

from tests.compare import assert_rows_equal
from tests.faults import configured, written_plans
from tests.samples import (
    RUN_DATE,
    RUN_TS,
    create_df,
    make_hit,
    item,
    make_search_page,
    make_track,
    make_track_page,
)
from tracklode.ingest.load import load_pages
from tracklode.operators.joins import filter_new_keys
from tracklode.sources.schemas import SEARCH_PAGES, TRACK_PAGES
from tracklode.sources.store import Store
from tracklode.sources.table import empty_frame
from tracklode.sources.workspace import materialize


@pytest.fixture(params=[True, False], ids=["small", "large"])
def small_batch(spark, request):
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m" if request.param else "1"}
    ):
        yield request.param


def load_run(store: Store, run_ts: datetime, track_ids: Iterable[str | None]) -> None:
    search_pages_df = create_df(
        store.spark, SEARCH_PAGES, [make_search_page([make_hit("p")], run=run_ts)]
    )
    track_pages_df = create_df(
        store.spark,
        TRACK_PAGES,
        [make_track_page("p", [item(track_id) for track_id in track_ids], run=run_ts)],
    )
    load_pages(store, search_pages_df, track_pages_df)


def test_stored_rows_are_prefiltered_by_semi_join_only_for_small_batches(
    spark, tmp_path, small_batch
):
    store = Store(spark, tmp_path)
    for table, row in (
        (store.playlists, ("p", RUN_DATE)),
        (store.tracks, make_track("a")),
        (store.entries, ("p", "a", RUN_DATE)),
    ):
        table.append(create_df(spark, table.spec, [row]))
    with written_plans() as plans:
        load_run(store, RUN_TS, "ab")
    semi_joins = [
        line for plan in plans for line in plan.splitlines() if "LeftSemi" in line
    ]
    assert len(semi_joins) == (3 if small_batch else 0) and all(
        "BroadcastHashJoin" in line for line in semi_joins
    )
    assert_rows_equal(store.playlists.read().select("playlist_name"), [("A list",)])
    assert_rows_equal(
        store.tracks.read().select("track_id", "popularity"), [("a", None), ("b", 50)]
    )
    assert_rows_equal(
        store.entries.read().select("track_id", "ingested_at"),
        [("a", None), ("b", RUN_TS)],
    )


def test_null_empty_and_duplicate_keys_are_handled_consistently_across_batch_sizes(
    spark, small_batch
):
    batch_df = materialize(
        create_df(
            spark,
            "id string",
            [(key,) for key in (None, None, "", "old", "old", "new", "new")],
        )
    )
    stored_df = create_df(
        spark, "id string", [(key,) for key in (None, "", "old", "old", "other")]
    )
    assert_rows_equal(
        filter_new_keys(batch_df, stored_df, ["id"]),
        [(None,), (None,), ("new",), ("new",)],
    )
    assert_rows_equal(filter_new_keys(batch_df.limit(0), stored_df, ["id"]), [])


def test_run_timestamps_are_tracked_without_rescanning_batch(spark, tmp_path):
    # Both runs fall in New York's DST gap, one microsecond apart.
    earlier = datetime(2024, 3, 10, 2, 30, 0, 1)
    later = datetime(2024, 3, 10, 2, 30, 0, 2)
    store = Store(spark, tmp_path)
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "collect", autospec=True, side_effect=dataframe_cls.collect
    ) as mock_collect:
        load_run(store, later, "ab")
    assert not any(
        "timestamp_ntz" in dict(call.args[0].dtypes).values()
        for call in mock_collect.call_args_list
    )
    load_run(store, earlier, "a")
    assert (
        store.tracks.notes()
        == store.entries.notes()
        == {"latest_run": later.isoformat()}
    )
    assert_rows_equal(
        store.tracks.read().select("track_id", "first_seen_at"),
        [("a", earlier), ("b", later)],
    )


def test_empty_batch_writes_nothing(spark, tmp_path):
    store = Store(spark, tmp_path)
    load_pages(
        store,
        empty_frame(spark, SEARCH_PAGES.types),
        empty_frame(spark, TRACK_PAGES.types),
    )
    assert not any(
        table.exists() for table in (store.playlists, store.tracks, store.entries)
    )


def test_batch_without_valid_items_writes_only_playlists(spark, tmp_path):
    store = Store(spark, tmp_path)
    load_run(store, RUN_TS, [None, ""])
    assert [
        table.exists() for table in (store.playlists, store.tracks, store.entries)
    ] == [True, False, False]

"""Tests for per-task row counts during store updates and layout writes. All test data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.faults import Stopped, configured, written_plans
from tests.samples import (
    RUN_DATE,
    create_arrow_table,
    make_entries,
    create_df,
    make_track,
    write_export,
)
from tracklode.catalog.setup import describe_partitions
from tracklode.ingest.daily import update_store
from tracklode.operators import joins
from tracklode.plans import loading, upkeep
from tracklode.session import minimum_tasks
from tracklode.sources.schemas import PLAYLIST_TRACKS, TRACK_STATS
from tracklode.sources.store import Store

# By default, Spark does not split data smaller than 1 MB into multiple partitions.
SMALL_SPLITS_CONF = {
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def get_file_row_counts(folder: Path) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")]


@pytest.fixture
def long_playlist(spark, tmp_path, monkeypatch) -> Path:
    """Create an export with one playlist whose entries fill four tasks per core."""
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    monkeypatch.setattr("tracklode.sources.table._SMALL_FILE_ROWS", 2)
    entries = make_entries(
        {"p": [f"t{i}" for i in range(400 * spark.sparkContext.defaultParallelism)]}
    )
    export_path = write_export(tmp_path)
    pq.write_table(
        create_arrow_table(PLAYLIST_TRACKS, entries),
        export_path / "playlist_tracks.parquet",
        row_group_size=25,
    )
    return export_path


def test_daily_update_limits_rows_sorted_per_task(spark, long_playlist):
    store_path = long_playlist / "store"
    with configured(spark, SMALL_SPLITS_CONF):
        loading.daily_store_update(spark, str(long_playlist), str(store_path))
    for table_name in ("playlist_tracks", "track_popularity_history", "track_sources"):
        assert max(get_file_row_counts(store_path / table_name)) <= 250
        assert (
            sum(get_file_row_counts(store_path / table_name))
            == 400 * spark.sparkContext.defaultParallelism
        )


def test_update_store_sizes_tasks_from_existing_entry_count(spark, long_playlist):
    store_path = long_playlist / "store"
    Store(spark, store_path).entries.replace(
        spark.read.parquet(str(long_playlist / "playlist_tracks.parquet"))
    )
    (landing_path := long_playlist / "landing").mkdir()
    with configured(spark, SMALL_SPLITS_CONF):
        update_store(spark, landing_path, store_path)
    assert max(get_file_row_counts(store_path / "track_popularity_history")) <= 250


def test_minimum_tasks_never_lowers_settings_and_restores_conf_on_exit(spark):
    original_conf = spark.conf.getAll
    min_tasks = spark.sparkContext.defaultParallelism + 1
    with configured(spark, {"spark.sql.shuffle.partitions": str(min_tasks + 1)}):
        with pytest.raises(Stopped), minimum_tasks(spark, min_tasks):
            assert spark.conf.get("spark.sql.files.minPartitionNum") == str(min_tasks)
            assert (
                spark.conf.get(
                    "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
                )
                is None
            )
            raise Stopped
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("task_rows", [1, joins.TASK_ROWS])
def test_null_and_duplicate_entry_counts_are_independent_of_task_count(
    spark, tmp_path, monkeypatch, task_rows
):
    monkeypatch.setattr(joins, "TASK_ROWS", task_rows)
    entries = (
        make_entries({"p": ["a", "a", "b", None], "q": ["a"], None: ["a", "c"]}) * 2
    )
    export_path = write_export(
        tmp_path,
        playlist_tracks=entries,
        tracks=[make_track(track_id) for track_id in "abcd"],
    )
    with configured(spark, SMALL_SPLITS_CONF):
        history_df = loading.daily_store_update(
            spark, str(export_path), str(tmp_path / "store")
        )
    assert_rows_equal(
        history_df.select("track_id", "playlist_count"),
        [("a", 8), ("b", 2), ("c", 2), (None, 2)],
    )
    stats_df = Store(spark, tmp_path / "store").table(TRACK_STATS).read()
    assert_rows_equal(
        stats_df.select("track_id", "playlist_appearances", "last_seen_in_playlist"),
        [("a", 2, RUN_DATE), ("b", 1, RUN_DATE), ("c", 0, RUN_DATE), ("d", 0, None)],
    )


def test_daily_update_does_not_deduplicate_pairs_twice(spark, tmp_path):
    export_path = write_export(
        tmp_path, playlist_tracks=make_entries({"p": ["a"]}), tracks=[make_track("a")]
    )
    with written_plans() as plans:
        loading.daily_store_update(spark, str(export_path), str(tmp_path / "store"))
    (track_stats_plan,) = (plan for plan in plans if "playlist_appearances" in plan)
    assert "count(distinct playlist_id" not in track_stats_plan


def test_describe_partitions_scans_once_without_sorting(spark, tmp_path):
    table = Store(spark, tmp_path).entries
    table.append(create_df(spark, table.spec, make_entries({"p": ["a", "b"]})))
    plan = describe_partitions(table)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and plan.count("FileScan") == 1


def test_describe_partitions_includes_null_and_duplicate_ids_in_row_count_only(
    spark, tmp_path
):
    table = Store(spark, tmp_path).entries
    other_day = RUN_DATE.replace(day=2)
    assert_rows_equal(describe_partitions(table), [])
    entries = [
        (playlist_id, "t", RUN_DATE) for playlist_id in ("p", "p", "é", "", None)
    ] + [(None, "t", other_day), ("q", "t", None)]
    for _ in range(2):
        table.append(create_df(spark, table.spec, entries))
    assert_rows_equal(
        describe_partitions(table),
        [
            (str(RUN_DATE), 10, 3, "", "é", 2),
            (str(other_day), 2, 0, None, None, 2),
            (None, 2, 1, "q", "q", 2),
        ],
    )


def test_lookup_layout_limits_rows_sorted_per_task(spark, long_playlist):
    store_path = long_playlist / "store"
    with configured(spark, SMALL_SPLITS_CONF):
        upkeep.write_lookup_layout(spark, str(long_playlist), str(store_path))
    for table_name in ("playlist_tracks", "entries_by_track"):
        assert max(get_file_row_counts(store_path / table_name)) <= 250
        assert (
            sum(get_file_row_counts(store_path / table_name))
            == 400 * spark.sparkContext.defaultParallelism
        )

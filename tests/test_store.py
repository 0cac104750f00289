from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, struct

from tests.compare import assert_rows_equal, run_query, rows
from tests.faults import Stopped, force_partitions, stop_before_publishing
from tests.samples import RUN_DATE, RUN_TS, create_df, make_track, write_export
from tracklode.catalog import lookups, setup
from tracklode.plans import audits, reports, upkeep
from tracklode.quality.integrity import KeyViolationError
from tracklode.sources import schemas, workspace
from tracklode.sources.files import Location
from tracklode.sources.landing import Landing
from tracklode.sources.store import Dataset, Store

NEXT_DAY = RUN_DATE + timedelta(days=1)
STORED_ROWS = [
    ("a", RUN_DATE, 1, None),
    ("b", RUN_DATE, 2, None),
    ("a", NEXT_DAY, 3, None),
]


@pytest.fixture
def table(spark, tmp_path):
    readings = Store(spark, tmp_path).readings
    readings.replace(create_df(spark, readings.spec, STORED_ROWS))
    return readings


def list_partition_files(table, partition_date) -> list[str]:
    return sorted(table.stored([str(partition_date)]).inputFiles())


@pytest.mark.parametrize("spec", schemas.BASE_TABLES, ids=lambda spec: spec.name)
def test_conform_applies_schema_and_defaults(spark, tmp_path, spec):
    conformed_df = schemas.conform(
        spark.range(1).select(col("id").alias(spec.key[0]), lit(0).alias("stray")),
        spec,
        RUN_TS,
    )
    empty_df = Store(spark, tmp_path).table(spec).read()
    assert conformed_df.dtypes == empty_df.dtypes == list(spec.types.items())
    assert empty_df.count() == 0
    timestamp_defaults = {
        name: RUN_DATE if spec.types[name] == "date" else RUN_TS
        for name in spec.stamped
    }
    assert (
        list(conformed_df.first())[1:]
        == [(timestamp_defaults | spec.defaults).get(name) for name in spec.types][1:]
    )
    assert rows(
        schemas.conform(conformed_df, spec, RUN_TS + timedelta(days=9))
    ) == rows(conformed_df)


def test_insert_new_preserves_existing_rows_and_files(spark, table):
    files_before = table.read().inputFiles()
    table.insert_new(
        create_df(spark, table.spec, [("a", RUN_DATE, 9), ("c", RUN_DATE, 9)])
    )
    assert_rows_equal(table.read(), [*STORED_ROWS, ("c", RUN_DATE, 9, None)])
    assert set(files_before) < set(table.read().inputFiles())


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, tmp_path, table):
    unaffected_files = list_partition_files(table, NEXT_DAY)
    snapshot_df = table.read()
    table.upsert(create_df(spark, table.spec, [("a", RUN_DATE, None)]))
    assert_rows_equal(table.read(), [("a", RUN_DATE, None, None), *STORED_ROWS[1:]])
    assert list_partition_files(table, NEXT_DAY) == unaffected_files
    assert_rows_equal(snapshot_df, STORED_ROWS)
    assert [
        Path(str(folder)).name for folder in Store(spark, tmp_path).unused_paths()
    ] == [f"snapshot_date={RUN_DATE}"]


def test_upsert_preserves_unaffected_files_in_unpartitioned_table(spark, tmp_path):
    tracks = Store(spark, tmp_path).tracks
    tracks.append(create_df(spark, tracks.spec, [make_track("old", popularity=1)]))
    initial_files = set(tracks.read().inputFiles())
    tracks.append(
        create_df(
            spark,
            tracks.spec,
            [make_track("recent", popularity=2), make_track("other", popularity=3)],
        )
    )
    tracks.upsert(create_df(spark, tracks.spec, [make_track("recent", popularity=4)]))
    assert_rows_equal(
        tracks.read().select("track_id", "popularity"),
        [("old", 1), ("other", 3), ("recent", 4)],
    )
    assert initial_files < set(tracks.read().inputFiles())


def test_single_row_upsert_rewrites_one_file(spark, tmp_path):
    store = Store(spark, tmp_path)
    tracks = [make_track(f"t{i}", popularity=i) for i in range(40)]
    with force_partitions(spark, 4):
        store.tracks.replace_clustered(create_df(spark, schemas.TRACKS, tracks))
    for track_id in ("t0", "t39", "t1"):
        files_before = set(store.tracks.read().inputFiles())
        store.tracks.upsert(
            create_df(spark, schemas.TRACKS, [make_track(track_id, popularity=100)])
        )
        assert len(files_before - set(store.tracks.read().inputFiles())) == 1
    assert_rows_equal(
        store.tracks.read().select("popularity"),
        [(value,) for value in [*range(2, 39), 100, 100, 100]],
    )
    active_files = store.tracks.read().inputFiles()
    assert len(store.unused_paths()) == 3
    assert not any(
        str(path) in file for path in store.unused_paths() for file in active_files
    )


def test_last_match_returns_latest_version_file(spark, tmp_path):
    folder = Location(spark, tmp_path / "odd [name]")
    assert folder.last_match("*.json") is None
    for i in range(1, 30):
        (folder / f"{i * 7 % 30:04d}.json").publish_text(str(i * 7 % 30))
    assert folder.last_match("*.json").read_text() == "29"
    with pytest.raises(FileExistsError):
        (folder / "0029.json").publish_text("From a second writer")


def test_interrupted_write_leaves_table_unchanged(spark, table):
    updates_df = create_df(spark, table.spec, [("a", RUN_DATE, 9)])
    for write in (table.upsert, table.append, lambda df: table.save(df, refresh=True)):
        with stop_before_publishing(table.spec.name), pytest.raises(Stopped):
            write(updates_df)
        assert_rows_equal(table.read(), STORED_ROWS)
    assert_rows_equal(table.save(updates_df), STORED_ROWS)
    assert_rows_equal(table.save(updates_df, refresh=True), [("a", RUN_DATE, 9, None)])


@pytest.mark.parametrize("ids", [["t", "t"], ["t", None]])
def test_store_rejects_null_and_duplicate_keys(spark, tmp_path, ids):
    dataset = Dataset(
        spark, write_export(tmp_path, tracks=[make_track(track_id) for track_id in ids])
    )
    store = Store(spark, tmp_path / "store")
    with pytest.raises(KeyViolationError, match="tracks"):
        setup.create_tables(store, dataset)
    assert not store.tracks.exists()


def test_create_store_retry_creates_only_missing_tables(spark, odd, tmp_path):
    with stop_before_publishing("tracks"), pytest.raises(Stopped):
        upkeep.create_store(spark, str(odd), str(tmp_path))
    upkeep.create_store(spark, str(odd), str(tmp_path))
    assert [file.name for file in tmp_path.glob("*/versions/*.json")] == [
        "0000000001.json"
    ] * 11
    assert rows(
        Store(spark, tmp_path).entries.read().select("is_removed").distinct()
    ) == [(False,)]
    assert rows(reports.artist_stats(spark, str(tmp_path))) == rows(
        reports.artist_stats(spark, str(odd))
    )


def test_track_lookup_supports_data_skipping_and_is_never_stale(
    spark, typical, tmp_path
):
    store = Store(spark, tmp_path)
    entries_df = Dataset(spark, typical).entries
    store.entries.replace(entries_df)
    with force_partitions(spark, 16):
        lookups.refresh_indexes(store)
    track_id = entries_df.first().track_id
    matched_df = lookups.ENTRIES_BY_TRACK.find(store, col("track_id") == track_id)
    file_stats = [
        pq.read_metadata(urlparse(file).path).row_group(0).column(0).statistics
        for file in matched_df.inputFiles()
    ]
    assert (
        len(file_stats) == 16
        and sum(stats.min <= track_id <= stats.max for stats in file_stats) <= 2
    )
    assert rows(matched_df) == rows(
        entries_df.filter(col("track_id") == track_id).select(matched_df.columns)
    )
    store.entries.append(
        create_df(spark, store.entries.spec, [("new", track_id, RUN_DATE)])
    )
    assert (
        lookups.ENTRIES_BY_TRACK.find(store, col("track_id") == track_id).count()
        == matched_df.count() + 1
    )


def test_job_reads_from_store_and_landing_folder(spark, odd, tmp_path):
    dataset = Dataset(spark, odd)
    landing = Landing(spark, tmp_path / "landing")
    landing.write("all", dataset.search_pages, dataset.track_pages)
    folders = [
        Store(spark, tmp_path / "store")
        .copy_missing(dataset, [schemas.TRACKS])
        .location,
        landing.location,
    ]
    assert (
        rows(audits.track_attribute_drift(spark, folders))
        == rows(audits.track_attribute_drift(spark, odd))
        != []
    )
    assert Dataset(spark, folders).entries.count() == 0


def test_folder_without_tables_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        reports.dataset_overview(spark, str(tmp_path))


def test_lookup_layout_preserves_all_rows(spark, export, tmp_path):
    summary_df = upkeep.write_lookup_layout(spark, str(export), str(tmp_path))
    expected = []
    for name in (
        "playlists",
        "tracks",
        "playlist_tracks",
        "track_sources",
        "popularity_readings",
    ):
        spec = schemas.EXPORTED[name]
        exported_df = spark.read.parquet(str(export / f"{name}.parquet"))
        assert rows(
            Dataset(spark, tmp_path).read(spec).select(exported_df.columns)
        ) == rows(exported_df)
        partition_expr = f"{spec.split_by}::VARCHAR" if spec.split_by else "'all'"
        key_col = spec.key[0]
        agg_exprs = (
            f"count(*), count(DISTINCT {key_col}), min({key_col}), max({key_col}), true"
        )
        expected += run_query(
            export,
            f"SELECT '{name}', {partition_expr}, {agg_exprs} FROM {name} GROUP BY 1, 2",
        )
    assert_rows_equal(
        summary_df.withColumn("file_count", col("file_count") >= 1), expected
    )


def test_lookup_layout_writes_files_with_disjoint_key_ranges(spark, typical, tmp_path):
    table = Store(spark, tmp_path).entries
    with force_partitions(spark, 32):
        table.replace_clustered(Dataset(spark, typical).entries)
    key = struct("snapshot_date", "playlist_id", "track_id")
    key_ranges = sorted(
        row[1:]
        for row in table.read()
        .groupBy(input_file_name())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    assert len(key_ranges) >= 32
    assert all(
        previous[1] < current[0]
        for previous, current in zip(key_ranges, key_ranges[1:])
    )


def test_issue_ids_continue_from_max_existing_id(spark, odd, tmp_path):
    issue_log = Store(spark, tmp_path).issues
    issue_log.append(
        create_df(
            spark,
            issue_log.spec,
            [(2**40, "artist", "ar1", "duplicate", "An older finding", "low", RUN_TS)],
        )
    )
    audit_jobs = (audits.playlist_quality_issues, audits.track_quality_issues)
    issue_count = sum(job(spark, str(odd), str(tmp_path)).count() for job in audit_jobs)
    audits.playlist_quality_issues(spark, str(odd), str(tmp_path))
    assert sorted(row.issue_id - 2**40 for row in issue_log.read().collect()) == list(
        range(issue_count + 1)
    )


def test_materialize_writes_to_shared_folder_and_cleans_up_on_scope_exit(spark):
    shared_path = Path(urlparse(str(workspace.shared_folder(spark))).path)
    with workspace.scratch_scope(spark):
        file = Path(
            urlparse(workspace.materialize(spark.range(1)).inputFiles()[0]).path
        )
        assert file.exists() and file.is_relative_to(shared_path)
    assert not file.exists() and shared_path.exists()


def test_loop_state_retains_only_latest_checkpoint(spark):
    state = workspace.LoopState(spark.range(1))
    initial_file = Path(urlparse(state.rows.inputFiles()[0]).path)
    state.advance(state.rows.select(col("id") + 1).toDF("id"))
    assert not initial_file.exists() and rows(state.rows) == [(1,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))

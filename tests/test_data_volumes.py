"""Tests for shuffle volume, file output, broadcasts and per-task row counts. All test data is synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.compare import rows
from tests.faults import configured, written_plans
from tracklode.catalog import facts
from tracklode.catalog.membership import find_removed_entries
from tracklode.ingest.items import assemble_fetches
from tracklode.learning import recommend
from tracklode.mining import communities, companions
from tracklode.operators import joins, propagation
from tracklode.plans import reports
from tracklode.sources.landing import Landing
from tracklode.sources.schemas import PLAYLIST_TRACKS, SEARCH_PAGES
from tracklode.sources.store import Dataset, Store
from tracklode.sources.table import empty_frame

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write four days of data spanning a month boundary, with one long playlist and unmatched playlists and tracks."""
    dates_sql = "(SELECT explode(sequence(date'2025-01-30', date'2025-02-02')) AS snapshot_date)"
    table_queries = {
        "playlist_tracks": f"""SELECT 'p' || p.id AS playlist_id, 't' || t.id AS track_id, snapshot_date,
            int(t.id) AS position FROM range(40) p, range(200) t, {dates_sql} WHERE p.id = 0 OR hash(p.id, t.id) % 20 = 0""",
        "playlists": f"""SELECT 'p' || id AS playlist_id, snapshot_date, 'name ' || snapshot_date AS playlist_name,
            nullif('c' || id % 4, 'c3') AS category, int(id) AS follower_count
            FROM range(42), {dates_sql} WHERE id != day(snapshot_date)""",
        "tracks": """SELECT 't' || id AS track_id, 'a' || id % 6 AS artist_id, 'A' || id % 6 AS artist_name,
            int(100000 + id) AS duration_ms, int(2000 + id % 3) AS release_year FROM range(5, 205)""",
        "popularity_readings": f"""SELECT 't' || id AS track_id, snapshot_date, int(id % 90) AS popularity
            FROM range(200), {dates_sql} WHERE hash(id, snapshot_date) % 3 = 0""",
        "track_pages": """SELECT timestamp_ntz'2025-02-03' AS run_ts, 'p1' AS playlist_id, 0 AS page_offset,
            '{"items": []}' AS body""",
    }
    path = tmp_path_factory.mktemp("tables")
    for name, query in table_queries.items():
        spark.sql(query).coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_supports_compressed_pages(spark, folder, tmp_path):
    landing = Landing(spark, tmp_path)
    pages_df = Dataset(spark, folder).track_pages
    landing.write(
        "day", empty_frame(spark, SEARCH_PAGES.types), pages_df, compressed=True
    )
    assert {file.suffix for file in tmp_path.glob("track_pages/day/part-*")} == {".gz"}
    assert rows(landing.track_pages()) == rows(pages_df)


def test_assemble_fetches_does_not_reshuffle_parsed_pages(spark, folder):
    with configured(spark, NO_BROADCASTS):
        plan = get_physical_plan(
            assemble_fetches(Dataset(spark, folder).track_pages, ["track_id"])
        )
    assert "Exchange" not in plan[: re.search(r"first\(items", plan).start()]


@pytest.mark.parametrize("tasks, shuffled", [(1, False), (5, True)])
def test_copy_rebalances_only_to_avoid_small_files(
    spark, folder, tmp_path, tasks, shuffled
):
    entries_df = Dataset(spark, folder).entries
    table = Store(spark, tmp_path).table(PLAYLIST_TRACKS)
    with written_plans() as plans:
        table.replace_with_copy(entries_df.repartition(tasks, "track_id"))
    assert ("REBALANCE" in plans[0]) == shuffled
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 4
    assert rows(table.read()) == rows(entries_df)


def test_find_removed_entries_shuffles_by_track_once(spark, folder):
    dataset = Dataset(spark, folder)
    removed_df = find_removed_entries(
        dataset.entries.union(dataset.entries), dataset.track_pages
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(playlist_id#\d+, track_id",
                get_physical_plan(removed_df),
            )
        )
        == 1
    )
    assert rows(removed_df.select("track_id")) == rows(
        dataset.entries.filter("playlist_id = 'p1'")[["track_id"]].distinct()
    )


def test_block_propagation_matches_dense_matrix_product(spark, monkeypatch):
    monkeypatch.setattr(propagation, "_BLOCK_BYTES", 300)
    monkeypatch.setattr(propagation, "_STRIPE_NODES", 3)
    rng = np.random.default_rng(0)
    centre = [5, -7, 0, 90]
    weights = np.triu(
        rng.integers(1, 10**6, (100, 100)) * (rng.random((100, 100)) < 0.05), 1
    )
    weights = weights + weights.T + np.eye(100, dtype=int)
    vectors = rng.integers(-9999, 9999, (100, 4))
    edges = [
        (target, source, int(weights[target, source]))
        for target, source in np.argwhere(weights).tolist()
    ]
    graph = propagation.VectorGraph(
        spark.createDataFrame(
            list(enumerate(vectors.tolist())), "node long, vector array<int>"
        ),
        spark.createDataFrame(edges, "target long, source long, weight long"),
        dimensions=4,
    )
    for _ in range(2):
        assert graph.totals() == vectors.sum(axis=0).tolist()
        graph.advance(centre, 10_000)
        sums = (weights @ (vectors - centre)).astype(float)
        vectors = (
            sums * (10_000 / np.linalg.norm(sums, axis=1, keepdims=True))
        ).astype(int)
    assert sorted(graph.rows().collect()) == list(
        zip(range(100), (weights > 0).sum(axis=1), vectors.tolist())
    )


def test_frequent_artist_sets_are_mined_on_integer_keys(spark, folder, monkeypatch):
    dataset = Dataset(spark, folder)
    original_frequent_pairs = companions.frequent_pairs
    seen_dtypes = set()

    def spy_frequent_pairs(memberships_df, min_support):
        seen_dtypes.update(dtype for _, dtype in memberships_df.dtypes)
        return original_frequent_pairs(memberships_df, min_support)

    monkeypatch.setattr(companions, "frequent_pairs", spy_frequent_pairs)
    assert (
        companions.frequent_artist_sets(dataset.entries, dataset.tracks).count()
        == 15 + 20
    )
    assert seen_dtypes == {"bigint"}


def test_bucket_votes_match_for_array_and_row_aggregation(spark, folder, monkeypatch):
    memberships_df = (
        Dataset(spark, folder).entries.select("playlist_id", "track_id").distinct()
    )
    array_votes = rows(
        recommend.compute_bucket_votes(memberships_df, recommend.LOW_SIMILARITY_LSH)
    )
    monkeypatch.setattr(recommend, "_GATHERED_RANKS", 0)
    assert (
        array_votes
        and rows(
            recommend.compute_bucket_votes(memberships_df, recommend.LOW_SIMILARITY_LSH)
        )
        == array_votes
    )


def test_community_iterations_do_not_broadcast_labels(spark, folder):
    dataset = Dataset(spark, folder)
    with written_plans() as plans:
        communities.artist_communities(dataset.entries, dataset.tracks)
    iteration_plans = [plan for plan in plans if "max_by" in plan]
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)


def test_playlist_category_join_limits_partition_skew(spark, folder, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 50)
    dataset = Dataset(spark, folder)
    partition_sizes_df = (
        facts.join_playlist_category(dataset.entries, dataset.playlists)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 150


def assert_task_sizing_preserves_results(spark, folder, monkeypatch, job) -> None:
    expected = rows(job(spark, folder))
    monkeypatch.setattr(joins, "TASK_ROWS", 300)
    result_df = job(spark, folder)
    assert re.search(
        r"ShuffledHashJoin \[playlist_id#\d+, snapshot_date#\d+, _salt",
        get_physical_plan(result_df),
    )
    assert expected and rows(result_df) == expected


def test_category_popularity_bounds_task_size(spark, folder, monkeypatch):
    assert_task_sizing_preserves_results(
        spark, folder, monkeypatch, reports.category_popularity_as_of
    )


def test_release_cube_bounds_task_size(spark, folder, monkeypatch):
    assert_task_sizing_preserves_results(
        spark, folder, monkeypatch, reports.category_release_cube
    )


def test_session_mix_bounds_task_size(spark, folder, monkeypatch):
    assert_task_sizing_preserves_results(
        spark, folder, monkeypatch, reports.category_session_mix
    )


def test_track_versatility_bounds_task_size(spark, folder, monkeypatch):
    assert_task_sizing_preserves_results(
        spark, folder, monkeypatch, reports.track_versatility
    )


def test_top_tracks_per_category_bounds_task_size(spark, folder, monkeypatch):
    assert_task_sizing_preserves_results(
        spark, folder, monkeypatch, reports.top_tracks_per_category
    )


def max_mean_shuffle_rows_per_task(df) -> float:
    """Execute the plan and return the highest mean row count per task across its shuffles."""

    def iter_mean_rows_per_task(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(
                "shuffleRecordsWritten"
            ).value() / node.numPartitions()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_mean_rows_per_task(node.plan())
        for i in range(node.children().size()):
            yield from iter_mean_rows_per_task(node.children().apply(i))

    df.collect()
    return max(
        iter_mean_rows_per_task(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory) -> str:
    """Write many tracks in few categories, with skewed playlist, track and artist keys, nulls and duplicate rows."""
    dates_sql = "(SELECT explode(sequence(date'2025-01-01', date'2025-01-03')) AS snapshot_date)"
    table_queries = {
        "playlist_tracks": f"""SELECT 'p' || p.id AS playlist_id, nullif('t' || t.id, 't9') AS track_id, snapshot_date
            FROM range(200) p, range(2000) t, {dates_sql} WHERE p.id = 0 OR t.id = 7 OR hash(p.id, t.id) % 200 = 0""",
        "playlists": f"""SELECT 'p' || id AS playlist_id, snapshot_date,
            nullif('c' || (id + day(snapshot_date) div 3) % 4, 'c3') AS category,
            int(nullif(id * day(snapshot_date) % 7, 0)) AS follower_count FROM range(190), {dates_sql}""",
        "tracks": """SELECT 't' || id AS track_id, if(id % 3 = 0, NULL, 'A' || id div 2) AS artist_name,
            int(id % 9 * 100000) AS duration_ms, int(nullif(2000 + id % 3, 2000)) AS release_year,
            id % 5 = 0 AS explicit FROM range(5, 2005)""",
    }
    path = tmp_path_factory.mktemp("catalogue")
    for name, query in table_queries.items():
        df = spark.sql(query)
        df.union(df.filter("hash(*) % 20 = 0")).coalesce(1).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


def assert_every_shuffle_is_sized(
    spark, catalogue, monkeypatch, job, max_mean_rows: int = 1000
) -> None:
    expected = rows(job(spark, catalogue))
    monkeypatch.setattr(joins, "TASK_ROWS", 1000)
    with configured(spark, {**NO_BROADCASTS, "spark.sql.shuffle.partitions": "1"}):
        result_df = job(spark, catalogue)
        assert max_mean_shuffle_rows_per_task(result_df) <= max_mean_rows
        assert expected and rows(result_df) == expected


@pytest.mark.parametrize(
    "job",
    [
        reports.category_release_cube,
        reports.category_stats_aligned,
        reports.explicit_share,
    ],
)
def test_per_track_counts_scale_shuffle_partitions(spark, catalogue, monkeypatch, job):
    assert_every_shuffle_is_sized(spark, catalogue, monkeypatch, job)


def test_session_mix_scales_shuffle_partitions(spark, catalogue, monkeypatch):
    assert_every_shuffle_is_sized(
        spark, catalogue, monkeypatch, reports.category_session_mix
    )


def test_track_versatility_scales_shuffle_partitions(spark, catalogue, monkeypatch):
    assert_every_shuffle_is_sized(
        spark, catalogue, monkeypatch, reports.track_versatility
    )


def test_top_tracks_per_category_scales_shuffle_partitions(
    spark, catalogue, monkeypatch
):
    max_candidate_rows = (
        16 * 4 * 20
    )  # Each of 16 tasks emits its top 20 tracks for each of 4 categories.
    assert_every_shuffle_is_sized(
        spark,
        catalogue,
        monkeypatch,
        reports.top_tracks_per_category,
        max_candidate_rows,
    )

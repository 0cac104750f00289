"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id, when

from tests.faults import configured
from tracklode.operators.joins import lookup_join, tiled_join
from tracklode.plans import discovery, pages, reports
from tracklode.sources import workspace
from tracklode.sources.schemas import PLAYLIST_TRACKS, TRACK_SOURCES
from tracklode.sources.store import Dataset, Store
from tracklode.sources.workspace import materialize

# Make Spark treat a few hundred thousand rows as too large to broadcast or process in one task.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.fixture
def skewed(spark) -> DataFrame:
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(300_000, numPartitions=16).withColumn("key", key)


def test_skew_join_applies_between_aggregations_on_join_key(spark, skewed):
    max_ids_df = skewed.groupBy("key").agg(F.max("id").alias("greatest"))
    with configured(spark, LARGE_INPUT_CONF):
        gaps_df = (
            lookup_join(skewed, max_ids_df, ["key"])
            .groupBy("key")
            .agg(F.sum(col("greatest") - col("id")))
        )
        assert "skew=true" in get_final_plan(gaps_df)


def test_tiled_join_distributes_single_key_output_across_tasks(spark):
    single_key_df = materialize(spark.range(4000).withColumn("key", lit(0)))
    pairs_df = tiled_join(
        single_key_df.toDF("x", "key"), single_key_df.toDF("y", "key"), ["key"]
    )
    partition_counts = pairs_df.groupBy(spark_partition_id()).count().collect()
    counts = [row["count"] for row in partition_counts]
    assert sum(counts) == 4000**2 and max(counts) < sum(counts) / 3


@pytest.mark.parametrize(
    "job",
    [
        reports.top_tracks_per_category,
        reports.trending_tracks,
        pages.playlist_fetch_list,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, typical, job):
    plan = get_final_plan(job(spark, str(typical)))
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial")
        for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    "job",
    [
        pages.flatten_track_items,
        pages.playlist_fetch_status,
        pages.batch_summary,
        pages.flatten_search_hits,
    ],
)
def test_each_body_is_parsed_once(spark, typical, job):
    plan = get_final_plan(job(spark, str(typical)))
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_report_prunes_unused_columns(spark, typical):
    plan = get_final_plan(reports.explicit_share(spark, str(typical)))
    assert "ReadSchema: struct<track_id:string,explicit:boolean>" in plan
    assert "playlist_description" not in plan and "added_at" not in plan


@pytest.mark.parametrize(
    "spec, value", [(PLAYLIST_TRACKS, "2025-03-02"), (TRACK_SOURCES, "album")]
)
def test_partition_filter_prunes_other_partitions(spark, odd, tmp_path, spec, value):
    table = Store(spark, tmp_path).copy_missing(Dataset(spark, odd), [spec]).table(spec)
    expected = table.stored([value]).count()
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != f"{spec.split_by}={value}":
            file.write_bytes(b"Deliberately ruined, so that opening this file fails.")
    assert table.read().filter(f"{spec.split_by} = '{value}'").count() == expected > 0


def test_artist_stats_distinct_counts_avoid_expand(spark, typical):
    assert "Expand" not in get_final_plan(reports.artist_stats(spark, str(typical)))


def test_duplicate_tracks_uses_single_shuffle(spark, typical):
    assert (
        get_final_plan(discovery.duplicate_tracks(spark, str(typical))).count(
            "Exchange"
        )
        == 1
    )


def test_raw_pages_are_not_shuffled(spark, data_root):
    max_length_df = Dataset(spark, data_root / "sf0.1").track_pages.agg(
        F.max(length("body"))
    )
    assert get_final_plan(max_length_df).count("Exchange") == 1


@pytest.mark.parametrize(
    "job, key",
    [(reports.category_overlap, "combination"), (discovery.copied_playlists, "a")],
)
def test_fan_out_joins_are_tiled_and_avoid_collect_list(
    spark, odd, monkeypatch, job, key
):
    plans = []
    original_write = workspace._write_and_read

    def record_plan_and_write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args)

    monkeypatch.setattr(workspace, "_write_and_read", record_plan_and_write)
    final_plan = get_final_plan(job(spark, str(odd)))
    assert re.search(
        rf"SortMergeJoin \[{key}#\d+, _left#\d+L, _right#\d+L\]",
        "".join([*plans, final_plan]),
    )
    assert "collect_list" not in "".join([*plans, final_plan])

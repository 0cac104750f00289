"""Create a store, lay out its tables for lookups, and report table and partition statistics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    input_file_name,
    lit,
    size,
    xxhash64,
)

from tracklode.analytics.categories import category_stats
from tracklode.analytics.tracks import track_stats
from tracklode.functions.numbers import weighted_count
from tracklode.operators.joins import union_all
from tracklode.quality.integrity import validate_primary_key
from tracklode.session import run_concurrently
from tracklode.sources.schemas import (
    BASE_TABLES,
    CATEGORY_STATS,
    SUMMARY_TABLES,
    TRACK_STATS,
    TableSpec,
)
from tracklode.sources.store import Dataset, Store
from tracklode.sources.table import Table, empty_frame


def create_tables(store: Store, data: Dataset | None = None) -> None:
    """Create any missing base and summary tables, seeding them from `data` where available.

    Raises `KeyViolationError` if a table's rows have a null or duplicate primary key; that table is not created.
    """

    def create_if_missing(spec: TableSpec) -> None:
        table = store.table(spec)
        if table.exists():
            return
        if data and data.has(spec):
            df, notes = data.for_import(spec)
            validate_primary_key(df, spec)
            table.replace(df, notes=notes)
        else:
            table.replace(empty_frame(store.spark, spec.types))

    run_concurrently(
        store.spark, *(partial(create_if_missing, spec) for spec in BASE_TABLES)
    )
    write_summaries(store)


def write_summaries(
    store: Store, refresh: bool = False, pairs: DataFrame | None = None
) -> None:
    """Write the track and category summary tables. Existing tables are overwritten only if `refresh` is set.

    Pass `pairs` to reuse a precomputed `summarise_pairs` result for the stored entries.
    """

    def write_summary(
        spec: TableSpec, summarise: Callable[..., DataFrame], *inputs: DataFrame | None
    ) -> None:
        if refresh or not store.table(spec).exists():
            store.table(spec).replace(summarise(*inputs))

    tracks = store.tracks.read()
    entries = store.entries.read()
    # A track's reach depends only on the latest entry for each playlist-track pair.
    latest = (
        entries
        if pairs is None
        else pairs.withColumnRenamed("last_date", "snapshot_date")
    )
    summarise_tracks = partial(track_stats, one_per_pair=pairs is not None)
    run_concurrently(
        store.spark,
        partial(
            write_summary,
            TRACK_STATS,
            summarise_tracks,
            tracks,
            latest,
            store.sources.read(),
        ),
        partial(
            write_summary,
            CATEGORY_STATS,
            category_stats,
            store.playlists.read(),
            entries,
            tracks,
            pairs,
        ),
    )


def describe_tables(store: Store) -> DataFrame:
    """Return the column and row counts of every base and summary table."""
    tables = {
        spec.name: store.table(spec).read() for spec in BASE_TABLES + SUMMARY_TABLES
    }
    return union_all(
        *(
            df.agg(
                lit(name).alias("table_name"),
                lit(len(df.columns)).alias("column_count"),
                count("*").alias("row_count"),
            )
            for name, df in tables.items()
        )
    )


def describe_partitions(table: Table) -> DataFrame:
    """Return each partition's row count, file count, and the distinct count and range of the first key column."""
    df = table.read().select(
        table.slice_column().alias("split_value"),
        col(table.spec.key[0]).alias("id"),
        xxhash64(input_file_name()).alias("file"),
    )
    # Min and max on strings force a sort-based aggregation, so pre-aggregate to one row per id and one per file.
    grouped = df.groupingSets(
        [["split_value", "id"], ["split_value", "file"]], *df.columns
    ).count()
    return grouped.groupBy("split_value").agg(
        weighted_count(col("file").isNotNull(), "count").alias("row_count"),
        count("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        # collect_set makes Spark use object hash aggregation, which avoids a sort when there are few groups.
        size(collect_set("file")).cast("long").alias("file_count"),
    )

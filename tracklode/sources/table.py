"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old data before the new data is committed. Instead, each
write goes to a new directory and is committed by a small version file, which records the table's
spec and its data paths (directories or individual files):

    <table>/data/write=<id>/snapshot_date=2025-09-01/part-....parquet
    <table>/versions/0000000002.json

A job that stops before writing the version file leaves the table unchanged, and active readers keep
a consistent snapshot. Nothing is ever deleted. Each table supports only one writer at a time.
"""

import json
from collections.abc import Collection, Iterator
from dataclasses import asdict
from pathlib import PurePosixPath
from urllib.parse import unquote, unquote_plus
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    ifnull,
    lit,
    spark_partition_id,
    url_decode,
    url_encode,
)

from tracklode.operators.joins import filter_new_keys
from tracklode.sources.files import Folder, Location
from tracklode.sources.schemas import TableSpec
from tracklode.sources.workspace import materialize

# Partition values (`slices`) are the `split_by` column's values as strings. Unpartitioned tables use this placeholder.
UNPARTITIONED = "all"

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_FILE_ROWS = 10_000
# A task that writes to at most this many partitions still produces reasonably sized files.
_FEW_PARTITIONS_THRESHOLD = 16


def empty_frame(spark: SparkSession, types: dict[str, str]) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"cast(null as {dtype}) as {name}" for name, dtype in types.items())
        )
        .limit(0)
    )


def _parse_partition_value(path: str) -> str:
    _, *partition_dirs = (segment for segment in path.split("/") if "=" in segment)
    if not partition_dirs:
        return UNPARTITIONED
    value = partition_dirs[0].partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote_plus(unquote(value))


def _read_current_version(table_dir: Location) -> dict:
    latest_file = (table_dir / "versions").last_match("*.json")
    return (
        json.loads(latest_file.read_text())
        if latest_file
        else {"number": 0, "folders": [], "notes": {}}
    )


def stored_tables(spark: SparkSession, store_dir: Location) -> Iterator["Table"]:
    """Yield the tables in a directory, using the specs saved in their version files."""
    for name in store_dir.names():
        if not name.endswith(".parquet") and (
            saved_spec := _read_current_version(store_dir / name).get("spec")
        ):
            fields = {
                field: tuple(value) if isinstance(value, list) else value
                for field, value in saved_spec.items()
            }
            yield Table(spark, store_dir, TableSpec(**fields))


def unused_paths(table_dir: Location) -> Iterator[Location]:
    """Yield paths that were replaced or never committed. They are safe to delete while no job is using the table."""
    active_paths = set(_read_current_version(table_dir)["folders"])
    ancestor_dirs = {
        str(parent) for path in active_paths for parent in PurePosixPath(path).parents
    }

    def find_unused(prefix: str) -> Iterator[Location]:
        for path in (prefix + name for name in (table_dir / "data" / prefix).names()):
            if path in ancestor_dirs:
                yield from find_unused(f"{path}/")
            elif path not in active_paths:
                yield table_dir / "data" / path

    return find_unused("")


class Table:
    """A versioned table in a store. Writes accept commit metadata (`notes`), saved atomically with the data."""

    def __init__(self, spark: SparkSession, store_dir: Folder, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.location = Location(spark, store_dir) / spec.name
        self._data = self.location / "data"
        self._versions = self.location / "versions"

    def exists(self) -> bool:
        return self._versions.last_match("*.json") is not None

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return _read_current_version(self.location)["number"]

    def notes(self) -> dict:
        """Return the metadata accumulated from earlier commits, such as the last committed streaming batch."""
        return _read_current_version(self.location)["notes"]

    def read(self) -> DataFrame:
        """Read the declared columns. Returns an empty DataFrame with that schema if the table was never written."""
        return self.merged(self.stored()).select(*self.spec.types)

    def merged(self, df: DataFrame) -> DataFrame:
        """Aggregate partial rows into one row per key, if the spec defines `merged_by`."""
        agg_exprs = [
            expr(aggregate).alias(name)
            for name, aggregate in self.spec.merged_by.items()
        ]
        return df.groupBy(*self.spec.key).agg(*agg_exprs) if agg_exprs else df

    def stored(self, slices: Collection[str] | None = None) -> DataFrame:
        """Read rows with their internal metadata columns from the given partitions, or from all by default."""
        return self._scan(self._parts(slices)).drop("write", "file")

    def slice_column(self) -> Column:
        """Return an expression for a row's partition value, as a string."""
        return (
            col(self.spec.split_by).cast("string")
            if self.spec.split_by
            else lit(UNPARTITIONED)
        )

    def slices_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in `df`."""
        return {row[0] for row in df.select(self.slice_column()).distinct().collect()}

    def save(self, df: DataFrame, refresh: bool = False) -> DataFrame:
        """Overwrite the table with `df` if it does not exist or `refresh` is set, then read it back."""
        if refresh or not self.exists():
            self.replace(df)
        return self.read()

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        """Append rows without checking for duplicate keys."""
        self.replace(df, slices=(), notes=notes)

    def replace(
        self,
        df: DataFrame,
        slices: Collection[str] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default."""
        self._exchange(df, self._parts(slices), notes, slices=slices)

    def replace_unshuffled(self, df: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the table without a shuffle, for wide rows that are already evenly distributed.

        Each task writes one file for every table partition that it has rows for.
        """
        self._publish(
            df, [*self._split_columns(), *self.spec.sort_by], self._parts(), notes
        )

    def replace_with_copy(self, df: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the table with rows read from files, shuffling only if needed to avoid many small files."""
        if self.spec.split_by:
            rows_per_file = df.groupBy(
                spark_partition_id(), self.slice_column().alias("slice")
            ).count()
            extra_file_count = count("*") - count_distinct("slice")
            if rows_per_file.agg(
                extra_file_count * _SMALL_FILE_ROWS > F.sum("count")
            ).first()[0]:
                return self.replace(df, notes=notes)
        return self.replace_unshuffled(df, notes)

    def replace_clustered(self, df: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the table with files that are range-partitioned on the partition and sort columns.

        The primary key is appended to those columns, so that a large category, playlist or artist spans many files.
        """
        cluster_cols = list(
            dict.fromkeys([*self._split_columns(), *self.spec.sort_by, *self.spec.key])
        )
        self._publish(
            df.repartitionByRange(*cluster_cols), cluster_cols, self._parts(), notes
        )

    def insert_new(
        self,
        df: DataFrame,
        slices: Collection[str] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Insert rows whose key is not in the table yet. `df` must already be deduplicated by key.

        If `df` is already materialized and its partitions are known, pass `slices` to avoid repeating that work.
        """
        if slices is None:
            df = materialize(df)
            slices = self.slices_of(df)
        if slices:
            self._exchange(
                filter_new_keys(df, self.stored(slices), self.spec.key),
                [],
                notes,
                slices=slices,
            )

    def upsert(self, df: DataFrame, notes: dict | None = None) -> None:
        """Insert rows, replacing existing rows with the same key.

        Only files that contain a matching key are rewritten.
        """
        df = materialize(df)
        key_cols = list(self.spec.key)
        if not (partitions := self.slices_of(df)):
            return
        paths = self._parts(partitions)
        matched_df = self._scan(paths).join(df, key_cols, "left_semi")
        file_groups = (
            matched_df.groupBy("write", self.slice_column())
            .agg(collect_set("file"))
            .collect()
        )
        matched_files = {
            (f"write={write_id}", partition): set(files)
            for write_id, partition, files in file_groups
        }
        affected_paths = []
        stale_files = []
        retained_files = []
        for path in paths:
            if file_names := matched_files.get(
                (path.partition("/")[0], _parse_partition_value(path))
            ):
                affected_paths.append(path)
                for file in self._files(path):
                    (
                        stale_files
                        if file.rpartition("/")[2] in file_names
                        else retained_files
                    ).append(file)
        unmatched_df = (
            self._scan(stale_files)
            .drop("write", "file")
            .join(df, key_cols, "left_anti")
        )
        self._exchange(
            unmatched_df.unionByName(df, allowMissingColumns=True),
            affected_paths,
            notes,
            retained_files,
        )

    def _split_columns(self) -> list[str]:
        return [self.spec.split_by] if self.spec.split_by else []

    def _text_split(self) -> str | None:
        """Return the partition column if it has string type. Its values are URL-encoded to keep paths portable."""
        return (
            self.spec.split_by
            if self.spec.stored_types.get(self.spec.split_by) == "string"
            else None
        )

    def _parts(self, slices: Collection[str] | None = None) -> list[str]:
        paths = _read_current_version(self.location)["folders"]
        return [
            path
            for path in paths
            if slices is None or _parse_partition_value(path) in slices
        ]

    def _files(self, path: str) -> list[str]:
        if "=" not in path.rpartition("/")[2]:
            return [path]
        return [f"{path}/{name}" for name in (self._data / path).names()]

    def _scan(self, paths: list[str]) -> DataFrame:
        """Read the given data paths, adding each row's `write` id and source `file` name."""
        read_types = self.spec.stored_types | {"write": "string"}
        output_types = read_types | {"file": "string"}
        if not paths:
            return empty_frame(self.spark, output_types)
        reader = self.spark.read.schema(
            ", ".join(f"{name} {dtype}" for name, dtype in read_types.items())
        )
        df = reader.option("basePath", str(self._data)).parquet(
            *(str(self._data / path) for path in paths)
        )
        df = df.withColumn("file", col("_metadata.file_name"))
        if partition_col := self._text_split():
            # Partition paths encode '' and null the same way. The column is part of the key, so null means ''.
            df = df.withColumn(
                partition_col, url_decode(ifnull(partition_col, lit("")))
            )
        return df.select(*output_types)

    def _exchange(
        self,
        df: DataFrame,
        stale_paths: list[str],
        notes: dict | None,
        retained_files: Collection[str] = (),
        slices: Collection[str] | None = None,
    ) -> None:
        """Write and commit `df`, rebalancing by partition column unless `slices` lists only a few partitions."""
        partition_cols = self._split_columns()
        has_few_partitions = bool(slices) and len(slices) <= _FEW_PARTITIONS_THRESHOLD
        # Rebalancing writes a small partition as one file and spreads a large one across many tasks.
        balanced_df = (
            df.hint("rebalance", *partition_cols)
            if partition_cols and not has_few_partitions
            else df
        )
        self._publish(
            balanced_df,
            [*partition_cols, *self.spec.sort_by],
            stale_paths,
            notes,
            retained_files,
        )

    def _publish(
        self,
        df: DataFrame,
        sort_cols: list[str],
        stale_paths: list[str],
        notes: dict | None,
        retained_files: Collection[str] = (),
    ) -> None:
        """Write `df` and commit a version in which it replaces `stale_paths`, except for their `retained_files`."""
        previous_version = _read_current_version(self.location)
        write_dir = f"write={uuid4().hex}"
        input_cols = set(df.columns)
        types = {
            name: dtype
            for name, dtype in self.spec.stored_types.items()
            if name in input_cols
        }
        df = df.selectExpr(
            *(f"cast({name} as {dtype}) as {name}" for name, dtype in types.items())
        )
        if partition_col := self._text_split():
            df = df.withColumn(partition_col, url_encode(partition_col))
        if sort_cols:
            df = df.sortWithinPartitions(*sort_cols)
        df.write.partitionBy(*self._split_columns()).parquet(
            str(self._data / write_dir), compression="zstd"
        )
        new_paths = (
            [f"{write_dir}/{name}" for name in (self._data / write_dir).names()]
            if self.spec.split_by
            else [write_dir]
        )
        version = {
            "number": previous_version["number"] + 1,
            "folders": sorted(
                set(previous_version["folders"]) - set(stale_paths)
                | set(retained_files)
                | set(new_paths)
            ),
            "spec": asdict(self.spec),
            "notes": previous_version["notes"] | (notes or {}),
        }
        (self._versions / f"{version['number']:010d}.json").publish_text(
            json.dumps(version, indent=1)
        )

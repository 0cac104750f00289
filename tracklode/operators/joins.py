"""Join utilities that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    ifnull,
    lit,
    sequence,
)

from tracklode.functions.numbers import hash_bucket
from tracklode.sources.workspace import materialize

TILE_ROWS = 512

# Target rows per task. Sorting or grouping this many narrow rows takes about 100 MB.
TASK_ROWS = 500_000

# Holds each row's assigned task ID. Aggregations and windows whose keys include it need no shuffle.
TASK_COLUMN = "_task"

_MAX_PARTITIONS = 2**31 - 1


def _clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Drop the planner's guarantee that equal keys are co-located, without moving any data."""
    return rows.coalesce(_MAX_PARTITIONS)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits
    skewed keys across tasks. AQE skips skew handling when an aggregation before or after the join uses the
    join keys, so output partitioning is cleared on both inputs and on the result.

    With `null_safe`, null keys match each other.
    """
    rows = _clear_output_partitioning(rows)
    lookup_df = _clear_output_partitioning(lookup_df)
    if not null_safe:
        return _clear_output_partitioning(rows.join(lookup_df, list(keys), how))
    key_aliases = {key: f"_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return _clear_output_partitioning(
        rows.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
            *key_aliases.values()
        )
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Count the rows and return the number of tasks needed: either one, or at least one per core."""
    num_tasks = -(-rows.count() // TASK_ROWS)
    return (
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if num_tasks > 1
        else 1
    )


def assign_tasks(rows: DataFrame, num_tasks: int, *keys: str) -> DataFrame:
    """Hash-partition rows by key and store the task ID in `TASK_COLUMN`. Skip the shuffle for a single task."""
    if num_tasks == 1:
        return rows.withColumn(TASK_COLUMN, lit(0))
    return rows.withColumn(
        TASK_COLUMN, hash_bucket(num_tasks, *keys).cast("int")
    ).repartitionById(num_tasks, col(TASK_COLUMN))


def sized_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    apart: str | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Run an inner or left `lookup_join` with about `TASK_ROWS` rows per task.

    AQE sizes tasks by compressed bytes, which can put millions of rows in each join task and in any downstream
    sort or aggregation. This join sizes tasks by row count and salts skewed keys. Both inputs are read more than
    once; if `rows` is expensive to compute, pass a cheaper DataFrame with the same keys as `like` to count instead.

    `apart` optionally names a low-cardinality join key, such as a month, whose values get separate tasks.

    `together` optionally names columns to co-locate by, including at least one join key. Rows with equal values
    in them share a task, whose ID is returned in `TASK_COLUMN`, so they can be grouped without another shuffle.
    """
    like = rows if like is None else like
    num_tasks = estimate_task_count(like.select().union(lookup_df.select()))
    if num_tasks == 1:
        joined = lookup_join(rows, lookup_df, keys, how)
        return assign_tasks(joined, num_tasks, *together) if together else joined
    salt_columns = together or rows.columns
    partition_keys = [key for key in keys if key in salt_columns]
    salt_counts = like.groupBy(*partition_keys).agg(
        ceil(F.count("*") * 4 / TASK_ROWS).alias("_salt")
    )
    # At most four keys per task are large enough to need salting, which bounds the broadcast size.
    skewed_keys = broadcast(materialize(salt_counts.filter(col("_salt") > 1)))
    num_salts = ifnull("_salt", lit(1))
    task_id = hash_bucket(num_tasks, *partition_keys, "_salt")
    if apart:
        value_hashes, counts = zip(
            *like.select(apart)
            .union(lookup_df.select(apart))
            .groupBy(F.hash(apart))
            .count()
            .collect()
        )
        tasks_per_value = [-(-count * num_tasks // sum(counts)) for count in counts]
        value_index, num_tasks = array_position(
            lit(list(value_hashes)), F.hash(apart)
        ) - 1, sum(tasks_per_value)
        task_id = lit([0, *accumulate(tasks_per_value)])[value_index] + hash_bucket(
            lit(tasks_per_value)[value_index], *partition_keys, "_salt"
        )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(skewed_keys, partition_keys, "left").withColumn("_salt", salt)
        return salted.withColumn(TASK_COLUMN, task_id.cast("int")).repartitionById(
            num_tasks, col(TASK_COLUMN)
        )

    replicated_lookup = salt_and_repartition(
        lookup_df, explode(sequence(lit(0), num_salts - 1))
    ).hint("shuffle_hash")
    joined = (
        salt_and_repartition(rows, hash_bucket(num_salts, *salt_columns))
        .join(replicated_lookup, [*keys, "_salt", TASK_COLUMN], how)
        .drop("_salt")
    )
    return joined if together else joined.drop(TASK_COLUMN)


def _fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def prefilter_by_keys(
    existing: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter existing rows for a join with the batch, keeping at least those with a matching key.

    A small batch's keys are broadcast to filter rows during the scan, so the join need not shuffle the whole table.
    Filtering by a large batch would require that same shuffle, so the rows are returned unfiltered.
    """
    batch_keys = batch.select(*key)
    return (
        existing.join(batch_keys, list(key), "left_semi")
        if _fits_broadcast(batch_keys)
        else existing
    )


def filter_new_keys(
    batch: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in `existing`."""
    return batch.join(
        prefilter_by_keys(existing.select(*key), batch, key), list(key), "left_anti"
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Combine summaries with one row per key and different measures, in one shuffle.

    Equivalent to a null-safe full outer join. Returns a single row if `keys` is empty.
    """
    unioned = union_all(*summaries)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit partition count so AQE does not coalesce the small input."""
    spark = rows.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join whose keys may be skewed on both sides.

    The cost is dominated by the output size, which AQE does not account for. Each key's rows are
    therefore salted into tiles of about `tile_rows` rows per side, and the tiles are distributed across
    tasks. Both inputs are read more than once and must have no columns in common besides the join keys.
    """
    tagged_keys = union_all(
        left.select(*keys, lit(1).alias("_left")),
        right.select(*keys, lit(1).alias("_right")),
    )
    # Few keys need more than one tile, so their grid sizes can usually be broadcast.
    grid_sizes = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            *(
                ceil(F.count(side) / tile_rows).alias(side)
                for side in ("_left", "_right")
            )
        )
        .filter((col("_left") > 1) | (col("_right") > 1))
    )
    tile_keys = [*keys, "_left", "_right"]

    def assign_tiles(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        with_grid_size = (
            lookup_join(rows, grid_sizes, keys, "left")
            .fillna(1, [this_side, other_side])
            .filter(col(other_side) > 0)
        )
        salted = with_grid_size.withColumn(
            this_side, hash_bucket(greatest(this_side, lit(1)), *rows.columns)
        )
        return repartition_for_fanout(
            salted.withColumn(
                other_side, explode(sequence(lit(0), col(other_side) - 1))
            ),
            *tile_keys,
        )

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left").hint("merge"), tile_keys
    )
    return joined.drop("_left", "_right")

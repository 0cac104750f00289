"""Top-N selection and row numbering without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tracklode.functions.numbers import hash_bucket
from tracklode.sources.workspace import materialize

Order = Sequence[Column | str]


def _other_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key by `order_by`, keeping the entire row including nulls. Nulls sort first.

    Partial aggregation runs before the shuffle, so a skewed key shuffles only one row per task.
    """
    first_row = min_by(_other_columns(df, keys), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the last row per key by `order_by`. Otherwise behaves like `first_per_key`."""
    last_row = max_by(_other_columns(df, keys), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_row")).select(*keys, "_row.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, count: int
) -> DataFrame:
    """Return the top `count` rows per key, with a 1-based rank in `place`.

    When `count` is below `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark applies the
    limit in every task before the shuffle, so no task receives all rows of a large group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= count)


def top_rows(df: DataFrame, order_by: Order, count: int) -> DataFrame:
    """Return the top `count` rows, with a 1-based rank in `place`. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def with_unique_id(df: DataFrame, output_column: str) -> DataFrame:
    """Add a unique ID to each row, in arbitrary order. The result is materialized to keep the IDs stable."""
    return materialize(df.withColumn(output_column, monotonically_increasing_id()))


def number_rows(
    df: DataFrame, order_by: Order, output_column: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively in the given order.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. The partitions are materialized first, so task retries cannot change the numbering.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, which keeps both the global window and the broadcast small.
    partition_sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = partition_sizes.select(
        "_range", (preceding_count - col("first") + start).alias("_shift")
    )
    with_offsets = partitioned.join(broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )


def take_within_budget(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    cost_column: str,
    budget: int,
    num_salts: int = 1024,
    parts: str | None = None,
) -> DataFrame:
    """Return each key's leading rows whose cumulative cost is at most `budget`. Costs must be positive.

    Adds `place`, a 1-based rank, and `spent`, the total cost of the preceding rows. A row that starts over
    budget within a salt bucket also does so in the full group, so the buckets are pruned first.
    Each bucket keeps the row that crosses the budget, because it is needed to exclude all later rows.

    `parts` optionally names a column the input is already partitioned by. It replaces the salt and saves a shuffle.
    """

    def cumulative_window(*partition_by: Column | str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    bucket_window = cumulative_window(
        *keys, parts or hash_bucket(num_salts, *df.columns)
    )
    key_window = cumulative_window(*keys)
    candidates = df.withColumn(
        "spent", F.sum(cost_column).over(bucket_window) - col(cost_column)
    ).filter(col("spent") <= budget)
    ranked = candidates.withColumns(
        {
            "spent": F.sum(cost_column).over(key_window) - col(cost_column),
            "place": row_number().over(key_window),
        }
    )
    return ranked.filter(col("spent") + col(cost_column) <= budget)

"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    regexp_extract,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tracklode.functions.numbers import hash_bucket
from tracklode.operators.joins import lookup_join, repartition_for_fanout
from tracklode.operators.ranking import Order, top_n_per_key
from tracklode.sources.workspace import materialize

# Words are delimited by ASCII whitespace, matching the behavior of `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Copies of a row are distributed across tasks in blocks of roughly this size.
COPIES_PER_BLOCK = 4096

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def apply_row_udf(func: Callable, result_type: str, *columns: Column) -> Column:
    """Apply `func` to each row's values, which are sent to Python in Arrow batches and converted one row at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*arrays)],
            arrow_type,
        )

    return arrow_udf(apply, spark_type)(*columns)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since tokens use several times the memory of their text."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a `row` struct and add a compact join `key` that only identical rows share.

    Operators work on narrow rows and join the results back on this key, which also handles null and duplicate
    ids. The struct prevents name collisions between the caller's columns and the operator's.
    """
    row = col("row")
    content_hash = xxhash64(row["text"], to_json(row.dropFields("text")))
    key = struct(row["doc_id"].alias("doc_id"), content_hash.alias("content"))
    return docs.select(struct("*").alias("row")).select(key.alias("key"), "row")


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one arbitrary row per value of a struct column. Each task drops its duplicates before the shuffle."""
    # Structs read from Parquet have nullable fields. Matching that type exactly lets a join to them reuse this shuffle.
    nullable_key_df = df.withColumn(
        key_col, col(key_col).cast(dict(df.dtypes)[key_col])
    )
    return top_n_per_key(nullable_key_df, [key_col], [key_col], 1).drop("place")


def join_documents(docs: DataFrame, doc_refs: DataFrame) -> DataFrame:
    """Join each row of `doc_refs` to its document `row` on `key`. The texts are shuffled once."""
    return doc_refs.join(deduplicate_by_key(with_row_key(docs), "key"), "key")


def join_documents_salted(docs: DataFrame, doc_refs: DataFrame) -> DataFrame:
    """Join like `join_documents`, but handle arbitrary key skew among the distinct rows of `doc_refs`.

    Keys with more than `COPIES_PER_BLOCK` rows are salted, and the document is replicated once per salt.
    """
    doc_refs = materialize(doc_refs)
    num_salts = col("salts")
    salt_counts = doc_refs.groupBy("key").agg(
        ceil(F.count("*") / COPIES_PER_BLOCK).alias("salts")
    )
    hot_keys = materialize(salt_counts.where(num_salts > 1))
    if hot_keys.isEmpty():
        return join_documents(docs, doc_refs)
    unsalted = join_documents(
        docs, lookup_join(doc_refs, hot_keys, ["key"], "left_anti")
    )
    salted_refs = lookup_join(doc_refs, hot_keys, ["key"]).withColumn(
        "salt", hash_bucket(num_salts, *doc_refs.columns)
    )
    salted_docs = join_documents(docs, hot_keys).select(
        "key", "row", explode(sequence(lit(0), num_salts - 1)).alias("salt")
    )
    return unsalted.union(
        repartition_for_fanout(salted_refs, "key", "salt")
        .join(salted_docs, ["key", "salt"])
        .select(unsalted.columns)
    )


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row `count` times, adding a 0-based `copy` index. `count` must be positive, and `df` is read twice.

    The first block of copies stays in the row's partition, and the remaining blocks are distributed across tasks.
    """
    count, block_start = col("count"), col("copy")
    extra_block_starts = explode(
        sequence(lit(COPIES_PER_BLOCK), count - 1, lit(COPIES_PER_BLOCK))
    )
    extra_blocks = repartition_for_fanout(
        df.where(count > COPIES_PER_BLOCK).withColumn("copy", extra_block_starts),
        *df.columns,
        "copy"
    )
    blocks = df.withColumn("copy", lit(0)).union(extra_blocks)
    return blocks.withColumn(
        "copy",
        explode(
            sequence(block_start, least(block_start + COPIES_PER_BLOCK, count) - 1)
        ),
    )


def file_order(docs: DataFrame) -> list[Column]:
    """Return each row's Parquet part file number (`shard`) and row index (`shard_row`), or null if unavailable.

    Spark writes a sorted table in part file order, but may read the files back in any order.
    """
    shard = row_index = lit(None)
    with suppress(AnalysisException):
        metadata = docs.metadataColumn("_metadata")
        shard, row_index = (
            regexp_extract(metadata["file_name"], r"^part-(\d+)", 1),
            metadata["row_index"],
        )
    return [
        shard.try_cast("int").alias("shard"),
        row_index.cast("bigint").alias("shard_row"),
    ]


def aggregate_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the mean `label` per `doc_id`, ignoring null ids and labels other than 0 or 1."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(avg(label_col).alias("label"))


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as it has written its result."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` and immediately delete its shuffle files, which are no longer needed."""
    with dropping_shuffle_files(df.sparkSession):
        return materialize(df)


def with_offset(
    df: DataFrame, order: Order, size_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of the non-null `size_col` in the given order.

    Rows are range-partitioned, sorted and summed per partition, then offset by the total of all preceding
    partitions. The partitions are materialized first, so a task retry cannot move a row between them.
    """

    def add_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            sizes = batch[size_col].to_numpy().astype(np.int64)
            yield batch.append_column(
                output_col, pa.array(running_total + np.cumsum(sizes) - sizes)
            )
            running_total += sizes.sum()

    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local_offsets = sorted_df.mapInArrow(
        add_local_offsets, StructType([*df.schema]).add(output_col, "long")
    )
    partitioned_df = materialize(
        local_offsets.withColumn("_range", spark_partition_id())
    )
    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    partition_totals = partitioned_df.groupBy("_range").agg(
        F.sum(size_col).alias("total")
    )
    partition_offsets = partition_totals.select(
        "_range",
        (F.sum("total").over(Window.orderBy("_range")) - col("total")).alias("_shift"),
    )
    return partitioned_df.join(broadcast(partition_offsets), "_range").select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )

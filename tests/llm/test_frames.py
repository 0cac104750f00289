from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tracklode.llm.frames import (
    COPIES_PER_BLOCK,
    join_documents_salted,
    with_row_key,
    replicate_rows,
)

HOT_KEY_ROWS = 16 * COPIES_PER_BLOCK + 1


def max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"]
        for row in df.select(spark_partition_id().alias("n"))
        .groupBy("n")
        .count()
        .collect()
    )


def test_replicate_rows_numbers_copies_consecutively_and_avoids_skew(
    spark, many_partitions
):
    counts = [1, 2, COPIES_PER_BLOCK, COPIES_PER_BLOCK + 1, HOT_KEY_ROWS]
    replicated_df = replicate_rows(
        spark.range(1).select(explode(lit(counts)).alias("count"))
    )
    assert sorted(map(tuple, replicated_df.collect())) == [
        (count, copy) for count in counts for copy in range(count)
    ]
    assert max_partition_rows(replicated_df) < HOT_KEY_ROWS / 2


def test_salted_join_distributes_hot_key_across_partitions(spark, many_partitions):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    num_copies = when(col("key.doc_id") == 4, HOT_KEY_ROWS).otherwise(2)
    keys_df = (
        with_row_key(docs_df)
        .select("key")
        .distinct()
        .withColumn("turn", explode(sequence(lit(1), num_copies)))
    )
    joined_df = join_documents_salted(docs_df, keys_df)
    row_counts = Counter(
        {tuple(row): count for row, count in joined_df.groupBy("row").count().collect()}
    )
    assert row_counts == {
        row: HOT_KEY_ROWS if row[0] == 4 else 2
        for row in with_conflicting_columns(make_edge_case_documents())
    }
    assert max_partition_rows(joined_df) < HOT_KEY_ROWS / 2

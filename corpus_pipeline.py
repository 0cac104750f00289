"""Convert raw documents to token IDs: filter, deduplicate, pseudonymise, mix and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents` and
`labels` tables. Its output is written as Parquet and read back as the next stage's `docs`. Every stage
except the last preserves its input columns, regardless of their names. All stages accept nulls in any
column, duplicate rows and empty input.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py TABLES OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when, xxhash64

from tracklode.llm import bpe, curriculum, jobs, pii, quality_classifier, simhash
from tracklode.llm.frames import file_order, or_empty, materialize_and_clean_shuffle
from tracklode.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text."""
    return quality_classifier.filter_by_quality(
        docs, jobs.read_training_labels(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near duplicates, choosing the lowest ID."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates, preserving all rows and updating `n_chars` where the text changes."""
    packed_df = docs.select("text", struct("*").withField("text", lit("")).alias("row"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(size("pii") > 0, length).otherwise(col("row.n_chars"))
        )
    return (
        pii.replace_pii(packed_df, jobs.get_pii_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, then sort them into training order."""
    return curriculum.mix_documents(
        docs, curriculum.assign_schedules_round_robin(docs, jobs.SCHEDULES)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `source`, `ids`, `n_tokens` and `round_trip`.

    `round_trip` indicates whether the token IDs decode to the original text.

    Encoding shuffles the rows. To restore the training order, sort by `shard` and `shard_row`, which record
    each row's position in the previous stage's files. Both are null if `docs` was not read from files.
    """
    vocabulary = bpe.Vocabulary.load(jobs.get_tokenizer_path(jobs.BYTE_TOKENIZER))
    indexed_df = docs.select(
        "doc_id",
        "source",
        *file_order(docs),
        "text",
        xxhash64(or_empty("text")).alias("content")
    )
    decoded_df = bpe.encode(indexed_df, vocabulary, round_trip=True)
    checks = {
        "n_tokens": size("ids").cast("bigint"),
        "round_trip": xxhash64("text") == col("content"),
    }
    return decoded_df.withColumns(checks).drop("text", "content")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(get_session(), tables).write.parquet(output)

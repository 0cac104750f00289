"""End-to-end tests for the corpus pipeline. All email addresses are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.faults import force_partitions
from tests.llm.corpus import (
    LABEL_SCHEMA,
    create_documents_df,
    make_labelled_documents,
    make_edge_case_documents,
    table,
)
from tracklode.llm import jobs

pytestmark = pytest.mark.filterwarnings(f"ignore:Set {jobs.PII_KEY_SETTING}")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list[list[dict]]:
    """Run the pipeline and return the input rows followed by each stage's output rows, in file order."""
    data_dir = tmp_path_factory.mktemp("pipeline")
    examples, labels_df = make_labelled_documents(spark, 300)
    docs = [
        (n, text + " kim@example.org" * (n % 7 == 0), "abc"[n % 3])
        for n, text, _ in examples
    ]
    near_duplicates = [
        (n + 1000, text.replace(" ", "  ", 3), source) for n, text, source in docs[:50]
    ]
    input_df = create_documents_df(
        spark, docs + docs[:5] + near_duplicates + make_edge_case_documents()
    ).withColumn("pii", lit("mine"))
    input_df.withColumn("n_chars", length("text")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    stage_paths = [data_dir / "documents.parquet"]
    for name, stage in corpus_pipeline.STAGES:
        with force_partitions(spark, 3):
            stage(
                spark, spark.read.parquet(str(stage_paths[-1])), str(data_dir)
            ).write.parquet(str(data_dir / name))
        stage_paths.append(data_dir / name)
    return [
        pa.concat_tables(map(pq.read_table, sorted(path.glob("*.parquet")))).to_pylist()
        for path in stage_paths
    ]


def ids(rows: list[dict]) -> list[int]:
    """Return the IDs of the labelled documents and their duplicates."""
    return [row["doc_id"] for row in rows if row["doc_id"] in range(1000, 3000)]


def test_all_stages_except_last_preserve_input_columns(stages):
    assert all(
        list(rows[0]) == list(stages[0][0]) and rows[0]["pii"] == "mine"
        for rows in stages[:-1]
    )


def test_quality_filter_keeps_prose_and_drops_low_quality_and_empty_text(stages):
    assert all(doc_id % 5 for doc_id in ids(stages[1])) and all(
        row["text"].strip() for row in stages[1]
    )
    assert len(ids(stages[1])) > 0.97 * sum(doc_id % 5 > 0 for doc_id in ids(stages[0]))


def test_deduplication_keeps_lowest_id_per_group(stages):
    assert sorted(ids(stages[2])) == sorted(
        {doc_id % 1000 + 1000 for doc_id in ids(stages[1])}
    )


def test_email_surrogate_is_consistent_across_documents(stages):
    email_counts = [
        Counter(row["text"].split()[-1] for row in rows if "@" in row["text"])
        for rows in stages[2:4]
    ]
    assert (
        list(email_counts[0].values()) == list(email_counts[1].values())
        and "kim@example.org" not in email_counts[1]
    )
    assert len(stages[2]) == len(stages[3]) and all(
        row["n_chars"] == len(row["text"]) for row in stages[3]
    )


def test_source_mixing_upsamples_and_downsamples_documents(stages):
    assert max(Counter(ids(stages[4])).values()) in (2, 3) and set(
        ids(stages[4])
    ) < set(ids(stages[3]))


def test_token_ids_match_mixed_documents_in_training_order(stages):
    tokenizer = Tokenizer.from_file(str(jobs.get_tokenizer_path(jobs.BYTE_TOKENIZER)))
    encoded_rows = sorted(stages[5], key=lambda row: (row["shard"], row["shard_row"]))
    assert [row["ids"] for row in encoded_rows] == [
        tokenizer.encode(row["text"]).ids for row in stages[4]
    ]
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in encoded_rows
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, LABEL_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

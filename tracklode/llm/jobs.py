"""Ready-to-run corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality) and `pages` (page_id, url,
html). Jobs that write files take an `output_dir`, which defaults to a scratch directory that lasts as long
as the application. Tokenizer files are loaded from `tokenizer_dir`, falling back to $TOKENIZER_DIR.
"""

import os
import warnings
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    sha2,
    size,
    transform,
)

from tracklode.llm import (
    bpe,
    credentials,
    curriculum,
    fingerprints,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    token_files,
    warc,
)
from tracklode.sources.files import Folder
from tracklode.sources.workspace import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# All sources start with equal weights and diverge linearly, giving mean weights of 5, 2 and 1.
SCHEDULES = ((1, 9), (1, 3), (1, 1))

# Spark redacts settings with "secret" in their name from its logs.
PII_KEY_SETTING = "spark.tracklode.pii.secret"
_INSECURE_DEFAULT_KEY = "for trial runs only"


def read_table(spark: SparkSession, data_dir: Folder, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(folder, name)


def get_pii_key(spark: SparkSession) -> bytes:
    """Read the pseudonymisation key from the session config. If unset, warn and use an insecure default."""
    key = spark.conf.get(PII_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"Set {PII_KEY_SETTING}: with the public key, anyone can test a guess against a surrogate"
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def is_held_out() -> Column:
    """Return a predicate for the 25% of document ids held out from quality classifier training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: Folder) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def near_duplicate_groups(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each document's SimHash in hex, with the minimum id and the size of its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def bpe_round_trip(
    spark: SparkSession, data_dir: Folder, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality_classifier.score_quality(
        docs, read_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= quality_classifier.THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def archive_pages(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC archives and return each page's record metadata."""
    folder = output_dir or scratch_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.resolve_revisits(warc.read_archives(spark, folder, payloads=False))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "record_id",
    )


def export_tokens(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to seekable token files, then read back each document's offset, length and checksum."""
    folder = output_dir or scratch_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, folder, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, folder, packed=True).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Mix the documents into a training stream and report each one's sampled word count and stream positions."""
    docs = read_table(spark, data_dir, "documents")
    mix = curriculum.build_mix(
        docs.select("doc_id", "text", "source"),
        curriculum.assign_schedules_round_robin(docs, SCHEDULES),
    )
    audit = curriculum.audit_mix(mix)
    return audit.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
        "starts",
    )


def document_fingerprints(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each document's polynomial hash. Identical texts have the same hash."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", fingerprints.fingerprint("text").alias("fingerprint"))


def rule_verdicts(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each document's quality rule statistics, its anomaly score, and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents")
    results = quality_rules.apply_rules(docs, read_table(spark, data_dir, "labels"))
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly", "threshold"
    )


def secret_findings(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each document's credential spans as kind:start:end, with counts and a digest of the strong matches."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return credentials.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in credentials.STRONG_DETECTORS),
        sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def pseudonymous_documents(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return all documents with PII replaced by surrogates, along with the surrogates inserted."""
    return pii.replace_pii(read_table(spark, data_dir, "documents"), get_pii_key(spark))

"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *"key row head word words position piece whole fillers code count place label score counts size offset".split(),
    *"number names pattern edits kind parts capture payload target component _range a.b".split(),
)

_SYLLABLES = (
    "an ber co da el fi gor hu in ja ke lo mi nor ol pa qui ra sen tu ul ver wo".split()
)


def prose(chance: random.Random, words: int) -> str:
    """Generate sentences of random pseudowords."""
    tokens = [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 3)))
        for _ in range(words)
    ]
    return " ".join(
        word + chance.choice([""] * 12 + [",", ".", ".\n"]) for word in tokens
    ).capitalize()


def junk(chance: random.Random, words: int) -> str:
    """Generate low-quality text that is symbol-heavy, pipe-delimited or uppercase with exclamation marks."""
    tokens = prose(chance, words).split()
    variants = (
        " ".join(word + chance.choice("#$%*") * 3 for word in tokens),
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
    )
    return chance.choice(variants)


def make_edge_case_documents() -> list[tuple]:
    """Return edge cases: null, empty, blank, very long and mixed-script text, null and duplicate IDs, and duplicate rows."""
    rng = random.Random(0)
    duplicate_text = prose(rng, 120)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c ", None),
        (4, "One", "b"),
        (5, "two WORDS", "b"),
        (
            6,
            "Ärger ÄRGER ärger naïve é İstanbul ΟΔΟΣ 東京タワー 한글 🙂👩‍👩‍👧 a\xa0b c \x00\x1c\x85d",
            "é",
        ),
        (7, prose(rng, 40_000), "a"),
        (8, "x" * 5_000, "B"),
        (9, duplicate_text, "b"),
        (9, duplicate_text, "b"),
        (9, prose(rng, 70), "b"),
        (-10, duplicate_text.upper(), None),
        (None, duplicate_text, "a"),
        (None, prose(rng, 60), "a"),
        (2**62, "line\nline\n\n\n line\nline\r\n" * 20, "c"),
    ]


def table(spark: SparkSession, schema: pa.Schema, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows` and append `CONFLICTING_COLUMNS`, each filled with its own name."""
    return (
        table(spark, schema, rows)
        .coalesce(3)
        .select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def with_conflicting_columns(rows: list[tuple]) -> list[tuple]:
    """Append the `CONFLICTING_COLUMNS` values to each row to match the output of `create_documents_df`."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def make_labelled_documents(
    spark: SparkSession, num_docs: int, seed: int = 0
) -> tuple[list[tuple], DataFrame]:
    """Return documents with IDs starting at 1000, and labels for the odd IDs. Multiples of 5 get low-quality text."""
    rng = random.Random(seed)
    rows = [
        (n, (prose if n % 5 else junk)(rng, rng.randint(60, 400)), "s")
        for n in range(1000, 1000 + num_docs)
    ]
    return rows, table(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 5 > 0)) for doc_id, _, _ in rows if doc_id % 2],
    )

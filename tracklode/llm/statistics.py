"""Text statistics and the derived ratios used for quality scoring."""

import string
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tracklode.llm.frames import apply_row_udf, encode_utf8

SYMBOLS = "#*$%&|<>"

# Byte values that contribute to each count. Every UTF-8 character has exactly one byte outside the
# continuation range 0x80 to 0xBF. Non-ASCII characters are counted as letters.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_BYTE_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _UTF8_LEAD_BYTES,
    "n_symbols": SYMBOLS.encode(),
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".!?",
}
_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.int64,
)

COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "top_word_count",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_CLASSES,
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the `COUNT_FIELDS` computed over the full text. All counts are 0 for null text.

    `n_repeat_words` counts words covered by a word trigram that occurs at least twice.
    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `word_chars` counts the code points in words.
    """
    return apply_row_udf(
        _compute_counts,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_FIELDS)}>",
        encode_utf8(text),
    )


def ratios(counts: Column) -> dict[str, Column]:
    """Derive named quality measures from a `text_statistics` struct. Ratios with a zero denominator are 0."""
    return _compute_ratios(counts, F.log1p, lambda count: greatest(count, lit(1)))


def ratio_matrix(texts: pa.BinaryArray) -> np.ndarray:
    """Compute the same measures as `ratios` inside a task, as a NumPy matrix with one row per text."""
    counts = dict(
        zip(COUNT_FIELDS, np.array([_compute_counts(text.as_py()) for text in texts]).T)
    )
    return np.column_stack(
        list(
            _compute_ratios(
                counts, np.log1p, lambda count: np.maximum(count, 1)
            ).values()
        )
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_ratios(
    counts: Column | dict, log1p: Callable, at_least_one: Callable
) -> dict:
    def safe_divide(numerator: str, denominator: str) -> Column | np.ndarray:
        return counts[numerator] / at_least_one(counts[denominator])

    return {
        "length": log1p(counts["n_words"]),
        "line_length": log1p(safe_divide("n_words", "n_lines")),
        "word_length": log1p(safe_divide("word_chars", "n_words")),
        "variety": safe_divide("n_distinct_words", "n_words"),
        "top_word": safe_divide("top_word_count", "n_words"),
        "repeated_words": safe_divide("n_repeat_words", "n_words"),
        "repeated_lines": safe_divide("n_dup_lines", "n_lines"),
        "symbols": safe_divide("n_symbols", "word_chars"),
        "letters": safe_divide("n_letters", "word_chars"),
        "capitals": safe_divide("n_capitals", "word_chars"),
        "digits": safe_divide("n_digits", "word_chars"),
        "stops": safe_divide("n_stops", "word_chars"),
    }


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    frequencies = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = _CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    word_stats = (
        len(words),
        len(frequencies),
        max(frequencies.values(), default=0),
        _count_repeated_words(words),
    )
    return *word_stats, len(lines), len(lines) - len(set(lines)), *class_counts.tolist()


def _count_repeated_words(words: list[bytes]) -> int:
    first_seen = {}
    trigrams = zip(words, words[1:], words[2:])
    first_indices = np.fromiter(
        map(first_seen.setdefault, trigrams, range(len(words))), np.int64
    )
    if len(first_seen) == len(first_indices):
        return 0
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3, np.int8)))

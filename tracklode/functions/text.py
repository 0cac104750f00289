"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    collate,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    transform,
    trim,
)

# Contents of regex character classes. Java's built-in \w and \s match ASCII only.
WORD_CHARS = r"\p{L}\p{N}_"
WHITESPACE_CHARS = r"\p{Z}\t-\r\x1C-\x1F\x85"

UNKNOWN = "Unknown"


def lower_case(text: Column | str) -> Column:
    """Convert to lower case using Unicode rules, regardless of the system locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def clean_name(name: Column | str) -> Column:
    """Normalise a name into a matching key: lower case, word characters only, single spaces.

    Punctuation is removed without inserting a space, so 'QX/Zed (Live)!' becomes 'qxzed live'. Precomposed
    accents are preserved, combining marks and emoji are removed, and null becomes ''.
    """
    words = regexp_replace(
        lower_case(coalesce(name, lit(""))), f"[^{WORD_CHARS}{WHITESPACE_CHARS}]+", ""
    )
    return trim(regexp_replace(words, f"[{WHITESPACE_CHARS}]+", " "))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def split_genres(genres: Column | str) -> Column:
    """Split a comma-separated string into an array of distinct lower-case genres."""
    normalised = transform(split(genres, ","), lambda genre: lower_case(trim(genre)))
    return array_distinct(array_remove(normalised, ""))

"""Version label parsing and fuzzy matching keys for track titles."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    get,
    levenshtein,
    lit,
    overlay,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tracklode.functions.binding import evaluate_once
from tracklode.functions.text import WHITESPACE_CHARS

# Maps each version type to the keywords that identify it in brackets or after a dash.
VERSION_WORDS = {
    "remix": ("remix", "remixed", "mix", "dub", "rework", "sped up", "slowed"),
    "live": ("live", "unplugged"),
    "edit": ("edit", "extended"),
    "remaster": ("remaster", "remastered", "mono", "stereo"),
    "alternate": ("acoustic", "instrumental", "demo", "version"),
    "featuring": ("feat", "ft", "featuring"),
}

_SEPARATOR_CHARS = r"\-–—/\\|"
_NUMBER_PATTERN = r"\p{N}|^[ivx]+$"


def _build_label_pattern(keywords: tuple[str, ...]) -> str:
    """Build a regex matching a bracketed or delimited title segment that contains one of the keywords."""
    keyword = rf"\b(?:{'|'.join(keywords)})\b"
    bracket_text = r"[^()\[\]]*"
    segment_text = rf"[^{_SEPARATOR_CHARS}\t(\[]*"
    separator = (
        rf"(?:(?<=[{WHITESPACE_CHARS}])[{_SEPARATOR_CHARS}](?=[{WHITESPACE_CHARS}])|\t)"
    )
    return rf"(?i)[(\[]{bracket_text}{keyword}{bracket_text}[)\]]|{separator}{segment_text}{keyword}{segment_text}"


def strip_version_labels(title: Column) -> Column:
    """Remove version labels from a title. 'Live Wire' is unchanged; 'Wire - Live' has its suffix removed."""
    return regexp_replace(
        title, _build_label_pattern(sum(VERSION_WORDS.values(), ())), " "
    )


def version_kind(title: Column) -> Column:
    """Return the first version type in `VERSION_WORDS` that matches a label in the title, or null."""
    return coalesce(
        *(
            when(title.rlike(_build_label_pattern(words)), kind)
            for kind, words in VERSION_WORDS.items()
        )
    )


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each accented lower-case Latin or Greek letter to its base letter."""
    letters = (chr(code) for code in (*range(0xE0, 0x400), *range(0x1E00, 0x2000)))
    decompositions = {
        letter: unicodedata.normalize("NFD", letter)
        for letter in letters
        if letter.islower()
    }
    return {
        letter: chars[0] for letter, chars in decompositions.items() if len(chars) > 1
    }


def strip_accents(normalised_name: Column) -> Column:
    """Replace accented letters in a normalised name with their base letters."""
    accent_map = _build_accent_map()
    return translate(normalised_name, "".join(accent_map), "".join(accent_map.values()))


def hash_word_contexts(normalised_title: Column) -> Column:
    """Return each `word` of a normalised title with a `context` hash of its position and all other words."""
    words = split(normalised_title, " ")
    hashes = transform(words, lambda word, pos: xxhash64(pos, word))

    def build_contexts(title_hash: Column) -> Column:
        def build_word_context(word: Column, pos: Column) -> Column:
            context = xxhash64(pos, title_hash.bitwiseXOR(xxhash64(pos, word)))
            return struct(context.alias("context"), word.alias("word"))

        return transform(words, build_word_context)

    return evaluate_once(
        aggregate(hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)),
        build_contexts,
    )


def slips(word: Column) -> Column:
    """Hash the word and each of its single-character deletions. Words that are one edit apart share a hash."""
    positions = sequence(lit(1), F.length(word) + 1)
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(word, lit(""), pos, 1)))
    )


def typo_likelihood(a: Column, b: Column) -> Column:
    """Score how likely two distinct words are to differ by a typo, or return null if they are not one edit apart.

    Doubled letters, dropped inner vowels and adjacent transpositions rarely produce another valid word. Other
    edits often do, especially at the start of a word or in a short word. Numbers are never treated as typos.
    """
    in_order = F.length(a) <= F.length(b)
    shorter = when(in_order, a).otherwise(b)
    longer = when(in_order, b).otherwise(a)
    length = F.length(longer)

    def substr(word: Column, pos: Column, count: int = 1) -> Column:
        return F.substr(word, pos, lit(count))

    def score_edit(pos: Column) -> Column:
        one_edit = levenshtein(a, b, 1) == 1
        is_deletion = F.length(shorter) < length
        doubled = (
            one_edit
            & is_deletion
            & (pos > 1)
            & (substr(longer, pos) == substr(longer, pos - 1))
        )
        vowel_dropped = (
            one_edit & is_deletion & (pos < length) & substr(longer, pos).isin(*"aeiou")
        )
        transposed = overlay(longer, reverse(substr(longer, pos, 2)), pos) == shorter
        base_score = (
            when(doubled, 0.7)
            .when(vowel_dropped | transposed, 0.65)
            .when(one_edit, 0.25)
        )
        return base_score - when(pos == 1, 0.3).otherwise(0) - 0.5 / length

    mismatches = F.filter(
        sequence(lit(1), length), lambda pos: substr(a, pos) != substr(b, pos)
    )
    return when(
        ~a.rlike(_NUMBER_PATTERN) & ~b.rlike(_NUMBER_PATTERN),
        evaluate_once(get(mismatches, 0), score_edit),
    )

"""Detect leaked credentials, including multi-part credentials whose parts look harmless in isolation.

A credential is a secret paired with an identifier or an endpoint. Strong matches are always reported.
A username, host or high-entropy string is a weak match, and is reported only when there is a nearby
match with a complementary role in the same scope (a paragraph or a config file section).
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from tracklode.llm.frames import or_empty, apply_row_udf
from tracklode.operators.ranking import with_unique_id

# Maximum distance, in code points, between two parts of the same credential.
MAX_MATCH_DISTANCE = 200

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Maps each role to the roles it corroborates. A username next to a host is not a leak.
COMPLEMENTARY_ROLES = {
    SECRET: [IDENTIFIER, ENDPOINT],
    IDENTIFIER: [SECRET],
    ENDPOINT: [SECRET],
}


@dataclass(frozen=True)
class Detector:
    """Finds the span of `group` in each regex match that passes `accepts`. Skips texts containing none of the `hints`."""

    kind: str
    role: str
    pattern: str
    hints: tuple[str, ...] = ("",)
    group: int = 0
    accepts: Callable[[re.Match], bool] = bool

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        if any(hint in text for hint in self.hints):
            for match in filter(
                self.accepts, re.finditer(self.pattern, text, re.ASCII)
            ):
                yield match.span(self.group)


def _is_high_entropy(match: re.Match) -> bool:
    """Return whether the match has mixed case, a digit, and over 3.5 bits of Shannon entropy per character."""
    token = match[0]
    if not all(
        re.search(char_class, token) for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    ):
        return False
    return -sum(
        count * math.log2(count / len(token)) for count in Counter(token).values()
    ) > 3.5 * len(token)


def _build_setting_detector(kind: str, role: str, key_pattern: str) -> Detector:
    """Build a detector for values of keys matching `key_pattern`, ignoring placeholders like ${NAME}, <name> or ***."""
    pattern = rf"""(?i)(?<![a-z])(?:{key_pattern})["']? *[:=] *["']?([^\s"',;&$%<{{*][^\s"',;&]*)"""
    return Detector(kind, role, pattern, (":", "="), group=1)


STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hints=(":", "="),
        accepts=lambda match: len(match[2]) >= 6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
)

WEAK_DETECTORS = (
    Detector("user", IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@", hints=("://",), group=1),
    Detector(
        "passphrase",
        SECRET,
        r"://[^\s:/@]*:([^\s/@$%<{*][^\s/@]*)@",
        hints=("://",),
        group=1,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        r"://[^\s/@]+@([\w.-]*\w(?::\d+)?)",
        hints=("://",),
        group=1,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        r"(?i)(?:(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|smtps?|ldaps?|s3)://"
        r"|https?://(?=(?:api|auth|login|vault|s3)[.-]|[\w.-]+:\d))([\w.-]*\w(?::\d+)?)",
        hints=("://",),
        group=1,
    ),
    _build_setting_detector(
        "endpoint", ENDPOINT, "host(?:name)?|server|endpoint(?:_url)?"
    ),
    _build_setting_detector(
        "user",
        IDENTIFIER,
        "user(?:_?name)?|login|uid|(?:client|app|key)_?id|account(?:_?name|_?s?id)?",
    ),
    _build_setting_detector(
        "passphrase",
        SECRET,
        "pass(?:word|wd|phrase)?|pwd?|secret|(?:access|account|auth|private)_?key",
    ),
    Detector(
        "account",
        IDENTIFIER,
        r"(?:ASIA[A-Z0-9]{16}|LTAI[A-Za-z0-9]{12,20})\b",
        hints=("ASIA", "LTAI"),
    ),
    Detector(
        "opaque",
        SECRET,
        r"[\w+/-]{20,}={0,2}",
        hints=tuple("0123456789"),
        accepts=_is_high_entropy,
    ),
)

# A scope ends at a blank line, a [section] heading or a --- separator.
_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[^\]\n]*\][ \t\r]*\n|---)")

_MATCHES_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string, role: string, scope: int, strong: boolean>>"


def scan_secrets(docs: DataFrame, max_distance: int = MAX_MATCH_DISTANCE) -> DataFrame:
    """Return each row's `doc_id` and credential `spans`, an array of `kind`, `role`, `start`, `end` and `strong`.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then by detector order.
    Strong spans of different kinds may overlap; weak spans never overlap another span. Null and empty
    texts have no spans. Each row is scanned independently, regardless of its id, and other columns are ignored.
    The scan emits offsets rather than matched text, so no secret is written to a shuffle or scratch file.
    """
    scanned = docs.select(
        "doc_id",
        apply_row_udf(_find_matches, _MATCHES_SCHEMA, or_empty("text")).alias("parts"),
    )
    scanned = with_unique_id(scanned, "row")
    matches = scanned.select("row", inline("parts"))
    reported = matches.filter("strong").unionByName(
        _get_corroborated_matches(matches, max_distance)
    )
    sorted_spans = sort_array(
        collect_set(struct("start", "rank", "end", "kind", "role", "strong"))
    )
    spans = reported.groupBy("row").agg(
        transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
    )
    return scanned.join(spans, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _find_matches(text: str) -> list[tuple]:
    matches, matched_mask = [], bytearray(len(text))
    for rank, detector in enumerate(STRONG_DETECTORS + WEAK_DETECTORS):
        is_strong = rank < len(STRONG_DETECTORS)
        for start, end in detector.find(text):
            if is_strong or matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                matches.append(
                    (start, rank, end, detector.kind, detector.role, is_strong)
                )
    scope_boundaries = (
        [match.end() for match in _SCOPE_END.finditer(text)] if matches else []
    )
    return [
        (start, *rest, bisect_right(scope_boundaries, start), is_strong)
        for start, *rest, is_strong in matches
    ]


def _get_corroborated_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return weak matches that have a complementary match within `max_distance` in the same scope.

    Uses a binned range join with bins sized to `max_distance`, so the result may contain duplicates. Each bin
    keeps only its minimum start and maximum end, which is exact because a candidate's search window is
    wider than a bin. The cost is therefore linear in the number of matches, even in a dense scope.
    """
    start, end = col("start"), col("end")

    def explode_bins(lower: Column, upper: Column) -> Column:
        return explode(
            sequence(
                floor(lower / (max_distance + 1)), floor(upper / (max_distance + 1))
            )
        )

    role_map = create_map(
        *(lit(item) for entry in COMPLEMENTARY_ROLES.items() for item in entry)
    )
    join_keys = ["row", "scope", "role", "cell"]
    evidence = matches.withColumn("role", explode(role_map[col("role")])).withColumn(
        "cell", explode_bins(start, end)
    )
    bin_bounds = evidence.groupBy(*join_keys).agg(
        F.min(start).alias("first"), F.max(end).alias("last")
    )
    candidates = matches.filter(~col("strong")).withColumn(
        "cell", explode_bins(start - max_distance, end + max_distance)
    )
    is_in_range = (col("first") <= end + max_distance) & (
        col("last") >= start - max_distance
    )
    return (
        candidates.join(bin_bounds, join_keys)
        .filter(is_in_range)
        .select(*matches.columns)
    )

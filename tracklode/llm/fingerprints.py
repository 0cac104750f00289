"""Document fingerprinting with polynomial prefix hashes (Karp and Rabin, 1987).

Entry i of a prefix array is the hash of the first i code points. Any span's hash is the difference of two
entries, so spans of any length can be compared in constant time, and binary search finds the longest common
prefix. The arrays take 16 bytes per code point, so they are built on demand and never stored or
shuffled. The collision probability is about 1 in 2^64, but this does not hold for adversarial input.

All functions operate row by row on columns. Null texts are treated as empty, and offsets are 0-based code point indices.
"""

from bisect import bisect_left
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column

from tracklode.llm.frames import or_empty, apply_row_udf

# (prime, base) for two independent hashes. The primes are the largest below 2^32, so products fit in 64 bits.
_HASH_PARAMS = ((4_294_967_291, 2_654_435_761), (4_294_967_279, 2_246_822_519))

_COMPARISON_SCHEMA = "struct<fingerprint: string, common_prefix: bigint, common_suffix: bigint, likeness: double>"

# Cached powers of each base, keyed by prime and extended on demand.
_POWERS_CACHE: dict[int, np.ndarray] = {}


class PrefixHashes:
    """Prefix hash arrays for a single text."""

    def __init__(self, text: str):
        self.length = len(text)
        # Add 1 so that U+0000 does not hash to the same value as the empty string.
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint64(1)
        self._arrays = []
        for prime, base in _HASH_PARAMS:
            powers = _get_powers(prime, base, self.length + 1)
            prefix_sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(code_points * powers[: self.length] % prime, out=prefix_sums[1:])
            self._arrays.append((prime, powers.item, (prefix_sums % prime).item))

    def fingerprint(self) -> str:
        """Return the length and both hashes of the full text as 24 hex digits."""
        return f"{self.length:08x}" + "".join(
            f"{prefix(self.length):08x}" for _, _, prefix in self._arrays
        )

    def span_equals(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether `length` code points match at the given offsets. Out-of-bounds spans never match."""
        if not (
            0 <= start <= start + length <= self.length
            and 0 <= other_start <= other.length - length
        ):
            return False
        for (prime, power, prefix), (_, other_power, other_prefix) in zip(
            self._arrays, other._arrays
        ):
            # A span's hash is scaled by base^start, so cross-multiply to align the exponents.
            span_hash = (prefix(start + length) - prefix(start)) * other_power(
                other_start
            )
            other_span_hash = (
                other_prefix(other_start + length) - other_prefix(other_start)
            ) * power(start)
            if (span_hash - other_span_hash) % prime:
                return False
        return True

    def extension(self, start: int, other: "PrefixHashes", other_start: int) -> int:
        """Return the length, in code points, of the longest common extension from the given offsets."""
        lengths = range(1, min(self.length - start, other.length - other_start) + 1)
        return bisect_left(
            lengths,
            True,
            key=lambda n: not self.span_equals(start, other, other_start, n),
        )

    def compare(self, other: "PrefixHashes") -> tuple[str, int, int, float]:
        """Return `other`'s fingerprint, the non-overlapping common prefix and suffix lengths, and the fraction they cover."""

        def suffixes_differ(length: int) -> bool:
            return not self.span_equals(
                self.length - length, other, other.length - length, length
            )

        prefix_len = self.extension(0, other, 0)
        suffix_len = bisect_left(
            range(1, min(self.length, other.length) - prefix_len + 1),
            True,
            key=suffixes_differ,
        )
        max_len = max(self.length, other.length)
        return (
            other.fingerprint(),
            prefix_len,
            suffix_len,
            (prefix_len + suffix_len) / max_len if max_len else 1.0,
        )


def fingerprint(text: Column | str) -> Column:
    """Return a fingerprint string that is identical for equal texts and stable across runs."""
    return apply_row_udf(
        lambda value: PrefixHashes(value).fingerprint(), "string", or_empty(text)
    )


def spans_equal(left: Column | str, right: Column | str, spans: Column) -> Column:
    """Return whether the texts match at each [left offset, right offset, length] in `spans`.

    An out-of-bounds span returns false. A span that is null or contains a null returns null.
    """

    def compare_span(
        left_hashes: PrefixHashes,
        right_hashes: PrefixHashes,
        left_start: int,
        right_start: int,
        length: int,
    ) -> bool:
        return left_hashes.span_equals(left_start, right_hashes, right_start, length)

    return apply_row_udf(
        partial(_evaluate_queries, compare_span),
        "array<boolean>",
        or_empty(left),
        or_empty(right),
        spans,
    )


def common_extensions(
    left: Column | str, right: Column | str, offsets: Column
) -> Column:
    """Return the longest common extension, in code points, for each [left offset, right offset] in `offsets`.

    An out-of-bounds offset returns 0. A pair that is null or contains a null returns null.
    """

    def get_extension(
        left_hashes: PrefixHashes,
        right_hashes: PrefixHashes,
        left_start: int,
        right_start: int,
    ) -> int:
        return left_hashes.extension(left_start, right_hashes, right_start)

    return apply_row_udf(
        partial(_evaluate_queries, get_extension),
        "array<bigint>",
        or_empty(left),
        or_empty(right),
        offsets,
    )


def compare_texts(text: Column | str, **others: Column | str) -> Column:
    """Return a struct with the `fingerprint` of `text` and one comparison field per keyword argument.

    Each comparison has the other text's `fingerprint`, the lengths of the non-overlapping `common_prefix` and
    `common_suffix`, which enclose all differences, and `likeness`, the fraction of the longer text that
    the two cover. Equal texts have a likeness of 1, even if they are empty.
    """

    def compare_row(value: str, *other_values: str) -> tuple:
        hashes = PrefixHashes(value)
        return hashes.fingerprint(), *(
            hashes.compare(PrefixHashes(other)) for other in other_values
        )

    fields = ", ".join(
        ["fingerprint: string", *(f"`{name}`: {_COMPARISON_SCHEMA}" for name in others)]
    )
    return apply_row_udf(
        compare_row,
        f"struct<{fields}>",
        or_empty(text),
        *map(or_empty, others.values()),
    )


def _get_powers(prime: int, base: int, count: int) -> np.ndarray:
    powers = _POWERS_CACHE.get(prime, np.ones(1, np.uint64))
    while len(powers) < count:
        powers = _POWERS_CACHE[prime] = np.concatenate(
            [powers, powers * np.uint64(pow(base, len(powers), prime)) % prime]
        )
    return powers


def _evaluate_queries(
    answer: Callable, left: str, right: str, questions: list | None
) -> list | None:
    if questions is None:
        return None
    left_hashes = PrefixHashes(left)
    right_hashes = PrefixHashes(right)
    return [
        (
            None
            if query is None or None in query
            else answer(left_hashes, right_hashes, *query)
        )
        for query in questions
    ]

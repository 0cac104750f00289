from os.path import commonprefix

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import concat_ws, expr, lit

from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tracklode.llm import fingerprints
from tracklode.llm.fingerprints import PrefixHashes

TEXTS = st.text("a\0é🙂", max_size=12)
OFFSETS = st.integers(-1, 13)


@given(TEXTS, TEXTS, OFFSETS, OFFSETS, OFFSETS)
def test_span_equals_matches_substring_comparison(
    left, right, left_start, right_start, length
):
    in_bounds = (
        min(left_start, right_start, length) >= 0
        and left_start + length <= len(left)
        and right_start + length <= len(right)
    )
    expected = in_bounds and left[left_start:][:length] == right[right_start:][:length]
    assert (
        PrefixHashes(left).span_equals(
            left_start, PrefixHashes(right), right_start, length
        )
        == expected
    )


@given(TEXTS, TEXTS, TEXTS, TEXTS, TEXTS)
def test_longest_common_extension_stops_at_first_mismatch(
    left_prefix, right_prefix, shared, left_suffix, right_suffix
):
    left = PrefixHashes(left_prefix + shared + left_suffix)
    right = PrefixHashes(right_prefix + shared + right_suffix)
    assert left.extension(len(left_prefix), right, len(right_prefix)) == len(
        shared + commonprefix([left_suffix, right_suffix])
    )


@given(TEXTS, TEXTS)
def test_compare_returns_common_prefix_suffix_and_similarity(left, right):
    fingerprint, prefix_len, suffix_len, similarity = PrefixHashes(left).compare(
        PrefixHashes(right)
    )
    assert prefix_len == len(commonprefix([left, right]))
    assert suffix_len == len(
        commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])
    )
    assert 0 <= similarity <= 1
    assert (
        (similarity == 1)
        == (fingerprint == PrefixHashes(left).fingerprint())
        == (left == right)
    )


def test_thue_morse_strings_do_not_cause_overflow_hash_collision():
    bits = [bin(number).count("1") % 2 for number in range(1 << 13)]
    left, right = ("".join(letters[bit] for bit in bits) for letters in ("ab", "ba"))
    assert PrefixHashes(left).fingerprint() != PrefixHashes(right).fingerprint()


def test_compare_locates_single_edit_in_long_text():
    text = "\U0010ffff" * 2_000_000
    edited_text = text[:1_234_567] + "x" + text[1_234_568:]
    assert PrefixHashes(text).compare(PrefixHashes(edited_text))[1:3] == (
        1_234_567,
        765_432,
    )


def test_fingerprint_and_compare_handle_edge_case_rows(spark):
    docs = make_edge_case_documents()
    comparison = fingerprints.compare_texts(
        "text", longer=concat_ws("", "text", lit("!"))
    )
    result_df = create_documents_df(spark, docs).select(
        "doc_id",
        fingerprints.fingerprint("text"),
        comparison["fingerprint"],
        comparison["longer"]["likeness"],
    )
    texts = [(doc_id, text or "") for doc_id, text, _ in docs]
    assert_rows_equal(
        result_df,
        [
            (n, *[PrefixHashes(text).fingerprint()] * 2, len(text) / (len(text) + 1))
            for n, text in texts
        ],
    )


def test_supports_multiple_span_and_extension_queries_per_row(spark):
    spans = expr(
        "array(array(0, 2, 3), array(0, 2, 4), array(0, 0, 0), array(9, 0, 1), array(0, null, 1), null)"
    )
    offsets = expr("array(array(0, 2), array(1, 1), array(-1, 0))")
    result_df = create_documents_df(
        spark, [(1, "abcd", "xxabcx"), (2, None, None)]
    ).select(
        fingerprints.spans_equal("text", "source", spans),
        fingerprints.common_extensions("text", "source", offsets),
    )
    expected = [
        ([True, False, True, False, None, None], [3, 0, 0]),
        ([False, False, True, False, None, None], [0] * 3),
    ]
    assert_rows_equal(result_df, expected)


def test_fingerprint_handles_empty_input(spark):
    assert (
        rows(create_documents_df(spark, []).select(fingerprints.fingerprint("text")))
        == []
    )

import unicodedata
from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, split, struct

from tests.samples import create_df
from tracklode.functions import dates, titles
from tracklode.functions.text import clean_name, split_genres


def evaluate_function(spark, function, values, data_type="string") -> dict:
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(input_df.select("value", function(col("value"))).collect())


def assert_function_results(
    spark, function, expected: dict, data_type="string"
) -> None:
    assert evaluate_function(spark, function, expected, data_type) == expected


def test_clean_name(spark):
    expected = {
        None: "",
        "!!!": "",
        "Don't Stop (Remix) - 2013": "dont stop remix 2013",
        "QX/Zed": "qxzed",
        "a_b": "a_b",
        "Zoé": "zoé",
        "Zoe\u0301": "zoe",
        " a\u00a0\x1f\x85b\t": "a b",
        "東京 Run": "東京 run",
        "x²": "x²",
        "Go 🔥 Go": "go go",
        "İZ": "iz",
        "ΟΔΟΣ": "οδος",
    }
    assert_function_results(spark, clean_name, expected)


# Restrict to characters defined in Unicode 3.2 so that Python and every JVM classify them identically.
_STABLE_UNICODE_CHARS = st.characters(codec="utf-8", max_codepoint=0x30FF).filter(
    lambda character: unicodedata.ucd_3_2_0.category(character)
    == unicodedata.category(character)
    != "Cn"
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(_STABLE_UNICODE_CHARS), min_size=20))
def test_clean_name_follows_unicode_and_is_idempotent(spark, names):
    def reference_clean_name(name: str) -> str:
        return " ".join(
            "".join(
                c for c in name.lower() if c.isalnum() or c.isspace() or c == "_"
            ).split()
        )

    expected = {name: reference_clean_name(name) for name in names}
    assert_function_results(spark, clean_name, expected)
    assert_function_results(spark, lambda name: clean_name(clean_name(name)), expected)


def test_release_dates(spark):
    expected = {
        "2013": (2013, date(2013, 1, 1), "year"),
        "2013-05": (2013, date(2013, 5, 1), "month"),
        "2013-05-15": (2013, date(2013, 5, 15), "day"),
        "0000": (0, None, None),
        **dict.fromkeys(
            ["2013-13-45", "2013-02-29", "2013-5-7", "2013/06/02", "2013\n"],
            (2013, None, None),
        ),
        **dict.fromkeys(
            [None, "", "201", "abcd", "20.1", " 2013", "-201"], (None, None, None)
        ),
    }
    parsers = (dates.release_year, dates.release_date, dates.release_precision)
    assert_function_results(
        spark, lambda text: struct(*(parse(text) for parse in parsers)), expected
    )


def test_utc_time_accepts_only_iso_8601_utc_format(spark):
    invalid_inputs = [
        "2025-02-30T00:00:00Z",
        "2025-03-09T24:00:00Z",
        "2025-03-09T02:30:00",
        "2025-03-09",
        "",
        None,
    ]
    assert_function_results(
        spark,
        dates.utc_time,
        {
            "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_floor_time_ignores_dst_and_handles_pre_epoch_timestamps(spark):
    expected = {
        datetime(2025, 3, 9, 2, 59, 59, 999_999): datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 0, 0, 1): datetime(1969, 12, 31, 23),
    }
    assert_function_results(
        spark,
        lambda ts: dates.floor_time(ts, timedelta(hours=1)),
        expected,
        "timestamp_ntz",
    )


def test_split_genres(spark):
    assert_function_results(
        spark,
        split_genres,
        {" Pop , pop,,Slab Rap": ["pop", "slab rap"], " , ": [], None: None},
    )


def test_version_labels_match_only_in_brackets_or_after_separator(spark):
    expected = {
        "Wire (Remix)": ("wire", "remix"),
        "Wire - Live at the Pier": ("wire", "live"),
        "WIRE -  2019  EDIT! - Edit": ("wire", "edit"),
        "Wire - Edit [Club Mix]": ("wire", "remix"),
        "Wire (feat. B) - Part Two": ("wire part two", "featuring"),
        "Live Wire": ("live wire", None),
        "Wire (Alive)": ("wire alive", None),
        "Re-Edit": ("reedit", None),
        None: ("", None),
    }
    assert_function_results(
        spark,
        lambda title: struct(
            clean_name(titles.strip_version_labels(title)), titles.version_kind(title)
        ),
        expected,
    )


def test_words_one_edit_apart_share_blocking_key(spark):
    typos = ["runer", "runnner", "runnre", "runnar"]
    non_matches = ["rune", "winner"]
    keys = evaluate_function(spark, titles.slips, ["runner", *typos, *non_matches])
    assert [
        word for word in typos + non_matches if set(keys[word]) & set(keys["runner"])
    ] == typos


def test_hash_word_contexts_includes_every_title_word(spark):
    expected = {"go on 2": ["go", "on", "2"], "runner": ["runner"]}
    assert_function_results(
        spark, lambda title: titles.hash_word_contexts(title)["word"], expected
    )


def test_typo_likelihood_is_higher_for_edits_that_rarely_form_valid_words(spark):
    ranked_pairs = [
        "runer runner",
        "runnre runner",
        "runer runter",
        "runner runter",
        "runner gunner",
    ]
    non_typo_pairs = ["earth heart", "2019 2091", "ii iii"]

    def score_pair(pair):
        return titles.typo_likelihood(split(pair, " ")[0], split(pair, " ")[1])

    scores = evaluate_function(spark, score_pair, ranked_pairs + non_typo_pairs)
    assert all(
        scores[pair] > scores[next_pair] - 1e-9
        for pair, next_pair in zip(ranked_pairs, ranked_pairs[1:])
    )
    assert [scores[pair] for pair in non_typo_pairs] == [None] * 3

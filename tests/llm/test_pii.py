"""Tests for PII replacement. All names, addresses and numbers are synthetic or published test values."""

import hmac
import ipaddress
import re
import string
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.compare import run_query, rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tracklode.llm import jobs, pii
from tracklode.llm.person_names import GIVEN_NAMES, build_given_name_mapping

KEY = b"test key"

TEXTS = {
    "email": "Write to Sam.Poe7@example.org, SAM.POE7@EXAMPLE.ORG or sam.poe8@example.org.",
    "foreign email": "пишите почта@пример.рф",
    "unspaced": "请联系sam.poe7@example.org谢谢",
    "card": "4111 1111 1111 1111 is 4111-1111-1111-1111 is 4111111111111111, not 378282246310005",
    "phone": "+1 (212) 555-0142 or 212.555.0142 or +44 20 7946 0958",
    "social security": "no. 078-05-1120",
    "addresses": "192.0.2.17 192.000.002.017 192.0.2.18. 2001:db8::1 2001:DB8:0:0:0:0:0:1",
    "iban": "DE89 3704 0044 0532 0130 00 or DE89370400440532013000",
    "names": "Dr. Mary Quillfeather met John Quillfeather and Mr Ashgrove. Mary told QUILLFEATHER about Maryland.",
    "names again": "John Ashgrove",
    "many names": "Mr Ashgrove: "
    + ", ".join(GIVEN_NAMES["Latin", "male"].split())
    + " and John Ashgrove",
    "long names": "Mr. J. R. Thornquist, Mrs Zelda Brackenby, Mary Ondine Fenwhistle and Hans van der Loomis left.",
    "russian": "Иван Тестов и Ольга Тестова",
    "greek": "Ελένη Δοκιμάκη",
    "birth dates": "born 1984-03-25; DOB: 03/25/1984; geboren am 25.03.1984; Born on March 25, 1984; born 1984-03-26",
    "streets": "12 Elm Hollow Street; 12 Elm Hollow St; Lindenstraße 7a; 3, rue des Lilas; Calle de la Nube 40",
    "documents": "Passport no. X1234567, passport: X1234567, patient ID 0098712",
    "unusual ip": "127.204.9.12 0.8.7.6 255.4.3.2",
    "not personal": "Built 1984-03-25, stubborn 03/25/1984, born 1984-02-30, order X1234567, 12 Angry Men, 255.255.0.0",
    "harmless": "Version 1.2.3.4.5 of 2024-01-02 at 10:15:30, 4111111111111112, 999.1.1.1, 127.0.0.1, std::map, Mary.",
}


def replace_pii_in_texts(spark, texts: list[str], key: bytes = KEY) -> list[str]:
    replaced_df = pii.replace_pii(
        create_documents_df(spark, list(enumerate(texts))), key
    )
    return [text for _, text in sorted(replaced_df.select("doc_id", "text").collect())]


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, str]:
    return dict(zip(TEXTS, replace_pii_in_texts(spark, list(TEXTS.values()))))


@pytest.mark.parametrize(
    "name",
    ["email", "card", "phone", "social security", "iban", "streets", "documents"],
)
def test_surrogates_preserve_format(replaced, name):
    assert shape(replaced[name]) == shape(TEXTS[name]) and replaced[name] != TEXTS[name]


def test_only_equivalent_emails_share_a_surrogate(replaced):
    mixed_case, uppercase, other_email = re.findall(r"\S+@\w+\.\w+", replaced["email"])
    assert (
        mixed_case.lower() == uppercase.lower() != other_email
        and "poe" not in replaced["email"].lower()
    )
    assert re.fullmatch(r"пишите [а-я]{5}@[а-я]{6}\.рф", replaced["foreign email"])
    assert replaced["unspaced"] == f"请联系{mixed_case.lower()}谢谢"


def test_card_and_iban_surrogates_have_valid_check_digits(replaced):
    *variants, other_card = re.findall(
        r"\d{15,}", re.sub(r"(?<=\d)[ -](?=\d)", "", replaced["card"])
    )
    assert len(variants) == 3 and len(set(variants)) == 1
    assert (
        (variants[0][:2], other_card[:2]) == ("41", "37")
        and passes_luhn(variants[0])
        and passes_luhn(other_card)
    )
    spaced, compact = replaced["iban"].split(" or ")
    assert spaced.replace(" ", "") == compact
    assert (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def test_phone_surrogate_is_consistent_with_or_without_country_code(replaced):
    us_international, us_national, uk_number = (
        re.sub(r"\D", "", number) for number in replaced["phone"].split(" or ")
    )
    assert (
        us_international == "1" + us_national
        and us_national != "2125550142"
        and uk_number.startswith("44")
    )


def test_ip_surrogates_are_valid_and_distinct(replaced):
    ipv4, padded_ipv4, other_ipv4, ipv6, expanded_ipv6 = (
        ipaddress.ip_address(word.rstrip(".")) for word in replaced["addresses"].split()
    )
    assert (
        ipv4 == padded_ipv4 != other_ipv4
        and ipv6 == expanded_ipv6
        and "192.0.2.1" not in replaced["addresses"]
    )


def test_name_surrogates_preserve_gender_shared_surnames_and_coreference(replaced):
    pattern = (
        r"Dr\. (\w+) (\w+) met (\w+) \2 and Mr (\w+)\. \1 told (\w+) about Maryland\."
    )
    female_name, surname, male_name, other_surname, uppercase_surname = re.fullmatch(
        pattern, replaced["names"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"].split()
        and male_name in GIVEN_NAMES["Latin", "male"].split()
    )
    assert not {female_name, surname, male_name, other_surname} & set(
        re.findall(r"\w+", TEXTS["names"])
    )
    assert (
        uppercase_surname == surname.upper()
        and surname.istitle()
        and replaced["names again"] == f"{male_name} {other_surname}"
    )


def test_replaces_surnames_after_initials_particles_and_unlisted_given_names(replaced):
    pattern = r"Mr\. J\. R\. (\w+), Mrs (\w+) (\w+), (\w+) (\w+) (\w+) and (\w+) van der (\w+) left\."
    before, after = (
        set(re.fullmatch(pattern, texts["long names"]).groups())
        for texts in (TEXTS, replaced)
    )
    assert len(after) == len(before) and not after & before


def test_given_name_surrogates_do_not_collide_within_document(replaced):
    given_names = re.fullmatch(r"Mr \w+: (.*) and \w+ \w+", replaced["many names"])[
        1
    ].split(", ")
    assert sorted(given_names) == sorted(GIVEN_NAMES["Latin", "male"].split())


def test_name_surrogates_preserve_script_and_gendered_suffix(replaced):
    male_name, _, female_name = re.fullmatch(
        r"(\w+) ([А-Я][а-я]{3})ов и (\w+) \2ова", replaced["russian"]
    ).groups()
    assert (
        male_name in GIVEN_NAMES["Cyrillic", "male"].split()
        and female_name in GIVEN_NAMES["Cyrillic", "female"].split()
    )
    assert (
        re.fullmatch(r"(\w+) [Α-Ω][α-ω]+η", replaced["greek"])[1]
        in GIVEN_NAMES["Greek", "female"].split()
    )
    assert "Тест" not in replaced["russian"] and "Δοκιμ" not in replaced["greek"]


def test_birth_date_surrogate_is_consistent_across_formats(replaced):
    formats = (
        "born %Y-%m-%d",
        "DOB: %m/%d/%Y",
        "geboren am %d.%m.%Y",
        "Born on %B %d, %Y",
        "born %Y-%m-%d",
    )
    *variants, other_date = map(
        datetime.strptime, replaced["birth dates"].split("; "), formats
    )
    assert len(set(variants)) == 1 and variants[0] not in (
        datetime(1984, 3, 25),
        other_date,
    )


def test_birth_dates_are_permuted_within_year_without_fixed_points(spark):
    birth_dates = [
        f"born {date(2000, 1, 1) + timedelta(offset)}" for offset in range(366)
    ]
    surrogates = replace_pii_in_texts(spark, birth_dates)
    assert sorted(surrogates) == birth_dates and all(
        original != surrogate for original, surrogate in zip(birth_dates, surrogates)
    )


def test_address_surrogates_preserve_street_type(replaced):
    pattern = r"([1-9]\d \w+ \w+) Street; \1 St; \w+straße [1-9]\w; [1-9], rue des \w+; Calle de la \w+ [1-9]\d"
    assert re.fullmatch(pattern, replaced["streets"])
    assert not re.search("Elm|Hollow|Linden|Lilas|Nube", replaced["streets"])


def test_id_numbers_are_detected_by_preceding_keywords(replaced):
    match = re.fullmatch(
        r"Passport no\. (\w+), passport: \1, patient ID (\d+)", replaced["documents"]
    )
    assert not {"X1234567", "0098712"} & set(match.groups())


def test_replaces_unusual_ip_addresses(replaced):
    assert not set(replaced["unusual ip"].split()) & set(TEXTS["unusual ip"].split())


@pytest.mark.parametrize("name", ["harmless", "not personal"])
def test_non_pii_text_is_unchanged(replaced, name):
    assert replaced[name] == TEXTS[name]


def test_surrogates_are_deterministic_per_key(spark, replaced):
    assert (
        replace_pii_in_texts(spark, [TEXTS["card"]])
        == [replaced["card"]]
        != replace_pii_in_texts(spark, [TEXTS["card"]], b"other")
    )


@pytest.mark.parametrize("key", [KEY, KEY * 20])
def test_hmac_sha256_matches_standard_library(spark, key):
    (actual,) = spark.range(1).select(pii.hmac_sha256(key, lit("é"))).first()
    assert actual == hmac.digest(key, "é".encode(), "sha256").hex()


def test_given_names_are_permuted_without_fixed_points():
    mapping = build_given_name_mapping(GIVEN_NAMES, KEY)
    assert sorted(mapping) == sorted(mapping.values()) and all(
        name != surrogate for name, surrogate in mapping.items()
    )


def test_surrogates_remain_unique_when_format_space_is_exhausted(spark):
    names = [
        f"Mr {first}{second}"
        for first, second in product(string.ascii_uppercase, "aeiou")
    ]
    surrogates = replace_pii_in_texts(spark, names + names)
    assert surrogates[: len(names)] == surrogates[len(names) :]
    assert len(set(surrogates) - set(names)) == len(names)


def test_replace_pii_preserves_columns_for_edge_case_rows(spark, replaced):
    long_text = "word " * 200_000
    pii_rows = [(None, TEXTS["social security"], None)] * 2 + [
        (9, long_text + TEXTS["social security"], "b")
    ]
    expected_pii = [("social_security", replaced["social security"][-11:])]
    replaced_rows = [
        (n, text.replace(TEXTS["social security"], replaced["social security"]), s)
        for n, text, s in pii_rows
    ]
    result_df = pii.replace_pii(
        create_documents_df(spark, make_edge_case_documents() + pii_rows).withColumn(
            "pii", lit(0)
        ),
        KEY,
    )
    assert sorted(
        ((*row[:-1], list(map(tuple, row.pii))) for row in result_df.collect()),
        key=repr,
    ) == sorted(
        [(*row, []) for row in with_conflicting_columns(make_edge_case_documents())]
        + [(*row, expected_pii) for row in with_conflicting_columns(replaced_rows)],
        key=repr,
    )


def test_job_replaces_pii_and_preserves_other_text_without_python_udfs(spark, typical):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    with pytest.warns(UserWarning, match=jobs.PII_KEY_SETTING):
        result_df = jobs.pseudonymous_documents(spark, typical)
    before = dict(run_query(typical, "SELECT doc_id, text FROM documents"))
    after = {n: t for n, t, *_ in result_df.collect()}
    assert before.keys() == after.keys()
    assert all(
        re.sub(pii_pattern, "", before[doc_id])
        == re.sub(pii_pattern, "", after[doc_id])
        for doc_id in before
    )
    unchanged = set(re.findall(pii_pattern, " ".join(before.values()))) & set(
        re.findall(pii_pattern, " ".join(after.values()))
    )
    assert all(value.isdigit() and not passes_luhn(value) for value in unchanged)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_replace_pii_handles_empty_input(spark):
    assert rows(pii.replace_pii(create_documents_df(spark, []), KEY)) == []

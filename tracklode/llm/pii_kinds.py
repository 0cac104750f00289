"""Spark SQL expressions to detect, normalise, generate and format each kind of PII."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_format,
    date_sub,
    format_string,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trunc,
    try_to_date,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tracklode.functions.binding import evaluate_once
from tracklode.llm.person_names import SURNAME_ENDING

DIGITS = "0123456789"

# Pairs of (character class, replacement alphabet). The first matching class is used.
REPLACEMENT_ALPHABETS = (
    (r"\p{N}", DIGITS),
    (r"[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    (r"[αεηιουωάέήίόύώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "ابتجحدرزسعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטילמנסעקרשת"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवसह"),
    (r"\p{IsArmenian}", "աբգդեզիլկհմնոպսվտր"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)

# Letters of space-delimited scripts only. In other scripts, an email match would consume the surrounding sentence.
_LETTER = r"[\p{L}&&[A-\u097F\u1E00-\u1FFF]]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}+"
# One- and two-digit calling codes are listed explicitly; all others have three digits.
_COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_NOT_AFTER_NUMBER = r"(?<!\d[.-])"
_NOT_BEFORE_NUMBER = r"(?!\w|[.-]\d)"
# The unspecified address, common loopback addresses, and subnet masks.
_NON_IDENTIFYING_IPV4 = (
    r"^(?:0\.0\.0\.0|127\.0\.[01]\.\d+|255(?:\.(?:0|128|192|224|240|248|25[245])){3})$"
)

_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Pairs of (regex, Spark date format). The first match is used, so 03/04 is parsed as March 4.
_DATE_FORMATS = (
    (rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd"),
    (rf"\d\d\.\d\d\.{_YEAR}", "dd.MM.yyyy"),
    (rf"\d\d?\.\d\d?\.{_YEAR}", "d.M.yyyy"),
    (rf"(?:0\d|1[0-2])/\d\d/{_YEAR}", "MM/dd/yyyy"),
    (rf"\d\d/\d\d/{_YEAR}", "dd/MM/yyyy"),
    (rf"(?:\d|1[0-2])/\d\d?/{_YEAR}", "M/d/yyyy"),
    (rf"\d\d?/\d\d?/{_YEAR}", "d/M/yyyy"),
    (rf"\d\d? {_MONTH} {_YEAR}", "d MMMM yyyy"),
    (rf"{_MONTH} \d\d?, {_YEAR}", "MMMM d, yyyy"),
)

_HOUSE = r"[1-9]\d{0,4}+[a-z]?"
_PLACE_WORD = r"\p{Lu}\p{Ll}{1,30}"
_PLACE = rf"{_PLACE_WORD}(?:[ -]{_PLACE_WORD}){{0,2}}"
# English, German, French and Spanish address patterns, as (prefix, street type, suffix).
_STREET_FORMATS = (
    (
        f"{_HOUSE} {_PLACE} ",
        "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd",
        "",
    ),
    (f"{_PLACE_WORD}[ -]?", r"[Ss]tr(?:aße|asse|\.)|[Gg]asse|[Aa]llee", f" {_HOUSE}"),
    (
        f"{_HOUSE},? ",
        "(?:[Rr]ue|avenue|boulevard|chemin|impasse)(?: de la| des?| du)?",
        f" {_PLACE}",
    ),
    ("", "(?:Calle|Avenida|Paseo)(?: de l[ao]s?| del?)?", f" {_PLACE},? {_HOUSE}"),
)


@dataclass(frozen=True)
class PiiKind:
    """Detection and replacement rules for one kind of PII.

    `identify` normalises a mention to its entity's canonical value, or returns null if validation fails.
    `invent` generates a surrogate of the same kind from a real value, a secret seed and the attempt number.
    `write` formats a surrogate to match the original mention.
    If `cue` is set, the kind matches only directly after those context keywords (case-insensitive).
    """

    name: str
    pattern: str | None
    identify: Callable[[Column], Column]
    invent: Callable[[Column, Column, int], Column] | None
    write: Callable[[Column, Column], Column]
    cue: str | None = None

    @property
    def in_context(self) -> str:
        """The search pattern, including any cue. The lookahead rejects most words without trying every cue."""
        return (
            rf"(?=[\dA-Z])(?<=\b(?iu:{self.cue}):? )(?:{self.pattern})"
            if self.cue
            else self.pattern
        )


def case_when(cases: list[tuple[Column, Column]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, defaulting to null."""
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _keep_chars(char_class: str, text: Column) -> Column:
    return regexp_replace(text, f"[^{char_class}]", "")


def _random_int(seed: Column, index: Column | int, upper_bound: Column | int) -> Column:
    return pmod(xxhash64(seed, lit(index)), lit(upper_bound)).cast("int")


def _random_char(seed: Column, index: Column | int, alphabet: Column | str) -> Column:
    return substr(
        lit(alphabet), _random_int(seed, index, length(lit(alphabet))) + 1, lit(1)
    )


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each letter or digit with a random one of the same class, preserving script and format."""

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = case_when(
            [
                (char.rlike(char_class), lit(alphabet))
                for char_class, alphabet in REPLACEMENT_ALPHABETS
            ]
        )
        return evaluate_once(
            coalesce(alphabet, char), lambda choices: _random_char(seed, index, choices)
        )

    return array_join(transform(_split_chars(text), replace_char), "")


def _pad_for_retry(text: Column, attempt: int) -> Column:
    """Lengthen `text` on every second attempt, since short values quickly run out of unused surrogates."""
    return concat(
        repeat(regexp_extract(text, r"[\p{L}\p{N}]{1,2}", 0), attempt // 2), text
    )


def _match_case(mention: Column, value: Column) -> Column:
    """Copy the mention's case onto the lowercase `value` by position, or uppercase it if the mention is all caps."""

    def match_char_case(char: Column, index: Column) -> Column:
        return when(
            substr(mention, index + 1, lit(1)).rlike(r"\p{Lu}"), upper(char)
        ).otherwise(char)

    is_all_caps = mention.rlike(r"\p{Lu}") & ~mention.rlike(r"\p{Ll}")
    return when(is_all_caps, upper(value)).otherwise(
        array_join(transform(_split_chars(value), match_char_case), "")
    )


def _match_format(mention: Column, value: Column) -> Column:
    """Format the trailing characters of `value` with the mention's spacing and punctuation."""

    def interleave(separators: Column) -> Column:
        chars = _split_chars(right(upper(value), size(separators) - 1))
        return array_join(
            zip_with(
                separators,
                chars,
                lambda separator, char: concat_ws("", separator, char),
            ),
            "",
        )

    return evaluate_once(split(mention, "[0-9A-Z]"), interleave)


def _generate_email(address: Column, seed: Column, attempt: int) -> Column:
    tld = concat(lit("."), substring_index(address, ".", -1))
    return concat(
        _scramble(
            _pad_for_retry(regexp_replace(address, r"\.[^.]+$", ""), attempt), seed
        ),
        tld,
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, DIGITS, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(_split_chars(reverse(digits)), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _normalize_card(mention: Column) -> Column:
    return evaluate_once(
        _keep_chars("0-9", mention),
        lambda digits: when(_luhn_sum(digits) % 10 == 0, digits),
    )


def _generate_card(number: Column, seed: Column, attempt: int) -> Column:
    """Generate a card number with the same two-digit network prefix and a valid Luhn check digit."""
    payload = concat(left(number, lit(2)), _scramble(substr(number, lit(4)), seed))
    return evaluate_once(
        payload,
        lambda digits: concat(
            digits, pmod(-_luhn_sum(concat(digits, lit("0"))), lit(10))
        ),
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    return aggregate(
        _split_chars(concat(substr(iban, lit(5)), left(iban, lit(4)))),
        lit(0),
        update_remainder,
    )


def _normalize_iban(mention: Column) -> Column:
    return evaluate_once(
        lower(_keep_chars("0-9A-Z", mention)),
        lambda iban: when(_iban_remainder(iban) == 1, iban),
    )


def _generate_iban(iban: Column, seed: Column, attempt: int) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country_code = left(iban, lit(2))

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(country_code, lit("00"), account))
        return concat(country_code, lpad(check_digits.cast("string"), 2, "0"), account)

    return evaluate_once(_scramble(substr(iban, lit(5)), seed), build_iban)


def _normalize_phone(mention: Column) -> Column:
    """Normalise to digits, including the calling code. Numbers without one are assumed to be North American."""
    digits = _keep_chars("0-9", mention)
    return when(mention.startswith("+"), digits).otherwise(
        concat(lit("1"), right(digits, lit(10)))
    )


def _generate_phone(number: Column, seed: Column, attempt: int) -> Column:
    """Generate a number with the same calling code. Area code and exchange start with 2-9, as North America requires."""

    def generate_digit(_: Column, index: Column) -> Column:
        return _random_char(
            seed, index, when(index.isin(0, 3), DIGITS[2:]).otherwise(DIGITS)
        )

    national_digits = transform(
        _split_chars(regexp_replace(number, _COUNTRY_CODE, "")), generate_digit
    )
    return concat(
        regexp_extract(number, _COUNTRY_CODE, 0), array_join(national_digits, "")
    )


def _generate_ssn(number: Column, seed: Column, attempt: int) -> Column:
    return format_string(
        "%03d%02d%04d",
        *(
            _random_int(seed, i, max_value) + 1
            for i, max_value in enumerate((665, 99, 9999))
        ),
    )


def _normalize_ipv4(mention: Column) -> Column:
    """Strip leading zeros from each octet, or return null for a non-identifying address."""
    return when(
        ~mention.rlike(_NON_IDENTIFYING_IPV4),
        regexp_replace(mention, r"\b0+(?=\d)", ""),
    )


def _generate_ipv4(address: Column, seed: Column, attempt: int) -> Column:
    first_octet = _random_int(seed, 0, 222) + 1
    other_octets = (_random_int(seed, index, 256) for index in (1, 2, 3))
    return format_string(
        "%d.%d.%d.%d", first_octet + (first_octet >= 127).cast("int"), *other_octets
    )


def _normalize_ipv6(mention: Column) -> Column:
    """Expand the address to all eight groups and strip leading zeros."""
    zero_groups = repeat(lit("0:"), 8 - regexp_count(mention, lit("[^:]+")))
    return regexp_replace(
        replace(lower(mention), lit("::"), concat(lit(":"), zero_groups)),
        r"\b0+(?=\w)",
        "",
    )


def _generate_ipv6(address: Column, seed: Column, attempt: int) -> Column:
    """Generate an address in 2001:db8::/32, the range reserved for documentation."""
    return format_string(
        "2001:db8" + ":%x" * 6,
        *(_random_int(seed, index, 0xFFFF) + 1 for index in range(6)),
    )


def _dispatch_by_date_format(
    mention: Column, build_expr: Callable[[str], Column]
) -> Column:
    return case_when(
        [
            (mention.rlike(f"^{pattern}$"), build_expr(fmt))
            for pattern, fmt in _DATE_FORMATS
        ]
    )


def _normalize_date(mention: Column) -> Column:
    return _dispatch_by_date_format(
        mention, lambda fmt: try_to_date(mention, fmt)
    ).cast("string")


def _format_date(mention: Column, date: Column) -> Column:
    return _dispatch_by_date_format(
        mention, lambda fmt: date_format(date.try_cast("date"), fmt)
    )


def permute_date(date: Column, seed: Column) -> Column:
    """Map a date to another day in the same year using a seeded cyclic permutation.

    A large corpus contains every date, leaving no unused surrogates. Permuting preserves ages and avoids collisions.
    """
    day = date.try_cast("date")
    year_start = trunc(day, "year")
    days = sequence(year_start, date_sub(add_months(year_start, 12), 1))
    shuffled = sort_array(
        transform(days, lambda d: struct(xxhash64(seed, d), d.alias("day")))
    )
    return evaluate_once(
        shuffled["day"], lambda cycle: cycle[array_position(cycle, day) % size(cycle)]
    ).cast("string")


def _extract_street_part(mention: Column, group: int) -> Column:
    """Extract an address's prefix (group 1), street type (2) or suffix (3), as defined in `_STREET_FORMATS`."""
    patterns = ["^({})({})({})$".format(*parts) for parts in _STREET_FORMATS]
    return case_when(
        [
            (mention.rlike(pattern), regexp_extract(mention, pattern, group))
            for pattern in patterns
        ]
    )


def _mask_street_type(mention: Column) -> Column:
    """Replace the street type with an underscore, so that "Elm St" and "Elm Street" compare equal."""
    return concat(
        _extract_street_part(mention, 1), lit("_"), _extract_street_part(mention, 3)
    )


def _generate_street(address: Column, seed: Column, attempt: int) -> Column:
    """Generate an address, lengthening the street name on every second attempt. House numbers never start with 0."""
    padded = regexp_replace(
        address, r"(\p{L}{2})(?=[\s_,-]*(?:\d+\p{L}?)?$)", "$1" * (1 + attempt // 2)
    )
    return regexp_replace(_scramble(padded, seed), r"(?<!\d)0", "1")


def _format_street(mention: Column, address: Column) -> Column:
    return replace(
        _match_case(_mask_street_type(mention), address),
        lit("_"),
        _extract_street_part(mention, 2),
    )


def _format_surname(mention: Column, stem: Column) -> Column:
    return concat(
        _match_case(mention, stem), regexp_extract(mention, SURNAME_ENDING, 0)
    )


# Dates are permuted by `permute_date` rather than generated.
BIRTH_DATE = PiiKind(
    "birth_date",
    f"(?:{'|'.join(pattern for pattern, _ in _DATE_FORMATS)}){_NOT_BEFORE_NUMBER}",
    _normalize_date,
    None,
    _format_date,
    cue="born(?: on)?|dob|(?:date of birth|birth ?da(?:te|y))(?: is)?|geboren am|née? le|nacid[oa] el",
)

# Kinds detected by their format, in matching order.
STRUCTURED_KINDS = (
    PiiKind(
        "email",
        rf"[\w{_LETTER}][\w.%+\-{_LETTER}]{{0,63}}+@(?:[\d\-{_LETTER}]{{1,63}}+\.){{1,8}}{_LETTER}{{2,24}}+",
        lower,
        _generate_email,
        _match_case,
    ),
    PiiKind(
        "card",
        _NOT_AFTER_NUMBER
        + r"(?:[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5})"
        + _NOT_BEFORE_NUMBER,
        _normalize_card,
        _generate_card,
        _match_format,
    ),
    PiiKind(
        "phone",
        _NOT_AFTER_NUMBER
        + r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}-\d{3}-|\d{3}\.\d{3}\.)\d{4}"
        + r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d)"
        + _NOT_BEFORE_NUMBER,
        _normalize_phone,
        _generate_phone,
        _match_format,
    ),
    PiiKind(
        "social_security",
        _NOT_AFTER_NUMBER
        + r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
        + _NOT_BEFORE_NUMBER,
        lambda mention: _keep_chars("0-9", mention),
        _generate_ssn,
        _match_format,
    ),
    PiiKind(
        "ipv4",
        rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
        _normalize_ipv4,
        _generate_ipv4,
        _match_case,
    ),
    PiiKind(
        "ipv6",
        rf"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})(?!:?\w)",
        _normalize_ipv6,
        _generate_ipv6,
        _match_case,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: \d{1,3})?)(?!\w)",
        _normalize_iban,
        _generate_iban,
        _match_format,
    ),
    BIRTH_DATE,
    PiiKind(
        "street_address",
        _NOT_AFTER_NUMBER
        + f"(?:{'|'.join('{}(?:{}){}'.format(*parts) for parts in _STREET_FORMATS)})"
        + r"(?!\p{L})"
        + _NOT_BEFORE_NUMBER,
        lambda mention: lower(_mask_street_type(mention)),
        _generate_street,
        _format_street,
    ),
    PiiKind(
        "document_number",
        r"(?=[A-Z]{0,8}\d)[A-Z\d]{6,14}" + _NOT_BEFORE_NUMBER,
        lower,
        lambda number, seed, attempt: _scramble(_pad_for_retry(number, attempt), seed),
        lambda mention, number: upper(number),
        cue=r"(?:passport|id card|identity card|driving licen[cs]e|patient|tax id)(?: number| no\.?| id)?(?: is)?",
    ),
)

# Name parts are detected from context. Given names are permuted rather than generated.
GIVEN_NAME = PiiKind("given_name", None, lower, None, _match_case)
SURNAME = PiiKind(
    "surname",
    None,
    lambda mention: lower(regexp_replace(mention, SURNAME_ENDING, "")),
    lambda stem, seed, attempt: _scramble(_pad_for_retry(stem, attempt), seed),
    _format_surname,
)

KINDS = (*STRUCTURED_KINDS, GIVEN_NAME, SURNAME)

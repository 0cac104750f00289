"""Name lists and regexes for detecting person names in the Latin, Cyrillic and Greek scripts."""

import hmac
import re
from collections.abc import Mapping

GivenNames = Mapping[tuple[str, str], str]

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES: GivenNames = {
    (
        "Latin",
        "female",
    ): """Aisha Alice Amanda Ana Anna Barbara Camille Carmen Catherine Claire Elena Elizabeth Emily
        Emma Fatima Giulia Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria
        María Marie Mary Monika Nancy Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula""",
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David
        François Giuseppe Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew
        Michael Miguel Mohammed Nicolas Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas
        William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей",
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Κωνσταντίνα Μαρία",
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Honorifics that precede a name. These are not replaced.
TITLES = r"(?:Mrs?|Ms|Dr|Prof|Mme|Sra?)\.?|Miss|Herrn?|Frau|Madame|Monsieur|Señora?|[Гг]осподин|[Гг]оспожа|[Κκ]υρία"

# Particles that precede a surname. These are not replaced either.
PARTICLES = r"(?:van(?: de[nr]?)?|von|de(?:l| la)?|d[ai]|dos|bin|ibn) "

# Gendered surname suffixes. Relatives share the stem before the suffix.
SURNAME_ENDING = (
    r"(?iu)(?<=..)(?:(?:ов|ев|ёв|ин)а?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[ηή]ς?|[αά]ς?)$"
)

# A capitalised word, such as Smith, McDonald, O'Neil or Lloyd-Jones.
NAME_WORD = r"(?:\p{Lu}['’]|Ma?c(?=\p{Lu}))?\p{Lu}[\p{Ll}\p{M}]{1,30}+(?:-\p{Lu}[\p{Ll}\p{M}]{1,30}+)?(?![\p{L}\p{N}])"


def given_names_pattern(given_names: GivenNames) -> str:
    """Build a regex alternation of all given names."""
    return "|".join(
        re.escape(name) for names in given_names.values() for name in names.split()
    )


def full_name_pattern(given_names: GivenNames) -> str:
    """Build a regex matching a title plus up to three name words, or known given names plus up to two more.

    Initials and particles may precede each word. Group 1 captures the name without the title.
    """
    given = given_names_pattern(given_names)
    title = rf"(?:{TITLES}) "
    word = rf"(?:\p{{Lu}}\. ?){{0,3}}(?:{PARTICLES})?(?!{title}){NAME_WORD}"
    # The lookaheads reject most words early, without trying every title and name.
    prefilter = (
        rf"(?![a-z ])(?<![\p{{L}}\p{{N}}])(?=\p{{L}}++\.? (?:{PARTICLES})?\p{{Lu}})"
    )
    prefix = rf"{prefilter}(?:(?:{title}){{1,3}}+|(?=(?:{given}) (?!{title})))"
    given_and_surname = rf"(?:(?:{given}) (?:\p{{Lu}}\. )?){{1,3}}{word}(?: {word})?"
    return rf"{prefix}({given_and_surname}|(?<={title}){word}(?: {word}){{0,2}})"


def build_given_name_mapping(given_names: GivenNames, key: bytes) -> dict[str, str]:
    """Build a one-to-one mapping from each lowercase given name to another of the same script and gender.

    Each group is sorted by HMAC under `key`, and each name maps to the next, forming a cyclic permutation.
    """
    mapping = {}
    for group, names in given_names.items():
        cycle = sorted(
            set(names.lower().split()) - set(mapping),
            key=lambda n: hmac.digest(key, n.encode(), "sha256"),
        )
        if len(cycle) < 2:
            raise ValueError(f"{group} needs at least two names of its own")
        mapping |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping

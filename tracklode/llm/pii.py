"""Replacing personal data with believable surrogates, using SQL functions only.

Text with surrogates still reads as text, where placeholders would teach a model to write placeholders.
Surrogates follow from a secret key, and are chosen for the whole corpus at once:

- An entity has one surrogate wherever it occurs and however it is spelt.
- Different entities have different surrogates, and an invented one is never a real value of the corpus.
- A surrogate has its original's kind, script, capitals and layout, and passes the same check digits.
- A given name becomes another of its gender, and a surname keeps an ending that shows the gender.
- A date of birth becomes another day of its year.
"""

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)

from tracklode.llm.frames import or_empty
from tracklode.llm.person_names import (
    GIVEN_NAMES,
    NAME_WORD,
    GivenNames,
    given_names_pattern,
    full_name_pattern,
    build_given_name_mapping,
)
from tracklode.llm.pii_kinds import (
    BIRTH_DATE,
    GIVEN_NAME,
    KINDS,
    STRUCTURED_KINDS,
    SURNAME,
    PiiKind,
    permute_date,
    case_when,
)
from tracklode.operators.joins import lookup_join, filter_new_keys, union_all
from tracklode.operators.ranking import with_unique_id
from tracklode.sources.workspace import materialize

# Most of a text is plain lower-case words, which the look-ahead spares the walk through all shapes.
_STRUCTURED_PII_PATTERN = rf"(?<!\w)(?!\p{{Ll}}{{0,64}}+[,.]?\s)(?:{'|'.join(kind.in_context for kind in STRUCTURED_KINDS)})"
_ENTITY_KEY = ["kind", "value"]
_MAX_ATTEMPTS = 64


def replace_pii(
    docs: DataFrame, key: bytes, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Every input row with surrogates in its `text`, and in `pii` the `kind` and `surrogate` of each in turn.

    Finds e-mail, street and IP addresses, payment cards, IBANs, phone and social security numbers, and
    person names; and dates of birth and numbers of identity documents where the words before them say so.
    A name is known by a title or one of the `given_names`; its parts are then also replaced where they stand
    alone in that document. Numbers with wrong check digits and dates that do not exist are left as they are.

    Texts without findings, null and empty ones among them, come back unchanged and are never shuffled.
    Rows are rewritten one by one, whatever their ids, and all other columns are passed on. `docs` is read
    twice. Values derived from the key appear in query plans, so guard the event logs as you do the key.
    Real values lie in scratch files until the enclosing `scratch_scope`, or else the application, ends.
    """
    full_name = full_name_pattern(given_names)
    swaps = build_given_name_mapping(given_names, key)
    row, text = col("row"), or_empty("row.text")
    packed = docs.select(struct("*").alias("row"))
    # Every shape has one of these characters and every name a capital after a space, which are quick to look for.
    suspect = (text.rlike("[0-9@:]") & text.rlike(_STRUCTURED_PII_PATTERN)) | (
        text.rlike(r" \p{Lu}") & text.rlike(full_name)
    )
    suspects = packed.filter(suspect).withColumn(
        "names", _extract_name_words(text, full_name)
    )
    suspects = with_unique_id(suspects, "number").withColumn(
        "pattern", _mention_pattern(given_names)
    )

    mentions = materialize(_extract_mentions(suspects, swaps))
    surrogates = assign_surrogates(
        mentions.filter(col("value").isNotNull()).select(_ENTITY_KEY).distinct(),
        key,
        swaps,
    )
    rewritten = suspects.join(
        _build_edits(mentions, surrogates), "number", "left"
    ).select(
        row.withField("text", _apply_edits(text))
        .withField("pii", _build_findings())
        .alias("row")
    )
    nothing = array().cast(rewritten.select("row.pii").schema[0].dataType)
    untouched = packed.filter(~suspect).select(
        row.withField("pii", nothing).alias("row")
    )
    return rewritten.select("row.*").union(untouched.select("row.*"))


def assign_surrogates(
    entities: DataFrame, key: bytes, swaps: dict[str, str]
) -> DataFrame:
    """Give each distinct `kind` and `value` a `surrogate` of its own.

    Every entity draws a candidate from the key. One that is a real value or already given out is refused,
    and of equal candidates the least value wins. The others draw again.
    """
    entities = materialize(entities)
    swapped = {
        GIVEN_NAME: map_from_arrays(lit(list(swaps)), lit(list(swaps.values())))[
            col("value")
        ],
        BIRTH_DATE: permute_date(col("value"), hmac_sha256(key, lit(BIRTH_DATE.name))),
    }
    is_swapped = col("kind").isin([kind.name for kind in swapped])
    settled = [
        entities.filter(is_swapped).withColumn(
            "surrogate", _dispatch_by_kind(swapped, swapped.get)
        )
    ]
    waiting = entities.filter(~is_swapped)
    for attempt in range(_MAX_ATTEMPTS):
        if waiting.isEmpty():
            return union_all(*settled)
        seeded = waiting.withColumn(
            "seed", hmac_sha256(key, concat_ws(":", lit(str(attempt)), *_ENTITY_KEY))
        )
        drawn = materialize(
            seeded.select(*_ENTITY_KEY, _generate_surrogate(attempt).alias("surrogate"))
        )
        candidates = drawn.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        taken = union_all(entities.withColumnRenamed("value", "surrogate"), *settled)
        settled.append(
            materialize(filter_new_keys(candidates, taken, ["kind", "surrogate"]))
        )
        waiting = materialize(waiting.join(settled[-1], _ENTITY_KEY, "left_anti"))
    raise RuntimeError(
        f"No free surrogates are left for the kind {waiting.first().kind}"
    )


def _dispatch_by_kind(
    kinds: Iterable[PiiKind], expression: Callable[[PiiKind], Column]
) -> Column:
    return case_when([(col("kind") == kind.name, expression(kind)) for kind in kinds])


def _generate_surrogate(attempt: int) -> Column:
    invented = (kind for kind in KINDS if kind.invent)
    return _dispatch_by_kind(
        invented, lambda kind: kind.invent(col("value"), col("seed"), attempt)
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """HMAC-SHA-256 (RFC 2104) in hex."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def _extract_name_words(text: Column, full_name: str) -> Column:
    """The words of all full names in a text, as they are and in capitals."""
    names = array_join(regexp_extract_all(text, lit(full_name), 1), " ")
    words = regexp_extract_all(names, lit(NAME_WORD), 0)
    spellings = flatten(transform(words, lambda word: array(word, upper(word))))
    # In descending order, a double name is tried before its first half.
    return sort_array(array_distinct(spellings), asc=False)


def _mention_pattern(given_names: GivenNames) -> Column:
    """Matches all that is to be replaced in one document: the shapes, and its own `names` as whole words.

    Where there are any, all known given names go too, or a swapped one could be taken for one that stayed.
    """
    words = concat_ws("|", "names", lit(given_names_pattern(given_names)))
    as_whole_words = concat(
        lit(r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?:"), words, lit(r")(?![\p{L}\p{N}])")
    )
    return concat(
        lit(_STRUCTURED_PII_PATTERN),
        when(size("names") > 0, as_whole_words).otherwise(""),
    )


def _extract_mentions(suspects: DataFrame, given_names: Iterable[str]) -> DataFrame:
    """Each `mention` with its document's `number`, its `place` among that one's mentions, `kind` and `value`."""
    mention = col("mention")
    found = regexp_extract_all("row.text", col("pattern"), 0)
    by_shape = case_when(
        [
            (mention.rlike(f"^(?:{kind.pattern})$"), lit(kind.name))
            for kind in STRUCTURED_KINDS
        ]
    )
    kind = by_shape.when(lower(mention).isin(*given_names), GIVEN_NAME.name).otherwise(
        SURNAME.name
    )
    mentions = suspects.select(
        "number", posexplode(found).alias("place", "mention")
    ).withColumn("kind", kind)
    return mentions.withColumn(
        "value", _dispatch_by_kind(KINDS, lambda kind: kind.identify(mention))
    )


def _build_edits(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Each document's `edits` in order. An edit's `surrogate` is null if its `mention` failed a check and stays."""
    written = _dispatch_by_kind(
        KINDS, lambda kind: kind.write(col("mention"), col("surrogate"))
    )
    edit = struct(
        "place",
        "kind",
        "mention",
        when(col("surrogate").isNotNull(), written).alias("surrogate"),
    )
    edits = lookup_join(mentions, surrogates, _ENTITY_KEY, "left").select(
        "number", edit.alias("edit")
    )
    return edits.groupBy("number").agg(sort_array(collect_list("edit")).alias("edits"))


def _apply_edits(text: Column) -> Column:
    """The stretches between a document's mentions, with the `edits` in between."""

    def join(stretch: Column, edit: Column) -> Column:
        return concat(stretch, coalesce(edit["surrogate"], edit["mention"], lit("")))

    return array_join(
        zip_with(split(text, col("pattern")), coalesce("edits", array()), join), ""
    )


def _build_findings() -> Column:
    made = F.filter(
        coalesce("edits", array()), lambda edit: edit["surrogate"].isNotNull()
    )
    return transform(
        made,
        lambda edit: struct(
            edit["kind"].alias("kind"), edit["surrogate"].alias("surrogate")
        ),
    )

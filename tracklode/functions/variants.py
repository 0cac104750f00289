"""JSON parsing helpers that distinguish a missing key from a JSON null."""

from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

from tracklode.functions.binding import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_faulty",
}


def parse_json_array(
    body: Column | str, keys: Sequence[str], element_ddl: str
) -> Column:
    """Parse the array under the nested `keys` of a JSON string into typed elements; null if there is no such array.

    `from_json` is about twice as fast as variant parsing, but it cannot distinguish malformed JSON
    from a single value of the wrong type. The few records it flags as corrupt therefore fall back to
    variant parsing, which rejects malformed JSON and converts mistyped values to null.

    Both parsers ignore trailing content after the first value, so the input is wrapped in an envelope
    whose final sentinel field is reached only if there is none. Variants reject duplicate keys by
    default, so this function allows them in the active session's config; the last value is used.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelope = concat(lit('{"body":'), body, lit(',"_whole":true}'))
    array_type = f"array<struct<{element_ddl}>>"
    body_type = reduce(
        lambda inner, key: f"struct<{key} {inner}>", reversed(keys), array_type
    )

    def unwrap(parsed: Column) -> Column:
        return when(parsed["_whole"], reduce(getitem, keys, parsed["body"]))

    def unwrap_variant(parsed: Column) -> Column:
        elements = try_variant_get(parsed, ".".join(["$.body", *keys]), array_type)
        return when(try_variant_get(parsed, "$._whole", "boolean"), elements)

    fallback = evaluate_once(try_parse_json(envelope), unwrap_variant)
    return evaluate_once(
        from_json(
            envelope,
            f"body {body_type}, _whole boolean, _faulty string",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: when(parsed["_faulty"].isNull(), unwrap(parsed)).otherwise(
            fallback
        ),
    )


def get_variant_field(
    variant: Column, path: str, data_type: str, absent: object = None
) -> Column:
    """Extract the value at `path` from a variant, cast to `data_type`.

    `absent` is the default when the key or one of its parents is missing. An explicit JSON null stays null.
    """
    value = try_variant_get(variant, path, data_type)
    if absent is None:
        return value
    return coalesce(
        value, when(try_variant_get(variant, path, "variant").isNull(), absent)
    )

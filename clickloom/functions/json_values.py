"""Strict, type-aware JSON parsing on top of ``from_json``.

For string fields, ``from_json`` returns the same value for ``"12"`` and ``12`` and converts decimals via a double.
Where that matters, scalars are marked before parsing: the string ``"ab"`` becomes ``"~ab"`` (object keys
included), and the number ``1.50`` becomes ``"1.50~"``. A *marked value* is what ``from_json`` then
returns for a field, and its first character identifies its JSON type.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    expr,
    from_json,
    lit,
    map_from_entries,
    map_keys,
    regexp_replace,
    rtrim,
    size,
    when,
)

from clickloom.schemas import Schema, to_struct_ddl

STRING_MARKER = "~"

TEXT_MAP = "map<string,string>"

_STRING_BODY = r'(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*:)"
# A quote that starts no valid string consumes the remaining input, so marking never makes malformed JSON valid.
_SCALAR = f'"({_STRING_BODY})"|({_NUMBER})|"(?s:.*)'

_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

_TYPE_BY_FIRST_CHARACTER = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser's default limits would reject valid messages as malformed.
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)

SENTINEL = secrets.token_hex(8)

_ITEMS_FIELD = f"items_{SENTINEL}"


def mark_json_scalars(text: Column) -> Column:
    """Add type markers to the strings and numbers in JSON text."""
    return regexp_replace(text, _SCALAR, f'"$2{STRING_MARKER}$1"')


def parse_document(text: Column, schema: Schema | None = None) -> Column:
    """Parse JSON for ``extract_single_object``, as a struct if ``schema`` is given and as a string map otherwise.

    ``from_json`` ignores content after the first value, so the text is wrapped in an array followed by a sentinel.
    Producers cannot guess the sentinel or the array's name, so a sentinel at index 1 rules out trailing content.
    """
    item_type = to_struct_ddl({**schema, "seal": "string"}) if schema else TEXT_MAP
    document = concat(
        lit(f'{{"{_ITEMS_FIELD}":['), text, lit(f',{{"seal":"{SENTINEL}"}}]}}')
    )
    options = {
        **_STRICT_JSON_OPTIONS,
        **_UNLIMITED_JSON_OPTIONS,
        "columnNameOfCorruptRecord": "unreadable",
    }
    return from_json(
        document, f"{_ITEMS_FIELD} array<{item_type}>, unreadable string", options
    )


def extract_single_object(document: str) -> Column:
    """Return the parsed object, or null unless the input was exactly one valid JSON object matching the schema."""
    items = f"{document}.{_ITEMS_FIELD}"
    return expr(
        f"if({document}.unreadable IS NULL AND get({items}, 1)['seal'] = '{SENTINEL}', get({items}, 0), NULL)"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a marked value: string, number, boolean, null, object or array."""
    type_expr = when(value.isNull(), "null")
    for character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(value.startswith(character), type_name)
    return type_expr.otherwise("number")


def text_as_number(text: Column, data_type: str) -> Column:
    """Cast an integer string to ``bigint`` or a decimal string to ``double``. Invalid input returns null."""
    return when(
        text.rlike(_INTEGER_PATTERN if data_type == "bigint" else _DECIMAL_PATTERN),
        text.try_cast(data_type),
    )


def marked_as_number(value: Column, data_type: str) -> Column:
    """Cast a marked JSON number to ``double``, or truncate it to ``bigint`` if in range. Otherwise return null."""
    digits = when(~value.startswith(STRING_MARKER), rtrim(value, lit(STRING_MARKER)))
    number = digits.try_cast("double")
    if data_type == "double":
        return number
    # Check the magnitude first because a huge exponent is expensive to expand as a decimal.
    integer_part = digits.try_cast("decimal(38, 19)").try_cast("bigint")
    return when(F.abs(number) < 1, 0).when(F.abs(number) < 1e19, integer_part)


def deduplicate_map_keys(map_col: str) -> Column:
    """Deduplicate the keys of a parsed map, keeping the last entry for each key."""
    later_keys = f"slice(map_keys({map_col}), place + 2, size({map_col}))"
    unique_entries = expr(
        f"filter(map_entries({map_col}), (entry, place) -> NOT array_contains({later_keys}, entry.key))"
    )
    has_duplicates = size(array_distinct(map_keys(map_col))) < size(map_col)
    return when(has_duplicates, map_from_entries(unique_entries)).otherwise(
        col(map_col)
    )

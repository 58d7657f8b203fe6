"""Validate JSON values against JSON Schemas using column expressions.

Values and schemas are both variant columns, so each row can have its own schema.

Supported keywords, at any depth: ``type``, ``enum``, ``const``, ``required``, ``properties``,
``additionalProperties``, ``items``, ``minItems``, ``maxItems``, ``uniqueItems``, ``minimum``, ``maximum``,
``exclusiveMinimum``, ``exclusiveMaximum``, ``minLength`` and ``maxLength``. Others are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    create_map,
    exists,
    flatten,
    format_string,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_TRAVERSAL_STATE_TYPE = "struct<open: array<struct<path: string, value: variant, schema: variant>>, found: array<string>>"

# JSON type by the first character of the serialized value. Any other character indicates a number.
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return a sorted array of violations formatted as ``path: keyword``, or null if the schema is null."""
    initial_state = struct(array(_make_node(lit("$"), value, schema)), array()).cast(
        _TRAVERSAL_STATE_TYPE
    )

    def validate_level(state: Column, _: Column) -> Column:
        violations = concat(
            state["found"], flatten(transform(state["open"], _find_node_violations))
        )
        return struct(
            flatten(transform(state["open"], _get_child_nodes)).alias("open"),
            violations.alias("found"),
        )

    # The number of opening braces is an upper bound on the schema's nesting depth.
    levels = sequence(lit(0), regexp_count(to_json(schema), lit(r"\{")))
    return aggregate(
        levels, initial_state, validate_level, lambda state: sort_array(state["found"])
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, keyword: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{keyword}", data_type)


def _get_exclusive_bound(node: Column, keyword: str, inclusive_keyword: str) -> Column:
    """Return an exclusive bound. Older drafts use a boolean that makes the ``inclusive_keyword`` bound exclusive."""
    bound = to_json(_get_keyword(node, keyword, "variant"))
    return when(
        bound == "true", _get_keyword(node, inclusive_keyword, "double")
    ).otherwise(bound.try_cast("double"))


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object property or array item that has a subschema."""

    def make_property_node(entry: Column) -> Column:
        property_schema = _get_keyword(node, "properties", _OBJECT)[entry["key"]]
        schema = coalesce(
            property_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        return _make_node(
            concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def make_item_node(value: Column, index: Column) -> Column:
        return _make_node(
            format_string("%s[%d]", node["path"], index),
            value,
            _get_keyword(node, "items", "variant"),
        )

    properties = transform(
        map_entries(node["value"].try_cast(_OBJECT)), make_property_node
    )
    items = transform(node["value"].try_cast(_ARRAY), make_item_node)
    return F.filter(
        coalesce(properties, items, array()), lambda child: child["schema"].isNotNull()
    )


def _find_node_violations(node: Column) -> Column:
    """Return the violations of a single node, excluding those of its children."""
    text = to_json(node["value"])
    type_map = create_map(
        *(lit(part) for entry in _TYPE_BY_FIRST_CHARACTER.items() for part in entry)
    )
    json_type = coalesce(type_map[left(text, lit(1))], lit("number"))
    # Check the type first: a failed cast throws an exception inside Spark, which is slow.
    number = when(json_type == "number", text.try_cast("double"))
    length = when(text.startswith('"'), F.length(node["value"].try_cast("string")))
    items = node["value"].try_cast(_ARRAY)
    has_duplicates = array_size(
        array_distinct(transform(items, lambda x: to_json(x)))
    ) < array_size(items)
    allowed_types = coalesce(
        _get_keyword(node, "type", "array<string>"),
        array(_get_keyword(node, "type", "string")),
    )
    actual_types = array(json_type, when(number % 1 == 0, "integer").otherwise(""))
    checks = {
        "type": ~arrays_overlap(allowed_types, actual_types),
        "enum": ~exists(
            _get_keyword(node, "enum", _ARRAY), lambda option: to_json(option) == text
        ),
        "const": to_json(_get_keyword(node, "const", "variant")) != text,
        "minimum": _get_keyword(node, "minimum", "double") > number,
        "maximum": _get_keyword(node, "maximum", "double") < number,
        "exclusiveMinimum": _get_exclusive_bound(node, "exclusiveMinimum", "minimum")
        >= number,
        "exclusiveMaximum": _get_exclusive_bound(node, "exclusiveMaximum", "maximum")
        <= number,
        "minItems": _get_keyword(node, "minItems", "long") > array_size(items),
        "maxItems": _get_keyword(node, "maxItems", "long") < array_size(items),
        "uniqueItems": when(
            _get_keyword(node, "uniqueItems", "boolean"), has_duplicates
        ),
        "minLength": _get_keyword(node, "minLength", "long") > length,
        "maxLength": _get_keyword(node, "maxLength", "long") < length,
        "not allowed": ~node["schema"].try_cast("boolean"),
    }
    violations = [
        when(failed, concat(node["path"], lit(f": {name}")))
        for name, failed in checks.items()
    ]
    missing = array_except(
        _get_keyword(node, "required", "array<string>"),
        map_keys(node["value"].try_cast(_OBJECT)),
    )
    required_violations = transform(
        missing, lambda key: concat(node["path"], lit("."), key, lit(": required"))
    )
    return array_compact(
        concat(array(*violations), coalesce(required_violations, array()))
    )

"""Test tool call linking, ordering and validation. All conversations are synthetic."""

import json
import random
from functools import cache

import pytest
from pyspark.sql.functions import asc_nulls_last, lit, parse_json

from clickloom.llm.dependencies import compute_dependency_levels
from clickloom.llm.json_schema import find_schema_violations
from clickloom.llm.tool_calls import link_tool_calls, build_transcripts
from tests.llm.corpus import with_extra_columns
from tests.support import collect_tuples

LOG_SCHEMA = "conv_id long, turn long, role string, text string, call_id string, tool string, depends_on array<string>"

STOP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "properties": {"city": {"minLength": 2, "maxLength": 4}},
}
ROUTE_SCHEMA = {
    "type": "object",
    "required": ["stops"],
    "additionalProperties": False,
    "properties": {
        "stops": {"type": "array", "items": STOP_SCHEMA},
        "seats": {"type": "integer", "minimum": 1, "maximum": 9},
        "mode": {"enum": ["rail", 7]},
        "note": {"type": ["string", "null"]},
    },
}
VIOLATIONS = {
    '{"stops": [{"city": "Oslo", "more": 1}], "seats": 2.0, "mode": 7, "note": null}': [],
    "{}": ["$.stops: required"],
    "[1]": ["$: type"],
    '{"stops": null, "seats": "3", "note": 4}': [
        "$.note: type",
        "$.seats: type",
        "$.stops: type",
    ],
    '{"stops": [], "seats": 0.5, "mode": "7"}': [
        "$.mode: enum",
        "$.seats: minimum",
        "$.seats: type",
    ],
    '{"stops": [], "seats": 10, "pets": true}': [
        "$.pets: not allowed",
        "$.seats: maximum",
    ],
    '{"stops": [{"city": "Å"}, {}, {"city": "Bergen"}]}': [
        "$.stops[0].city: minLength",
        "$.stops[1].city: required",
        "$.stops[2].city: maxLength",
    ],
}


def make_message(turn, text, role="user", conv_id=1):
    return conv_id, turn, role, text, None, None, None


def make_tool_call(
    turn, call_id, *depends_on, arguments='{"stops": []}', tool="route", conv_id=1
):
    return conv_id, turn, "tool_call", arguments, call_id, tool, list(depends_on)


def result(turn, call_id, text="done", conv_id=1):
    return conv_id, turn, "tool", text, call_id, None, None


def run_link_tool_calls(spark, log):
    tool_definitions = [("route", json.dumps(ROUTE_SCHEMA))] * 2 + [("free", None)]
    tools_df = spark.createDataFrame(tool_definitions, "tool string, parameters string")
    return link_tool_calls(
        with_extra_columns(spark.createDataFrame(log, LOG_SCHEMA)),
        with_extra_columns(tools_df),
    )


def test_schema_validation_checks_nested_fields(spark):
    values_df = spark.createDataFrame([(text,) for text in VIOLATIONS], "text string")
    violations_df = values_df.select(
        "text",
        find_schema_violations(
            parse_json("text"), parse_json(lit(json.dumps(ROUTE_SCHEMA)))
        ),
    )
    assert dict(violations_df.collect()) == VIOLATIONS


def test_validates_const_exclusive_bounds_and_array_constraints(spark):
    array_schema = {"minItems": 1, "maxItems": 2, "uniqueItems": True}
    boolean_bounds_schema = {
        "minimum": 5,
        "exclusiveMinimum": True,
        "maximum": 9,
        "exclusiveMaximum": False,
    }
    cases = [
        ({"const": {"a": 1, "b": 2}}, {"b": 2, "a": 1.0}, []),
        ({"const": None}, None, []),
        ({"const": None}, "null", ["$: const"]),
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 0, ["$: exclusiveMinimum"]),
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 1e-30, []),
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 1, ["$: exclusiveMaximum"]),
        (boolean_bounds_schema, 5, ["$: exclusiveMinimum"]),
        (boolean_bounds_schema, 9, []),
        (array_schema, [], ["$: minItems"]),
        (array_schema, [1, "1"], []),
        (array_schema, [{"a": 1}, 2, {"a": 1}], ["$: maxItems", "$: uniqueItems"]),
        (array_schema | boolean_bounds_schema, "neither a list nor a number", []),
    ]
    rows = [(json.dumps(schema), json.dumps(value)) for schema, value, _ in cases]
    violations_col = find_schema_violations(parse_json("value"), parse_json("schema"))
    actual = (
        spark.createDataFrame(rows, "schema string, value string")
        .select(violations_col)
        .collect()
    )
    assert [violations for (violations,) in actual] == [
        violations for _, _, violations in cases
    ]


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    log = [
        make_message(0, 'Plan "it"\n'),
        make_tool_call(
            1,
            "book",
            "find",
            "find",
            arguments=' {"stops": [{"z": 1.50, "city": "Oslo"}], "seats": 2}',
        ),
        make_message(2, "Wait."),
        make_tool_call(3, "find", tool="free", arguments="{}"),
        make_message(3, "Looking.", "assistant"),
        result(4, "book", "booked"),
        make_message(5, None, "assistant"),
        result(6, "find", "found"),
    ]
    arguments = {"seats": 2, "stops": [{"city": "Oslo", "z": 1.5}]}
    messages = [
        {"role": "user", "content": 'Plan "it"\n'},
        {"role": "user", "content": "Wait."},
        {"role": "assistant", "content": "Looking."},
        {"role": "tool_call", "call_id": "find", "tool": "free", "arguments": {}},
        {"role": "tool", "call_id": "find", "tool": "free", "content": "found"},
        {
            "role": "tool_call",
            "call_id": "book",
            "tool": "route",
            "arguments": arguments,
            "depends_on": ["find"],
        },
        {"role": "tool", "call_id": "book", "tool": "route", "content": "booked"},
        {"role": "assistant"},
    ]
    canonical_json = json.dumps(
        {"messages": messages}, sort_keys=True, separators=(",", ":")
    )
    assert collect_tuples(build_transcripts(run_link_tool_calls(spark, log))) == [
        (1, 0, 8, 2, 0, canonical_json)
    ]


def test_edge_case_rows_are_retained_with_validation_errors(spark):
    expected = [
        (make_message(None, "x" * 200_000, role=None), []),
        (
            make_tool_call(1, "a", arguments='{"stops": ['),
            ["malformed_arguments", "missing_result"],
        ),
        (
            make_tool_call(2, "b", "gone", None, tool=None),
            ["unknown_tool", "unknown_dependency"],
        ),
        *[(result(0, "b"), ["repeated_result"])] * 2,
        *[
            (
                make_tool_call(3, "c", arguments="{}"),
                ["repeated_call", "$.stops: required"],
            )
        ]
        * 2,
        (result(3, "c"), []),
        (make_tool_call(4, "d", "e"), ["missing_result", "cyclic"]),
        (make_tool_call(5, "e", "d"), ["missing_result", "cyclic"]),
        (
            make_tool_call(6, None, arguments=None),
            ["malformed_arguments", "missing_result"],
        ),
        (result(7, None), ["orphan_result"]),
        (result(1, "a", conv_id=2), ["orphan_result"]),
        (make_tool_call(None, "a", conv_id=None), []),
        (result(0, "a", conv_id=None), []),
    ]
    linked_df = run_link_tool_calls(
        spark, [row for row, _ in reversed(expected)]
    ).orderBy(asc_nulls_last("conv_id"), "position")
    assert linked_df.select("turn", "role", "faults").collect() == [
        (row[1], row[2], faults) for row, faults in expected
    ]


def test_large_conversation_is_numbered_across_slices_and_split_into_parts(cramped):
    log = [
        make_tool_call(300 - step, f"c{step}", *[f"c{step - 1}"][:step])
        for step in range(300)
    ]
    linked_df = run_link_tool_calls(
        cramped, log + [result(0, f"c{step}") for step in range(300)]
    )
    assert dict(collect_tuples(linked_df, "position", "call_id")) == {
        position: f"c{position // 2}" for position in range(600)
    }
    assert collect_tuples(build_transcripts(linked_df, 250), "part", "n_messages") == [
        (0, 250),
        (1, 250),
        (2, 100),
    ]


@pytest.mark.parametrize("most_needs", [2, 14])
def test_dependency_levels_match_longest_path_lengths(spark, most_needs):
    rng = random.Random(1)
    ready_turns = [rng.randrange(100) for _ in range(44)]
    dependencies = [
        rng.sample(range(node), min(node, rng.randint(0, most_needs)))
        for node in range(40)
    ]
    dependencies += [[41], [42], [40, 3], [40]]

    @cache
    def compute_expected_level(node):
        upstream_levels = [compute_expected_level(dep) for dep in dependencies[node]]
        return max([0, *(depth + 1 for depth, _ in upstream_levels)]), max(
            [ready_turns[node], *(turn for _, turn in upstream_levels)]
        )

    edges_df = spark.createDataFrame(
        [(node, dep) for node in range(44) for dep in dependencies[node]],
        "node int, needs int",
    )
    levels_df = compute_dependency_levels(
        spark.createDataFrame(enumerate(ready_turns), "node int, ready int"), edges_df
    )
    assert set(collect_tuples(levels_df.where("NOT blocked"))) == {
        (node, *compute_expected_level(node), False) for node in range(40)
    }
    assert collect_tuples(levels_df.where("blocked"), "node") == [
        (40,),
        (41,),
        (42,),
        (43,),
    ]


@pytest.mark.parametrize("width, steps", [(3, 1000), (12, 5)], ids=["long", "wide"])
def test_dependency_levels_for_fully_connected_dag_layers(spark, width, steps):
    nodes = [(node, -node) for node in range(width * steps)]
    edges = [
        (node, node - node % width - offset - 1)
        for node, _ in nodes[width:]
        for offset in range(width)
    ]
    levels_df = compute_dependency_levels(
        spark.createDataFrame(nodes, "node int, ready int"),
        spark.createDataFrame(edges, "node int, needs int"),
    )
    expected = {
        (node, node // width, ready_turn if node < width else 0, False)
        for node, ready_turn in nodes
    }
    assert set(collect_tuples(levels_df)) == expected


def test_empty_log_returns_no_transcripts(spark):
    assert build_transcripts(run_link_tool_calls(spark, [])).isEmpty()

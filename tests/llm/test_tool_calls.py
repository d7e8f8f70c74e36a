"""Test linking, ordering, validation and serialization of tool calls. All chat turns are synthetic."""

import json
import random
import re
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from shoprec.llm.json_schema import find_violations
from shoprec.llm.tables import SCHEMAS
from shoprec.llm.tool_calls import format_messages, link_tool_calls
from shoprec.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

BOOKING_SCHEMA = {
    "type": "object",
    "required": ["city", "guests"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "nights": {"type": ["integer", "null"], "minimum": 1, "maximum": 30},
        "guests": {
            "type": "array",
            "items": {
                "required": ["age"],
                "properties": {"meal": {"enum": ["fish", 0]}},
            },
        },
    },
}


def call(call_id, name="free", arguments=None, **extra_fields):
    fields = {"name": name, "id": call_id, "arguments": arguments or {}, **extra_fields}
    return f"<tool_call>{json.dumps(fields)}</tool_call>"


def result(call_id, content="ok"):
    return f"<tool_result>\n{json.dumps({'id': call_id, 'content': content})}\n</tool_result>"


def create_conversations_df(spark, *turns):
    return create_local_df(spark, turns, SCHEMAS["conversations"])


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("book", json.dumps(BOOKING_SCHEMA)),
        ("book", json.dumps(BOOKING_SCHEMA)),
        ("free", None),
    ]
    return create_local_df(
        spark, [*rows, (None, "{}")], "name string, parameters string"
    )


def test_validates_nested_arguments_against_schema(spark):
    valid_args = {"city": "Ulm", "guests": []}
    cases = [
        (valid_args | {"nights": 2.0, "guests": [{"age": 3, "meal": 0, "pet": 1}]}, []),
        (valid_args | {"nights": None}, []),
        ({}, ["required:$.city", "required:$.guests"]),
        ([valid_args], ["type:$"]),
        (valid_args | {"nights": 1.5, "city": 12}, ["type:$.city", "type:$.nights"]),
        (
            valid_args | {"nights": "2", "guests": "[]"},
            ["type:$.guests", "type:$.nights"],
        ),
        (
            valid_args | {"nights": 0, "city": "U"},
            ["minLength:$.city", "minimum:$.nights"],
        ),
        (
            valid_args | {"nights": 31, "city": "U" * 10},
            ["maxLength:$.city", "maximum:$.nights"],
        ),
        (valid_args | {"view": None}, ["unexpected:$.view"]),
        (
            valid_args | {"guests": [{"age": 1}, {"meal": "0"}]},
            ["enum:$.guests[1].meal", "required:$.guests[1].age"],
        ),
    ]
    rows = [(i, json.dumps(value)) for i, (value, _) in enumerate(cases)]
    violations = find_violations(F.col("value"), F.lit(json.dumps(BOOKING_SCHEMA)))
    df = create_local_df(spark, rows, "doc_id int, value string").withColumn(
        "found", violations
    )
    assert collect_by_doc_id(df, "found") == [expected for _, expected in cases]


def test_validates_const_exclusive_bounds_array_constraints_and_all_of(spark):
    exclusive_bounds = {"exclusiveMinimum": 0, "exclusiveMaximum": 1}
    draft4_bounds = {
        "minimum": 5,
        "exclusiveMinimum": True,
        "maximum": 9,
        "exclusiveMaximum": False,
    }
    array_schema = {"minItems": 1, "maxItems": 2, "uniqueItems": True}
    all_of_schema = {
        "allOf": [
            {"required": ["a"]},
            {"required": ["a"], "properties": {"b": exclusive_bounds}},
        ]
    }
    cases = [
        ({"const": None}, None, []),
        ({"const": 1}, "1", ["const:$"]),
        (exclusive_bounds, 0.5, []),
        (exclusive_bounds, "7", []),
        (exclusive_bounds, 0, ["exclusiveMinimum:$"]),
        (draft4_bounds, 9, []),
        (draft4_bounds, 5, ["exclusiveMinimum:$"]),
        (array_schema, [1, "1"], []),
        (array_schema, [], ["minItems:$"]),
        (
            array_schema,
            [{"a": 1, "b": 2}, 0, {"b": 2, "a": 1.0}],
            ["maxItems:$", "uniqueItems:$"],
        ),
        (all_of_schema, {"a": 1}, []),
        (all_of_schema, {"b": 1}, ["exclusiveMaximum:$.b", "required:$.a"]),
    ]
    rows = [
        (i, json.dumps(case[0]), json.dumps(case[1])) for i, case in enumerate(cases)
    ]
    rows = create_local_df(spark, rows, "doc_id int, schema string, value string")
    violations_df = rows.withColumn(
        "found", find_violations(F.col("value"), F.col("schema"))
    )
    assert collect_by_doc_id(violations_df, "found") == [
        expected for _, _, expected in cases
    ]


def test_messages_are_canonical_and_ordered_by_dependency(spark, tools):
    dependent_args = {"z": "${a}", "b": {"y": [1, {"k": None, "a": 'é\n"'}], "x": True}}
    turns_df = create_conversations_df(
        spark,
        (
            1,
            0,
            "assistant",
            f"Let me{call('b', 'free', dependent_args)} see.{call('a', 'free', '{ }')}",
        ),
        (1, 1, "tool", result("b", {"n": 2, "m": 1}) + result("a")),
    )
    messages_df = format_messages(with_conflicting_columns(turns_df), tools)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(messages_df))
    assistant_row, tool_row = messages_df.orderBy("turn").collect()
    calls = [
        {"id": "a", "name": "free", "arguments": {}},
        {"id": "b", "name": "free", "arguments": dependent_args, "depends_on": ["a"]},
    ]
    results = [
        {"id": "a", "name": "free", "content": "ok"},
        {"id": "b", "name": "free", "content": {"m": 1, "n": 2}},
    ]
    assistant_message = {
        "role": "assistant",
        "content": "Let me see.",
        "tool_calls": calls,
    }
    assert assistant_row[3:] == (to_canonical_json(assistant_message), 2, 0, [])
    assert tool_row.message == to_canonical_json(
        {"role": "tool", "content": "", "tool_results": results}
    )


def test_steps_match_per_turn_topological_layers_in_large_conversation(
    spark, tools, tiny_limits
):
    rng = random.Random(0)
    turns = []
    expected_steps = {}
    call_ids = []
    for turn in range(0, 80, 2):
        dependencies = {}
        for name in (f"c{turn}-{i}" for i in range(12)):
            dependencies[name] = rng.sample(
                call_ids[-15:], min(len(call_ids), rng.randint(0, 3))
            )
            call_ids.append(name)
        for name in filter(
            dependencies.__contains__, TopologicalSorter(dependencies).static_order()
        ):
            parent_layers = [
                expected_steps[parent][1]
                for parent in dependencies[name]
                if parent in dependencies
            ]
            expected_steps[name] = turn, max(parent_layers, default=-1) + 1
        shuffled_ids = rng.sample([*dependencies], len(dependencies))
        calls = (call(name, depends_on=dependencies[name]) for name in shuffled_ids)
        turns.append((7, turn, "assistant", "".join(calls)))
        turns.append(
            (7, turn + 1, "tool", "".join(result(name, name) for name in shuffled_ids))
        )
    linked_df = link_tool_calls(create_conversations_df(spark, *turns), tools)
    assert "ShuffledHashJoin" in get_physical_plan(linked_df)
    assert "hashpartitioning(conv_id" not in get_physical_plan(linked_df)
    rows = linked_df.collect()
    assert len(rows) == 2 * len(call_ids)
    for row in rows:
        assert (row.step[:2], row.problems) == (expected_steps[row.call_id], [])
        assert (row.result_turn, row.result) == (row.step.turn + 1, f'"{row.call_id}"')


def test_reports_validation_errors_without_dropping_turns(spark, tools):
    def call_with_result(call_id, *arguments, **extra_fields):
        return call(call_id, *arguments, **extra_fields) + result(call_id)

    cases = [
        ([call("a")], ["a no_result"]),
        ([result("a")], ["a no_call"]),
        ([result("a"), call("a")], ["a result_before_call"] * 2),
        ([call("a"), call_with_result("a")], ["a duplicate_call"] * 3),
        ([call_with_result("a"), result("a", "again")], ["a duplicate_result"] * 3),
        (
            [call_with_result("a", "other") + call_with_result("b", None)],
            ["a unknown_tool", "b unknown_tool"],
        ),
        ([call_with_result("a", "book", {"city": "Ulm"})], ["a required:$.guests"]),
        ([call_with_result("a", depends_on=["z", None])], ["a unknown_dependency:z"]),
        (
            [call_with_result("a", depends_on=["b"]), call_with_result("b")],
            ["a later_dependency:b"],
        ),
        (
            ["".join(call_with_result(name, depends_on=["a"]) for name in "ab")],
            ["a cycle", "b cycle"],
        ),
        (['<tool_call>[1]</tool_call><tool_result>{"id": "cut'], ["malformed"] * 2),
    ]
    turns = [
        (i, turn, "any", text)
        for i, case in enumerate(cases)
        for turn, text in enumerate(case[0])
    ]
    rows = (
        format_messages(create_conversations_df(spark, *turns), tools)
        .orderBy("conv_id", "turn")
        .collect()
    )
    assert len(rows) == len(turns)
    assert all(
        row.message == to_canonical_json(json.loads(row.message)) for row in rows
    )
    for i, (_, expected) in enumerate(cases):
        assert [
            problem for row in rows if row.conv_id == i for problem in row.problems
        ] == expected


def test_null_duplicate_and_plain_text_turns_each_produce_a_message(spark, tools):
    null_key_turns = [(None, None, None, call("a"))] * 2 + [
        (None, 0, "tool", result("a"))
    ]
    plain_turns = [(1, 0, "user", text) for text in EDGE_CASE_TEXTS]
    rows = format_messages(
        create_conversations_df(spark, *null_key_turns, *plain_turns), tools
    ).collect()
    assert all(row.problems == [] for row in rows)
    counts = [(row.n_calls, row.n_results) for row in rows if row.conv_id is None]
    assert sorted(counts) == [(0, 1), (1, 0), (1, 0)]
    contents = [json.loads(row.message)["content"] for row in rows if row.conv_id == 1]
    assert sorted(contents) == sorted(text or "" for text in EDGE_CASE_TEXTS)


def test_skewed_turns_and_call_ids_preserve_all_rows(spark, tools, tiny_limits):
    duplicate_turns = [(1, 0, "assistant", "Hm." + call("a") + result("a"))] * 60
    conflicting_turns = [
        (2, None, "assistant", f"Try {i}." + call("a")) for i in range(60)
    ]
    rows = format_messages(
        create_conversations_df(spark, *duplicate_turns, *conflicting_turns), tools
    ).collect()
    actual = sorted(
        (json.loads(row.message)["content"], row.n_calls, row.problems) for row in rows
    )
    expected_invalid = [
        (f"Try {i}.", 1, ["a duplicate_call", "a no_result"]) for i in range(60)
    ]
    assert actual == sorted([("Hm.", 1, [])] * 60 + expected_invalid)


def test_handles_empty_conversations_and_tools_tables(spark, tools):
    assert format_messages(create_conversations_df(spark), tools).collect() == []
    turns_df = create_conversations_df(
        spark, (1, 0, "assistant", call("a") + result("a"))
    )
    assert format_messages(turns_df, tools.limit(0)).first().problems == [
        "a unknown_tool"
    ]

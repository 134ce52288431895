"""All chat turns, tool calls and tool results in these tests are synthetic."""

import json
import random

import pytest

from kerbside.llm.chat_format import CALL, RESULT, format_conversations
from kerbside.llm.tool_json import (
    canonical,
    check_schema,
    parse_json_object,
    violations,
)
from kerbside.sources.tables import local_table, read_table

ADD = {
    "type": "object",
    "properties": {
        "terms": {"type": "array", "items": {"type": "number"}, "minItems": 1}
    },
    "required": ["terms"],
    "additionalProperties": False,
}
TOOLS = {"add": ADD, "unused": {}}


def call(turn, call_id, *dependencies, **overrides):
    body = {
        "id": call_id,
        "name": "add",
        "arguments": {"terms": [1]},
        "depends_on": dependencies,
    }
    return turn, CALL, json.dumps(body | overrides)


def result(turn, call_id, content=1):
    return turn, RESULT, json.dumps({"id": call_id, "content": content})


def collect_formatted(spark, conversations, **options):
    rows = [
        (conv_id, *row, "x", "x")
        for conv_id, turns in conversations.items()
        for row in turns
    ]
    random.Random(1).shuffle(rows)
    schema = (
        "conv_id long, turn long, role string, text string, call_id string, part string"
    )
    turns_df = local_table(spark, rows, schema).repartition(3)
    return (
        format_conversations(turns_df, TOOLS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def message_outline(row):
    return [
        message.get("tool_call", {}).get("id")
        or message.get("tool_call_id")
        or message["content"]
        for message in json.loads(row.record)["messages"]
    ]


def test_record_is_canonical_json_with_each_result_after_its_call(spark):
    tool_call = call(1, "c", arguments='{ "terms": [1.0, 2.50, 1e2] }')
    tool_result = result(9, "c", {"z": 1, "a": 2})
    turns = [(0, "user", "Sum é?\n"), tool_call, (2, "assistant", "Done"), tool_result]
    (row,) = collect_formatted(spark, {7: turns + turns})
    assert row[:5] == (7, 0, 4, [], True)
    assert row.record == (
        '{"messages":[{"content":"Sum é?\\n","role":"user"},{"role":"assistant","tool_call":'
        '{"arguments":{"terms":[1,2.5,100]},"depends_on":[],"id":"c","name":"add"}},'
        '{"content":{"a":2,"z":1},"role":"tool","tool_call_id":"c"},'
        '{"content":"Done","role":"assistant"}],'
        f'"tools":[{canonical({"name": "add", "parameters": ADD})}]}}'
    )


def test_calls_are_topologically_sorted_across_record_parts(spark, as_if_large):
    deps = {"a": "bd", "b": "c", "c": "ez", "d": "e", "e": ""}
    turns = [
        call(0, "z"),
        (1, "user", "Go"),
        *(call(1, call_id, *deps[call_id]) for call_id in deps),
    ]
    turns += [result(0, call_id) for call_id in "abcdez"]
    rows = collect_formatted(
        spark, {1: turns, 2: [(0, "user", "Hi")]}, record_entries=3
    )
    assert [message_outline(row) for row in rows] == [
        [*"zz", "Go", *"ee"],
        [*"ccddbb"],
        [*"aa"],
        ["Hi"],
    ]
    assert all(row.valid for row in rows)


def test_reports_validation_errors_without_dropping_messages(spark):
    call_and_result = [call(1, "a"), result(1, "a")]
    wrong_type_call = call(1, "a", arguments={"terms": [True]})
    cases = {
        "unknown_role": [(0, None, "Hi"), (0, "robot", "Hi")],
        "malformed_tool_call": [
            (0, CALL, "{"),
            (1, CALL, None),
            call(2, "a", depends_on="b"),
        ],
        "malformed_tool_result": [(0, RESULT, '{"id": 5}'), (1, RESULT, "[" * 100_000)],
        "unknown_tool": [call(0, "a", name="divide"), result(1, "a")],
        "invalid_arguments:$.terms[]:type": [wrong_type_call, call_and_result[1]],
        "unanswered_call": call_and_result[:1],
        "orphan_result": call_and_result[1:],
        "repeated_id": [*call_and_result, call(2, "a"), result(3, "a")],
        "unknown_dependency": [
            call(0, "b", "a", "c"),
            result(0, "b"),
            *call_and_result,
        ],
        "dependency_cycle": [
            call(0, "a", "b"),
            call(0, "b", "a"),
            result(1, "a"),
            result(1, "b"),
        ],
    }
    rows = collect_formatted(spark, dict(enumerate(cases.values())))
    assert [row[2:5] for row in rows] == [
        (len(cases[error]), [error], False) for error in cases
    ]
    assert all(canonical(json.loads(row.record)) == row.record for row in rows)


def test_handles_nulls_ties_and_long_texts(spark):
    long_text = "word " * 200_000
    turns = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (0, "system", None),
    ]
    turns += [call(None, "c"), result(None, "c")]
    rows = collect_formatted(spark, {None: turns, 1: [(0, "user", long_text)]})
    assert [(row.conv_id, row.valid, message_outline(row)) for row in rows] == [
        (None, True, ["", "a", "b", "last", "c", "c"]),
        (1, True, [long_text]),
    ]
    assert collect_formatted(spark, {}) == []


def test_stored_conversations_round_trip(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    records = format_conversations(turns_df).orderBy("conv_id").collect()
    actual = [
        (row.conv_id, message["role"], message["content"])
        for row in records
        for message in json.loads(row.record)["messages"]
    ]
    assert (
        actual
        == turns_df.orderBy("conv_id", "turn")
        .select("conv_id", "role", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "text", ["", "[]", '{"a": NaN}', '{"a": 1e999}', '{"a": "\\ud800"}']
)
def test_parses_only_serializable_json_objects(text):
    assert parse_json_object(text) is None


@pytest.mark.parametrize(
    ("value", "schema", "found"),
    [
        ({"other": 1}, ADD, ["$:required", "$.other:unexpected"]),
        ({"terms": []}, ADD, ["$.terms:minItems"]),
        (None, {"type": ["string", "null"], "minLength": 1}, []),
        (1.5, {"type": "integer", "maximum": 1}, ["$:type", "$:maximum"]),
        (True, {"enum": [1], "minimum": 5}, ["$:enum"]),
        ("abc", {"pattern": "^b", "maxLength": 2}, ["$:maxLength", "$:pattern"]),
    ],
)
def test_schema_violations(value, schema, found):
    assert list(violations(value, schema)) == found


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"items": {"oneOf": []}}}})

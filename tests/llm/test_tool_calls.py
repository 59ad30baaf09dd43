"""Test tool call linking, ordering and validation. All chat turns defined here are synthetic."""

import json

import pytest

from curbcast.llm import queries
from curbcast.llm.json_values import to_canonical_json, parse, iter_schema_violations
from curbcast.llm.tables import CORPUS_SCHEMAS
from curbcast.llm.tool_blocks import topological_sort
from curbcast.llm.tool_calls import (
    TURN_OVERHEAD_BYTES,
    link_tool_calls,
    build_transcripts,
)
from curbcast.sources.tables import create_small_dataframe
from tests.llm.corpus import read_pandas_table, generate_text

SEARCH_SCHEMA = {
    "type": "object",
    "properties": {
        "query": {"type": "string", "minLength": 1, "pattern": "^[a-z]"},
        "limit": {"type": ["integer", "null"], "maximum": 5},
        "tags": {"type": "array", "items": {"enum": ["a", 1]}, "maxItems": 2},
    },
    "required": ["query"],
    "additionalProperties": False,
}


def make_tool_call(call_id, query="x", name="search"):
    body = {"name": name, "id": call_id, "arguments": {"query": query}}
    return f"<tool_call>{json.dumps(body)}</tool_call>"


def result(call_id, content):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def make_call_ref(call_id):
    return {"$ref": call_id}


MALFORMED_CALLS = (
    '<tool_call>{"id": </tool_call><tool_call>[]</tool_call><tool_call>{"id": "open"}'
)
TURNS = [
    (1, 0, "user", f'Quoting {make_tool_call("q")} is not calling: é "😀"\n'),
    *[
        (
            1,
            1,
            "assistant",
            f"On it. {make_tool_call('c', make_call_ref('b'))}{make_tool_call('b', make_call_ref('a'))}{make_tool_call('a')}",
        )
    ]
    * 2,
    (1, 2, "tool", result("c", {"z": 1.0, "y": None}) + result("a", "first")),
    (1, 3, "assistant", make_tool_call("d", make_call_ref("c"))),
    (1, 2000, "tool", result("b", "late") + result("d", "\ud800")),
    (2, 0, "tool", result("a", "too early")),
    (
        2,
        1,
        "assistant",
        make_tool_call("a", 7)
        + make_tool_call("e", make_call_ref("later"))
        + make_tool_call("f", name="guess"),
    ),
    (
        2,
        2,
        "assistant",
        make_tool_call("x", make_call_ref("y"))
        + make_tool_call("y", make_call_ref("x"))
        + make_tool_call("later"),
    ),
    (2, 3, "assistant", make_tool_call("later", make_call_ref("nowhere"))),
    (
        2,
        4,
        "tool",
        result("later", 1) + result("later", 2) + result("c", "other conversation"),
    ),
    (3, 0, "assistant", MALFORMED_CALLS),
    (3, 1, "user", "tied"),
    (3, 1, "user", generate_text(20_000, 1)),
    (3, None, None, None),
    (3, 2, "tool", ""),
    (None, None, "assistant", make_tool_call("a")),
    (None, 0, "tool", result("a", "no id")),
]


@pytest.fixture(scope="module")
def turns(spark):
    turns_df = create_small_dataframe(
        spark, TURNS[::-1], CORPUS_SCHEMAS["conversations"]
    )
    return turns_df.selectExpr(
        "*", "1 AS key", "2 AS calls", "3 AS message", "4 AS id", "5 AS part"
    )


@pytest.fixture(scope="module")
def linked(turns):
    return link_tool_calls(turns, {"search": SEARCH_SCHEMA}).collect()


@pytest.fixture(scope="module")
def by_turn(linked):
    return {(row.conv_id, row.turn): row for row in linked}


def extract_tool_calls(row, field):
    return [(call["id"], call[field]) for call in json.loads(row.message)["tool_calls"]]


def test_calls_are_sorted_by_dependency_and_linked_to_results(by_turn):
    assert extract_tool_calls(by_turn[1, 1], "result") == [
        ("a", "first"),
        ("b", "late"),
        ("c", {"y": None, "z": 1}),
    ]
    assert extract_tool_calls(by_turn[1, 3], "result") == [("d", "\ud800")]
    assert extract_tool_calls(by_turn[None, None], "result") == [("a", "no id")]
    assert [by_turn[1, turn][-3:] for turn in range(4)] == [
        (0, 0, []),
        (3, 3, []),
        (0, 0, []),
        (1, 1, []),
    ]
    assert by_turn[1, 2].message is None


def test_reports_all_validation_errors_without_data_loss(by_turn):
    assert extract_tool_calls(by_turn[2, 1], "problems") == [
        ("a", ["invalid:$.query:type", "no_result"]),
        ("e", ["unresolved:later", "no_result"]),
        ("f", ["unknown_tool", "no_result"]),
    ]
    assert extract_tool_calls(by_turn[2, 2], "problems") == [
        ("later", []),
        *((call_id, ["cycle", "no_result"]) for call_id in "xy"),
    ]
    assert by_turn[2, 3].problems == ["unresolved:nowhere", "duplicate_id"]
    assert by_turn[2, 0].problems == by_turn[2, 4].problems == ["unlinked_result"]
    unlinked_results = json.loads(by_turn[2, 4].message)["unlinked_results"]
    assert [entry["content"] for entry in unlinked_results] == [2, "other conversation"]
    assert by_turn[3, 0].problems == ["malformed_block"]
    assert json.loads(by_turn[3, 0].message) == {
        "content": MALFORMED_CALLS,
        "role": "assistant",
    }


@pytest.mark.parametrize(
    "part_bytes", [1, 3 * TURN_OVERHEAD_BYTES], ids=["one turn", "a few turns"]
)
def test_splitting_conversations_preserves_messages(turns, linked, part_bytes):
    actual = link_tool_calls(turns, {"search": SEARCH_SCHEMA}, part_bytes).collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, linked))


def test_part_size_is_bounded_when_rows_share_conversation_and_turn(spark):
    rows = [(None, 0, "user", f"line {n % 500}") for n in range(1000)]
    rows += [
        (None, 0, "assistant", make_tool_call("a")),
        (None, 1, "tool", result("a", "far away")),
    ]
    turns_df = create_small_dataframe(spark, rows, CORPUS_SCHEMAS["conversations"])
    parts_pdf = (
        build_transcripts(turns_df, {"search": SEARCH_SCHEMA}, 50 * TURN_OVERHEAD_BYTES)
        .orderBy("part")
        .toPandas()
    )
    assert (
        parts_pdf.n_messages.sum(),
        parts_pdf.n_linked.sum(),
        parts_pdf.n_problems.sum(),
    ) == (501, 1, 0)
    assert parts_pdf.n_messages.max() <= 50
    assert '"result":"far away"' in parts_pdf.transcript[0]


def test_transcripts_are_canonical_and_in_turn_order(turns):
    rows = {
        row[:2]: row
        for row in build_transcripts(turns, {"search": SEARCH_SCHEMA}).collect()
    }
    counts = {key: row.n_messages for key, row in rows.items()}
    assert counts == {(1, 0): 3, (2, 0): 5, (3, 0): 5, (None, 0): 1}
    assert all(
        row.transcript == to_canonical_json(json.loads(row.transcript))
        for row in rows.values()
    )
    roles = [
        message["role"] for message in json.loads(rows[3, 0].transcript)["messages"]
    ]
    assert roles == [None, "assistant", "user", "user", "tool"]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"query": "x", "limit": 5.0, "tags": ["a", 1]}', []),
        ('{"query": {"$ref": "a"}, "limit": null}', []),
        ('{"limit": true}', ["$.query:required", "$.limit:type"]),
        (
            '{"query": "", "limit": 6}',
            ["$.limit:maximum", "$.query:pattern", "$.query:minLength"],
        ),
        ('{"query": "x", "tags": [1, true, 1]}', ["$.tags:maxItems", "$.tags[1]:enum"]),
        ('{"query": "x", "other": 1}', ["$.other:additionalProperties"]),
        ("[]", ["$:type"]),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert list(iter_schema_violations(parse(arguments), SEARCH_SCHEMA)) == expected


def test_canonical_json_normalizes_equivalent_values():
    assert (
        to_canonical_json(parse('{ "b": [1e2, -0.0, 0.5], "a": "\\u00e9" }'))
        == '{"a":"é","b":[100,0,0.5]}'
    )


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", "{'a': 1}", "[" * 99 + "]" * 99, "[" * 99_999],
    ids=range(5),
)
def test_parse_rejects_invalid_or_deeply_nested_json(text):
    with pytest.raises(ValueError):
        parse(text)


def test_topological_sort_handles_long_reversed_chain():
    ids = [str(n) for n in range(5000)]
    assert topological_sort(ids, [[str(n + 1)] for n in range(5000)]) == list(
        range(4999, -1, -1)
    )


def test_sample_conversations_round_trip_through_transcripts(spark, sample_dir):
    turns_pdf = read_pandas_table(sample_dir, "conversations").sort_values(
        ["conv_id", "turn"]
    )
    restored = [
        (row.conv_id, message["role"], message["content"])
        for row in sorted(queries.chat_transcripts(spark, sample_dir).collect())
        for message in json.loads(row.transcript)["messages"]
    ]
    assert restored == list(zip(turns_pdf.conv_id, turns_pdf.role, turns_pdf.text))

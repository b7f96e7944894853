"""Tests for tool call formatting and validation. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json

from medley.llm.json_schema import find_violations
from medley.llm.tool_calls import format_tool_conversations
from medley.operators.ranking import SLICE_ROWS_SETTING

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {"add": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def format_tool_call(call_id, *depends_on, name="add", **arguments) -> str:
    body = {
        "name": name,
        "id": call_id,
        "arguments": arguments,
        "depends_on": depends_on or None,
    }
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id, content="done") -> str:
    return json.dumps({"tool_call_id": call_id, "content": content})


def summarize_transcript(transcript: str) -> list[str]:
    """Assert the JSON is canonical and map each message to its call ID, "->ID" (results) or text."""
    parsed = json.loads(transcript)
    canonical = json.dumps(
        parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert transcript == canonical

    def summarize_message(message):
        if "tool_calls" in message:
            return message["tool_calls"][0]["id"]
        return (
            f"->{message['tool_call_id']}"
            if "tool_call_id" in message
            else message["content"]
        )

    return list(map(summarize_message, parsed["messages"]))


def test_calls_are_ordered_linked_and_validated(corpus):
    diamond_dag = (
        format_tool_call("d", "c", "b")
        + format_tool_call("b", "a")
        + format_tool_call("c", "a")
    )
    diamond_dag += format_tool_call("a", z={"y": 1, "x": "é"})
    rows = [
        (1, 0, "user", 'Say "é"\n'),
        *[(1, 1, "assistant", f"Working. {diamond_dag}")] * 2,
        *(
            (1, 2 + n, "tool", result(id_, {"b": 1.5, "a": None}))
            for n, id_ in enumerate("edcba")
        ),
        (1, 9, "assistant", format_tool_call("e", "d")),
        (
            2,
            0,
            "assistant",
            format_tool_call("a", "b")
            + format_tool_call("b", "a")
            + format_tool_call("c", "later"),
        ),
        (
            2,
            1,
            "assistant",
            format_tool_call("later", n="one")
            + format_tool_call("x", name="sub")
            + format_tool_call("a"),
        ),
        (2, 2, "assistant", "<tool_call>{cut</tool_call><tool_call></tool_call>"),
        *((2, 3 + n, "tool", result(id_)) for n, id_ in enumerate([*"abcay", "later"])),
        (2, 9, "tool", "plain"),
        (None, None, None, None),
        (None, 0, "user", "long " * 100_000),
    ]
    actual = {
        r.conv_id: r
        for r in format_tool_conversations(corpus(rows, TURNS_SCHEMA), TOOLS).collect()
    }
    calls_with_results = [step for id_ in "abcde" for step in (id_, f"->{id_}")]
    assert summarize_transcript(actual[1].transcript) == [
        'Say "é"\n',
        "Working.",
        *calls_with_results,
    ]
    assert (actual[1].valid, actual[1].n_calls, actual[1].n_linked) == (True, 5, 5)

    assert summarize_transcript(actual[2].transcript)[:6] == [
        "c",
        "->c",
        "a",
        "->a",
        "b",
        "->b",
    ]
    assert list(map(tuple, actual[2].problems)) == [
        (0, "c", "unmet dependency"),
        (0, "a", "circular dependency"),
        (0, "b", "circular dependency"),
        (1, "later", "$.n: type"),
        (1, "x", "unknown tool"),
        (1, "x", "no result"),
        (1, "a", "repeated id"),
        *[(2, None, "malformed call")] * 2,
        (6, "a", "repeated result"),
        (7, "y", "no call"),
        (9, None, "malformed result"),
    ]
    assert summarize_transcript(actual[None].transcript) == ["", "long " * 100_000]


def test_splits_long_conversation_without_separating_calls_from_results(
    frame, configure
):
    configure({SLICE_ROWS_SETTING: "50"})
    rows = [(1, n, "assistant", format_tool_call(f"c{n}")) for n in range(100)]
    rows += [(1, 100, "tool", result(f"c{n}")) for n in range(100)]
    rows += [(1, 101, "user", f"tie {n}") for n in range(50)]
    formatted = format_tool_conversations(
        frame(TURNS_SCHEMA, rows), TOOLS, turns_per_part=20
    )
    parts = [
        summarize_transcript(row.transcript) for row in sorted(formatted.collect())
    ]
    assert max(map(len, parts)) == 40
    messages = sum(parts, [])
    assert messages[:200] == [step for n in range(100) for step in (f"c{n}", f"->c{n}")]
    assert sorted(messages[200:]) == sorted(f"tie {n}" for n in range(50))


def test_orders_long_dependency_chain_in_single_turn(frame):
    ids = [f"c{n}" for n in range(2_000)]
    chain = "".join(
        format_tool_call(ids[n], *ids[n + 1 : n + 2]) for n in range(len(ids))
    )
    actual = format_tool_conversations(
        frame(TURNS_SCHEMA, [(1, 0, "assistant", chain)]), TOOLS
    ).first()
    assert summarize_transcript(actual.transcript) == ids[::-1]


def test_random_dependency_order_matches_reference_topological_sort(frame):
    rng, ids = random.Random(0), [*"abcdefgh", None]
    rows, expected = [], {}
    for conv_id in range(200):
        pending = [
            (rng.choice(ids[:-1]), *rng.sample(ids, rng.randint(0, 2)))
            for _ in range(6)
        ]
        rows.append(
            (
                conv_id,
                0,
                "assistant",
                "".join(format_tool_call(*call) for call in pending),
            )
        )
        ordered = []
        while ready := [
            c for c in pending if not any(other[0] in c[1:] for other in pending)
        ]:
            ordered, pending = ordered + ready, [c for c in pending if c not in ready]
        expected[conv_id] = [c[0] for c in ordered + pending], len(pending)

    def count_circular_calls(row):
        return sum(entry.problem == "circular dependency" for entry in row.problems)

    formatted = format_tool_conversations(frame(TURNS_SCHEMA, rows), TOOLS).collect()
    assert {
        row.conv_id: (summarize_transcript(row.transcript), count_circular_calls(row))
        for row in formatted
    } == expected


def test_empty_input_returns_no_rows(corpus):
    assert format_tool_conversations(corpus([], TURNS_SCHEMA), {}).isEmpty()


def test_validates_json_schema_keywords(frame):
    tag_schema = {"type": "string", "minLength": 1, "pattern": "^[a-z]*$"}
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1},
            "mode": {"enum": ["é", 2]},
            "tags": {"type": "array", "maxItems": 2, "items": tag_schema},
        },
    }
    cases = {
        '{"n": 1.0, "mode": "é", "tags": ["a"]}': [],
        '{"n": null, "mode": 2}': [],
        "[1]": ["$: type"],
        '{"mode": "2", "x": 1}': [
            "$: additionalProperties",
            "$.n: required",
            "$.mode: enum",
        ],
        '{"n": 0.5}': ["$.n: type", "$.n: minimum"],
        '{"n": "1", "tags": ["A", "B"]}': ["$.n: type", "$.tags[]: pattern"],
        '{"n": 1, "tags": ["a", 1, 1]}': ["$.tags: maxItems", "$.tags[]: type"],
        '{"n": 1, "tags": [""]}': ["$.tags[]: minLength"],
    }
    df = frame("json string", [[text] for text in cases])
    assert (
        dict(df.select("json", find_violations(parse_json("json"), schema)).collect())
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("json"), {"oneOf": []})

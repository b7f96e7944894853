"""Format conversations with tool use as canonical JSON, with every result after its call.

Turns are (conv_id, turn, role, text). An ``assistant`` turn may hold calls, each written as

    <tool_call>{"id": "a", "name": "search", "arguments": {...}, "depends_on": ["b"]}</tool_call>

and the text of a ``tool`` turn is a result, ``{"tool_call_id": "a", "content": ...}``. All of the
work is done by built-in functions; no Python runs on the executors.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from medley.llm.json_schema import find_violations
from medley.operators.joins import spread_join
from medley.operators.ranking import rank_in_groups
from medley.sources.workspace import stage

# A longer conversation is returned in several parts, which bounds the size of a row.
TURNS_PER_PART = 256

_CALL_PATTERN = r"(?s)<tool_call>(.*?)</tool_call>"
_CALL_FIELDS = "id string, name string, arguments string, depends_on array<string>"
_CALL_JOIN_KEYS = ["call_id", "conversation"]

# Kahn's algorithm on the calls of one turn, by their numbers. Each pass takes those that need no
# other, and the next strikes their ids from the needs of the rest, so a pass is linear in what is
# left. What remains when a pass takes none lies on a cycle or behind one.
_DEPENDENCIES = (
    "filter(coalesce(call.depends_on, array()), need -> array_contains(calls.id, need))"
)
_UNMET_DEPENDENCIES = "filter(call.needs, need -> NOT array_contains(state.done, need))"
_IS_READY = "forall(call.needs, need -> array_contains(state.done, need))"
_READY_CALLS = f"filter(state.waiting, call -> {_IS_READY})"
_BLOCKED_CALLS = f"filter(state.waiting, call -> NOT {_IS_READY})"
_TOPOLOGICAL_SORT_SQL = f"""
    aggregate(
        calls,
        struct(
            cast(array() AS array<int>) AS ordered,
            transform(calls, (call, n) -> (n AS number, call.id, {_DEPENDENCIES} AS needs)) AS waiting,
            cast(array() AS array<string>) AS done,
            false AS stuck
        ),
        (state, _) -> if(state.stuck, state, struct(
            concat(state.ordered, {_READY_CALLS}.number) AS ordered,
            transform({_BLOCKED_CALLS}, call -> (call.number, call.id, {_UNMET_DEPENDENCIES} AS needs)) AS waiting,
            array_compact(array_except({_READY_CALLS}.id, {_BLOCKED_CALLS}.id)) AS done,
            size({_READY_CALLS}) = 0 AS stuck
        ))
    )
"""


def format_tool_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """One row per conversation and part: its counts, its ``problems`` and its ``transcript``.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. The transcript is
    ``{"messages":[...]}`` with sorted keys and no spacing. Each call is a message that comes after
    the calls it depends on and directly before its result, wherever that was logged.

    Faulty calls and results stay in the transcript and are listed in ``problems`` by turn and id.
    Of several calls or results with one id, the first are linked. Repeated rows count once, and
    turns with the same number are ordered by a hash of their content. Turns without a number come
    first, a null text is empty, a null role is ``unknown``, and turns without a ``conv_id`` form
    one conversation. Texts of any length are kept whole. An empty table gives no rows.
    """
    turns = _assign_turn_parts(turns, turns_per_part)
    calls = stage(_extract_calls(turns, tools))
    results = stage(_extract_results(turns))
    links = stage(_link_calls_to_results(calls, results))
    messages = (
        _build_text_messages(turns)
        .union(_build_call_messages(calls, links))
        .union(_build_result_messages(results, links))
    )
    in_order = sort_array(collect_set("message")).alias("messages")
    problems = "transform(m.problems, p -> (m.turn AS turn, m.call_id AS call_id, p AS problem))"
    return (
        messages.groupBy("conversation", col("message.place.part").alias("part"))
        .agg(in_order)
        .selectExpr(
            "conversation.conv_id",
            "part",
            "size(messages) AS n_messages",
            "size(filter(messages, m -> m.kind = 'call')) AS n_calls",
            "size(filter(messages, m -> m.kind = 'linked result')) AS n_linked",
            f"flatten(transform(messages, m -> {problems})) AS problems",
            "size(problems) = 0 AS valid",
            """concat('{"messages":[', array_join(messages.json, ','), ']}') AS transcript""",
        )
    )


def _assign_turn_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part``. Only the conversations that need several are ranked."""
    turns = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    ).withColumn("digest", xxhash64("role", "text"))
    long = stage(
        turns.groupBy("conversation").count().filter(col("count") > turns_per_part)
    )
    short = spread_join(turns, long, ["conversation"], "left_anti")
    crowded = stage(spread_join(turns, long, ["conversation"], "left_semi").distinct())
    order = ["turn IS NOT NULL", "coalesce(turn, 0)", "digest"]
    ranked = rank_in_groups(crowded, ["conversation"], order)
    return short.selectExpr(*turns.columns, "0L AS part").union(
        stage(
            ranked.selectExpr(
                *turns.columns, f"(rank - 1) DIV {turns_per_part} AS part"
            )
        )
    )


def _extract_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """One row per call, placed in dependency order and with the problems it has by itself."""

    def parsed(raw: Column) -> Column:
        fields = (from_json(text, _CALL_FIELDS) for text in (raw, lit("{}")))
        return coalesce(*fields).withField("raw", raw)

    written = regexp_extract_all("text", lit(_CALL_PATTERN))
    in_order = "transform(concat(sorted.ordered, sorted.waiting.number), n -> calls[n])"
    calls = (
        turns.filter("role = 'assistant' AND contains(text, '<tool_call>')")
        .withColumn("calls", transform(written, parsed))
        .withColumn("sorted", expr(_TOPOLOGICAL_SORT_SQL))
        .withColumn("acyclic", size("sorted.ordered"))
        .selectExpr("*", f"posexplode({in_order}) AS (step, call)")
        .selectExpr(
            "conversation", "part", "turn", "digest", "step", "acyclic", "call.*"
        )
        .distinct()
        .withColumn("arguments", try_parse_json(coalesce("arguments", lit("{}"))))
        .withColumn("depends_on", expr("sort_array(array_distinct(depends_on))"))
    )
    readable = expr("id IS NOT NULL AND name IS NOT NULL AND arguments IS NOT NULL")
    faults = when(~readable, array(lit("malformed call")))
    for name, schema in tools.items():
        faults = faults.when(
            col("name") == name, find_violations(col("arguments"), schema)
        )
    cycle = _problem_if(col("step") >= col("acyclic"), "circular dependency")
    call = "struct(arguments, depends_on, id, name)"
    as_call = expr(f"to_json(struct('assistant' AS role, array({call}) AS tool_calls))")
    return calls.select(
        col("id").alias("call_id"),
        "conversation",
        "depends_on",
        _message_position(col("step") + 1).alias("place"),
        concat(faults.otherwise(array(lit("unknown tool"))), cycle).alias("problems"),
        when(readable, as_call)
        .otherwise(_to_message_json("raw", lit("assistant")))
        .alias("json"),
    )


def _extract_results(turns: DataFrame) -> DataFrame:
    results = turns.filter("role = 'tool'").withColumn("result", try_parse_json("text"))
    call_id = try_variant_get("result", "$.tool_call_id", "string")
    content = try_variant_get("result", "$.content", "variant").alias("content")
    as_result = to_json(struct(content, "role", call_id.alias("tool_call_id")))
    json = when(call_id.isNotNull(), as_result).otherwise(
        _to_message_json("text", col("role"))
    )
    return results.select(
        call_id.alias("call_id"),
        "conversation",
        _message_position().alias("place"),
        json.alias("json"),
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """For each id that was called, the places of its first call and of its first result."""

    def first(rows: DataFrame, name: str) -> DataFrame:
        return (
            rows.filter("call_id IS NOT NULL")
            .groupBy(*_CALL_JOIN_KEYS)
            .agg(F.min("place").alias(name))
        )

    answered = first(results, "answered_at").hint("shuffle_hash")
    return first(calls, "called_at").join(answered, _CALL_JOIN_KEYS, "left")


def _build_text_messages(turns: DataFrame) -> DataFrame:
    calling = expr("role = 'assistant' AND contains(text, '</tool_call>')")
    without_calls = btrim(regexp_replace("text", _CALL_PATTERN, ""), lit(" \t\r\n"))
    speech = when(calling, without_calls).otherwise(col("text"))
    spoken = turns.filter("role <> 'tool'").withColumn("speech", speech)
    spoken = spoken.filter(~calling | (col("speech") != "")).select(
        "conversation",
        _message_position().alias("place"),
        lit(None).cast("string").alias("call_id"),
        _to_message_json("speech", col("role")).alias("json"),
    )
    return _build_messages(
        spoken, col("place"), lit("speech"), array().cast("array<string>")
    )


def _build_call_messages(calls: DataFrame, links: DataFrame) -> DataFrame:
    needs = calls.selectExpr("conversation", "place", "explode(depends_on) AS call_id")
    in_later_turn = "(called_at.turn, called_at.digest) > (place.turn, place.digest)"
    unmet = (
        spread_join(needs, links, _CALL_JOIN_KEYS, "left")
        .filter(f"called_at IS NULL OR {in_later_turn}")
        .selectExpr("place", "conversation", "true AS unmet")
        .distinct()
    )
    linked = spread_join(calls, links, _CALL_JOIN_KEYS, "left").join(
        unmet, ["place", "conversation"], "left"
    )
    problems = concat(
        "problems",
        _problem_if(col("unmet"), "unmet dependency"),
        _problem_if(expr("called_at <> place"), "repeated id"),
        _problem_if(expr("called_at = place AND answered_at IS NULL"), "no result"),
    )
    return _build_messages(linked, col("place"), lit("call"), problems)


def _build_result_messages(results: DataFrame, links: DataFrame) -> DataFrame:
    linked = expr("answered_at = place")
    problems = concat(
        _problem_if(expr("call_id IS NULL"), "malformed result"),
        _problem_if(expr("call_id IS NOT NULL AND called_at IS NULL"), "no call"),
        _problem_if(~linked, "repeated result"),
    )
    return _build_messages(
        spread_join(results, links, _CALL_JOIN_KEYS, "left"),
        when(linked, col("called_at")).otherwise(col("place")),
        when(linked, "linked result").otherwise("stray result"),
        problems,
    )


def _build_messages(
    rows: DataFrame, place: Column, kind: Column, problems: Column
) -> DataFrame:
    """Messages sort by place and then by kind, which puts a linked result after its call."""
    own = [
        col("place.turn").alias("turn"),
        "call_id",
        problems.alias("problems"),
        "json",
    ]
    message = struct(place.alias("place"), kind.alias("kind"), *own)
    return rows.select("conversation", message.alias("message"))


def _message_position(step: Column | None = None) -> Column:
    return struct(
        "part", "turn", "digest", (lit(0) if step is None else step).alias("step")
    )


def _to_message_json(content: str, role: Column) -> Column:
    return to_json(struct(col(content).alias("content"), role.alias("role")))


def _problem_if(condition: Column, problem: str) -> Column:
    return when(condition, array(lit(problem))).otherwise(array())

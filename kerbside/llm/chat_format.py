"""Convert logged chat turns, tool calls and tool results into canonical JSON training records.

The log has ``conv_id``, ``turn``, ``role`` and ``text``. For two roles, the text is a JSON object:

* ``tool_call``: ``id``, ``name``, ``arguments`` and optionally ``depends_on``, a list of call ids;
* ``tool_result``: the ``id`` of its call, and ``content``.

Calls that were issued together share a turn, and results may be logged at any turn. Matching and
ordering use message-level joins, so a long conversation never has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.functions.numbers import integer_divide
from kerbside.llm.batches import split_batches
from kerbside.llm.corpus import text_or_empty
from kerbside.llm.tool_json import (
    canonical,
    check_schema,
    parse_json_object,
    violations,
)
from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.operators.ordering import number_rows
from kerbside.workspace import materialize

CALL, RESULT = "tool_call", "tool_result"
MESSAGE_ROLES = ("system", "user", "assistant")

MAX_ENTRIES_PER_RECORD = 1000

ToolSchemas = Mapping[str, Mapping[str, Any]]

_CALL_KEY = ["conv_id", "call_id"]
_SORT_COLUMNS = ["turn", "depth", "call_id", "messages"]
_ENTRY_COLUMNS = ["conv_id", *_SORT_COLUMNS, "tool", "problems"]
_SORT_LAST = 2**63 - 1
_STRING_LIST_TYPE = pa.list_(pa.string())
_PARSED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "call_id": pa.string(),
        "tool": pa.string(),
        "needs": _STRING_LIST_TYPE,
        "message": pa.string(),
        "problems": _STRING_LIST_TYPE,
    }
)


def _parse_call(body: dict[str, Any], tools: ToolSchemas) -> dict[str, Any] | None:
    name, arguments = body.get("name"), body.get("arguments", {})
    deps = body.get("depends_on") or []
    if not (
        isinstance(deps, list)
        and all(isinstance(value, str) for value in (name, *deps))
    ):
        return None
    if (
        isinstance(arguments, str)
        and (parsed_args := parse_json_object(arguments)) is not None
    ):
        arguments = parsed_args
    deps = sorted(set(deps))
    call = {"id": body["id"], "name": name, "arguments": arguments, "depends_on": deps}
    errors = {
        f"invalid_arguments:{error}"
        for error in violations(arguments, tools.get(name, {}))
    }
    return {
        "tool": name,
        "needs": deps,
        "message": canonical({"role": "assistant", "tool_call": call}),
        "problems": sorted(errors) if name in tools else ["unknown_tool"],
    }


def _parse_message(role: str | None, text: str, tools: ToolSchemas) -> dict[str, Any]:
    problems = [] if role in MESSAGE_ROLES else ["unknown_role"]
    if role in (CALL, RESULT):
        body = parse_json_object(text) or {}
        problems = [f"malformed_{role}"]
        if isinstance(call_id := body.get("id"), str):
            if role == RESULT:
                result = {
                    "role": "tool",
                    "tool_call_id": call_id,
                    "content": body.get("content"),
                }
                return {
                    "call_id": call_id,
                    "message": canonical(result),
                    "problems": [],
                }
            if call := _parse_call(body, tools):
                return {"call_id": call_id, **call}
    return {"message": canonical({"role": role, "content": text}), "problems": problems}


def _parse(
    batches: Iterator[pa.RecordBatch], tools: ToolSchemas
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = [
            row | _parse_message(row["role"], row["text"], tools)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)


def _add_validation_errors(entries: DataFrame, **conditions: Column) -> DataFrame:
    new_errors = array(*(when(cond, lit(name)) for name, cond in conditions.items()))
    existing_errors = coalesce("problems", array().cast("array<string>"))
    return entries.withColumn(
        "problems", concat(existing_errors, array_compact(new_errors))
    )


def _flag_duplicate_call_ids(messages: DataFrame) -> DataFrame:
    """Add ``repeat``: whether an earlier message of the same role already has this call id."""
    key = [*_CALL_KEY, "role"]
    sort_key = struct("turn", "message")
    stats = messages.groupBy(*key).agg(
        F.min(sort_key).alias("first"), count("*").alias("uses")
    )
    joined = join_broadcast_or_salted(
        messages, materialize(stats.where("uses > 1")), key, "left"
    )
    return joined.withColumn("repeat", coalesce(sort_key != col("first"), lit(False)))


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Hash-join calls and results, both unique by id, into entries of one or two messages."""
    call = calls.alias("call")
    result = results.alias("result").hint("shuffle_hash")
    join_condition = [
        col(f"call.{key}").eqNullSafe(col(f"result.{key}")) for key in _CALL_KEY
    ]
    joined = call.join(result, join_condition, "full").select(
        *(
            coalesce(f"call.{key}", f"result.{key}").alias(key)
            for key in (*_CALL_KEY, "turn")
        ),
        "call.tool",
        "call.problems",
        array("call.message", "result.message").alias("messages"),
    )
    has_call, has_result = (col("messages")[i].isNotNull() for i in (0, 1))
    joined = _add_validation_errors(
        joined, orphan_result=~has_call, unanswered_call=~has_result
    )
    return joined.withColumn("messages", array_compact("messages"))


def _compute_dependency_depths(calls: DataFrame) -> DataFrame:
    """Compute topological levels within each turn (Kahn, 1962), for all conversations at once.

    Each iteration resolves the calls with no pending dependencies, so the longest chain within a
    turn determines the number of iterations. Calls that remain blocked are flagged as ``cyclic``.
    """
    deps = calls.select(*_CALL_KEY, "turn", explode("needs").alias("needed"))
    call_turns = materialize(
        calls.selectExpr("conv_id", "call_id AS needed", "turn AS needed_turn")
    )
    join_keys = ["conv_id", "needed"]
    edges = materialize(join_broadcast_or_salted(deps, call_turns, join_keys, "left"))
    outcomes = [("unmet", edges.where("needed_turn IS NULL OR needed_turn > turn"))]
    pending = edges.where("needed_turn = turn")
    previous_count = None
    pending_count = pending.count()
    while pending_count not in (0, previous_count):
        blocked = materialize(pending.select(*_CALL_KEY).distinct())
        outcomes.append(("waited", blocked))
        pending = materialize(
            join_broadcast_or_salted(
                pending, blocked.toDF(*join_keys), join_keys, "left_semi"
            )
        )
        previous_count = pending_count
        pending_count = pending.count()
    outcomes.append(("cyclic", pending))
    labelled = (
        df.select(*_CALL_KEY, lit(reason).alias("why")) for reason, df in outcomes
    )
    reasons = reduce(DataFrame.union, labelled)
    return reasons.groupBy(*_CALL_KEY).agg(
        expr("count_if(why = 'waited') AS waited"),
        expr("bool_or(why = 'unmet') AS unmet"),
        expr("bool_or(why = 'cyclic') AS cyclic"),
    )


def _parse_rows(df: DataFrame, tools: ToolSchemas) -> DataFrame:
    return df.mapInArrow(
        partial(_parse, tools=tools), from_arrow_schema(_PARSED_SCHEMA)
    )


def _to_single_message_entries(messages: DataFrame, depth: int = -1) -> DataFrame:
    entries = messages.withColumns({"messages": array("message"), "depth": lit(depth)})
    return entries.select(*_ENTRY_COLUMNS)


def _build_tool_entries(df: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Build one entry per call-result pair and one per unmatched message."""
    parsed = materialize(_parse_rows(df, tools).distinct())
    flagged = _flag_duplicate_call_ids(parsed.where("call_id IS NOT NULL"))
    calls, results = (
        flagged.where(f"NOT repeat AND role = '{role}'") for role in (CALL, RESULT)
    )
    depths = materialize(_compute_dependency_depths(calls))
    call_entries = _add_validation_errors(
        join_broadcast_or_salted(
            materialize(_join_calls_to_results(calls, results)),
            depths,
            _CALL_KEY,
            "left",
        ),
        unknown_dependency=col("unmet"),
        dependency_cycle=col("cyclic"),
    ).withColumn("depth", expr(f"IF(cyclic, {_SORT_LAST}, coalesce(waited, 0))"))
    duplicates = _add_validation_errors(flagged.where("repeat"), repeated_id=lit(True))
    malformed = parsed.where("call_id IS NULL")
    return (
        call_entries.select(*_ENTRY_COLUMNS)
        .union(_to_single_message_entries(duplicates, _SORT_LAST))
        .union(_to_single_message_entries(malformed))
    )


def _build_chunked_entries(
    log: DataFrame, tools: ToolSchemas, chunk_size: int
) -> DataFrame:
    """Build all entries with their ``part``. Only long conversations need a distributed sort."""
    turn = coalesce(col("turn").cast("bigint"), lit(_SORT_LAST)).alias("turn")
    messages = log.select(col("conv_id").cast("bigint"), turn, "role", text_or_empty())
    is_tool = col("role").isin(CALL, RESULT).eqNullSafe(True)
    dfs = messages.where(~is_tool), _build_tool_entries(messages.where(is_tool), tools)
    long_conv_ids = materialize(
        messages.groupBy("conv_id").count().where(col("count") > chunk_size)
    )

    def select_entries(how: str) -> DataFrame:
        chat_messages, tool_entries = (
            join_broadcast_or_salted(df, long_conv_ids, ["conv_id"], how) for df in dfs
        )
        return tool_entries.union(
            _to_single_message_entries(_parse_rows(chat_messages, tools))
        )

    numbered = number_rows(
        select_entries("left_semi").distinct(), _SORT_COLUMNS, ["conv_id"]
    )
    chunked = numbered.select(
        *_ENTRY_COLUMNS, integer_divide(col("position") - 1, chunk_size)
    )
    return select_entries("left_anti").withColumn("part", lit(0)).union(chunked)


def format_conversations(
    log: DataFrame,
    tools: ToolSchemas | None = None,
    record_entries: int = MAX_ENTRIES_PER_RECORD,
) -> DataFrame:
    """Format each conversation as one or more canonical JSON records.

    Returns ``conv_id``, ``part``, ``n_messages``, ``problems``, ``valid`` and ``record``.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. ``record`` contains the
    ``messages`` and the ``tools`` they use. Messages are ordered by turn; within a turn, chat
    messages come first and calls follow their dependencies. Each result directly follows its
    call. A new ``part`` starts after every ``record_entries`` entries, where a call and its result
    count as one entry.

    Invalid messages are retained and reported in ``problems``: ``unknown_role`` (including null),
    ``malformed_tool_call``, ``malformed_tool_result``, ``unknown_tool``, ``invalid_arguments``,
    ``unanswered_call``, ``orphan_result``, ``repeated_id`` (only the first occurrence is matched),
    ``unknown_dependency`` (no such call in this or an earlier turn) and ``dependency_cycle``.

    Duplicate rows are dropped. Null text is treated as empty and long text is not truncated. Null
    turns sort last, ties are broken by call id and then by text, and null conversation ids form
    one conversation. Other columns are ignored, and empty input returns no rows.
    """
    tools = parse_json_object(canonical(tools or {}))
    for schema in tools.values():
        check_schema(schema)
    grouped = (
        _build_chunked_entries(log, tools, record_entries)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_set(struct(*_SORT_COLUMNS, "tool", "problems"))).alias(
                "entries"
            )
        )
    )
    messages = flatten("entries.messages")
    problems = sort_array(array_distinct(flatten("entries.problems")))
    tool_specs = {
        name: canonical({"name": name, "parameters": tools[name]}) for name in tools
    }
    used_specs = (
        when(array_contains("entries.tool", name), spec)
        for name, spec in tool_specs.items()
    )
    record = concat(
        lit('{"messages":['),
        array_join(messages, ","),
        lit('],"tools":['),
        concat_ws(",", *used_specs),
        lit("]}"),
    )
    return grouped.select(
        "conv_id",
        "part",
        size(messages).alias("n_messages"),
        problems.alias("problems"),
        (size(problems) == 0).alias("valid"),
        record.alias("record"),
    )

"""Convert chat logs with tool calls into ordered, validated, canonical JSON.

A log has one row per message: conv_id, turn, role and text. A CALL message has its JSON arguments
as text, a ``call_id``, a ``tool`` and optionally ``depends_on``, the ids of the calls whose results
it requires. A RESULT message has the ``call_id`` of the call it responds to.

Implemented entirely with DataFrame operations and SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
    zeroifnull,
)

from areascore.frames import with_columns_no_inline, union_by_name
from areascore.llm.call_order import (
    TOO_EARLY,
    Dependencies,
    compute_topological_positions,
)
from areascore.llm.corpus import checkpoint
from areascore.llm.json_schema import Schema, find_violations
from areascore.operators.ordering import with_running_totals

CALL, RESULT = "tool_call", "tool_result"
MESSAGE_COLUMN_TYPES = {
    "conv_id": "long",
    "turn": "long",
    "role": "string",
    "text": "string",
    "call_id": "string",
    "tool": "string",
    "depends_on": "array<string>",
}
_TOOL_COLUMNS = ("call_id", "tool", "depends_on")
_LAST_TURN = (1 << 63) - 1


def _call_key(call_id_col: str = "call_id") -> Column:
    """Build a conversation-scoped join key. The struct makes conv_id comparison null-safe."""
    return struct("conv_id", col(call_id_col).alias("call_id"))


def _normalise_log(log: DataFrame) -> DataFrame:
    missing_cols = {
        name: lit(None) for name in _TOOL_COLUMNS if name not in log.columns
    }
    typed = log.withColumns(missing_cols).select(
        *(
            col(name).cast(dtype).alias(name)
            for name, dtype in MESSAGE_COLUMN_TYPES.items()
        )
    )
    dependency_ids = sort_array(array_distinct(array_compact("depends_on")))
    is_call = col("role") == CALL
    return typed.withColumns(
        {
            "turn": coalesce("turn", lit(_LAST_TURN)),
            "role": coalesce("role", lit("unknown")),
            "text": coalesce("text", lit("")),
            "tool": when(is_call, col("tool")),
            "depends_on": when(
                is_call & (array_size(dependency_ids) > 0), dependency_ids
            ),
        }
    )


def _link_calls(messages: DataFrame) -> DataFrame:
    """Return each call id's tool, position, call and result counts, and dependency error flags."""
    with_call_id = messages.where("call_id IS NOT NULL")
    requests = with_call_id.where(col("role") == CALL)
    calls = requests.groupBy("call").agg(
        F.min(struct("turn", "tool")).alias("first"), count("*").alias("n_calls")
    )
    results = (
        with_call_id.where(col("role") == RESULT)
        .groupBy("call")
        .agg(expr("count(*) n_results"))
    )
    linked = calls.join(results.hint("shuffle_hash"), "call", "left").selectExpr(
        "call",
        "first.turn",
        "first.tool AS called",
        "n_calls",
        "zeroifnull(n_results) n_results",
    )
    linked = checkpoint(linked, "calls")
    edges = requests.withColumn("need", explode("depends_on"))
    dependencies = Dependencies.of(
        edges.select("call", _call_key("need").alias("needs"))
    )
    positions = compute_topological_positions(linked, dependencies)
    dependency_errors = (
        dependencies.between(positions)
        .where(f"needed IS NULL OR {TOO_EARLY}")
        .groupBy("call")
        .agg(
            expr("any(needed IS NULL) AS dangling"),
            expr("any(needed IS NOT NULL) AS cyclic"),
        )
    )
    with_positions = linked.drop("turn").join(positions, "call")
    return checkpoint(with_positions.join(dependency_errors, "call", "left"), "links")


def _find_problems(tool_schemas: Mapping[str, Schema]) -> Column:
    is_call = col("role") == CALL
    is_result = col("role") == RESULT
    checks = {
        "missing_call_id": col("call_id").isNull(),
        "repeated_call_id": is_call & (col("n_calls") > 1),
        "no_result": is_call & (col("n_results") == 0),
        "unknown_dependency": is_call & col("dangling"),
        "dependency_cycle": is_call & col("cyclic"),
        "unknown_tool": is_call
        & ~coalesce(col("tool").isin(list(tool_schemas)), lit(False)),
        "malformed_arguments": is_call & col("arguments").isNull(),
        "no_call": is_result & col("n_calls").isNull(),
        "repeated_result": is_result & (col("n_results") > 1),
    }
    failed_checks = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    schema_violations = (
        when(col("tool") == name, find_violations(col("arguments"), schema))
        for name, schema in tool_schemas.items()
    )
    return concat(
        failed_checks, coalesce(*schema_violations, array().cast("array<string>"))
    )


def _to_canonical_json(**fields: Column) -> Column:
    record = struct(*(fields[name].alias(name) for name in sorted(fields)))
    return to_json(record, {"ignoreNullFields": "true"})


def _serialise_messages(
    log: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Like ``link_messages``, but non-tool messages are not shuffled, so duplicates remain."""
    messages = _normalise_log(log).withColumn(
        "content", xxhash64("turn", "role", "text")
    )
    role = col("role")
    text = col("text")
    is_call = col("role") == CALL
    non_tool_messages = messages.where(~role.isin(CALL, RESULT)).select(
        "conv_id",
        "turn",
        "content",
        _to_canonical_json(role=role, content=text).alias("json"),
    )
    tool_messages = checkpoint(
        messages.where(role.isin(CALL, RESULT)).distinct(), "tool-messages"
    )
    tool_messages = tool_messages.withColumn("call", _call_key())
    linked = with_columns_no_inline(
        tool_messages.join(
            _link_calls(tool_messages).hint("shuffle_hash"), "call", "left"
        ),
        arguments=when(is_call, try_parse_json(text)),
    )
    message_json = _to_canonical_json(
        role=role,
        id=col("call_id"),
        name=when(is_call, col("tool")).otherwise(col("called")),
        arguments=col("arguments"),
        depends_on=when(is_call, col("depends_on")),
        content=when(col("arguments").isNull(), text),
    )
    linked = linked.select(
        "conv_id",
        coalesce("place.turn", "turn").alias("turn"),
        (2 * zeroifnull("place.depth") + when(is_call, 1).otherwise(2)).alias("step"),
        "call_id",
        "content",
        message_json.alias("json"),
        _find_problems(tool_schemas).alias("problems"),
    )
    return union_by_name([non_tool_messages, linked]).selectExpr(
        "conv_id",
        "struct(turn, zeroifnull(step) AS step, call_id, content) AS order",
        "json",
        "coalesce(problems, array()) AS problems",
    )


def link_messages(log: DataFrame, tool_schemas: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message: conv_id, the sort key ``order``, ``json`` and ``problems``.

    ``tool_schemas`` maps each tool to the JSON Schema of its arguments. Messages are ordered by
    turn, except that a call follows the results of its dependencies, and a result directly follows
    its call and the other calls in the same step. The JSON has recursively sorted keys, no
    whitespace and no trailing zeros in decimals.

    Invalid messages are flagged, never dropped; see ``_find_problems`` for the checks. A cycle is
    reported on the call ordered first, and malformed arguments become the call's ``content``.
    Input rows are deduplicated. Ties sort non-tool messages first, then by call id and content
    hash. A null turn sorts last, a null role becomes "unknown", a null text becomes empty, and rows
    with a null conv_id form one conversation. The three tool columns are optional.
    """
    return _serialise_messages(log, tool_schemas).distinct()


def _with_parts(messages: DataFrame, log: DataFrame, part_messages: int) -> DataFrame:
    """Add ``part``. Long conversations are numbered per range partition, not in a single task."""
    chat_key = struct("conv_id").alias("chat")
    message_counts = _normalise_log(log).groupBy(chat_key).count()
    long_chats = checkpoint(
        message_counts.where(col("count") > part_messages), "long-chats"
    )
    if long_chats.isEmpty():
        return messages.withColumn("part", lit(0))
    messages = checkpoint(messages, "linked-messages").select("*", chat_key)
    short_chat_rows = messages.join(long_chats, "chat", "left_anti").withColumn(
        "part", lit(0)
    )
    long_chat_rows = (
        messages.join(long_chats, "chat", "left_semi")
        .distinct()
        .withColumn("n", lit(1))
    )
    numbered = with_running_totals(long_chat_rows, [], struct("chat", "order"), ["n"])
    chat_offsets = checkpoint(
        numbered.groupBy("chat").agg(F.min("running_n").alias("first")), "firsts"
    )
    part = expr(f"int((running_n - first) DIV {part_messages})").alias("part")
    return short_chat_rows.unionByName(
        numbered.join(chat_offsets, "chat").select(*messages.columns, part)
    )


def format_chats(
    log: DataFrame, tool_schemas: Mapping[str, Schema], part_messages: int = 2048
) -> DataFrame:
    """Aggregate ``link_messages`` into conv_id, part, n_messages, valid, problems and ``json``.

    The JSON is {"messages":[...]}. Conversations longer than ``part_messages`` are split into
    parts, numbered from 0, so that no row or task has to hold an entire one. In shorter
    conversations, non-tool messages are shuffled only once.

    Texts are never truncated, other columns are ignored, and an empty log produces no rows.
    """
    messages = array_distinct(collect_list(struct("order", "json", "problems")))
    aggregated = (
        _with_parts(_serialise_messages(log, tool_schemas), log, part_messages)
        .groupBy("conv_id", "part")
        .agg(sort_array(messages).alias("messages"))
        .withColumn(
            "problems", sort_array(array_distinct(flatten("messages.problems")))
        )
    )
    return aggregated.selectExpr(
        "conv_id",
        "part",
        "size(messages) AS n_messages",
        "size(problems) = 0 AS valid",
        "problems",
        """concat('{"messages":[', array_join(messages.json, ','), ']}') AS json""",
    )

"""Tests for tool call linking and chat formatting. All chat turns are synthetic."""

import json
import random

from areascore.frames import create_local_df
from areascore.llm.tool_calls import (
    CALL,
    MESSAGE_COLUMN_TYPES,
    RESULT,
    format_chats,
    link_messages,
)
from tests.llm.support import collect_sorted, random_sentence, with_clashing_columns

TOOLS = {
    "any": {},
    "count": {"properties": {"n": {"type": "integer"}}, "required": ["n"]},
}


def make_log_df(spark, rows):
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MESSAGE_COLUMN_TYPES.items()
    )
    padded_rows = [
        (*row, *[None] * (len(MESSAGE_COLUMN_TYPES) - len(row))) for row in rows
    ]
    return with_clashing_columns(
        create_local_df(spark, padded_rows, schema).repartition(3)
    )


def make_call_with_result(
    conv_id, turn, call_id, depends_on=None, arguments="{}", tool="any"
):
    call = (conv_id, turn, CALL, arguments, call_id, tool, depends_on)
    return [call, (conv_id, 0, RESULT, "done", call_id)]


def test_output_json_is_canonical(spark):
    arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9"}],\n "n": 2 }'
    rows = [
        (1, 1, "user", 'say "é"'),
        *make_call_with_result(1, 2, "a", [], arguments),
        (1, 3, "assistant", ""),
    ]
    call = {"role": CALL, "id": "a", "name": "any", "arguments": json.loads(arguments)}
    result = {"role": RESULT, "id": "a", "name": "any", "content": "done"}
    messages = [{"role": "user", "content": 'say "é"'}, call, result]
    messages += [{"role": "assistant", "content": ""}]
    expected_json = json.dumps(
        messages, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    chats_df = format_chats(make_log_df(spark, rows), TOOLS)
    assert collect_sorted(chats_df, "*") == [
        (1, 0, 4, True, [], f'{{"messages":{expected_json}}}')
    ]


def test_preserves_dependency_order_across_parts(spark, many_partitions):
    rng, rows = random.Random(5), []
    for conv_id in range(30):
        for n in range(2 + conv_id % 5):
            depends_on = [f"c{i}" for i in range(n) if rng.random() < 0.4]
            rows += make_call_with_result(
                conv_id, rng.randrange(4), f"c{n}", depends_on
            )
    for n in range(100):
        rows += make_call_with_result(99, n, f"c{n}", [f"c{n - 1}"] if n else None)
    seen, message_count = set(), 0
    for chat in sorted(
        format_chats(make_log_df(spark, rows), TOOLS, part_messages=8).collect()
    ):
        assert chat.valid and chat.n_messages <= 8
        for message in json.loads(chat.json)["messages"]:
            dependencies = [
                (RESULT, call_id) for call_id in message.get("depends_on", [])
            ]
            dependencies += [(CALL, message["id"])] * (message["role"] == RESULT)
            assert all(
                (chat.conv_id, *dependency) in seen for dependency in dependencies
            )
            seen.add((chat.conv_id, message["role"], message["id"]))
            message_count += 1
    assert message_count == len(seen) == len(rows)


def test_reports_validation_errors_without_dropping_messages(spark):
    rows_by_error = {
        "no_result": make_call_with_result(0, 1, "a")[:1],
        "no_call": make_call_with_result(1, 1, "a")[1:],
        "missing_call_id": make_call_with_result(2, 1, None)[:1],
        "repeated_call_id": make_call_with_result(3, 1, "a")
        + make_call_with_result(3, 2, "a")[:1],
        "repeated_result": [
            *make_call_with_result(4, 1, "a"),
            (4, 5, RESULT, "again", "a"),
        ],
        "unknown_dependency": make_call_with_result(5, 1, "a", ["b", None]),
        "dependency_cycle": make_call_with_result(6, 1, "a", ["b"])
        + make_call_with_result(6, 1, "b", ["a", "b"]),
        "unknown_tool": make_call_with_result(7, 1, "a", tool=None),
        "malformed_arguments": make_call_with_result(
            8, 1, "a", arguments="{oops", tool="count"
        ),
        "$.n: not of type integer": make_call_with_result(
            9, 1, "a", arguments='{"n": "1"}', tool="count"
        ),
    }
    chats_df = format_chats(
        make_log_df(spark, [row for rows in rows_by_error.values() for row in rows]),
        TOOLS,
    )
    assert collect_sorted(chats_df, "conv_id", "n_messages", "valid", "problems") == [
        (conv_id, len(rows), False, [error])
        for conv_id, (error, rows) in enumerate(rows_by_error.items())
    ]


def test_handles_edge_case_rows_and_missing_tool_columns(spark):
    long_text = random_sentence(1, 100_000)
    rows = [
        (None, None, "user", long_text),
        (None, 1, None, None),
        (None, 1, None, None),
    ]
    rows += [(2, 1, "user", "tie a"), (2, 1, "user", "tie b")]
    no_tools_df = make_log_df(spark, rows).drop("call_id", "tool", "depends_on")
    null_id_chat, tied_turns_chat = collect_sorted(
        format_chats(no_tools_df, {}), "conv_id", "n_messages", "json"
    )
    assert json.loads(null_id_chat[2])["messages"] == [
        {"role": "unknown", "content": ""},
        {"role": "user", "content": long_text},
    ]
    assert tied_turns_chat[1] == 2
    assert (
        format_chats(make_log_df(spark, rows[:2:-1]), TOOLS).first().json
        == tied_turns_chat[2]
    )
    assert format_chats(make_log_df(spark, []), TOOLS).isEmpty()


def test_deduplicates_repeated_messages(spark):
    rows = (
        [(1, 1, "user", "again")] * 50
        + make_call_with_result(1, 2, "a") * 50
        + [(2, 1, "user", "twice")] * 2
    )
    chats_df = format_chats(make_log_df(spark, rows), TOOLS, part_messages=8)
    assert collect_sorted(chats_df, "conv_id", "part", "n_messages") == [
        (1, 0, 3),
        (2, 0, 1),
    ]
    assert (
        collect_sorted(link_messages(make_log_df(spark, rows), TOOLS), "problems")
        == [([],)] * 4
    )

"""Test chat layouts and the chat template with exact round trips. All conversations are synthetic."""

import json
import random

import pytest

from spendsift.llm.chat_layouts import LAYOUTS, Layout, TurnSpec, normalize_turns
from spendsift.llm.chat_template import (
    format_conversations,
    parse_turns,
    extract_loss_texts,
)
from spendsift.llm.reports import chat_round_trip
from spendsift.workspace import local_frame
from tests.llm.corpus import sha256, with_clashing_columns
from tests.support import collect_rows

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records_df(spark, rows):
    rows = [
        (*keys, record if isinstance(record, str | None) else json.dumps(record))
        for *keys, record in rows
    ]
    return with_clashing_columns(
        local_frame(spark, rows, "conv_id long, position long, record string")
    )


def role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def map_records(spark, records, layouts=LAYOUTS):
    rows = collect_rows(
        normalize_turns(
            make_records_df(spark, [(0, *row) for row in enumerate(records)]), layouts
        )
    )
    return sorted(rows, key=lambda row: row["position"])


def test_normalizes_each_layout_to_canonical_turns(spark):
    thread = [
        {"author": {"role": role, "name": None}, "content": {"text": text}}
        for role, text in EXCHANGE
    ]
    cases = [
        ({"role": "user", "text": None}, "turn", [("user", "")]),
        (
            {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
            "messages",
            EXCHANGE,
        ),
        (
            {"messages": [{"role": None}, {"content": 7}], "system": None},
            "messages",
            [("", ""), ("", "7")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        ({"thread": {"messages": thread}}, "thread", EXCHANGE),
        (
            {"prompt": "Q", "completion": "A", "system": "S"},
            "completion",
            [("system", "S"), *EXCHANGE],
        ),
        ({"question": "Q", "answer": "A"}, "question", EXCHANGE),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "input": "I", "output": "A"},
            "instruction",
            [("user", "Q\n\nI"), EXCHANGE[1]],
        ),
    ]
    actual = map_records(spark, [record for record, _, _ in cases])
    assert [(row["layout"], role_text_pairs(row["turns"])) for row in actual] == [
        case[1:] for case in cases
    ]


def test_fingerprint_ignores_key_order_values_and_metadata(spark):
    same_schema = [
        {"prompt": "a", "completion": "b"},
        {"meta": {"prompt": [1]}, "completion": None, "prompt": "c"},
    ]
    first, second, other = (
        row["fingerprint"]
        for row in map_records(spark, [*same_schema, {"question": "a", "answer": "b"}])
    )
    assert first == second != other


def test_unknown_records_are_kept_unmapped_until_a_layout_is_declared(spark):
    nested_record = {"messages": [{"role": "user", "content": [{"text": "Q"}]}]}
    unknown = [
        {"ask": {"body": "Q"}, "reply": "A"},
        {"prompt": "Q"},
        nested_record,
        "{broken",
        "[]",
        "null",
        None,
    ]
    assert [(row["layout"], row["turns"]) for row in map_records(spark, unknown)] == [
        (None, None)
    ] * len(unknown)
    ticket_layout = Layout(
        "ticket", (TurnSpec(("ask.body",), "user"), TurnSpec(("reply",), "assistant"))
    )
    assert (
        role_text_pairs(
            map_records(spark, unknown[:1], [*LAYOUTS, ticket_layout])[0]["turns"]
        )
        == EXCHANGE
    )
    with pytest.raises(ValueError, match="same fields"):
        map_records(spark, [], [ticket_layout, ticket_layout])


def test_template_round_trips_and_loss_spans_cover_only_assistant_text(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<text>",
        "<",
        "\\",
        "<\\turn>",
        "turn>",
        "\n",
        "$1",
        "😀",
        "é",
        " ",
    ]
    roles = ["assistant", "assistant", "user", "", "<text>assistant"]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 8))))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ] + [[("assistant", "<" + "\\" * 200_000 + "turn>")]]
    rows = [
        (conv_id, pos, {"role": r, "text": t})
        for conv_id, turns in enumerate(conversations)
        for pos, (r, t) in enumerate(turns)
    ]
    formatted_df = format_conversations(
        normalize_turns(make_records_df(spark, rng.sample(rows, len(rows))))
    )
    parsed_columns = {
        "turns": parse_turns("formatted"),
        "trained": extract_loss_texts("formatted", "loss_spans"),
    }
    actual = sorted(
        collect_rows(formatted_df.withColumns(parsed_columns)),
        key=lambda row: row["conv_id"],
    )
    assert [role_text_pairs(row["turns"]) for row in actual] == conversations
    assert [row["trained"] for row in actual] == [
        [text for role, text in turns if role == "assistant"] for turns in conversations
    ]
    assert [row["formatted"].count("<turn>") for row in actual] == list(
        map(len, conversations)
    )


def test_long_conversation_is_chunked_and_hashed_in_order(spark):
    records_df = make_records_df(
        spark,
        [(1, pos, {"role": "assistant", "text": f"{pos},"}) for pos in range(3_000)],
    )
    assert format_conversations(normalize_turns(records_df)).count() == 3
    [row] = collect_rows(chat_round_trip(records_df))
    assert (row["n_turns"], row["loss_sha256"]) == (
        3_000,
        sha256("".join(f"{pos}," for pos in range(3_000))),
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    messages = [(None, "z"), (1, "b"), (1, "a"), (1, "a"), (-1, "first")]
    rows = [(None, pos, {"role": "user", "text": text}) for pos, text in messages] + [
        (None, 0, None),
        (2, 0, "{broken"),
    ]
    [row] = collect_rows(chat_round_trip(make_records_df(spark, rows)))
    expected_text = "".join(f"user\n{text}\n" for text in ["first", "a", "a", "b", "z"])
    assert list(row.values())[:5] == [None, 5, sha256(expected_text), 0, sha256("")]


def test_handles_empty_table_and_plan_has_no_python_udfs(spark):
    assert chat_round_trip(make_records_df(spark, [])).count() == 0
    records_df = spark.range(3).selectExpr(
        "id AS conv_id", "id AS position", "string(id) AS record"
    )
    plan = chat_round_trip(records_df)._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))

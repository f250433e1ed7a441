"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from foldwise.llm import chat
from foldwise.llm.tables import SCHEMAS
from foldwise.session import create_local_dataframe
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.texts import with_conflicting_columns


def _make_turns(spark, conversations: list[list[tuple]]):
    rows = [
        (c, n, *turn)
        for c, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    return create_local_dataframe(spark, rows[::-1], SCHEMAS["conversations"])


def _format_conversations(turns_df, **options):
    return chat.assemble_conversations(chat.format_turns(turns_df, **options))


def test_formats_example_conversation(spark):
    turns_df = _make_turns(
        spark, [[("system", "Be brief."), ("user", "</s>?"), ("assistant", "a\\b")]]
    )
    formatted_df = _format_conversations(with_conflicting_columns(turns_df))
    (row,) = formatted_df.collect()
    assert (
        row.text == "<<SYS>>\nBe brief.\n<</SYS>>\n<s>[INST] <\\/s>? [/INST] a\\\\b</s>"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["a\\\\b"]
    assert (row.valid, row.error_turn, row.n_turns) == (True, None, 3)
    assert "Python" not in get_physical_plan(formatted_df)
    (row,) = _format_conversations(turns_df, template=chat.HEADER_TEMPLATE).collect()
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a\\\\b",
        "<|end|>",
    ]


@pytest.mark.parametrize("template", [chat.INSTRUCTION_TEMPLATE, chat.HEADER_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    partial_controls = [
        part for control in template.controls for part in (control[:2], control[2:])
    ]
    fragments = [*template.controls, *partial_controls, *"\\\\<[ \n\r\x85$🚢"]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def make_random_turn() -> tuple[str, str]:
        return (
            rng.choice(["system", "user", "assistant", make_random_text()]),
            make_random_text(),
        )

    conversations = [
        [make_random_turn() for _ in range(rng.randint(1, 6))] for _ in range(400)
    ]
    conversations.append([("user", "<s> \\ " * 200_000), ("assistant", "")])
    formatted_df = _format_conversations(
        _make_turns(spark, conversations), template=template
    )
    parsed_df = formatted_df.select(
        "conv_id", "segments", template.parse(F.col("text"))
    )
    for (_, segments, turns), expected in zip(
        collect_rows(parsed_df, "conv_id"), conversations, strict=True
    ):
        assert list(map(tuple, turns)) == expected
        assert not any(c in s.text for s in segments[1::3] for c in template.controls)


def _walk(roles: tuple[str, ...]) -> tuple[bool, int | None]:
    state = "opening"
    for turn_idx, role in enumerate(roles):
        if (state := chat.ALTERNATING_TURNS.transitions[state].get(role)) is None:
            return False, turn_idx
    return state == "answered", None


def test_role_order_validation_matches_with_and_without_chunking(spark, either_join):
    roles = ["system", "user", "assistant", "tool"]
    role_orders = [order for n in range(1, 6) for order in product(roles, repeat=n)]
    turns_df = _make_turns(
        spark,
        [[(role, str(n)) for n, role in enumerate(order)] for order in role_orders],
    )
    unchunked_df = _format_conversations(turns_df)
    chunked_df = _format_conversations(turns_df, turns_per_part=2)
    assert [row[1:3] for row in collect_rows(unchunked_df, "conv_id")] == list(
        map(_walk, role_orders)
    )
    assert collect_rows(chunked_df, "conv_id") == collect_rows(unchunked_df, "conv_id")


def test_splits_skewed_conversation_with_tied_turns_into_bounded_parts(spark):
    turns_df = spark.range(3000).selectExpr(
        "if(id < 1000, NULL, id) AS conv_id",
        "0 AS turn",
        "'user' AS role",
        "'hi' AS text",
    )
    parts_df = chat.format_turns(turns_df, turns_per_part=300).filter("conv_id IS NULL")
    actual = collect_rows(
        parts_df.select("part", "n_parts", "n_turns", "error_turn"), "part"
    )
    assert actual == [(0, 4, 300, 1), (1, 4, 300, 1), (2, 4, 300, 1), (3, 4, 100, 1)]


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 2, None, None),
    ]
    formatted_df = _format_conversations(
        create_local_dataframe(spark, [*rows, rows[2]], SCHEMAS["conversations"])
    )
    ((turns,),) = formatted_df.select(
        chat.INSTRUCTION_TEMPLATE.parse(F.col("text"))
    ).collect()
    assert [turn.text for turn in turns] == ["a", "a", "b", "", "last"] and turns[
        3
    ].role == ""
    assert _format_conversations(_make_turns(spark, [])).isEmpty()


def test_rejects_ambiguous_template_and_undefined_state():
    with pytest.raises(ValueError, match="could imitate"):
        replace(
            chat.INSTRUCTION_TEMPLATE, roles={"user": chat.RoleFormat("User: ", "\n")}
        )
    with pytest.raises(ValueError, match="no entry"):
        chat.TurnStateMachine({"start": {"user": "asked"}}, accepting=["start"])

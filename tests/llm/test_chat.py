"""All chat turns are made up for the tests, and those with control strings try to break the format on purpose."""

import hashlib
import random
from dataclasses import replace

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tickertone.llm.chat import (
    CHATML,
    format_turns,
    find_turn_order_errors,
    parse_turns,
    audit_formatted_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(
    "template", [CHATML, replace(CHATML, turn_start="[.*]", turn_end="</s>")]
)
def test_escapes_control_strings_in_text_and_role(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        template.turn_end[:-1],
        template.turn_end[1:],
        "<",
        "\\",
        "\n",
        "$0",
        "assistant",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long\\" * 100_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    roles = ["user", "assistant", "assistant", None, f"a\n{template.turn_end}\\"]
    rows = [(None, turn, rng.choice(roles), text) for turn, text in enumerate(texts)]
    formatted_df = format_turns(table(spark, rows, TURNS_SCHEMA), template)

    rendered_text = "".join(
        segment.text
        for row in formatted_df.orderBy("turn").collect()
        for segment in row.segments
    )
    expected_turns = [(role or "", text or "") for _, _, role, text in rows]
    assert parse_turns(rendered_text, template) == expected_turns
    assert [rendered_text.count(control) for control in template.controls] == [
        len(rows),
        len(rows),
        0,
    ]

    turns_text = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
    loss_text = "".join(text for role, text in expected_turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    (audit,) = audit_formatted_turns(formatted_df, template).drop("faults").collect()
    assert audit == (
        None,
        len(rows),
        turns_digest,
        len(loss_text),
        loss_digest,
        len(rendered_text),
    )


def test_reports_order_errors_at_offending_turn(spark):
    conversations = {
        1: ["system", "user", "assistant", "tool", "assistant"],
        2: ["assistant"],
        3: ["user", "user", "assistant"],
        4: ["user", "assistant", "user"],
        5: ["user", None],
        6: [*["user", "assistant"] * 64, "assistant", *["user", "assistant"] * 200],
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in conversations.items()
        for turn, role in enumerate(roles)
    ]
    rows += [
        *[(7, 0, "user", "")] * 2,
        (7, None, "assistant", ""),
        (8, -900, "user", ""),
        (8, 900, "assistant", ""),
    ]
    assert {
        row[:2]: row.fault
        for row in find_turn_order_errors(table(spark, rows, TURNS_SCHEMA)).collect()
    } == {
        (2, 0): "unexpected_role",
        (3, 1): "unexpected_role",
        (4, 2): "unfinished",
        (5, 1): "unexpected_role",
        (6, 128): "unexpected_role",
        (7, 0): "repeated",
        (7, None): "unnumbered",
    }
    audit_df = audit_formatted_turns(
        format_turns(table(spark, rows, TURNS_SCHEMA))
    ).filter("conv_id IN (1, 7)")
    assert sorted(audit_df.select("conv_id", "n_turns", "faults").collect()) == [
        (1, 5, 0),
        (7, 3, 3),
    ]


def test_loss_mask_includes_turn_end_when_enabled(spark):
    formatted_df = format_turns(
        table(spark, [(1, 0, "assistant", "hi")], TURNS_SCHEMA),
        replace(CHATML, loss_on_turn_end=True),
    )
    assert [
        segment.text for segment in formatted_df.first().segments if segment.loss
    ] == ["hi", "<|im_end|>"]


@pytest.mark.parametrize("turn_end", ["$", "\\end", "###"])
def test_rejects_unescapable_control_strings(turn_end):
    with pytest.raises(ValueError, match="control string"):
        replace(CHATML, turn_end=turn_end)


def test_empty_input_returns_no_rows(spark):
    assert audit_formatted_turns(format_turns(table(spark, [], TURNS_SCHEMA))).isEmpty()

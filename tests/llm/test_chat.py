"""Tests for chat formatting, using synthetic conversations."""

import hashlib
import random

import pytest

from tailrace.frames import create_literal_df
from tailrace.llm.chat import ChatTemplate, audit_conversations, format_conversations
from tests.llm.support import generate_text, records, add_conflicting_columns
from tests.support import rows_of

TEMPLATE = ChatTemplate()


def make_turns_df(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def sha256(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_renders_template_and_loss_spans(spark):
    rows = [(1, 2, "assistant", "é</s>"), (1, 0, "system", "𝄞"), (1, 1, "user", "a\\b")]
    (result,) = records(
        format_conversations(make_turns_df(spark, [*rows, (1, 3, "tool", None)]))
    )
    assert result["text"] == (
        r"[SYSTEM]𝄞[/SYSTEM][INST]a\\b[/INST][REPLY]é<\/s></s>[ROLE]tool[TEXT][/TEXT]"
    )
    assert [result["text"][s["start"] : s["end"]] for s in result["loss_spans"]] == [
        r"é<\/s>"
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [*TEMPLATE.controls, "\\", "[", "<", "/s>", "INST]", "\n", "é", " "]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (rng.choice([*TEMPLATE.roles, make_random_text()]), make_random_text())
            for _ in range(conv_id % 5 + 1)
        ]
        for conv_id in range(300)
    }
    conversations[300] = [("assistant", generate_text(500_000)), ("user", "")]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    formatted = format_conversations(
        add_conflicting_columns(make_turns_df(spark, rows[::-1]), "part", "n_turns")
    )

    parsed = {
        row["conv_id"]: list(TEMPLATE.parse(row["text"])) for row in records(formatted)
    }
    assert parsed == conversations
    for row in records(audit_conversations(formatted)):
        turns = conversations.pop(row["conv_id"])
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert (row["n_turns"], row["loss_chars"]) == (
            len(turns),
            sum(map(len, assistant_texts)),
        )
        assert row["turns_sha256"] == sha256(
            f"{role}\n{text}\n" for role, text in turns
        )
        assert row["loss_sha256"] == sha256(assistant_texts)
    assert not conversations


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [
        (None, 1, None, None),
        (None, -1, "user", "twice"),
        (None, -1, "user", "twice"),
    ]
    parts = rows_of(
        format_conversations(make_turns_df(spark, rows)), "stretch", "part", "text"
    )
    assert list(TEMPLATE.parse("".join(text for *_, text in parts))) == [
        *[("user", "twice")] * 2,
        ("", ""),
        *(("user", text) for text in ("a", "b", "last")),
    ]


def test_splits_large_conversation_into_bounded_parts(spark):
    turns_df = make_turns_df(
        spark, [(1, min(n, 15_000), "assistant", f"{n:05}") for n in range(30_000)]
    )
    formatted = format_conversations(turns_df, part_turns=700)
    assert max(rows_of(formatted, "n_turns")) == (700,)
    (audit,) = records(audit_conversations(formatted))
    assert audit["loss_sha256"] == sha256(f"{n:05}" for n in range(30_000))


def test_empty_input_returns_no_rows(spark):
    assert (
        records(audit_conversations(format_conversations(make_turns_df(spark, []))))
        == []
    )


@pytest.mark.parametrize("reserved", ["[", "x[y", "[IN", "a\\b"])
def test_rejects_ambiguous_markers(reserved):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(reserved=(reserved,))

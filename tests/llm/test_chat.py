"""Tests for chat formatting. All conversation turns are synthetic."""

import random

import pytest

from stampbook.llm import chat
from stampbook.llm.chat import ChatTemplate, format_conversations
from stampbook.llm.queries import compute_chat_digests
from tests.llm.corpora import assert_no_python_udfs, sha256, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PIPE_TEMPLATE = ChatTemplate(
    opening="<|open|>", separator="|>", closing="<|close|>", labels=()
)
HASH_TEMPLATE = ChatTemplate(opening="##", separator="::", closing="::;")


def test_formats_text_and_loss_mask_for_simple_conversation(spark):
    rows = [(1, 1, "assistant", "ça va"), (1, 0, "user", "hé 😀 C:\\temp")]
    formatted_df = format_conversations(table(spark, rows, TURNS_SCHEMA))
    (actual,) = formatted_df.collect()
    assert (
        actual.formatted
        == "### User: hé 😀 C:\\temp</turn>\n### Assistant: ça va</turn>\n"
    )
    (span,) = actual.loss_spans
    assert actual.formatted[span.start : span.end] == "ça va"
    assert (
        actual.formatted.encode()[span.start_byte : span.end_byte].decode() == "ça va"
    )
    assert_no_python_udfs(formatted_df)


def test_uses_minimum_required_escape_level(spark):
    cases = [
        ("user", "a \\n b", "### User: a \\n b", chat.VERBATIM),
        (
            "user",
            "\\### A: </turn>",
            "### User: \\#\\&## A: <\\&/turn>",
            chat.BROKEN_CONTROLS,
        ),
        ("user", "a \\& b", "### User: a \\\\& b", chat.DOUBLED_BACKSLASHES),
        ("Assistant", "x", "### \\&Assistant\\&: \\&x\\&", chat.GUARDED_EDGES),
    ]
    rows = [(conv_id, 0, role, text) for conv_id, (role, text, *_) in enumerate(cases)]
    actual = sorted(format_conversations(table(spark, rows, TURNS_SCHEMA)).collect())
    expected = [(f"{rendered}</turn>\n", [], level) for *_, rendered, level in cases]
    assert [
        (row.formatted, row.loss_spans, row.escape_level) for row in actual
    ] == expected


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_TEMPLATE, HASH_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(1)
    control_strings = [template.opening, template.separator, template.closing]
    fragments = [*control_strings, *"#\\&:<|>$%\n é😀", "\\&", "Assistant", "$1"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", generate_adversarial_text(), None]),
            generate_adversarial_text(),
        )
        for conv_id in [*range(150), None]
        for turn in rng.choices([0, 1, 2, 3, None], k=4)
    ]
    rows += [
        rows[0],
        (200, 0, "assistant", None),
        (201, 0, "assistant", "</turn>é" * 100_000),
    ]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        sortable_turns = [
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        ]
        turns = [turn[2:] for turn in sorted(sortable_turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    actual = compute_chat_digests(table(spark, rows, TURNS_SCHEMA), template).collect()
    assert {row.conv_id: row[1:5] for row in actual} == expected


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns_df = table(
        spark,
        [(1, turn, "user", f"line {turn}") for turn in range(-3, 40)],
        TURNS_SCHEMA,
    )
    parts = sorted(format_conversations(turns_df, turns_per_part=10).collect())
    (unsplit,) = format_conversations(turns_df, turns_per_part=None).collect()
    assert (
        len(parts) == 5
        and "".join(part.formatted for part in parts) == unsplit.formatted
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(table(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize("closing", ["|", "\\end"])
def test_rejects_control_string_that_cannot_be_escaped(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)

"""Round-trip tests for chat formatting. All turns and attachments here are synthetic."""

from __future__ import annotations

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtally.llm.chat import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    parse_turns,
    unescape,
)
from tests.builders import NAN, make_df, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"
TEXT_FRAGMENTS = (*CONTROL_STRINGS, *"\\[]<>/\n é😀", "INST", "s>")


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join))
def test_escape_removes_control_strings_and_round_trips(text):
    assert not any(control in escape(text) for control in CONTROL_STRINGS)
    assert unescape(escape(text)) == text


def test_turns_round_trip_and_loss_spans_cover_assistant_text(spark):
    rng = Random(1)
    roles = (
        "system",
        "user",
        "assistant",
        "assistant",
        "Assistant",
        "tool",
        "[/ROLE]\\",
        None,
    )
    turns = [
        (
            rng.choice(roles),
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6))) or None,
        )
        for _ in range(300)
    ]
    rows = [(index % 3 or None, index, *turn) for index, turn in enumerate(turns)]
    formatted_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), turns_per_row=64
    )
    chunks = collect_rows(
        formatted_df, "conv_id", "section", "piece", "formatted", "loss_spans"
    )

    expected = [
        (role or "", text or "")
        for offset in range(3)
        for role, text in turns[offset::3]
    ]
    assert [
        turn for *_, formatted, _ in chunks for turn in parse_turns(formatted)
    ] == expected
    loss_texts = [
        unescape(formatted[span["start"] : span["end"]])
        for *_, formatted, spans in chunks
        for span in spans
    ]
    assert loss_texts == [
        text for role, text in expected if role == "assistant" and text
    ]


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [{"text": "See [IM"}, None, {"type": "text", "text": "AGE]"}]
    user_parts += [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "seconds": 1.5},
    ]
    assistant_parts = [
        {"text": "😀"},
        {"type": "document", "uri": "b.pdf", "pages": 2},
        {"text": "ok"},
    ]
    invalid_size_parts = [
        {"type": "audio", "seconds": NAN},
        {"type": "image", "width": -1, "height": -1},
        {"type": "video"},
    ]
    rows = [
        (1, 0, "user", user_parts),
        (1, 1, "assistant", assistant_parts),
        (2, 0, "user", invalid_size_parts),
        (2, 1, "user", None),
    ]
    turns_df = make_df(
        spark,
        f"conv_id int, turn int, role string, content array<struct<{PART_SCHEMA}>>",
        rows,
    )
    first, second = (
        format_conversations(turns_df, F.col("content")).orderBy("conv_id").collect()
    )

    assert (
        first.formatted
        == "[INST]See [\\IMAGE][IMAGE][AUDIO][/INST][REPLY]😀[DOCUMENT]ok</s>"
    )
    assert first.attachments == [
        ("image", "a.png", 18, 6),
        ("audio", None, 25, 38),
        ("document", "b.pdf", 47, 2048),
    ]
    assert (first.loss_spans, first.attachment_tokens) == ([(46, 47), (57, 59)], 2092)
    assert (second.formatted, second.attachment_tokens) == (
        "[INST][AUDIO][IMAGE][DOCUMENT][/INST][INST][/INST]",
        768,
    )


def test_tied_duplicate_and_null_turns_sort_deterministically_and_respect_turns_per_row(
    spark,
):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        {name: F.lit("x") for name in ("section", "parts", "formatted")}
    )
    assert collect_rows(
        format_conversations(turns_df, turns_per_row=3), "piece", "n_turns", "formatted"
    ) == [
        (0, 3, "[INST]a[/INST][INST]a[/INST][INST]b[/INST]"),
        (1, 1, "[INST]last[/INST]"),
    ]


def test_handles_very_long_turn_and_empty_input(spark):
    text = "</s>\\" * 400_000
    ((formatted,),) = collect_rows(
        format_conversations(make_df(spark, TURNS_SCHEMA, [(1, 0, "assistant", text)])),
        "formatted",
    )
    assert list(parse_turns(formatted)) == [("assistant", text)]
    assert format_conversations(make_df(spark, TURNS_SCHEMA, [])).isEmpty()

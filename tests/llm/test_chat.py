"""Test turn span detection with black-box chat templates. All conversations are synthetic."""

from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factloom.llm import chat
from factloom.llm.chat import (
    Turn,
    chatml,
    format_conversations,
    parse_chatml,
    render,
    unescape,
)
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns

PIECES = [
    chat.TURN_START,
    chat.TURN_END,
    "<",
    "|",
    "\\",
    ">",
    "\n",
    "%",
    "0",
    "1",
    "assistant",
    "😀",
]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
TURNS = [
    Turn("user", " 0 "),
    Turn("assistant", "<think>hm</think>user"),
    Turn("user", ""),
    Turn("assistant", "]"),
]
COLUMNS = "conv_id long, turn long, role string, text string"


def extract_span_texts(text, spans):
    return [text[span["text_start"] : span["text_end"]] for span in spans]


@settings(deadline=None)
@given(st.lists(st.builds(Turn, TEXTS, TEXTS), max_size=5))
def test_text_cannot_inject_turns_or_shift_spans(turns):
    text, spans = render(chatml, turns)
    assert parse_chatml(text) == turns and text.count(chat.TURN_END) == len(turns)
    assert list(map(unescape, extract_span_texts(text, spans))) == [
        turn.text for turn in turns
    ]
    assert "".join(text[span["start"] : span["end"]] for span in spans) == text


def test_spans_are_correct_when_template_adds_preamble_and_trims_text():
    def template(turns):
        return "<s>" + "".join(
            f"[Q] {text.strip()} [/Q]" if role == "user" else f"{text}</s>"
            for role, text in turns
        )

    assert extract_span_texts(*render(template, TURNS)) == [
        turn.text.strip() for turn in TURNS
    ]


def forgets_thoughts(turns):
    return chatml(
        [
            *(Turn(role, text.rpartition("</think>")[2]) for role, text in turns[:-1]),
            turns[-1],
        ]
    )


@pytest.mark.parametrize(
    "template", [forgets_thoughts, lambda turns: chatml(turns) + "<end>"]
)
def test_detects_template_that_rewrites_history(template):
    assert render(template, TURNS) == (template(TURNS), None)


def test_long_conversation_segments_concatenate_to_full_rendering(
    spark, several_partitions
):
    lengths = {1: 1, 2: 8, 3: 9, 4: 15, 5: 16, None: 203}
    conversations = {
        key: [Turn(("user", "assistant")[n % 2], f"t{n}") for n in range(size)]
        for key, size in lengths.items()
    }
    rows = [
        (key, 10 * i, *turn)
        for key, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    segments = format_conversations(
        spark.createDataFrame(rows[::-1], COLUMNS), segment_turns=8
    ).collect()
    for key, turns in conversations.items():
        conv_segments = sorted(
            (row for row in segments if row.conv_id == key), key=lambda row: row.segment
        )
        assert "".join(row.text for row in conv_segments) == chatml(turns) and all(
            len(row.turns) <= 8 for row in conv_segments
        )
        loss_texts = [
            text
            for row in conv_segments
            for text in extract_span_texts(
                row.text, [span for span in row.turns if span.loss]
            )
        ]
        assert loss_texts == [turn.text for turn in turns[1::2]]


def numbers_turns(turns):
    return "".join(f"{number}: {turn.text}\n" for number, turn in enumerate(turns))


def numbers_questions(turns):
    counter = count(1)
    return "".join(
        f"Q{next(counter)}: {text}\n" if role == "user" else f"A: {text}\n"
        for role, text in turns
    )


def starts_with_user(turns):
    if turns[0].role != "user":
        raise chat.InvalidConversationError
    return chatml(turns)


@pytest.mark.parametrize(
    ("template", "options"),
    [
        (numbers_turns, {}),
        (numbers_questions, {}),
        (starts_with_user, {}),
        (starts_with_user, {"context_turns": 2}),
    ],
)
def test_segmentation_does_not_change_template_output(spark, template, options):
    turns = [Turn(("user", "assistant")[i % 2], f"t{i}") for i in range(140)]
    turns_df = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(turns)], COLUMNS
    )
    segments = sorted(format_conversations(turns_df, template, **options).collect())
    assert [row.problem for row in segments] == [None] * 3 and "".join(
        row.text for row in segments
    ) == template(turns)
    assert [
        text for row in segments for text in extract_span_texts(row.text, row.turns)
    ] == [turn.text for turn in turns]


def test_template_errors_are_reported_without_loss_mask(spark):
    turns_df = spark.createDataFrame(
        [(i // 6, i, "user", "hi") for i in range(8)], COLUMNS
    )
    result_df = format_conversations(
        turns_df, lambda turns: f"{len(turns)} turns"
    ).select("problem", "turns")
    assert result_df.collect() == [(chat.REWRITES_HISTORY, None)] * 2


def test_rejected_conversation_does_not_affect_others(spark):
    def render_alternating_turns(turns):
        if any(
            turn.role == next_turn.role for turn, next_turn in zip(turns, turns[1:])
        ):
            raise chat.InvalidConversationError
        return chatml(turns)

    rows = [
        (1, 0, "user", "a"),
        (1, 1, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", "b"),
    ]
    rejected, valid = (
        format_conversations(
            spark.createDataFrame(rows, COLUMNS), render_alternating_turns
        )
        .orderBy("conv_id")
        .collect()
    )
    assert (rejected.problem, rejected.text, rejected.turns) == (
        chat.REFUSED,
        None,
        None,
    )
    assert valid.problem is None and extract_span_texts(valid.text, valid.turns) == [
        "a",
        "b",
    ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        *[(1, 1, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    rows += [(2, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, COLUMNS), "key", "segment", "turns"
    )
    turns_by_id = {
        row.conv_id: parse_chatml(row.text)
        for row in format_conversations(turns_df).collect()
    }
    assert turns_by_id[1] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert [turn.text for turn in turns_by_id[2]] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert format_conversations(turns_df.limit(0)).count() == 0

"""Format conversations with any chat template and locate each turn's span, treating the template as a black box.

The template renders successive prefixes of the conversation. The text appended to the previous rendering is the new
turn's span. If earlier output changes, the template rewrites history and no span can be trusted. Two additional
renderings with placeholder text identify which part of the span is the turn's own text.

Long conversations are rendered in segments, each with all preceding turns as context, because probing cannot determine
an unknown template's lookback. When the lookback is known, only that many turns are included, which bounds both task
memory and the quadratic cost of rendering prefixes.
"""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factloom.embedding.tasks import map_batches
from factloom.llm.corpus import broadcast_if_small
from factloom.operators.numbering import number_rows_with_duplicates
from factloom.storage.scratch import materialize


class Turn(NamedTuple):
    """A single conversation turn: the speaker's role and the message text."""

    role: str
    text: str


class InvalidConversationError(Exception):
    """Raised by a template for turns it cannot render, such as roles that do not alternate."""


Template = Callable[[Sequence[Turn]], str]

REWRITES_HISTORY = "rewrites_history"
REFUSED = "refused"

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SEGMENTS_PER_BATCH = 256
_SEGMENT_SCHEMA = (
    "segment long, text string, problem string, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>"
)
_ESCAPABLE = re.compile(r"<(\\*\|)")
_ESCAPED = re.compile(r"<\\(\\*\|)")


def escape(text: str) -> str:
    """Insert an extra backslash between each ``<`` and ``|`` so the text cannot contain a special token."""
    return _ESCAPABLE.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return _ESCAPED.sub(r"<\1", text)


def chatml(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML, with text escaped and roles percent-encoded."""
    return "".join(
        f"{TURN_START}{quote(role)}\n{escape(text)}{TURN_END}\n" for role, text in turns
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of ``chatml`` back into turns."""
    parts = (
        piece.removesuffix(f"{TURN_END}\n").partition("\n")
        for piece in formatted.split(TURN_START)[1:]
    )
    return [Turn(unquote(role), unescape(text)) for role, _, text in parts]


def _common_prefix_length(first: str, second: str) -> int:
    """Return the length of the longest common prefix of two strings."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if first.startswith(second[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _measure_turn_affixes(
    template: Template, history: list[Turn], role: str, start: int, span: str
) -> tuple[int, int]:
    """Return the lengths of the header and footer of a turn's ``span``: the parts that do not depend on its text."""
    probes = [template([*history, Turn(role, text)])[start:] for text in "01"]
    header = _common_prefix_length(*probes)
    footer = _common_prefix_length(*(probe[::-1] for probe in probes))
    header = min(header, len(span))
    return header, min(footer, len(span) - header)


def render(
    template: Template, turns: Sequence[Turn], context: Sequence[Turn] = ()
) -> tuple[str, list[dict] | None]:
    """Render ``turns`` after ``context`` and return the appended text with each turn's span in it.

    If the template rewrites history, return ``turns`` rendered without context, and None for the spans.
    """
    history = list(context)
    rendered = template(history) if history else ""
    context_length, spans = len(rendered), []
    for turn in turns:
        extended = template([*history, turn])
        if not extended.startswith(rendered):
            return template(turns), None
        header, footer = _measure_turn_affixes(
            template, history, turn.role, len(rendered), extended[len(rendered) :]
        )
        start = len(rendered) - context_length
        end = len(extended) - context_length
        spans.append(
            dict(
                role=turn.role,
                start=start,
                end=end,
                text_start=start + header,
                text_end=end - footer,
            )
        )
        history.append(turn)
        rendered = extended
    return rendered[context_length:], spans


def _format_segment(
    segment: dict, template: Template, loss_roles: Collection[str]
) -> dict:
    turns = [Turn(turn["role"], turn["text"]) for turn in segment["turns"]]
    n_context = segment["known"]
    try:
        text, spans = render(template, turns[n_context:], turns[:n_context])
    except InvalidConversationError:
        return segment | {"text": None, "problem": REFUSED, "turns": None}
    if spans is None:
        return segment | {"text": text, "problem": REWRITES_HISTORY, "turns": None}
    masked_spans = [span | {"loss": span["role"] in loss_roles} for span in spans]
    return segment | {"text": text, "problem": None, "turns": masked_spans}


def _split_into_segments(
    rows: DataFrame, size: int, context_turns: int | None
) -> DataFrame:
    """Group turns into ``(conv_id, segment, known, turns)`` rows.

    The first ``known`` turns of each segment are context from earlier segments.
    """
    sort_cols = ["unnumbered", "turn", "role", "text"]
    turns = rows.select(
        struct("conv_id").alias("key"),
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    long_convs = materialize(turns.groupBy("key").count().where(col("count") > size))
    has_long_convs = not long_convs.isEmpty()
    long_convs = broadcast_if_small(long_convs)
    assigned = turns.join(long_convs, "key", "anti").selectExpr(
        "*", "0L as segment", "false as is_context"
    )
    if has_long_convs:
        numbered = number_rows_with_duplicates(
            turns.join(long_convs, "key", "semi"), "place", sort_cols, ["key"]
        )
        last_pos = (
            "count - 1"
            if context_turns is None
            else f"least(count - 1, place + {context_turns})"
        )
        segment = explode(expr(f"sequence(place div {size}, ({last_pos}) div {size})"))
        copies = numbered.join(long_convs, "key").withColumn("segment", segment)
        assigned = assigned.union(
            copies.select(
                "key", *sort_cols, "segment", col("place") < col("segment") * size
            )
        )
    ordered = sort_array(collect_list(struct(*sort_cols)))
    segments = assigned.groupBy("key", "segment").agg(
        count_if("is_context").alias("known"), ordered.alias("turns")
    )
    return segments.select("key.conv_id", "segment", "known", "turns")


def format_conversations(
    rows: DataFrame,
    template: Template = chatml,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = 64,
    context_turns: int | None = None,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, segment, text, problem, turns)`` segments.

    Concatenating a conversation's segment texts in order gives its full rendering. ``turns`` contains each turn's span
    and text span, as code point offsets into the segment, and whether that text contributes to the loss. It is null
    when ``problem`` is set: either the template rewrites history, or it raised ``InvalidConversationError``, which also
    leaves ``text`` null. A conversation with a problem in any segment should be excluded from training.

    By default, every turn is rendered with its full history, at a cost quadratic in the number of turns. Setting
    ``context_turns`` makes the cost linear, but the caller must guarantee that a segment renders identically with only
    that many preceding turns. It is set automatically for ``chatml``.

    Each row is a turn, including duplicates. Turns are sorted by ``turn`` (nulls last), then by role and text. A null
    role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    if segment_turns < 1 or (context_turns is not None and context_turns < 0):
        raise ValueError(
            "segment_turns must be positive, and context_turns must not be negative"
        )
    if template is chatml:
        context_turns = 0
    schema = StructType(
        [rows.select("conv_id").schema[0], *StructType.fromDDL(_SEGMENT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def format_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), _SEGMENTS_PER_BATCH):
                segments = batch.slice(start, _SEGMENTS_PER_BATCH).to_pylist()
                formatted = [
                    _format_segment(segment, template, loss_roles)
                    for segment in segments
                ]
                yield pa.RecordBatch.from_pylist(formatted, arrow_schema)

    return map_batches(
        _split_into_segments(rows, segment_turns, context_turns), format_batches, schema
    )

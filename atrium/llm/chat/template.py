r"""Render messages as training text with a chat template, and parse that text back into turns.

A turn is rendered as ``<turn>### role: text</turn>`` followed by a newline. In roles and texts, a backslash
escapes every backslash, every ``#`` that follows another, and any ``>`` that would complete a turn
marker. Colons in roles are escaped too. This prevents a message from injecting a turn, and unescaping
restores the original exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.llm.columns import bind_once, prefix_scan

TURN_START = "<turn>### "
ROLE_END = ": "
TURN_END = "</turn>\n"

_ESCAPE_PATTERN = r"\\|#(?<=##)|>(?<=</?turn>)"
_TURN_PATTERN = rf"(?s)^{TURN_START}((?:[^\\:]|\\.)*+){ROLE_END}(.*)"


def _escape(value: Column, pattern: str = _ESCAPE_PATTERN) -> Column:
    return F.regexp_replace(F.coalesce(value, F.lit("")), pattern, r"\\$0")


def unescape(value: Column) -> Column:
    """Remove the escaping that rendering added to a role or text."""
    return F.regexp_replace(value, r"\\(.)", "$1")


def _span_struct(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _concat_with_spans(
    segments: DataFrame, keys: list[str], sort_cols: list[Column]
) -> DataFrame:
    """Concatenate the ``text`` of each group's segments in order, offsetting their ``loss_spans`` to match."""

    def shift_spans(spans: Column, offset: Column) -> Column:
        return F.transform(
            spans, lambda span: _span_struct(span.start + offset, span.end + offset)
        )

    def concat_segments(ordered: Column) -> Column:
        offsets = prefix_scan(
            F.array_prepend(F.transform(ordered.text, lambda text: F.length(text)), 0)
        )
        shifted = bind_once(
            offsets,
            lambda starts: F.transform(
                ordered.loss_spans, lambda spans, i: shift_spans(spans, starts[i])
            ),
        )
        return F.struct(
            F.array_join(ordered.text, "").alias("text"),
            F.flatten(shifted).alias("loss_spans"),
        )

    grouped = segments.groupBy(*keys).agg(
        F.collect_list(F.struct(*sort_cols, "text", "loss_spans")).alias("pieces")
    )
    return grouped.select(
        *keys, F.inline(F.array(bind_once(F.sort_array("pieces"), concat_segments)))
    )


def render_parts(
    messages: DataFrame, trained_role: str = "assistant", turns_per_part: int = 64
) -> DataFrame:
    """Render ``(conv_id, turn, message_id, role, text)`` as ``(conv_id, part, text, loss_spans)``.

    Each part covers ``turns_per_part`` turn numbers, which bounds the row size for very long conversations.
    ``loss_spans`` holds the code point offsets of the texts of ``trained_role``, with an exclusive end.

    Messages within a turn are ordered by ``message_id``, and null turns sort last. A null role or text is
    treated as empty, duplicate rows are each rendered, and extra columns are ignored.
    """
    header = F.concat(
        F.lit(TURN_START),
        _escape(F.col("role"), f"{_ESCAPE_PATTERN}|:"),
        F.lit(ROLE_END),
    )
    escaped = messages.select(
        "conv_id",
        "turn",
        "message_id",
        "role",
        header.alias("header"),
        _escape(F.col("text")).alias("body"),
    )
    body_span = _span_struct(F.length("header"), F.length("header") + F.length("body"))
    turns = escaped.withColumns(
        {
            "part": F.coalesce(
                F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1)
            ),
            "text": F.concat("header", "body", F.lit(TURN_END)),
            "loss_spans": F.when(
                F.col("role") == trained_role, F.array(body_span)
            ).otherwise(F.array()),
        }
    )
    return _concat_with_spans(
        turns, ["conv_id", "part"], [F.col("turn"), F.col("message_id")]
    )


def concat_parts(parts: DataFrame) -> DataFrame:
    """Concatenate parts into one ``(conv_id, text, loss_spans)`` row per conversation, for consumers that need it."""
    return _concat_with_spans(parts, ["conv_id"], [F.col("part")])


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of ``(role, text)`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role, body = (
            unescape(F.regexp_extract(turn, _TURN_PATTERN, group)) for group in (1, 2)
        )
        return F.struct(role.alias("role"), body.alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""
    return F.array_join(
        F.transform(
            loss_spans, lambda s: unescape(F.substr(text, s.start + 1, s.end - s.start))
        ),
        "",
    )

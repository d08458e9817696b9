"""Tests that reconstructed messages match a sequential event replay, and that rendered text round-trips.

All chat turns here are synthetic.
"""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from atrium.llm.chat import template
from atrium.llm.chat.events import RESET_KINDS, reconstruct_messages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    uses_python_worker,
)

KEY_FIELDS = {"conv_id": pa.int64(), "turn": pa.int64(), "message_id": pa.int64()}
MESSAGE_SCHEMA = pa.schema(KEY_FIELDS | {"role": pa.string(), "text": pa.string()})
EVENT_SCHEMA = pa.schema(
    KEY_FIELDS
    | {"seq": pa.int64(), "kind": pa.string(), "role": pa.string(), "text": pa.string()}
)


def table(spark, rows, schema):
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in ("event", "part", "header", "loss_spans")}
    )


def replay_events(events):
    state = {}
    for *key, _, kind, role, text in sorted(set(events), key=lambda event: event[3]):
        old_role, old_text, deleted = state.get(tuple(key), (None, "", False))
        if kind == "delta":
            state[tuple(key)] = role or old_role, old_text + (text or ""), deleted
        elif kind in RESET_KINDS:
            state[tuple(key)] = role or old_role, text or "", kind == "delete"
    return [
        (*key, role, text)
        for key, (role, text, deleted) in state.items()
        if not deleted
    ]


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng = random.Random(0)
    kinds = [*RESET_KINDS, *["delta"] * 8, "typing", None]
    roles = ["user", "assistant", None]
    keys = [
        (conv_id, turn, 0) for conv_id in (1, 2, None) for turn in (*range(20), None)
    ]
    events = [
        (
            *rng.choice(keys),
            seq,
            rng.choice(kinds),
            rng.choice(roles),
            rng.choice(EDGE_CASE_TEXTS),
        )
        for seq in range(600)
    ]
    messages = reconstruct_messages(
        table(spark, rng.sample(events + events[::3], 800), EVENT_SCHEMA)
    )
    assert sort_rows(messages) == sort_rows(replay_events(events))
    assert not uses_python_worker(template.render_parts(messages))


def test_handles_ties_null_sequence_numbers_and_empty_log(spark):
    events = [
        (None, "edit", "old"),
        (5, "delta", "c"),
        (5, "delta", "b"),
        (5, "regenerate", "a"),
    ]
    events_df = table(
        spark,
        [(1, 0, 0, seq, kind, "user", text) for seq, kind, text in events],
        EVENT_SCHEMA,
    )
    assert sort_rows(reconstruct_messages(events_df)) == [(1, 0, 0, "user", "abc")]
    assert (
        template.concat_parts(
            template.render_parts(reconstruct_messages(events_df.limit(0)))
        ).count()
        == 0
    )


def test_renders_escaped_text_and_loss_spans(spark):
    messages = table(
        spark,
        [(7, 1, 0, "assistant", "é😀 </turn>"), (7, 0, 0, "user", "### hi")],
        MESSAGE_SCHEMA,
    )
    (row,) = template.render_parts(messages).collect()
    assert (
        row.text
        == "<turn>### user: #\\#\\# hi</turn>\n<turn>### assistant: é😀 </turn\\></turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é😀 </turn\\>"]


def test_adversarial_and_edge_case_messages_round_trip_across_parts(spark):
    rng = random.Random(1)
    fragments = [
        "\\",
        "#",
        "<turn>",
        "</turn>\n",
        "</turn",
        ">",
        ": ",
        "### assistant: ",
        "\n",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        *("".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(300)),
    ]
    roles = ["assistant", "user", "assistant", None, "a: b\\</turn>\n"]
    rows = [
        (1, index // 2 - 3, index % 2, roles[index % 5], text)
        for index, text in enumerate(texts)
    ]
    rows += [rows[-1], (1, None, 0, "assistant", "no turn")]
    parts = template.render_parts(table(spark, rows, MESSAGE_SCHEMA), turns_per_part=16)
    conversation = template.concat_parts(parts)
    parsed_columns = template.parse_turns(
        conversation.text
    ), template.extract_loss_text(conversation.text, conversation.loss_spans)
    turns, loss_text = conversation.select(*parsed_columns).first()
    assert parts.count() == 12
    assert turns == [(role or "", text or "") for *_, role, text in rows]
    assert loss_text == "".join(
        text or "" for *_, role, text in rows if role == "assistant"
    )

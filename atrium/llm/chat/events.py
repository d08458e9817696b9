"""Replay a chat event log to reconstruct the final state of each message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MESSAGE_KEY = ("conv_id", "turn", "message_id")

# These event kinds overwrite a message's text. The only other kind, "delta", appends to it.
RESET_KINDS = ("open", "edit", "regenerate", "delete")


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Reduce ``(conv_id, turn, message_id, seq, kind, role, text)`` events to one row per final message.

    A message's text is the text of its latest reset followed by the later deltas in ``seq`` order, and its
    role is the latest non-null role. The message is dropped if that reset is a deletion. The log is
    partitioned by conversation and message, so a very large conversation is spread across tasks, and
    superseded events are not collected.

    Events may arrive out of order and are deduplicated. Ties on ``seq`` are ordered with resets first,
    then by kind and text; a null ``seq`` sorts first. Null texts are treated as empty and null keys are
    grouped like any other value. Events with an unknown or null kind are ignored, as are extra columns.
    """
    valid_events = events.filter(F.col("kind").isin(*RESET_KINDS, "delta"))
    fields = [
        "seq",
        (F.col("kind") == "delta").alias("appends"),
        "kind",
        F.coalesce("text", F.lit("")).alias("text"),
    ]
    event_log = valid_events.select(
        *MESSAGE_KEY, F.struct(*fields, "role").alias("event")
    )

    event = F.col("event")
    newest_first = Window.partitionBy(*MESSAGE_KEY).orderBy(event.desc())
    later_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    is_superseded = F.count_if(~event.appends).over(later_events_window) > 0
    flagged_events = event_log.withColumn(
        "live", ~is_superseded & ~event.eqNullSafe(F.lag(event).over(newest_first))
    )
    messages = flagged_events.groupBy(*MESSAGE_KEY).agg(
        F.max(F.when(event.role.isNotNull(), event)).role.alias("role"),
        F.sort_array(F.collect_list(F.when(F.col("live"), event))).alias("live"),
    )
    active_messages = messages.filter("live[0].kind != 'delete'")
    return active_messages.select(
        *MESSAGE_KEY, "role", F.array_join("live.text", "").alias("text")
    )

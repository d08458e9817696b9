"""Finds and removes passages that also occur in a document with a smaller id.

Each suffix is shuffled to the task that builds its group's subtree. A deep internal node of that subtree
is a duplicate passage, and its leaves outside the lowest-id document are the positions to remove.
Consecutive positions in a document are merged into maximal repeats.

Each task resolves the duplicates it can see locally and forwards only first occurrences as undecided. This
limits skew: even a passage shared by a third of the corpus reaches its group only once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.arrays import Words, run_start_mask, iter_text_chunks
from atrium.llm.columns import bind_once, shuffle_cleanup, text_or_empty, text_hash
from atrium.llm.substrings import subtrees
from atrium.llm.substrings.prefixes import compute_group_boundaries
from atrium.operators.joins import SizedTable, lookup

Batches = Iterator[pa.RecordBatch]
LeafBatches = Iterator[tuple[bool, np.ndarray]]

_LEAF_BATCH_SCHEMA = "task INT, repeated BOOLEAN, leaves BINARY"
_MAX_DOC_ID = 2**63 - 1
# The fractional parts of its multiples form a low-discrepancy sequence, evenly spread at any length.
_GOLDEN_RATIO = (1 + 5**0.5) / 2


def _drain_buffer(buffer: list[np.ndarray]) -> np.ndarray:
    leaves = np.hstack(buffer)
    buffer.clear()
    return leaves


@dataclass(frozen=True)
class _LeafShuffle:
    """Per-task steps of the leaf shuffle. Each leaf batch holds either confirmed duplicates or undecided leaves."""

    min_words: int
    group_size: int
    boundaries: Broadcast

    def _split(self, buffer: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return subtrees.split_duplicate_leaves(
            _drain_buffer(buffer), subtrees.tree_depth(self.min_words)
        )

    def sprout(self, batches: Batches) -> LeafBatches:
        """Build leaves from documents, buffering undecided ones up to ``group_size`` to keep batches large."""
        buffer = []
        for chunk in iter_text_chunks(batches):
            keys = chunk["rank"].to_numpy(), chunk["tag"].to_numpy()
            first_occurrences, duplicates = self._split(
                [subtrees.build_leaves(Words.of(chunk["text"]), *keys, self.min_words)]
            )
            yield True, duplicates
            if (
                buffer
                and sum(part.shape[1] for part in buffer) + first_occurrences.shape[1]
                > self.group_size
            ):
                yield False, _drain_buffer(buffer)
            buffer.append(first_occurrences)
        if buffer:
            yield False, _drain_buffer(buffer)

    def receive(self, batches: Batches) -> LeafBatches:
        """Build the subtree of a task's undecided leaves, flushing duplicates whenever the buffer is full."""
        buffer = [np.zeros((4, 0), np.int64)]
        n_received = 0
        for batch in batches:
            for is_duplicate, packed in zip(
                batch["repeated"].to_pylist(), batch["leaves"]
            ):
                leaves = subtrees.unpack(packed.as_py())
                if is_duplicate:
                    yield True, leaves
                    continue
                if n_received > self.group_size:
                    first_occurrences, duplicates = self._split(buffer)
                    buffer, n_received = [first_occurrences], 0
                    yield True, duplicates
                buffer.append(leaves)
                n_received += leaves.shape[1]
        yield from zip((False, True), self._split(buffer))

    def send(self, leaf_batches: LeafBatches, span: int) -> Batches:
        """Route undecided leaves to the ``span`` tasks that handle their range of ``span`` groups.

        Each sender picks those tasks round-robin, so each gets about one group of leaves even with few, large senders.
        """
        boundaries = self.boundaries.value
        partition_id = TaskContext.get().partitionId()
        n_groups = len(boundaries) + 1
        round_robin = count()
        for is_duplicate, leaves in leaf_batches:
            if not leaves.size:
                continue
            if is_duplicate:
                tasks, parts = [partition_id % n_groups], [leaves]
            else:
                range_ids = np.searchsorted(
                    boundaries[span - 1 :: span], leaves[subtrees.PATH], side="right"
                )
                order = np.argsort(
                    range_ids.astype(np.min_scalar_type(n_groups)), kind="stable"
                )
                range_starts = np.flatnonzero(run_start_mask(range_ids[order]))
                first_tasks = range_ids[order[range_starts]] * span
                n_tasks = np.minimum(span, n_groups - first_tasks)
                tasks = (
                    first_tasks
                    + (
                        (partition_id * _GOLDEN_RATIO % 1 * n_tasks).astype(int)
                        + next(round_robin)
                    )
                    % n_tasks
                )
                parts = (
                    leaves.take(indices, axis=1)
                    for indices in np.split(order, range_starts[1:])
                )
            columns = [
                pa.array(tasks, pa.int32()),
                [is_duplicate] * len(tasks),
                [subtrees.pack(part) for part in parts],
            ]
            yield pa.record_batch(columns, ["task", "repeated", "leaves"])

    def report(self, batches: Batches) -> Batches:
        """Yield the positions of all duplicate leaves, once each group is co-located in one task."""
        for is_duplicate, leaves in self.receive(batches):
            if is_duplicate:
                tags, starts = np.divmod(
                    leaves[subtrees.PLACE], 1 << subtrees.OFFSET_BITS
                )
                columns = [
                    leaves[subtrees.DOCUMENT],
                    tags.astype(np.int32),
                    starts.astype(np.int32),
                ]
                yield pa.record_batch(columns, ["rank", "tag", "start"])


def _find_duplicate_windows(
    texts: DataFrame, min_words: int, group_size: int, fan_out: int
) -> DataFrame:
    """Return ``(rank, tag, start)`` for each window of ``min_words`` words also found in a document of lower rank.

    A task writes to at most ``fan_out`` partitions, which keeps leaf batches large. With more groups than
    that, the leaves go through several shuffle rounds, each partitioning by a longer prefix.
    """
    boundaries = compute_group_boundaries(texts, min_words, group_size)
    shuffle = _LeafShuffle(
        min_words, group_size, texts.sparkSession.sparkContext.broadcast(boundaries)
    )
    n_groups, span = len(boundaries) + 1, 1
    while span * fan_out < n_groups:
        span *= fan_out

    def shuffle_leaves(df: DataFrame, step, span: int) -> DataFrame:
        routed = df.mapInArrow(
            lambda batches: shuffle.send(step(batches), span), _LEAF_BATCH_SCHEMA
        )
        return routed.repartitionById(n_groups, "task")

    # Sort for determinism: a retried task must form the same chunks and send the same leaf batches.
    leaf_batches = shuffle_leaves(
        texts.sortWithinPartitions("rank", "tag"), shuffle.sprout, span
    )
    while span > 1:
        span //= fan_out
        leaf_batches = shuffle_leaves(leaf_batches, shuffle.receive, span)
    return leaf_batches.mapInArrow(
        lambda batches: shuffle.report(batches), "rank LONG, tag INT, start INT"
    )


def _merge_windows(starts: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's overlapping and adjacent windows. The collected list is bounded by document length."""

    def to_spans(positions):
        first_starts = F.filter(
            positions,
            lambda pos, i: F.coalesce(
                pos - F.get(positions, i - 1) > min_words, F.lit(True)
            ),
        )
        last_starts = F.filter(
            positions,
            lambda pos, i: F.coalesce(
                F.get(positions, i + 1) - pos > min_words, F.lit(True)
            ),
        )
        return F.zip_with(
            first_starts,
            last_starts,
            lambda a, b: F.struct(a.alias("start"), (b + min_words).alias("end")),
        )

    starts_by_doc = (
        starts.repartition("rank", "tag")
        .groupBy("rank", "tag")
        .agg(F.collect_list("start").alias("starts"))
    )
    return starts_by_doc.select(
        "rank", "tag", bind_once(F.sort_array("starts"), to_spans).alias("spans")
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove word spans and their trailing whitespace, leaving the rest of the text unchanged."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.append(
        np.flatnonzero(in_word & run_start_mask(in_word)), len(text)
    )
    boundaries = [
        0,
        *(word_starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        rows = zip(
            chunk["text"].cast(pa.binary()).to_pylist(), chunk["spans"].to_pylist()
        )
        deduplicated = pa.array(
            [_remove_spans(text, spans) if spans else text for text, spans in rows],
            pa.binary(),
        ).view(pa.string())
        columns = [
            chunk["doc_id"],
            deduplicated,
            chunk["spans"],
            Words.of(chunk["text"]).counts,
        ]
        yield pa.record_batch(columns, ["doc_id", "text", "spans", "n_words"])


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 13,
    group_size: int = 1_500_000,
    fan_out: int = 1536,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Returns each row's ``doc_id``, the remaining ``text``, the removed ``spans`` as half-open word offsets,
    ``n_words`` before removal and ``n_removed``. Matches are computed on the original input, and repeats
    within a single document are kept. A task holds about ``group_size`` suffixes, or one whole document.

    Null text is treated as empty and a null id as the largest id. Rows with equal ids are each compared with
    smaller ids only, so duplicate rows get identical results. Other columns are ignored.
    """
    if min_words < 1 or fan_out < 2:
        raise ValueError("min_words must be at least 1 and fan_out at least 2")
    doc_id = F.col("doc_id").cast("long")
    rank = F.coalesce(doc_id, F.lit(_MAX_DOC_ID))
    texts = docs.select(
        doc_id.alias("doc_id"),
        rank.alias("rank"),
        text_hash().alias("tag"),
        text_or_empty(),
    )
    starts = _find_duplicate_windows(
        texts.drop("doc_id"), min_words, group_size, fan_out
    )
    with shuffle_cleanup(docs.sparkSession):
        spans = SizedTable.of(_merge_windows(starts, min_words))

    texts_with_spans = lookup(texts, spans, ["rank", "tag"]).selectExpr(
        "doc_id", "text", "coalesce(spans, array()) AS spans"
    )
    schema = "doc_id LONG, text STRING, spans ARRAY<STRUCT<start: INT, end: INT>>, n_words LONG"
    n_removed = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return texts_with_spans.mapInArrow(_remove_spans_from_batches, schema).withColumn(
        "n_removed", n_removed
    )

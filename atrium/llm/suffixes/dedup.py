"""Remove long substrings that also occur in a document with a smaller id (Lee et al., 2022).

A corpus-wide suffix array is unnecessary as long as identical windows end up in the same one. Candidate pieces of
text are therefore shuffled by a group key, the ``meeting`` column (see :mod:`atrium.llm.suffixes.suspects`), and one
suffix array is built per group. Identical windows are adjacent in it, and those from the document with the smallest
id are the first occurrences. Every other candidate window is a duplicate.

Identical pieces are reduced to their first occurrence before the shuffle. A skewed group with many distinct pieces,
such as at the edge of boilerplate shared by many documents, is split by re-segmenting its pieces with longer anchors.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atrium.llm import spans
from atrium.llm.arrays import (
    slice_by_weight,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_start_mask,
    iter_text_chunks,
    utf8_bytes,
)
from atrium.llm.columns import bind_once, shuffle_cleanup
from atrium.llm.sieve import prefiltered_inner_join
from atrium.llm.suffixes.grouping import build_suffix_arrays
from atrium.llm.suffixes.segments import Segments, gather
from atrium.llm.suffixes.suspects import find_candidate_windows
from atrium.operators.joins import SizedTable, lookup

Batches = Iterator[pa.RecordBatch]

_MAX_DOC_ID = 2**63 - 1
_DOC_KEY = ["rank", "tag"]
_SEGMENTS_SCHEMA = "rank LONG, tag INT, meeting LONG, start INT, text BINARY"
_FIRST_OCCURRENCES_SCHEMA = "rank LONG, tag INT, start INT, end INT"
_RESULT_SCHEMA = "doc_id LONG, kept BINARY, spans ARRAY<STRUCT<start: LONG, end: LONG>>, n_bytes LONG"
_BATCH_BYTES = 2**20
_BYTES_PER_TASK = 2**25


def _merge_ranges_by_doc(rows: DataFrame, name: str, *match_cols: str) -> SizedTable:
    """Collect each document's window ranges into a list, merging adjacent ranges that agree on ``match_cols``."""

    def can_merge(left: Column, right: Column) -> Column:
        condition = reduce(
            operator.and_,
            (left[column] == right[column] for column in match_cols),
            right.start <= left.end,
        )
        return F.coalesce(condition, F.lit(False))

    def merge_adjacent(intervals: Column) -> Column:
        run_starts = F.filter(
            intervals, lambda interval, i: ~can_merge(F.get(intervals, i - 1), interval)
        )
        run_ends = F.filter(
            intervals, lambda interval, i: ~can_merge(interval, F.get(intervals, i + 1))
        )
        return F.zip_with(
            run_starts, run_ends, lambda first, last: first.withField("end", last.end)
        )

    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "end", *match_cols)))
    merged_df = (
        rows.repartition(*_DOC_KEY)
        .groupBy(*_DOC_KEY)
        .agg(bind_once(sorted_ranges, merge_adjacent).alias(name))
    )
    with shuffle_cleanup(rows.sparkSession):
        return SizedTable.of(merged_df.select(F.struct(*_DOC_KEY).alias("owner"), name))


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of ranges into row indices, starts and ends."""
    flattened = lists.flatten()
    return (
        pc.list_parent_indices(lists).to_numpy(),
        flattened.field("start").to_numpy(),
        flattened.field("end").to_numpy(),
    )


def _split_into_segments(batches: Batches, window: int, ngram_size: int) -> Batches:
    """Split pieces into segments, using each segment's anchor as its group key."""
    for chunk in iter_text_chunks(batches, _BATCH_BYTES):
        data, offsets = utf8_bytes(chunk["text"])
        segments = Segments.of(data, offsets, window, ngram_size)
        lengths = segments.windows + window - 1
        for batch_slice in slice_by_weight(lengths, _BATCH_BYTES):
            piece_indices, starts = (
                segments.texts[batch_slice],
                segments.starts[batch_slice],
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(piece_indices) for name in _DOC_KEY},
                    "meeting": segments.anchors[batch_slice],
                    "start": chunk["start"].to_numpy()[piece_indices]
                    + starts.astype(np.int32),
                    "text": gather(
                        data, offsets[piece_indices] + starts, lengths[batch_slice]
                    ),
                }
            )


def _first_pieces(
    pieces: DataFrame, window: int, grams: list[int], crowd: int
) -> tuple[DataFrame, int]:
    """Deduplicate pieces within each group, keeping the lowest-ranked copies, and return them with their byte size.

    Groups with more than ``crowd`` distinct pieces are split recursively, using each n-gram size in ``grams`` in
    turn. The last size is a full window, so only identical windows remain grouped together.
    """
    occurrence_rank = F.rank().over(
        Window.partitionBy("meeting", "text").orderBy("rank")
    )
    with shuffle_cleanup(pieces.sparkSession):
        deduped = SizedTable.of(
            pieces.withColumn("place", occurrence_rank)
            .filter("place = 1")
            .drop("place")
        )
        group_sizes_df = deduped.table.groupBy("meeting").agg(
            F.count_distinct(F.xxhash64("text")).alias("size")
        )
        if (
            not grams
            or not (
                skewed_keys := SizedTable.of(
                    group_sizes_df.filter(F.col("size") > crowd)
                )
            ).n_rows
        ):
            return deduped.table, deduped.n_bytes
    non_skewed_df, skewed_df = (
        lookup(deduped.table, skewed_keys, "meeting", how)
        for how in ("left_anti", "left_semi")
    )
    segments_df = skewed_df.mapInArrow(
        lambda batches: _split_into_segments(batches, window, grams[0]),
        _SEGMENTS_SCHEMA,
    )
    split_df, n_bytes = _first_pieces(segments_df, window, grams[1:], crowd)
    return non_skewed_df.unionByName(split_df), deduped.n_bytes + n_bytes


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Rebatch rows that are clustered by group key so that no group spans two batches."""
    pending = []
    for batch in iter_text_chunks(batches, _BATCH_BYTES):
        group_keys = batch["meeting"].to_numpy()
        last_group_start = np.flatnonzero(run_start_mask(group_keys))[-1]
        if last_group_start or (
            pending and pending[-1]["meeting"][-1].as_py() != group_keys[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _min_rank_per_window(
    data: np.ndarray,
    lengths: np.ndarray,
    group_keys: np.ndarray,
    ranks: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return, for each window, the minimum rank among the pieces in its group that contain the same bytes."""
    piece_indices = lengths_to_parent_indices(lengths)
    ends = np.cumsum(lengths)
    suffixes = build_suffix_arrays(
        data, np.add.reduceat(lengths, np.flatnonzero(run_start_mask(group_keys)))
    )
    suffixes = suffixes.compress(suffixes + window <= ends[piece_indices[suffixes]])
    prefixes = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)[
        suffixes
    ]
    run_starts = np.flatnonzero(run_start_mask(prefixes))
    min_ranks = ranks[piece_indices]
    min_ranks[suffixes] = np.minimum.reduceat(min_ranks[suffixes], run_starts).repeat(
        np.diff(run_starts, append=len(suffixes))
    )
    return min_ranks


def _find_first_occurrences(batches: Batches, window: int) -> Batches:
    """Yield the ranges of windows that occur in no lower-ranked document.

    Input rows must be clustered by group key and sorted by text and rank within each group.
    """
    for batch in _rebatch_by_bucket(batches):
        group_keys, ranks = batch["meeting"].to_numpy(), batch["rank"].to_numpy()
        is_new_piece = run_start_mask(
            group_keys, batch["text"].dictionary_encode().indices.to_numpy()
        )
        data, offsets = utf8_bytes(batch["text"].filter(is_new_piece))
        lengths, is_group_start = np.diff(offsets), run_start_mask(
            group_keys[is_new_piece]
        )
        min_ranks = ranks[is_new_piece].repeat(lengths)
        # Skip groups with a single distinct piece, since there is nothing to compare it with.
        if (needs_comparison := ~(is_group_start & np.roll(is_group_start, -1))).any():
            byte_mask = needs_comparison.repeat(lengths)
            piece_metadata = (
                values[needs_comparison]
                for values in (lengths, group_keys[is_new_piece], ranks[is_new_piece])
            )
            min_ranks[byte_mask] = _min_rank_per_window(
                data[byte_mask], *piece_metadata, window
            )

        piece_indices = np.cumsum(is_new_piece) - 1
        window_counts = lengths[piece_indices] - window + 1
        window_offsets = lengths_to_offsets(window_counts)
        is_first_occurrence = min_ranks[
            ranges(offsets[piece_indices], window_counts)
        ] == np.repeat(ranks, window_counts)
        starts, ends, rows = spans.mask_to_ranges(is_first_occurrence, window_offsets)
        shifts = batch["start"].to_numpy()[rows] - window_offsets[rows]
        range_columns = {
            "start": (starts + shifts).astype(np.int32),
            "end": (ends + shifts).astype(np.int32),
        }
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in _DOC_KEY} | range_columns
        )


def _remove_duplicate_ranges(batches: Batches, window: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        data, offsets = utf8_bytes(chunk["text"])
        is_candidate, is_first_occurrence = (
            spans.ranges_to_mask(
                offsets[rows] + starts, offsets[rows] + ends, len(data)
            )
            for rows, starts, ends in map(
                _listed, (chunk["suspects"], chunk["originals"])
            )
        )
        starts, ends, _ = spans.mask_to_ranges(
            is_candidate & ~is_first_occurrence, offsets
        )
        is_removed = spans.ranges_to_mask(starts, ends + window - 1, len(data))
        starts, ends, rows = spans.mask_to_ranges(is_removed, offsets)
        removed_spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "kept": spans.drop_masked_bytes(data, offsets, is_removed),
                "spans": build_list_array(
                    np.bincount(rows, minlength=len(chunk)), removed_spans
                ),
                "n_bytes": np.diff(offsets),
            }
        )


def remove_duplicate_bytes(
    docs: DataFrame, min_bytes: int = 50, bucket_size: int = 1_000_000, crowd: int = 32
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, the ``kept`` bytes (which may split a multibyte character), the
    removed ``spans`` as end-exclusive byte offsets, the original size ``n_bytes``, and ``n_removed``. Substrings are
    compared byte by byte against the original input, and duplicates within a single document are retained. Each
    task holds about ``bucket_size`` anchors, or one whole document of any length. Each suffix array covers up to
    about ``crowd`` distinct pieces.

    A null text is treated as empty and a null id as the largest id. Rows with the same id are only compared against
    smaller ids, so duplicate rows get identical results. Empty input gives empty output. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    spark = docs.sparkSession
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce("text", F.lit("")).cast("binary")
    # The tag is a hash of the text that distinguishes different rows with the same id.
    doc_key = F.struct(
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("rank"), F.hash(text).alias("tag")
    )
    texts_df = docs.select(
        doc_id.alias("doc_id"), doc_key.alias("owner"), text.alias("text")
    )
    ngram_size, long_ngram_size = (
        max(1, min_bytes * quarters // 4 - 1) for quarters in (2, 3)
    )

    candidates_df = find_candidate_windows(
        texts_df.select("owner.*", "text"), min_bytes, ngram_size, bucket_size
    )
    candidate_ranges = _merge_ranges_by_doc(candidates_df, "suspects", "meeting")
    piece_expr = f"(at.meeting, at.start, substring(text, at.start + 1, at.end - at.start + {min_bytes - 1}) AS text)"
    pieces_df = prefiltered_inner_join(texts_df, candidate_ranges, "owner").selectExpr(
        "owner.*", f"inline(transform(suspects, at -> {piece_expr}))"
    )
    pieces_df, n_bytes = _first_pieces(
        pieces_df, min_bytes, [long_ngram_size, min_bytes], crowd
    )
    # A batch of suffix arrays takes as many steps as its longest one, so sort to batch groups of similar size.
    sorted_df = (
        pieces_df.repartition(
            max(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK),
            "meeting",
        )
        .withColumn(
            "size", F.sum(F.octet_length("text")).over(Window.partitionBy("meeting"))
        )
        .sortWithinPartitions("size", "meeting", "text", "rank")
    )
    first_occurrences_df = sorted_df.mapInArrow(
        lambda batches: _find_first_occurrences(batches, min_bytes),
        _FIRST_OCCURRENCES_SCHEMA,
    )
    doc_ranges_df = lookup(
        candidate_ranges.table,
        _merge_ranges_by_doc(first_occurrences_df, "originals"),
        "owner",
    )
    deduped_df = lookup(texts_df, doc_ranges_df, "owner").mapInArrow(
        lambda batches: _remove_duplicate_ranges(batches, min_bytes), _RESULT_SCHEMA
    )
    return deduped_df.withColumn("n_removed", F.col("n_bytes") - F.octet_length("kept"))

"""Find candidate duplicate windows in a corpus and assign group keys that co-locate identical windows.

Only anchors are shuffled, not text. A window whose anchor occurs in no other document cannot be a duplicate. All
other windows are candidates, and those with the same anchor get the same group key (the ``meeting`` column). The key
identifies the region of text where the anchor first occurs, so a copied passage is grouped with its original as one
piece rather than anchor by anchor.

A frequent anchor is its own group key. A task that sees it often enough can therefore assign the key locally and send
only a marker to the anchor's bucket. This limits skew: a passage found in a third of all documents reaches its bucket
once per chunk of text rather than once per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.arrays import (
    build_list_array,
    splitmix64,
    run_start_mask,
    iter_text_chunks,
    utf8_bytes,
)
from atrium.llm.suffixes.segments import Segments
from atrium.session import get_parallelism

Batches = Iterator[pa.RecordBatch]
AnchorOccurrences = dict[str, np.ndarray]

# An anchor with more occurrences than this is considered frequent.
_RARE_ANCHOR_THRESHOLD = 12
_REGION_BYTES = 256
# An occurrence with zero windows is a marker that flags its anchor as frequent.
_OCCURRENCE_DTYPES = {
    "anchor": np.int32,
    "rank": np.int64,
    "tag": np.int32,
    "start": np.int32,
    "windows": np.int8,
}
_PACKED_OCCURRENCES_SCHEMA = """bucket INT, meeting ARRAY<LONG>,
             anchor ARRAY<INT>, rank ARRAY<LONG>, tag ARRAY<INT>, start ARRAY<INT>, windows ARRAY<BYTE>"""
_CANDIDATE_WINDOWS_SCHEMA = "rank LONG, tag INT, start INT, end INT, meeting LONG"


def _select_occurrences(
    occurrences: AnchorOccurrences, selector: np.ndarray
) -> AnchorOccurrences:
    return {name: values[selector] for name, values in occurrences.items()}


def _group_by_anchor(
    occurrences: AnchorOccurrences,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort occurrences by anchor, plus each anchor's start in that order and its count."""
    order = np.argsort(occurrences["anchor"])
    group_starts = np.flatnonzero(run_start_mask(occurrences["anchor"][order]))
    return order, group_starts, np.diff(group_starts, append=len(order))


def _split_frequent_anchors(
    occurrences: AnchorOccurrences,
) -> tuple[AnchorOccurrences, AnchorOccurrences]:
    """Split occurrences into those of rare anchors (plus one marker per frequent anchor) and those of frequent ones."""
    order, group_starts, counts = _group_by_anchor(occurrences)
    is_marker = occurrences["windows"] == 0
    is_frequent = np.empty(len(order), bool)
    is_first = np.zeros(len(order), bool)
    is_frequent[order] = np.repeat(
        (counts > _RARE_ANCHOR_THRESHOLD)
        | np.logical_or.reduceat(is_marker[order], group_starts),
        counts,
    )
    is_first[order[group_starts]] = True
    marked = occurrences | {"windows": np.where(is_frequent, 0, occurrences["windows"])}
    return _select_occurrences(marked, is_first | ~is_frequent), _select_occurrences(
        occurrences, is_frequent & ~is_marker
    )


def _assign_first_regions(
    occurrences: AnchorOccurrences,
) -> tuple[AnchorOccurrences, np.ndarray]:
    """Return the occurrences of anchors shared by multiple documents, keyed by the region where each first occurs."""
    order, group_starts, counts = _group_by_anchor(occurrences)
    ranks = occurrences["rank"][order]
    starts = occurrences["start"][order]
    min_ranks, max_ranks = (
        np.repeat(ufunc.reduceat(ranks, group_starts), counts)
        for ufunc in (np.minimum, np.maximum)
    )
    first_starts = np.repeat(
        np.minimum.reduceat(
            np.where(ranks == min_ranks, starts, 2**31 - 1), group_starts
        ),
        counts,
    )
    is_shared = min_ranks < max_ranks
    group_keys = (
        splitmix64(min_ranks[is_shared].view(np.uint64)).view(np.int64)
        ^ first_starts[is_shared] // _REGION_BYTES
    )
    return _select_occurrences(occurrences, order[is_shared]), group_keys


def _pack_by_bucket(
    occurrences: AnchorOccurrences, buckets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    sizes = np.diff(bucket_starts, append=len(order))
    group_keys = (
        build_list_array(sizes, occurrences["anchor"][order])
        if settled
        else pa.nulls(len(sizes), pa.list_(pa.int64()))
    )
    list_columns = {
        name: build_list_array(sizes, occurrences[name][order].astype(dtype))
        for name, dtype in _OCCURRENCE_DTYPES.items()
    }
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]].astype(np.int32),
            "meeting": group_keys,
        }
        | list_columns
    )


def _emit_anchor_occurrences(
    batches: Batches, window: int, ngram_size: int, n_buckets: int
) -> Batches:
    task_bucket = TaskContext.get().partitionId() % n_buckets
    for chunk in iter_text_chunks(batches):
        segments = Segments.of(*utf8_bytes(chunk["text"]), window, ngram_size)
        doc_keys = {
            name: chunk[name].to_numpy()[segments.texts] for name in ("rank", "tag")
        }
        # Replace the anchor's high 32 bits with its bucket id, so only the low 32 bits need to be shuffled.
        anchors = (segments.anchors >> 32) % n_buckets << 32 | segments.anchors % 2**32
        rare, frequent = _split_frequent_anchors(
            doc_keys
            | {"anchor": anchors, "start": segments.starts, "windows": segments.windows}
        )
        yield _pack_by_bucket(
            rare,
            (rare["anchor"] >> 32).astype(np.min_scalar_type(n_buckets)),
            settled=False,
        )
        yield _pack_by_bucket(
            frequent, np.full(len(frequent["anchor"]), task_bucket), settled=True
        )


def _match_anchor_occurrences(batches: Batches, bucket_size: int) -> Batches:
    high_bits = TaskContext.get().partitionId() << 32

    def unpack_occurrences(packed_batch: pa.RecordBatch) -> AnchorOccurrences:
        occurrences = {
            name: packed_batch[name].flatten().to_numpy() for name in _OCCURRENCE_DTYPES
        }
        return occurrences | {
            "anchor": high_bits | occurrences["anchor"].astype(np.int64) % 2**32
        }

    def build_candidate_batch(
        candidates: AnchorOccurrences, group_keys: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        columns = {name: candidates[name] for name in ("rank", "tag", "start")}
        return pa.record_batch(
            columns
            | {
                "end": candidates["start"] + candidates["windows"],
                "meeting": group_keys,
            }
        )

    def flush_frequent(buffer: list[AnchorOccurrences]) -> pa.RecordBatch:
        buffer[:] = [
            {
                name: np.concatenate([part[name] for part in buffer])
                for name in _OCCURRENCE_DTYPES
            }
        ]
        buffer[0], frequent = _split_frequent_anchors(buffer[0])
        return build_candidate_batch(frequent, frequent["anchor"])

    buffer, n_since_flush = [], 0
    for batch in batches:
        yield build_candidate_batch(
            unpack_occurrences(batch.filter(batch["meeting"].is_valid())),
            batch["meeting"].flatten(),
        )
        buffer.append(unpack_occurrences(batch.filter(batch["meeting"].is_null())))
        n_since_flush += len(buffer[-1]["anchor"])
        if n_since_flush > 2 * bucket_size:
            yield flush_frequent(buffer)
            n_since_flush = 0
    if buffer:
        yield flush_frequent(buffer)
        yield build_candidate_batch(*_assign_first_regions(buffer[0]))


def find_candidate_windows(
    texts_df: DataFrame, window: int, ngram_size: int, bucket_size: int
) -> DataFrame:
    """Return candidate window ranges (``start``, ``end``) by document (``rank``, ``tag``), with a ``meeting`` key."""
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_anchors = 2 * total_bytes // (window - ngram_size + 2)
    n_buckets = max(
        get_parallelism(texts_df.sparkSession), estimated_anchors // bucket_size
    )
    # Sort for determinism, so a retried task forms the same chunks and produces the same shuffle output.
    sorted_df = texts_df.select("rank", "tag", "text").sortWithinPartitions(
        "rank", "tag"
    )
    packed_df = sorted_df.mapInArrow(
        lambda batches: _emit_anchor_occurrences(
            batches, window, ngram_size, n_buckets
        ),
        _PACKED_OCCURRENCES_SCHEMA,
    )
    shuffled_df = packed_df.repartitionById(n_buckets, "bucket")
    return shuffled_df.mapInArrow(
        lambda batches: _match_anchor_occurrences(batches, bucket_size),
        _CANDIDATE_WINDOWS_SCHEMA,
    )

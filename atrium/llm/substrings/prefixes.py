"""Partitions suffixes by variable-length prefixes into groups that fit in memory.

A prefix with too many suffixes is iteratively extended by one letter (Phoophakdee and Zaki,
2007). Adjacent prefixes are then packed into groups, so each group is a contiguous range of paths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from atrium.llm.arrays import (
    Words,
    slice_by_weight,
    run_start_mask,
    iter_text_chunks,
    find_window_starts,
)
from atrium.llm.substrings.subtrees import (
    LETTER_BITS,
    hashes_to_letters,
    encode_paths,
    tree_depth,
)
from atrium.session import get_parallelism
from atrium.sources.scratch import checkpoint

# The group size is increased to stay within this limit, which bounds the prefix table broadcast to tasks.
MAX_FULL_GROUPS = 2**21
_MIN_GROUP_SIZE = 10_000


def _encode_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        letters = zstandard.compress(
            hashes_to_letters(words.hashes()).astype(np.uint8).tobytes(), 1
        )
        yield pa.record_batch({"letters": [letters], "counts": [words.counts]})


def _count_prefix_extensions(
    encoded_texts: DataFrame, min_words: int, prefixes: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return the prefixes of ``length`` letters that extend ``prefixes``, and the suffix count of each.

    Duplicate paths within a chunk are counted once, because they are deduplicated before the shuffle.
    """
    depth = tree_depth(min_words)
    broadcast_prefixes = encoded_texts.sparkSession.sparkContext.broadcast(prefixes)

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for compressed, counts in zip(batch["letters"], batch["counts"]):
                letters = np.frombuffer(
                    zstandard.decompress(compressed.as_py()), np.uint8
                ).astype(np.uint64)
                paths = np.sort(
                    encode_paths(letters, depth)[
                        find_window_starts(counts.values.to_numpy(), min_words)[0]
                    ]
                )
                path_prefixes = paths[run_start_mask(paths)] >> LETTER_BITS * (
                    depth - length
                )
                run_starts = np.flatnonzero(run_start_mask(path_prefixes))
                prefix_counts = pa.record_batch(
                    {
                        "prefix": path_prefixes[run_starts],
                        "suffixes": np.diff(run_starts, append=len(path_prefixes)),
                    }
                )
                yield prefix_counts.filter(
                    pa.array(
                        np.isin(
                            path_prefixes[run_starts] >> LETTER_BITS,
                            broadcast_prefixes.value,
                        )
                    )
                )

    totals = (
        encoded_texts.mapInArrow(count_suffixes, "prefix LONG, suffixes LONG")
        .groupBy("prefix")
        .sum("suffixes")
    )
    return [column.to_numpy() for column in totals.toArrow().columns]


def compute_group_boundaries(
    texts: DataFrame, min_words: int, group_size: int
) -> np.ndarray:
    """Return the lower-bound path of every group except the first, in ascending order.

    The texts are scanned once; the counting passes read only the encoded letters, half a byte per word.
    """
    encoded_texts = checkpoint(
        texts.select("text").mapInArrow(
            _encode_letters, "letters BINARY, counts ARRAY<LONG>"
        )
    )
    depth = tree_depth(min_words)
    oversized_prefixes = np.zeros(1, np.int64)
    lower_bounds = []
    sizes = []
    for length in range(1, depth + 1):
        prefixes, counts = _count_prefix_extensions(
            encoded_texts, min_words, oversized_prefixes, length
        )
        if length == 1:
            suffixes_per_task = max(
                _MIN_GROUP_SIZE, counts.sum() // get_parallelism(texts.sparkSession)
            )
            group_size = max(
                min(group_size, suffixes_per_task),
                math.ceil(counts.sum() / MAX_FULL_GROUPS),
            )
        is_final = (counts <= group_size) | (length == depth)
        lower_bounds.append(prefixes[is_final] << LETTER_BITS * (depth - length))
        sizes.append(counts[is_final])
        oversized_prefixes = prefixes[~is_final]
        if not len(oversized_prefixes):
            break
    paths = np.concatenate(lower_bounds)
    order = np.argsort(paths)
    group_starts = [
        group.start
        for group in slice_by_weight(np.concatenate(sizes)[order], group_size)
    ]
    return paths[order][group_starts[1:]]

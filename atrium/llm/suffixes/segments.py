"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is its minimizer, the minimum hash of its n-grams (Roberts et al., 2004), so it depends only on
the window's bytes. Adjacent windows usually share an anchor, and a segment is the text covered by such a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from atrium.llm.arrays import splitmix64, lengths_to_offsets, ranges, run_start_mask

# Longer runs of windows are split, which bounds the segment length and lets the window count fit in one byte.
MAX_WINDOWS = 127

_BATCH_BYTES = 2**15


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes starting at each offset."""
    n_ngrams = len(data) - ngram_size + 1
    word_size = 8 if ngram_size >= 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=1
    ).astype(np.uint64)
    hashes = np.ones(n_ngrams, np.uint64)
    for offset in (
        *range(0, ngram_size - word_size, word_size),
        ngram_size - word_size,
    ):
        hashes += words[offset : offset + n_ngrams]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copy the given byte ranges into an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data[ranges(starts, lengths)]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


@dataclass(frozen=True)
class Segments:
    """Runs of windows as parallel arrays: text index, start offset within the text, window count and anchor."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
    ) -> Segments:
        """Assign every ``window``-byte window to exactly one segment, anchoring on n-grams of ``ngram_size`` bytes."""
        empty = np.zeros((4, 0), np.int64)
        return cls(*np.hstack([empty, *cls._blocks(data, offsets, window, ngram_size)]))

    @staticmethod
    def _blocks(
        data: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
    ) -> Iterator[np.ndarray]:
        window_stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        block_start, n_windows = 0, len(data) - window + 1
        while block_start < n_windows:
            block = data[block_start : block_start + _BATCH_BYTES + window - 1]
            minimizers = _sliding_minimum(
                _hash_ngrams(block, ngram_size), window - ngram_size + 1
            )
            is_run_start = run_start_mask(minimizers)
            block_end = block_start + len(minimizers)
            for boundaries in (offsets, window_stops):
                is_run_start[
                    boundaries[
                        slice(*np.searchsorted(boundaries, [block_start, block_end]))
                    ]
                    - block_start
                ] = True
            run_starts = np.flatnonzero(is_run_start)
            segments_per_run = -(
                -np.diff(run_starts, append=len(minimizers)) // MAX_WINDOWS
            )
            starts = (
                block_start
                + np.repeat(run_starts, segments_per_run)
                + MAX_WINDOWS * ranges(np.zeros_like(run_starts), segments_per_run)
            )
            if block_end < n_windows:
                # The last segment may continue past this block, so defer it to the next one.
                starts, block_end = starts[:-1], starts[-1]
            text_indices = np.searchsorted(offsets, starts, side="right") - 1
            # Minimizers are biased towards small values, so rehash them to spread them uniformly.
            anchors = splitmix64(minimizers[starts - block_start]).view(np.int64)
            segments = np.stack(
                [
                    text_indices,
                    starts - offsets[text_indices],
                    np.diff(starts, append=block_end),
                    anchors,
                ]
            )
            yield segments[:, starts < window_stops[text_indices]]
            block_start = block_end

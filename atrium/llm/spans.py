"""Half-open ranges over concatenated texts, represented as arrays of start and end offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from atrium.llm.arrays import lengths_to_offsets, run_start_mask


def merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_range_start], max_ends[np.roll(is_range_start, -1)]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    boundaries = np.concatenate(
        ([0], np.column_stack(merge(starts, ends)).ravel(), [size])
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def mask_to_ranges(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and text index of each maximal run of true values, split at text boundaries."""
    is_boundary = np.append(run_start_mask(mask), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_masked = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_masked]
    return (
        starts,
        boundaries[1:][is_masked],
        np.searchsorted(offsets, starts, side="right") - 1,
    )


def drop_masked_bytes(
    data: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> pa.Array:
    """Return each text as binary with the masked bytes removed."""
    starts, ends, text_indices = mask_to_ranges(drop_mask, offsets)
    lengths = np.diff(offsets)
    np.subtract.at(lengths, text_indices, ends - starts)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(data[~drop_mask]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )

"""NumPy and Arrow helpers for the work that tasks do on many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 3 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by their total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For every element of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_window_starts(
    lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The start of every window that lies within one of several consecutive runs, and the number in each."""
    counts = np.maximum(lengths - width + 1, 0)
    return ranges(lengths_to_offsets(lengths)[:-1], counts), counts


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``; a heavier element has a slice to itself."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_size(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of whole texts that are small enough to expand into arrays."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text`` column.

    Workers outlive their tasks, so after each batch the memory that was freed goes back to the system.
    """
    for batch in batches:
        yield from (batch[rows] for rows in slice_by_text_size(batch["text"], limit))
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the offset of each text, without copying the bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Cut values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the published constants of the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hash(
    values: np.ndarray, width: int, base: int = 0x9E3779B97F4A7C15
) -> np.ndarray:
    """For each start, the next ``width`` values read as digits in ``base``, modulo 2**64."""
    count = max(0, len(values) - width + 1)
    folded = np.zeros(count, np.uint64)
    for step in range(width):
        folded *= np.uint64(base)
        folded += values[step : step + count]
    return folded


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string; equal strings are hashed once."""
    coded = strings.cast(pa.large_binary()).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[coded.indices.to_numpy()]


@dataclass(frozen=True)
class Words:
    """The words of several texts end to end. A word is a run of anything but ASCII white space."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split non-null texts."""
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten()
        is_word = pc.binary_length(pieces).to_numpy() > 0
        counts = np.diff(
            lengths_to_offsets(is_word)[
                lengths_to_offsets(split.value_lengths().to_numpy())
            ]
        )
        return cls(pieces if is_word.all() else pieces.filter(is_word), counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_strings(self.values)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every ``width`` consecutive words of one text, and how many each text has."""
        return find_window_starts(self.counts, width)

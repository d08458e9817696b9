"""Edit-distance-1 neighbourhood generation over a reduced alphabet (Boytsov, 2011).

Letters are hashed to a small set of symbols. Words that are one edit apart remain at most one edit apart after
reduction, and a reduced word has only about ``2 * symbols`` neighbours per letter, in any script.

Any number of words can share a reduced word, so each bucket is partitioned further. A word is split into zones
of a few letters and indexed once per zone, keyed by its reduced word and its original letters outside that zone.
An edit leaves those letters unchanged, so each neighbour probes a single sub-bucket. The size of a sub-bucket is
bounded by the number of spellings of one reduced zone, regardless of vocabulary size.

Words are represented by polynomial hashes, so each neighbour is computed in constant time. A hash collision only
adds a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from atrium.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    slice_by_text_size,
    utf8_bytes,
)

Batches = Iterator[pa.RecordBatch]

KEYS_SCHEMA = "id LONG, key LONG"

_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 2**17


def _powers(base: int, count: int) -> np.ndarray:
    return np.append(np.uint64(1), np.cumprod(np.full(count, base, np.uint64)))


class _GappedHasher:
    """Computes polynomial hashes of words with a substring replaced by a gap of any width."""

    def __init__(self, digits: np.ndarray, offsets: np.ndarray):
        self.powers = _powers(_HASH_BASE, len(digits) + 1)
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(digits))
        self._sums = np.append(
            np.uint64(0), np.cumsum(digits * self.powers[: len(digits)])
        )
        self._offsets = offsets

    def around(
        self,
        word_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        gap_widths: np.ndarray | int,
    ) -> np.ndarray:
        word_starts = self._offsets[word_indices]
        word_ends = self._offsets[word_indices + 1]
        sums = self._sums
        prefix_hashes = (
            sums[word_starts + starts] - sums[word_starts]
        ) * self._inverses[word_starts]
        suffix_hashes = (sums[word_ends] - sums[word_starts + ends]) * self._inverses[
            word_starts + ends
        ]
        return prefix_hashes + suffix_hashes * self.powers[starts + gap_widths]


@dataclass(frozen=True)
class AlphabetReduction:
    """Hashes letters to an alphabet of size ``symbols``, and partitions buckets by all but ``zone`` letters.

    Neither setting affects which words match. More symbols generate more neighbours; fewer symbols or wider
    zones produce more candidates to verify.
    """

    symbols: int = 4
    zone: int = 3

    def __post_init__(self) -> None:
        if self.symbols < 1 or self.zone < 1:
            raise ValueError(
                "A reduction needs at least one symbol, and zones of at least one letter"
            )

    def entries(self, batches: Batches) -> Batches:
        """Yield the index keys of each word, given rows of ``id`` and ``word``."""
        for ids, lengths, letter_hasher, reduced_hasher in self._spelled(batches):
            word_indices, zones = self._places(lengths // self.zone + 1)
            reduced_hashes = reduced_hasher.around(
                word_indices, zones * 0, zones * 0, 0
            )
            yield self._keys(
                ids[word_indices],
                reduced_hashes,
                self._outside(
                    letter_hasher, lengths, word_indices, zones * self.zone, 0
                ),
            )

    def neighbours(self, batches: Batches) -> Batches:
        """Yield the probe keys of all reduced words within one edit, given rows of ``id`` and ``word``.

        A symbol is also substituted with itself, since two different letters may hash to the same symbol.
        """
        for ids, lengths, letter_hasher, reduced_hasher in self._spelled(batches):
            for n_deleted, n_inserted in ((1, 0), (1, 1), (0, 1)):
                word_indices, positions = self._places(lengths + 1 - n_deleted)
                gapped_hashes = reduced_hasher.around(
                    word_indices, positions, positions + n_deleted, n_inserted
                )
                context_hashes = self._outside(
                    letter_hasher,
                    lengths,
                    word_indices,
                    positions,
                    n_inserted - n_deleted,
                )
                for symbol in range(1, self.symbols + 1) if n_inserted else [0]:
                    yield self._keys(
                        ids[word_indices],
                        gapped_hashes + symbol * reduced_hasher.powers[positions],
                        context_hashes,
                    )

    def _spelled(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, _GappedHasher, _GappedHasher]]:
        for batch in batches:
            for chunk in (
                batch[rows] for rows in slice_by_text_size(batch["word"], _CHUNK_BYTES)
            ):
                code_points = (
                    utf8_bytes(chunk["word"])[0].tobytes().decode().encode("utf-32-le")
                )
                letters = splitmix64(
                    np.frombuffer(code_points, "<u4").astype(np.uint64) + 1
                )
                lengths = pc.utf8_length(chunk["word"]).to_numpy().astype(np.int64)
                hashers = (
                    _GappedHasher(digits, lengths_to_offsets(lengths))
                    for digits in (letters, letters % self.symbols + 1)
                )
                yield chunk["id"].to_numpy(), lengths, *hashers

    @staticmethod
    def _places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return lengths_to_parent_indices(counts), ranges(np.zeros_like(counts), counts)

    def _outside(
        self,
        letter_hasher: _GappedHasher,
        lengths: np.ndarray,
        word_indices: np.ndarray,
        positions: np.ndarray,
        length_delta: int,
    ) -> np.ndarray:
        """Hash the letters outside the edited zone, at their positions after the length changes by ``length_delta``."""
        starts = positions // self.zone * self.zone
        ends = np.minimum(starts + self.zone, lengths[word_indices] + length_delta)
        return letter_hasher.around(
            word_indices, starts, ends - length_delta, ends - starts
        )

    @staticmethod
    def _keys(
        ids: np.ndarray, reduced_hashes: np.ndarray, context_hashes: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "id": ids,
                "key": (splitmix64(reduced_hashes) + context_hashes).view(np.int64),
            }
        )

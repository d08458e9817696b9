"""Static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol ``i`` of a block is assigned to lane ``i mod lanes``. All lanes advance in lockstep and share one stream
of 32-bit words, so each step is a few vectorised operations. Every ``SEGMENT_STEPS`` steps the block stores a
checkpoint (the lane states and the stream offset), and each segment has its own checksum.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from atrium.llm.arrays import lengths_to_offsets

PRECISION = 20
SEGMENT_STEPS = 256
MAX_LANES = 2048

_TOTAL_FREQUENCY = 1 << PRECISION
_STATE_LOWER_BOUND = 1 << 31


def compute_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids, serialised as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2**PRECISION``, giving every observed symbol at least 1."""
    observed = counts > 0
    if observed.sum() > _TOTAL_FREQUENCY:
        raise ValueError(f"At most {_TOTAL_FREQUENCY} different ids can be coded")
    frequencies = observed + np.floor(
        counts / max(1, counts.sum()) * (_TOTAL_FREQUENCY - observed.sum())
    ).astype(np.int64)
    frequencies[np.argmax(counts)] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


@dataclass(frozen=True)
class EncodedBlock:
    """A block of encoded token ids. Decoding it requires only the frequency table."""

    n_tokens: int
    lanes: int
    checkpoint_states: bytes
    checkpoint_offsets: list[int]
    checksums: list[int]
    payload: bytes

    @property
    def segment_size(self) -> int:
        """The number of ids between consecutive checkpoints."""
        return self.lanes * SEGMENT_STEPS


class RansCoder:
    """Encodes and decodes blocks using a fixed frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_of_slot = np.repeat(symbols, frequencies)

    def encode(self, ids: np.ndarray) -> EncodedBlock:
        """Encode ids in reverse order, so that they decode in forward order."""
        lanes = min(MAX_LANES, len(ids) // SEGMENT_STEPS + 1)
        states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
        words, n_words, checkpoints = [np.zeros(0, "<u4")], 0, []
        for offset in reversed(range(0, len(ids), lanes)):
            symbols = ids[offset : offset + lanes]
            active_states = states[: len(symbols)]
            frequencies = self._frequencies.take(symbols)
            if not frequencies.all():
                raise ValueError("An id is missing from the frequency table")
            overflow_lanes = np.flatnonzero(
                active_states >> (63 - PRECISION) >= frequencies
            )
            words.append(active_states[overflow_lanes].astype("<u4"))
            n_words += len(overflow_lanes)
            active_states[overflow_lanes] >>= 32
            quotients, remainders = np.divmod(active_states, frequencies)
            active_states[:] = (
                (quotients << PRECISION) + remainders + self._starts.take(symbols)
            )
            if offset % (lanes * SEGMENT_STEPS) == 0:
                segment = ids[offset : offset + lanes * SEGMENT_STEPS]
                checkpoints.insert(
                    0,
                    (
                        states.astype("<u8").tobytes(),
                        n_words,
                        compute_checksum(segment),
                    ),
                )
        return EncodedBlock(
            n_tokens=len(ids),
            lanes=lanes,
            checkpoint_states=b"".join(
                state_bytes for state_bytes, _, _ in checkpoints
            ),
            checkpoint_offsets=[
                n_words - remaining_words for _, remaining_words, _ in checkpoints
            ],
            checksums=[crc for _, _, crc in checkpoints],
            payload=np.concatenate(words[::-1]).tobytes(),
        )

    def decode_segment(self, block: EncodedBlock, segment_index: int) -> np.ndarray:
        """Decode the ids of one segment. Raises ``ValueError`` on a checksum mismatch."""
        words = np.frombuffer(block.payload, "<u4")
        cursor = block.checkpoint_offsets[segment_index]
        states = (
            np.frombuffer(block.checkpoint_states, "<u8")
            .reshape(-1, block.lanes)[segment_index]
            .astype(np.uint64)
        )
        ids = np.zeros(
            min(
                block.segment_size, block.n_tokens - segment_index * block.segment_size
            ),
            np.int32,
        )
        for offset in range(0, len(ids), block.lanes):
            active_states = states[: len(ids) - offset]
            slots = active_states & (_TOTAL_FREQUENCY - 1)
            ids[offset : offset + block.lanes] = symbols = self._symbol_of_slot.take(
                slots.view(np.int64)
            )
            active_states[:] = (
                self._frequencies.take(symbols) * (active_states >> PRECISION)
                + slots
                - self._starts.take(symbols)
            )
            underflow_lanes = np.flatnonzero(active_states < _STATE_LOWER_BOUND)
            refill_words = words[cursor : cursor + len(underflow_lanes)]
            if len(refill_words) < len(underflow_lanes):
                break
            active_states[underflow_lanes] = (
                active_states[underflow_lanes] << 32
            ) | refill_words
            cursor += len(underflow_lanes)
        if compute_checksum(ids) != block.checksums[segment_index]:
            raise ValueError(
                f"Segment {segment_index} of a token block fails its checksum"
            )
        return ids

    def decode(
        self, block: EncodedBlock, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the block's ids in ``[start, stop)``, decoding only the segments that overlap that range."""
        stop = block.n_tokens if stop is None else min(stop, block.n_tokens)
        first_segment, offset = divmod(start, block.segment_size)
        segments = [
            self.decode_segment(block, index)
            for index in range(first_segment, -(-stop // block.segment_size))
        ]
        return np.concatenate([np.zeros(0, np.int32), *segments])[
            offset : offset + stop - start
        ]

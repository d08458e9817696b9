"""Find all runs (maximal repetitions) in a sequence using minimizers at doubling scales.

A run is at least two periods long, so any window within its first period repeats one period later,
as does the window's minimizer (its k-gram with the smallest hash). Scale ``Q`` covers periods from
``Q`` to ``2Q - 1``. Two equal minimizers at such a distance form a seed, which is extended in both
directions for as long as the period holds. Periods too short for a window are found by comparing the
sequence with itself at each lag.

Runs are stored as an array with the rows ``start``, ``end`` and ``period``.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from atrium.llm.arrays import (
    slice_by_weight,
    splitmix64,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)

INITIAL_SCALE = 16

_SEED_BATCH_SIZE = 2**18
_POSITION_BITS = 32
# (modulus, base) pairs for polynomial hashing. Both moduli are primes below 2**31.
_HASH_PARAMS = ((2_147_483_647, 950_706_376), (2_147_483_629, 1_360_094_003))


class _MatchExtender:
    """Extends matches by binary search over prefix hashes, so long matches cost little more than short ones."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols

    @cached_property
    def _tables(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        tables, size = [], len(self._symbols)
        for prime, base in _HASH_PARAMS:
            powers = np.ones(1, np.int64)
            while len(powers) < size:
                powers = np.append(
                    powers,
                    powers[: size - len(powers)]
                    * pow(base, len(powers), prime)
                    % prime,
                )
            tables.append(
                (prime, powers, lengths_to_offsets(self._symbols * powers % prime))
            )
        return tables

    def _recurs(
        self, starts: np.ndarray, ends: np.ndarray, lags: np.ndarray
    ) -> np.ndarray:
        is_match = np.ones(len(starts), bool)
        for prime, powers, prefix_sums in self._tables:
            shifted = (prefix_sums[ends] - prefix_sums[starts]) % prime * powers[lags]
            is_match &= (
                shifted - prefix_sums[ends + lags] + prefix_sums[starts + lags]
            ) % prime == 0
        return is_match

    def _reach(
        self,
        positions: np.ndarray,
        lags: np.ndarray,
        max_lengths: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        lengths = np.zeros_like(positions)
        for bit in reversed(range(int(max_lengths.max(initial=0)).bit_length())):
            candidates = np.minimum(lengths + 2**bit, max_lengths)
            bounds = positions + direction * candidates
            lengths = np.where(
                self._recurs(
                    np.minimum(positions, bounds), np.maximum(positions, bounds), lags
                ),
                candidates,
                lengths,
            )
        return lengths

    def extend(self, positions: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Return the maximal interval around each position in which symbols repeat at the given lag."""
        left_lengths = self._reach(positions, lags, positions, -1)
        right_lengths = self._reach(
            positions, lags, len(self._symbols) - positions - lags, 1
        )
        return np.stack(
            [positions - left_lengths, positions + lags + right_lengths, lags]
        )


def _find_runs_at_lag(symbols: np.ndarray, lag: int) -> np.ndarray:
    matches = np.flatnonzero(symbols[:-lag] == symbols[lag:])
    is_start = run_start_mask(matches - np.arange(len(matches)))
    return np.stack(
        [
            matches[is_start],
            matches[np.roll(is_start, -1)] + lag + 1,
            np.full(is_start.sum(), lag),
        ]
    )


def _compute_minimizers(
    gram_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizers of tumbling and of sliding windows, packed as hash (high bits) and position (low bits)."""
    minima = (gram_hashes >> _POSITION_BITS + 1 << _POSITION_BITS).view(
        np.int64
    ) + np.arange(len(gram_hashes))
    for bit in range(width.bit_length() - 1):
        minima = np.minimum(minima[: -(2**bit)], minima[2**bit :])
    return np.sort(minima[::width]), np.sort(minima[run_start_mask(minima)])


def _max_run_ends(positions: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each position, return the maximum end of the runs that start at or before it."""
    starts, ends, _ = runs[:, np.argsort(runs[0])]
    return np.append(0, np.maximum.accumulate(ends))[
        np.searchsorted(starts, positions, side="right")
    ]


def _filter_by_min_length(candidates: np.ndarray, min_length: int) -> np.ndarray:
    starts, ends, periods = candidates
    return candidates[:, ends - starts >= np.maximum(min_length, 2 * periods)]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and end, keeping the smallest period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_start_mask(runs[0], runs[1])]


def find_runs(symbols: np.ndarray, min_length: int, max_period: int) -> np.ndarray:
    """Return all runs spanning at least ``min_length`` symbols and two periods, sorted by start and period.

    Symbols must be integers from 0 to 2**31 - 20. The input must have no run with a period above ``max_period``.
    """
    lags = range(1, INITIAL_SCALE)
    runs = _deduplicate_runs(
        np.hstack(
            [
                _filter_by_min_length(_find_runs_at_lag(symbols, lag), min_length)
                for lag in lags
            ]
        )
    )
    extender = _MatchExtender(symbols)
    gram_hashes = splitmix64(symbols.astype(np.uint64) + 1)
    gram_length = 1
    scale = INITIAL_SCALE
    while scale <= max_period:
        while gram_length < scale // 2:
            gram_hashes = splitmix64(
                3 * gram_hashes[:-gram_length] + gram_hashes[gram_length:]
            )
            gram_length = 2 * gram_length
        # With tumbling windows of a quarter of the scale, any run's first period fully contains at least one window.
        probes, minimizers = _compute_minimizers(gram_hashes, scale // 4)
        positions = probes % 2**_POSITION_BITS
        # Two k-grams within the same run of period <= k cannot reveal a new period (Fine and Wilf, 1965).
        min_match_positions = (
            _max_run_ends(positions, runs[:, runs[2] <= gram_length]) - gram_length + 1
        )
        first_indices = np.searchsorted(
            minimizers, probes + np.maximum(scale, min_match_positions - positions)
        )
        counts = np.maximum(
            np.searchsorted(minimizers, probes + 2 * scale) - first_indices, 0
        )
        for batch in slice_by_weight(counts, _SEED_BATCH_SIZE):
            seeds = np.repeat(probes[batch], counts[batch])
            candidates = extender.extend(
                seeds % 2**_POSITION_BITS,
                minimizers[ranges(first_indices[batch], counts[batch])] - seeds,
            )
            runs = _deduplicate_runs(
                np.hstack([runs, _filter_by_min_length(candidates, min_length)])
            )
        scale *= 2
    return runs[:, np.lexsort((runs[2], runs[0]))]

"""Approximate string matching of benchmark item windows, using q-gram filtering and banded alignment.

A window of ``w`` characters that occurs with at most ``k`` edits keeps at least ``w + 1 - q(k + 1)`` of
its q-grams intact (the q-gram lemma; Jokinen and Ukkonen, 1991), and they lie on ``k + 1`` adjacent
diagonals. Counting shared q-grams in bands of diagonals that overlap by ``k`` (Rasmussen et al., 2006)
therefore has no false negatives, and only the bands that reach this count need to be aligned.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np

from atrium.llm.arrays import (
    slice_by_weight,
    rolling_hash,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    find_window_starts,
)

_SPACE, _GAP = ord(" "), 0
_CHARACTERS_AT_ONCE = 2**16
_HITS_AT_ONCE = 2**20
_ALIGNMENT_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class MatchTolerance:
    """Match criteria for a leak: ``window`` characters of an item that occur within ``max_edits`` edits.

    A window may start at any character of the item. A shorter item is a single window with a smaller edit
    budget, and one under ``min_chars`` must match exactly. If it is also under ``min_bytes`` of UTF-8, the match
    may be coincidental: it is reported as a chance match and does not count as contamination.
    """

    window: int = 64
    max_edits: int = 4
    q: int = 10
    min_chars: int = 24
    min_bytes: int = 24

    def __post_init__(self) -> None:
        if self.window < self.q * (self.max_edits + 1) or self.min_chars < self.q:
            raise ValueError(
                "A window must keep at least one whole q-gram within its edits"
            )

    @property
    def band_step(self) -> int:
        """The stride between bands, in diagonals. Each band is ``max_edits`` wider than the stride."""
        return max(8, self.max_edits)

    def edits_for(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edit budget for windows of the given lengths."""
        return np.minimum(
            lengths * self.max_edits // self.window, lengths // self.q - 1
        )


def _normalize_char(character: str) -> int:
    return (
        ord(character.casefold()[0])
        if unicodedata.category(character)[0] in "LMN"
        else _SPACE
    )


@dataclass(frozen=True)
class NormalizedTexts:
    """Concatenated, case-folded texts, with the separators between words collapsed to a single space.

    Each text is followed by a gap that no alignment can cross within its edit budget. ``origins`` maps each
    position back to the original texts, which start at ``origin_starts``.
    """

    codes: np.ndarray
    starts: np.ndarray
    origins: np.ndarray
    origin_starts: np.ndarray
    gap: int

    @classmethod
    def of(cls, texts: Sequence[str], gap: int) -> NormalizedTexts:
        """Normalize and concatenate non-null texts."""
        raw_codes = np.frombuffer(
            "".join(text + " " * gap for text in texts).encode("utf-32-le"), "<u4"
        )
        origin_starts = lengths_to_offsets([len(text) + gap for text in texts])
        char_map = np.zeros(int(raw_codes.max(initial=0)) + 1, np.uint32)
        char_map[raw_codes] = 1
        char_map[char_map > 0] = [
            _normalize_char(chr(code)) for code in np.flatnonzero(char_map)
        ]
        codes = char_map[raw_codes]
        in_word = codes != _SPACE
        keep_mask = in_word | np.roll(in_word, 1)
        # The gap replaces the space that would follow a text's last word.
        gap_positions = ranges(origin_starts[1:] - gap, np.full(len(texts), gap))
        codes[gap_positions], keep_mask[gap_positions] = _GAP, True
        origins = np.flatnonzero(keep_mask)
        last_indices = np.searchsorted(origins, origin_starts[1:] - gap) - 1
        origins = np.delete(
            origins, last_indices[codes[origins[last_indices]] == _SPACE]
        )
        return cls(
            codes[origins],
            np.searchsorted(origins, origin_starts),
            origins,
            origin_starts,
            gap,
        )

    @property
    def lengths(self) -> np.ndarray:
        """The normalized length of each text."""
        return np.diff(self.starts) - self.gap

    def text(self, index: int) -> str:
        """Return the normalized text at ``index``."""
        return (
            self.codes[self.starts[index] : self.starts[index + 1] - self.gap]
            .tobytes()
            .decode("utf-32-le")
        )


class QGramIndex:
    """A q-gram index over benchmark items. A window is identified by its start offset in the normalized items."""

    def __init__(self, items: Sequence[str], tolerance: MatchTolerance):
        self.tolerance = tolerance
        normalized = self.fold(items)
        self._codes = normalized.codes
        lengths = normalized.lengths
        widths = np.minimum(lengths, tolerance.window)
        self._starts = normalized.starts[:-1]
        self._widths = widths
        self._last_windows = self._starts + np.where(
            lengths < tolerance.min_chars, -1, lengths - widths
        )
        min_shared_qgrams = widths + 1 - tolerance.q * (tolerance.edits_for(widths) + 1)
        self._needed = np.repeat(min_shared_qgrams, lengths + normalized.gap).astype(
            np.int32
        )

        qgram_starts, _ = find_window_starts(
            lengths + normalized.gap, tolerance.q + normalized.gap
        )
        hashes = self._hash(self._codes)[qgram_starts]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = qgram_starts[order]
        bucket_bits = min(22, len(qgram_starts).bit_length() + 4)
        self._shift = 64 - bucket_bits
        bucket_sizes = np.bincount(
            (self._hashes >> self._shift).view(np.int64), minlength=1 << bucket_bits
        )
        self._occupied = bucket_sizes > 0
        self._buckets = lengths_to_offsets(bucket_sizes).astype(np.int32)

        self.by_chance = np.zeros(len(items), bool)
        self._short = ahocorasick.Automaton()
        for item in np.flatnonzero(
            (lengths > 0) & (lengths < tolerance.min_chars)
        ).tolist():
            text = normalized.text(item)
            self._short.add_word(text, (*self._short.get(text, ()), item))
            self.by_chance[item] = len(text.encode()) < tolerance.min_bytes
        self._short.make_automaton()

    def fold(self, texts: Sequence[str]) -> NormalizedTexts:
        """Normalize texts for comparison."""
        return NormalizedTexts.of(texts, gap=self.tolerance.max_edits + 1)

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        return rolling_hash(codes.astype(np.uint64), self.tolerance.q) * np.uint64(
            0xBF58476D1CE4E5B9
        )

    def _items_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, places, side="right") - 1

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of shared q-grams, in bounded batches that overlap by a full window."""
        overlap = self.tolerance.window + self.tolerance.max_edits
        for offset in range(0, len(codes), _CHARACTERS_AT_ONCE):
            hashes = self._hash(codes[offset : offset + _CHARACTERS_AT_ONCE + overlap])
            buckets = (hashes >> self._shift).view(np.int64)
            candidates = np.flatnonzero(self._occupied.take(buckets))
            bucket_starts = self._buckets.take(buckets[candidates])
            bucket_sizes = self._buckets.take(buckets[candidates] + 1) - bucket_starts
            for batch in slice_by_weight(bucket_sizes, _HITS_AT_ONCE):
                batch = slice(batch.start, batch.stop + overlap)
                positions = np.repeat(candidates[batch], bucket_sizes[batch])
                entries = ranges(bucket_starts[batch], bucket_sizes[batch])
                is_match = hashes.take(positions) == self._hashes.take(entries)
                yield offset + positions[is_match], self._places.take(entries[is_match])

    def _regions(self, text_positions: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the (band, window) pairs that share enough q-grams, encoded as ``band * len(self._codes) + window``."""
        tolerance = self.tolerance
        stride = len(self._codes) + self.tolerance.window
        bands, band_offsets = np.divmod(text_positions - places, tolerance.band_step)
        hit_keys = bands * stride + places
        hit_keys = np.sort(
            np.concatenate(
                (hit_keys, hit_keys[band_offsets < tolerance.max_edits] - stride)
            )
        )
        hit_keys = hit_keys[run_start_mask(hit_keys)]
        first_positions = hit_keys % stride
        last_indices = np.arange(len(hit_keys)) + self._needed.take(first_positions) - 1
        span_lengths = hit_keys.take(last_indices, mode="clip") - hit_keys + tolerance.q
        has_enough_hits = (last_indices < len(hit_keys)) & (
            span_lengths <= tolerance.window
        )

        first_positions = first_positions[has_enough_hits]
        span_lengths = span_lengths[has_enough_hits]
        items = self._items_at(first_positions)
        range_starts = np.maximum(
            first_positions + span_lengths - self._widths[items], self._starts[items]
        )
        counts = np.maximum(
            np.minimum(first_positions, self._last_windows[items]) + 1 - range_starts, 0
        )
        range_starts += hit_keys[has_enough_hits] // stride * len(self._codes)
        # Adjacent q-grams yield nearly the same windows. The ranges are sorted, so clip each to start after the previous one.
        range_starts, range_ends = (
            range_starts[counts > 0],
            (range_starts + counts)[counts > 0],
        )
        range_starts[1:] = np.maximum(range_starts[1:], range_ends[:-1])
        return ranges(range_starts, range_ends - range_starts)

    def _align(self, codes: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Return rows of item, start, end and edits for the regions whose window aligns within its edit budget.

        Each dynamic programming step has one cell per diagonal of the band. A cell stores the edit count so far
        times the band width, plus the diagonal on which its alignment started.
        """
        bands, starts = np.divmod(regions, len(self._codes))
        items = self._items_at(starts)
        widths = self._widths[items]
        text_starts = starts + bands * self.tolerance.band_step
        band_width = self.tolerance.band_step + self.tolerance.max_edits
        text_positions = (
            text_starts + offset for offset in range(widths.max() + band_width - 1)
        )
        text = np.stack(
            [
                np.where(pos < 0, _GAP, codes.take(pos, mode="clip"))
                for pos in text_positions
            ]
        )
        costs = np.tile(np.arange(band_width, dtype=np.int32)[:, None], len(regions))
        for step in range(widths.max()):
            next_costs = costs + np.int32(band_width) * (
                text[step : step + band_width]
                != self._codes.take(starts + step, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + band_width, out=next_costs[:-1])
            for diagonal in range(1, band_width):
                np.minimum(
                    next_costs[diagonal],
                    next_costs[diagonal - 1] + band_width,
                    out=next_costs[diagonal],
                )
            np.copyto(costs, next_costs, where=step < widths)
        edits, start_diagonals = np.divmod(costs.min(axis=0), band_width)
        alignments = np.stack(
            [
                items,
                text_starts + start_diagonals,
                text_starts + widths + costs.argmin(axis=0),
                edits,
            ]
        )
        return alignments[:, edits <= self.tolerance.edits_for(widths)]

    def _quote_short_items(self, normalized: NormalizedTexts) -> np.ndarray:
        """Find the first exact match per text of each item too short to align, in the format of :meth:`_align`."""
        first_match_ends = {}
        for text_index, start in enumerate(
            normalized.starts[:-1].tolist() if len(self._short) else ()
        ):
            for last_index, items in self._short.iter(normalized.text(text_index)):
                first_match_ends.setdefault((text_index, items), start + last_index + 1)
        matches = [
            (item, end - self._widths[item], end, 0)
            for (_, items), end in first_match_ends.items()
            for item in items
        ]
        return np.array(matches, np.int64).reshape(-1, 4).T

    def search(self, texts: Sequence[str], short_items: bool = False) -> np.ndarray:
        """Return rows of text, item, start, end and minimum edits, with one column per span of overlapping windows.

        Starts and ends are code point offsets into the original text. With ``short_items``, exact matches of the
        items under ``min_chars`` are included too.
        """
        normalized = self.fold(texts)
        candidate_regions = [
            self._regions(*hits) for hits in self._hits(normalized.codes)
        ]
        regions = np.unique(np.concatenate([np.zeros(0, np.int64), *candidate_regions]))
        batches = (
            regions[offset : offset + _ALIGNMENT_BATCH_SIZE]
            for offset in range(0, len(regions), _ALIGNMENT_BATCH_SIZE)
        )
        exact_matches = (
            self._quote_short_items(normalized)
            if short_items
            else np.zeros((4, 0), np.int64)
        )
        matches = np.hstack(
            [
                exact_matches,
                *(self._align(normalized.codes, batch) for batch in batches),
            ]
        )
        if not matches.size:
            return np.zeros((5, 0), np.int64)

        items, starts, ends, edits = matches[:, np.lexsort((matches[1], matches[0]))]
        text_indices = (
            np.searchsorted(normalized.starts, (starts + ends) // 2, side="right") - 1
        )
        starts = np.maximum(starts, normalized.starts[text_indices])
        ends = np.minimum(ends, normalized.starts[text_indices + 1] - normalized.gap)
        item_offsets = items * len(normalized.codes)
        group_starts = np.flatnonzero(
            np.append(
                True,
                (item_offsets + starts)[1:]
                > np.maximum.accumulate(item_offsets + ends)[:-1],
            )
        )
        text_offsets = normalized.origin_starts[text_indices[group_starts]]
        first = normalized.origins[starts[group_starts]]
        last = normalized.origins[np.maximum.reduceat(ends, group_starts) - 1]
        return np.stack(
            [
                text_indices[group_starts],
                items[group_starts],
                first - text_offsets,
                last + 1 - text_offsets,
                np.minimum.reduceat(edits, group_starts),
            ]
        )

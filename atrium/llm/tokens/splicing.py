"""Sliding-window BPE encoding for words of any length.

Merging one pair at a time is quadratic in the word length. However, a token sequence is the encoding of its bytes
if and only if every adjacent pair is the encoding of its own bytes (Berglund and van der Merwe, 2023). Two overlapping
windows that share a token can therefore be spliced at that token, with the same result as encoding them together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate

WINDOW_SIZE = 64
WINDOW_OVERLAP = 24
_WINDOW_STRIDE = WINDOW_SIZE - WINDOW_OVERLAP


def _window_starts(word: bytes) -> range:
    return range(0, max(len(word) - WINDOW_OVERLAP, 1), _WINDOW_STRIDE)


class SlidingWindowEncoder:
    """Encodes one batch of words, given a BPE encoder for short inputs and the byte length of each token.

    Window encodings are cached, so a repetitive word is cheap to encode regardless of its length.
    """

    def __init__(
        self,
        encode_windows: Callable[[list[bytes]], list[list[int]]],
        token_lengths: Mapping[int, int],
    ):
        self._contract = encode_windows
        self._sizes = token_lengths
        self._known: dict[bytes, list[int]] = {}

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Return the token ids of each word. Words must be non-empty."""
        self._learn(
            word[start : start + WINDOW_SIZE]
            for word in words
            for start in _window_starts(word)
        )
        return [self._assemble(word) for word in words]

    def _learn(self, windows: Iterable[bytes]) -> None:
        if uncached := [
            window for window in dict.fromkeys(windows) if window not in self._known
        ]:
            self._known.update(zip(uncached, self._contract(uncached)))

    def _assemble(self, word: bytes) -> list[int]:
        """Encode a word by splicing its windows. Invariant: ``tokens`` is the encoding of ``word[:offsets[-1]]``.

        A window can be misaligned with the existing tokens, for example in a run of one repeated character. It is
        then retried from progressively earlier token boundaries, in the worst case from the start of the word.
        """
        tokens, offsets = [], [0]
        for start in _window_starts(word):
            end, lookback = start + WINDOW_SIZE, 2
            while not self._splice(tokens, offsets, start, word[start:end]):
                start = offsets[max(len(tokens) - lookback, 0)]
                lookback = 2 * lookback
        return tokens

    def _splice(
        self, tokens: list[int], offsets: list[int], start: int, window: bytes
    ) -> bool:
        """Splice the window in at the first token that matches by id and offset. Return whether it was spliced."""
        self._learn([window])
        window_ids = self._known[window]
        window_offsets = list(
            accumulate((self._sizes[token] for token in window_ids), initial=start)
        )
        for i, (offset, token) in enumerate(zip(window_offsets, window_ids)):
            position = bisect_left(offsets, offset)
            if offset == 0 or (
                position < len(tokens)
                and (offsets[position], tokens[position]) == (offset, token)
            ):
                tokens[position:], offsets[position:] = (
                    window_ids[i:],
                    window_offsets[i:],
                )
                return True
        return False

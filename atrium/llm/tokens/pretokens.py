"""Pre-tokenization and caching for byte-level BPE.

Each match of the split pattern is encoded independently, so the token ids of repeated matches can be reused.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from atrium.llm.arrays import build_list_array, lengths_to_offsets, ranges, utf8_bytes

# The split pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_OTHER, _SPACE, _ALPHANUMERIC, _PUNCTUATION = range(4)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isspace():
        return _SPACE
    if character.isalnum():
        return _ALPHANUMERIC
    return _PUNCTUATION if 0x20 < byte < 0x7F else _OTHER


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at match boundaries detectable from raw bytes, and return the pieces and their count per text.

    Splits occur before whitespace that follows non-whitespace, and before punctuation that follows a
    letter or digit. Most pieces are a single match; the rest are split further by the regex.
    """
    data, offsets = utf8_bytes(texts)
    byte_classes = np.array(
        [_classify_byte(byte) for byte in range(256)], np.uint8
    ).take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] == _SPACE) & (data[:-1] > 0x20)
    is_boundary[2:-1] &= np.logical_and.reduce(
        [data[:-2] != byte for byte in _MULTIBYTE_SPACE_BYTES]
    )
    is_boundary[1:-1] |= (byte_classes[1:] == _PUNCTUATION) & (
        byte_classes[:-1] == _ALPHANUMERIC
    )
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = pa.Array.from_buffers(
        pa.large_string(),
        len(piece_offsets) - 1,
        [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)],
    )
    return pieces, np.diff(np.searchsorted(piece_offsets, offsets))


class TextEncoder:
    """Encodes whole texts, given a function that encodes individual matches of :data:`SPLIT_PATTERN`.

    Token ids are cached per piece. To bound memory use, the cache is cleared once it exceeds ``capacity`` entries.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], pa.ListArray], capacity: int = 500_000
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        words, piece_ends = [], []
        single_match_mask = pc.match_substring_regex(pieces, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        for piece, is_single_match in zip(
            pieces.to_numpy(zero_copy_only=False), single_match_mask.tolist()
        ):
            words += (piece,) if is_single_match else self._split(piece)
            piece_ends.append(len(words))
        encoded = self._encode_words(words)
        token_ends = lengths_to_offsets(encoded.value_lengths().to_numpy())[piece_ends]
        self._offsets = np.concatenate((self._offsets, len(self._ids) + token_ends))
        self._ids = np.concatenate((self._ids, encoded.flatten().to_numpy()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        if len(self._slots) > self._capacity:
            self._forget()
        pieces, pieces_per_text = _split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache, n_cached = self._slots, len(self._slots)
        cache_slots = np.fromiter(
            (cache.setdefault(piece, len(cache)) for piece in distinct_pieces),
            np.int64,
            len(distinct_pieces),
        )
        if len(cache) > n_cached:
            self._learn(dict_encoded.dictionary.filter(cache_slots >= n_cached))

        dict_indices = dict_encoded.indices.to_numpy()
        starts = self._offsets[cache_slots].take(dict_indices)
        lengths = np.diff(self._offsets)[cache_slots].take(dict_indices)
        ids_per_text = np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(pieces_per_text)]
        )
        return build_list_array(ids_per_text, self._ids.take(ranges(starts, lengths)))

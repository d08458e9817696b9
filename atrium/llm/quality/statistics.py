"""Language-independent document statistics, used as features by the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from atrium.llm.arrays import (
    Words,
    rolling_hash,
    hash_strings,
    splitmix64,
    lengths_to_parent_indices,
    run_start_mask,
    slice_by_text_size,
    utf8_bytes,
)

_BYTE_CLASSES = {
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".,;:",
    "shout": "!?",
    "symbol": "#*$%&|<>^~=_\\{}[]@",
}

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "repeated_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def _count_duplicates(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count duplicates, excluding first occurrences, in each consecutive segment of ``counts`` hashes."""
    segment_ids = lengths_to_parent_indices(counts)
    segment_bits = max(1, len(counts).bit_length())
    sorted_keys = np.sort(
        segment_ids.astype(np.uint64) << (64 - segment_bits) | hashes >> segment_bits
    )
    return np.bincount(segment_ids[~run_start_mask(sorted_keys)], minlength=len(counts))


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    """Count the bytes of each class in each text, returning one row per class."""
    data, offsets = utf8_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for code, characters in enumerate(_BYTE_CLASSES.values(), start=1):
        byte_to_class[list(characters.encode())] = code
    classes = byte_to_class[data]
    positions_by_class = (
        np.flatnonzero(classes == code) for code in range(1, len(_BYTE_CLASSES) + 1)
    )
    return np.array(
        [
            np.diff(np.searchsorted(positions, offsets))
            for positions in positions_by_class
        ]
    )


def _compute_chunk_statistics(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    hashes = words.hashes()
    text_indices = lengths_to_parent_indices(words.counts)
    n_words = np.maximum(words.counts, 1)
    word_bytes = np.maximum(
        np.bincount(
            text_indices, pc.binary_length(words.values).to_numpy(), len(texts)
        ),
        1,
    )
    n_adjacent_duplicates = np.bincount(
        text_indices[~run_start_mask(text_indices, hashes)], minlength=len(texts)
    )
    trigram_starts, n_trigrams = words.windows(3)
    trigrams = splitmix64(rolling_hash(hashes, 3)[trigram_starts])

    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.binary_length(lines.flatten()).to_numpy() > 0
    n_lines = np.bincount(
        lengths_to_parent_indices(lines.value_lengths().to_numpy())[is_nonempty],
        minlength=len(texts),
    )
    n_duplicate_lines = _count_duplicates(
        hash_strings(lines.flatten())[is_nonempty], n_lines
    )

    sizes = [words.counts, word_bytes / n_words, words.counts / np.maximum(n_lines, 1)]
    ratios = [
        *(_count_byte_classes(texts) / word_bytes),
        _count_duplicates(hashes, words.counts) / n_words,
        n_adjacent_duplicates / n_words,
        _count_duplicates(trigrams, n_trigrams) / n_words,
        n_duplicate_lines / np.maximum(n_lines, 1),
    ]
    return np.vstack([np.log1p(sizes), np.sqrt(ratios)]).T


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`STATISTIC_NAMES` per non-null text. Ratios are square-rooted to stabilize variance."""
    return np.vstack(
        [
            np.zeros((0, len(STATISTIC_NAMES))),
            *(
                _compute_chunk_statistics(texts[rows])
                for rows in slice_by_text_size(texts)
            ),
        ]
    )

"""Word shingling of documents, and the Jaccard similarity threshold that defines near duplicates."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from atrium.llm.arrays import (
    Words,
    rolling_hash,
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_start_mask,
    find_window_starts,
)


@dataclass(frozen=True)
class JaccardThreshold:
    """Two documents match if their shingles of ``words`` words have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the likeness must be from 1 to 100 percent"
            )

    def links(self, overlap, size, other_size):
        """Return whether sets of these sizes with ``overlap`` common shingles match. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    padded_hashes = np.zeros(padded_counts.sum(), np.uint64)
    padded_hashes[ranges(lengths_to_offsets(padded_counts)[:-1], words.counts)] = (
        words.hashes()
    )
    starts, counts = find_window_starts(padded_counts, width)
    shingles = splitmix64(rolling_hash(padded_hashes, width)[starts])
    text_indices = lengths_to_parent_indices(counts)
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(text_indices, shingles)
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )

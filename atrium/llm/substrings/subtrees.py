"""Build the leaves of the corpus suffix tree, and the subtree that a single task constructs from them.

A suffix starts at every word. Each word is hashed to one letter of a 16-letter alphabet, and the tree
is truncated at the minimum match length, so a leaf's full path fits in one integer. Words that hash
to the same letter would merge branches, so each leaf also stores a digest of its actual words, which
is used to verify matches at the deepest nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard

from atrium.llm.arrays import Words, rolling_hash, splitmix64, ranges, run_start_mask

LETTER_BITS = 4
MAX_DEPTH = 15
DIGEST_BITS = 40

# Row indices of the int64 leaf array, which has one column per leaf. PLACE packs a text's tag and a word offset.
PATH, DIGEST, DOCUMENT, PLACE = range(4)
OFFSET_BITS = 32


def tree_depth(min_words: int) -> int:
    """Return the depth at which the tree is truncated."""
    return min(min_words, MAX_DEPTH)


def hashes_to_letters(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a letter using its top ``LETTER_BITS`` bits."""
    return word_hashes >> (64 - LETTER_BITS)


def encode_paths(letters: np.ndarray, depth: int) -> np.ndarray:
    """Encode the first ``depth`` letters of each suffix as an integer that preserves suffix order."""
    return rolling_hash(letters, depth, base=1 << LETTER_BITS).view(np.int64)


def build_leaves(
    words: Words, doc_ids: np.ndarray, tags: np.ndarray, min_words: int
) -> np.ndarray:
    """Build one leaf for every suffix of at least ``min_words`` words."""
    hashes, (starts, counts) = words.hashes(), words.windows(min_words)
    paths = encode_paths(hashes_to_letters(hashes), tree_depth(min_words))[starts]
    digests = (
        splitmix64(rolling_hash(hashes, min_words)[starts]) >> (64 - DIGEST_BITS)
    ).view(np.int64)
    positions = ranges(tags.astype(np.int64) << OFFSET_BITS, counts)
    return np.stack([paths, digests, np.repeat(doc_ids, counts), positions])


@dataclass(frozen=True)
class Subtree:
    """A suffix tree stored as an enhanced suffix array (Abouelhoda et al., 2004).

    ``order`` lists the leaves in sorted order. ``branching`` is the longest common prefix (LCP) array: the
    depth of the lowest common ancestor of each adjacent pair. An internal node is a run of leaves whose
    LCP values are at least the node's depth.
    """

    order: np.ndarray
    branching: np.ndarray

    @classmethod
    def build(cls, paths: np.ndarray, depth: int) -> Subtree:
        """Build the tree from encoded paths of ``depth`` letters."""
        order = np.argsort(paths)
        sorted_paths = paths[order]
        letter_weights = 1 << LETTER_BITS * np.arange(depth)
        return cls(
            order,
            depth
            - np.searchsorted(
                letter_weights, sorted_paths[1:] ^ sorted_paths[:-1], side="right"
            ),
        )

    def under_nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves under internal nodes of at least ``depth``, and the id of each leaf's topmost such node."""
        shares_prefix = np.zeros(len(self.order) + 1, bool)
        shares_prefix[1:-1] = self.branching >= depth
        is_under_node = shares_prefix[:-1] | shares_prefix[1:]
        return self.order[is_under_node], np.cumsum(~shares_prefix[:-1][is_under_node])


def split_duplicate_leaves(
    leaves: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ``leaves`` into first occurrences and duplicates of a leaf with a smaller document id."""
    candidates, node_ids = Subtree.build(leaves[PATH], depth).under_nodes(depth)
    order = np.lexsort(
        (leaves[DOCUMENT, candidates], leaves[DIGEST, candidates], node_ids)
    )
    candidates = candidates[order]
    node_ids = node_ids[order]
    is_group_start = run_start_mask(node_ids, leaves[DIGEST, candidates])
    doc_ids = leaves[DOCUMENT, candidates]
    is_duplicate = np.zeros(leaves.shape[1], bool)
    is_duplicate[candidates] = (
        doc_ids > doc_ids[is_group_start][np.cumsum(is_group_start) - 1]
    )
    return leaves.compress(~is_duplicate, axis=1), leaves.compress(is_duplicate, axis=1)


def pack(leaves: np.ndarray) -> bytes:
    """Compress leaves to about 13 bytes each, using XOR delta encoding and one zstd flush per byte plane."""
    deltas = np.array(leaves, "<i8", order="C")
    deltas[:, 1:] ^= leaves[:, :-1]
    planes = np.ascontiguousarray(
        deltas.view(np.uint8).reshape(4, -1, 8).transpose(0, 2, 1)
    ).reshape(32, -1)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + compressor.flush()


def unpack(data: bytes) -> np.ndarray:
    """Decompress leaves serialized by :func:`pack`."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, 8, -1)
    deltas = (
        np.stack([planes[:, byte] for byte in range(8)], axis=2)
        .view("<i8")
        .reshape(4, -1)
    )
    return np.bitwise_xor.accumulate(deltas, axis=1)

"""An LSH forest (Bawa et al., 2005): each tree is the documents sorted by a label of MinHash digits.

Documents whose labels share the first :data:`ROOT_DEPTH` digits form a bucket (``region``). There are enough trees
that a near-duplicate pair almost certainly shares a bucket in one of them. Each document descends only until few
other documents share its prefix; those documents and its direct neighbours are its candidates.
Rows are range-partitioned on the full label, so a bucket of any size is spread across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.arrays import splitmix64, lengths_to_offsets
from atrium.llm.minhash.shingles import JaccardThreshold
from atrium.session import get_parallelism

ROOT_DEPTH = 4

_CANDIDATES_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "lower": pa.int64(),
        "depth": pa.int32(),
        "region": pa.binary(),
    }
)


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters. ``miss`` is the false negative probability for a pair exactly at the threshold."""

    likeness: JaccardThreshold
    miss: float = 1e-6
    max_depth: int = 12
    leaf_size: int = 4

    @property
    def trees(self) -> int:
        """The number of trees, each a separate sort order."""
        tree_miss_prob = 1 - (self.likeness.percent / 100) ** ROOT_DEPTH
        return (
            math.ceil(math.log(self.miss) / math.log(tree_miss_prob))
            if tree_miss_prob
            else 1
        )

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Return each set's concatenated labels. A label is the tree index followed by 16 bits of each MinHash."""
        values = (shingles ^ shingles >> 32).astype(np.uint32)
        non_empty = sizes > 0
        starts = lengths_to_offsets(sizes)[:-1][non_empty]
        permuted = np.empty_like(values)
        multipliers = (
            splitmix64(
                np.arange(1, self.trees * self.max_depth + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        labels = np.zeros((len(sizes), self.trees, 1 + self.max_depth), ">u2")
        labels[:, :, 0] = np.arange(self.trees)
        for hash_index, multiplier in enumerate(multipliers):
            tree, digit = divmod(hash_index, self.max_depth)
            labels[non_empty, tree, 1 + digit] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return [signature.tobytes() for signature in labels]

    def _walk(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs and unresolved bucket members in one batch sorted by label."""
        nodes = batch["node"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        num_rows = len(batch)
        labels = np.frombuffer(
            b"".join(batch["label"].to_numpy(zero_copy_only=False)), ">u2"
        ).reshape(num_rows, -1)
        # lcp[gap][i] is the length of the longest common prefix of rows i and i + gap.
        lcp = {
            1: np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
            - 1
        }
        for gap in range(2, self.leaf_size + 1):
            lcp[gap] = np.minimum(lcp[gap - 1][:-1], lcp[1][gap - 1 :])
        overflow_depths = lcp[self.leaf_size]
        depths = np.full(num_rows, ROOT_DEPTH)
        for shift in range(self.leaf_size + 1):
            rows = slice(shift, shift + len(overflow_depths))
            depths[rows] = np.maximum(depths[rows], overflow_depths + 1)

        for gap in range(1, self.leaf_size):
            left = np.flatnonzero(
                lcp[gap] >= (ROOT_DEPTH if gap == 1 else depths[:-gap])
            )
            left = left[
                self.likeness.links(
                    np.minimum(sizes[left], sizes[left + gap]),
                    sizes[left],
                    sizes[left + gap],
                )
            ]
            lower, higher = np.sort([nodes[left], nodes[left + gap]], axis=0)
            depth = pa.array(
                lcp[gap][left], pa.int32(), mask=depths[left] == ROOT_DEPTH
            )
            yield pa.record_batch(
                [higher, lower, depth, pa.nulls(len(left), pa.binary())],
                _CANDIDATES_SCHEMA,
            )

        bucket_ids = lengths_to_offsets(lcp[1] < ROOT_DEPTH)
        is_unresolved = (
            (depths > ROOT_DEPTH) | (bucket_ids == 0) | (bucket_ids == bucket_ids[-1])
        )
        prefixes = [
            prefix.tobytes() for prefix in labels[is_unresolved, : 1 + ROOT_DEPTH]
        ]
        yield pa.record_batch(
            [
                nodes[is_unresolved],
                [None] * len(prefixes),
                [None] * len(prefixes),
                prefixes,
            ],
            _CANDIDATES_SCHEMA,
        )

    def walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs and unresolved bucket members in one partition sorted by label."""
        for batch in batches:
            yield from self._walk(batch)


def search(nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Search all trees over ``(node, n_shingles, signature)``; read the result with the functions below."""
    label_bytes = 2 * (1 + forest.max_depth)
    labels = F.expr(
        f"transform(sequence(0, {forest.trees - 1}), i -> substring(signature, 1 + i * {label_bytes}, {label_bytes}))"
    )
    leaves = nodes.select("node", "n_shingles", F.explode(labels).alias("label"))
    partitioned = leaves.repartitionByRange(
        get_parallelism(nodes.sparkSession), "label", "node"
    )
    return partitioned.sortWithinPartitions("label", "node").mapInArrow(
        lambda batches: forest.walk(batches),
        "node LONG, lower LONG, depth INT, region BINARY",
    )


def get_candidate_pairs(search_results: DataFrame) -> DataFrame:
    """Return ``(node, lower)`` candidates: all pairs from sparse buckets, and two per document from dense ones.

    The neighbour with the longest common prefix is the most likely match, and the neighbour with the lowest id
    keeps the paths through a large component short.
    """
    pairs = search_results.filter("lower < node")
    best_neighbours = F.array(
        F.max_by("lower", F.struct("depth", "lower")), F.min("lower")
    ).alias("best")
    dense_pairs = (
        pairs.filter("depth IS NOT NULL")
        .groupBy("node")
        .agg(best_neighbours)
        .select("node", F.explode("best"))
    )
    return (
        pairs.filter("depth IS NULL")
        .select("node", "lower")
        .union(dense_pairs)
        .distinct()
    )


def get_unresolved_regions(search_results: DataFrame) -> DataFrame:
    """Return ``(region, node)`` for buckets whose pairs may not all be candidates: dense ones and those at a batch boundary."""
    return search_results.filter("region IS NOT NULL").select("region", "node")

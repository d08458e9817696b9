"""Groups near duplicates into connected components and keeps one document per component.

Documents with identical shingle sets are first collapsed into one node, identified by their lowest id. The LSH
forest then generates candidate pairs, and full shingle sets are computed only for the nodes that need verification.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.llm.arrays import build_list_array, iter_text_chunks
from atrium.llm.columns import (
    shuffle_cleanup,
    row_key,
    text_or_empty,
    unique_column_name,
)
from atrium.llm.minhash import crowds
from atrium.llm.minhash.forest import (
    LSHForest,
    get_candidate_pairs,
    search,
    get_unresolved_regions,
)
from atrium.llm.minhash.shingles import JaccardThreshold, hash_shingles
from atrium.llm.sieve import prefiltered_inner_join, prefiltered_anti_join
from atrium.operators.components import connected_components
from atrium.operators.joins import SizedTable, lookup
from atrium.sources.scratch import stage

# Small enough for a chunk's shingles to stay in the CPU cache while all MinHashes are computed.
_SKETCH_BATCH_SIZE = 2**20


def _compute_signatures(docs: DataFrame, forest: LSHForest) -> DataFrame:
    """Compute each row's ``key``, the size and ``digest`` of its shingle set, and its MinHash ``signature``."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _SKETCH_BATCH_SIZE):
            shingles, sizes = hash_shingles(chunk["text"], forest.likeness.words)
            digests = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
            ]
            columns = [chunk["key"], sizes, digests, forest.signatures(shingles, sizes)]
            yield pa.record_batch(columns, ["key", "n_shingles", "digest", "signature"])

    schema = "key STRUCT<doc_id: LONG, tag: LONG>, n_shingles LONG, digest BINARY, signature BINARY"
    return docs.select(row_key().alias("key"), text_or_empty()).mapInArrow(
        sketch_partition, schema
    )


def _deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per key. Spark also drops duplicates before the shuffle."""
    row_number_col = unique_column_name(df, "copy")
    numbered = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return numbered.filter(F.col(row_number_col) == 1).drop(row_number_col)


def _compute_shingle_sets(
    docs: DataFrame, keys: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Compute ``(node, n_shingles, shingles)`` for the rows with the given keys."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = hash_shingles(chunk["text"], threshold.words)
            columns = [
                chunk["node"],
                sizes,
                build_list_array(sizes, shingles.view(np.int64)),
            ]
            yield pa.record_batch(columns, ["node", "n_shingles", "shingles"])

    selected_docs = _deduplicate_by_key(
        prefiltered_inner_join(
            docs.select(row_key().alias("key"), "text"), keys, "key"
        ),
        "key",
    )
    texts = selected_docs.select(F.col("key.doc_id").alias("node"), text_or_empty())
    return texts.mapInArrow(
        shingle_partition, "node LONG, n_shingles LONG, shingles ARRAY<LONG>"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: SizedTable, threshold: JaccardThreshold
) -> DataFrame:
    other_sets = shingle_sets.renamed(
        {"node": "lower", "n_shingles": "other_size", "shingles": "other_shingles"}
    )
    joined = lookup(
        lookup(pairs, other_sets, "lower", "inner"), shingle_sets, "node", "inner"
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    overlaps = joined.select(
        "node",
        "lower",
        "n_shingles",
        "other_size",
        F.explode(F.array(overlap)).alias("shared"),
    )
    return overlaps.filter(
        threshold.links(overlaps.shared, overlaps.n_shingles, overlaps.other_size)
    ).select("node", "lower")


def _relabel_components(df: DataFrame, roots: SizedTable) -> DataFrame:
    """Replace each row's ``component`` with its root from ``roots (node, lower)``, if it has one."""
    joined = lookup(
        df, roots.renamed({"node": "component", "lower": "root"}), "component"
    )
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")


def _compute_components(
    docs: DataFrame, forest: LSHForest, tile_load: int
) -> DataFrame:
    """Compute ``(key, n_shingles, component)`` for every row."""
    threshold = forest.likeness
    with shuffle_cleanup(docs.sparkSession):
        signatures = stage(_compute_signatures(docs, forest))
        is_matchable = F.expr("n_shingles > 0 AND key.doc_id IS NOT NULL")
        representative_aggs = [
            F.min("key").alias("key"),
            F.first("signature").alias("signature"),
        ]
        distinct_sets = (
            signatures.filter(is_matchable)
            .groupBy("digest", "n_shingles")
            .agg(*representative_aggs)
        )
        nodes = stage(distinct_sets.withColumn("node", F.col("key.doc_id")))
        search_results = stage(search(nodes, forest))

        candidate_nodes = search_results.select(
            F.explode(F.array_compact(F.array("node", "lower"))).alias("node")
        ).distinct()
        keys = (
            nodes.select("node", "key")
            .join(candidate_nodes, "node", "left_semi")
            .select("key")
        )
        shingle_sets = SizedTable.of(_compute_shingle_sets(docs, keys, threshold))
        roots = SizedTable.of(
            connected_components(
                _verify_pairs(
                    get_candidate_pairs(search_results), shingle_sets, threshold
                )
            )
        )
        members = stage(
            _relabel_components(
                get_unresolved_regions(search_results).withColumn(
                    "component", F.col("node")
                ),
                roots,
            )
        )
        merges = SizedTable.of(
            connected_components(
                crowds.find_remaining_edges(members, shingle_sets, threshold, tile_load)
            )
        )

    components_by_digest = _relabel_components(
        _relabel_components(
            nodes.select("digest", F.col("node").alias("component")), roots
        ),
        merges,
    )
    component = F.when(is_matchable, F.col("component")).otherwise(F.col("key.doc_id"))
    labelled = lookup(signatures.drop("signature"), components_by_digest, "digest")
    return labelled.select("key", "n_shingles", component.alias("component"))


def find_near_duplicates(
    docs: DataFrame,
    threshold: JaccardThreshold = JaccardThreshold(),
    tile_load: int = crowds.SHINGLES_PER_TILE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its component) and ``kept``.

    Every match is verified on full shingle sets, and a true match is missed with a probability of at most one in
    a million. A row without words, text or id matches nothing and is kept. Rows that share an id are
    each reported, and texts first seen under the same id share a component. Other columns are ignored.
    Texts of any length are compared in full, and an empty table returns no rows.
    """
    return _compute_components(docs, LSHForest(threshold), tile_load).selectExpr(
        "key.doc_id",
        "n_shingles",
        "component AS component_id",
        "key.doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, unchanged and deduplicated by id and text."""
    key_col = unique_column_name(docs, "key")
    grouped = _compute_components(
        docs, LSHForest(threshold), crowds.SHINGLES_PER_TILE
    ).groupBy(F.col("key").alias(key_col))
    key_stats = grouped.agg(
        F.expr("any(key.doc_id <=> component) AS kept"), F.expr("count(*) AS copies")
    )
    duplicate_keys = stage(key_stats.filter("NOT kept OR copies > 1"))
    keyed_docs = docs.withColumn(key_col, row_key())
    deduplicated = prefiltered_anti_join(
        keyed_docs, duplicate_keys.select(key_col), key_col
    )
    repeated_keys = SizedTable.of(duplicate_keys.filter("kept").select(key_col))
    if repeated_keys.n_rows:
        deduplicated = deduplicated.unionByName(
            prefiltered_inner_join(keyed_docs, repeated_keys, key_col).dropDuplicates(
                [key_col, "text"]
            )
        )
    return deduplicated.drop(key_col)

"""Exact comparison for the LSH buckets (``region``) in which the forest compared only neighbouring documents.

A bucket whose documents already form one component is skipped, and the others are grouped into blocks (``crowd``).
A document can only match another component through shingles that component also has, which prunes most documents
in linear time. Blocks that are still large are split by their rarest shingles. Blocks are then compared in tiles
of bounded size, and each comparison reports only which components merge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.arrays import lengths_to_parent_indices, run_start_mask
from atrium.llm.minhash.shingles import JaccardThreshold
from atrium.llm.minhash.splitting import split_large_blocks
from atrium.llm.minhash.tiles import MEMBER_COLUMNS, Tiling
from atrium.llm.sieve import prefiltered_inner_join
from atrium.operators.joins import SizedTable, lookup
from atrium.session import estimate_num_tasks
from atrium.sources.scratch import stage

SHINGLES_PER_TILE = 200_000

_COLUMN_BATCH_SIZE = 2048


def _build_blocks(members: DataFrame, num_tasks: int) -> DataFrame:
    """Group multi-component buckets into blocks by their lowest component, to avoid repeating work across trees."""
    component_bounds = members.groupBy("region").agg(
        F.min("component").alias("crowd"), F.max("component").alias("highest")
    )
    mixed_buckets = (
        component_bounds.filter("crowd < highest").drop("highest").coalesce(num_tasks)
    )
    return (
        lookup(members, mixed_buckets, "region", "inner")
        .select("crowd", "component", "node")
        .distinct()
        .coalesce(num_tasks)
    )


def _filter_candidate_members(
    blocks: DataFrame, threshold: JaccardThreshold, num_tasks: int
) -> DataFrame:
    """Keep the members that share enough shingles with other components to match the smallest such member."""
    exploded = blocks.select(*MEMBER_COLUMNS, F.explode("shingles").alias("shingle"))
    shingle_stats = exploded.groupBy("crowd", "shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    cross_component = lookup(
        exploded,
        shingle_stats.filter("crosses").drop("crosses").coalesce(num_tasks),
        ["crowd", "shingle"],
        "left_semi",
    )
    overlap = F.col("count")
    size = F.col("n_shingles")
    candidates = stage(
        cross_component.groupBy(*MEMBER_COLUMNS)
        .count()
        .filter(threshold.links(overlap, size, overlap))
        .coalesce(num_tasks)
    )
    min_sizes = (
        candidates.groupBy("crowd")
        .agg(F.min(size).alias("smallest"))
        .coalesce(num_tasks)
    )
    return (
        lookup(candidates, min_sizes, "crowd")
        .filter(threshold.links(overlap, size, F.col("smallest")))
        .select(*MEMBER_COLUMNS)
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using only shingles that occur more than once."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_repeated = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = lengths_to_parent_indices(sizes)[order][is_repeated]
    columns = np.cumsum(is_run_start[is_repeated]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    split_points = np.flatnonzero(run_start_mask(columns // _COLUMN_BATCH_SIZE))[1:]
    for batch_rows, batch_columns in zip(
        np.split(rows, split_points), np.split(columns, split_points)
    ):
        incidence = np.zeros((len(sizes), _COLUMN_BATCH_SIZE), np.float32)
        incidence[batch_rows, batch_columns % _COLUMN_BATCH_SIZE] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _find_component_merges(cell: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    shingle_sets = cell["shingles"].combine_chunks()
    components = cell["component"].to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    roots = components.copy()
    for row, overlaps in enumerate(
        _intersection_sizes(shingle_sets.flatten().to_numpy(), sizes)
    ):
        matched_roots = roots[
            threshold.links(overlaps, sizes[row], sizes) & (roots != roots[row])
        ]
        if len(matched_roots):
            roots_to_merge = np.append(matched_roots, roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    edges = np.unique(np.stack([components, roots])[:, roots < components], axis=1)
    return pa.table({"node": edges[0], "lower": edges[1]})


def find_remaining_edges(
    members: DataFrame,
    shingle_sets: SizedTable,
    threshold: JaccardThreshold,
    tile_load: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return ``(node, lower)`` edges between components connected by near-duplicate pairs within a bucket.

    ``members`` has ``(region, node, component)``, and ``shingle_sets`` has ``(node, n_shingles, shingles)``.
    """
    num_tasks = estimate_num_tasks(members.sparkSession, shingle_sets.n_bytes // 8)
    blocks = stage(
        prefiltered_inner_join(
            shingle_sets.table, _build_blocks(members, num_tasks), "node"
        ).coalesce(num_tasks)
    )
    tiling = Tiling(tile_load, num_tasks)
    cells = tiling.cells(
        split_large_blocks(
            stage(_filter_candidate_members(blocks, threshold, num_tasks)),
            shingle_sets,
            threshold,
            tiling,
        )
    )
    cells_with_shingles = prefiltered_inner_join(
        shingle_sets.table, cells, "node"
    ).select("cell", "component", "shingles")
    return cells_with_shingles.groupBy("cell").applyInArrow(
        lambda cell: _find_component_merges(cell, threshold), "node LONG, lower LONG"
    )

"""Splits the large blocks (``crowd``) that templated texts produce, without separating any near-duplicate pair.

Overlapping blocks are first merged, so that their pairs are compared once. A block is then split by prefix filtering
(Chaudhuri et al., 2006; Wang et al., 2012): with shingles ordered rarest first, a matching pair's first common
shingle comes early enough in both sets that the remainder could still reach the threshold. Each member joins a
sub-block for every such shingle, and a sub-block that is still large is split again by the next common shingle.

The cost of each step is computed on narrow rows, and the step is applied only where it leaves fewer rows to tile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.llm.minhash.shingles import JaccardThreshold
from atrium.llm.minhash.tiles import MEMBER_COLUMNS, Tiling
from atrium.llm.sieve import prefiltered_inner_join
from atrium.operators.components import connected_components
from atrium.operators.joins import SizedTable, lookup
from atrium.sources.scratch import stage

# Up to this many tiles, comparing a block directly is cheaper than sorting its shingles.
_SMALL_BLOCK_MAX_TILES = 2


def _split_by_block_size(
    members: DataFrame, tiling: Tiling
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of small blocks and the members of large blocks (``None`` if there are no large blocks)."""
    large_blocks = SizedTable.of(
        tiling.layouts(members)
        .filter(F.col("minor_tiles") > _SMALL_BLOCK_MAX_TILES)
        .select("crowd")
    )
    if not large_blocks.n_rows:
        return members, None
    return lookup(members, large_blocks, "crowd", "left_anti"), lookup(
        members, large_blocks, "crowd", "left_semi"
    )


def _choose_cheaper_blocking(
    current: DataFrame, proposed: DataFrame, tiling: Tiling
) -> tuple[DataFrame, DataFrame]:
    """Choose the cheaper blocking for each ``parent``, and return the unchanged and the reassigned members."""
    current_layouts, proposed_layouts = (
        tiling.layouts(members, "parent") for members in (current, proposed)
    )
    costs = current_layouts.select("parent", "n_rows").union(
        proposed_layouts.select("parent", -F.col("n_rows"))
    )
    improved_parents = SizedTable.of(
        costs.groupBy("parent")
        .agg(F.sum("n_rows").alias("saved"))
        .filter("saved > 0")
        .drop("saved")
    )
    return lookup(current, improved_parents, "parent", "left_anti"), lookup(
        proposed, improved_parents, "parent", "left_semi"
    )


def _merge_overlapping_blocks(
    members: DataFrame, large_members: DataFrame, tiling: Tiling
) -> DataFrame:
    """Merge the blocks that are connected through documents of large blocks, where that lowers the cost."""
    min_block_by_node = large_members.groupBy("node").agg(
        F.min("crowd").alias("lowest")
    )
    overlapping = lookup(members, min_block_by_node, "node", "inner").filter(
        "crowd != lowest"
    )
    block_edges = overlapping.selectExpr(
        "greatest(crowd, lowest) AS node", "least(crowd, lowest) AS lower"
    ).distinct()
    block_parents = connected_components(block_edges).selectExpr(
        "node AS crowd", "lower AS parent"
    )
    unmerged = lookup(members, block_parents, "crowd").withColumn(
        "parent", F.coalesce("parent", "crowd")
    )
    unchanged, reassigned = _choose_cheaper_blocking(
        unmerged, unmerged.withColumn("crowd", F.col("parent")).distinct(), tiling
    )
    return stage(
        unchanged.unionByName(reassigned).select(*MEMBER_COLUMNS).coalesce(tiling.tasks)
    )


def _build_prefix_tokens(members: DataFrame, shingle_sets: SizedTable) -> DataFrame:
    """Return ``(node, mark, weight, rest)`` for the shingles a document shares with other components, rarest first.

    Shingles that occur in the same documents, such as those around a template field's value, collapse into one token
    (``mark``) with their combined ``weight``. ``rest`` is the total weight of a token and all later ones. The last
    token is a null sentinel of zero weight, which keeps together the pairs that have no further shingle in common.
    """
    nodes = stage(members.select("node", "component").distinct())
    exploded = prefiltered_inner_join(shingle_sets.table, nodes, "node").select(
        "node", "component", F.explode("shingles").alias("mark")
    )
    shingle_stats = exploded.groupBy("mark").agg(
        F.expr("count(*) AS n_holders"),
        F.expr("bit_xor(xxhash64(node)) AS holders"),
        F.expr("min(component) < max(component) AS crosses"),
    )
    grouped_by_doc_set = shingle_stats.filter("crosses").groupBy("n_holders", "holders")
    tokens = grouped_by_doc_set.agg(
        F.min("mark").alias("mark"), F.count("*").alias("weight")
    ).drop("holders")
    sentinels = nodes.withColumn("weight", F.lit(0))
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc_nulls_first("n_holders"), "mark"
    )
    node_tokens = lookup(exploded, tokens, "mark", "inner").unionByName(
        sentinels, allowMissingColumns=True
    )
    return node_tokens.select(
        "node", "mark", "weight", F.sum("weight").over(suffix_window).alias("rest")
    )


def _expand_by_prefix_token(
    members: DataFrame, tokens: SizedTable, threshold: JaccardThreshold
) -> DataFrame:
    """Emit each member once per token that could be the next one it shares with a near duplicate.

    ``matched`` is the weight of the tokens that led to a block, and ``left`` is the weight of the member's later tokens.
    """
    min_sizes = members.groupBy("crowd").agg(F.min("n_shingles").alias("smallest"))
    remaining_tokens = lookup(
        lookup(members, min_sizes, "crowd"), tokens, "node", "inner"
    ).filter(F.col("rest") <= F.col("left"))
    max_overlap = F.col("matched") + F.col("rest")
    size = F.col("n_shingles")
    return remaining_tokens.filter(
        threshold.links(max_overlap, size, F.greatest(max_overlap, "smallest"))
    ).selectExpr(
        "crowd AS parent",
        "xxhash64(crowd, mark) AS crowd",
        *MEMBER_COLUMNS[1:],
        "matched + weight AS matched",
        "rest - weight AS `left`",
    )


def split_large_blocks(
    members: DataFrame,
    shingle_sets: SizedTable,
    threshold: JaccardThreshold,
    tiling: Tiling,
) -> DataFrame:
    """Reassign members to blocks that take no more rows to tile and still contain every cross-component match.

    ``shingle_sets`` has ``(node, n_shingles, shingles)``. The loop terminates because every step reduces the row count.
    """
    _, large_members = _split_by_block_size(members, tiling)
    if large_members is None:
        return members
    merged = _merge_overlapping_blocks(members, large_members, tiling).withColumns(
        {"matched": F.lit(0), "left": F.col("n_shingles")}
    )
    small_members, large_members = _split_by_block_size(merged, tiling)
    final_parts, tokens = [small_members], None
    while large_members is not None:
        tokens = tokens or SizedTable.of(
            _build_prefix_tokens(large_members, shingle_sets)
        )
        sub_blocks = stage(_expand_by_prefix_token(large_members, tokens, threshold))
        unchanged, reassigned = _choose_cheaper_blocking(
            large_members.withColumn("parent", F.col("crowd")), sub_blocks, tiling
        )
        small_members, large_members = _split_by_block_size(reassigned, tiling)
        final_parts += [unchanged, small_members]
    return stage(
        reduce(DataFrame.union, (part.select(*MEMBER_COLUMNS) for part in final_parts))
    )

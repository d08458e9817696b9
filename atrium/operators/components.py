"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.joins import SizedTable, lookup
from atrium.session import estimate_num_tasks
from atrium.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges ``(node, lower)`` with ``lower < node``.

    Alternating large-star and small-star steps (Kiveris et al., 2014) flatten paths of any length
    in a logarithmic number of iterations. Each step is an aggregation and a join, so the neighbours
    of a high-degree node are never collected into one row. A component's minimum node has no output row.
    """
    sized_edges = SizedTable.of(edges.distinct())
    # No step adds edges, so the initial count is an upper bound for every iteration.
    edges, n_partitions = sized_edges.table, estimate_num_tasks(
        edges.sparkSession, 2 * sized_edges.n_rows
    )
    while sized_edges.n_rows and not _is_star_forest(edges, n_partitions):
        edges = stage(_small_star(_large_star(edges, n_partitions), n_partitions))
    return edges


def _find_min_neighbours(edges: DataFrame, n_partitions: int) -> DataFrame:
    return (
        edges.groupBy("node").agg(F.expr("min(lower) AS lowest")).coalesce(n_partitions)
    )


def _large_star(edges: DataFrame, n_partitions: int, hops: int = 3) -> DataFrame:
    """Replace each edge's ``lower`` endpoint with that endpoint's minimum lower neighbour, if any, ``hops`` times."""
    min_neighbours = SizedTable.of(
        _find_min_neighbours(edges, n_partitions).withColumnRenamed("node", "lower")
    )
    for _ in range(hops):
        edges = lookup(edges, min_neighbours, "lower").selectExpr(
            "node", "coalesce(lowest, lower) AS lower"
        )
    return edges


def _small_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    joined = lookup(edges, _find_min_neighbours(edges, n_partitions), "node")
    return (
        joined.selectExpr("if(lower = lowest, node, lower) AS node", "lowest AS lower")
        .distinct()
        .coalesce(n_partitions)
    )


def _is_star_forest(edges: DataFrame, n_partitions: int) -> bool:
    """Return whether every node that has a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, lower, false) AS (node, upper)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(upper) AND count(*) > 1 AS inner")
    )
    return nodes.coalesce(n_partitions).filter("inner").isEmpty()

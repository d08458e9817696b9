"""Exact nearest-shop search within a mall or across all malls, without cross joining points and shops.

Shops are ordered by ``(distance, shop_id)`` throughout, so ties are broken by lowest id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.functions.geometry import squared_distance_sql, z_order
from atrium.operators.joins import SizedTable, lookup
from atrium.operators.numbering import with_group_row_index
from atrium.operators.popularity import count_shops_per_mall
from atrium.sources.scratch import checkpoint, stage

MAX_BRUTE_FORCE_SHOPS = 1024
# Grid cells are under a kilometre wide. A power of two keeps their boundaries exact in floating point.
CELLS_PER_DEGREE = 128

_BRANCHING_FACTOR = 16
_POINT_COLUMNS = ("mall_id", "longitude", "latitude")

# SQL lambdas are interpreted, so use pow(d, 2): it equals d * d exactly but evaluates each difference only once.
_BRUTE_FORCE_DISTANCES_SQL = (
    "zip_with(xs, ys, (x, y) -> pow(longitude - x, 2) + pow(latitude - y, 2))"
)
_BRUTE_FORCE_NEAREST_SQL = """(
    array_min(distances) AS distance, ids[array_position(distances, array_min(distances)) - 1] AS shop_id)"""


class ShopIndex:
    """Spatial index for nearest-shop and rank queries on points with a ``mall_id``, ``longitude`` and ``latitude``.

    A mall with at most ``listed_shops`` shops is stored as one row of arrays and searched by brute
    force. Larger malls are stored in a bounding box tree, traversed with one join per level.
    """

    def __init__(self, shops: DataFrame, listed_shops: int = MAX_BRUTE_FORCE_SHOPS):
        locations = shops.selectExpr(
            "mall_id", "shop_id AS id", "longitude AS x", "latitude AS y"
        )
        large_malls = count_shops_per_mall(shops).filter(
            f"mall_shop_num > {listed_shops}"
        )
        max_mall_size = large_malls.agg(F.max("mall_shop_num")).first()[0]
        self._tree = None
        if max_mall_size is not None:
            large_malls = SizedTable.of(large_malls)
            self._tree = _BoundingBoxTree(locations, large_malls, max_mall_size)
            locations = lookup(locations, large_malls, "mall_id", "left_anti")
        shop_arrays = (
            locations.groupBy("mall_id")
            .agg(F.expr("sort_array(collect_list((id, x, y))) AS shops"))
            .selectExpr("mall_id", "shops.id AS ids", "shops.x AS xs", "shops.y AS ys")
        )
        self._lists = SizedTable.of(shop_arrays)

    def with_nearest(self, points: DataFrame, k: int = 1) -> DataFrame:
        """Add ``nearest``, a sorted array of up to ``k`` ``(distance, shop_id)`` structs; null for unknown malls."""
        if k == 1:
            brute_force_sql = f"array({_BRUTE_FORCE_NEAREST_SQL})"
        else:
            candidates_sql = "zip_with(distances, ids, (away, id) -> (away AS distance, id AS shop_id))"
            brute_force_sql = f"slice(sort_array({candidates_sql}), 1, {k})"
        return self._answer(
            points,
            _POINT_COLUMNS,
            "nearest",
            brute_force_sql,
            lambda queries: self._tree.nearest(queries, k),
        )

    def with_rank(self, points: DataFrame) -> DataFrame:
        """Add ``rank``, the 1-based distance rank of each point's ``shop_id``, given its ``distance``."""
        precedes_sql = (
            "(away, i) -> away < distance OR (away = distance AND ids[i] < shop_id)"
        )
        brute_force_sql = f"size(filter(distances, {precedes_sql})) + 1"
        keys = (*_POINT_COLUMNS, "shop_id", "distance")
        return self._answer(
            points,
            keys,
            "rank",
            brute_force_sql,
            lambda queries: self._tree.rank(queries),
        )

    def _answer(
        self,
        points: DataFrame,
        keys: Sequence[str],
        output_col: str,
        brute_force_sql: str,
        search_tree: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add ``output_col``; ``brute_force_sql`` is evaluated over a small mall's ``ids`` and their ``distances``."""
        columns = points.columns
        result_sql = f"if(ids IS NULL, NULL, transform(array({_BRUTE_FORCE_DISTANCES_SQL}), distances -> {brute_force_sql})[0])"
        if self._tree is not None:
            points = checkpoint(points)
            points = lookup(points, search_tree(points.select(*keys)), keys)
            result_sql = f"coalesce(answer, {result_sql})"
        return lookup(points, self._lists, "mall_id").selectExpr(
            *columns, f"{result_sql} AS {output_col}"
        )


def search_grid_cells(
    points: DataFrame,
    shops: DataFrame,
    per_degree: int = CELLS_PER_DEGREE,
    listed_shops: int = MAX_BRUTE_FORCE_SHOPS,
) -> DataFrame:
    """Add ``nearest``, the globally nearest ``(distance, shop_id)``, or null if the point's grid cell is inconclusive.

    Each cell holds the shops inside it and within a buffer of half its width. The nearest of those is globally nearest
    if it is closer than the buffer's outer edge. Cells with over ``listed_shops`` distinct locations are skipped.
    """
    locations = shops.groupBy(
        F.col("longitude").alias("x"), F.col("latitude").alias("y")
    ).agg(F.min("shop_id").alias("id"))
    half_cells = (f"floor({axis} * {2 * per_degree})" for axis in "xy")
    east_sql, north_sql = (
        f"explode(array(shiftright({half_cell} - 1, 1), shiftright({half_cell} + 1, 1)))"
        for half_cell in half_cells
    )
    cell_locations = checkpoint(
        locations.selectExpr("*", f"{east_sql} AS east").selectExpr(
            "*", f"{north_sql} AS north"
        )
    )
    oversized_cells = (
        cell_locations.groupBy("east", "north")
        .count()
        .filter(f"count > {listed_shops}")
    )
    cells = (
        lookup(cell_locations, oversized_cells, ["east", "north"], "left_anti")
        .groupBy("east", "north")
        .agg(F.expr("sort_array(collect_list((id, x, y))) AS shops"))
        .selectExpr(
            "east", "north", "shops.id AS ids", "shops.x AS xs", "shops.y AS ys"
        )
    )
    axes = {"east": "longitude", "north": "latitude"}
    points_with_cell = points.selectExpr(
        "*", *(f"floor({axis} * {per_degree}) AS {cell}" for cell, axis in axes.items())
    )
    edge_distances_sql = ", ".join(
        f"{axis} - ({cell} - 0.5D) / {per_degree}, ({cell} + 1.5D) / {per_degree} - {axis}"
        for cell, axis in axes.items()
    )
    exact_nearest_sql = f"distances -> if(array_min(distances) < pow(least({edge_distances_sql}), 2), {_BRUTE_FORCE_NEAREST_SQL}, NULL)"
    nearest_sql = f"transform(array({_BRUTE_FORCE_DISTANCES_SQL}), {exact_nearest_sql})[0] AS nearest"
    return lookup(points_with_cell, cells, list(axes)).selectExpr(
        *points.columns, nearest_sql
    )


def with_global_nearest_shop(
    points: DataFrame, shops: DataFrame, **grid_options: int
) -> DataFrame:
    """Add the ``distance`` and ``shop_id`` of the nearest shop in any mall; both are null if there are no shops.

    :func:`search_grid_cells` resolves most points. The rest, such as GPS outliers, fall back to an index of all shops.
    """
    grid_results = stage(search_grid_cells(points, shops, **grid_options))
    resolved = grid_results.filter("nearest IS NOT NULL")
    unresolved = grid_results.filter("nearest IS NULL").drop("nearest")
    if not unresolved.isEmpty():
        index = ShopIndex(shops.withColumn("mall_id", F.lit("")))
        fallback_points = unresolved.selectExpr(
            "struct(*) AS point", "'' AS mall_id", "longitude", "latitude"
        )
        resolved = resolved.unionByName(
            index.with_nearest(fallback_points).selectExpr(
                "point.*", "get(nearest, 0) AS nearest"
            )
        )
    return resolved.select(*points.columns, "nearest.distance", "nearest.shop_id")


class _BoundingBoxTree:
    """A hierarchy of bounding boxes over contiguous ranges of a mall's shops in Z-order.

    For a query point, a box's ``near`` and ``far`` keys are lower and upper bounds on its shops in
    ``(distance, shop_id)`` order. The keys include ids, so boxes can be distinguished even when
    many shops share a location. The leaves are individual shops.
    """

    def __init__(self, locations: DataFrame, malls: SizedTable, max_mall_size: int):
        locations = lookup(locations, malls, "mall_id", "left_semi")
        ordered = with_group_row_index(
            locations, "mall_id", [z_order("x", "y"), "x", "y", "id"], "box", "size"
        )
        boxes = ordered.selectExpr(
            "mall_id",
            "box",
            "1L AS shops",
            "x AS west",
            "x AS east",
            "y AS south",
            "y AS north",
            "id AS first_id",
            "id AS last_id",
        )
        self._malls = malls
        self._levels: list[DataFrame] = []
        while (
            not self._levels or _BRANCHING_FACTOR ** len(self._levels) < max_mall_size
        ):
            level = stage(
                boxes.withColumn("parent", F.expr(f"box DIV {_BRANCHING_FACTOR}"))
            )
            self._levels.insert(0, level)
            boxes = level.groupBy("mall_id", F.col("parent").alias("box")).agg(
                F.sum("shops").alias("shops"),
                *(F.min(bound).alias(bound) for bound in ("west", "south", "first_id")),
                *(F.max(bound).alias(bound) for bound in ("east", "north", "last_id")),
            )

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` nearest shops as ``answer`` for each distinct query point in an indexed mall."""
        keys = queries.columns
        query_window = Window.partitionBy(*keys)
        frontier = self._roots(queries)
        for level in self._levels:
            # Prune boxes whose lower bound exceeds the upper bounds of boxes that together hold k shops.
            frontier = (
                self._open(frontier, level)
                .withColumn("within", F.sum("shops").over(query_window.orderBy("far")))
                .withColumn(
                    "reach",
                    F.min(F.expr(f"if(within >= {k}, far, NULL)")).over(query_window),
                )
                .filter("reach IS NULL OR near <= reach")
                .selectExpr(*keys, "box AS parent", "near AS found")
            )
        return frontier.groupBy(*keys).agg(
            F.expr("sort_array(collect_list(found)) AS answer")
        )

    def rank(self, queries: DataFrame) -> DataFrame:
        """Return the rank of ``shop_id`` as ``answer`` for each distinct query point in an indexed mall."""
        keys = queries.columns
        target_sql = "struct(distance, shop_id)"
        preceding_count = F.sum(F.expr(f"if(far < {target_sql}, shops, 0)")).over(
            Window.partitionBy(*keys)
        )
        frontier = self._roots(queries).withColumn("ahead", F.lit(0))
        for level in self._levels:
            # Count the shops in boxes entirely before the target, and expand only boxes whose bounds contain it.
            frontier = (
                self._open(frontier, level)
                .withColumn("ahead", F.col("ahead") + preceding_count)
                .filter(f"near <= {target_sql} AND {target_sql} <= far")
                .selectExpr(*keys, "box AS parent", "ahead")
            )
        return frontier.selectExpr(*keys, "int(ahead + 1) AS answer")

    def _roots(self, queries: DataFrame) -> DataFrame:
        matched_queries = lookup(queries, self._malls, "mall_id", "left_semi")
        return matched_queries.distinct().selectExpr("*", "0L AS parent")

    @staticmethod
    def _open(frontier: DataFrame, level: DataFrame) -> DataFrame:
        near_x = "least(greatest(longitude, west), east)"
        near_y = "least(greatest(latitude, south), north)"
        far_x = "if(longitude - west > east - longitude, west, east)"
        far_y = "if(latitude - south > north - latitude, south, north)"
        min_distance_sql = squared_distance_sql("longitude", "latitude", near_x, near_y)
        max_distance_sql = squared_distance_sql("longitude", "latitude", far_x, far_y)
        return frontier.join(level, ["mall_id", "parent"]).selectExpr(
            "*",
            f"named_struct('distance', {min_distance_sql}, 'shop_id', first_id) AS near",
            f"named_struct('distance', {max_distance_sql}, 'shop_id', last_id) AS far",
        )

"""Nearest neighbours and pairwise distances between the shops in a mall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.defaults import NUM_NEIGHBOURS
from atrium.functions.geometry import squared_distance
from atrium.operators.joins import fan_out_join, get_fan_out_group_keys
from atrium.operators.spatial import ShopIndex
from atrium.session import get_parallelism


def find_nearest_shops(
    shops: DataFrame, k: int = NUM_NEIGHBOURS, index: ShopIndex | None = None
) -> DataFrame:
    """Return each shop's ``k`` nearest neighbours in its mall, with ``neighbour_id``, ``distance`` and rank ``rn``.

    The shop itself is excluded by id, so another shop at the same coordinates counts as a neighbour.
    """
    shop_positions = shops.select("mall_id", "shop_id", "longitude", "latitude")
    repartitioned = shop_positions.repartition(
        get_parallelism(shops.sparkSession), "shop_id"
    )
    neighbours_sql = (
        f"slice(filter(nearest, other -> other.shop_id != shop_id), 1, {k})"
    )
    return (
        (index or ShopIndex(shops))
        .with_nearest(repartitioned, k + 1)
        .selectExpr(
            "mall_id", "shop_id", f"posexplode({neighbours_sql}) AS (place, other)"
        )
        .selectExpr(
            "mall_id",
            "shop_id",
            "other.shop_id AS neighbour_id",
            "other.distance",
            "place + 1 AS rn",
        )
    )


def build_shop_pairs(shops: DataFrame) -> DataFrame:
    """Return each mall's distance matrix with one row per shop pair, including self-pairs.

    Intended for reports that need the full matrix; use :func:`find_nearest_shops` for searches.
    """
    neighbours = shops.selectExpr(
        "mall_id",
        "shop_id AS neighbour_id",
        "longitude AS shop_longitude",
        "latitude AS shop_latitude",
    )
    pairs = fan_out_join(shops, neighbours, "mall_id", row_id="shop_id")
    return pairs.withColumn("distance", squared_distance())


def neighbour_average_rank(shops: DataFrame) -> DataFrame:
    """Rank the pairs from :func:`build_shop_pairs` by ascending distance as ``avg_rank``, averaging tied ranks."""
    pairs = build_shop_pairs(shops)
    distance_window = Window.partitionBy(
        *get_fan_out_group_keys(pairs, "shop_id")
    ).orderBy("distance")
    min_rank = F.rank().over(distance_window)
    max_rank = F.count("*").over(distance_window)
    avg_rank = ((min_rank + max_rank) / 2).alias("avg_rank")
    return pairs.select("mall_id", "shop_id", "neighbour_id", "distance", avg_rank)

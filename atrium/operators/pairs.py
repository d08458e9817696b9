"""Build (report, candidate shop) pairs for training and scoring the rankers.

Pair tables are about 100 times larger than their input, so report and shop features are added
before the join, and the pairs themselves are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.defaults import NUM_NEIGHBOURS
from atrium.functions.geometry import squared_distance
from atrium.operators.joins import (
    SizedTable,
    fan_out_join,
    lookup,
    get_fan_out_group_keys,
)
from atrium.operators.neighbours import find_nearest_shops
from atrium.operators.popularity import SHOP_COUNTS, WIFI_COUNTS, count_shops_per_mall
from atrium.sources.scratch import stage

CONTINUOUS_FEATURES = (
    "distance",
    "longitude",
    "latitude",
    "shop_longitude",
    "shop_latitude",
    "price",
    *SHOP_COUNTS,
    *WIFI_COUNTS,
)
CATEGORICAL_FEATURES = (
    "category_id",
    "mall_id",
    "shop_id",
    "connected_wifi",
    "max_wifi",
    "weekday",
    "hour",
)


def as_candidates(shops: DataFrame) -> DataFrame:
    """Rename the shop coordinate columns so that they do not collide with the phone's."""
    return shops.withColumnsRenamed(
        {"longitude": "shop_longitude", "latitude": "shop_latitude"}
    )


@dataclass(frozen=True)
class ShopNeighbourhoods:
    """The training candidates for a visit: its true shop and that shop's ``k`` nearest neighbours.

    ``of_shop`` maps each shop to its neighbourhood id (``circle``), and ``members`` lists the shops
    in each neighbourhood. A mall with at most ``k + 1`` shops is a single neighbourhood, so only
    larger malls need a nearest-neighbour search and get one neighbourhood per shop.
    """

    of_shop: DataFrame
    members: DataFrame
    k: int

    @classmethod
    def around(cls, shops: DataFrame, k: int = NUM_NEIGHBOURS) -> ShopNeighbourhoods:
        """Build the neighbourhoods from the valid shops."""
        staged_shops = stage(
            lookup(shops, count_shops_per_mall(shops), "mall_id").selectExpr(
                "mall_id",
                "shop_id",
                "longitude",
                "latitude",
                f"mall_shop_num > {k + 1} AS crowded",
                "if(crowded, concat('shop ', shop_id), concat('mall ', mall_id)) AS circle",
            )
        )
        shop_to_neighbourhood = staged_shops.select("shop_id", "circle")
        neighbours = find_nearest_shops(staged_shops.filter("crowded"), k).selectExpr(
            "neighbour_id AS shop_id", "concat('shop ', shop_id) AS circle"
        )
        return cls(
            shop_to_neighbourhood,
            shop_to_neighbourhood.unionByName(stage(neighbours)),
            k,
        )


def with_neighbourhood(
    visits: DataFrame, neighbourhoods: ShopNeighbourhoods
) -> DataFrame:
    """Add each visit's neighbourhood id (``circle``) and rename ``shop_id`` to ``true_shop_id``."""
    return visits.join(neighbourhoods.of_shop, "shop_id", "left").withColumnRenamed(
        "shop_id", "true_shop_id"
    )


def build_training_join_inputs(
    visits: DataFrame, shops: DataFrame, neighbourhoods: ShopNeighbourhoods
) -> tuple[DataFrame, DataFrame]:
    """Return the visits with ``circle`` and ``true_shop_id``, and the candidate shops of each neighbourhood."""
    return with_neighbourhood(visits, neighbourhoods), neighbourhoods.members.join(
        as_candidates(shops), "shop_id"
    )


def training_pairs(
    visits: DataFrame,
    shops: DataFrame,
    neighbourhoods: ShopNeighbourhoods,
    *extra_keys: str,
) -> DataFrame:
    """Pair each visit with the shops in its neighbourhood; the true shop gets ``label`` 1.

    ``visits`` must have a ``row_id``. Negatives (``label`` 0) are the neighbours of the true shop,
    not of the phone. All columns from ``shops`` describe the candidate, and ``distance`` is measured
    from the phone to the candidate. ``extra_keys`` are additional equi-join keys.
    """
    keyed_visits, candidates = build_training_join_inputs(visits, shops, neighbourhoods)
    return fan_out_join(
        keyed_visits.drop("mall_id"), candidates, "circle", *extra_keys
    ).withColumns(
        {"label": F.expr("int(shop_id = true_shop_id)"), "distance": squared_distance()}
    )


def prepare_candidates(shops: DataFrame) -> SizedTable:
    """Stage and measure the shops once so that :func:`build_candidate_pairs` can reuse them across batches."""
    return SizedTable.of(as_candidates(shops))


def build_candidate_pairs(
    requests: DataFrame, shops: DataFrame | SizedTable, *extra_keys: str
) -> DataFrame:
    """Pair each request with every shop in its mall, adding the ``distance`` from the phone to the shop."""
    candidates = shops if isinstance(shops, SizedTable) else prepare_candidates(shops)
    return fan_out_join(requests, candidates, "mall_id", *extra_keys).withColumn(
        "distance", squared_distance()
    )


def _with_descending_rank(pairs: DataFrame, order_col: str) -> DataFrame:
    window = Window.partitionBy(*get_fan_out_group_keys(pairs)).orderBy(
        F.desc(order_col), "shop_id"
    )
    return pairs.withColumn("rn", F.row_number().over(window))


def with_distance_rank(pairs: DataFrame) -> DataFrame:
    """Add ``rn``, ranking each report's candidates by descending ``distance`` (1 is the farthest)."""
    return _with_descending_rank(pairs, "distance")


def with_score_rank(scored_pairs: DataFrame) -> DataFrame:
    """Add ``rn``, ranking each report's candidates by descending ``score``."""
    return _with_descending_rank(scored_pairs, "score")


def select_top_shops(scored_pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per report by ``score``, with their rank in ``rn``."""
    ranked = with_score_rank(scored_pairs).filter(f"rn <= {k}")
    return ranked.select("row_id", "rn", "shop_id", "score")


def select_best_shop(scored_pairs: DataFrame) -> DataFrame:
    """Return the highest-scoring candidate per report, breaking ties by lowest ``shop_id``."""
    best = scored_pairs.groupBy(*get_fan_out_group_keys(scored_pairs)).agg(
        F.expr("min((-score AS shortfall, shop_id)) AS best")
    )
    return best.selectExpr("row_id", "best.shop_id", "-best.shortfall AS score")


def with_feature_metadata(pairs: DataFrame) -> DataFrame:
    """Tag each feature as continuous or categorical in its column metadata, which is preserved in Parquet."""
    feature_types = dict.fromkeys(CONTINUOUS_FEATURES, "continuous") | dict.fromkeys(
        CATEGORICAL_FEATURES, "categorical"
    )
    return pairs.select(
        *(
            (
                F.col(name).alias(name, metadata={"feature": feature_types[name]})
                if name in feature_types
                else name
            )
            for name in pairs.columns
        )
    )

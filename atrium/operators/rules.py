"""Rule-based shop prediction, used both for standalone locators and as baselines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.aggregates import argmax
from atrium.operators.joins import SizedTable, lookup
from atrium.operators.popularity import count_by
from atrium.operators.readings import with_strongest_wifi
from atrium.operators.spatial import ShopIndex, with_global_nearest_shop
from atrium.operators.validation import join_shop_columns
from atrium.session import run_concurrently
from atrium.sources.scratch import checkpoint


def find_most_visited_shops(visits: DataFrame, *keys: str, name: str) -> DataFrame:
    """Return the most visited shop per mall and grouping keys, breaking ties by lowest id."""
    counts = count_by(visits, "mall_id", *keys, "shop_id", name="visits")
    return counts.groupBy("mall_id", *keys).agg(argmax("shop_id", "visits").alias(name))


def locate_nearest(requests: DataFrame, shops: DataFrame) -> DataFrame:
    """Return each request's ``row_id``, the nearest ``shop_id`` in its mall, and the ``distance``."""
    points = requests.select("row_id", "mall_id", "longitude", "latitude")
    nearest = (
        ShopIndex(shops).with_nearest(points).selectExpr("row_id", "nearest[0] AS shop")
    )
    return nearest.selectExpr("row_id", "shop.shop_id", "shop.distance")


def audit_claimed_malls(requests: DataFrame, shops: DataFrame) -> DataFrame:
    """Compare each request's ``given_mall_id`` with the mall of the nearest shop across all malls.

    The ``verdict`` is ``agrees``, ``differs``, or ``unknown`` if the given mall has no shops.
    """
    points = requests.select(
        "row_id", F.col("mall_id").alias("given_mall_id"), "longitude", "latitude"
    )
    nearest = with_global_nearest_shop(points, shops)
    known_malls = shops.selectExpr(
        "mall_id AS given_mall_id", "true AS known"
    ).distinct()
    verdict_sql = "CASE WHEN known IS NULL THEN 'unknown' WHEN given_mall_id = mall_id THEN 'agrees' ELSE 'differs' END"
    return lookup(
        join_shop_columns(nearest, shops, "mall_id"), known_malls, "given_mall_id"
    ).selectExpr(
        "row_id",
        "given_mall_id",
        "shop_id",
        "mall_id",
        "distance",
        f"{verdict_sql} AS verdict",
    )


class WifiVote:
    """Predicts the mall's shop with the most training visits that share the report's strongest access point.

    Falls back to the shop nearest to the phone when no visit matches.
    """

    def __init__(self, train_visits: DataFrame, shops: DataFrame):
        votes = find_most_visited_shops(
            with_strongest_wifi(train_visits), "max_wifi", name="voted"
        )
        self._votes, self._index = run_concurrently(
            shops.sparkSession, lambda: SizedTable.of(votes), lambda: ShopIndex(shops)
        )

    def locate(self, reports: DataFrame) -> DataFrame:
        """Add the ``predicted`` shop and the ``rule`` that chose it, ``wifi`` or ``nearest``."""
        reports_with_votes = lookup(
            with_strongest_wifi(reports), self._votes, ["mall_id", "max_wifi"]
        )
        return self._index.with_nearest(reports_with_votes).selectExpr(
            *reports.columns,
            "coalesce(voted, nearest[0].shop_id) AS predicted",
            "if(voted IS NULL, 'nearest', 'wifi') AS rule",
        )


def predict_baselines(
    train_visits: DataFrame, test_visits: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return each test visit's ``mall_id`` and ``shop_id`` with the shop ``predicted`` by each of four rules.

    Both sets of visits must include the report features. A rule with no match predicts null.
    """
    keys_by_rule = {
        "popular": [],
        "strongest": ["max_wifi"],
        "connected": ["connected_wifi"],
    }
    connected_sql = "nullif(connected_wifi, '') AS connected_wifi"
    train_visits = checkpoint(
        train_visits.selectExpr("mall_id", "shop_id", "max_wifi", connected_sql)
    )
    index, *rule_tables = run_concurrently(
        shops.sparkSession,
        partial(ShopIndex, shops),
        *(
            partial(
                SizedTable.of, find_most_visited_shops(train_visits, *keys, name=rule)
            )
            for rule, keys in keys_by_rule.items()
        ),
    )
    test_visits = test_visits.select(*train_visits.columns, "longitude", "latitude")
    predictions = index.with_nearest(test_visits).withColumn(
        "nearest", F.expr("nearest[0].shop_id")
    )
    for table, keys in zip(rule_tables, keys_by_rule.values()):
        predictions = lookup(predictions, table, ["mall_id", *keys])
    return predictions.unpivot(
        ["mall_id", "shop_id"], ["nearest", *keys_by_rule], "rule", "predicted"
    )

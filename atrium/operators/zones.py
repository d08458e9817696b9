"""Cluster shops into zones by their shared dominant access points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.components import connected_components
from atrium.operators.joins import lookup
from atrium.operators.popularity import count_by
from atrium.operators.readings import with_strongest_wifi
from atrium.sources.scratch import checkpoint


def build_wifi_zones(
    shops: DataFrame, visits: DataFrame, min_visits: int = 3
) -> DataFrame:
    """Return every shop with its ``zone_id`` (the lowest shop id in the zone) and ``zone_size``.

    Shops in a mall are linked when the same access point is the strongest in at least ``min_visits`` visits to
    each. Linking each to the lowest id among them gives the same components with one edge per shop and access point.
    """
    ap_keys = ["mall_id", "max_wifi"]
    counts = count_by(with_strongest_wifi(visits), *ap_keys, "shop_id", name="visits")
    dominant_aps = checkpoint(counts.filter(f"visits >= {min_visits}"))
    min_shop_ids = dominant_aps.groupBy(*ap_keys).agg(F.expr("min(shop_id) AS lower"))
    edges = (
        lookup(dominant_aps, min_shop_ids, ap_keys)
        .selectExpr("shop_id AS node", "lower")
        .filter("lower < node")
    )

    zones = connected_components(edges)
    zone_sizes = zones.groupBy(F.col("lower").alias("zone_id")).agg(
        F.expr("count(*) + 1 AS zone_size")
    )
    shop_zones = shops.join(zones, F.expr("shop_id = node"), "left").selectExpr(
        "shop_id", "mall_id", "coalesce(lower, shop_id) AS zone_id"
    )
    return lookup(shop_zones, zone_sizes, "zone_id").selectExpr(
        *shop_zones.columns, "coalesce(zone_size, 1) AS zone_size"
    )

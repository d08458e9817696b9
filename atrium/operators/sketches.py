"""Approximate aggregates from mergeable sketches, for metrics whose exact value needs a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions import scans
from atrium.functions.geometry import squared_distance
from atrium.operators.splits import assign_period
from atrium.operators.validation import join_shop_columns
from atrium.sources.scratch import checkpoint

# 2^14 registers give a standard error of 0.8%; counts are nearly exact at low cardinality.
_HLL_BITS = 14


def estimate_mall_cardinalities(visits: DataFrame, requests: DataFrame) -> DataFrame:
    """Count exact ``scans`` and approximate distinct ``aps`` and ``users`` per mall and ``period``.

    The ``all`` period merges the other periods' HyperLogLog sketches, which avoids a second pass.
    """
    columns = ["mall_id", "user_id", "wifi_infos"]
    reports = visits.select(*columns, assign_period().alias("period")).unionByName(
        requests.select(*columns, F.lit("requests").alias("period"))
    )
    readings = reports.select(
        "*", F.posexplode(scans.all_access_points()).alias("pos", "bssid")
    )
    # Hash the ids first: sketches ignore the empty string, which is a valid user id.
    user_hash_sql = "if(pos = 0 AND user_id IS NOT NULL, xxhash64(user_id), NULL)"
    return (
        readings.groupBy("mall_id", "period")
        .agg(
            F.expr("count_if(pos = 0) AS scans"),
            F.expr(f"hll_sketch_agg(xxhash64(bssid), {_HLL_BITS}) AS aps"),
            F.expr(f"hll_sketch_agg({user_hash_sql}, {_HLL_BITS}) AS users"),
        )
        .withColumn("period", F.expr("explode(array(period, 'all'))"))
        .groupBy("mall_id", "period")
        .agg(
            F.expr("sum(scans) AS scans"),
            F.expr("hll_sketch_estimate(hll_union_agg(aps)) AS aps"),
            F.expr("hll_sketch_estimate(hll_union_agg(users)) AS users"),
        )
    )


def gps_error_quantiles(
    visits: DataFrame, shops: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute per-mall quantiles of the squared phone-to-true-shop distance, with rank error up to ``1 / accuracy``."""
    joined = join_shop_columns(
        visits, shops, "longitude AS shop_longitude", "latitude AS shop_latitude"
    )
    quantiles = F.percentile_approx(squared_distance(), [0.5, 0.9, 0.99], accuracy)
    return (
        joined.groupBy("mall_id")
        .agg(F.expr("count(*) AS visits"), quantiles.alias("errors"))
        .selectExpr(
            "mall_id",
            "visits",
            "errors[0] AS p50",
            "errors[1] AS p90",
            "errors[2] AS p99",
        )
    )


def find_frequent_access_points(
    reports: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Return the access points detected in at least a ``min_support`` fraction of all scans, with exact counts."""
    # Append a null bssid to every scan, so the null group holds the total scan count.
    bssid_col = F.explode(
        F.array_append(scans.distinct_access_points(), F.lit(None).cast("string"))
    ).alias("bssid")
    counts = checkpoint(
        reports.select(bssid_col).groupBy("bssid").agg(F.expr("count(*) AS scans"))
    )
    total_scans = counts.filter("bssid IS NULL").select("scans").scalar()
    return counts.withColumn("total_scans", total_scans).filter(
        f"bssid IS NOT NULL AND scans >= total_scans * {min_support}"
    )

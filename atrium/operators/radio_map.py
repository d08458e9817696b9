"""Per-shop Wi-Fi radio maps, and locating requests by the closest signal profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.functions.scans import fingerprint
from atrium.operators.joins import (
    SizedTable,
    fan_out_join,
    lookup,
    get_fan_out_group_keys,
)
from atrium.operators.readings import explode_fingerprint_readings
from atrium.operators.validation import join_shop_columns
from atrium.sources.scratch import checkpoint


def _build_strength_sql(rssi: str) -> str:
    """Return SQL for signal strength above a noise floor of -100; weaker readings count as undetected (0)."""
    return f"greatest({rssi} + 100, 0)"


def _extract_visit_readings(visits: DataFrame) -> DataFrame:
    """Explode visits into fingerprint readings; ``firsts`` is 1 for each visit's first reading, else 0."""
    readings = visits.select(
        "mall_id", "shop_id", F.posexplode(fingerprint()).alias("place", "reading")
    )
    return readings.selectExpr(
        "mall_id",
        "shop_id",
        "reading.bssid",
        "reading.rssi",
        "int(place = 0) AS firsts",
    )


def with_shop_visits(summary: DataFrame) -> DataFrame:
    """Add each shop's ``visits`` count to an aggregate that sums ``firsts``, without rescanning the input."""
    summary = checkpoint(summary)
    return lookup(
        summary,
        summary.groupBy("shop_id").agg(F.expr("sum(firsts) AS visits")),
        "shop_id",
    )


def build_shop_radio_map(visits: DataFrame) -> DataFrame:
    """Compute the detection frequency and the min, max, mean and median RSSI per shop and access point.

    The exact median comes from a histogram of the RSSI values, which have at most three digits, so
    a shop's visits never have to be collected.
    """
    group_keys = ["shop_id", "bssid"]
    histogram = (
        _extract_visit_readings(visits)
        .groupBy(*group_keys, "rssi")
        .agg(F.expr("count(*) AS times"), F.expr("sum(firsts) AS firsts"))
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("rssi")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_median_sql = "min(if(2 * up_to >= heard, rssi, NULL))"
    upper_median_sql = "min(if(2 * up_to > heard, rssi, NULL))"
    summary = (
        histogram.withColumns(
            {
                "up_to": F.sum("times").over(cumulative_window),
                "heard": F.sum("times").over(full_window),
            }
        )
        .groupBy(*group_keys, "heard")
        .agg(
            F.expr("sum(firsts) AS firsts"),
            F.expr("min(rssi) AS min_rssi"),
            F.expr("max(rssi) AS max_rssi"),
            F.expr("sum(rssi * times) / heard AS mean_rssi"),
            F.expr(f"({lower_median_sql} + {upper_median_sql}) / 2 AS median_rssi"),
        )
    )
    return with_shop_visits(summary).selectExpr(
        *group_keys,
        "heard",
        "heard / visits AS heard_share",
        "min_rssi",
        "max_rssi",
        "mean_rssi",
        "median_rssi",
    )


def compute_strength_totals(visits: DataFrame) -> DataFrame:
    """Sum ``strength`` and ``firsts`` per shop and access point; totals are additive across batches of visits."""
    return (
        _extract_visit_readings(visits)
        .groupBy("mall_id", "shop_id", "bssid")
        .agg(
            F.expr(f"sum({_build_strength_sql('rssi')}) AS strength"),
            F.expr("sum(firsts) AS firsts"),
        )
    )


def build_shop_profiles(totals: DataFrame) -> DataFrame:
    """Compute ``profile``, each access point's mean strength over all of a shop's visits, rounded down."""
    return with_shop_visits(totals).selectExpr(
        "mall_id", "shop_id", "bssid", "strength DIV visits AS profile"
    )


def locate_by_radio_map(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Build shop profiles from the visits and locate the requests with :func:`locate_by_profiles`."""
    return locate_by_profiles(
        requests, build_shop_profiles(compute_strength_totals(visits))
    )


def locate_by_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each request's ``row_id``, the visited ``shop_id`` with the closest profile, and the ``gap``.

    ``gap`` is the squared distance ``|scan|^2 + |profile|^2 - 2 scan . profile``. The dot product uses an
    inverted index from access point to shops, so a request joins only to shops it shares an access point with.
    Of the remaining shops, only the one with the smallest norm can be closest, so it is added separately. The
    index is moved to the requests' partitions, so the joined rows are aggregated locally.
    """
    norms = SizedTable.of(
        profiles.groupBy("mall_id", "shop_id").agg(
            F.expr("sum(profile * profile) AS norm")
        )
    )
    # No real BSSID is empty, so '' is a sentinel join key that matches every request to the minimum-norm shop.
    min_norm_shops = (
        norms.table.groupBy("mall_id")
        .agg(F.expr("min((norm, shop_id)) AS shop"))
        .selectExpr("mall_id", "shop.*", "'' AS bssid", "0L AS profile")
    )
    inverted_index = lookup(
        profiles.filter("profile > 0"), norms, ["mall_id", "shop_id"]
    ).unionByName(min_norm_shops)
    strengths_sql = f"transform(heard, reading -> (reading.bssid, {_build_strength_sql('reading.rssi')} AS strength))"
    request_signals = (
        requests.withColumn("heard", fingerprint())
        .withColumn(
            "heard",
            F.expr(f"array_append({strengths_sql}, ('' AS bssid, 0 AS strength))"),
        )
        .withColumn(
            "own",
            F.expr("aggregate(heard.strength, 0L, (total, one) -> total + one * one)"),
        )
        .selectExpr("row_id", "mall_id", "own", "inline_outer(heard)")
    )
    joined = fan_out_join(request_signals, inverted_index, "mall_id", "bssid")
    return (
        joined.groupBy(*get_fan_out_group_keys(joined), "shop_id")
        .agg(F.expr("max(own + norm) - 2 * sum(strength * profile) AS gap"))
        .groupBy(*get_fan_out_group_keys(joined))
        .agg(F.expr("min((gap, shop_id)) AS best"))
        .select("row_id", "best.shop_id", "best.gap")
    )


def estimate_position_by_wifi(
    requests: DataFrame, visits: DataFrame, shops: DataFrame
) -> DataFrame:
    """Estimate each request's ``longitude`` and ``latitude`` from its scan; ``aps`` counts the access points used.

    An access point is placed at the strength-weighted centroid of the shops where it was detected, and a phone
    at that of the access points it detects. The position is null if none of them has a known position.
    """
    weighted_means = [
        F.expr(f"sum(strength * {axis}) / sum(strength) AS {axis}")
        for axis in ("longitude", "latitude")
    ]
    positive_totals = compute_strength_totals(visits).filter("strength > 0")
    ap_positions = (
        join_shop_columns(positive_totals, shops, "longitude", "latitude")
        .groupBy("mall_id", "bssid")
        .agg(*weighted_means)
    )
    readings = explode_fingerprint_readings(requests, "row_id", "mall_id")
    weight = F.expr(
        f"if(longitude IS NULL, NULL, nullif({_build_strength_sql('rssi')}, 0))"
    )
    weighted_readings = lookup(readings, ap_positions, ["mall_id", "bssid"]).withColumn(
        "strength", weight
    )
    return weighted_readings.groupBy("row_id").agg(
        F.expr("count(strength) AS aps"), *weighted_means
    )

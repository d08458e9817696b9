"""Access point analysis: roaming detection, drift over time, and mall and shop inference."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.aggregates import argmax
from atrium.operators.joins import SizedTable, lookup
from atrium.operators.popularity import count_by
from atrium.operators.readings import (
    explode_fingerprint_readings,
    explode_distinct_bssids,
    with_strongest_wifi,
)
from atrium.operators.rules import find_most_visited_shops
from atrium.session import run_concurrently
from atrium.sources.scratch import checkpoint, stage

_MALL_BSSID_KEYS = ["mall_id", "bssid"]


def find_roaming_access_points(reports: DataFrame) -> DataFrame:
    """Return access points detected in multiple malls, such as phone hotspots, with each one's most frequent mall."""
    readings = explode_distinct_bssids(reports, "mall_id", "user_id")
    roaming = SizedTable.of(
        count_by(readings, *_MALL_BSSID_KEYS, name="scans")
        .groupBy("bssid")
        .agg(
            F.expr("count(*) AS malls"),
            F.expr("sum(scans) AS scans"),
            argmax("mall_id", "scans").alias("top_mall_id"),
            F.expr("max(scans) AS top_mall_scans"),
        )
        .filter("malls >= 2")
    )
    # Few access points roam, so filter to those before counting distinct users.
    user_counts = (
        lookup(readings, roaming, "bssid", "left_semi")
        .groupBy("bssid")
        .agg(F.expr("count(DISTINCT user_id) AS users"))
    )
    return roaming.table.join(user_counts, "bssid").select(
        "bssid", "malls", "scans", "users", "top_mall_id", "top_mall_scans"
    )


def wifi_drift_by_mall(visits: DataFrame, requests: DataFrame) -> DataFrame:
    """Measure, per mall, the drift between the access points seen in visits and those seen in requests."""
    readings = explode_distinct_bssids(
        with_strongest_wifi(requests), "row_id", "mall_id", "max_wifi"
    )
    known_aps, request_aps = run_concurrently(
        visits.sparkSession,
        lambda: SizedTable.of(
            explode_distinct_bssids(visits, "mall_id")
            .distinct()
            .withColumn("known", F.lit(True))
        ),
        lambda: checkpoint(
            readings.selectExpr(
                "row_id", *_MALL_BSSID_KEYS, "bssid = max_wifi AS strongest"
            )
        ),
    )
    ap_counts = (
        request_aps.selectExpr(*_MALL_BSSID_KEYS, "true AS asked")
        .distinct()
        .join(known_aps.table, _MALL_BSSID_KEYS, "full")
        .groupBy("mall_id")
        .agg(
            F.expr("count_if(known AND asked) AS shared_aps"),
            F.expr("count_if(asked IS NULL) AS gone_aps"),
            F.expr("count_if(known IS NULL) AS new_aps"),
        )
    )
    coverage = (
        lookup(request_aps, known_aps, _MALL_BSSID_KEYS)
        .groupBy("row_id", "mall_id")
        .agg(
            F.expr("count(known) AS known"),
            F.expr("count_if(known AND strongest) AS strongest"),
        )
        .groupBy("mall_id")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(strongest = 0) AS unknown_strongest"),
            F.expr("count_if(known = 0) AS blind_requests"),
        )
    )
    return ap_counts.join(coverage, "mall_id", "left").fillna(0)


def infer_mall(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Infer each request's ``mall_id`` from the ``votes`` of its access points; null if none of them is known.

    Each access point votes for the mall in which the most visits detected it.
    """
    request_aps = checkpoint(
        explode_distinct_bssids(
            requests.withColumnRenamed("mall_id", "given_mall_id"),
            "row_id",
            "given_mall_id",
        )
    )
    visit_aps = lookup(
        explode_distinct_bssids(visits, "mall_id"),
        request_aps.select("bssid").distinct(),
        "bssid",
        "left_semi",
    )
    visit_counts = count_by(visit_aps, *_MALL_BSSID_KEYS, name="visits")
    top_malls = visit_counts.groupBy("bssid").agg(
        argmax("mall_id", "visits").alias("mall_id")
    )
    return (
        lookup(request_aps, top_malls, "bssid")
        .groupBy("row_id", "given_mall_id", "mall_id")
        .agg(F.expr("count(mall_id) AS votes"))
        .groupBy("row_id", "given_mall_id")
        .agg(argmax("mall_id", "votes").alias("mall_id"), F.expr("max(votes) AS votes"))
    )


def assign_shops_to_new_access_points(
    visits: DataFrame, requests: DataFrame
) -> DataFrame:
    """Assign a ``shop_id`` to access points seen only in requests, by label propagation from known ones.

    In each round, a request is labelled with the shop of its strongest assigned access point, and
    each unassigned access point gets the most common label among its requests. This assigns all of
    a request's access points at once, so each request votes in only one round and the input shrinks.
    ``shop_id`` and ``placed_round`` are null for access points that are unreachable from a known one.
    """
    known_aps = find_most_visited_shops(
        explode_distinct_bssids(visits, "mall_id", "shop_id"), "bssid", name="shop_id"
    )
    readings = lookup(
        explode_fingerprint_readings(requests, "row_id", "mall_id"),
        known_aps,
        _MALL_BSSID_KEYS,
    )
    pending = stage(_label_unassigned_readings(readings))
    new_aps = pending.select(*_MALL_BSSID_KEYS).distinct()

    assignments = []
    for round_number in count(1):
        assigned = stage(
            find_most_visited_shops(
                pending.filter("shop_id IS NOT NULL"), "bssid", name="shop_id"
            )
        )
        assignments.append(assigned.withColumn("placed_round", F.lit(round_number)))
        unlabelled = pending.filter("shop_id IS NULL").drop("shop_id")
        if unlabelled.isEmpty() or assigned.isEmpty():
            break
        pending = stage(
            _label_unassigned_readings(
                unlabelled.join(assigned, _MALL_BSSID_KEYS, "left")
            )
        )
    return new_aps.join(
        reduce(DataFrame.unionByName, assignments), _MALL_BSSID_KEYS, "left"
    )


def _label_unassigned_readings(readings: DataFrame) -> DataFrame:
    """Return the unassigned readings, each labelled with the shop of its request's strongest assigned reading."""
    return (
        readings.groupBy("row_id", "mall_id")
        .agg(
            F.expr(
                "min(if(shop_id IS NULL, NULL, (-rssi, bssid, shop_id))).shop_id AS shop_id"
            ),
            F.expr(
                "collect_list(if(shop_id IS NULL, (bssid, rssi), NULL)) AS unplaced"
            ),
        )
        .selectExpr("row_id", "mall_id", "shop_id", "inline(unplaced)")
    )

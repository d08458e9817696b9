"""Evaluation metrics and error analysis for shop predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atrium.functions import times
from atrium.functions.aggregates import ratio
from atrium.functions.geometry import squared_distance
from atrium.operators.joins import lookup
from atrium.operators.numbering import with_running_total
from atrium.operators.popularity import (
    count_by,
    count_shops_per_mall,
    compute_wifi_shop_shares,
)
from atrium.operators.positions import compute_shop_centroids
from atrium.operators.readings import with_report_features, with_strongest_wifi
from atrium.operators.rules import WifiVote, predict_baselines
from atrium.operators.spatial import ShopIndex
from atrium.operators.validation import join_shop_columns
from atrium.session import run_concurrently
from atrium.sources.scratch import checkpoint

THRESHOLDS_PCT = (10, 20, 30, 40, 50, 60, 70, 80, 90)


def join_ground_truth(ground_truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join ``true_shop_id`` to the predicted ``shop_id`` and add ``hit``; a missing prediction is a miss."""
    joined = ground_truth.withColumnRenamed("shop_id", "true_shop_id").join(
        predictions, "row_id", "left"
    )
    return joined.withColumn("hit", F.expr("true_shop_id <=> shop_id"))


def compute_accuracy(results: DataFrame, *keys: str) -> DataFrame:
    """Compute ``visits``, ``hits``, ``accuracy`` and ``error_rate``, overall or grouped by ``keys``."""
    counts = results.groupBy(*keys).agg(
        F.expr("count(*) AS visits"), F.expr("count_if(hit) AS hits")
    )
    return counts.withColumns(
        {
            "accuracy": ratio("hits", "visits"),
            "error_rate": ratio("visits - hits", "visits"),
        }
    )


def above_threshold(threshold: float = 0.5) -> Column:
    """Return whether a pair is predicted positive, i.e. its ``score`` is strictly above the threshold."""
    return F.col("score") > threshold


def with_pair_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and ``recall``, computed from the ``tp``, ``fp``, ``fn`` and ``tn`` counts.

    Only about 1% of pairs are positive, so accuracy is misleading without recall.
    """
    return confusion_counts.withColumns(
        {
            "accuracy": ratio("tp + tn", "tp + fp + fn + tn"),
            "recall": ratio("tp", "tp + fn"),
        }
    )


def compute_pair_metrics(scored_pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one row of confusion counts, accuracy and recall for labelled, scored pairs."""
    confusion_counts = scored_pairs.withColumn(
        "yes", above_threshold(threshold)
    ).selectExpr(
        "count_if(yes AND label = 1) AS tp",
        "count_if(yes AND label = 0) AS fp",
        "count_if(NOT yes AND label = 1) AS fn",
        "count_if(NOT yes AND label = 0) AS tn",
    )
    return with_pair_metrics(confusion_counts)


def nearest_shop_accuracy(test_visits: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute the per-mall accuracy of predicting the shop nearest to the phone."""
    nearest = ShopIndex(shops).with_nearest(
        test_visits.select("mall_id", "shop_id", "longitude", "latitude")
    )
    return compute_accuracy(
        nearest.selectExpr("mall_id", "nearest[0].shop_id = shop_id AS hit"), "mall_id"
    )


def compare_shop_positions(
    train_visits: DataFrame, test_visits: DataFrame, shops: DataFrame
) -> DataFrame:
    """Compare nearest-shop hits per mall using listed shop positions versus training-visit centroids."""
    centroids = compute_shop_centroids(shops, train_visits).join(
        shops.select("shop_id", "mall_id"), "shop_id"
    )
    centroid_shops = checkpoint(
        centroids.withColumnsRenamed(
            {"longitude_mean": "longitude", "latitude_mean": "latitude"}
        )
    )
    points = test_visits.select("mall_id", "shop_id", "longitude", "latitude")
    for name, shop_positions in (("listed", shops), ("centroid", centroid_shops)):
        nearest = ShopIndex(shop_positions).with_nearest(points)
        points = nearest.selectExpr(
            *points.columns, f"nearest[0].shop_id = shop_id AS {name}"
        )
    return points.groupBy("mall_id").agg(
        F.expr("count(*) AS visits"),
        F.expr("count_if(listed) AS listed_hits"),
        F.expr("count_if(centroid) AS centroid_hits"),
    )


def compare_baseline_rules(
    train_visits: DataFrame, test_visits: DataFrame, shops: DataFrame
) -> DataFrame:
    """Count test visits, predictions and hits, and compute accuracy, per mall and baseline rule."""
    predictions = predict_baselines(
        with_report_features(train_visits), with_report_features(test_visits), shops
    )
    return (
        predictions.groupBy("mall_id", "rule")
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("count(predicted) AS answered"),
            F.expr("count_if(predicted = shop_id) AS hits"),
        )
        .withColumn("accuracy", ratio("hits", "visits"))
    )


def shop_confusions(
    train_visits: DataFrame, test_visits: DataFrame, shops: DataFrame
) -> DataFrame:
    """Count Wi-Fi vote errors per true and predicted shop, with their share of the true shop's visits."""
    predictions = WifiVote(train_visits, shops).locate(test_visits)
    confusion_counts = checkpoint(
        count_by(predictions, "mall_id", "shop_id", "predicted", name="visits")
    )
    totals = confusion_counts.groupBy("shop_id").agg(
        F.expr("sum(visits) AS true_visits")
    )
    return lookup(
        confusion_counts.filter("predicted != shop_id"), totals, "shop_id"
    ).selectExpr(
        "mall_id",
        "shop_id AS true_shop_id",
        "predicted AS shop_id",
        "visits AS mistakes",
        "true_visits",
        "visits / true_visits AS share",
    )


def true_shop_rank_recall(visits: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute recall@k: the share of visits whose true shop ranks at or above each ``true_rank`` by distance."""
    joined = join_shop_columns(
        visits, shops, "longitude AS shop_longitude", "latitude AS shop_latitude"
    )
    points = joined.select(
        "mall_id",
        "shop_id",
        "longitude",
        "latitude",
        squared_distance().alias("distance"),
    )
    ranked = ShopIndex(shops).with_rank(points).withColumnRenamed("rank", "true_rank")
    curve = with_running_total(
        count_by(ranked, "true_rank", name="visits"), ["true_rank"], "visits", "covered"
    )
    return curve.withColumn(
        "recall", F.col("covered") / curve.select(F.sum("visits")).scalar()
    )


def share_threshold_metrics(
    train_visits: DataFrame,
    test_visits: DataFrame,
    shops: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS_PCT,
) -> DataFrame:
    """Compute pair metrics at each percentage threshold on the Wi-Fi share score.

    A pair's score is the shop's share of the training visits with the same strongest access point.
    The metrics cover every test visit paired with every shop in its mall, but the pairs are never
    materialised: only those with a share above 0 can be predicted positive, and the remaining
    counts are derived from totals.
    """
    test_with_bssid = with_strongest_wifi(test_visits).withColumnRenamed(
        "max_wifi", "bssid"
    )
    shares, shop_counts = run_concurrently(
        shops.sparkSession,
        lambda: compute_wifi_shop_shares(
            with_strongest_wifi(train_visits), {"strongest": "max_wifi"}
        ),
        lambda: checkpoint(
            count_by(test_with_bssid, "mall_id", "bssid", "shop_id", name="in_shop")
        ),
    )
    mall_counts = shop_counts.groupBy("mall_id", "bssid").agg(
        F.expr("sum(in_shop) AS in_mall")
    )

    scored = lookup(shares, mall_counts, ["mall_id", "bssid"], "inner").join(
        shop_counts, ["mall_id", "bssid", "shop_id"], "left"
    )
    pair_counts = lookup(
        mall_counts, count_shops_per_mall(shops), "mall_id"
    ).selectExpr("in_mall AS positives", "in_mall * mall_shop_num AS pairs")

    def build_sum_sql(column: str, pct: int) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE visits * 100 > ap_visits * {pct}), 0)"

    threshold_structs_sql = ", ".join(
        f"({pct} AS threshold_pct, {build_sum_sql('in_shop', pct)} AS tp, {build_sum_sql('in_mall', pct)} AS yes)"
        for pct in thresholds
    )
    totals = scored.unionByName(pair_counts, allowMissingColumns=True).selectExpr(
        "coalesce(sum(positives), 0) AS positives",
        "coalesce(sum(pairs), 0) AS pairs",
        f"array({threshold_structs_sql}) AS at_thresholds",
    )
    confusion_counts = totals.selectExpr("*", "inline(at_thresholds)").selectExpr(
        "threshold_pct",
        "tp",
        "yes - tp AS fp",
        "positives - tp AS fn",
        "pairs - positives - (yes - tp) AS tn",
    )
    return with_pair_metrics(confusion_counts)


def run_daily_backtest(visits: DataFrame) -> DataFrame:
    """Backtest the strongest-access-point vote, predicting each day from all previous days.

    A shop's cumulative count never decreases, so the top shop before a given day is the one with
    the highest cumulative count on any previous day. This allows all days to be evaluated at once,
    using windows with one row per day.
    """
    ap_keys = ["mall_id", "max_wifi"]
    visits_with_day = with_strongest_wifi(visits).withColumn("day", times.day())
    daily_counts = checkpoint(
        count_by(visits_with_day, *ap_keys, "shop_id", "day", name="visits")
    )
    cumulative_visits = F.sum("visits").over(
        Window.partitionBy(*ap_keys, "shop_id").orderBy("day")
    )
    previous_days_window = (
        Window.partitionBy(*ap_keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    predictions = (
        daily_counts.withColumn("so_far", cumulative_visits)
        .groupBy(*ap_keys, "day")
        .agg(
            F.expr("sum(visits) AS tested"),
            F.expr("min((-so_far AS rank, shop_id)) AS best"),
        )
        .withColumn("shop_id", F.min("best").over(previous_days_window)["shop_id"])
    )
    return (
        predictions.join(daily_counts, [*ap_keys, "shop_id", "day"], "left")
        .groupBy("day")
        .agg(
            F.expr("sum(tested) AS visits"),
            F.expr("sum(if(shop_id IS NULL, 0, tested)) AS answered"),
            F.expr("coalesce(sum(visits), 0) AS hits"),
        )
        .withColumn("accuracy", ratio("hits", "visits"))
    )

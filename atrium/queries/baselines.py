"""Queries that evaluate the rule-based baselines a model must outperform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.functions.geometry import is_valid_position
from atrium.operators import evaluation, rules, sketches, splits
from atrium.sources.inputs import Inputs


def nearest_shop_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-mall accuracy of predicting the shop nearest to the GPS fix."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    _, holdout = splits.split_train_holdout(inputs.visits)
    return evaluation.nearest_shop_accuracy(holdout, inputs.shops)


def compare_baseline_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four rule-based baselines per mall on the holdout week."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    train, holdout = splits.split_train_holdout(inputs.visits)
    return evaluation.compare_baseline_rules(train, holdout, inputs.shops)


def compare_shop_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-mall accuracy using listed shop positions versus GPS centroids."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    train, holdout = splits.split_train_holdout(inputs.visits)
    return evaluation.compare_shop_positions(train, holdout, inputs.shops)


def true_shop_rank_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall by distance rank, showing how many of the nearest shops must be scored to include the true one."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return evaluation.true_shop_rank_recall(inputs.visits, inputs.shops)


def shop_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of shops that the Wi-Fi vote confuses on the holdout week."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    train, holdout = splits.split_train_holdout(inputs.visits)
    return evaluation.shop_confusions(train, holdout, inputs.shops)


def pair_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair-level accuracy and recall of the Wi-Fi share score at nine thresholds."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    train, holdout = splits.split_train_holdout(inputs.visits)
    return evaluation.share_threshold_metrics(train, holdout, inputs.shops)


def daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a nightly refreshed Wi-Fi rule day by day to show how accuracy improves with more history."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return evaluation.run_daily_backtest(inputs.visits)


def approx_gps_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate per-mall quantiles of the distance between a GPS fix and the true shop."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return sketches.gps_error_quantiles(inputs.visits, inputs.shops)


def audit_claimed_malls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request's reported mall against the shop nearest to its GPS fix across all malls."""
    inputs = Inputs.from_folder(spark, data_dir, "requests")
    return rules.audit_claimed_malls(
        inputs.raw_requests.filter(is_valid_position()), inputs.shops
    )

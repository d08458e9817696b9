"""Queries that assign row IDs, split datasets and compute visit, request and shop features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.defaults import TRAIN_FROM
from atrium.operators import neighbours, popularity, positions, splits
from atrium.operators.readings import TOP_WIFI, with_report_features
from atrium.plans import datasets
from atrium.queries.folders import resolve_output_dir
from atrium.sources.inputs import Inputs


def visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's mall, time features, and connected, strongest and top four access points."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return with_report_features(inputs.visits).select(
        "user_id",
        "shop_id",
        "mall_id",
        "ts",
        "weekday",
        "hour",
        "connected_wifi",
        "max_wifi",
        *TOP_WIFI,
    )


def number_and_split_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign stable row IDs to visits in time order and write the history, train and holdout splits."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return datasets.split_visits(inputs.visits, resolve_output_dir(spark, output_dir))


def holdout_to_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the last week of visits into a request table and a separate ground truth table."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return datasets.hold_out_requests(
        inputs.visits, resolve_output_dir(spark, output_dir)
    )


def random_visit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split visits reproducibly into 20% for training and 80% for validation."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    split_col = splits.assign_random_split().alias("side")
    return splits.number_visits(inputs.visits).select(
        "row_id", "shop_id", "time_stamp", split_col
    )


def shop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop with its mall size and the historical popularity of the mall, shop and category."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return popularity.build_shop_features(
        inputs.shops, splits.before(inputs.visits, TRAIN_FROM)
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's scan and time features, with the historical popularity of its access points."""
    inputs = Inputs.from_folder(spark, data_dir, "visits", "requests")
    history = with_report_features(splits.before(inputs.visits, TRAIN_FROM))
    requests = with_report_features(inputs.requests)
    enriched = popularity.WifiPopularity.count(history).attach(requests)
    return enriched.select(
        "row_id",
        "mall_id",
        "connected_wifi",
        "max_wifi",
        "weekday",
        "hour",
        *popularity.WIFI_COUNTS,
    )


def shop_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's position as the mean of its visitors' GPS fixes."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return positions.compute_shop_centroids(inputs.shops, inputs.visits)


def shop_geometric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's position as the geometric median of its GPS fixes, which is robust to outliers."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return positions.shop_geometric_medians(inputs.visits)


def stuck_gps_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find GPS positions that are reported from three or more shops and so cannot identify a shop."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return positions.find_stuck_fixes(inputs.visits)


def mall_shop_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mall with its set of candidate shops."""
    return popularity.mall_shop_sets(Inputs.from_folder(spark, data_dir).shops)


def nearest_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shop's 229 nearest neighbours in the same mall, used for negative sampling."""
    return neighbours.find_nearest_shops(Inputs.from_folder(spark, data_dir).shops)


def neighbour_average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each mall's pairwise shop distances, assigning the average rank to ties."""
    return neighbours.neighbour_average_rank(Inputs.from_folder(spark, data_dir).shops)

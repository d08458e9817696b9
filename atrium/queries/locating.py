"""Queries that predict shops for requests and evaluate the models, mostly with the compact presets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.models import presets
from atrium.plans import experiments, locate, upkeep, validate
from atrium.queries.folders import read_raw_lines, resolve_output_dir
from atrium.sources.inputs import Inputs


def locate_nearest_shop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each request's shop as the one nearest to its GPS location."""
    inputs = Inputs.from_folder(spark, data_dir, "requests")
    return locate.by_nearest_shop(inputs, resolve_output_dir(spark, output_dir))


def locate_by_radio_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each request's shop as the one whose mean fingerprint is closest to its Wi-Fi scan."""
    inputs = Inputs.from_folder(spark, data_dir, "visits", "requests")
    return locate.by_radio_map(inputs, resolve_output_dir(spark, output_dir))


def validate_radio_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the radio map on the held-out week as a baseline for the trained models."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return validate.radio_map(inputs, resolve_output_dir(spark, output_dir))


def locate_history_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each request's shop with a pair ranker trained on recent visits and historical counts."""
    inputs = Inputs.from_folder(spark, data_dir, "visits", "requests")
    return locate.by_ranker(
        inputs, resolve_output_dir(spark, output_dir), presets.COMPACT_HISTORY
    )


def validate_history_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the pair ranker trained on recent visits and historical counts against the held-out week."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return validate.ranker(
        inputs, resolve_output_dir(spark, output_dir), presets.COMPACT_HISTORY
    )


def locate_top_wifi_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each request's shop with a pair ranker that uses the four strongest access points."""
    inputs = Inputs.from_folder(spark, data_dir, "visits", "requests")
    return locate.by_ranker(
        inputs, resolve_output_dir(spark, output_dir), presets.COMPACT_TOP_WIFI
    )


def validate_top_wifi_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the pair ranker that uses the four strongest access points on the held-out week."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return validate.ranker(
        inputs, resolve_output_dir(spark, output_dir), presets.COMPACT_TOP_WIFI
    )


def locate_linear_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each request's shop with a logistic regression pair ranker."""
    inputs = Inputs.from_folder(spark, data_dir, "visits", "requests")
    return locate.by_ranker(
        inputs, resolve_output_dir(spark, output_dir), presets.COMPACT_LINEAR
    )


def validate_linear_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the logistic regression pair ranker on the held-out week."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return validate.ranker(
        inputs, resolve_output_dir(spark, output_dir), presets.COMPACT_LINEAR
    )


def locate_by_fingerprint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each request's shop with a per-mall multiclass model trained on signal strengths."""
    inputs = Inputs.from_folder(spark, data_dir, "visits", "requests")
    folder = resolve_output_dir(spark, output_dir)
    return locate.by_fingerprint(inputs, folder, presets.COMPACT_FINGERPRINT)


def validate_fingerprint_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the per-mall fingerprint models on the held-out week."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    folder = resolve_output_dir(spark, output_dir)
    return validate.fingerprint_models(inputs, folder, presets.COMPACT_FINGERPRINT)


def mall_training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mall's training error for up to 60 boosting rounds, stopping after 15 without improvement."""
    inputs = Inputs.from_folder(spark, data_dir, "visits", "requests")
    return experiments.training_curves(inputs, presets.SHALLOW_FINGERPRINT)


def early_stop_mall_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train full-size mall models with early stopping on validation visits, truncating each to its best round."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return experiments.early_stopping(
        inputs, resolve_output_dir(spark, output_dir), presets.EARLY_STOPPING
    )


def validate_pair_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the history ranker's accuracy and recall as a pair classifier on a random split."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return experiments.pair_classifier_check(inputs, presets.COMPACT_HISTORY)


def ranker_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the trained history ranker."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return experiments.feature_importance(inputs, presets.COMPACT_HISTORY)


def linear_ranker_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged weights of a logistic ranker trained on the twelve continuous features."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return experiments.linear_weights(inputs)


def fit_indicator_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the converged weights of a logistic ranker trained on one-hot encoded IDs and feature crosses."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return experiments.indicator_weights(inputs, resolve_output_dir(spark, output_dir))


def shortlist_candidate_shops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top three candidate shops and their probabilities per held-out visit, for a pick list."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return experiments.shortlist(
        inputs, resolve_output_dir(spark, output_dir), presets.COMPACT_HISTORY
    )


def tune_negative_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the ranker's training set size and held-out accuracy at 10, 50 and 229 negative samples per visit."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    folder = resolve_output_dir(spark, output_dir)
    return experiments.tune_negative_count(inputs, folder, presets.COMPACT_HISTORY)


def blend_locators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the pair ranker, the fingerprint models and their additive ensemble on the held-out week."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    folder = resolve_output_dir(spark, output_dir)
    return experiments.blend(
        inputs, folder, presets.COMPACT_TOP_WIFI, presets.COMPACT_FINGERPRINT
    )


def ranker_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the pair ranker's predicted probabilities with observed frequencies on the held-out week."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return experiments.calibration(
        inputs, resolve_output_dir(spark, output_dir), presets.COMPACT_HISTORY
    )


def compare_crossed_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the pair ranker with and without (access point, shop) feature crosses on the held-out week."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    return experiments.compare_crosses(inputs, resolve_output_dir(spark, output_dir))


def tune_boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history ranker's training and held-out loss for each of its 200 boosting rounds."""
    return experiments.loss_by_round(
        Inputs.from_folder(spark, data_dir, "visits"), presets.SHALLOW_HISTORY
    )


def retrain_drifted_malls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the fingerprint models of malls with access-point drift, then predict each request's shop."""
    inputs = Inputs.from_folder(spark, data_dir, "visits", "requests")
    lines = read_raw_lines(spark, data_dir, "visit_lines")
    return upkeep.retrain_drifted_malls(
        inputs,
        lines,
        resolve_output_dir(spark, output_dir),
        presets.COMPACT_FINGERPRINT,
    )


def promote_radio_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the radio map with incoming visits and promote it in malls where it outperforms the current one."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    lines = read_raw_lines(spark, data_dir, "visit_lines")
    return upkeep.promote_radio_maps(
        inputs, lines, resolve_output_dir(spark, output_dir)
    )

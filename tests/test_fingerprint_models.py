"""Tests for per-mall classifiers: holdout accuracy, early stopping and blending."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from atrium.models import presets
from atrium.queries import locating
from tests.comparing import rows, count_correct_votes
from tests.samples import create_df


def reports(spark, labelled_scans):
    """Build single-mall visits from ``(shop_id, longitude, scan)`` tuples, also usable as requests."""
    records = [
        (row_id, "m", shop_id, longitude, 0.0, scan)
        for row_id, (shop_id, longitude, scan) in enumerate(labelled_scans)
    ]
    schema = "row_id BIGINT, mall_id STRING, shop_id STRING, longitude DOUBLE, latitude DOUBLE, wifi_infos STRING"
    return create_df(spark, records, schema)


def test_holdout_accuracy_beats_wifi_vote_baseline(spark, medium_dir, tmp_path):
    evaluated_df = locating.validate_fingerprint_models(
        spark, medium_dir, str(tmp_path)
    )
    assert evaluated_df.filter("hit").count() >= 1.15 * count_correct_votes(medium_dir)
    assert evaluated_df.filter("shop_id IS NULL").isEmpty()
    error_rates_df = spark.read.parquet(f"{tmp_path}/mall_error_rates")
    assert rows(error_rates_df, "mall_id", "visits") == rows(
        evaluated_df.groupBy("mall_id").count()
    )


def test_training_curves_decrease_and_respect_early_stopping(
    spark, odd, odd_dir, monkeypatch
):
    preset = presets.SHALLOW_FINGERPRINT
    assert (preset.boosting.rounds, preset.boosting.patience) == (60, 15)
    fast_boosting = replace(preset.boosting, rate=0.5, rounds=8, patience=2)
    monkeypatch.setattr(
        presets, "SHALLOW_FINGERPRINT", replace(preset, boosting=fast_boosting)
    )
    curves = defaultdict(list)
    visit_counts = dict(rows(odd.visits.groupBy("mall_id").count()))
    for point in (
        locating.mall_training_curves(spark, odd_dir).orderBy("round").collect()
    ):
        curves[point.mall_id].append(point.errors)
        assert (point.round, point.visits) == (
            len(curves[point.mall_id]),
            visit_counts[point.mall_id],
        )
    assert curves.keys() == visit_counts.keys()
    for errors in curves.values():
        assert len(errors) == min(8, np.argmin(errors) + 1 + 2)
    assert curves["m_big"][-1] < curves["m_big"][0]


def test_blend_keeps_unanimous_predictions_and_reports_accuracy_per_model(
    spark, small_dir, tmp_path
):
    blended_df = locating.blend_locators(spark, small_dir, str(tmp_path))
    assert blended_df.filter(
        "ranker_shop_id = fingerprint_shop_id AND shop_id != ranker_shop_id"
    ).isEmpty()
    report = spark.read.json(f"{tmp_path}/reports/accuracy").first()
    total = blended_df.count()
    for column, model_name in (
        ("ranker_shop_id", "ranker"),
        ("fingerprint_shop_id", "fingerprint"),
        ("shop_id", "blend"),
    ):
        hits = blended_df.filter(f"{column} = true_shop_id").count()
        assert report[f"{model_name}_accuracy"] == hits / total
        assert hits >= 0.9 * count_correct_votes(small_dir)

"""Check that pair grids generated inside tasks match the pair rows produced by joins."""

from dataclasses import replace

import numpy as np
import pytest

from atrium.models import pair_grids, presets
from atrium.models.pair_features import PairFeatures
from atrium.models.pair_ranker import PairRanker, TrainingSet
from atrium.operators import splits
from atrium.operators.pairs import CONTINUOUS_FEATURES, select_best_shop
from atrium.sources.scratch import stage
from tests.comparing import rows

TREE_LEARNER = replace(
    presets.COMPACT_TOP_WIFI.learner, depth=3, rounds=2, blocks_from=0
)


@pytest.fixture(scope="module")
def training(odd):
    features = replace(
        presets.COMPACT_LINEAR.features, block_shops=100, distance_rank=True
    )
    settings = replace(presets.COMPACT_LINEAR, features=features, neighbours=40)
    return TrainingSet.prepare(odd.shops, splits.number_visits(odd.visits), settings)


@pytest.fixture(scope="module")
def pairs(training):
    return stage(training.pairs())


@pytest.fixture(scope="module")
def trees(training):
    return PairRanker.fit(training, TREE_LEARNER)


@pytest.fixture(autouse=True)
def narrow_lanes(monkeypatch):
    monkeypatch.setattr(pair_grids, "_REPORTS_PER_LANE", 100)
    monkeypatch.setattr(pair_grids, "_PAIRS_PER_GRID", 1_000)


def assert_same_scores(actual, expected):
    actual, expected = (
        rows(scored_df, "row_id", "shop_id", "score")
        for scored_df in (actual, expected)
    )
    assert actual and [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2] for row in actual], [row[2] for row in expected], atol=1e-12
    )


def test_grids_and_rows_sample_same_pairs_for_bin_edges(training, pairs):
    numeric_cols, _ = TREE_LEARNER.columns(training.features)
    numeric_df = pairs.selectExpr(
        *(f"double({name}) AS {name}" for name in numeric_cols)
    )
    expected = rows(
        numeric_df.filter(f"pmod(xxhash64(7, {', '.join(numeric_cols)}), 100) < 5")
    )
    assert (
        expected and rows(training.grids().drawn(numeric_cols, 7, 5, 100)) == expected
    )


def test_reloaded_ranker_uses_grids_for_any_batch_size(
    odd, trees, tmp_path, monkeypatch
):
    trees.save(str(tmp_path))
    loaded_ranker = PairRanker.load(odd.spark, str(tmp_path))
    expected_df = select_best_shop(trees.score(odd.requests))
    monkeypatch.delattr(PairFeatures, "scoring_pairs")
    assert_same_scores(loaded_ranker.predict(odd.requests), expected_df)
    assert loaded_ranker.predict(odd.requests.limit(0)).isEmpty()


def test_grid_losses_match_row_losses(training, pairs, trees):
    assert trees.loss_by_round(training.grids()) == pytest.approx(
        trees.loss_by_round(pairs), rel=1e-9
    )

"""Check that rankers trained on pair blocks match MLlib models trained on feature vectors."""

from dataclasses import replace

import numpy as np
import pytest

from atrium.models import pair_blocks, presets
from atrium.models.newton import LinearModel
from atrium.models.pair_ranker import PairRanker, TrainingSet
from atrium.models.pair_trees import TreeEnsemble
from atrium.operators import splits
from atrium.sources.scratch import stage
from tests.comparing import rows


@pytest.fixture(scope="module")
def training(small):
    return TrainingSet.prepare(
        small.shops, splits.number_visits(small.visits), presets.COMPACT_LINEAR
    )


@pytest.fixture(scope="module")
def pairs(training):
    return stage(training.pairs())


def fit_with_and_without_blocks(training, learner):
    return PairRanker.fit(training, replace(learner, blocks_from=0)), PairRanker.fit(
        training, learner
    )


def scores(ranker, pairs_df):
    return np.array(
        [
            score
            for *_, score in rows(
                ranker.score_pairs(pairs_df), "row_id", "shop_id", "score"
            )
        ]
    )


def test_block_trees_match_mllib_and_survive_save_and_load(
    spark, training, pairs, tmp_path
):
    # Avoid small nodes: their splits can tie on gain, and rounding errors break those ties in MLlib.
    block_ranker, mllib_ranker = fit_with_and_without_blocks(
        training, replace(presets.COMPACT_HISTORY.learner, depth=3, leaf_pairs=20)
    )
    assert isinstance(block_ranker.model, TreeEnsemble)
    np.testing.assert_allclose(
        scores(block_ranker, pairs), scores(mllib_ranker, pairs), atol=1e-6
    )
    block_ranker.save(str(tmp_path))
    assert PairRanker.load(spark, str(tmp_path)).model == block_ranker.model


def test_block_and_column_scoring_give_same_loss_for_deep_trees(training, pairs):
    ranker = PairRanker.fit(
        training, replace(presets.COMPACT_HISTORY.learner, rounds=2, blocks_from=0)
    )
    [(loss,)] = rows(
        ranker.score_pairs(pairs), "-avg(ln(if(label = 1, score, 1 - score)))"
    )
    assert ranker.loss_by_round(pairs)[-1] == pytest.approx(loss, rel=1e-5)


def test_losses_and_importances_match_mllib_after_margin_checkpoint(training, pairs):
    block_ranker, mllib_ranker = fit_with_and_without_blocks(
        training, replace(presets.SHALLOW_HISTORY.learner, rounds=10)
    )
    assert block_ranker.loss_by_round(pairs) == pytest.approx(
        mllib_ranker.loss_by_round(pairs), rel=1e-5
    )
    assert block_ranker.importances() == pytest.approx(
        mllib_ranker.importances(), abs=1e-5
    )


def test_newton_solver_converges_to_mllib_model_in_few_iterations(
    spark, training, pairs, tmp_path, caplog
):
    learner = replace(presets.COMPACT_LINEAR.learner, tolerance=1e-9)
    block_ranker = PairRanker.fit(
        training, replace(learner, blocks_from=0, iterations=20)
    )
    assert (
        isinstance(block_ranker.model, LinearModel)
        and "not converged" not in caplog.text
    )
    np.testing.assert_allclose(
        scores(block_ranker, pairs),
        scores(PairRanker.fit(training, learner), pairs),
        atol=1e-3,
    )
    block_ranker.save(str(tmp_path))
    assert PairRanker.load(spark, str(tmp_path)).model == block_ranker.model


def test_blocks_store_all_pairs_in_under_one_byte_each(spark, compiled, monkeypatch):
    monkeypatch.setattr(pair_blocks, "_MOST_SUMS_COLLECTED", 2)
    columns = (
        "int(id % 100 = 7) AS label",
        "sin(id DIV 100) AS longitude",
        "cos(id % 100) AS price",
        "id % 3 AS rn",
    )
    pairs_df = spark.range(300_000).selectExpr(*columns)
    blocks_df = pair_blocks.pack(
        pairs_df, ["longitude", "price", "rn"], lambda block: block
    )

    def sum_columns(block):
        values = (
            group.spread(column)
            for group in block.sides
            for column in group.columns.values()
        )
        return np.array([block.labels.sum(), *map(np.sum, values)])

    expected = [
        3_000,
        100 * np.sin(np.arange(3_000)).sum(),
        3_000 * np.cos(np.arange(100)).sum(),
        300_000,
    ]
    assert pair_blocks.total(blocks_df, sum_columns) == pytest.approx(expected)
    assert rows(blocks_df, "sum(length(data))")[0][0] < 300_000

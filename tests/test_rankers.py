"""Tests for pair rankers: holdout accuracy, target leakage, and tuning and evaluation queries."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from atrium.models import presets
from atrium.models.pair_features import FeatureSet, PairFeatures
from atrium.models.pair_ranker import PairRanker, TrainingSet
from atrium.operators import splits
from atrium.operators.pairs import CONTINUOUS_FEATURES
from atrium.operators.rules import WifiVote
from atrium.queries import locating, sql
from atrium.sources import schemas
from atrium.sources.inputs import Inputs
from atrium.sources.readers import read_table
from atrium.sources.scratch import stage
from tests.comparing import (
    assert_agrees_with_wifi_vote,
    rows,
    run_sql,
    count_correct_votes,
)


@pytest.mark.parametrize(
    ("query", "share_of_vote"),
    [
        (locating.validate_history_ranker, 0.9),
        (locating.validate_top_wifi_ranker, 1.0),
        (locating.validate_linear_ranker, 1.0),
    ],
)
def test_holdout_accuracy_is_comparable_to_wifi_vote_baseline(
    spark, medium_dir, tmp_path, query, share_of_vote
):
    evaluated_df = query(spark, medium_dir, str(tmp_path))
    holdout_visits = run_sql(
        sql.get_query_sql("holdout_to_requests"), medium_dir
    ).to_pylist()
    expected = sorted(
        (visit["row_id"], visit["mall_id"], visit["true_shop_id"])
        for visit in holdout_visits
    )
    assert rows(evaluated_df, "row_id", "mall_id", "true_shop_id") == expected
    hits = evaluated_df.where("hit AND shop_id = true_shop_id").count()
    assert hits >= share_of_vote * count_correct_votes(medium_dir)
    assert spark.read.json(f"{tmp_path}/reports/accuracy").first().hits == hits


@pytest.mark.parametrize(
    "query",
    [
        locating.locate_history_ranker,
        locating.locate_top_wifi_ranker,
        locating.locate_linear_ranker,
    ],
)
def test_predicts_shop_in_same_mall_for_every_valid_request(
    spark, odd, odd_dir, tmp_path, query
):
    predictions_df = query(spark, odd_dir, str(tmp_path))
    assert rows(predictions_df, "row_id") == rows(odd.raw_requests, "row_id")
    assert rows(predictions_df.join(odd.shops, "shop_id"), "row_id", "mall_id") == rows(
        odd.requests, "row_id", "mall_id"
    )
    assert rows(
        read_table(spark, f"{tmp_path}/predictions", schemas.PREDICTIONS)
    ) == rows(predictions_df)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/requests")
    assert rows(predictions_df.where("shop_id IS NULL"), "row_id") == rows(
        quarantined_df, "row_id"
    )


def test_wifi_share_uses_leave_one_out_counts(worked):
    settings = replace(presets.COMPACT_HISTORY, recent_only=False)
    training = TrainingSet.prepare(
        worked.shops, splits.number_visits(worked.visits), settings
    )
    # b_2 is the strongest access point in visits 1 (s_1) and 3 (s_2), which are counted, and in the later visit 6.
    shares_df = training.pairs().where("max_wifi = 'b_2' AND max_wifi_share > 0")
    assert rows(shares_df, "row_id", "shop_id", "max_wifi_share") == [
        (1, "s_2", 1.0),
        (3, "s_1", 1.0),
        (6, "s_1", 0.5),
        (6, "s_2", 0.5),
    ]
    assert training.size() == (8, training.pairs().count())


def test_tree_vectors_preserve_feature_values_with_very_large_mall(odd, worked):
    settings = replace(
        presets.COMPACT_TOP_WIFI, features=FeatureSet(top_four=True, distance_rank=True)
    )
    training, baseline_training = (
        TrainingSet.prepare(inputs.shops, inputs.visits, settings)
        for inputs in (odd, worked)
    )
    numeric_cols, categorical_cols = settings.learner.columns(training.features)
    baseline_numeric_cols, baseline_categorical_cols = settings.learner.columns(
        baseline_training.features
    )
    assert (numeric_cols, list(categorical_cols)) == (
        baseline_numeric_cols,
        list(baseline_categorical_cols),
    )
    assert {*CONTINUOUS_FEATURES, "rn"} < set(numeric_cols)
    vectors_df = settings.learner.vectorise(training.pairs(), training.features).select(
        "features", *numeric_cols, *categorical_cols
    )
    assert all(list(vector) == values for vector, *values in vectors_df.take(2_000))


def test_linear_ranker_one_hot_encodes_categoricals_and_converges(small, caplog):
    training = TrainingSet.prepare(small.shops, small.visits, presets.COMPACT_LINEAR)
    ranker = PairRanker.fit(training, presets.COMPACT_LINEAR.learner)
    assert "not converged" not in caplog.text
    PairRanker.fit(training, replace(ranker.learner, iterations=12))
    assert "not converged" in caplog.text
    one_hot_offset, seen = (
        len(CONTINUOUS_FEATURES) + len(training.features.feature_set.shares),
        set(),
    )
    vectors_df = ranker.vectorise(training.pairs()).select(
        "features", "weekday", "hour", "category_id"
    )
    for vector, *values in vectors_df.collect():
        seen |= set(
            zip(
                np.flatnonzero(vector.toArray()[one_hot_offset:]),
                enumerate(values),
                strict=True,
            )
        )
    assert (
        len(seen)
        == len({index for index, _ in seen})
        == len({value for _, value in seen})
        > 40
    )


@pytest.mark.parametrize(
    "query",
    [
        locating.locate_history_ranker,
        locating.locate_top_wifi_ranker,
        locating.locate_linear_ranker,
        locating.locate_by_fingerprint,
    ],
)
def test_most_predictions_agree_with_wifi_vote(spark, small_dir, query):
    assert_agrees_with_wifi_vote(query(spark, small_dir), small_dir)


def test_first_shop_baseline_disagrees_with_wifi_vote(small, small_dir):
    first_shops_df = (
        small.shops.groupBy("mall_id")
        .agg({"shop_id": "min"})
        .toDF("mall_id", "shop_id")
    )
    with pytest.raises(AssertionError):
        assert_agrees_with_wifi_vote(
            small.requests.join(first_shops_df, "mall_id"), small_dir
        )


def test_feature_crosses_improve_ranker_without_share_features(
    spark, medium_dir, tmp_path
):
    comparison_df = locating.compare_crossed_ranker(spark, medium_dir, str(tmp_path))
    plain_hits, crossed_hits = (
        comparison_df.where(f"{name}_shop_id = true_shop_id").count()
        for name in ("plain", "crossed")
    )
    assert crossed_hits > max(1.1 * plain_hits, 0.8 * count_correct_votes(medium_dir))
    holdout_count = len(run_sql(sql.get_query_sql("holdout_to_requests"), medium_dir))
    assert (
        spark.read.json(f"{tmp_path}/reports/accuracy").first().crossed_accuracy
        == crossed_hits / holdout_count
    )


def test_training_loss_decreases_and_matches_log_loss_of_scores(
    spark, small, small_dir, monkeypatch
):
    settings = replace(
        presets.SHALLOW_HISTORY,
        learner=replace(presets.SHALLOW_HISTORY.learner, rounds=12),
    )
    monkeypatch.setattr(presets, "SHALLOW_HISTORY", settings)
    curve = locating.tune_boosting_rounds(spark, small_dir).orderBy("round").collect()
    assert [point.round for point in curve] == list(range(1, 13))
    assert [point for point in curve if point.best] == [
        min(curve, key=lambda point: point.holdout_loss)
    ]

    training = TrainingSet.prepare(
        small.shops, splits.split_train_holdout(small.visits)[0], settings
    )
    scored_df = PairRanker.fit(training, settings.learner).score_pairs(training.pairs())
    [(pair_count, loss)] = rows(
        scored_df, "count(*)", "-avg(ln(if(label = 1, score, 1 - score)))"
    )
    assert (curve[-1].train_pairs, curve[-1].train_loss) == (
        pair_count,
        pytest.approx(loss, rel=0.01),
    )
    assert loss < curve[0].train_loss


def test_boosting_for_200_rounds_beats_constant_baseline(
    spark, medium_dir, record_property
):
    curve = locating.tune_boosting_rounds(spark, medium_dir).orderBy("round").collect()
    [best], last = [point for point in curve if point.best], curve[-1]
    _, train_df, holdout_df = splits.split_history_train_holdout(
        Inputs.from_folder(spark, medium_dir, "visits").visits
    )
    positive_rates = (
        train_df.count() / last.train_pairs,
        holdout_df.count() / last.holdout_pairs,
    )
    baseline_losses = [
        -rate * np.log(positive_rates[0]) - (1 - rate) * np.log1p(-positive_rates[0])
        for rate in positive_rates
    ]
    record_property(
        "losses",
        {"first": curve[0], "best": best, "last": last, "constant": baseline_losses},
    )
    assert len(curve) == 200
    assert last.train_loss < min(curve[0].train_loss, baseline_losses[0])
    assert best.holdout_loss < baseline_losses[1]


@pytest.mark.parametrize("settings", [presets.LINEAR, presets.COMPACT_LINEAR])
def test_save_and_load_preserves_predictions_with_all_optional_features(
    spark, small, tmp_path, settings
):
    features = replace(settings.features, distance_rank=True, crossed=True)
    ranker = PairRanker.train(
        small.shops, small.visits, replace(settings, features=features)
    )
    assert ranker.features.feature_set == features
    assert not PairRanker.is_saved(spark, str(tmp_path))
    ranker.save(str(tmp_path))
    predictions = rows(PairRanker.load(spark, str(tmp_path)).predict(small.requests))
    assert predictions == rows(ranker.predict(small.requests))

    vote_predictions = dict(
        rows(
            WifiVote(small.visits, small.shops).locate(small.requests),
            "row_id",
            "predicted",
        )
    )
    assert sum(
        vote_predictions[row_id] == shop_id for row_id, shop_id, _ in predictions
    ) > 0.7 * len(vote_predictions)


def test_deep_trees_are_unaffected_by_memory_cache_and_checkpoint_settings(small):
    training = TrainingSet.prepare(small.shops, small.visits, presets.TOP_WIFI)
    cached = replace(presets.TOP_WIFI.learner, rounds=3, cache_nodes_from=0)
    low_memory = replace(cached, histogram_megabytes=1, checkpoint_rounds=1)
    uncached = replace(presets.TOP_WIFI.learner, rounds=3)
    cached_ranker, low_memory_ranker, uncached_ranker = (
        PairRanker.fit(training, learner) for learner in (cached, low_memory, uncached)
    )
    assert (
        cached_ranker.model.getCacheNodeIds()
        and max(tree.depth for tree in cached_ranker.model.trees) > 8
    )
    assert rows(cached_ranker.predict(small.requests)) == rows(
        low_memory_ranker.predict(small.requests)
    )
    assert not uncached_ranker.model.getCacheNodeIds()
    assert rows(cached_ranker.predict(small.requests)) == rows(
        uncached_ranker.predict(small.requests)
    )


def test_scores_mall_with_100k_shops_in_blocks(spark, worked, compiled):
    coords_df = spark.range(100_000).selectExpr(
        "id AS row_id", "id % 300 / 9D AS longitude", "id / 3e3D AS latitude"
    )
    locations_df = coords_df.selectExpr(
        "*", "concat('s_', row_id) AS shop_id", "'m' AS mall_id"
    )
    shops_df = locations_df.selectExpr(
        "shop_id",
        "'c_1' AS category_id",
        "longitude",
        "latitude",
        "1D AS price",
        "mall_id",
    )
    # One access point is the strongest in ten shops; another is the strongest in all the rest.
    scan_expr = (
        "if(row_id % 10000 = 7777, 'rare|-30|', 'everywhere|-40|') AS wifi_infos"
    )
    visits_df = locations_df.selectExpr(
        "*", "'2017-08-01 10:00' AS time_stamp", scan_expr, "true AS counted"
    )
    requests_df = visits_df.where("row_id IN (5, 77777, 99999)")
    base_ranker = PairRanker.train(
        worked.shops, worked.visits, replace(presets.COMPACT_HISTORY, recent_only=False)
    )

    def score_in_blocks(block_shops: int) -> tuple[int, list[tuple], list[tuple]]:
        feature_set = FeatureSet(block_shops=block_shops)
        features = PairFeatures.fit(
            feature_set,
            shops_df,
            stage(feature_set.of_reports(visits_df, "shop_id", "counted")),
        )
        [(max_block_size,)] = rows(features.wifi_shops, "max(size(by_shop))")
        ranker = replace(base_ranker, features=features)
        shares_df = (
            ranker.score(requests_df)
            .groupBy("row_id")
            .agg(F.count("*"), F.round(F.sum("max_wifi_share"), 6))
        )
        return max_block_size, rows(shares_df), rows(ranker.predict(requests_df))

    (small_block_size, shares, predictions), (
        large_block_size,
        *large_block_results,
    ) = score_in_blocks(512), score_in_blocks(3_000)
    assert small_block_size < 650 and large_block_size > 2_500
    assert shares == [(5, 100_000, 1), (77777, 100_000, 1), (99999, 100_000, 1)]
    assert [shares, predictions] == large_block_results


def test_shop_block_size_does_not_affect_features(odd):
    def collect_pairs(block_shops: int) -> list[list[tuple]]:
        feature_set = FeatureSet(distance_rank=True, block_shops=block_shops)
        training = TrainingSet.prepare(
            odd.shops, visits_df, replace(presets.COMPACT_HISTORY, features=feature_set)
        )
        pair_dfs = training.pairs(), training.features.scoring_pairs(odd.requests)
        return [
            rows(df, "row_id", "shop_id", "rn", *feature_set.shares) for df in pair_dfs
        ]

    visits_df = splits.number_visits(odd.visits)
    assert collect_pairs(block_shops=30) == collect_pairs(block_shops=10**6)


def test_falls_back_to_nearest_shop_without_training_data(worked):
    ranker = PairRanker.train(
        worked.shops, worked.visits.limit(0), presets.COMPACT_HISTORY
    )
    assert rows(ranker.predict(worked.requests), "row_id", "shop_id") == [
        (100, "s_3"),
        (101, "s_10"),
    ]


def test_shortlists_usually_contain_true_shop_and_match_calibration_bins(
    spark, small, small_dir, tmp_path
):
    shortlist_pdf = locating.shortlist_candidate_shops(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    scores_pdf = spark.read.parquet(f"{tmp_path}/scores").toPandas()
    assert (
        len(scores_pdf)
        == splits.split_train_holdout(small.visits)[1]
        .join(small.shops, "mall_id")
        .count()
    )
    assert scores_pdf["score"].between(0, 1).all()
    top3_pdf = (
        scores_pdf.sort_values(
            ["row_id", "score", "shop_id"], ascending=[True, False, True]
        )
        .groupby("row_id")
        .head(3)
    )
    assert (
        shortlist_pdf.sort_values(["row_id", "rn"])[list(top3_pdf)].to_numpy().tolist()
        == top3_pdf.to_numpy().tolist()
    )
    report = spark.read.json(f"{tmp_path}/reports/accuracy").first()
    assert report.shortlist_accuracy > report.top_1_accuracy > 0.5

    bins_pdf = (
        locating.ranker_calibration(spark, small_dir)
        .toPandas()
        .set_index(["scope", "bin"])
        .sort_index()
    )
    for scope, pairs_pdf in (
        ("all", scores_pdf),
        ("top3", shortlist_pdf),
        ("top1", shortlist_pdf[shortlist_pdf["rn"] == 1]),
    ):
        expected = np.bincount(
            (10 * pairs_pdf["score"]).astype(int).clip(0, 9), minlength=10
        )
        assert list(bins_pdf["pairs"][scope]) == list(expected)
    assert (
        bins_pdf["positives"]["top3"].sum()
        == (shortlist_pdf["shop_id"] == shortlist_pdf["true_shop_id"]).sum()
    )
    assert (bins_pdf["observed_rate"].isna() == (bins_pdf["pairs"] == 0)).all()


def test_negative_count_tuning_compares_trials_and_saves_best_model(
    spark, odd, odd_dir, tmp_path
):
    trials = (
        locating.tune_negative_count(spark, odd_dir, str(tmp_path))
        .orderBy("k")
        .collect()
    )
    _, train_df, holdout_df = splits.split_history_train_holdout(odd.visits)
    mall_sizes = [
        size
        for (size,) in rows(
            train_df.join(odd.shops.groupBy("mall_id").count(), "mall_id"), "count"
        )
    ]
    assert [(trial.k, trial.pairs) for trial in trials] == [
        (k, sum(min(size, k + 1) for size in mall_sizes)) for k in (10, 50, 229)
    ]
    assert {trial.visits for trial in trials} == {holdout_df.count()}
    assert [trial for trial in trials if trial.best] == [
        max(trials, key=lambda trial: trial.hits)
    ]
    hit_counts_df = (
        spark.read.parquet(f"{tmp_path}/predictions").where("hit").groupBy("k").count()
    )
    assert rows(hit_counts_df) == [(trial.k, trial.hits) for trial in trials]
    assert PairRanker.is_saved(spark, f"{tmp_path}/best_model")


def test_wifi_share_has_highest_feature_importance(spark, small_dir):
    ranked = (
        locating.ranker_feature_importance(spark, small_dir).orderBy("rn").collect()
    )
    assert ranked[0].feature == "max_wifi_share"
    assert {row.feature for row in ranked} > set(CONTINUOUS_FEATURES)
    assert [row.importance for row in ranked] == sorted(
        (row.importance for row in ranked), reverse=True
    )
    assert ranked[-1].cumulative == pytest.approx(1)


def test_missing_visits_input_raises_error(worked):
    with pytest.raises(ValueError, match="needs visits"):
        PairRanker.train(
            worked.shops, Inputs(worked.raw_shops).visits, presets.COMPACT_HISTORY
        )

"""Operator tests against hand-computed values for five shops, eight visits and three requests."""

import pytest
from pyspark.sql import functions as F

from atrium.operators import evaluation, neighbours, pairs, popularity, readings, splits
from atrium.operators.encoding import Vocabulary, read_vectors, with_feature_crosses
from atrium.operators.positions import compute_shop_centroids
from atrium.operators.scaling import FeatureRanges
from atrium.plans import datasets
from atrium.sources import schemas
from atrium.sources.writers import read_mall
from tests.comparing import rows
from tests.samples import create_df


@pytest.fixture(scope="module")
def visits(worked):
    return readings.with_report_features(splits.number_visits(worked.visits))


@pytest.fixture(scope="module")
def periods(visits):
    return splits.split_history_train_holdout(visits)


def test_report_features(visits):
    top_wifi_expr = f"concat_ws(' ', {', '.join(readings.TOP_WIFI)})"
    assert rows(
        visits, "row_id", "connected_wifi", "max_wifi", top_wifi_expr, "weekday", "hour"
    ) == [
        (0, "b_1", "b_1", "b_1 b_2 UK UK", 1, 9),
        (1, "", "b_2", "b_2 b_1 UK UK", 6, 10),
        (2, "", "b_9", "b_9 UK UK UK", 3, 2),
        (3, "b_3", "b_2", "b_2 b_3 UK UK", 3, 23),
        (4, "", "b_3", "b_1 b_3 UK UK", 4, 0),
        (5, "", "b_9", "b_9 UK UK UK", 3, 23),
        (6, "b_2", "b_2", "b_2 b_1 b_3 b_4", 4, 0),
        (7, "b_7", "b_7", "b_7 UK UK UK", 3, 21),
    ]


def test_split_boundaries_are_at_midnight(periods):
    assert [
        [row_id for (row_id,) in rows(split_df, "row_id")] for split_df in periods
    ] == [[0, 1, 2, 3], [4, 5], [6, 7]]


def test_shop_counts_include_unvisited_shops_and_count_categories_across_malls(
    worked, periods
):
    assert rows(
        popularity.build_shop_features(worked.shops, periods[0]),
        "shop_id",
        *popularity.SHOP_COUNTS,
    ) == [
        ("s_1", 4, 3, 2, 4),
        ("s_10", 1, 1, 1, 4),
        ("s_2", 4, 3, 1, 4),
        ("s_3", 4, 3, 0, 0),
        ("s_4", 4, 3, 0, 0),
    ]


def test_wifi_counts_treat_unconnected_as_a_value(periods):
    history, train, holdout = periods
    with_counts = popularity.WifiPopularity.count(history).attach(train.union(holdout))
    assert rows(with_counts, "row_id", *popularity.WIFI_COUNTS) == [
        (4, 2, 0),
        (5, 2, 1),
        (6, 0, 2),
        (7, 0, 0),
    ]


def test_centroid_falls_back_to_listed_position(worked, periods):
    centroids = compute_shop_centroids(worked.shops, periods[0]).filter(
        "shop_id IN ('s_1', 's_4')"
    )
    assert rows(centroids) == [("s_1", 2, 0.25, 0.25), ("s_4", 0, 0.0, 4.0)]


def test_neighbours_exclude_self_even_with_identical_coordinates(worked):
    edges = rows(
        neighbours.find_nearest_shops(worked.shops, k=1),
        "shop_id",
        "neighbour_id",
        "distance",
    )
    assert edges == [
        ("s_1", "s_2", 9.0),
        ("s_2", "s_1", 9.0),
        ("s_3", "s_4", 0.0),
        ("s_4", "s_3", 0.0),
    ]


def test_tied_distances_get_average_rank(worked):
    ranks = neighbours.neighbour_average_rank(worked.shops).filter("shop_id = 's_1'")
    assert rows(ranks, "neighbour_id", "avg_rank") == [
        ("s_1", 1),
        ("s_2", 2),
        ("s_3", 3.5),
        ("s_4", 3.5),
    ]


@pytest.mark.parametrize(
    ("k", "negatives"),
    [(0, []), (1, ["s_4"]), (2, ["s_1", "s_4"]), (3, ["s_1", "s_2", "s_4"])],
)
def test_negatives_are_neighbours_of_true_shop(worked, periods, k, negatives):
    labelled = pairs.training_pairs(
        periods[1], worked.shops, pairs.ShopNeighbourhoods.around(worked.shops, k)
    )
    expected = [
        *((4, 0, shop_id) for shop_id in negatives),
        (4, 1, "s_3"),
        (5, 1, "s_10"),
    ]
    assert rows(labelled, "row_id", "label", "shop_id") == expected


def test_distance_scoring_end_to_end(worked, periods):
    requests, ground_truth = splits.holdout_to_requests(periods[2])
    candidates = pairs.build_candidate_pairs(
        requests.union(worked.requests), worked.shops
    )
    predictions = pairs.select_best_shop(
        candidates.withColumn("score", -F.col("distance"))
    )
    assert rows(predictions, "row_id", "shop_id") == [
        (6, "s_2"),
        (7, "s_1"),
        (100, "s_3"),
        (101, "s_10"),
    ]
    assert rows(
        evaluation.compute_accuracy(
            evaluation.join_ground_truth(ground_truth, predictions)
        )
    ) == [(2, 1, 0.5, 0.5)]


def test_score_at_threshold_is_classified_as_negative(spark):
    scored = create_df(
        spark,
        [(1, 0.9), (1, 0.5), (0, 0.6), (0, 0.5), (0, 0.1)],
        "label INT, score DOUBLE",
    )
    assert rows(evaluation.compute_pair_metrics(scored)) == [(1, 1, 1, 2, 0.6, 0.5)]
    assert rows(evaluation.compute_pair_metrics(scored.limit(0))) == [
        (0, 0, 0, 0, 0.0, 0.0)
    ]


def test_stored_matrix_is_dense_and_readable_by_mall(spark, worked, tmp_path):
    datasets.write_fingerprint_matrices(worked, str(tmp_path), min_readings=4)
    matrix = read_mall(spark, f"{tmp_path}/matrix/source=visit", "m_1").filter(
        "row_id IN (0, 4, 7)"
    )
    assert rows(matrix, "row_id", "label", "features") == [
        (0, 0, [0.5, 0.0, -40, -60, -999]),
        (4, 2, [0.0, 3.5, -60, -999, -90]),
        (7, 1, [1.0, 0.0, -999, -999, -999]),
    ]
    unlabelled = read_mall(spark, f"{tmp_path}/matrix/source=request", "m_2")
    assert rows(unlabelled, "row_id", "label", "features") == [
        (101, None, [10.0, 10.0])
    ]


def test_vocabulary_codes_are_lexicographic_after_save_and_load(
    spark, worked, tmp_path
):
    Vocabulary.fit(worked.shops, ["shop_id", "mall_id"]).save(str(tmp_path))
    input_df = create_df(
        spark, [("s_1",), ("s_10",), ("s_2",), ("s_new",), (None,)], "shop_id STRING"
    )
    encoded = Vocabulary.load(spark, str(tmp_path)).encode(input_df, ["shop_id"])
    assert rows(encoded) == [
        ("s_1", 0),
        ("s_10", 1),
        ("s_2", 2),
        ("s_new", 5),
        (None, 5),
    ]


def test_feature_crosses_do_not_collide_beyond_ten_thousand_shops(spark):
    encoded = create_df(
        spark, [(0, 10_000), (1, 0)], "max_wifi_code BIGINT, shop_id_code BIGINT"
    )
    assert rows(
        with_feature_crosses(encoded, ["max_wifi"], 10_001), "max_wifi_shop_id"
    ) == [(10_000,), (10_001,)]


def test_indicators_read_back_as_sparse_vectors(spark, worked, tmp_path):
    expected = rows(datasets.build_one_hot_candidate_pairs(worked, str(tmp_path)))
    vectors = rows(read_vectors(spark, f"{tmp_path}/indicators"))
    assert [
        (*key, vector.size, ",".join(map(str, vector.indices)))
        for *key, vector in vectors
    ] == expected
    assert {vector.values.sum() for *_, vector in vectors} == {10}


def test_scaling_is_unclipped_and_zero_for_constants(spark, tmp_path):
    train_df = create_df(spark, [(-2.0, 7), (2.0, 7)], "x DOUBLE, y INT")
    FeatureRanges.fit(train_df, ["x", "y"]).save(spark, str(tmp_path))
    test_df = create_df(spark, [(0.0, 9), (6.0, 7)], "x DOUBLE, y INT")
    assert rows(FeatureRanges.load(spark, str(tmp_path)).scale(test_df)) == [
        (0.5, 0.0),
        (2.0, 0.0),
    ]


def test_training_table_stores_feature_types_in_schema_metadata(
    spark, worked, tmp_path
):
    datasets.build_history_training_pairs(worked, str(tmp_path))
    feature_types = [
        field.metadata.get("feature")
        for field in spark.read.parquet(f"{tmp_path}/training_pairs").schema
    ]
    assert (feature_types.count("continuous"), feature_types.count("categorical")) == (
        12,
        7,
    )


def test_splits_requests_and_ground_truth_can_be_read_independently(
    spark, worked, tmp_path
):
    datasets.split_visits(worked.visits, str(tmp_path))
    datasets.hold_out_requests(worked.visits, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/visits/split=train"), "row_id") == [
        (4,),
        (5,),
    ]
    assert spark.read.parquet(f"{tmp_path}/requests").schema == schemas.REQUESTS
    assert rows(spark.read.parquet(f"{tmp_path}/truth")) == [(6, "s_2"), (7, "s_2")]

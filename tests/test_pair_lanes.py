"""Check that ranker disk usage scales with reports and aggregated counts, and only marginally with pairs."""

from dataclasses import replace

import numpy as np
import pytest

from atrium.models import newton, presets
from atrium.models.pair_blocks import PairBlock, FeatureGroup
from atrium.models.pair_lanes import iter_pair_buckets
from atrium.models.pair_ranker import TrainingSet

SHOPS, VISITS = 100, 2_000


@pytest.fixture(scope="module")
def grids(spark):
    shop_exprs = (
        f"concat('s_', id % {SHOPS}) AS shop_id",
        "'m' AS mall_id",
        "sin(id) AS longitude",
        "cos(id) AS latitude",
    )
    shops_df = spark.range(SHOPS).selectExpr(
        *shop_exprs, "'c' AS category_id", "1D AS price"
    )
    visits_df = spark.range(VISITS).selectExpr(
        *shop_exprs, "'2017-08-01 10:00' AS time_stamp", "'b|-40|true' AS wifi_infos"
    )
    return TrainingSet.prepare(shops_df, visits_df, presets.COMPACT_LINEAR).grids()


def test_access_point_shop_lists_are_not_duplicated_per_report(grids):
    [bucket] = iter_pair_buckets(grids.lanes.toArrow().to_batches())
    assert len(bucket.reports) == VISITS
    # The circle, the connected access point and the strongest access point each list every shop once.
    assert len(bucket.listed) == 3 * SHOPS
    visits_per_shop = VISITS // SHOPS
    share_bounds = grids.ranges(["max_wifi1_share", "max_wifi2_share"]).bounds
    assert share_bounds == {
        "max_wifi1_share": (
            (visits_per_shop - 1) / (VISITS - 1),
            visits_per_shop / (VISITS - 1),
        ),
        "max_wifi2_share": (0, 0),
    }


def test_logistic_regression_stores_under_one_byte_per_pair(grids):
    blocks_df = grids.pack(
        ["distance", "longitude", "price", "max_wifi1_share"],
        newton._prepare_for_storage,
    )
    assert sum(len(row.data) for row in blocks_df.collect()) < SHOPS * VISITS


@pytest.mark.parametrize("rows", [10, 200])
def test_feature_group_derivatives_match_dense_matrix(rows):
    rng = np.random.default_rng(0)
    num_pairs = 500
    cardinalities = {"code": 3}
    report_group = FeatureGroup(
        {"hour": rng.random(rows)}, rows, rng.integers(rows, size=num_pairs)
    )
    shop_group = FeatureGroup(
        {"price": rng.random(rows), "code": rng.integers(3, size=rows)},
        rows,
        rng.integers(rows, size=num_pairs),
    )
    pair_group = FeatureGroup(
        {
            "share": rng.random(num_pairs) * (rng.random(num_pairs) < 0.2),
            "rn": rng.random(num_pairs),
        },
        num_pairs,
    )
    report_coords, shop_coords = rng.integers(4, size=(2, rows)) + 1j * rng.integers(
        4, size=(2, rows)
    )
    block = replace(
        PairBlock(
            rng.integers(2, size=num_pairs), (report_group, shop_group, pair_group)
        ),
        geometry=(report_coords, shop_coords, 1, 16),
    )
    feature_indices = dict(
        zip(
            ("hour", "price", "share", "rn", "distance", "code"),
            np.split(np.arange(8), range(1, 6)),
        )
    )

    distance = (
        np.abs(report_group.spread(report_coords) - shop_group.spread(shop_coords)) ** 2
        - 1
    ) / 16
    one_hot_codes = (
        shop_group.spread(shop_group.columns["code"]) == np.arange(3)[:, None]
    )
    shared_features = report_group.spread(
        report_group.columns["hour"]
    ), shop_group.spread(shop_group.columns["price"])
    x = np.vstack(
        [*shared_features, *pair_group.columns.values(), distance, one_hot_codes]
    )
    weights = rng.normal(size=8)
    probs = 1 / (1 + np.exp(-weights @ x))
    loss = -np.log(np.where(block.labels, probs, 1 - probs)).sum()
    expected = [
        loss,
        *x @ (probs - block.labels),
        *(x * probs * (1 - probs) @ x.T).ravel(),
    ]
    np.testing.assert_allclose(
        newton._compute_derivatives(feature_indices, cardinalities, weights, block),
        expected,
        atol=1e-9,
    )

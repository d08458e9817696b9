"""Tests that table-backed rankers minimise the loss and score pairs with exactly their published weights."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from atrium.models import presets, regression
from atrium.models.learners import Logistic
from atrium.models.pair_features import FeatureSet
from atrium.models.pair_ranker import PairRanker, TrainingSet
from atrium.models.regression import TableLogistic
from atrium.operators import splits
from atrium.operators.pairs import CONTINUOUS_FEATURES
from atrium.operators.readings import TOP_WIFI
from atrium.queries import locating, sql
from tests.comparing import rows, run_sql

CATEGORICAL_COLUMNS = (
    "connected_wifi",
    *TOP_WIFI,
    "weekday",
    "hour",
    "category_id",
    "mall_id",
    "shop_id",
)
ALL_PAIRS_SQL = """
SELECT row_id, label, s.shop_id, s.mall_id, coalesce(category_id, '') AS category_id, weekday, hour,
       connected_wifi, max_wifi, max_wifi1, max_wifi2, max_wifi3, max_wifi4,
       pow(v.longitude - s.longitude, 2) + pow(v.latitude - s.latitude, 2) AS distance,
       v.longitude, v.latitude, s.longitude AS shop_longitude, s.latitude AS shop_latitude, price,
       mall_shop_num, mall_buy_num, shop_buy_num, category_id_buy_num, connected_wifi_buy_num, max_wifi_buy_num
FROM (
    SELECT *, count(*) OVER (PARTITION BY connected_wifi) AS connected_wifi_buy_num,
           count(*) OVER (PARTITION BY max_wifi1) AS max_wifi_buy_num
    FROM described_visits
) v
JOIN partners p ON p.true_shop_id = v.shop_id
JOIN shops_by_all_visits s ON s.shop_id = p.shop_id
ORDER BY row_id, s.shop_id"""


class DesignMatrix:
    """Sparse design matrix of all pairs in a data directory, with one column per model term."""

    def __init__(self, data_dir: str):
        pairs = run_sql(sql.prepend_ctes(ALL_PAIRS_SQL), data_dir).to_pandas()
        raw = pairs[list(CONTINUOUS_FEATURES)].to_numpy(float)
        self.labels = pairs["label"].to_numpy()
        self.ranges = sorted(zip(CONTINUOUS_FEATURES, raw.min(axis=0), raw.max(axis=0)))
        scaled = (raw - raw.min(axis=0)) / np.where(
            np.ptp(raw, axis=0) > 0, np.ptp(raw, axis=0), 1
        )
        term_columns = [
            [(name, "", "")] * len(pairs)
            for name in ("intercept", *CONTINUOUS_FEATURES)
        ]
        term_columns += [
            [(name, str(value), "") for value in pairs[name]]
            for name in CATEGORICAL_COLUMNS
        ]
        for name in ("max_wifi", "connected_wifi"):
            term_columns.append(
                [
                    (f"{name}_shop_id", *cross)
                    for cross in zip(pairs[name], pairs["shop_id"])
                ]
            )
        codes, self.terms = pd.factorize(
            pd.Series([term for column in term_columns for term in column])
        )
        self.columns = codes.reshape(len(term_columns), -1).T
        self.values = np.column_stack(
            [np.ones(len(pairs)), scaled, np.ones((len(pairs), 12))]
        )

    def weights(self, weights_df) -> np.ndarray:
        weight_by_term = {tuple(row[:3]): row.weight for row in weights_df.collect()}
        assert (
            sorted(weight_by_term) == sorted(self.terms)
            and len(weight_by_term) == weights_df.count()
        )
        return np.array([weight_by_term[term] for term in self.terms])

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return (weights[self.columns] * self.values).sum(axis=1)

    def objective(self, weights: np.ndarray) -> float:
        margins = self.margins(weights)
        return (np.logaddexp(0, margins) - self.labels * margins).sum() + weights[
            1:
        ] @ weights[1:] / 2

    def fitted_by_mllib(self, spark) -> np.ndarray:
        vectors = (
            Vectors.sparse(len(self.terms) - 1, indices[1:] - 1, x[1:])
            for indices, x in zip(self.columns, self.values)
        )
        examples = spark.createDataFrame(
            zip(self.labels.tolist(), vectors), ["label", "features"]
        ).coalesce(1)
        model = Logistic(tolerance=1e-7).fit(examples, len(self.labels))
        return np.append(model.intercept, model.coefficients.toArray())


def test_indicator_ranker_weights_every_term_and_matches_mllib_loss(
    spark, small_dir, compiled, tmp_path
):
    design = DesignMatrix(small_dir)
    weights_df = locating.fit_indicator_ranker(spark, small_dir, str(tmp_path))
    loss = design.objective(design.weights(weights_df))
    mllib_loss = design.objective(design.fitted_by_mllib(spark))
    assert loss == pytest.approx(mllib_loss, rel=5e-4)
    assert rows(spark.read.parquet(f"{tmp_path}/ranges")) == design.ranges
    assert rows(spark.read.parquet(f"{tmp_path}/weights")) == rows(weights_df)


def test_scores_match_published_weights_with_broadcast_disabled(
    small, small_dir, sql_settings, caplog
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings = replace(
        presets.INDICATORS, features=replace(presets.INDICATORS.features, block_shops=4)
    )
    training = TrainingSet.prepare(
        small.shops, splits.number_visits(small.visits), settings
    )
    ranker = PairRanker.fit(training, TableLogistic(iterations=3))
    assert "not converged" in caplog.text
    scored = rows(
        ranker.score_pairs(replace(training, features=ranker.features).pairs()),
        "row_id",
        "shop_id",
        "score",
    )
    design = DesignMatrix(small_dir)
    expected = 1 / (
        1 + np.exp(-design.margins(design.weights(ranker.features.weights.table)))
    )
    np.testing.assert_allclose([score for _, _, score in scored], expected)


def test_in_memory_learner_rejects_id_indicators():
    with pytest.raises(ValueError, match="in a table"):
        replace(presets.COMPACT_LINEAR, features=FeatureSet(id_indicators=True))


def test_packed_blocks_use_under_ten_bytes_per_pair(monkeypatch):
    monkeypatch.setattr(
        regression.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    shops = np.arange(10_000) % 100
    keys = 12 * shops[:, None] + np.arange(12)
    pairs = pa.record_batch(
        {
            "label": (shops == 0).astype(int),
            "values": list(np.sin(keys)),
            "keys": list(keys),
        }
    )
    assert sum(
        block.nbytes
        for block in regression._pack_blocks(iter([pairs]), range(-13, 0), shards=4)
    ) < 10 * len(pairs)

"""Rankers that score how likely a candidate shop is to be a report's true shop."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.defaults import NUM_NEIGHBOURS
from atrium.models import learners
from atrium.models.crosses import CrossWeights
from atrium.models.learners import BlockModel, Learner
from atrium.models.pair_features import FeatureSet, PairFeatures
from atrium.models.pair_grids import PairGrids, Pairs
from atrium.models.regression import TableLogistic
from atrium.models.weights import WeightTable
from atrium.operators.pairs import (
    ShopNeighbourhoods,
    select_best_shop,
    build_training_join_inputs,
)
from atrium.operators.scaling import FeatureRanges
from atrium.operators.sizing import estimate_pair_count
from atrium.session import run_concurrently, estimate_num_tasks
from atrium.sources import files
from atrium.sources.scratch import stage

# Below this size, task startup overhead exceeds run time, and training launches thousands of tasks.
_MIN_PAIRS_PER_TASK = 25_000


@dataclass(frozen=True)
class RankerSettings:
    """Learner, feature and training data configuration for a ranker.

    If ``train_from`` is set, popularity is computed from the visits before that date, and ``recent_only``
    limits training to the remaining visits. Otherwise, all visits are used for both popularity and training.
    """

    learner: Learner | TableLogistic
    features: FeatureSet = FeatureSet()
    neighbours: int = NUM_NEIGHBOURS
    train_from: str | None = None
    recent_only: bool = True

    def __post_init__(self) -> None:
        if self.features.id_indicators and not isinstance(self.learner, TableLogistic):
            raise ValueError(
                "Indicators of ids need a learner that keeps its weights in a table"
            )


@dataclass(frozen=True)
class TrainingSet:
    """Training visits, the neighbourhoods of their shops, and the fitted pair features."""

    features: PairFeatures
    visits: DataFrame
    circles: ShopNeighbourhoods

    @classmethod
    def prepare(
        cls, shops: DataFrame, visits: DataFrame, settings: RankerSettings
    ) -> TrainingSet:
        """Parse valid visits and compute their count statistics, preserving ``row_id`` if present."""
        is_history = (
            F.col("time_stamp") < settings.train_from
            if settings.train_from
            else F.lit(True)
        )
        row_id = (
            "row_id"
            if "row_id" in visits.columns
            else "monotonically_increasing_id() AS row_id"
        )
        parsed = settings.features.of_reports(
            visits.withColumn("counted", is_history), row_id, "shop_id", "counted"
        )

        def fit_features() -> tuple[DataFrame, PairFeatures]:
            reports = stage(parsed)
            return reports, PairFeatures.fit(settings.features, shops, reports)

        (reports, features), neighbourhoods = run_concurrently(
            shops.sparkSession,
            fit_features,
            lambda: ShopNeighbourhoods.around(shops, settings.neighbours),
        )
        recent_only = settings.train_from and settings.recent_only
        return cls(
            features,
            reports.filter("NOT counted") if recent_only else reports,
            neighbourhoods,
        )

    def size(self) -> tuple[int, int]:
        """Return the visit count and the pair count."""
        return tuple(
            estimate_pair_count(
                self.visits, self.features.shops, self.circles.k
            ).first()
        )

    def pairs(self) -> DataFrame:
        """Return the labelled pairs with all their features."""
        return self.features.training_pairs(self.visits, self.circles)

    def grids(self, keyed: bool = False) -> PairGrids:
        """Return the labelled pairs as grids, without materialising a row per pair."""
        return self.features.training_grids(self.visits, self.circles, keyed)

    def indicators(self) -> list[DataFrame]:
        """Return tables of the distinct indicator features that are active in the training pairs."""
        join_inputs = build_training_join_inputs(
            self.visits, self.features.shops, self.circles
        )
        return self.features.feature_set.terms.switched_on(*join_inputs)


@dataclass(frozen=True)
class PairRanker:
    """A fitted ranker, backed by either a ``model`` or a weight table in ``features.weights``.

    If the training set had no negative pairs, it has neither and falls back to ranking by distance.
    """

    learner: Learner | TableLogistic
    features: PairFeatures
    ranges: FeatureRanges
    model: Model | BlockModel | None
    crosses: CrossWeights = field(default_factory=CrossWeights)

    @classmethod
    def train(
        cls, shops: DataFrame, visits: DataFrame, settings: RankerSettings
    ) -> PairRanker:
        """Fit a ranker to valid shops and visits."""
        return cls.fit(TrainingSet.prepare(shops, visits, settings), settings.learner)

    @classmethod
    def fit(
        cls, training_set: TrainingSet, learner: Learner | TableLogistic
    ) -> PairRanker:
        """Fit a ranker to all pairs of a prepared training set."""
        spark = training_set.visits.sparkSession
        features = training_set.features
        feature_set = training_set.features.feature_set
        num_positives, num_pairs = training_set.size()
        if num_pairs == num_positives:
            return cls(learner, features, FeatureRanges({}), None)
        if isinstance(learner, TableLogistic) and num_pairs >= learner.grids_from:
            grids = training_set.grids(keyed=True)
            ranges = grids.ranges(feature_set.measures)
            indicators = training_set.indicators()
            weights = WeightTable.fit_grids(
                grids.scaled(ranges),
                indicators,
                feature_set.terms,
                learner,
                num_positives,
                num_pairs,
            )
            return cls(learner, replace(features, weights=weights), ranges, None)
        if isinstance(learner, Learner) and not feature_set.crossed:
            input_cols = learner.columns(features)
            if learner.wants_blocks(*input_cols, num_pairs):
                grids = training_set.grids()
                ranges = (
                    grids.ranges(feature_set.measures)
                    if learner.needs_scaling
                    else FeatureRanges({})
                )
                return cls(
                    learner,
                    features,
                    ranges,
                    learner.fit_blocks(grids.scaled(ranges), *input_cols, num_pairs),
                )

        pairs = training_set.pairs()
        if isinstance(learner, TableLogistic):
            # Co-locate pairs that share weights, while still spreading a hot access point across partitions.
            sort_cols = ["mall_id", feature_set.strongest, "row_id"]
            projected_df = pairs.select(
                *dict.fromkeys(["label", *sort_cols, *feature_set.terms.columns])
            )
            pairs = stage(
                projected_df.repartitionByRange(
                    estimate_num_tasks(spark, num_pairs), *sort_cols
                ).sortWithinPartitions(*sort_cols)
            )
            ranges = FeatureRanges.fit(pairs, feature_set.measures)
            weights = WeightTable.fit(
                ranges.scale(pairs),
                feature_set.terms,
                learner,
                num_positives,
                num_pairs,
            )
            return cls(learner, replace(features, weights=weights), ranges, None)

        if feature_set.crossed:
            pairs = stage(pairs)
        cols_to_scale = feature_set.measures if learner.needs_scaling else ()
        ranker = cls(learner, features, FeatureRanges.fit(pairs, cols_to_scale), None)
        ranker = replace(ranker, model=ranker._fit_model(pairs, num_pairs))
        return replace(
            ranker,
            crosses=CrossWeights.fit(
                ranker.score_pairs(pairs), feature_set.crossed_access_points
            ),
        )

    def _fit_model(self, pairs: DataFrame, num_pairs: int) -> Model | BlockModel:
        input_cols = self.learner.columns(self.features)
        if self.learner.wants_blocks(*input_cols, num_pairs):
            return self.learner.fit_blocks(
                self.ranges.scale(pairs), *input_cols, num_pairs
            )
        examples = self.vectorise(pairs).select("label", "features")
        if (
            num_pairs
            < _MIN_PAIRS_PER_TASK * pairs.sparkSession.sparkContext.defaultParallelism
        ):
            examples = examples.coalesce(1 + num_pairs // _MIN_PAIRS_PER_TASK)
        return self.learner.fit(examples, num_pairs)

    def importances(self) -> list[float]:
        """Return a tree ranker's feature importances, as each column's share of the total split gain."""
        if isinstance(self.model, BlockModel):
            return self.model.importances()
        return self.model.featureImportances.toArray().tolist()

    def loss_by_round(self, pairs: Pairs) -> list[float]:
        """Return a tree ranker's mean log loss on the labelled pairs after each boosting round."""
        if isinstance(self.model, BlockModel):
            return self.model.loss_by_round(pairs)
        # MLlib's loss is twice the negative log-likelihood.
        return [
            loss / 2 for loss in self.model.evaluateEachIteration(self.vectorise(pairs))
        ]

    def vectorise(self, pairs: DataFrame) -> DataFrame:
        """Add ``features``, the model's input vector."""
        return self.learner.vectorise(self.ranges.scale(pairs), self.features)

    def score_pairs(self, pairs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the candidate is the true shop.

        Feature columns are returned as they were passed to the model, so they may be scaled.
        """
        if self.features.weights:
            return self.ranges.scale(pairs).withColumn(
                "score", 1 / (1 + F.exp(-self.features.weights.margin()))
            )
        if self.model is None:
            return pairs.withColumn("score", F.expr("1 / (1 + sqrt(distance))"))
        if isinstance(self.model, BlockModel):
            return self.crosses.apply(
                self.ranges.scale(pairs).withColumn("score", self.model.probability())
            )
        scored = self.model.transform(self.vectorise(pairs)).withColumn(
            "score", vector_to_array("probability")[1]
        )
        return self.crosses.apply(scored.selectExpr(*pairs.columns, "score"))

    def score(self, requests: DataFrame) -> DataFrame:
        """Score valid requests against every shop in their mall."""
        return self.score_pairs(self.features.scoring_pairs(requests))

    @property
    def reads_grids(self) -> bool:
        """Whether the model can score grids directly, without materialising a row per pair."""
        return (
            isinstance(self.model, BlockModel) and not self.features.feature_set.crossed
        )

    def scorer(self, requests: DataFrame, *columns: str) -> Callable[..., DataFrame]:
        """Return a function that produces ``row_id``, ``columns``, ``shop_id`` and ``score`` as :meth:`score` does.

        If called with ``leading=k``, the function may prune pairs that are outside the top k for their request.
        """
        if self.reads_grids:
            grids = self.features.scoring_grids(requests, *columns).scaled(self.ranges)
            return partial(grids.scores, self.model.inputs, self.model.probabilities)
        scored = self.score_pairs(self.features.scoring_pairs(requests, *columns))
        return lambda leading=None: scored

    def predict(self, requests: DataFrame) -> DataFrame:
        """Return ``row_id``, the top-scoring ``shop_id`` and its ``score`` for each valid request."""
        return select_best_shop(self.scorer(requests)(leading=1))

    def save(self, path: str) -> None:
        """Save the model with its counts, vocabulary and ranges. The description is written last to mark completion."""
        self.features.save(f"{path}/features")
        self.crosses.save(f"{path}/crosses")
        if isinstance(self.model, Model):
            self.model.write().overwrite().save(f"{path}/model")
        metadata = {
            "learner": type(self.learner).__name__,
            "parameters": asdict(self.learner),
            "features": asdict(self.features.feature_set),
            "ranges": self.ranges.bounds,
            "crosses": list(self.crosses.tables),
            "fitted": self.model is not None,
            "weighted": self.features.weights is not None,
        }
        if isinstance(self.model, BlockModel):
            metadata |= {
                "model_class": type(self.model).__name__,
                "model": asdict(self.model),
            }
        spark = self.features.shops.sparkSession
        metadata_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(metadata))
        )
        metadata_df.write.mode("overwrite").text(f"{path}/description")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a :meth:`save` to this path has completed."""
        return files.glob_exists(spark, f"{path}/description/part-*")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PairRanker:
        """Load a saved ranker."""
        metadata = json.loads(spark.read.text(f"{path}/description").first().value)
        learner = learners.LEARNERS_BY_NAME[metadata["learner"]](
            **metadata["parameters"]
        )
        feature_set = FeatureSet(**metadata["features"])
        if "model" in metadata:
            model = learners.BLOCK_MODELS_BY_NAME[metadata["model_class"]](
                **metadata["model"]
            )
        else:
            model = (
                learner.model_class.load(f"{path}/model")
                if metadata["fitted"]
                else None
            )
        return cls(
            learner,
            PairFeatures.load(
                spark, f"{path}/features", feature_set, metadata["weighted"]
            ),
            FeatureRanges(
                {name: tuple(bounds) for name, bounds in metadata["ranges"].items()}
            ),
            model,
            CrossWeights.load(spark, f"{path}/crosses", metadata["crosses"]),
        )

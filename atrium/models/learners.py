"""Learners for ranking pairs, each of which assembles its own feature vector.

MLlib caches a few hundred bytes per pair. For large datasets, the same model is instead fitted on compact blocks of
pairs (see :mod:`atrium.models.pair_blocks`), and can score both blocks and rows.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.models.newton import MAX_WEIGHTS, LinearModel, NewtonSolver
from atrium.models.pair_features import CALENDAR_CARDINALITIES, PairFeatures
from atrium.models.pair_grids import Pairs
from atrium.models.pair_trees import (
    MAX_DEPTH,
    TreeGrower,
    TreeEnsemble,
    compute_bin_edges,
)
from atrium.models.regression import TableLogistic
from atrium.sources.scratch import checkpoint

# Rounding error can give a node with identical residuals a tiny gain, which must not trigger a split.
_ROUNDING_NOISE = 1e-12
# Similarly fitted pairs have near-identical residuals, which a deep tree would keep splitting into new leaves. A
# split's per-pair gain, multiplied by the total number of pairs, must reach this sum of squared residuals.
_MIN_TOTAL_GAIN = 1e-3
# Up to this depth, traversing a tree from the root is as fast as looking up a pair's cached node id.
_SHALLOW_TREE_DEPTH = 8
# At this many pairs, the MLlib cache takes a few hundred megabytes.
_LARGE_PAIR_COUNT = 1_000_000

BlockModel = TreeEnsemble | LinearModel


def assemble_features(
    numeric: Sequence[str], nominal: Mapping[str, int] | None = None
) -> Column:
    """Build the ``features`` vector column; ``nominal`` maps categorical columns to their cardinalities."""
    nominal = nominal or {}
    names = [*numeric, *nominal]
    attributes = {
        "numeric": [{"idx": names.index(name), "name": name} for name in numeric],
        "nominal": [
            {"idx": names.index(name), "name": name, "num_vals": cardinality}
            for name, cardinality in nominal.items()
        ],
    }
    metadata = {
        "attrs": {kind: attrs for kind, attrs in attributes.items() if attrs},
        "num_attrs": len(names),
    }
    values = F.expr(f"array({', '.join(f'double({name})' for name in names)})")
    return array_to_vector(values).alias("features", metadata={"ml_attr": metadata})


def _min_gain(num_pairs: int) -> float:
    return max(_ROUNDING_NOISE, _MIN_TOTAL_GAIN / num_pairs)


class Learner(ABC):
    """Base class for an MLlib classifier's hyperparameters and feature vector assembly."""

    model_class: ClassVar[type[Model]]
    needs_scaling: ClassVar[bool] = False

    @abstractmethod
    def columns(self, features: PairFeatures) -> tuple[list[str], dict[str, int]]:
        """Return the numeric input columns, and the nominal ones with their cardinalities."""

    @abstractmethod
    def wants_blocks(
        self, numeric: Sequence[str], nominal: dict[str, int], num_pairs: int
    ) -> bool:
        """Return whether to use :meth:`fit_blocks` instead of :meth:`fit` for these inputs and this many pairs."""

    @abstractmethod
    def fit_blocks(
        self,
        pairs: Pairs,
        numeric: Sequence[str],
        nominal: dict[str, int],
        num_pairs: int,
    ) -> BlockModel:
        """Fit a block model on pairs that have a ``label`` column and the given input columns."""

    @abstractmethod
    def vectorise(self, pairs: DataFrame, features: PairFeatures) -> DataFrame:
        """Add the ``features`` vector column."""

    @abstractmethod
    def fit(self, examples: DataFrame, num_pairs: int) -> Model:
        """Fit an MLlib model on pairs that have ``label`` and ``features`` columns."""


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees.

    MLlib has no leaf limit, so each leaf must hold at least 1/``leaves`` of the pairs and at least ``leaf_pairs``.
    Each pass over the pairs splits as many nodes as ``histogram_megabytes`` can hold histograms for.
    Margins are checkpointed to shared storage every ``checkpoint_rounds`` rounds, which bounds recomputation after
    an executor loss; every task carries the trees built since the last checkpoint. With at least ``cache_nodes_from``
    pairs, node ids are cached for deep trees. This avoids traversing from the root, but adds a fixed cost to every
    pass. None of these three settings changes the trees.

    With at least ``blocks_from`` pairs, trees of depth up to six are trained on blocks.
    """

    rate: float = 0.1
    depth: int = 14
    leaves: int = 4096
    rounds: int = 200
    leaf_pairs: int = 20
    bins: int = 255
    seed: int = 0
    histogram_megabytes: int = 256
    checkpoint_rounds: int = 16
    cache_nodes_from: int = 100_000
    blocks_from: int = _LARGE_PAIR_COUNT

    model_class: ClassVar = GBTClassificationModel

    def columns(self, features: PairFeatures) -> tuple[list[str], dict[str, int]]:
        num_categories = max(2, features.vocabulary.size("category_id") + 1)
        numeric = [*features.feature_set.measures, *features.feature_set.shares]
        return numeric, CALENDAR_CARDINALITIES | {"category_id_code": num_categories}

    def wants_blocks(
        self, numeric: Sequence[str], nominal: dict[str, int], num_pairs: int
    ) -> bool:
        return num_pairs >= self.blocks_from and 1 <= self.depth <= MAX_DEPTH

    def fit_blocks(
        self,
        pairs: Pairs,
        numeric: Sequence[str],
        nominal: dict[str, int],
        num_pairs: int,
    ) -> TreeEnsemble:
        bin_edges = compute_bin_edges(
            pairs, numeric, num_pairs, max(self.bins, *nominal.values()), self.seed
        )
        min_leaf_pairs = max(self.leaf_pairs, self._leaf_share * num_pairs)
        return TreeGrower(
            self.rate, self.depth, self.rounds, min_leaf_pairs, _min_gain(num_pairs)
        ).fit(pairs, bin_edges, nominal)

    @property
    def _leaf_share(self) -> float:
        return min(1 / self.leaves, 0.49)

    def vectorise(self, pairs: DataFrame, features: PairFeatures) -> DataFrame:
        return pairs.select("*", assemble_features(*self.columns(features)))

    def fit(self, examples: DataFrame, num_pairs: int) -> GBTClassificationModel:
        nominal = examples.schema["features"].metadata["ml_attr"]["attrs"]["nominal"]
        max_cardinality = max(feature["num_vals"] for feature in nominal)
        # MLlib needs at least as many rows as a feature has categories. Uniform replication does not change the trees.
        num_copies = -(-max_cardinality // num_pairs)
        if num_copies > 1:
            examples = examples.selectExpr(
                "*", f"explode(sequence(1, {num_copies})) AS copy"
            )
        # Truncate the lineage before a long fit, or each of its thousands of jobs would carry the upstream plan.
        if self.rounds > self.checkpoint_rounds:
            examples = checkpoint(examples)
        return GBTClassifier(
            stepSize=self.rate,
            maxDepth=self.depth,
            minWeightFractionPerNode=self._leaf_share,
            minInstancesPerNode=self.leaf_pairs * num_copies,
            minInfoGain=_min_gain(num_pairs),
            maxIter=self.rounds,
            maxBins=max(self.bins, max_cardinality),
            seed=self.seed,
            cacheNodeIds=self.depth > _SHALLOW_TREE_DEPTH
            and num_pairs >= self.cache_nodes_from,
            checkpointInterval=self.checkpoint_rounds,
            maxMemoryInMB=self.histogram_megabytes,
        ).fit(examples)


@dataclass(frozen=True)
class Logistic(Learner):
    """L2-regularised logistic regression that minimises ``c`` times the summed loss plus half the squared weights.

    Training stops on convergence to ``tolerance``; ``iterations`` only guards against non-convergence. With at least
    ``blocks_from`` pairs, a model of up to a few hundred weights is fitted on blocks using Newton's method.
    """

    c: float = 1.0
    iterations: int = 5000
    tolerance: float = 1e-6
    blocks_from: int = _LARGE_PAIR_COUNT

    model_class: ClassVar = LogisticRegressionModel
    needs_scaling: ClassVar[bool] = True

    def columns(self, features: PairFeatures) -> tuple[list[str], dict[str, int]]:
        feature_set = features.feature_set
        nominal = CALENDAR_CARDINALITIES | {
            "category_id_code": features.vocabulary.size("category_id") + 1
        }
        return [*feature_set.measures, *feature_set.shares], (
            nominal if feature_set.indicators else {}
        )

    def wants_blocks(
        self, numeric: Sequence[str], nominal: dict[str, int], num_pairs: int
    ) -> bool:
        return (
            num_pairs >= self.blocks_from
            and len(numeric) + sum(nominal.values()) < MAX_WEIGHTS
        )

    def fit_blocks(
        self,
        pairs: Pairs,
        numeric: Sequence[str],
        nominal: dict[str, int],
        num_pairs: int,
    ) -> LinearModel:
        return NewtonSolver(self.c, self.iterations, self.tolerance).fit(
            pairs, numeric, nominal
        )

    def vectorise(self, pairs: DataFrame, features: PairFeatures) -> DataFrame:
        feature_set = features.feature_set
        columns = [
            *feature_set.measures,
            *feature_set.shares,
            *feature_set.indicator_vectors,
        ]
        assembled = VectorAssembler(inputCols=columns, outputCol="features").transform(
            pairs
        )
        # Clear the assembler's per-slot name metadata, which would otherwise be serialised with every task.
        return assembled.withMetadata("features", {})

    def fit(self, examples: DataFrame, num_pairs: int) -> LogisticRegressionModel:
        model = LogisticRegression(
            family="binomial",
            regParam=1 / (self.c * num_pairs),
            standardization=False,
            maxIter=self.iterations,
            tol=self.tolerance,
        ).fit(examples)
        if model.summary.totalIterations >= self.iterations:
            logging.getLogger(__name__).warning(
                "The logistic fit has not converged in %d iterations", self.iterations
            )
        # Drop the summary: it references the session, which cannot be serialised to tasks with the model.
        model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
        return model


LEARNERS_BY_NAME = {
    learner.__name__: learner for learner in (BoostedTrees, Logistic, TableLogistic)
}
BLOCK_MODELS_BY_NAME = {model.__name__: model for model in (TreeEnsemble, LinearModel)}

"""Score document quality with kernel ridge regression over document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-width linear
model. Each partition computes partial normal equations and Spark sums them, so training reads every
labelled row but collects only one small matrix to the driver. Scores are then calibrated to probabilities
by isotonic regression on the leave-one-out predictions, which have a closed form for ridge regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.llm.arrays import build_list_array
from atrium.llm.columns import text_or_empty
from atrium.llm.isotonic import fit_isotonic_regression
from atrium.llm.quality.statistics import STATISTIC_NAMES, compute_text_statistics
from atrium.llm.sieve import prefilter_by_keys
from atrium.operators.joins import lookup
from atrium.sources.scratch import stage

_ROW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class KernelRidgeSettings:
    """Training hyperparameters. The kernel ``bandwidth`` is measured in standard deviations of the statistics."""

    n_features: int = 384
    bandwidth: float = 4.0
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features: cosines of random projections whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, settings: KernelRidgeSettings
    ) -> FourierFeatures:
        """Sample a random feature map for statistics with the given standard deviations."""
        rng = np.random.default_rng(settings.seed)
        frequencies = rng.normal(size=(len(stddevs), settings.n_features)) / (
            settings.bandwidth * stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, settings.n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


def _to_matrix(list_array: pa.Array, width: int = len(STATISTIC_NAMES)) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    return build_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            rows = batch.slice(start, _ROW_BATCH_SIZE)
            yield feature_map(_to_matrix(rows["statistics"])), rows["label"].to_numpy()


def _compute_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures, label_mean: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'(y - label_mean)`` over all examples. Each equation is summed by its own reducer."""
    width = len(feature_map.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            features.T @ np.column_stack((features, labels - label_mean))
            for features, labels in _iter_feature_batches(batches, feature_map)
        )
        total = sum(terms, np.zeros((width, width + 1)))
        if total.any():
            yield pa.record_batch(
                {"equation": np.arange(width), "terms": _lists(total)}
            )

    def sum_equation(partial_sums: pa.Table) -> pa.Table:
        total = _to_matrix(partial_sums["terms"].combine_chunks(), width + 1).sum(
            axis=0, keepdims=True
        )
        return pa.table(
            {"equation": partial_sums["equation"][:1], "terms": _lists(total)}
        )

    schema = "equation LONG, terms ARRAY<DOUBLE>"
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    partial_sums_df = train_df.coalesce(parallelism).mapInArrow(sum_partition, schema)
    equations = (
        partial_sums_df.groupBy("equation")
        .applyInArrow(sum_equation, schema)
        .toArrow()
        .sort_by("equation")
    )
    augmented_matrix = _to_matrix(equations["terms"].combine_chunks(), width + 1)
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a text is high quality from its statistics."""

    features: FourierFeatures
    weights: np.ndarray
    mean: float
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each row of statistics."""
        return np.interp(
            self.mean + self.features(statistics) @ self.weights,
            self.knots,
            self.probabilities,
        )

    def score_statistics(self, statistics: Column | str) -> Column:
        """Score a column of precomputed statistics."""
        return F.arrow_udf(
            lambda list_array: pa.array(self.probability(_to_matrix(list_array))),
            "double",
        )(statistics)

    def score_text(self, column: str = "text") -> Column:
        """Score a text column, treating null text as empty."""
        score_udf = F.arrow_udf(
            lambda texts: pa.array(self.probability(compute_text_statistics(texts))),
            "double",
        )
        return score_udf(text_or_empty(column))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    settings: KernelRidgeSettings = KernelRidgeSettings(),
) -> QualityModel:
    """Train on :func:`compute_document_statistics` output and ``(doc_id, quality)`` labels (1 is good, 0 is bad).

    Null labels and IDs are dropped, and multiple labels for an ID are averaged. If no document is labelled,
    every score is 0.5. If only one class is present, every score equals that class's label.
    """
    avg_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    train_df = stage(
        lookup(statistics, avg_labels_df, "doc_id", "inner").select(
            "statistics", "label"
        )
    )
    stddev_cols = [
        F.stddev_pop(F.col("statistics")[index])
        for index in range(len(STATISTIC_NAMES))
    ]
    label_mean, *stddevs = train_df.select(F.avg("label"), *stddev_cols).first()
    feature_map = FourierFeatures.draw(
        np.array([max(stddev or 0, 0.05) for stddev in stddevs]), settings
    )
    if label_mean is None:
        return QualityModel(
            feature_map,
            np.zeros(settings.n_features),
            0.5,
            np.array([0.5]),
            np.array([0.5]),
        )

    gram, moments = _compute_normal_equations(train_df, feature_map, label_mean)
    inverse = np.linalg.inv(gram + settings.penalty * np.eye(settings.n_features))
    weights = inverse @ moments

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, label in _iter_feature_batches(batches, feature_map):
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            score = (label_mean + features @ weights - leverage * label) / (
                1 - leverage
            )
            yield pa.record_batch({"score": score, "label": label})

    steps = fit_isotonic_regression(
        train_df.mapInArrow(score_leave_one_out, "score DOUBLE, label DOUBLE"),
        -0.5,
        1.5,
    )
    knots = np.array([(step.low, step.high) for step in steps]).ravel()
    return QualityModel(
        feature_map,
        weights,
        label_mean,
        knots,
        np.repeat([step.probability for step in steps], 2),
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, statistics)`` for every row, materialized to avoid recomputation."""

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "statistics": _lists(compute_text_statistics(batch["text"])),
                }
            )

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty())
    return stage(
        texts.mapInArrow(
            compute_batch_statistics, "doc_id LONG, statistics ARRAY<DOUBLE>"
        )
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: KernelRidgeSettings = KernelRidgeSettings(),
) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, using a model trained on the labelled rows.

    Scores depend only on the text, which is never truncated; null text is treated as empty. Null and duplicate
    IDs pass through, and other columns are ignored. See :func:`fit_quality_model` for label edge cases.
    Empty input gives empty output.
    """
    statistics = compute_document_statistics(docs)
    model = fit_quality_model(statistics, labels, settings)
    return statistics.select(
        "doc_id", model.score_statistics("statistics").alias("score")
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``threshold``, unchanged.

    Training computes statistics only for labelled texts. All rows are then scored in place, so no text is shuffled.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    labelled_df = prefilter_by_keys(
        docs.select(doc_id, "text"), labels.select(doc_id), "doc_id"
    )
    return docs.filter(
        fit_quality_model(compute_document_statistics(labelled_df), labels).score_text()
        >= threshold
    )

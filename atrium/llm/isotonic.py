"""Isotonic regression for calibrating raw scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IsotonicStep:
    """A range of raw scores that map to the same probability."""

    low: float
    high: float
    positives: float
    examples: int

    @property
    def probability(self) -> float:
        """The fraction of examples in this range that are positive."""
        return self.positives / self.examples


def fit_isotonic_regression(
    scored_df: DataFrame, min_score: float, max_score: float, bins: int = 2000
) -> list[IsotonicStep]:
    """Fit strictly increasing steps to all ``(score, label)`` rows with the pool adjacent violators algorithm.

    Spark first aggregates the rows into equal-width bins from ``min_score`` to ``max_score``, clamping
    out-of-range scores, so the data collected to the driver does not grow with the row count.
    """
    bin_width = (max_score - min_score) / bins
    bin_col = F.round(
        (F.least(F.greatest("score", F.lit(min_score)), F.lit(max_score)) - min_score)
        / bin_width
    ).alias("bin")
    steps: list[IsotonicStep] = []
    for bin_index, positives, examples in sorted(
        scored_df.groupBy(bin_col).agg(F.sum("label"), F.count("*")).collect()
    ):
        step = IsotonicStep(
            min_score + bin_index * bin_width,
            min_score + bin_index * bin_width,
            positives,
            examples,
        )
        while steps and steps[-1].probability >= step.probability:
            previous = steps.pop()
            step = IsotonicStep(
                previous.low,
                step.high,
                previous.positives + step.positives,
                previous.examples + step.examples,
            )
        steps.append(step)
    return steps

"""Feature crosses of an access point and the candidate shop, with one weight per category.

The cardinality is far too high for a single-machine model, so the weights are stored in a table. Each weight
multiplies the ranker's odds for a pair, like the weight of an indicator feature in a logistic model. It is
fitted as the ratio of the category's observed positive pairs to the number the ranker expected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.operators.joins import SizedTable, lookup
from atrium.sources.writers import write_table


@dataclass(frozen=True)
class CrossWeights:
    """One ``weight`` lookup table per access-point column, keyed by that column and ``shop_id``."""

    tables: dict[str, SizedTable] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, scored: DataFrame, columns: Sequence[str], smoothing: float = 0.02
    ) -> CrossWeights:
        """Fit the crosses sequentially on labelled pairs; ``smoothing`` shrinks rare categories' weights towards 1."""
        weight = F.expr(
            f"(sum(label) + {smoothing}D) / (sum(score) + {smoothing}D) AS weight"
        )
        fitted = cls()
        for name in columns:
            table = SizedTable.of(
                fitted.apply(scored).groupBy(name, "shop_id").agg(weight)
            )
            fitted = cls(fitted.tables | {name: table})
        return fitted

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> CrossWeights:
        """Load the saved weights for the given columns."""
        return cls(
            {
                name: SizedTable.of(spark.read.parquet(f"{path}/{name}"))
                for name in columns
            }
        )

    def save(self, path: str) -> None:
        """Write one table per cross."""
        for name, weights in self.tables.items():
            write_table(weights.table, f"{path}/{name}")

    def apply(self, scored: DataFrame) -> DataFrame:
        """Apply the weights to each pair's ``score``. Categories unseen in training leave the score unchanged."""
        adjusted_score = F.expr(
            "coalesce(score * weight / (1 - score + score * weight), score)"
        )
        for name, weights in self.tables.items():
            scored = (
                lookup(scored, weights, [name, "shop_id"])
                .withColumn("score", adjusted_score)
                .drop("weight")
            )
        return scored

"""Min-max scaling using feature ranges fitted on the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.sources.readers import create_small_df

_SCHEMA = "feature STRING, low DOUBLE, high DOUBLE"


@dataclass(frozen=True)
class FeatureRanges:
    """The minimum and maximum training value of each feature; both are None for empty training data."""

    bounds: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureRanges:
        """Compute the minimum and maximum of the given columns in one pass."""
        if not features:
            return cls({})
        min_max = df.selectExpr(
            *(f"(double(min({name})), double(max({name})))" for name in features)
        )
        return cls({name: tuple(pair) for name, pair in zip(features, min_max.first())})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureRanges:
        """Load saved ranges from Parquet."""
        rows = spark.read.schema(_SCHEMA).parquet(path).collect()
        return cls({feature: (low, high) for feature, low, high in rows})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row of ``feature``, ``low`` and ``high`` per feature, overwriting existing output."""
        rows = [(name, low, high) for name, (low, high) in self.bounds.items()]
        create_small_df(spark, rows, _SCHEMA).coalesce(1).write.parquet(
            path, mode="overwrite"
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Map each training range to [0, 1], without clipping; a constant feature becomes 0."""
        return df.withColumns(
            {
                name: F.expr(
                    "0D"
                    if low == high
                    else f"({name} - {low!r}D) / ({high!r}D - {low!r}D)"
                )
                for name, (low, high) in self.bounds.items()
            }
        )

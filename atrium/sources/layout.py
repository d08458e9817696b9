"""Checkpoints that preserve partitioning across jobs, so iterative algorithms avoid a shuffle on each iteration.

Spark loses a checkpoint's output partitioning when it comes from an adaptive (AQE) plan. A layout therefore uses
a separate session with AQE disabled, and callers must mitigate key skew beforehand. Co-partitioned DataFrames
can then be joined, grouped and windowed without a shuffle on any columns that include the partition key.
Checkpoints are written to shared storage, so losing an executor only requires a retry.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from atrium.sources import files
from atrium.sources.scratch import checkpoint, new_scratch_path

_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.unionOutputPartitioning": "true",
    # Iterative jobs plan the same query hundreds of times, and these two features dominate planning time.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}
# By default, Parquet buffers 100 rows before checking their size, and readers decode a whole row group at once.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 2**24,
}


def _transfer_to_session(
    df: DataFrame,
    target_session: SparkSession,
    options: Mapping[str, int] | None = None,
) -> DataFrame:
    path = new_scratch_path(target_session, "stage")
    df.write.options(**(options or {})).parquet(path)
    return target_session.read.schema(df.schema).parquet(path)


class Checkpoints:
    """Context manager that tracks an iterative job's checkpoints in shared storage and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._kept: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard(*self._kept)

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame to truncate its lineage, preserving its partitioning and sort order."""
        checkpointed_df = checkpoint(df)
        self._kept[checkpointed_df] = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete the checkpoint files of DataFrames returned by :meth:`keep`."""
        for df in dfs:
            files.delete(self.spark, self._kept.pop(df))


class PartitionLayout(Checkpoints):
    """Context manager for checkpoints that share a fixed partition count. Deletes them on exit."""

    def __init__(
        self,
        spark: SparkSession,
        num_partitions: int,
        settings: Mapping[str, str] | None = None,
    ):
        super().__init__(spark.newSession())
        self._outside = spark
        self.partitions = max(2, num_partitions)
        initial_conf = self.spark.conf.getAll
        parent_overrides = {
            key: value
            for key, value in spark.conf.getAll.items()
            if initial_conf.get(key) != value
        }
        inherited_conf = {
            key: value
            for key, value in parent_overrides.items()
            if spark.conf.isModifiable(key)
        }
        layout_conf = {
            "spark.sql.shuffle.partitions": str(self.partitions),
            **_STATIC_PLAN_CONF,
            **(settings or {}),
        }
        for key, value in (inherited_conf | layout_conf).items():
            self.spark.conf.set(key, value)

    def adopt(self, df: DataFrame, large_rows: bool = False) -> DataFrame:
        """Materialize a DataFrame in the parent session and load it into the layout's session."""
        return _transfer_to_session(
            df, self.spark, _LARGE_ROW_PARQUET_OPTIONS if large_rows else None
        )

    def release(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame and load it into the parent session, where it outlives the layout."""
        return _transfer_to_session(df, self._outside)

    def deal(self, df: DataFrame, key: str) -> DataFrame:
        """Hash-partition a DataFrame by ``key`` using the layout's partition count."""
        return df.repartition(self.partitions, key)

    def keep_observing(
        self, df: DataFrame, *agg_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint with :meth:`keep` and collect named SQL aggregates in the same pass."""
        observation = Observation()
        return (
            self.keep(df.observe(observation, *map(F.expr, agg_exprs))),
            observation.get,
        )

    def keep_measured(self, df: DataFrame) -> DataFrame:
        """Checkpoint with accurate size statistics. The optimizer's estimate otherwise squares with each join in a loop."""
        cached_df = df.persist()
        try:
            return self.keep(cached_df)
        finally:
            cached_df.unpersist()

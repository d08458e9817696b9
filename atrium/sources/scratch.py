"""Shared scratch storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from atrium.session import is_local

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name a shared one.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            if shared_dir is None and not is_local(spark):
                raise ValueError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="atrium-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, preserving its partitions."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, by default at a new scratch path, and read it back.

    This is slower than :func:`checkpoint`, but allows column pruning and gives the planner the actual
    size, whereas a checkpoint keeps a size estimate that compounds with each iteration of a loop.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

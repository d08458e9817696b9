"""Spark session configuration and helpers for sizing jobs to the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_COMMON_CONF = {
    # Without this, AQE skips skew join optimization whenever it would introduce an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid another shuffle when both sides are already co-partitioned by one of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Limit the Arrow batch size: each batch is copied off-heap several times when sent to a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}

# Wi-Fi scans are CPU-intensive relative to their size, so split even small inputs into multiple partitions.
_LOCAL_CONF = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

_NARROW_ROWS_PER_TASK = 500_000
# Each Wi-Fi scan explodes into about ten narrow rows.
_SCANS_PER_TASK = _NARROW_ROWS_PER_TASK // 10

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("atrium").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the default SQL settings that the jobs rely on, without overriding user-set values."""
    settings = dict(_COMMON_CONF)
    if is_local(spark):
        settings |= _LOCAL_CONF
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism, so all cores are used."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Estimate the task count for ``num_rows`` narrow rows. More tasks would only produce more small files."""
    return max(
        spark.sparkContext.defaultParallelism, -(-num_rows // _NARROW_ROWS_PER_TASK)
    )


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; it is negative where broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings for actions run inside the ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scale_shuffle_partitions(
    spark: SparkSession, num_scans: int
) -> AbstractContextManager[None]:
    """Temporarily increase shuffle partitions, if needed, so each partition of Wi-Fi scans fits in memory."""
    num_tasks = num_scans // _SCANS_PER_TASK
    overrides = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return overriding(spark, overrides if num_tasks > get_parallelism(spark) else {})


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)

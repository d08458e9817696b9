"""Writers for job output. Each overwrites any existing output at the same path."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.session import get_parallelism

MALL_BUCKETS = 32

_log = logging.getLogger(__name__)


def write_table(
    df: DataFrame, path: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Write Parquet, optionally partitioned by the given columns, and return the stored table."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header row per partition, preserving whitespace."""
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write ``row_id,shop_id`` as CSV with a header row."""
    write_csv(predictions.select("row_id", "shop_id"), path)


def write_report(metrics: DataFrame, path: str) -> None:
    """Write a small summary as JSON Lines and log it."""
    metrics.write.json(path, mode="overwrite")
    if _log.isEnabledFor(logging.INFO):
        for line in metrics.sparkSession.read.text(path).toLocalIterator():
            _log.info("%s: %s", path.rsplit("/", 1)[-1], line.value)


def mall_bucket(mall_id: Column | str = "mall_id") -> Column:
    """Return a mall's hash bucket, in the range ``[0, MALL_BUCKETS)``."""
    return F.pmod(F.xxhash64(mall_id), F.lit(MALL_BUCKETS)).cast("int")


def write_by_mall(
    reports: DataFrame,
    path: str,
    *extra_partition_columns: str,
    columns: Sequence[Column | str] | None = None,
    unpack: str | None = None,
) -> DataFrame:
    """Write Parquet partitioned so that :func:`read_mall` can read one mall without a full scan.

    The number of malls grows with the data, so they do not get a partition each. They are hashed into a
    fixed number of buckets and sorted within each file, so that reads can skip row groups. Rows are
    range-partitioned by mall and ``row_id`` to balance tasks, and ``columns`` are evaluated after that shuffle.
    The array column ``unpack`` is also exploded after it, to one row per struct, or a row of nulls if it has none.
    """
    partition_columns = [*extra_partition_columns, "mall_bucket"]
    bucketed_df = reports.withColumn("mall_bucket", mall_bucket())
    repartitioned_df = bucketed_df.repartitionByRange(
        get_parallelism(reports.sparkSession), *partition_columns, "mall_id", "row_id"
    )
    if unpack:
        repartitioned_df = repartitioned_df.select("*", F.inline_outer(unpack)).drop(
            unpack
        )
    columns = columns or repartitioned_df.drop("mall_bucket").columns
    sorted_df = repartitioned_df.sortWithinPartitions(
        *partition_columns, "mall_id"
    ).select(*columns, "mall_bucket")
    return write_table(sorted_df, path, partition_columns).drop("mall_bucket")


def read_mall(spark: SparkSession, path: str, mall_id: str) -> DataFrame:
    """Read one mall's rows from a table written by :func:`write_by_mall`."""
    mall_literal = F.lit(mall_id)
    mall_filter = (F.col("mall_bucket") == mall_bucket(mall_literal)) & (
        F.col("mall_id") == mall_literal
    )
    return spark.read.parquet(path).filter(mall_filter).drop("mall_bucket")

"""Input and output path helpers for the named queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from atrium.sources.deliveries import read_lines
from atrium.sources.readers import resolve_table_path
from atrium.sources.scratch import new_scratch_path


def read_raw_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the raw delivered lines of ``table`` from ``data_dir``."""
    return read_lines(spark, resolve_table_path(spark, data_dir, table))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given; otherwise log and return a new path in shared scratch storage."""
    if output_dir is None:
        output_dir = new_scratch_path(spark, "output")
        logging.getLogger(__name__).warning(
            "No output folder was given, so this job writes to %s", output_dir
        )
    return output_dir

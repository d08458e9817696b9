"""Ingestion jobs that parse delivered files and quarantine invalid rows."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from atrium.operators import readings
from atrium.operators.validation import filter_invalid_rows, require_no_rejects
from atrium.session import run_concurrently
from atrium.sources.deliveries import Layout, broken_lines, parse_lines, records
from atrium.sources.inputs import Inputs
from atrium.sources.scratch import checkpoint
from atrium.sources.writers import write_table


def ingest_files(lines: DataFrame, layout: Layout, output_dir: str) -> DataFrame:
    """Parse raw lines into typed ``records``, write malformed ones to ``quarantine`` and return each line's outcome."""
    parsed = checkpoint(parse_lines(lines, layout))
    run_concurrently(
        lines.sparkSession,
        partial(write_table, records(parsed), f"{output_dir}/records"),
        partial(write_table, broken_lines(parsed), f"{output_dir}/quarantine"),
    )
    return parsed.drop("line")


def quarantine(
    inputs: Inputs, output_dir: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Write each input's invalid rows, with all their columns and their ``fault``, under ``quarantine``.

    In ``strict`` mode, any invalid row fails the job after the write. Returns the quarantined rows by table name.
    """
    validated = inputs.checked()
    write_tasks = [
        partial(write_table, filter_invalid_rows(df), f"{output_dir}/quarantine/{name}")
        for name, df in validated.items()
    ]
    rejects = dict(zip(validated, run_concurrently(inputs.spark, *write_tasks)))
    if strict:
        for name, invalid_df in rejects.items():
            require_no_rejects(invalid_df, name)
    return rejects


def clean_inputs(inputs: Inputs, output_dir: str, strict: bool = False) -> DataFrame:
    """Write valid input rows under ``clean`` and invalid rows under ``quarantine``.

    Returns the union of all invalid rows, tagged with a ``source`` of ``shop``, ``visit`` or ``request``.
    """
    rejects = quarantine(inputs, output_dir, strict)
    write_tasks = [
        partial(
            write_table,
            df.filter("fault IS NULL").drop("fault"),
            f"{output_dir}/clean/{name}",
        )
        for name, df in inputs.checked().items()
    ]
    run_concurrently(inputs.spark, *write_tasks)
    tagged_rejects = (
        invalid_df.selectExpr(f"'{name.removesuffix('s')}' AS source", "*")
        for name, invalid_df in rejects.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_rejects
    )


def unpack_scans(
    reports: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Explode scans into readings, after writing null scans and malformed readings to ``quarantine``.

    In ``strict`` mode, any quarantined row fails the job.
    """
    rejects = write_table(
        readings.find_malformed_readings(reports), f"{output_dir}/quarantine"
    )
    if strict:
        require_no_rejects(rejects, "scans")
    return readings.explode_scan_readings(reports)

"""Readers for the input tables, which may be Parquet or CSV with a header row."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from atrium.session import prepare
from atrium.sources import files, schemas

# The header must match the schema, and a line with the wrong number of fields fails the job.
# Inputs that may contain malformed lines go through ``atrium.plans.ingest`` first, which quarantines them.
_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "escape": '"',
}


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path points to CSV files, plain or compressed, or a directory of them."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.endswith(".parquet"):
        return False
    return ".csv" in name or files.glob_exists(spark, f"{path}/*.csv*")


def load(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    as_csv: bool,
) -> DataFrame:
    """Load files with an explicit schema, without schema inference.

    In CSV, a non-numeric coordinate or price becomes null, so it affects only its row instead of failing the job.
    """
    if not as_csv:
        return reader.schema(schema).parquet(path)
    double_columns = [field.name for field in schema if field.dataType == DoubleType()]
    raw_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in double_columns else f
            for f in schema
        ]
    )
    raw_df = reader.schema(raw_schema).options(**_CSV_OPTIONS).csv(path)
    return raw_df.withColumns(
        {name: F.col(name).try_cast("double") for name in double_columns}
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table from Parquet or from CSV with a header row."""
    return load(prepare(spark).read, path, schema, is_csv(spark, path))


def read_shops(spark: SparkSession, path: str) -> DataFrame:
    """Read the shops table."""
    return read_table(spark, path, schemas.SHOPS)


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read visits: phone reports labelled with a shop."""
    return read_table(spark, path, schemas.VISITS)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read requests: phone reports whose shop is to be predicted."""
    return read_table(spark, path, schemas.REQUESTS)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows computed on the driver, such as model weights."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``: ``name.parquet``, unless only ``name.csv`` exists."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    return (
        csv_path
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
        else parquet_path
    )

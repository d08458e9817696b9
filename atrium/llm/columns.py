"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

import operator
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.session import overriding

WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` aliased as ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def text_hash() -> Column:
    """Return a 16-bit hash of ``text``, used to distinguish rows that share an id."""
    return F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(2**16)).cast("int")


def row_key() -> Column:
    """Return a null-safe composite join key made of ``doc_id`` and a hash of the text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tag")
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise inline the expression into every lambda that uses it, and re-evaluate it
    for each element of the lambda's array.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array of counts in O(n log n), doubling the offset at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int")),
            items,
            scan_step,
        )

    return bind_once(values.cast("array<bigint>"), scan)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files after each action. Intended for steps whose results are staged."""
    return overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )

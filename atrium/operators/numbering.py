"""Global row indices and running totals, without a single-partition window.

Rows are range-partitioned and sorted, then checkpointed to fix the partition boundaries. Each
partition is processed independently and offset by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.operators.joins import lookup
from atrium.session import get_parallelism
from atrium.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]

# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_PARTITION_ROW_INDEX_SQL = f"(monotonically_increasing_id() & {2**33 - 1})"


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    partitioned = df.repartitionByRange(
        get_parallelism(df.sparkSession), *order
    ).sortWithinPartitions(*order)
    return checkpoint(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"{_PARTITION_ROW_INDEX_SQL} AS _place",
        )
    )


def _build_partition_offset_sql(partitioned: DataFrame, value_sql: str) -> str:
    """Build SQL for the sum of ``value_sql`` over all preceding partitions; collects one total per partition."""
    totals = dict(
        partitioned.groupBy("_range").agg(F.expr(f"sum({value_sql})")).collect()
    )
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"


def with_row_index(
    df: DataFrame, order: SortOrder, output_col: str, copies: bool = False
) -> DataFrame:
    """Add a 0-based row index, sorted by ``order``.

    Set ``copies`` if the input may contain duplicate rows. Duplicates then get consecutive indices
    and can span multiple partitions, so any number of them can be handled without skew.
    """
    columns = df.columns
    if copies:
        # Sort first so that the tie-breakers are deterministic across task retries.
        df = df.sortWithinPartitions(*order).withColumn(
            "_copy", F.monotonically_increasing_id()
        )
        order = [*order, "_copy"]
    partitioned = _range_partition(df, order)
    return partitioned.selectExpr(
        *columns,
        f"{_build_partition_offset_sql(partitioned, '1')} + _place AS {output_col}",
    )


def with_group_row_index(
    df: DataFrame, group_col: str, order: SortOrder, output_col: str, size_col: str
) -> DataFrame:
    """Add each row's 0-based index within its group, and the group size. Rows are assumed to be distinct."""
    indexed = with_row_index(df, [group_col, *order], "_overall")
    group_stats = indexed.groupBy(group_col).agg(
        F.expr("min(_overall) AS _first"), F.expr(f"count(*) AS {size_col}")
    )
    return lookup(indexed, group_stats, group_col, "inner").selectExpr(
        *df.columns, f"_overall - _first AS {output_col}", size_col
    )


def with_running_total(
    df: DataFrame, order: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the running total of an integer column, sorted by ``order`` and including the current row."""
    partitioned = _range_partition(df, order)
    partition_sum_sql = f"sum({value_col}) OVER (PARTITION BY _range ORDER BY _place)"
    return partitioned.selectExpr(
        *df.columns,
        f"{_build_partition_offset_sql(partitioned, value_col)} + {partition_sum_sql} AS {output_col}",
    )


def split_with_flag_index(
    df: DataFrame, order: SortOrder, flag_col: str, output_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split into flagged and unflagged rows, adding the count of flagged rows that precede each in ``order``."""
    partitioned = _range_partition(df, order)
    offset_sql = _build_partition_offset_sql(partitioned, f"int({flag_col})")
    # After the filter, the partition row index counts only rows with the same flag value.
    return (
        partitioned.filter(flag_col).selectExpr(
            *df.columns, f"{offset_sql} + {_PARTITION_ROW_INDEX_SQL} AS {output_col}"
        ),
        partitioned.filter(f"NOT {flag_col}").selectExpr(
            *df.columns,
            f"{offset_sql} + _place - {_PARTITION_ROW_INDEX_SQL} AS {output_col}",
        ),
    )


def with_unique_id(df: DataFrame, output_col: str = "row_id") -> DataFrame:
    """Add unique ids in no particular order, checkpointed so that they are stable across retries."""
    return checkpoint(df.withColumn(output_col, F.monotonically_increasing_id()))

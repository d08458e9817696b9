"""Equi-joins that handle skewed join keys.

Spark's size estimates are unreliable after a join or an explode, so the smaller side is staged to
scratch storage and measured. It is broadcast if it fits the threshold, and shuffled otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from atrium.session import broadcast_limit, get_parallelism
from atrium.sources.scratch import checkpoint, stage

SALT_BUCKET_COL = "_lane"

_SKEW_SALT_COL = "_scatter"
_ROWS_PER_TASK = 25_000
_BUCKETS_PER_TASK = 32
_MAX_HOT_KEYS = 1_000_000
# Each key's rows are hashed to buckets in splits; several splits per bucket even out bucket sizes.
_SPLITS_PER_BUCKET = 4
_ROWS_PER_BATCH = 50_000


def _is_fixed_width_struct(data_type: DataType) -> bool:
    fixed_width_types = NumericType | BooleanType
    return isinstance(data_type, StructType) and all(
        isinstance(field.dataType, fixed_width_types) for field in data_type
    )


def _estimate_decoded_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as an 8-byte slot plus its payload."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_decoded_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(0),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_decoded_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        payload_bytes = key_bytes + _estimate_decoded_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = 8 * F.array_size(value).cast("long")
    elif isinstance(data_type, ArrayType) and _is_fixed_width_struct(
        data_type.elementType
    ):
        payload_bytes = (
            8 * (1 + len(data_type.elementType)) * F.array_size(value).cast("long")
        )
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_decoded_bytes(x, data_type.elementType),
        )
    else:
        return F.lit(8)
    return 8 + F.coalesce(payload_bytes, F.lit(0)).cast("long")


@dataclass(frozen=True)
class SizedTable:
    """A materialised table with its row count and estimated decoded size in bytes."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame | SizedTable) -> SizedTable:
        """Stage and measure a table in one pass; a ``SizedTable`` is returned unchanged."""
        if isinstance(table, SizedTable):
            return table
        row_bytes = sum(
            (
                _estimate_decoded_bytes(table[f"`{field.name}`"], field.dataType)
                for field in table.schema
            ),
            F.lit(8),
        )
        observation = Observation()
        staged = stage(
            table.observe(
                observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
            )
        )
        return cls(staged, observation.get["rows"], observation.get["bytes"] or 0)

    def renamed(self, column_mapping: dict[str, str]) -> SizedTable:
        """Return a copy with the given columns renamed."""
        return replace(self, table=self.table.withColumnsRenamed(column_mapping))

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.n_bytes <= broadcast_limit(self.table.sparkSession)


def lookup(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    on: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup table that has few rows per join key.

    Above the broadcast threshold, adaptive query execution (AQE) splits hot keys across tasks. This
    requires both sides to come directly from a shuffle, which staging ensures even for an aggregate.
    """
    sized_table = SizedTable.of(table)
    hinted_table = sized_table.table.hint(
        "broadcast" if sized_table.is_small else "merge"
    )
    return rows.join(hinted_table, on if isinstance(on, str) else list(on), how)


def left_join_skipping_key(
    rows: DataFrame, table: DataFrame, on: Sequence[str], skipped_values: Sequence[str]
) -> DataFrame:
    """Left join, leaving rows whose last join key is in ``skipped_values`` unmatched.

    Those rows are salted to avoid skew if the join shuffles. Use this for sentinel values that
    appear in most rows and that the caller resolves without a join.
    """
    atomic_columns = (
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    left_salt = F.when(
        F.col(on[-1]).isin(list(skipped_values)), F.hash(*atomic_columns).bitwiseOR(1)
    ).otherwise(0)
    # Avoid a literal here: Spark would optimise it into a filter instead of a join key.
    right_salt = F.isnull(on[-1]).cast("int")
    joined = rows.withColumn(_SKEW_SALT_COL, left_salt).join(
        table.withColumn(_SKEW_SALT_COL, right_salt), [*on, _SKEW_SALT_COL], "left"
    )
    return joined.drop(_SKEW_SALT_COL)


def fan_out_join(
    rows: DataFrame,
    right: DataFrame | SizedTable,
    key: str,
    *extra_keys: str,
    row_id: str = "row_id",
) -> DataFrame:
    """Inner join each row to its many matches, distributing the output evenly across tasks.

    AQE sizes tasks by a join's input, but this join's output is about 100 times larger, so the rows
    are repartitioned first. All pairs for an input row stay in one partition, so grouping or ranking
    them by :func:`get_fan_out_group_keys` needs no shuffle.
    """
    sized_right = SizedTable.of(right)
    if not sized_right.is_small:
        return _salted_join(
            checkpoint(rows), sized_right.table, key, extra_keys, row_id
        )
    repartitioned = rows.repartition(
        get_parallelism(rows.sparkSession), row_id
    ).sortWithinPartitions(row_id)
    return lookup(repartitioned, sized_right, [key, *extra_keys], "inner")


def get_fan_out_group_keys(pairs: DataFrame, row_id: str = "row_id") -> list[str]:
    """Return the columns that group the output of :func:`fan_out_join` by input row."""
    return [row_id, SALT_BUCKET_COL] if SALT_BUCKET_COL in pairs.columns else [row_id]


def _salted_join(
    rows: DataFrame, right: DataFrame, key: str, extra_keys: Sequence[str], row_id: str
) -> DataFrame:
    salted_rows, replicated_right = salt_and_copartition(
        rows, right, key, row_id, _BUCKETS_PER_TASK
    )
    return salted_rows.join(
        replicated_right.hint("merge"), [SALT_BUCKET_COL, *extra_keys]
    )


def salt_and_copartition(
    rows: DataFrame,
    right: DataFrame,
    key: str,
    row_id: str = "row_id",
    buckets_per_task: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Salt each key into buckets in proportion to its row count, replicating its ``right`` rows to each.

    Both sides are returned partitioned by ``SALT_BUCKET_COL``, which replaces the key on the right side.
    Downstream joins and aggregations whose keys include it need no shuffle. ``rows`` is read three times.
    """
    total_rows = rows.count()
    num_tasks = max(
        get_parallelism(rows.sparkSession), math.ceil(total_rows / _ROWS_PER_TASK)
    )
    rows_per_bucket = max(
        1, math.ceil(total_rows / min(num_tasks * buckets_per_task, _MAX_HOT_KEYS))
    )
    bucket_counts = rows.groupBy(key).agg(
        F.expr(f"ceil(count(*) / {rows_per_bucket}) AS lanes")
    )
    # Fewer than _MAX_HOT_KEYS keys can exceed rows_per_bucket, which bounds the broadcast size.
    hot_keys = F.broadcast(checkpoint(bucket_counts.where("lanes > 1")))

    def with_salt_bucket(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.join(hot_keys, key, "left")
            .selectExpr("*", f"{salt_sql} AS salt")
            .selectExpr(*df.columns, f"concat(salt, ':', {key}) AS {SALT_BUCKET_COL}")
            .repartition(num_tasks, SALT_BUCKET_COL)
        )

    salted_rows = with_salt_bucket(
        rows, f"pmod(xxhash64({row_id}), coalesce(lanes, 1))"
    )
    replicated_right = with_salt_bucket(
        right, "explode(sequence(0, coalesce(lanes, 1) - 1))"
    )
    return salted_rows, replicated_right.drop(key)


@dataclass(frozen=True)
class SaltedBuckets:
    """Both sides of a join with a ``SALT_BUCKET_COL``, for array-based joins run one bucket at a time.

    A bucket holds many small keys or a split of a large key, plus one copy of each right-side row
    (``partners``) for those keys.
    """

    rows: DataFrame
    partners: DataFrame
    tasks: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        right: DataFrame,
        key: str,
        rows_per_bucket: int,
        stored: bool = False,
    ) -> SaltedBuckets:
        """Assign about ``rows_per_bucket`` rows to each bucket by ``key`` and ``row_id``.

        ``rows`` is staged first unless ``stored`` is set.
        """
        rows = rows if stored else stage(rows)
        rows_per_split = max(1, rows_per_bucket // _SPLITS_PER_BUCKET)
        key_counts = SizedTable.of(rows.groupBy(key).agg(F.expr("count(*) AS _size")))
        total_rows = key_counts.table.agg(F.sum("_size")).first()[0] or 1
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            min(num_cores, math.ceil(total_rows / rows_per_split)),
            math.ceil(total_rows / rows_per_bucket / _SPLITS_PER_BUCKET),
        )
        if num_tasks > num_cores:
            # Round up to a multiple of the core count to avoid stragglers in stages that coalesce to one task per core.
            num_tasks = num_cores * math.ceil(num_tasks / num_cores)
        num_buckets = num_tasks * _SPLITS_PER_BUCKET
        num_splits_sql = f"ceil(_size / {rows_per_split})"

        def with_salt_bucket(df: DataFrame, salt_sql: str) -> DataFrame:
            salted = lookup(df, key_counts, key, "inner").selectExpr(
                "*", f"{salt_sql} AS _salt"
            )
            return salted.selectExpr(
                *df.columns,
                f"int(pmod(hash({key}) + _salt, {num_buckets})) AS {SALT_BUCKET_COL}",
            )

        replicated_right = with_salt_bucket(
            right, f"explode(sequence(0, least({num_splits_sql}, {num_buckets}) - 1))"
        )
        return cls(
            with_salt_bucket(rows, f"pmod(xxhash64(row_id), {num_splits_sql})"),
            replicated_right,
            num_tasks,
        )

    def apply(
        self, func: Callable[[pa.Table, pa.Table], Iterable[dict]], schema: StructType
    ) -> DataFrame:
        """Apply ``func`` to each bucket that has rows on both sides, and combine the column batches it yields."""
        schema = schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def process_bucket(rows: pa.Table, right: pa.Table) -> pa.Table:
            results = (
                func(rows.combine_chunks(), right.combine_chunks())
                if len(rows) and len(right)
                else ()
            )
            batches = [
                batch
                for result in results
                for batch in pa.table(result, arrow_schema).to_batches(_ROWS_PER_BATCH)
            ]
            return pa.Table.from_batches(batches, arrow_schema)

        # Both sides may share lineage, so re-alias their columns to avoid ambiguous references.
        sides = (df.toDF(*df.columns) for df in (self.rows, self.partners))
        grouped_rows, grouped_right = (
            df.repartitionById(self.tasks, SALT_BUCKET_COL).groupBy(SALT_BUCKET_COL)
            for df in sides
        )
        return grouped_rows.cogroup(grouped_right).applyInArrow(process_bucket, schema)

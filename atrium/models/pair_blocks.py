"""Labelled pairs packed into compact blocks, for learners that make many passes over the data.

Most features of a pair depend only on its report or only on its shop. A block dictionary-encodes them, storing each
distinct feature row once along with a row index for every pair. This takes a few bytes per pair and lets sums over
pairs be pre-aggregated by distinct row before they are computed per feature.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING, Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from atrium.operators.popularity import SHOP_COUNTS, WIFI_COUNTS

if TYPE_CHECKING:
    from atrium.models.pair_grids import PairGrids

Batches = Iterator[pa.RecordBatch]

REPORT_SIDE_FEATURES = ("longitude", "latitude", *WIFI_COUNTS, "weekday", "hour")
SHOP_SIDE_FEATURES = (
    "shop_longitude",
    "shop_latitude",
    "price",
    *SHOP_COUNTS,
    "category_id_code",
)

_SERIALISED_SCHEMA = "data BINARY"
_PAIRS_PER_BLOCK = 120_000
_MOST_SUMS_COLLECTED = 32
_WORD_BYTES = 8


@dataclass(frozen=True)
class FeatureGroup:
    """A subset of a block's features, stored as ``columns`` of ``size`` rows.

    ``index`` maps each pair to its row, or is ``None`` if there is one row per pair.
    """

    columns: dict[str, np.ndarray]
    size: int
    index: np.ndarray | None = None

    def distinct(self) -> FeatureGroup:
        """Deduplicate a group that has one row per pair, returning the distinct rows with an index into them."""
        values = list(self.columns.values())
        # Pad rows that fit in one 64-bit word to that width, as integers hash much faster than binary values.
        num_padding_cols = _WORD_BYTES // np.result_type(*values).itemsize - len(values)
        rows = np.column_stack(values + values[:1] * num_padding_cols)
        arrow_type = (
            pa.uint64()
            if num_padding_cols >= 0
            else pa.binary(rows.shape[1] * rows.itemsize)
        )
        encoded = pa.Array.from_buffers(
            arrow_type, len(rows), [None, pa.py_buffer(rows)]
        ).dictionary_encode()
        index = encoded.indices.to_numpy()
        distinct_indices = np.empty(len(encoded.dictionary), np.intp)
        distinct_indices[index] = np.arange(len(rows))
        columns = {
            name: column[distinct_indices] for name, column in self.columns.items()
        }
        return FeatureGroup(
            columns,
            len(distinct_indices),
            index.astype(np.min_scalar_type(len(distinct_indices))),
        )

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Expand per-row values to per-pair values."""
        return row_values if self.index is None else row_values.take(self.index)

    def gather(self, pair_values: np.ndarray) -> np.ndarray:
        """Sum per-pair values by row."""
        return (
            pair_values
            if self.index is None
            else np.bincount(self.index, pair_values, self.size)
        )


@dataclass(frozen=True)
class PairBlock:
    """A block of labelled pairs. ``sides`` holds the report, shop and pair feature groups, in that order.

    ``geometry`` holds the report and shop coordinates as complex numbers, followed by the minimum and the span of
    the range used to scale distances.
    """

    labels: np.ndarray
    sides: tuple[FeatureGroup, FeatureGroup, FeatureGroup]
    margins: np.ndarray | None = None
    geometry: tuple[np.ndarray, np.ndarray, float, float] | None = None

    def distances(self) -> np.ndarray:
        """Compute each pair's ``distance`` feature (scaled squared distance) from the geometry."""
        report_coords, shop_coords, low, span = self.geometry
        deltas = self.sides[0].spread(report_coords)
        deltas -= self.sides[1].spread(shop_coords)
        return (deltas.real**2 + deltas.imag**2 - low) / span

    def select(self, places: np.ndarray) -> PairBlock:
        """Return a block with only the pairs at the given indices. Every feature group must have an index."""
        groups = tuple(
            FeatureGroup(group.columns, group.size, group.index.take(places))
            for group in self.sides
        )
        return PairBlock(
            self.labels.take(places),
            groups,
            None if self.margins is None else self.margins.take(places),
        )


def serialise(value: Any) -> bytes:
    """Serialise arrays, alone or in built-in containers, to compressed bytes for a scratch table."""
    pickled = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def load(data: bytes) -> Any:
    """Deserialise bytes produced by :func:`serialise`."""
    return pickle.loads(
        pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8]), "zstd")
    )


def coalesce_batches(batches: Batches, rows: int) -> Batches:
    """Concatenate batches until each has at least ``rows`` rows; the last may have fewer."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= rows:
            yield pa.concat_batches(buffered)
            buffered = []
    if any(map(len, buffered)):
        yield pa.concat_batches(buffered)


def _serialise_to_batch(value: Any) -> pa.RecordBatch:
    return pa.record_batch({"data": [serialise(value)]})


def _deserialise_batches(batches: Batches) -> Iterator[Any]:
    return (load(data.as_py()) for batch in batches for data in batch["data"])


def stored(block: PairBlock) -> bytes:
    """Serialise a block for storage in a table."""
    indexes = (
        (
            None
            if group.index is None
            else group.index.astype(np.min_scalar_type(group.size))
        )
        for group in block.sides
    )
    groups = [
        vars(group) | {"index": index} for group, index in zip(block.sides, indexes)
    ]
    return serialise((block.labels, groups, block.margins, block.geometry))


def _block_to_batch(block: PairBlock) -> pa.RecordBatch:
    return pa.record_batch({"data": [stored(block)]})


def _restore_block(fields: tuple) -> PairBlock:
    labels, groups, *rest = fields
    indexes = (
        None if group["index"] is None else group["index"].astype(np.intp)
        for group in groups
    )
    return PairBlock(
        labels,
        tuple(
            FeatureGroup(**group | {"index": index})
            for group, index in zip(groups, indexes)
        ),
        *rest,
    )


def pack(
    pairs: DataFrame | PairGrids,
    features: Sequence[str],
    prepare: Callable[[PairBlock], PairBlock],
) -> DataFrame:
    """Pack the ``label`` and features of all pairs into a DataFrame of blocks, applying ``prepare`` to each block."""
    if not isinstance(pairs, DataFrame):
        return pairs.pack(features, prepare)
    feature_groups = [
        [name for name in features if name in names]
        for names in (REPORT_SIDE_FEATURES, SHOP_SIDE_FEATURES)
    ]
    feature_groups.append(
        [
            name
            for name in features
            if name not in (*REPORT_SIDE_FEATURES, *SHOP_SIDE_FEATURES)
        ]
    )

    def build_blocks(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _PAIRS_PER_BLOCK):
            labels, *columns = (
                batch["values"].flatten().to_numpy().reshape(len(batch), -1).T
            )
            columns_by_name = dict(zip(features, columns))
            report, shop, pair = (
                FeatureGroup(
                    {name: columns_by_name[name] for name in names}, len(batch)
                )
                for names in feature_groups
            )
            yield _block_to_batch(
                prepare(
                    PairBlock(
                        labels.astype(np.int8),
                        (report.distinct(), shop.distinct(), pair),
                    )
                )
            )

    # Spark checks the size of every column in a batch after each row, so one array column transfers much faster
    # than many scalar columns.
    values_sql = ", ".join(f"double({name})" for name in ("label", *features))
    return pairs.selectExpr(f"array({values_sql}) AS values").mapInArrow(
        build_blocks, _SERIALISED_SCHEMA
    )


def changed(
    blocks_df: DataFrame, transform: Callable[[PairBlock], PairBlock]
) -> DataFrame:
    """Apply ``transform`` to every block in the DataFrame."""
    return blocks_df.mapInArrow(
        lambda batches: (
            _block_to_batch(transform(_restore_block(row)))
            for row in _deserialise_batches(batches)
        ),
        _SERIALISED_SCHEMA,
    )


def total(
    blocks_df: DataFrame, block_fn: Callable[[PairBlock], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape array that ``block_fn`` returns over all blocks, in a single pass."""

    def sum_partitions(df: DataFrame, row_fn: Callable[[Any], np.ndarray]) -> DataFrame:
        return df.mapInArrow(
            lambda batches: iter(
                [_serialise_to_batch(sum(map(row_fn, _deserialise_batches(batches))))]
            ),
            _SERIALISED_SCHEMA,
        )

    num_partitions = blocks_df.sparkSession.sparkContext.defaultParallelism
    partial_sums = sum_partitions(
        blocks_df.coalesce(num_partitions), lambda row: block_fn(_restore_block(row))
    )
    if num_partitions > _MOST_SUMS_COLLECTED:
        partial_sums = sum_partitions(
            partial_sums.repartition(_MOST_SUMS_COLLECTED), np.asarray
        )
    return sum(load(row.data) for row in partial_sums.collect())

"""(report, candidate shop) pairs generated as in-memory arrays inside Spark tasks.

Spark partitions reports, shops and their lookup data into buckets. The pairs, about a hundred per report, can then be
used for training or scoring without being materialised as rows. The pairs and their feature values match those of
:class:`atrium.models.pair_features.PairFeatures`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from atrium.functions.scan_arrays import find_first_indices
from atrium.models import pair_blocks
from atrium.models.pair_blocks import Batches, PairBlock, FeatureGroup
from atrium.models.pair_lanes import (
    LOOKUP_SCOPE_SQL,
    PairBucket,
    LookupSpec,
    deal,
    iter_pair_buckets,
)
from atrium.operators.popularity import WIFI_COUNTS, WIFI_KINDS
from atrium.operators.scaling import FeatureRanges

# The lookup kind that restricts a report's candidates to the shops it lists.
NEIGHBOURHOOD_COL = "circle"

_REPORTS_PER_LANE = 20_000
_PAIRS_PER_GRID = 100_000
# A grid has one cell per report and shop in the same scope (``home``). This many cells use as much memory as one pair.
_CELLS_PER_PAIR = 8
_HASH_BATCH_SIZE = 16_384
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


@dataclass(frozen=True)
class _PairGrid:
    """A chunk of a bucket's pairs, grouped by report, with the bucket row index of each report and pair's candidate."""

    block: PairBlock
    reports: np.ndarray
    candidates: np.ndarray


@dataclass(frozen=True)
class _FeatureSpec:
    """The ``features`` to compute, the access-point columns that have ``shares``, and min-max scaling ``bounds``."""

    shares: Sequence[str]
    features: Sequence[str] = ()
    bounds: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def _side(
        self,
        columns: Mapping[str, np.ndarray],
        size: int,
        index: np.ndarray | None = None,
    ) -> FeatureGroup:
        selected = {name: columns[name] for name in self.features if name in columns}
        for name in selected.keys() & self.bounds.keys():
            low, high = self.bounds[name]
            selected[name] = (
                np.zeros(size) if low == high else (selected[name] - low) / (high - low)
            )
        return FeatureGroup(selected, size, index)

    def _numbers(self, table: pa.Table, *coordinate_cols: str) -> dict[str, np.ndarray]:
        selected_cols = {*self.features, *coordinate_cols} & set(table.column_names)
        return {name: table[name].to_numpy().astype(float) for name in selected_cols}

    def grids(self, bucket: PairBucket) -> Iterator[_PairGrid]:
        """Yield all pairs of a bucket as grids. Each report's candidates are ordered by shop id."""
        report_scopes, true_shops, own_visits = (
            bucket.reports[name].to_numpy() for name in ("home", "truth", "own_visits")
        )
        report_ids = find_first_indices(
            bucket.reports["row_id"], bucket.reports["row_id"]
        )
        shop_scopes = bucket.shops["home"].to_numpy()
        shops_by_scope = np.argsort(shop_scopes, kind="stable")
        scope_bounds = np.append(0, np.cumsum(np.bincount(shop_scopes)))
        shop_offsets = np.argsort(shops_by_scope) - scope_bounds[shop_scopes]
        scope_sizes = np.diff(scope_bounds)[report_scopes]
        if NEIGHBOURHOOD_COL in bucket.slots:
            candidate_list_ids = bucket.slots[NEIGHBOURHOOD_COL]
            bounds = bucket.bounds
            members = bucket.listed
        else:
            candidate_list_ids = report_scopes
            bounds = scope_bounds
            members = shops_by_scope
        candidate_counts = np.diff(bounds)[candidate_list_ids]
        label_in_scope = (true_shops >= 0) & (shop_scopes[true_shops] == report_scopes)
        nonempty_rows = np.flatnonzero(candidate_counts)
        memory_costs = np.maximum(candidate_counts, scope_sizes // _CELLS_PER_PAIR)[
            nonempty_rows
        ]
        # A report has one row per shop block; keep all of its rows in the same grid.
        starts = np.maximum.accumulate(
            (np.cumsum(memory_costs) - memory_costs)
            * (np.diff(report_ids[nonempty_rows], prepend=-1) != 0)
        )

        report_features = self._numbers(bucket.reports, "longitude", "latitude")
        report_features |= {
            name: bucket.totals[bucket.slots[kind]].astype(float)
            for name, kind in zip(WIFI_COUNTS, WIFI_KINDS)
        }
        shop_features = self._numbers(bucket.shops, "shop_longitude", "shop_latitude")
        report_coords = report_features["longitude"] + 1j * report_features["latitude"]
        shop_coords = (
            shop_features["shop_longitude"] + 1j * shop_features["shop_latitude"]
        )
        low, high = self.bounds.get("distance", (0, 1))
        lookup_shop_offsets = shop_offsets.take(bucket.listed)
        hits = bucket.hits.astype(float)
        for rows in filter(
            len,
            np.split(
                nonempty_rows, 1 + np.flatnonzero(np.diff(starts // _PAIRS_PER_GRID))
            ),
        ):
            member_indices, counts = _gather_list_indices(
                bounds, candidate_list_ids[rows]
            )
            shop_rows, num_pairs, cell_starts = (
                members.take(member_indices),
                len(member_indices),
                np.cumsum(scope_sizes[rows]) - scope_sizes[rows],
            )
            # Cells without a pair map to a sentinel index just past the last pair.
            cell_to_pair = np.full(scope_sizes[rows].sum(), num_pairs)
            cell_to_pair[
                np.repeat(cell_starts, counts) + shop_offsets.take(shop_rows)
            ] = np.arange(num_pairs)
            positive_indices = np.where(
                label_in_scope[rows],
                cell_to_pair.take(
                    cell_starts + shop_offsets[true_shops[rows]], mode="clip"
                ),
                num_pairs,
            )
            labels = np.zeros(num_pairs + 1, np.int8)
            labels[positive_indices] = 1

            dx, dy = (
                np.repeat(report_features[axis][rows], counts)
                - shop_features[f"shop_{axis}"].take(shop_rows)
                for axis in ("longitude", "latitude")
            )
            pair_features = {"distance": dx * dx + dy * dy}
            if "rn" in self.features:
                pair_features["rn"] = _rank_descending(
                    np.repeat(report_ids[rows], counts),
                    pair_features["distance"],
                    shop_rows,
                )
            for name in (
                name for name in self.shares if f"{name}_share" in self.features
            ):
                slots = bucket.slots[name][rows]
                shop_visits = np.zeros(num_pairs + 1)
                (entry_indices, lengths), other_visits = (
                    _gather_list_indices(bucket.bounds, slots),
                    bucket.totals[slots] - own_visits[rows],
                )
                shop_visits[
                    cell_to_pair.take(
                        np.repeat(cell_starts, lengths)
                        + lookup_shop_offsets.take(entry_indices)
                    )
                ] = hits.take(entry_indices)
                shop_visits[positive_indices] -= own_visits[rows] * (
                    shop_visits[positive_indices] > 0
                )
                pair_features[f"{name}_share"] = shop_visits[:num_pairs] / np.repeat(
                    np.where(other_visits > 0, other_visits, np.inf), counts
                )

            is_candidate = np.zeros(len(shop_offsets), bool)
            is_candidate[shop_rows] = True
            report_index = np.repeat(np.arange(len(rows)), counts)
            shop_index = (np.cumsum(is_candidate) - 1).take(shop_rows)
            groups = (
                self._side(
                    {name: column[rows] for name, column in report_features.items()},
                    len(rows),
                    report_index,
                ),
                self._side(
                    {
                        name: column[is_candidate]
                        for name, column in shop_features.items()
                    },
                    int(is_candidate.sum()),
                    shop_index,
                ),
                self._side(pair_features, num_pairs),
            )
            geometry = (
                (
                    report_coords[rows],
                    shop_coords[is_candidate],
                    low,
                    high - low or np.inf,
                )
                if "distance" in self.features
                else None
            )
            yield _PairGrid(
                PairBlock(labels[:num_pairs], groups, geometry=geometry),
                rows,
                shop_rows,
            )


def _gather_list_indices(
    bounds: np.ndarray, list_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated element indices of the given lists, and the length of each list."""
    lengths = bounds[list_ids + 1] - bounds[list_ids]
    return (
        np.arange(lengths.sum())
        + np.repeat(bounds[list_ids + 1] - np.cumsum(lengths), lengths),
        lengths,
    )


def _rank_descending(
    report_ids: np.ndarray, values: np.ndarray, shops: np.ndarray
) -> np.ndarray:
    order = np.lexsort((shops, -values, report_ids))
    ranks = np.empty(len(values))
    ranks[order] = (
        1
        + np.arange(len(values))
        - np.searchsorted(report_ids[order], report_ids[order])
    )
    return ranks


def _hashes(block: PairBlock, names: Sequence[str], seed: int) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of the named features per pair; ``seed`` is the hash of any preceding arguments."""
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    group_by_feature = {name: group for group in block.sides for name in group.columns}
    words = {
        name: (group_by_feature[name].columns[name] + 0.0).view(np.uint64) * prime2
        for name in names
    }
    words = {name: (word << 31 | word >> 33) * prime1 for name, word in words.items()}
    hashes = np.full(len(block.labels), seed, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch_slice = slice(start, start + _HASH_BATCH_SIZE)
        state = hashes[batch_slice].view(np.uint64)
        for name, word in words.items():
            state += prime5 + 8
            state ^= (
                word[batch_slice]
                if group_by_feature[name].index is None
                else word.take(group_by_feature[name].index[batch_slice])
            )
            np.multiply(state << 27 | state >> 37, prime1, out=state)
            state += prime4
            for shift, factor in ((33, prime2), (29, prime3)):
                state ^= state >> shift
                state *= factor
            state ^= state >> 32
    return hashes


def _leading(scores: np.ndarray, reports: FeatureGroup, k: int) -> np.ndarray:
    """Return the indices of each report's top ``k`` scores, breaking ties in favour of the earlier pair."""
    remaining = np.nan_to_num(scores, nan=-1)
    starts = np.searchsorted(reports.index, np.arange(reports.size))
    for _ in range(k):
        max_indices = np.flatnonzero(
            remaining == reports.spread(np.maximum.reduceat(remaining, starts))
        )
        remaining[max_indices[np.searchsorted(max_indices, starts)]] = -np.inf
    return np.flatnonzero(remaining == -np.inf)


@dataclass(frozen=True)
class PairGrids:
    """Pairs generated lazily from a DataFrame of buckets (``lanes``).

    ``carried`` is the schema of the report columns that are passed through to the scores.
    """

    lanes: DataFrame
    recipe: _FeatureSpec
    carried: StructType

    @classmethod
    def of(
        cls,
        reports: DataFrame,
        candidates: DataFrame,
        lookup_df: DataFrame,
        lookup_specs: Sequence[LookupSpec],
        rank_by_distance: bool,
        passthrough_cols: Sequence[str] = (),
    ) -> PairGrids:
        """Pair materialised reports with the candidates in their mall and ``block``, or in their ``NEIGHBOURHOOD_COL``.

        ``lookup_specs`` must cover the ``WIFI_KINDS``; local specs produce the share features. The pair of a report
        and its ``label_shop_id`` is labelled positive, and the report's ``own_visits`` are excluded from its shares.
        With ``rank_by_distance``, all of a report's candidate blocks are placed in the same bucket.
        """
        partition_key = "mall_id" if rank_by_distance else "home"
        passthrough_cols = ("row_id", *passthrough_cols)
        half_key_cols = {"half_keys"}.intersection(reports.columns)
        feature_cols = (
            name for name in pair_blocks.REPORT_SIDE_FEATURES if name not in WIFI_COUNTS
        )
        report_cols = list(
            dict.fromkeys(
                (*passthrough_cols, *feature_cols, "own_visits", *half_key_cols)
            )
        )

        def select_with_scope(df: DataFrame, *columns: str) -> DataFrame:
            return df.selectExpr("*", f"{LOOKUP_SCOPE_SQL} AS home").select(
                *dict.fromkeys(("home", partition_key, *columns))
            )

        reports = select_with_scope(
            reports,
            *report_cols,
            "label_shop_id",
            *(spec.column for spec in lookup_specs),
        )
        shops = select_with_scope(
            candidates,
            "shop_id",
            "shop_key",
            *pair_blocks.SHOP_SIDE_FEATURES,
            *half_key_cols,
        )
        return cls(
            deal(
                reports,
                shops,
                lookup_df,
                lookup_specs,
                partition_key,
                report_cols,
                _REPORTS_PER_LANE,
            ),
            _FeatureSpec([spec.kind for spec in lookup_specs if spec.local]),
            reports.select(*passthrough_cols).schema,
        )

    def scaled(self, ranges: FeatureRanges) -> PairGrids:
        """Return the same pairs with features scaled as by :meth:`FeatureRanges.scale`."""
        return replace(self, recipe=replace(self.recipe, bounds=ranges.bounds))

    def ranges(self, features: Sequence[str]) -> FeatureRanges:
        """Compute the minimum and maximum of each feature over all pairs."""

        def compute_min_max(grid: _PairGrid, *_: pa.Table) -> dict:
            return {
                name: [x.min(), x.max()]
                for group in grid.block.sides
                for name, x in group.columns.items()
            }

        return FeatureRanges.fit(
            self._each(features, compute_min_max, _build_double_schema(features)),
            features,
        )

    def drawn(
        self, features: Sequence[str], seed: int, share: int, modulus: int
    ) -> DataFrame:
        """Sample the features of the pairs for which ``pmod(xxhash64(seed, *features), modulus) < share``."""
        seed_hash = self.lanes.sparkSession.sql(f"SELECT xxhash64({seed})").first()[0]

        def sample_grid(grid: _PairGrid, *_: pa.Table) -> dict:
            sampled = np.flatnonzero(
                _hashes(grid.block, features, seed_hash) % modulus < share
            )
            group_rows = (
                (group, sampled if group.index is None else group.index[sampled])
                for group in grid.block.sides
            )
            return {
                name: column[rows]
                for group, rows in group_rows
                for name, column in group.columns.items()
            }

        return self._each(features, sample_grid, _build_double_schema(features))

    def pack(
        self, features: Sequence[str], prepare: Callable[[PairBlock], PairBlock]
    ) -> DataFrame:
        """Pack the pairs into a DataFrame of blocks, applying ``prepare`` to each block."""

        def serialise_grid(grid: _PairGrid, *_: pa.Table) -> dict:
            return {"data": [pair_blocks.stored(prepare(grid.block))]}

        return self._each(features, serialise_grid, StructType().add("data", "binary"))

    def examples(self, numbers: Sequence[str]) -> DataFrame:
        """Return one row per pair with its ``label``, its numeric features as ``values``, and its ``keys``.

        Each key is the XOR of a report's and a shop's half key, so both must have the same number of ``half_keys``.
        """

        def build_examples(
            grid: _PairGrid, reports: pa.Table, candidates: pa.Table
        ) -> dict:
            groups = grid.block.sides
            num_pairs = len(grid.block.labels)
            pair_values = {
                name: group.spread(x.astype(np.float32))
                for group in groups
                for name, x in group.columns.items()
            }
            report_keys, shop_keys = (
                pc.list_flatten(table["half_keys"])
                .to_numpy()
                .reshape(len(table), -1)
                .take(rows, axis=0)
                for table, rows in (
                    (reports, groups[0].spread(grid.reports)),
                    (candidates, grid.candidates),
                )
            )
            values, keys = (
                pa.ListArray.from_arrays(
                    np.arange(num_pairs + 1) * matrix.shape[1], matrix.ravel()
                )
                for matrix in (
                    np.column_stack([pair_values[name] for name in numbers]),
                    report_keys ^ shop_keys,
                )
            )
            return {"label": grid.block.labels, "values": values, "keys": keys}

        return self._each(
            numbers,
            build_examples,
            StructType.fromDDL("label BYTE, values ARRAY<FLOAT>, keys ARRAY<LONG>"),
        )

    def scores(
        self,
        features: Sequence[str],
        score: Callable[[PairBlock], np.ndarray],
        leading: int | None = None,
    ) -> DataFrame:
        """Return the passthrough columns, ``shop_id`` and ``score`` of every pair.

        If ``leading`` is set, every pair is scored but only the top ``leading`` per report and shop block are returned.
        """
        passthrough_cols = self.carried.names

        def score_grid(
            grid: _PairGrid, reports: pa.Table, candidates: pa.Table
        ) -> dict:
            scores = score(grid.block)
            report_group = grid.block.sides[0]
            selected = (
                slice(None)
                if leading is None
                else _leading(scores, report_group, leading)
            )
            columns = {
                name: reports[name].take(report_group.spread(grid.reports)[selected])
                for name in passthrough_cols
            }
            return columns | {
                "shop_id": candidates["shop_id"].take(grid.candidates[selected]),
                "score": scores[selected],
            }

        schema = StructType(list(self.carried))
        return self._each(
            features, score_grid, schema.add("shop_id", "string").add("score", "double")
        )

    def _each(
        self, features: Sequence[str], grid_fn: Callable[..., dict], schema: StructType
    ) -> DataFrame:
        feature_spec = replace(self.recipe, features=tuple(features))
        schema = schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def process_partition(batches: Batches) -> Batches:
            for bucket in iter_pair_buckets(batches):
                for grid in feature_spec.grids(bucket):
                    yield from pa.table(
                        grid_fn(grid, bucket.reports, bucket.shops), arrow_schema
                    ).to_batches()

        return self.lanes.mapInArrow(process_partition, schema)


Pairs = DataFrame | PairGrids


def _build_double_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, DoubleType()) for name in names])

"""Shallow gradient-boosted trees over blocks of pairs, following the algorithm of MLlib's ``GBTClassifier``.

Features are binned once. Each tree level takes one pass, in which tasks aggregate histograms over their blocks. Only
the smaller sibling's histogram is computed; the other is derived by subtracting it from the parent's. All sums are
integers, so neither histogram subtraction nor the partitioning of the pairs affects the trees.

A node is a dictionary with a ``value``. A split node also has a ``feature``, a ``gain``, ``low`` and ``high``
children, and either an inclusive ``bin`` threshold or the category ``codes`` routed to the ``low`` child.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.models import pair_blocks
from atrium.models.pair_blocks import PairBlock, FeatureGroup
from atrium.models.pair_grids import Pairs
from atrium.sources.layout import Checkpoints

# A tree's leaves must fit in a 64-bit mask, with one bit per leaf.
MAX_DEPTH = 6

_FIXED_POINT_SCALE = 2**24
# Gains within this factor are treated as ties, which are broken in favour of the earlier feature.
_TIE_TOLERANCE_FACTOR = 1 + 1e-9
# Checkpoint interval for margins. Between checkpoints, each pass reapplies the newer trees.
_ROUNDS_PER_CHECKPOINT = 8
# Dropping this many low-order bits of a double leaves 512 lookup cells per power of two.
_BITS_WITHIN_CELL = 43


def _iter_nodes(tree: dict) -> Iterator[dict]:
    yield tree
    if "feature" in tree:
        yield from _iter_nodes(tree["low"])
        yield from _iter_nodes(tree["high"])


def _get_leaves(tree: dict) -> list[dict]:
    return [node for node in _iter_nodes(tree) if "feature" not in node]


@dataclass(frozen=True)
class _LeafBitmaskIndex:
    """A tree's leaf ``values`` and, in ``possible``, a bitmask of the reachable leaves for each feature bin."""

    values: np.ndarray
    every_leaf: np.unsignedinteger
    possible: dict[str, np.ndarray]

    @classmethod
    def of(cls, tree: dict, widths: Mapping[str, int]) -> _LeafBitmaskIndex:
        """Build the index for a tree, given the number of bins per feature."""
        values = np.array([leaf.get("value", 0.0) for leaf in _get_leaves(tree)])
        leaf_masks = {}
        mask_type = np.min_scalar_type(2 ** len(values) - 1).type
        full_mask = mask_type(2 ** len(values) - 1)

        def build_masks(node: dict, start: int) -> int:
            if "feature" not in node:
                return start + 1
            middle = build_masks(node["low"], start)
            end = build_masks(node["high"], middle)
            bins = np.arange(widths[node["feature"]])
            goes_low = (
                np.isin(bins, node["codes"]) if "codes" in node else bins <= node["bin"]
            )
            reachable = np.where(
                goes_low,
                ~mask_type(2**end - 2**middle),
                ~mask_type(2**middle - 2**start),
            )
            leaf_masks[node["feature"]] = (
                leaf_masks.get(node["feature"], full_mask) & reachable
            )
            return end

        build_masks(tree, 0)
        return cls(values, full_mask, leaf_masks)

    def leaf_bits(self, block: PairBlock) -> np.ndarray:
        """Return each pair's leaf as a one-hot bitmask by ANDing the feature groups' masks (Lucchese et al., 2015)."""
        reachable = np.full(len(block.labels), self.every_leaf)
        for group in block.sides:
            masks = [
                self.possible[name].take(bins)
                for name, bins in group.columns.items()
                if name in self.possible
            ]
            if masks:
                reachable &= group.spread(reduce(np.bitwise_and, masks))
        return reachable

    def leaf_values(self, block: PairBlock, dtype: type) -> np.ndarray:
        """Return the leaf value for each pair."""
        return self.values.astype(dtype).take(
            np.bitwise_count(self.leaf_bits(block) - 1)
        )


def _update_margins(trees: Sequence[_LeafBitmaskIndex], block: PairBlock) -> PairBlock:
    """Return the block with the trees' leaf values added to its margins."""
    margins = block.margins
    for tree in trees:
        values = tree.leaf_values(block, np.float32)
        margins = values if margins is None else np.add(margins, values, out=values)
    return replace(block, margins=margins)


def _assign_bins(cuts: Sequence[float], values: np.ndarray) -> np.ndarray:
    """Return each value's bin index, which is the number of cuts below it.

    Positive doubles sort in the same order as their bit patterns, so the high-order bits index a cell in a bin lookup
    table. Only values that share a cell with a cut need a binary search.
    """
    cuts, values, dtype = (
        np.asarray(cuts, float),
        np.asarray(values, float),
        np.min_scalar_type(len(cuts) + 1),
    )
    cut_cells = cuts.view(np.int64) >> _BITS_WITHIN_CELL
    if not len(cuts) or cuts[0] <= 0 or cut_cells[-1] - cut_cells[0] > len(values):
        return np.searchsorted(cuts, values).astype(dtype)
    offset, sentinel = cut_cells[0] - 1, len(cuts) + 1
    lookup_table = np.repeat(
        np.arange(sentinel, dtype=dtype),
        np.diff(cut_cells, prepend=offset, append=cut_cells[-1] + 2),
    )
    lookup_table[cut_cells - offset] = sentinel
    bins = lookup_table.take(
        (values.view(np.int64) >> _BITS_WITHIN_CELL) - offset, mode="clip"
    )
    ambiguous_idx = np.flatnonzero(bins == sentinel)
    bins[ambiguous_idx] = np.searchsorted(cuts, values[ambiguous_idx])
    return bins


def _bin_block(cuts: Mapping[str, list[float]], block: PairBlock) -> PairBlock:
    def bin_column(name: str, values: np.ndarray) -> np.ndarray:
        return (
            _assign_bins(cuts[name], values)
            if name in cuts
            else values.astype(np.int32)
        )

    report_group, shop_group, pair_group = (
        replace(
            group,
            columns={
                name: bin_column(name, values) for name, values in group.columns.items()
            },
        )
        for group in block.sides
    )
    return replace(
        block, sides=(report_group, shop_group, pair_group.distinct()), geometry=None
    )


def _compute_histograms(
    trees: Sequence[_LeafBitmaskIndex],
    growing: _LeafBitmaskIndex,
    counted: Sequence[int],
    widths: Mapping[str, int],
    block: PairBlock,
) -> np.ndarray:
    """Return pair counts and residual sums per ``counted`` leaf and bin, with all features' bins concatenated."""
    pair_leaves, histograms = 0, {}
    if len(growing.values) > 1:
        leaf_bits = growing.leaf_bits(block)
        target_mask = sum(2**leaf for leaf in counted)
        selected_idx = np.flatnonzero(leaf_bits & target_mask != 0)
        block = block.select(selected_idx)
        pair_leaves = np.bitwise_count(
            (leaf_bits.take(selected_idx) - 1) & target_mask
        ).astype(np.intp)
    margins = _update_margins(trees, block).margins
    signed_labels = 2 * block.labels - 1
    if margins is None:
        residuals = signed_labels * float(_FIXED_POINT_SCALE)
    else:
        residuals = np.tanh(margins, dtype=float)
        np.subtract(signed_labels, residuals, out=residuals)
        np.rint(
            np.multiply(residuals, 2 * _FIXED_POINT_SCALE, out=residuals), out=residuals
        )
    for group in block.sides:
        cells = (
            group.index if len(counted) == 1 else pair_leaves * group.size + group.index
        )
        counts = np.bincount(cells)
        nonempty_cells = np.flatnonzero(counts != 0)
        cell_stats = (
            counts[nonempty_cells].astype(float),
            np.bincount(cells, residuals)[nonempty_cells],
        )
        leaf, row = np.divmod(nonempty_cells, group.size)
        for name, bins in group.columns.items():
            flat_idx, num_bins = leaf * widths[name] + bins.take(row), widths[name]
            histograms[name] = [
                np.bincount(flat_idx, stat, len(counted) * num_bins).reshape(
                    -1, num_bins
                )
                for stat in cell_stats
            ]
    return np.concatenate([histograms[name] for name in widths], axis=2).astype(
        np.int64
    )


def compute_bin_edges(
    pairs: Pairs, numeric_cols: Sequence[str], num_pairs: int, max_bins: int, seed: int
) -> dict[str, list[float]]:
    """Compute each feature's bin edges. As in MLlib, they are quantiles of about ``max_bins`` squared sampled pairs."""
    sample_size = max(max_bins**2, 10_000)
    if isinstance(pairs, DataFrame):
        sample_df = pairs.selectExpr(
            *(f"double({name}) AS {name}" for name in numeric_cols)
        )
        sample_df = sample_df.filter(
            f"pmod(xxhash64({seed}, {', '.join(numeric_cols)}), {num_pairs}) < {sample_size}"
        )
    else:
        sample_df = pairs.drawn(numeric_cols, seed, sample_size, num_pairs)
    sample_counts = sample_df.groupBy(*numeric_cols).count().toArrow()

    def compute_edges(name: str) -> list[float]:
        unique_values, inverse_idx = np.unique(
            sample_counts[name].to_numpy(), return_inverse=True
        )
        midpoints = (unique_values[:-1] + unique_values[1:]) / 2
        if len(midpoints) < max_bins:
            return midpoints.tolist()
        cum_counts = np.cumsum(
            np.bincount(inverse_idx, sample_counts["count"].to_numpy())
        )
        steps = np.arange(1, max_bins)
        nearest_idx = np.searchsorted(
            (cum_counts[:-1] + cum_counts[1:]) / 2,
            steps * cum_counts[-1] / max_bins,
            side="right",
        )
        increasing_idx = np.maximum.accumulate(nearest_idx - steps) + steps
        return midpoints[increasing_idx[increasing_idx < len(midpoints)]].tolist()

    return {name: compute_edges(name) for name in numeric_cols}


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted trees, with numeric features' upper bin edges in ``cuts`` and categorical cardinalities in ``nominal``."""

    cuts: dict[str, list[float]]
    nominal: dict[str, int]
    trees: list[dict]

    def probability(self) -> Column:
        """Return a column expression for each pair's positive-class probability."""

        def to_sql(node: dict) -> str:
            if "feature" not in node:
                return f"{node['value']!r}D"
            name = node["feature"]
            if "codes" in node:
                goes_low = f"{name} IN ({', '.join(map(str, node['codes']))})"
            else:
                goes_low = f"{name} <= {self.cuts[name][node['bin']]!r}D"
            return f"if({goes_low}, {to_sql(node['low'])}, {to_sql(node['high'])})"

        # With a plain sum, codegen would emit a single method too large for the JVM to compile.
        margin = f"aggregate(array({', '.join(map(to_sql, self.trees))}), 0D, (total, leaf) -> total + leaf)"
        return F.expr(f"1 / (1 + exp(-2 * {margin}))")

    def probabilities(self, block: PairBlock) -> np.ndarray:
        """Compute the :meth:`probability` of each pair in a block."""
        block, margins = _bin_block(self.cuts, block), np.zeros(len(block.labels))
        for tree in self._sieves:
            margins += tree.leaf_values(block, float)
        return 1 / (1 + np.exp(-2 * margins))

    @property
    def inputs(self) -> list[str]:
        """The names of the model's input features."""
        return list(self.widths)

    def importances(self) -> list[float]:
        """Return each feature's share of the total split gain, numeric features first."""
        splits = [
            node
            for tree in self.trees
            for node in _iter_nodes(tree)
            if "feature" in node
        ]
        gains = [
            sum(node["gain"] for node in splits if node["feature"] == name)
            for name in self.widths
        ]
        return [gain / (sum(gains) or 1) for gain in gains]

    def loss_by_round(self, pairs: Pairs) -> list[float]:
        """Return the mean log loss on the labelled pairs after each boosting round."""

        def sum_losses(block: PairBlock) -> np.ndarray:
            sums = [len(block.labels)]
            margin_factors = (2 - 4 * block.labels).astype(np.float32)
            for tree in self._sieves:
                block = _update_margins([tree], block)
                error_logits = margin_factors * block.margins
                sums.append(
                    (
                        np.maximum(error_logits, 0)
                        + np.log1p(np.exp(-np.abs(error_logits)))
                    ).sum(dtype=float)
                )
            return np.array(sums)

        totals = pair_blocks.total(self.pack(pairs), sum_losses)
        return (totals[1:] / totals[0]).tolist()

    @property
    def widths(self) -> dict[str, int]:
        """The number of bins per feature."""
        return {name: len(cuts) + 1 for name, cuts in self.cuts.items()} | self.nominal

    @cached_property
    def _sieves(self) -> list[_LeafBitmaskIndex]:
        return [_LeafBitmaskIndex.of(tree, self.widths) for tree in self.trees]

    def pack(self, pairs: Pairs) -> DataFrame:
        """Pack labelled pairs into blocks of binned features."""
        return pair_blocks.pack(
            pairs, list(self.widths), partial(_bin_block, self.cuts)
        )


@dataclass(frozen=True)
class TreeGrower:
    """Trains boosted trees. A split needs at least ``leaf_pairs`` pairs per child and a per-pair gain above ``min_gain``."""

    rate: float
    depth: int
    rounds: int
    leaf_pairs: float
    min_gain: float

    def fit(
        self, pairs: Pairs, cuts: dict[str, list[float]], cardinalities: dict[str, int]
    ) -> TreeEnsemble:
        """Fit an ensemble to all the labelled pairs."""
        model = TreeEnsemble(cuts, cardinalities, [])
        pending_trees = []
        packed = model.pack(pairs)
        with Checkpoints(packed.sparkSession) as checkpoints:
            blocks = checkpoints.keep(packed)
            for _ in range(self.rounds):
                if len(pending_trees) == _ROUNDS_PER_CHECKPOINT:
                    previous_blocks, blocks = blocks, checkpoints.keep(
                        pair_blocks.changed(
                            blocks, partial(_update_margins, pending_trees)
                        )
                    )
                    checkpoints.discard(previous_blocks)
                    pending_trees = []
                model.trees.append(self._grow(model, blocks, pending_trees))
                pending_trees.append(
                    _LeafBitmaskIndex.of(model.trees[-1], model.widths)
                )
        return model

    def _grow(
        self,
        model: TreeEnsemble,
        blocks: DataFrame,
        pending_trees: list[_LeafBitmaskIndex],
    ) -> dict:
        """Grow the next tree. The first tree is fitted directly to the labels, without shrinkage."""
        tree = {}
        learning_rate = self.rate if model.trees else 1
        widths = model.widths

        def aggregate_histograms(nodes: Sequence[dict]) -> np.ndarray:
            leaf_indices = [
                i
                for i, leaf in enumerate(_get_leaves(tree))
                if any(leaf is node for node in nodes)
            ]
            histogram_fn = partial(
                _compute_histograms,
                pending_trees,
                _LeafBitmaskIndex.of(tree, widths),
                leaf_indices,
                widths,
            )
            return pair_blocks.total(blocks, histogram_fn).swapaxes(0, 1)

        frontier = [(tree, *aggregate_histograms([tree]))]
        for level in range(1, self.depth + 1):
            for node, histogram in frontier:
                node.update(
                    self._best_split(
                        model, histogram / [[1], [_FIXED_POINT_SCALE]], learning_rate
                    )
                )
            parents = [
                (node, node[node.pop("smaller")], parent_hist)
                for node, parent_hist in frontier
                if "feature" in node
            ]
            if level == self.depth or not parents:
                break
            frontier = [
                (
                    node[side],
                    (
                        smaller_hist
                        if node[side] is smaller
                        else parent_hist - smaller_hist
                    ),
                )
                for (node, smaller, parent_hist), smaller_hist in zip(
                    parents,
                    aggregate_histograms([smaller for _, smaller, _ in parents]),
                )
                for side in ("low", "high")
            ]
        return tree

    def _best_split(
        self, model: TreeEnsemble, histogram: np.ndarray, learning_rate: float
    ) -> dict:
        """Return a node's value and best split, if any, from its histogram. Categories are ordered by mean residual."""
        feature_histograms = np.split(
            histogram, np.cumsum(list(model.widths.values()))[:-1], axis=1
        )
        num_pairs, residual_sum = feature_histograms[0].sum(axis=1).tolist()
        best_split = {}
        for name, bins in zip(model.widths, feature_histograms):
            order = np.flatnonzero(bins[0])
            if name in model.nominal:
                order = order[
                    np.argsort(bins[1, order] / bins[0, order], kind="stable")
                ]
            if len(order) < 2:
                continue
            low_counts, low_sums = np.cumsum(bins[:, order[:-1]], axis=1)
            low_means = low_sums / low_counts
            high_means = (residual_sum - low_sums) / (num_pairs - low_counts)
            gains = (
                (low_means - high_means) ** 2
                * low_counts
                * (num_pairs - low_counts)
                / num_pairs
            )
            gains[np.minimum(low_counts, num_pairs - low_counts) < self.leaf_pairs] = 0
            best_idx = int(np.argmax(gains))
            if gains[best_idx] > _TIE_TOLERANCE_FACTOR * best_split.get(
                "gain", self.min_gain * num_pairs
            ):
                rule = (
                    {"codes": order[: best_idx + 1].tolist()}
                    if name in model.nominal
                    else {"bin": int(order[best_idx])}
                )
                children = {
                    "low": {"value": float(learning_rate * low_means[best_idx])},
                    "high": {"value": float(learning_rate * high_means[best_idx])},
                }
                smaller = "low" if 2 * low_counts[best_idx] <= num_pairs else "high"
                best_split = {
                    "feature": name,
                    "gain": float(gains[best_idx]),
                    "smaller": smaller,
                    **rule,
                    **children,
                }
        return {"value": learning_rate * residual_sum / num_pairs, **best_split}

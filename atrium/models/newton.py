"""Logistic regression for a small number of weights, fitted on pair blocks with Newton's method.

Each task sums the loss, gradient and Hessian over its blocks. A fit takes about a dozen passes over the data,
whereas a first-order method takes hundreds.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from atrium.models import pair_blocks
from atrium.models.pair_blocks import PairBlock, FeatureGroup
from atrium.models.pair_grids import Pairs
from atrium.sources.layout import Checkpoints

# Every task accumulates a dense Hessian, whose size is quadratic in the number of weights.
MAX_WEIGHTS = 512

_INTERCEPT = "intercept"
_BACKTRACK_FACTOR = 0.25
# Up to this many cells per pair, a dense report-by-shop matrix is faster than aggregating each feature separately.
_CELLS_PER_PAIR = 12


@dataclass(frozen=True)
class LinearModel:
    """A logistic model with one weight per numeric feature (``numbers``) and per nominal category (``codes``)."""

    intercept: float
    numbers: dict[str, float]
    codes: dict[str, list[float]]

    def probability(self) -> Column:
        """Return a column with each pair's probability of the positive label."""
        terms = [F.col(name) * weight for name, weight in self.numbers.items()]
        terms += [
            F.lit(weights)[F.col(name).cast("int")]
            for name, weights in self.codes.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def probabilities(self, block: PairBlock) -> np.ndarray:
        """Compute :meth:`probability` for each pair in a block."""

        def compute_term(name: str, values: np.ndarray) -> np.ndarray:
            return (
                np.take(self.codes[name], values.astype(int))
                if name in self.codes
                else values * self.numbers[name]
            )

        group_margins = (
            group.spread(sum(compute_term(*column) for column in group.columns.items()))
            for group in block.sides
        )
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-sum(group_margins, self.intercept)))

    @property
    def inputs(self) -> list[str]:
        """The names of the model's input features."""
        return [*self.numbers, *self.codes]


def _prepare_for_storage(block: PairBlock) -> PairBlock:
    """Add the intercept column and downcast the pair features to float32.

    Distances compress poorly, so they are dropped when they can be recomputed from the block's geometry.
    """
    report, shop, pair = block.sides
    report = replace(
        report, columns=report.columns | {_INTERCEPT: np.ones(report.size)}
    )
    stored_names = (
        name for name in pair.columns if name != "distance" or block.geometry is None
    )
    pair = replace(
        pair,
        columns={name: pair.columns[name].astype(np.float32) for name in stored_names},
    )
    return replace(block, sides=(report, shop, pair))


def _build_design_matrix(nominal: Mapping[str, int], group: FeatureGroup) -> np.ndarray:
    rows = (
        x == np.arange(nominal[name])[:, None] if name in nominal else x
        for name, x in group.columns.items()
    )
    return np.vstack(list(rows), dtype=float)


def _sum_weighted_curvatures(
    nominal: Mapping[str, int],
    report: FeatureGroup,
    shop: FeatureGroup,
    curvatures: np.ndarray,
) -> np.ndarray:
    """For each shop weight and report, sum curvature times that weight's feature value over the report's pairs."""
    num_cells = shop.size * report.size
    if num_cells <= _CELLS_PER_PAIR * len(curvatures):
        matrix = np.bincount(
            report.index * shop.size + shop.index, curvatures, num_cells
        ).reshape(report.size, -1)
        return _build_design_matrix(nominal, shop) @ matrix.T

    def sum_by_report(name: str, x: np.ndarray) -> np.ndarray:
        if name not in nominal:
            return report.gather(curvatures * shop.spread(x))
        flat_indices = shop.spread(x.astype(np.intp) * report.size) + report.index
        return np.bincount(
            flat_indices, curvatures, nominal[name] * report.size
        ).reshape(-1, report.size)

    return np.vstack([sum_by_report(*column) for column in shop.columns.items()])


def _sparsify(values: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
    """Return indices and their values, omitting zeros if they are the majority, as is typical of share features."""
    is_nonzero = values != 0
    indices = (
        np.flatnonzero(is_nonzero)
        if 2 * np.count_nonzero(is_nonzero) < len(values)
        else slice(None)
    )
    return indices, values[indices].astype(float)


def _compute_derivatives(
    slots: Mapping[str, np.ndarray],
    nominal: Mapping[str, int],
    weights: np.ndarray,
    block: PairBlock,
) -> np.ndarray:
    """Return a block's loss, gradient and flattened Hessian, concatenated into one array."""
    *shared_groups, pair = block.sides
    designs = [
        (
            group,
            _build_design_matrix(nominal, group),
            np.concatenate([slots[name] for name in group.columns]),
        )
        for group in shared_groups
    ]
    recomputed = (
        {}
        if block.geometry is None
        else {"distance": block.distances().astype(np.float32)}
    )
    pair_columns = [
        (slots[name][0], column, *_sparsify(column))
        for name, column in (recomputed | pair.columns).items()
    ]
    margins = np.add(
        *(group.spread(weights[group_slots] @ x) for group, x, group_slots in designs)
    )
    for slot, _, indices, values in pair_columns:
        margins[indices] += weights[slot] * values
    softplus = np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
    probabilities = np.exp(margins - softplus)
    residuals = probabilities - block.labels
    curvatures = probabilities * (1 - probabilities)

    gradient = np.zeros(len(weights))
    hessian = np.zeros((len(weights), len(weights)))
    for group, x, group_slots in designs:
        gradient[group_slots] = x @ group.gather(residuals)
        hessian[np.ix_(group_slots, group_slots)] = x * group.gather(curvatures) @ x.T
    (_, report_design, report_slots), (_, _, shop_slots) = designs
    cross_terms = (
        _sum_weighted_curvatures(nominal, *shared_groups, curvatures) @ report_design.T
    )
    (
        hessian[np.ix_(shop_slots, report_slots)],
        hessian[np.ix_(report_slots, shop_slots)],
    ) = (cross_terms, cross_terms.T)
    for i, (slot, _, indices, values) in enumerate(pair_columns):
        weighted = curvatures[indices] * values
        gradient[slot], hessian[slot, slot] = (
            residuals[indices] @ values,
            weighted @ values,
        )
        for group, x, group_slots in designs:
            hessian[slot, group_slots] = hessian[group_slots, slot] = x @ np.bincount(
                group.index[indices], weighted, group.size
            )
        for other_slot, column, *_ in pair_columns[:i]:
            hessian[slot, other_slot] = hessian[other_slot, slot] = (
                weighted @ column[indices]
            )
    return np.concatenate(
        [[softplus.sum() - margins[block.labels != 0].sum()], gradient, hessian.ravel()]
    )


@dataclass(frozen=True)
class NewtonSolver:
    """Minimises ``c`` times the total log loss plus half the squared L2 norm of the weights, excluding the intercept.

    Fitting stops when the squared Newton decrement falls below ``tolerance`` times the objective, or after
    ``iterations`` passes.
    """

    c: float
    iterations: int
    tolerance: float

    def fit(
        self, pairs: Pairs, numeric: Sequence[str], nominal: Mapping[str, int]
    ) -> LinearModel:
        """Fit a model on all labelled pairs. Both classes must be present."""
        widths = {**dict.fromkeys((_INTERCEPT, *numeric), 1), **nominal}
        num_weights = sum(widths.values())
        slots = dict(
            zip(
                widths,
                np.split(np.arange(num_weights), np.cumsum(list(widths.values()))),
            )
        )
        is_penalised = np.arange(num_weights) > 0
        packed_df = pair_blocks.pack(pairs, [*numeric, *nominal], _prepare_for_storage)
        with Checkpoints(packed_df.sparkSession) as checkpoints:
            blocks_df = checkpoints.keep(packed_df)
            negatives, positives = pair_blocks.total(
                blocks_df, lambda block: np.bincount(block.labels, minlength=2)
            )
            weights, step, best_objective = (
                np.where(is_penalised, 0, math.log(positives / negatives)),
                np.zeros(num_weights),
                math.inf,
            )
            for _ in range(self.iterations):
                trial_weights = weights + step
                sums = self.c * pair_blocks.total(
                    blocks_df,
                    partial(_compute_derivatives, slots, nominal, trial_weights),
                )
                objective = sums[0] + is_penalised @ trial_weights**2 / 2
                if objective > best_objective:
                    step *= _BACKTRACK_FACTOR
                    continue
                weights, best_objective, gradient = (
                    trial_weights,
                    objective,
                    sums[1 : 1 + num_weights] + is_penalised * trial_weights,
                )
                step = -np.linalg.solve(
                    sums[1 + num_weights :].reshape(num_weights, num_weights)
                    + np.diag(is_penalised),
                    gradient,
                )
                if -gradient @ step < self.tolerance * objective:
                    break
            else:
                logging.getLogger(__name__).warning(
                    "The logistic fit has not converged in %d passes", self.iterations
                )
        fitted_weights = {
            name: weights[indices].tolist() for name, indices in slots.items()
        }
        numeric_weights = {name: fitted_weights[name][0] for name in numeric}
        return LinearModel(
            fitted_weights[_INTERCEPT][0],
            numeric_weights,
            {name: fitted_weights[name] for name in nominal},
        )

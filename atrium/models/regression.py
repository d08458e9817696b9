"""Distributed logistic regression that stores its weights in a DataFrame, so it scales to billions of weights.

Training pairs are packed once into compressed blocks that are not reshuffled between passes, and the weights are
hash-partitioned into shards. In each pass, every shard sends each block only the weights that the block uses, and
receives the block's partial gradient. Both are shuffled as arrays, at a few bytes per weight. The optimiser is
vector-free L-BFGS (Chen, Wang and Zhou, 2014): each shard also stores its slice of the update history, and only the
inner products are collected to the driver. Weights are preconditioned by the Hessian diagonal, which differs by six
orders of magnitude between a rare feature cross and a weekday indicator.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.models.pair_blocks import Batches, coalesce_batches, serialise, load
from atrium.sources.layout import PartitionLayout

_BLOCK_SCHEMA = "block LONG, pairs BINARY, keys BINARY"
# Schema of every part that a shard stores, sends or receives. `number` identifies a block or an iteration.
_SHARD_PART_SCHEMA = "shard LONG, kind STRING, number LONG, data BINARY"
_MIN_PAIRS_PER_TASK = 50_000
_PAIRS_PER_BLOCK = 250_000
_PAIRS_PER_TASK = 2_000_000
_PAIRS_PER_SHARD = 700_000
# The Hessian diagonal treats each weight in isolation and overstates curvature where many act together, so the
# preconditioner uses an exponent below 1.
_DAMPING = 0.7
_SUFFICIENT_DECREASE = 1e-4
_BACKTRACK_FACTOR = 0.3
# The result of every pass is materialised, so its shuffle files can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class TableLogistic:
    """L2-regularised logistic regression.

    Minimises ``c`` times the total log loss plus half the squared norm of the weights, excluding the intercept.
    Training stops when the second half of the iterations so far has improved the objective by less than the fraction
    ``tolerance``. This also bounds the remaining optimality gap, provided the gap at least halves whenever the
    iteration count doubles.

    ``iterations`` is only a safeguard against non-convergence, and ``memory`` is the L-BFGS history size.
    With at least ``grids_from`` pairs, a ranker generates them from pair grids instead of shuffling, sorting and
    storing them.
    """

    c: float = 1.0
    iterations: int = 500
    tolerance: float = 8e-4
    memory: int = 10
    grids_from: int = 1_000_000

    def fit(
        self,
        examples: DataFrame,
        dense_keys: Sequence[int],
        n_positives: int,
        n_examples: int,
    ) -> DataFrame:
        """Fit the model and return the ``weight`` of each ``key``.

        Of the ``n_examples`` examples, ``n_positives`` have ``label`` 1. Every example has the same number of
        ``keys`` (its active indicator features), and ``values`` for all ``dense_keys`` except the first, which is
        the intercept. Co-locating examples that share a key reduces the number of blocks its weight is sent to.
        """
        spark = examples.sparkSession
        active_cores = min(
            spark.sparkContext.defaultParallelism, n_examples // _MIN_PAIRS_PER_TASK
        )
        shards = max(2, active_cores, n_examples // _PAIRS_PER_SHARD)
        blocks = examples.mapInArrow(
            lambda batches: _pack_blocks(batches, dense_keys, shards), _BLOCK_SCHEMA
        )
        with PartitionLayout(
            spark,
            max(active_cores, n_examples // _PAIRS_PER_TASK),
            _SHUFFLE_CLEANUP_CONF,
        ) as layout:
            optimiser = _LbfgsOptimiser(
                layout, layout.adopt(blocks, large_rows=True), dense_keys[0], self
            )
            return layout.release(
                optimiser.run(math.log(n_positives / (n_examples - n_positives)))
            )


def _parts(rows: Iterable[tuple[int, str, int, bytes]]) -> pa.Table:
    return pa.table(list(map(list, zip(*rows))), ["shard", "kind", "number", "data"])


def _split_by_shard(
    kind: str, block: int, values: np.ndarray, shard_sizes: np.ndarray
) -> list[pa.RecordBatch]:
    """Split values that are sorted by shard into one part per non-empty shard."""
    chunks = enumerate(np.split(values, np.cumsum(shard_sizes)[:-1]))
    return _parts(
        (shard, kind, block, chunk.tobytes()) for shard, chunk in chunks if len(chunk)
    ).to_batches()


def _pack_blocks(batches: Batches, dense_keys: Sequence[int], shards: int) -> Batches:
    for block_index, pairs in enumerate(coalesce_batches(batches, _PAIRS_PER_BLOCK)):
        encoded = pairs["keys"].flatten().dictionary_encode()
        keys = np.concatenate((dense_keys, encoded.dictionary.to_numpy()))
        order = np.argsort(keys % shards, kind="stable").astype(np.int32)
        shard_sizes = np.bincount(keys % shards)
        flat = pairs["values"].flatten().to_numpy().astype(
            np.float32
        ), encoded.indices.to_numpy() + len(dense_keys)
        values, indices = (
            np.ascontiguousarray(array.reshape(len(pairs), -1).T) for array in flat
        )
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "pairs": [
                    serialise(
                        (
                            pairs["label"].to_numpy().astype(np.int8),
                            values,
                            indices,
                            order,
                            shard_sizes,
                        )
                    )
                ],
                "keys": [serialise((keys[order], shard_sizes))],
            }
        )


def _emit_block_keys(batches: Batches) -> Batches:
    """Emit the keys that each block uses, split by shard."""
    for batch in batches:
        for block, keys in zip(batch["block"].to_pylist(), batch["keys"]):
            yield from _split_by_shard("uses", block, *load(keys.as_py()))


def _compute_block_derivatives(batches: Batches) -> Batches:
    """Compute each block's partial gradient and Hessian diagonal. The block's loss is stored with its first key."""
    for batch in batches:
        for block, pairs, weight_chunks in zip(
            batch["block"].to_pylist(), batch["pairs"], batch["sent"]
        ):
            labels, values, indices, order, shard_sizes = load(pairs.as_py())
            weights, sums, dense = (
                np.empty(len(order)),
                np.zeros((3, len(order))),
                slice(1, 1 + len(values)),
            )
            weights[order] = np.frombuffer(b"".join(weight_chunks.as_py()))

            margins = sum(
                (weights.take(row) for row in indices),
                weights[0] + np.einsum("j,ji", weights[dense], values),
            )
            softplus = np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
            probs = np.exp(margins - softplus)
            sums[2, 0] = (softplus - labels * margins).sum()
            for total, terms, factors in zip(
                sums, (probs - labels, probs * (1 - probs)), (values, values**2)
            ):
                for row in indices:
                    total += np.bincount(row, terms, len(order))
                total[0], total[dense] = terms.sum(), np.einsum("ji,i", factors, terms)
            yield from _split_by_shard("shares", block, sums.T[order], shard_sizes)


class _ParameterShard:
    """The parts of one shard, grouped by ``kind`` and sorted by ``number``.

    The ``routes`` part lists the shard's keys and the indices of those that each block uses. The ``point`` part holds
    each key's weight, gradient and preconditioner scale, and each ``step`` part holds a weight and a gradient delta.
    """

    def __init__(self, parts: pa.Table):
        self.number = parts["shard"][0].as_py()
        self.numbers = defaultdict(list)
        self.data = defaultdict(list)
        for kind, number, data in sorted(
            zip(*(parts[name].to_pylist() for name in ("kind", "number", "data")))
        ):
            self.numbers[kind].append(number)
            self.data[kind].append(data)

    def array(self, kind: str, dtype: type = float) -> np.ndarray:
        """Concatenate the parts of one kind into an array."""
        return np.frombuffer(b"".join(self.data[kind]), dtype)

    def routes(self) -> tuple[np.ndarray, list[int], np.ndarray, np.ndarray]:
        """Return the keys, the blocks that use them, those blocks' key indices, and each block's end offset."""
        return load(self.data["routes"][0])


def _build_routing_table(shard: _ParameterShard) -> pa.Table:
    keys, indices = np.unique(shard.array("uses", np.int64), return_inverse=True)
    ends = np.cumsum(
        [len(key_bytes) // keys.itemsize for key_bytes in shard.data["uses"]]
    )
    return _parts(
        [
            (
                shard.number,
                "routes",
                0,
                serialise(
                    (keys, shard.numbers["uses"], indices.astype(np.int32), ends)
                ),
            )
        ]
    )


def _extract_weights(shard: _ParameterShard) -> pa.Table:
    return pa.table(
        {"key": shard.routes()[0], "weight": shard.array("point").reshape(3, -1)[0]}
    )


@dataclass(frozen=True)
class _LineSearchTrial:
    """Shard-side operations for one line search trial in iteration ``number``.

    ``shares`` holds the coefficients of the step to try. If it is ``None``, the intercept-only model is evaluated.
    """

    number: int
    shares: np.ndarray | None
    prior_margin: float
    intercept: int
    c: float
    memory: int

    def _weights(
        self, shard: _ParameterShard, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the trial weights and the L-BFGS history."""
        history = shard.array("step", np.float32).reshape(-1, 2, len(keys))
        if self.shares is None:
            return np.where(keys == self.intercept, self.prior_margin, 0.0), history
        weights, gradient, scale = shard.array("point").reshape(3, -1)
        s_term, y_term = np.einsum(
            "ji,ijk->jk", self.shares[:-1].reshape(2, -1), history
        )
        return weights + s_term + scale * (y_term + self.shares[-1] * gradient), history

    def send(self, shard: _ParameterShard) -> pa.Table:
        """Return the trial weights that each block uses."""
        keys, blocks, indices, ends = shard.routes()
        chunks = np.split(self._weights(shard, keys)[0][indices], ends[:-1])
        return _parts(
            (shard.number, "weights", block, weights.tobytes())
            for block, weights in zip(blocks, chunks)
        )

    def receive(self, shard: _ParameterShard) -> pa.Table:
        """Return the new iterate, the step to it, and the shard's partial objective and inner products."""
        keys, _, indices, _ = shard.routes()
        weights, history = self._weights(shard, keys)
        loss_grad, hess_diag, loss = (
            self.c * np.bincount(indices, x)
            for x in shard.array("shares").reshape(-1, 3).T
        )
        penalised = np.where(keys == self.intercept, 0, weights)
        gradient = loss_grad + penalised
        scale = (1 + hess_diag) ** -_DAMPING
        outputs = {"point": np.stack([weights, gradient, scale])}
        if self.shares is not None:
            outputs["step"] = (outputs["point"] - shard.array("point").reshape(3, -1))[
                :2
            ].astype(np.float32)
            history = np.concatenate([history, [outputs["step"]]])[-self.memory :]
        v = np.vstack([history[:, 1], gradient])
        outputs["sums"] = np.append(
            loss.sum() + penalised @ penalised / 2,
            np.vstack([v * scale, history[:, 0]]) @ v.T,
        )
        return _parts(
            (shard.number, kind, self.number, values.tobytes())
            for kind, values in outputs.items()
        )


@dataclass(frozen=True)
class _OptimiserState:
    """The sharded weights and the aggregates that determine the next search direction.

    Each history entry, oldest first, has a weight delta ``s`` and a gradient delta ``y``. Let ``v`` be all the ``y``
    followed by the gradient. ``plain`` holds the inner products of each ``s`` with each ``v`` that is at least as
    recent, and ``scaled`` holds the preconditioned inner products among the ``v``.
    """

    table: DataFrame
    objective: float
    plain: np.ndarray
    scaled: np.ndarray

    def direction(self) -> tuple[np.ndarray, float]:
        """Compute the search direction with the L-BFGS two-loop recursion.

        Returns its coefficients for the ``s`` and the scaled ``v``, and the directional derivative along it.
        """
        history_size = len(self.plain)
        s_coefs = np.zeros(history_size)
        v_coefs = np.append(np.zeros(history_size), -1.0)
        for i in reversed(range(history_size)):
            s_coefs[i] = self.plain[i] @ v_coefs / self.plain[i, i]
            v_coefs[i] = -s_coefs[i]
        if history_size:
            v_coefs *= self.plain[-1, -2] / self.scaled[-2, -2]
        else:
            # With no history, take a short step whose predicted decrease is at most a fifth of the objective.
            v_coefs /= max(10, 5 * self.scaled[0, 0] / self.objective)
        for i in range(history_size):
            s_coefs[i] -= (
                self.scaled[i] @ v_coefs + s_coefs[:i] @ self.plain[:i, i]
            ) / self.plain[i, i]
        return np.append(s_coefs, v_coefs), float(
            self.scaled[-1] @ v_coefs + s_coefs @ self.plain[:, -1]
        )


def _apply_per_shard(
    dfs: Sequence[DataFrame],
    func: Callable[[_ParameterShard], pa.Table],
    schema: str = _SHARD_PART_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each shard's parts. The inputs are co-partitioned by shard, so no shuffle is needed."""
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("shard")
        .applyInArrow(lambda parts: func(_ParameterShard(parts)), schema)
    )


def _sum_partition_arrays(batches: Batches) -> Batches:
    if arrays := [
        np.frombuffer(data) for batch in batches for data in batch["data"].to_pylist()
    ]:
        yield pa.record_batch({"data": [sum(arrays).tobytes()]})


class _LbfgsOptimiser:
    """Distributed L-BFGS over blocks partitioned by ID, with a routing table and update history for each shard."""

    def __init__(
        self,
        layout: PartitionLayout,
        blocks: DataFrame,
        intercept_key: int,
        settings: TableLogistic,
    ):
        self._layout = layout
        self._intercept = intercept_key
        self._settings = settings
        self._blocks = layout.keep(layout.deal(blocks.drop("keys"), "block"))
        block_keys = layout.deal(
            blocks.drop("pairs").mapInArrow(_emit_block_keys, _SHARD_PART_SCHEMA),
            "shard",
        )
        self._routes = layout.keep(
            layout.deal(_apply_per_shard([block_keys], _build_routing_table), "shard")
        )
        self._steps: list[DataFrame] = []

    def run(self, prior_margin: float) -> DataFrame:
        """Optimise starting from the intercept-only model and return the ``weight`` of each ``key``."""
        settings = self._settings
        trial_args = prior_margin, self._intercept, settings.c, settings.memory
        state = self._evaluate(_LineSearchTrial(0, None, *trial_args))
        objectives, step_size = [state.objective], 1.0
        while len(objectives) <= settings.iterations:
            direction, slope = state.direction()
            if -slope * step_size < 1e-12 * state.objective:
                break
            trial = _LineSearchTrial(
                len(objectives), step_size * direction, *trial_args
            )
            trial_state = self._evaluate(
                trial, state.table.filter("kind = 'point'"), *self._steps
            )
            if (
                trial_state.objective
                > state.objective + _SUFFICIENT_DECREASE * step_size * slope
            ):
                self._layout.discard(trial_state.table)
                step_size *= _BACKTRACK_FACTOR
                continue
            self._steps.append(
                self._layout.keep(trial_state.table.filter("kind = 'step'"))
            )
            self._layout.discard(state.table, *self._steps[: -settings.memory])
            state, step_size, self._steps = (
                trial_state,
                1.0,
                self._steps[-settings.memory :],
            )
            objectives.append(state.objective)
            improvement = objectives[(len(objectives) - 1) // 2] - state.objective
            if (
                len(objectives) > settings.memory
                and improvement < settings.tolerance * state.objective
            ):
                break
        else:
            logging.getLogger(__name__).warning(
                "The logistic fit has not converged in %d steps", len(objectives) - 1
            )
        logging.getLogger(__name__).info(
            "The objective is %.6g after %d steps", state.objective, len(objectives) - 1
        )
        return _apply_per_shard(
            [self._routes, state.table], _extract_weights, "key LONG, weight DOUBLE"
        )

    def _evaluate(
        self, trial: _LineSearchTrial, *state_dfs: DataFrame
    ) -> _OptimiserState:
        """Evaluate the objective and gradient at the trial weights in one pass over the blocks."""
        shard_dfs = [self._routes, *state_dfs]
        weights = self._layout.deal(
            _apply_per_shard(shard_dfs, trial.send).withColumnRenamed(
                "number", "block"
            ),
            "block",
        )
        by_block = weights.groupBy("block").agg(
            F.expr("sort_array(collect_list((shard, data))).data AS sent")
        )
        partials = self._blocks.join(by_block.hint("shuffle_hash"), "block").mapInArrow(
            _compute_block_derivatives, _SHARD_PART_SCHEMA
        )
        updated = _apply_per_shard(
            [*shard_dfs, self._layout.deal(partials, "shard")], trial.receive
        )
        table = self._layout.keep(self._layout.deal(updated, "shard"))
        by_core = table.filter("kind = 'sums'").coalesce(
            self._layout.spark.sparkContext.defaultParallelism
        )
        sums = sum(
            np.frombuffer(row.data)
            for row in by_core.mapInArrow(
                _sum_partition_arrays, "data BINARY"
            ).collect()
        )
        n_vectors = 1 + min(len(state_dfs), self._settings.memory)
        scaled, unscaled = np.split(sums[1:].reshape(-1, n_vectors), [n_vectors])
        return _OptimiserState(table, float(sums[0]), np.triu(unscaled), scaled)

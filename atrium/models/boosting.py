"""Softmax boosting for all malls at once, implemented as joins and aggregations over their fingerprints.

Each round adds new trees for every shop (see :mod:`atrium.models.trees`), cycling through the shop's access points
as anchors in descending order of prominence. Trees are grown level by level (see :mod:`atrium.models.histograms`).

Visits are partitioned once into buckets (the ``lane`` column) and stay there with their margins for all rounds. A
small mall has one bucket, and a large mall is salted across several. A small mall needs no data from other tasks, so
it runs all its rounds in one task (see :mod:`atrium.models.lane_arrays`). A large mall pre-aggregates histograms per
bucket and shuffles only those and its trees. Only the smaller of two sibling nodes is aggregated; the other's
histogram is derived by subtraction from the parent's (Ke et al., 2017). All sums are integers, so none of these
optimisations changes the trees.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, GroupedData, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from atrium.models import histograms, lane_arrays, trees
from atrium.models.trees import CHANCE, UNITS
from atrium.operators.joins import SizedTable, lookup
from atrium.session import run_concurrently
from atrium.sources.layout import PartitionLayout
from atrium.sources.scratch import stage
from atrium.sources.writers import write_table

_CLASS_KEYS = ["mall_id", "label"]
_NODE_KEYS = ["tree", "node", "lane"]
_SUM_COLUMNS = ("visits", "actual", "expected")
_EXPLODE_BUCKETS_SQL = "explode(transform(sequence(0L, lanes - 1), salt -> xxhash64(mall_id) ^ salt)) AS lane"
_MIN_VISITS_PER_TASK = 1_000
# Mall sizes are skewed, so schedule several tasks per core.
_TASKS_PER_CORE = 4
_REPORTS_PER_TASK = 20_000
# A large mall's buckets are processed row by row, so they are smaller than a single-bucket mall by this factor.
_NARROWING_FACTOR = 8
# A single-bucket mall holds one margin per visit and shop.
_MARGINS_PER_BUCKET = 40_000_000
_SHOPS_PER_VOTE_GROUP = 512
# Use sort-based aggregation, since lists are collected from rows that are already sorted.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    ``depth`` includes the root. If ``patience`` is set, a mall stops early after that many rounds without a lower
    error count. ``smoothing`` is added to a leaf's actual and expected visit counts, and a split must improve the log
    likelihood by more than ``min_gain``. ``seed`` breaks ties between equally prominent anchors. A mall with up to
    ``lane_visits`` visits has one bucket, and a larger mall gets one bucket per ``lane_visits / 8`` visits. This
    bounds the work per task and does not affect the model.
    """

    rate: float = 0.1
    depth: int = 9
    rounds: int = 60
    patience: int | None = 15
    seed: int = 0
    trees_per_round: int = 1
    smoothing: float = 0.1
    min_gain: float = 0.1
    lane_visits: int = 160_000

    def __post_init__(self) -> None:
        if not 2 <= self.depth <= 30 or self.rounds < 1:
            raise ValueError(
                "A mall's model needs at least one round, and a depth from 2 to 30"
            )


def choose_anchors(visits: DataFrame, settings: BoostingSettings) -> DataFrame:
    """Rank each shop's access points by summed squared signal strength, adding rank ``turn`` and count ``turns``."""
    readings = visits.selectExpr(
        *_CLASS_KEYS, "explode(loudness) AS (anchor, loudness)"
    )
    prominence = readings.groupBy(*_CLASS_KEYS, "anchor").agg(
        F.expr("sum(loudness * loudness) AS prominence")
    )
    rank_window = Window.partitionBy(*_CLASS_KEYS).orderBy(
        F.desc("prominence"), F.xxhash64("anchor", F.lit(settings.seed))
    )
    is_used = F.col("turn") <= settings.rounds * settings.trees_per_round
    ranked = prominence.withColumn("turn", F.row_number().over(rank_window)).where(
        is_used
    )
    return ranked.withColumn(
        "turns", F.max("turn").over(Window.partitionBy(*_CLASS_KEYS))
    ).drop("prominence")


class _BucketedTrainingState:
    """Holds the visits, margins and shop anchors of the large malls that are still training.

    A tree's nodes and histograms are co-located in one bucket of its mall, given by the ``home`` column.
    """

    def __init__(
        self,
        layout: PartitionLayout,
        visits: DataFrame,
        anchors: DataFrame,
        settings: BoostingSettings,
    ):
        self._layout = layout
        self._settings = settings
        self._anchors = layout.keep(layout.deal(layout.adopt(anchors), "lane"))
        self.visits = layout.keep(
            trees.without_margins(layout.deal(layout.adopt(visits), "lane"))
        )

    def grow(self, round_number: int) -> DataFrame:
        """Grow one round's trees level by level until no node can be split further, and return their nodes."""
        settings = self._settings
        max_levels = self._settings.depth - 1
        turn_offset = (round_number - 1) * settings.trees_per_round
        train_visits = self.visits.where("learned")
        roots = self._anchors.where(
            f"pmod(turn - 1 - {turn_offset}, turns) < {settings.trees_per_round}"
        )
        root_pairs = self._meet(train_visits, roots).selectExpr("*", "1L AS node")
        nodes, is_growing = self._keep(
            self._split(root_pairs, histograms.OF_ROOTS, last=max_levels == 1)
        )
        level = 1
        while is_growing:
            level, parents = level + 1, nodes
            parents.createOrReplaceTempView("parents")
            pairs = self._meet(
                train_visits, self.assemble(parents).where("size(smaller) > 0")
            )
            # Filter with explode: predicate pushdown would duplicate the tree traversal expression.
            smaller_node_sql = f"explode(array_intersect(smaller, array({trees.walk(max_levels)}))) AS node"
            new_nodes = self._split(
                pairs.selectExpr("*", smaller_node_sql),
                histograms.OF_SIBLINGS,
                last=level == max_levels,
            )
            nodes, is_growing = self._keep(
                new_nodes.union(
                    parents.selectExpr(*_NODE_KEYS, "NULL", "NULL", "split")
                )
            )
            self._layout.discard(parents)
        logging.getLogger(__name__).info(
            "Round %d took %d passes over the visits", round_number, level
        )
        return nodes

    def assemble(self, nodes: DataFrame, *extra_keys: str) -> DataFrame:
        """Return one row per tree, with its ``nodes`` map and the ``smaller`` child of each of its latest splits."""
        nodes_by_tree = nodes.groupBy("tree", "lane", *extra_keys).agg(
            F.expr(
                "map_from_entries(sort_array(collect_list((node, split)))) AS nodes"
            ),
            F.expr("collect_list(smaller) AS smaller"),
        )
        return self._anchors.join(nodes_by_tree.hint("shuffle_hash"), ["tree", "lane"])

    def advance(self, nodes: DataFrame) -> None:
        """Add a round's leaf values to the margins of all visits."""
        pairs = self._meet(
            self.visits.select("row_id", "lane", "cells"), self.assemble(nodes)
        )
        self._replace_visits(
            trees.with_margins(
                self.visits, pairs, self._settings.depth, ["row_id", "lane"]
            )
        )

    def retain(self, malls: DataFrame) -> None:
        """Keep only the visits of the given malls."""
        self._replace_visits(
            self.visits.join(
                malls.selectExpr(_EXPLODE_BUCKETS_SQL), "lane", "left_semi"
            )
        )

    def _replace_visits(self, visits: DataFrame) -> None:
        previous_visits, self.visits = self.visits, self._layout.keep_measured(visits)
        self._layout.discard(previous_visits)

    def _keep(self, nodes: DataFrame) -> tuple[DataFrame, bool]:
        materialised, metrics = self._layout.keep_observing(
            nodes, "count(smaller) > 0 AS growing"
        )
        return materialised, metrics["growing"]

    def _meet(self, visits: DataFrame, trees_df: DataFrame) -> DataFrame:
        """Join visits to the trees whose anchor they detect, replicating each mall's trees to all its buckets."""
        replicated = self._layout.deal(
            trees_df.selectExpr("* EXCEPT (lane)", _EXPLODE_BUCKETS_SQL), "lane"
        )
        return trees.by_anchor(visits).join(
            replicated.hint("shuffle_hash"), ["lane", "anchor"]
        )

    def _split(self, pairs: DataFrame, histogram_sql: str, last: bool) -> DataFrame:
        """Build node histograms per bucket, shuffle them to each tree's home bucket and choose the best splits."""
        weights = (
            "1L AS visits",
            "bigint(label = true_label) AS actual",
            f"ceil({CHANCE} * {UNITS}) AS expected",
        )
        weighted = pairs.selectExpr(*_NODE_KEYS, "home", "cells", *weights)
        exploded = weighted.selectExpr(
            "* EXCEPT (cells)", "explode(cells) AS (feature, bin)"
        )
        grouped = exploded.groupBy(*_NODE_KEYS, "home", "feature", "bin")
        partial_sums = grouped.agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        ).withColumn("lane", F.col("home"))
        self._layout.deal(partial_sums, "lane").createOrReplaceTempView("counted")
        rate = self._settings.rate
        smoothing = self._settings.smoothing
        min_gain = self._settings.min_gain
        return self._layout.spark.sql(
            histograms.best_splits(histogram_sql, rate, smoothing, min_gain, last)
        )


def _compute_round_progress(
    visits: DataFrame, round_number: int, previous: DataFrame | None
) -> DataFrame:
    """Return each mall's ``errors`` after a round, and ``best``: the lowest count so far and its earliest round."""
    prediction = F.when(F.size("margins") > 0, trees.likeliest_label()).otherwise(
        F.col("placed")
    )
    by_mall = visits.withColumn("answer", F.when(F.col("watched"), prediction)).groupBy(
        "mall_id", "lanes"
    )
    errors_sql = "count_if(watched AND (answer = true_label) IS NOT TRUE) AS errors"
    current = by_mall.agg(F.expr("count_if(watched) AS visits"), F.expr(errors_sql))
    current = current.selectExpr(
        "*", f"{round_number} AS round", f"(errors, {round_number} AS round) AS best"
    )
    if previous is None:
        return current
    previous_best = previous.selectExpr("mall_id", "lanes", "best AS earlier")
    return (
        current.join(previous_best, ["mall_id", "lanes"])
        .withColumn("best", F.least("best", "earlier"))
        .drop("earlier")
    )


def boost(
    visits: DataFrame,
    anchors: DataFrame,
    settings: BoostingSettings,
    progress_path: str,
) -> tuple[DataFrame, DataFrame | None]:
    """Train and return all trees with their ``round`` and, if ``patience`` is set, each mall's errors per round.

    Trees are trained on visits flagged ``learned`` and evaluated on those flagged ``watched``. A visit that matches
    no tree falls back to the label in ``placed``. ``anchors`` must include the mall's shop count as ``shops``.
    Error counts are written to subdirectories of ``progress_path``, after every round in the case of large malls.
    """
    sizes = visits.groupBy("mall_id").agg(
        F.expr("count(*) AS size"), F.expr("coalesce(max(label), 0) + 1 AS labels")
    )
    is_small = (
        f"size <= {settings.lane_visits} AND size * labels <= {_MARGINS_PER_BUCKET}"
    )
    num_buckets_sql = f"if({is_small}, 1, greatest(2, ceil(size * {_NARROWING_FACTOR} / {settings.lane_visits}))) AS lanes"
    malls = stage(sizes.selectExpr("mall_id", "size", num_buckets_sql))
    small_total, large_total = (
        malls.selectExpr("sum(if(lanes = 1, size, 0))", "sum(if(lanes > 1, size, 0))")
        .fillna(0)
        .first()
    )
    strategies = (
        [(_boost_small_malls, "lanes = 1", small_total)]
        if small_total or not large_total
        else []
    )
    if large_total:
        strategies.append((_boost_large_malls, "lanes > 1", large_total))
    jobs = (
        partial(
            boost_fn,
            visits,
            anchors,
            SizedTable.of(malls.where(condition)),
            total,
            settings,
            progress_path,
        )
        for boost_fn, condition, total in strategies
    )
    models, progress_dfs = zip(*run_concurrently(visits.sparkSession, *jobs))
    progress = (
        reduce(DataFrame.unionByName, progress_dfs).drop("lanes")
        if settings.patience
        else None
    )
    return reduce(DataFrame.unionByName, models), progress


def compute_votes(reports: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Return a ``votes`` map from label to summed leaf values for each ``row_id`` that matches at least one tree.

    Each bucket of a mall's reports is cogrouped with the trees of a block of its shops, so report-tree pairs are
    never shuffled.
    """
    sizes = reports.groupBy("mall_id").agg(F.expr("count(*) AS size"))
    blocks = trees_df.groupBy("mall_id").agg(
        F.expr(f"max(label) DIV {_SHOPS_PER_VOTE_GROUP} AS last_block")
    )
    malls = SizedTable.of(
        sizes.join(blocks, "mall_id").withColumn(
            "lanes", F.ceil(F.col("size") / _REPORTS_PER_TASK)
        )
    )
    keyed_reports = lookup(
        reports.where("row_id IS NOT NULL"), malls, "mall_id", "inner"
    ).selectExpr(
        *(
            "mall_id AS mall",
            "pmod(xxhash64(row_id), lanes) AS lane",
            "explode(sequence(0L, last_block)) AS block",
        ),
        *("bigint(row_id) AS row_id", *lane_arrays.CELLS),
    )
    keyed_trees = lookup(trees_df, malls, "mall_id", "inner").selectExpr(
        *(
            "mall_id AS mall",
            "explode(sequence(0L, lanes - 1)) AS lane",
            f"label DIV {_SHOPS_PER_VOTE_GROUP} AS block",
        ),
        *(
            "label",
            "shops",
            "anchor",
            "map_keys(nodes) AS numbers",
            "map_values(nodes) AS splits",
        ),
    )
    total = malls.table.agg(F.sum("size")).first()[0] or 0
    keyed_reports, keyed_trees = (
        _repartition_and_group(df, total, "mall", "lane", "block")
        for df in (keyed_reports, keyed_trees)
    )
    block_votes = keyed_reports.cogroup(keyed_trees).applyInArrow(
        lane_arrays.vote, from_arrow_schema(lane_arrays.VOTES)
    )
    report_votes = block_votes.groupBy("row_id", "shops").agg(
        F.expr("sort_array(collect_list((labels, margins))) AS blocks")
    )
    votes_sql = (
        "map_from_arrays(flatten(blocks.labels), flatten(blocks.margins)) AS votes"
    )
    return report_votes.selectExpr("row_id", "shops", votes_sql)


def _choose_num_tasks(spark: SparkSession, num_reports: int) -> int:
    target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(
        1,
        min(target_tasks, num_reports // _MIN_VISITS_PER_TASK),
        num_reports // _REPORTS_PER_TASK,
    )


def _repartition_and_group(df: DataFrame, num_reports: int, *keys: str) -> GroupedData:
    return df.repartition(
        _choose_num_tasks(df.sparkSession, num_reports), *keys
    ).groupBy(*keys)


def _boost_small_malls(
    visits: DataFrame,
    anchors: DataFrame,
    malls: SizedTable,
    total: int,
    settings: BoostingSettings,
    progress_path: str,
) -> tuple[DataFrame, DataFrame | None]:
    num_tasks = _choose_num_tasks(visits.sparkSession, total)
    # Assign the largest malls to the first tasks, so they start early and do not become stragglers.
    num_priority_tasks = num_tasks // _TASKS_PER_CORE
    is_large = f"size > {total // num_tasks} AND {num_priority_tasks} > 0"
    task_sql = f"if({is_large}, pmod(hash(mall_id), {num_priority_tasks or 1}), {num_priority_tasks} + pmod(hash(mall_id), {num_tasks})) AS task"

    def group_by_mall(df: DataFrame, *columns: str) -> GroupedData:
        joined = lookup(df, malls, "mall_id", "inner")
        keyed = joined.selectExpr(
            task_sql, "mall_id AS mall", "int(label) AS label", *columns
        )
        return keyed.repartitionById(num_priority_tasks + num_tasks, "task").groupBy(
            "task", "mall"
        )

    cogrouped = group_by_mall(
        visits, "learned", "watched", "placed", *lane_arrays.CELLS
    ).cogroup(group_by_mall(anchors, "shops", "anchor", "turn", "turns"))
    schema = from_arrow_schema(lane_arrays.GROWN)
    results = stage(
        cogrouped.applyInArrow(
            lambda mall_visits, mall_anchors: lane_arrays.boost(
                mall_visits, mall_anchors, settings
            ),
            schema,
        )
    )
    model = results.where("errors IS NULL").select(
        *_CLASS_KEYS, "shops", "anchor", "round", "nodes"
    )
    if not settings.patience:
        return model, None
    best_sql = "(best_errors AS errors, best_round AS round) AS best"
    progress = results.where("errors IS NOT NULL").selectExpr(
        "mall_id", "1L AS lanes", "visits", "errors", "round", best_sql
    )
    return model, write_table(progress, f"{progress_path}/whole-malls")


def _boost_large_malls(
    visits: DataFrame,
    anchors: DataFrame,
    malls: SizedTable,
    total: int,
    settings: BoostingSettings,
    progress_path: str,
) -> tuple[DataFrame, DataFrame | None]:
    spark = visits.sparkSession
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total // _MIN_VISITS_PER_TASK
    )
    bucketed_visits = lookup(visits, malls, "mall_id", "inner").selectExpr(
        *(
            "row_id",
            "mall_id",
            "lanes",
            "cells",
            "label AS true_label",
            "learned",
            "watched",
            "placed",
        ),
        "xxhash64(mall_id) ^ pmod(xxhash64(row_id), lanes) AS lane",
    )
    bucketed_anchors = lookup(anchors, malls, "mall_id", "inner").selectExpr(
        "* EXCEPT (size)",
        "xxhash64(mall_id, label, anchor) AS tree",
        "xxhash64(mall_id) ^ pmod(tree, lanes) AS lane",
        "lane AS home",
    )
    with PartitionLayout(
        spark, max(min_partitions, total // _REPORTS_PER_TASK), _SORT_AGGREGATE_CONF
    ) as layout:
        state, round_nodes, round_paths, progress = (
            _BucketedTrainingState(layout, bucketed_visits, bucketed_anchors, settings),
            [],
            [],
            None,
        )
        for round_number in range(1, settings.rounds + 1):
            nodes = state.grow(round_number)
            round_nodes.append(nodes.selectExpr("*", f"{round_number} AS round"))
            if round_number < settings.rounds or settings.patience:
                state.advance(nodes)
            if not settings.patience:
                continue
            round_paths.append(f"{progress_path}/round-{round_number:04d}")
            is_improving, observation = (
                f"round - best.round < {settings.patience}",
                Observation(),
            )
            progress = _compute_round_progress(state.visits, round_number, progress)
            metrics = F.expr("count(*) AS malls"), F.expr(
                f"count_if({is_improving}) AS improving"
            )
            progress.observe(observation, *metrics).write.parquet(
                round_paths[-1], mode="overwrite"
            )
            progress = layout.spark.read.schema(progress.schema).parquet(
                round_paths[-1]
            )
            if not observation.get["improving"]:
                break
            if observation.get["improving"] < observation.get["malls"]:
                state.retain(progress.where(is_improving))
        trees_df = state.assemble(reduce(DataFrame.union, round_nodes), "round")
        model = layout.release(
            trees_df.select(*_CLASS_KEYS, "shops", "anchor", "round", "nodes")
        )
    return model, (
        spark.read.schema(progress.schema).parquet(*round_paths)
        if round_paths
        else None
    )

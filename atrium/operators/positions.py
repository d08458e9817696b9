"""Estimate shop positions from the GPS fixes of their visitors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.joins import lookup
from atrium.operators.popularity import count_by
from atrium.session import get_parallelism
from atrium.sources.scratch import checkpoint

TOLERANCE = 1e-6
MAX_EXACT_FIXES = 4096

# Each step shrinks the search region by a constant factor; this many reach 1e-9 degrees from global scale.
_ELLIPSOID_STEPS = 210


def compute_shop_centroids(shops: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute each shop's mean GPS fix and visit count; shops without visits keep their listed position."""
    centroids = visits.groupBy("shop_id").agg(
        F.expr("count(*) AS visits"),
        F.expr("avg(longitude) AS x"),
        F.expr("avg(latitude) AS y"),
    )
    return shops.join(centroids, "shop_id", "left").selectExpr(
        "shop_id",
        "coalesce(visits, 0) AS visits",
        "coalesce(x, longitude) AS longitude_mean",
        "coalesce(y, latitude) AS latitude_mean",
    )


def find_stuck_fixes(visits: DataFrame, min_shops: int = 3) -> DataFrame:
    """Find identical coordinates reported from at least ``min_shops`` shops in a mall.

    This happens, for example, when phones fall back to a cell tower's location. Each row includes
    its ``visits``, the number of distinct ``shops``, and its ``share`` of the mall's visits.
    """
    fix_keys = ["mall_id", "longitude", "latitude"]
    fixes = checkpoint(
        visits.groupBy(*fix_keys).agg(
            F.expr("count(*) AS visits"), F.expr("count(DISTINCT shop_id) AS shops")
        )
    )
    per_mall = fixes.groupBy("mall_id").agg(F.expr("sum(visits) AS in_mall"))
    stuck_fixes = lookup(fixes.filter(f"shops >= {min_shops}"), per_mall, "mall_id")
    return stuck_fixes.selectExpr(*fixes.columns, "visits / in_mall AS share")


def shop_geometric_medians(
    visits: DataFrame, tolerance: float = TOLERANCE, exact_fixes: int = MAX_EXACT_FIXES
) -> DataFrame:
    """Compute each shop's geometric median, minimising mean distance (``spread``) to within ``tolerance``.

    For shops with more than ``exact_fixes`` distinct fixes, the fixes are first aggregated into a
    polar grid centred on the current estimate, whose size is independent of the number of fixes.
    Aggregation can only reduce the spread, so the optimum over the cells is a lower bound. A shop has
    converged once its true spread is close to that bound; otherwise it is retried on a finer,
    recentred grid.
    """
    fixes = checkpoint(
        count_by(visits, "shop_id", "longitude", "latitude", name="weight")
    )
    centres = (
        fixes.groupBy("shop_id")
        .agg(
            F.expr("count(*) AS fixes"),
            F.expr("approx_percentile(longitude, 0.5, 1000) AS x"),
            F.expr("approx_percentile(latitude, 0.5, 1000) AS y"),
        )
        .filter(f"fixes > {exact_fixes}")
    )
    converged_sql = f"spread - bound <= {tolerance / 2}D"
    converged_dfs = []
    for iteration in count(1):
        cells = _aggregate_polar_cells(
            lookup(fixes, centres, "shop_id"), tolerance, rings_per_octave=4 * iteration
        )
        estimates = checkpoint(_compute_spread(fixes, _estimate_medians(cells)))
        converged_dfs.append(estimates.filter(converged_sql))
        centres = estimates.filter(f"NOT {converged_sql}").select("shop_id", "x", "y")
        if centres.isEmpty():
            break
        fixes = checkpoint(fixes.join(centres, "shop_id", "left_semi"))
    return reduce(DataFrame.unionByName, converged_dfs).selectExpr(
        "shop_id", "visits", "x AS longitude", "y AS latitude", "spread"
    )


def _aggregate_polar_cells(
    fixes: DataFrame, tolerance: float, rings_per_octave: int
) -> DataFrame:
    """Aggregate fixes that have a centre ``(x, y)`` into weighted cell means; pass the rest through.

    Sectors narrow with distance, so aggregation reduces the mean distance from the centre by at most
    a quarter of the tolerance.
    """
    radius_sql = f"greatest(hypot(longitude - x, latitude - y), {tolerance / 16}D)"
    sector_angle_sql = f"sqrt({2 * tolerance}D / pow(2, ring / {rings_per_octave}))"
    cells = (
        fixes.filter("x IS NOT NULL")
        .withColumn("ring", F.expr(f"ceil(log2({radius_sql}) * {rings_per_octave})"))
        .groupBy(
            "shop_id",
            "ring",
            F.expr(f"floor(atan2(latitude - y, longitude - x) / {sector_angle_sql})"),
        )
        .agg(
            F.expr("sum(longitude * weight) / sum(weight) AS longitude"),
            F.expr("sum(latitude * weight) / sum(weight) AS latitude"),
            F.expr("sum(weight) AS weight"),
        )
    )
    columns = ["shop_id", "longitude", "latitude", "weight"]
    return cells.select(*columns).unionByName(
        fixes.filter("x IS NULL").select(*columns)
    )


def _estimate_medians(cells: DataFrame) -> DataFrame:
    per_shop = (
        cells.repartition(get_parallelism(cells.sparkSession), "shop_id")
        .groupBy("shop_id")
        .agg(
            F.expr("sort_array(collect_list((longitude, latitude, weight))) AS points")
        )
    )
    return per_shop.mapInArrow(
        _estimate_median_batches, "shop_id STRING, x DOUBLE, y DOUBLE, bound DOUBLE"
    )


def _compute_spread(fixes: DataFrame, estimates: DataFrame) -> DataFrame:
    return (
        fixes.join(estimates, "shop_id")
        .groupBy("shop_id", "x", "y", "bound")
        .agg(
            F.expr("sum(weight) AS visits"),
            F.expr(
                "sum(weight * hypot(longitude - x, latitude - y)) / sum(weight) AS spread"
            ),
        )
    )


def _estimate_median_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        longitude, latitude, weight = (
            field.to_numpy() for field in batch["points"].flatten().flatten()
        )
        group_sizes = batch["points"].value_lengths().to_numpy()
        medians, spreads = compute_geometric_medians(
            longitude + 1j * latitude, weight, group_sizes
        )
        yield pa.record_batch(
            {
                "shop_id": batch["shop_id"],
                "x": medians.real,
                "y": medians.imag,
                "bound": spreads,
            }
        )


def compute_geometric_medians(
    points: np.ndarray, weights: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the geometric median and spread of each contiguous group of weighted points in the complex plane.

    Uses the ellipsoid method: an ellipse with semi-axes ``a`` and ``b`` contains the optimum, and
    each step discards the half in the gradient direction. Unlike Weiszfeld's algorithm, it does not
    stall on a data point or converge slowly where the objective is flat between two distant clusters.
    """
    group_starts = np.cumsum(group_sizes) - group_sizes
    normalised_weights = weights / np.repeat(
        np.add.reduceat(weights, group_starts), group_sizes
    )
    centre = np.add.reduceat(normalised_weights * points, group_starts)
    a = (
        np.maximum.reduceat(
            np.abs(points - np.repeat(centre, group_sizes)), group_starts
        )
        + 0j
    )
    b = 1j * a
    best_centre = centre
    min_spread = np.full(len(group_sizes), np.inf)
    for _ in range(_ELLIPSOID_STEPS):
        offsets = np.repeat(centre, group_sizes) - points
        distances = np.abs(offsets)
        spread = np.add.reduceat(normalised_weights * distances, group_starts)
        best_centre = np.where(spread < min_spread, centre, best_centre)
        min_spread = np.minimum(spread, min_spread)

        gradient = np.add.reduceat(
            offsets * (normalised_weights / np.maximum(distances, 1e-300)), group_starts
        )
        angle = np.arctan2((b.conj() * gradient).real, (a.conj() * gradient).real)
        ascent_axis = a * np.cos(angle) + b * np.sin(angle)
        conjugate_axis = b * np.cos(angle) - a * np.sin(angle)
        centre = centre - ascent_axis / 3
        a = ascent_axis * 2 / 3
        b = conjugate_axis * 2 / np.sqrt(3)
    return best_centre, min_spread

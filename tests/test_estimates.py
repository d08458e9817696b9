"""Check the error bounds of approximate and randomised queries against brute-force results."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from atrium.operators import sketches, splits
from atrium.operators.positions import shop_geometric_medians
from atrium.queries.catalogue import get_query_registry
from atrium.sources.inputs import Inputs
from tests.comparing import rows
from tests.samples import create_df


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def inputs(spark, data_dir):
    return Inputs.from_folder(spark, data_dir, "visits", "requests")


@pytest.fixture
def run(spark, data_dir):
    return lambda query: get_query_registry()[query](spark, data_dir)


def extract_bssids(report) -> set[str]:
    return {reading.split("|")[0] for reading in report.wifi_infos.split(";")}


def test_gps_error_quantiles_have_rank_error_within_half_percent(inputs, run):
    shops_by_id = {shop.shop_id: shop for shop in inputs.shops.collect()}
    errors_by_mall = defaultdict(list)
    for visit in inputs.visits.collect():
        dx = visit.longitude - shops_by_id[visit.shop_id].longitude
        dy = visit.latitude - shops_by_id[visit.shop_id].latitude
        errors_by_mall[visit.mall_id].append(dx * dx + dy * dy)
    estimates = run("approx_gps_error_quantiles").collect()
    assert {row.mall_id: row.visits for row in estimates} == {
        mall: len(errors) for mall, errors in errors_by_mall.items()
    }
    for mall_id, visit_count, *quantiles in estimates:
        ranked = [None, *sorted(errors_by_mall[mall_id])]
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                ranked[math.ceil((q - 0.005) * visit_count)]
                <= estimate
                <= ranked[math.ceil((q + 0.005) * visit_count)]
            )


def test_finds_frequent_access_points_in_long_tailed_data(spark):
    rng, num_scans = random.Random(2), 30_000
    scans = [
        [f"b_{int(rng.paretovariate(0.4))}" for _ in range(3)] for _ in range(num_scans)
    ]
    exact_counts = Counter(bssid for scan in scans for bssid in set(scan))
    reports_df = create_df(
        spark,
        [(";".join(f"{bssid}|-50|" for bssid in scan),) for scan in scans],
        "wifi_infos STRING",
    )
    heavy_hitters = sketches.find_frequent_access_points(reports_df).collect()
    assert {row.bssid for row in heavy_hitters} >= {
        bssid for bssid, count in exact_counts.items() if count >= 0.005 * num_scans
    }
    for row in heavy_hitters:
        assert row.total_scans == num_scans
        assert exact_counts[row.bssid] >= 0.0045 * num_scans
        assert 0 <= exact_counts[row.bssid] - row.scans <= 0.0005 * num_scans


def test_random_split_selects_20_percent_regardless_of_partitioning(
    spark, odd, odd_dir
):
    assignments = [
        rows(
            splits.number_visits(visits_df).select(
                "row_id", "shop_id", splits.assign_random_split()
            )
        )
        for visits_df in (odd.visits, odd.visits.repartition(7))
    ]
    assert (
        assignments[0]
        == assignments[1]
        == rows(
            get_query_registry()["random_visit_split"](spark, odd_dir).drop(
                "time_stamp"
            )
        )
    )
    total = len(assignments[0])
    assert abs(
        sum(split == "fit" for *_, split in assignments[0]) - 0.2 * total
    ) <= 2 * math.sqrt(total)


def min_mean_distance(points: np.ndarray) -> float:
    """Find the minimum mean distance to ``points`` by nested ternary search over x and y."""

    def ternary_search(objective, low, high):
        for _ in range(60):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    def minimise_over_y(x):
        return ternary_search(
            lambda y: np.abs(points - complex(x, y)).mean(),
            points.imag.min(),
            points.imag.max(),
        )

    return ternary_search(minimise_over_y, points.real.min(), points.real.max())


@pytest.mark.parametrize("exact_fixes", [4096, 3])
def test_geometric_medians_are_within_tolerance_on_edge_cases(spark, exact_fixes):
    rng = np.random.default_rng(4)

    def sample_cluster(centre, size, stddev=2e-4):
        return centre + stddev * (rng.normal(size=size) + 1j * rng.normal(size=size))

    point_sets = {
        "single": np.array([120 + 30j]),
        "pair": np.array([120 + 30j, 0j]),
        "outliers": np.concatenate(
            [sample_cluster(120 + 30j, 400), sample_cluster(60 + 10j, 20, 20), [0j] * 5]
        ),
        "on a mast": np.concatenate(
            [[120 + 30j] * 60, sample_cluster(120.001 + 30j, 59)]
        ),
        "flat valley": np.concatenate(
            [sample_cluster(100 + 30j, 101), sample_cluster(-100 - 30j, 100)]
        ),
        "on a line": 100 + 30j + rng.exponential(size=301) * (1 + 1j),
    }
    gps_fixes = [
        (name, point.real, point.imag)
        for name, points in point_sets.items()
        for point in points
    ]
    visits_df = create_df(
        spark, gps_fixes, "shop_id STRING, longitude DOUBLE, latitude DOUBLE"
    )
    medians = shop_geometric_medians(visits_df, exact_fixes=exact_fixes).collect()
    assert sorted(median.shop_id for median in medians) == sorted(point_sets)
    for name, count, x, y, mean_distance in medians:
        assert count == len(point_sets[name])
        assert mean_distance == pytest.approx(
            np.abs(point_sets[name] - complex(x, y)).mean(), abs=1e-10
        )
        assert mean_distance <= min_mean_distance(point_sets[name]) + 1e-6, name


def test_geometric_median_of_wide_angle_triangle_is_obtuse_vertex(spark, worked_dir):
    medians = {
        row.shop_id: row[1:4]
        for row in get_query_registry()["shop_geometric_medians"](
            spark, worked_dir
        ).collect()
    }
    assert medians["s_2"] == pytest.approx((3, 2.5, 0.0), abs=1e-5)
    assert medians["s_3"] == (1, 0.0, 3.5)

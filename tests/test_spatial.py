"""Tests that nearest-shop search matches brute force, using either shop lists or the bounding-box tree."""

import random

import pytest

from atrium.operators.neighbours import find_nearest_shops
from atrium.operators.spatial import (
    ShopIndex,
    search_grid_cells,
    with_global_nearest_shop,
)
from tests.comparing import rows
from tests.samples import create_df

LOCATION_SCHEMA = "mall_id STRING, longitude DOUBLE, latitude DOUBLE"

draw = random.Random(3)
SHOP_LOCATIONS = [
    *(
        ("grid", draw.randrange(15) / 1024, draw.randrange(15) / 1024)
        for _ in range(200)
    ),
    *[("grid", 1 / 1024, 1 / 1024)] * 100,
    *(("scattered", draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(60)),
    *(("small", draw.random(), draw.random()) for _ in range(6)),
]
SHOPS = [(f"s_{i}", *location) for i, location in enumerate(SHOP_LOCATIONS)]
QUERY_POINTS = [
    *draw.sample(SHOP_LOCATIONS, 40),
    *((mall, x * draw.random(), -y) for mall, x, y in SHOP_LOCATIONS[::7]),
    ("grid", 99.0, 9.0),
]


def sort_shops_by_distance(mall, x, y):
    return sorted(
        ((x - sx) * (x - sx) + (y - sy) * (y - sy), shop)
        for shop, shop_mall, sx, sy in SHOPS
        if shop_mall == mall
    )


@pytest.fixture(scope="module")
def shops(spark):
    return create_df(spark, SHOPS, f"shop_id STRING, {LOCATION_SCHEMA}")


@pytest.fixture(scope="module")
def index(shops):
    return ShopIndex(shops, listed_shops=10)


@pytest.mark.parametrize("k", [1, 70])
def test_k_nearest_shops_match_brute_force(spark, index, k):
    points = [*QUERY_POINTS, ("unknown", 0.0, 0.0)]
    result = index.with_nearest(create_df(spark, points, LOCATION_SCHEMA), k)
    assert rows(result) == [
        (*point, sort_shops_by_distance(*point)[:k] or None) for point in sorted(points)
    ]


def test_distance_rank_matches_brute_force(spark, index):
    expected = []
    for point in QUERY_POINTS:
        rank, (distance, shop_id) = draw.choice(
            list(enumerate(sort_shops_by_distance(*point), 1))
        )
        expected.append((*point, shop_id, distance, rank))
    input_df = create_df(
        spark,
        [row[:-1] for row in expected],
        f"{LOCATION_SCHEMA}, shop_id STRING, distance DOUBLE",
    )
    assert rows(index.with_rank(input_df)) == sorted(expected)


def test_tree_and_list_search_return_same_neighbours(shops, index):
    assert rows(find_nearest_shops(shops, 5, index)) == rows(
        find_nearest_shops(shops, 5)
    )


@pytest.mark.parametrize(
    "cells", [{}, {"per_degree": 512, "listed_shops": 9}, {"per_degree": 1}]
)
def test_global_nearest_shop_is_exact_at_cell_boundaries(spark, shops, cells):
    grid_points = [
        (east / 2048, north / 2048)
        for east in range(-20, 40, 3)
        for north in range(-20, 40, 4)
    ]
    points = create_df(
        spark,
        [
            *QUERY_POINTS,
            *(("claimed", *point) for point in grid_points),
            (None, -180.0, 90.0),
        ],
        LOCATION_SCHEMA,
    )

    def find_nearest(x, y):
        return min(
            sort_shops_by_distance(mall, x, y)[0]
            for mall in ("grid", "scattered", "small")
        )

    assert rows(with_global_nearest_shop(points, shops, **cells)) == [
        (*row, *find_nearest(*row[1:])) for row in rows(points)
    ]


def test_grid_search_leaves_few_points_unmatched(small):
    unmatched = search_grid_cells(small.requests, small.shops).filter("nearest IS NULL")
    assert 0 < unmatched.count() < 0.1 * small.requests.count()


def test_nearest_shop_is_null_when_shops_are_empty(spark, shops):
    result = with_global_nearest_shop(
        create_df(spark, QUERY_POINTS[:1], LOCATION_SCHEMA), shops.limit(0)
    )
    assert rows(result) == [(*QUERY_POINTS[0], None, None)]

"""Tests that the iterative operators converge on chains of any length."""

import random

from atrium.operators.access_points import assign_shops_to_new_access_points
from atrium.operators.components import connected_components
from tests.comparing import rows
from tests.samples import create_df


def test_shuffled_chain_ring_and_star_form_separate_components(spark):
    nodes = [f"s_{i}" for i in range(600)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:300]
    ring = nodes[300:400]
    star = nodes[400:]
    node_pairs = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((star[0], node) for node in star[1:]),
    ]
    edges = create_df(
        spark,
        [(max(pair), min(pair)) for pair in node_pairs],
        "node STRING, lower STRING",
    )
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
        if node != min(component)
    ]
    assert rows(connected_components(edges)) == sorted(expected)


def test_shop_assignments_propagate_iteratively_within_a_mall(spark):
    visits = create_df(
        spark,
        [("m", "s_1", "old_1|-50|"), ("m", "s_2", "old_2|-50|")],
        "mall_id STRING, shop_id STRING, wifi_infos STRING",
    )
    scans = [
        "old_1|-70|;old_2|-40|;a|-30|",
        "a|-50|;b|-50|",
        "b|-50|;c|-50|",
        "c|-50|;d|-50|",
        "alone|-50|",
    ]
    request_rows = [
        *((row_id, "m", scan) for row_id, scan in enumerate(scans)),
        (9, "other", "old_1|-50|"),
    ]
    requests = create_df(
        spark, request_rows, "row_id BIGINT, mall_id STRING, wifi_infos STRING"
    )
    assert rows(assign_shops_to_new_access_points(visits, requests)) == [
        ("m", "a", "s_2", 1),
        ("m", "alone", None, None),
        ("m", "b", "s_2", 2),
        ("m", "c", "s_2", 3),
        ("m", "d", "s_2", 4),
        ("other", "old_1", None, None),
    ]

"""Tests that models and radio maps are updated only for a mall that replaces its access points.

The input files are synthetic.
"""

from dataclasses import replace

import pytest
from atrium.queries import locating
from atrium.sources import schemas
from atrium.sources.readers import read_table
from tests import samples
from tests.comparing import rows

SHOP_TO_MALL = {"a": "m_1", "b": "m_1", "c": "m_2", "d": "m_2", "e": "m_3"}


def visits(day: str, n_copies: int, **access_points: str) -> list[tuple]:
    return [
        ("u", shop, f"{day} 10:00", 0.0, 0.0, f"{bssid}|-40|")
        for shop, bssid in access_points.items()
    ] * n_copies


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write data with new access points in all incoming m_1 visits, exactly 20% of m_2's, and m_3's first visit."""
    new_visits = visits("2017-09-02", 20, a="new_a", b="new_b")
    new_visits += visits("2017-09-06", 1, b="new_b", e="new_e", c="new_c")
    new_visits += visits("2017-09-02", 2, c="old_c", d="old_d")
    scans = [("m_1", "new_b"), ("m_2", "old_d"), ("m_3", "new_e"), ("m_9", "new_e")]
    return samples.write_data_dir(
        tmp_path / "data",
        shops=[
            (shop, None, 0.0, 0.0, None, mall) for shop, mall in SHOP_TO_MALL.items()
        ],
        visits=visits("2017-08-01", 20, a="old_a", b="old_b", c="old_c", d="old_d"),
        requests=[
            (row_id, "u", mall, "2017-09-08 10:00", 0.0, 0.0, f"{bssid}|-40|")
            for row_id, (mall, bssid) in enumerate(scans)
        ],
        visit_lines=samples.build_file_lines("1.csv", schemas.VISITS, new_visits),
    )


def test_radio_map_promotion_requires_improvement_and_is_idempotent(
    spark, data_dir, tmp_path
):
    expected = [
        ("m_1", 40, 1, 0, 1, True),
        ("m_2", 4, 1, 1, 1, False),
        ("m_3", 0, 1, 0, 0, False),
    ]
    halved_profiles = [
        (shop, f"{prefix}_{shop}", 30) for shop in "ab" for prefix in ("new", "old")
    ]
    for _ in range(2):
        assert (
            rows(locating.promote_radio_maps(spark, data_dir, str(tmp_path)))
            == expected
        )
        published = rows(
            spark.read.parquet(f"{tmp_path}/published"), "shop_id", "bssid", "profile"
        )
        assert published == [*halved_profiles, ("c", "old_c", 60), ("d", "old_d", 60)]

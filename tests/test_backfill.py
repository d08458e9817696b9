"""Tests that backfill keeps stored visits and counts in sync across shop updates. All data is synthetic."""

import pytest

from atrium.operators import validation
from atrium.plans.backfill import VisitArchive
from atrium.plans.stores import ShopStore
from atrium.sources import files, schemas
from tests import samples
from tests.comparing import rows
from tests.samples import build_file_lines, create_df

VISITS = [
    *samples.EXAMPLE_TABLES["visits"],
    *[("u_7", "s_new", "2017-08-02 10:00", 1.0, 1.0, "b_1|-50|")] * 2,
    ("u_7", "s_new", "yesterday", 1.0, 1.0, "b_1|-50|"),
    ("u_7", "s_never", "2017-08-02 10:00", 1.0, 1.0, "b_1|-50|"),
    ("u_7", None, "2017-08-02 10:00", 1.0, 1.0, "b_1|-50|"),
]
# Batch 1 inserts s_new, moves s_1 to m_2 and nulls s_2's category. Batch 2 moves s_new to m_2 and reverts s_1.
FIRST_SHOP_BATCH = [
    ("s_new", "c_2", 1.0, 1.0, 5.0, "m_1"),
    ("s_1", "c_1", 0.0, 0.0, 4.0, "m_2"),
    ("s_2", None, 3.0, 0.0, 5.0, "m_1"),
]
SECOND_SHOP_BATCH = [
    ("s_new", "c_1", 1.0, 1.0, 5.0, "m_2"),
    samples.EXAMPLE_TABLES["shops"][0],
]


def test_backfill_releases_and_reassigns_visits_exactly_once_across_crash_and_rerun(
    spark, worked, tmp_path, monkeypatch
):
    visits = create_df(spark, VISITS, schemas.VISITS)
    shop_store = ShopStore(spark, str(tmp_path))
    shop_store.seed(worked.shops)
    archive = VisitArchive(spark, str(tmp_path), shop_store)
    archive.seed(visits)

    def assert_archive_consistent_with(shops):
        assert rows(archive.visits().drop("visit_id")) == rows(
            validation.filter_valid_visits(visits, shops)
        )
        invalid_visits = validation.filter_invalid_rows(
            validation.validate_visits(visits, shops)
        )
        assert rows(archive.quarantine().drop("visit_id")) == rows(invalid_visits)

    def crash_before_commit(session, path, value, original_write_json=files.write_json):
        if "in_line_with" in path:
            raise OSError("power cut")
        original_write_json(session, path, value)

    shop_store.merge(
        create_df(
            spark,
            build_file_lines("1.csv", schemas.SHOPS, FIRST_SHOP_BATCH),
            schemas.LINES,
        )
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "write_json", crash_before_commit)
        archive.backfill()
    assert_archive_consistent_with(worked.shops)

    archive.backfill()
    assert_archive_consistent_with(shop_store.read())
    assert rows(archive.popularity().filter("shop_id != 's_4'")) == [
        ("s_1", "m_2", "m_1", 2, 4, 4, 0, 2),
        ("s_10", "m_2", "m_2", 2, 4, 4, 0, 0),
        ("s_2", "m_1", "m_1", 3, 6, 0, 0, 0),
        ("s_3", "m_1", "m_1", 1, 6, 3, 0, 0),
        ("s_new", "m_1", None, 2, 6, 3, 2, 0),
    ]

    shop_store.merge(
        create_df(
            spark,
            build_file_lines("2.csv", schemas.SHOPS, SECOND_SHOP_BATCH),
            schemas.LINES,
        )
    )
    for _ in range(2):
        archive.seed(visits)
        archive.backfill()
    assert_archive_consistent_with(shop_store.read())
    assert rows(archive.popularity().filter("shop_id IN ('s_1', 's_new')")) == [
        ("s_1", "m_1", "m_1", 2, 6, 6, 0, 0),
        ("s_new", "m_2", None, 2, 4, 6, 2, 0),
    ]
    mall_visits = archive.visits(create_df(spark, [("m_2",)], "mall_id STRING"))
    assert rows(mall_visits, "shop_id") == [
        ("s_10",),
        ("s_10",),
        ("s_new",),
        ("s_new",),
    ]

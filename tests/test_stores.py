"""Tests that stores reach the same state when loads are split, replayed or interrupted.

The input files, including their malformed lines, are synthetic.
"""

from contextlib import nullcontext

import pytest

from atrium.operators.neighbours import find_nearest_shops
from atrium.plans.stores import (
    NeighbourStore,
    PredictionStore,
    ShopStore,
    VisitStore,
    WifiCountStore,
)
from atrium.queries.ingestion import refresh_nearest_shops
from atrium.sources import files, schemas
from atrium.sources.keyed_table import KeyedTable
from tests import samples
from tests.comparing import assert_matches_sql, rows
from tests.samples import build_file_lines, create_df


def create_lines_df(spark, file_name, schema, *records):
    return create_df(
        spark, build_file_lines(file_name, schema, list(records)), schemas.LINES
    )


@pytest.mark.parametrize(
    ("kind", "read", "query"),
    [
        (VisitStore, VisitStore.daily_counts, "append_visit_files"),
        (WifiCountStore, WifiCountStore.read, "merge_wifi_counts"),
    ],
)
def test_visit_files_are_loaded_exactly_once_after_crash(
    spark, odd, odd_dir, tmp_path, monkeypatch, kind, read, query
):
    lines = spark.read.parquet(f"{odd_dir}/visit_lines.parquet")
    store = kind(spark, str(tmp_path))
    store.seed(odd.visits)
    store.load(lines.filter("file_name = 'visits_2.csv'"), odd.shops)
    rows_before = rows(read(store))
    original_commit = KeyedTable.commit

    def fail_on_loaded_files_commit(table, *args, **kwargs):
        if table.path.endswith("loaded_files"):
            raise OSError("power cut")
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(KeyedTable, "commit", fail_on_loaded_files_commit)
        store.load(lines.filter("file_name = 'visits_3.csv'"), odd.shops)
    assert rows(read(store)) == rows_before

    for _ in range(2):
        store = kind(spark, str(tmp_path))
        store.seed(odd.visits)
        store.load(lines, odd.shops)
    assert_matches_sql(read(store), query, odd_dir)
    assert rows(store.loaded_files(), "file_name") == rows(
        lines.select("file_name").distinct()
    )


def test_shop_merge_ignores_stale_and_replayed_files(spark, worked, tmp_path):
    updated_shop = ("s_1", None, 1.0, 1.0, 2.0, "m_2")
    older_lines = create_lines_df(
        spark, "1.csv", schemas.SHOPS, ("s_1", "c_1", 9.0, 9.0, 1.0, "m_1")
    )
    newer_lines = create_lines_df(
        spark,
        "2.csv",
        schemas.SHOPS,
        updated_shop,
        ("s_2", "c_1", 999.0, 0.0, 1.0, "m_1"),
        "cut,off",
    )
    store = ShopStore(spark, str(tmp_path))
    store.seed(worked.shops)
    assert rows(store.merge(newer_lines).filter("action != 'unchanged'")) == [
        (*updated_shop, "updated")
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine/merge=1/lines"), "line") == [
        ("cut,off",)
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/quarantine/merge=1/records"), "fault"
    ) == [("bad_position",)]
    for lines in (older_lines, newer_lines):
        assert store.merge(lines).filter("action != 'unchanged'").isEmpty()
    assert rows(store.read()) == sorted(
        [updated_shop, *samples.EXAMPLE_TABLES["shops"][1:]]
    )


def test_resent_requests_upsert_predictions_idempotently(spark, worked, tmp_path):
    first, second, _ = samples.EXAMPLE_TABLES["requests"]
    lines = create_lines_df(
        spark,
        "1.csv",
        schemas.REQUESTS,
        (*first[:4], 3.0, 0.0, first[6]),
        second,
        (7, *second[1:6], "?"),
    )
    store = PredictionStore(spark, str(tmp_path))
    store.seed(worked.raw_requests, worked.shops)
    merged = rows(store.merge(lines, worked.shops))
    assert merged == [
        (7, None, "inserted"),
        (100, "s_2", "changed"),
        (101, "s_10", "confirmed"),
        (102, None, "kept"),
    ]
    store.merge(lines, worked.shops)
    assert rows(store.read()) == [row[:2] for row in merged]


def test_neighbour_refresh_matches_full_recompute_and_skips_unchanged_malls(
    spark, tmp_path
):
    unchanged = [(f"t_{i}", None, float(i), 0.0, None, "m_3") for i in range(3)]
    initial = [*samples.EXAMPLE_TABLES["shops"], *unchanged]
    changed = [
        ("s_1", None, 0.0, 0.5, None, "m_1"),
        (*initial[1][:5], "m_2"),
        ("s_5", None, 0.0, 5.0, None, "m_1"),
    ]
    shop_store = ShopStore(spark, str(tmp_path))
    shop_store.seed(create_df(spark, initial, schemas.SHOPS))
    store = NeighbourStore(spark, str(tmp_path), shop_store, k=2)
    store.seed()
    shop_store.merge(create_lines_df(spark, "1.csv", schemas.SHOPS, *changed))
    store.refresh()
    assert rows(store.read()) == rows(
        find_nearest_shops(
            create_df(spark, [*changed, *initial[2:]], schemas.SHOPS), k=2
        )
    )
    assert (
        spark.read.parquet(f"{tmp_path}/neighbours/v*1")
        .filter("shop_id LIKE 't%'")
        .isEmpty()
    )
    assert store.refresh().isEmpty()


@pytest.mark.parametrize("stopped_at", [None, "neighbours/v000000001", "built_from/1"])
def test_neighbour_refresh_handles_reverted_shop_location(
    spark, worked, tmp_path, monkeypatch, stopped_at
):
    original_shop = samples.EXAMPLE_TABLES["shops"][0]
    output = str(tmp_path / "store")
    write_json = files.write_json

    def ingest_shop(name, shop):
        lines = build_file_lines(f"{name}.csv", schemas.SHOPS, [shop])
        data_dir = samples.write_data_dir(
            tmp_path / name, **samples.EXAMPLE_TABLES, shop_lines=lines
        )
        return refresh_nearest_shops(spark, data_dir, output)

    def failing_write_json(session, path, value):
        if stopped_at and stopped_at in path:
            raise OSError("power cut")
        write_json(session, path, value)

    with monkeypatch.context() as patch, (
        pytest.raises(OSError) if stopped_at else nullcontext()
    ):
        patch.setattr(files, "write_json", failing_write_json)
        ingest_shop("1", (*original_shop[:2], 0.0, 9.0, *original_shop[4:]))
    assert ingest_shop("2", original_shop).isEmpty() == bool(stopped_at)
    stored = NeighbourStore(spark, output, ShopStore(spark, f"{output}/shops")).read()
    assert rows(stored) == rows(find_nearest_shops(worked.shops))

"""Tests for reading and writing files. The corrupt lines are synthetic."""

import csv
from pathlib import Path

import pytest

from atrium.operators.validation import filter_valid_shops
from atrium.sources import schemas
from atrium.sources.layout import PartitionLayout
from atrium.sources.readers import read_shops, read_table
from atrium.sources.scratch import new_scratch_path, get_scratch_root
from atrium.sources.writers import write_csv, write_predictions
from tests import samples
from tests.comparing import rows, count_shuffled_rows
from tests.samples import create_df


@pytest.mark.parametrize("table", ["shops", "visits", "requests"])
def test_csv_round_trip_preserves_rows(spark, tmp_path, table):
    schema = samples.SCHEMAS[table]
    write_csv(create_df(spark, samples.EXAMPLE_TABLES[table], schema), str(tmp_path))
    assert rows(read_table(spark, str(tmp_path), schema)) == sorted(
        samples.EXAMPLE_TABLES[table]
    )


def test_csv_with_swapped_columns_is_rejected(spark, tmp_path):
    path = tmp_path / "shops.csv"
    path.write_text(
        "shop_id,category_id,latitude,longitude,price,mall_id\ns_1,c_1,30.0,120.0,5,m_1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_shops(spark, str(path)).collect()


def test_malformed_number_in_csv_affects_only_its_row(spark, tmp_path):
    path = tmp_path / "shops.csv"
    lines = [
        "s_1,c_1,nan,30,5,m_1",
        "s_2,c_1,east,30,5,m_1",
        "s_3,c_1,1.2e2,30,n/a,m_1",
    ]
    path.write_text("\n".join([",".join(schemas.SHOPS.names), *lines]))
    assert rows(filter_valid_shops(read_shops(spark, str(path)))) == [
        ("s_3", "c_1", 120.0, 30.0, None, "m_1")
    ]


def test_write_predictions_overwrites_output_and_preserves_strings(spark, tmp_path):
    write_predictions(
        create_df(spark, [(9, "old")], schemas.PREDICTIONS), str(tmp_path)
    )
    write_predictions(
        create_df(spark, [(1, ' s,"1 '), (2**40, None)], schemas.PREDICTIONS),
        str(tmp_path),
    )
    written = [
        row
        for part in sorted(tmp_path.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert written == [
        {"row_id": "1", "shop_id": ' s,"1 '},
        {"row_id": str(2**40), "shop_id": ""},
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir", "") in first


def test_partition_layout_joins_without_shuffle_and_cleans_up_checkpoints(spark):
    def list_checkpoints() -> set[Path]:
        return set(Path(get_scratch_root(spark).removeprefix("file:")).glob("rdd-*"))

    checkpoints_before = list_checkpoints()
    df = spark.range(100).selectExpr("id % 10 AS key", "id")
    with PartitionLayout(spark, 3) as layout:
        assert layout.spark.conf.get("spark.sql.session.timeZone") == spark.conf.get(
            "spark.sql.session.timeZone"
        )
        table = layout.keep(layout.deal(layout.adopt(df), "key"))
        totals = layout.keep_measured(
            table.groupBy("key").sum("id").toDF("key", "total")
        )
        joined = table.join(totals, "key").groupBy("key", "total").count()
        assert len(joined.collect()) == 10 and count_shuffled_rows(joined) == 0
        released = layout.release(totals)
    assert rows(released) == [(key, 10 * key + 450) for key in range(10)]
    assert list_checkpoints() <= checkpoints_before
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"

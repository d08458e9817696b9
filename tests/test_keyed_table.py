"""Check that KeyedTable behaves like a dict and that I/O per update does not grow with table size."""

import random
from pathlib import Path

import pytest
from atrium.sources.keyed_table import KeyedTable
from tests.comparing import rows, count_scanned_rows
from tests.samples import create_df

COUNTS_SCHEMA = "key STRING, total BIGINT"


def create_unit_counts_df(spark, *range_args: int):
    return spark.range(*range_args).selectExpr("concat('k', id) AS key", "1L AS total")


def get_stored_bytes(table_dir: Path, pattern: str) -> int:
    return sum(file.stat().st_size for file in table_dir.glob(f"{pattern}/*/*.parquet"))


@pytest.mark.parametrize("bucket_bytes", [6_000, 2**26])
def test_upserts_and_deletes_survive_compaction_and_bucket_splits(
    spark, tmp_path, bucket_bytes
):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["key"], bucket_bytes=bucket_bytes
    )
    assert table.read().isEmpty()
    table.commit(create_unit_counts_df(spark, 2_000))
    rng = random.Random(1)
    snapshots = [{f"k{i}": 1 for i in range(2_000)}]
    for version in range(1, 11):
        keys = [f"k{i}" for i in rng.sample(range(1_980, 2_010), 8)]
        upserts, deleted_keys = dict.fromkeys(keys[:5], version), keys[5:]
        table.commit(
            create_df(spark, list(upserts.items()), COUNTS_SCHEMA),
            create_df(spark, list(zip(deleted_keys)), "key STRING"),
        )
        snapshots.append(
            {
                key: total
                for key, total in snapshots[-1].items()
                if key not in deleted_keys
            }
            | upserts
        )
    assert any(tmp_path.glob("m*[1-9]"))
    for version in (3, 5, 10):
        assert dict(rows(table.read(version))) == snapshots[version]
    keys_df = create_unit_counts_df(spark, 1_970, 2_020).select("key")
    assert rows(table.read(matching=keys_df)) == [
        (key, snapshots[-1][key]) for (key,) in rows(keys_df) if key in snapshots[-1]
    ]


def test_small_batches_read_and_rewrite_fraction_of_large_table(
    spark, compiled, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], bucket_bytes=2**22)
    table.commit(create_unit_counts_df(spark, 1_000_000))
    table_bytes = get_stored_bytes(tmp_path, "m*0")
    for version in range(1, 5):
        table.add(create_unit_counts_df(spark, 0, 1_000_000, 1_000), version)
        assert get_stored_bytes(tmp_path, f"[vm]*{version}") < 0.02 * table_bytes
    matched_df = table.read(
        matching=create_unit_counts_df(spark, 0, 1_000_000, 1_000).select("key")
    )
    assert [row.total for row in matched_df.collect()] == [5] * 1_000
    assert count_scanned_rows(matched_df) < 150_000
    assert rows(table.read(), "count(*)", "sum(total)") == [(1_000_000, 1_004_000)]

    single_key_df = table.read(matching=create_unit_counts_df(spark, 1).select("key"))
    assert len({Path(file).parent.name for file in single_key_df.inputFiles()}) == 1
    assert (
        table.read(matching=create_unit_counts_df(spark, 5_000).select("key")).count()
        == 5_000
    )


def test_rows_sharing_lookup_key_are_split_when_bucket_overflows(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        f"day INT, {COUNTS_SCHEMA}",
        ["day", "key"],
        ["day"],
        bucket_bytes=8_000,
    )
    skewed_df = create_unit_counts_df(spark, 12_000).selectExpr("1 AS day", "*")
    for _ in range(8):
        table.commit(skewed_df)
    matched_df = table.read(matching=skewed_df.select("day").limit(1))
    assert rows(matched_df) == rows(skewed_df)
    assert len({Path(file).parent.name for file in matched_df.inputFiles()}) > 8


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    counts_df = create_df(spark, [("a", 1), ("b", 2)], COUNTS_SCHEMA)
    table.add(counts_df, 0)
    with pytest.raises(Exception, match="lost"):
        table.commit(
            spark.range(4).selectExpr(
                "string(id) AS key", "if(id < 3, id, raise_error('lost')) AS total"
            )
        )
    assert rows(table.read()) == [("a", 1), ("b", 2)]

    for _ in range(2):
        table.add(counts_df.filter("key = 'b'"), 1)
    assert rows(table.read()) == [("a", 1), ("b", 4)]
    with pytest.raises(ValueError, match="cannot take version 3"):
        table.commit(counts_df, version=3)

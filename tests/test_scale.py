"""Tests that skewed keys are spread across tasks and query plans scale to large inputs."""

import pytest
from pyspark.sql import functions as F
from atrium.operators import joins, pairs
from atrium.operators.encoding import Vocabulary
from atrium.operators.joins import SizedTable, fan_out_join, lookup
from atrium.operators.numbering import (
    split_with_flag_index,
    with_row_index,
    with_group_row_index,
    with_running_total,
)
from atrium.operators.popularity import WifiPopularity
from atrium.queries.catalogue import get_query_registry
from atrium.session import get_parallelism, scale_shuffle_partitions
from tests.comparing import assert_matches_sql, rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return 12,000 rows, two thirds of which have key 0."""
    return spark.range(12_000, numPartitions=8).selectExpr(
        "id AS row_id", "if(id % 3 = 0, id % 97, 0) AS key"
    )


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_fan_out_join_matches_inner_join_and_spreads_skewed_key(
    spark, skewed, sql_settings, settings
):
    sql_settings(settings)
    right_df = spark.range(450).selectExpr("id % 90 AS key", "id AS partner")
    joined = fan_out_join(skewed, right_df, "key")
    assert rows(joined, "row_id", "partner") == rows(
        skewed.join(right_df, "key"), "row_id", "partner"
    )
    assert largest_partition_share(joined) < 0.4


def test_lookup_allows_aqe_skew_join(skewed, sql_settings, plan_of):
    sql_settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined = lookup(skewed, skewed.groupBy("key").count(), "key")
    assert len(joined.collect()) == 12_000
    assert "skew=true" in plan_of(joined)


def test_table_above_threshold_is_not_broadcast(skewed, sql_settings, plan_of):
    counts = skewed.groupBy("key").count()
    assert "Broadcast" in plan_of(lookup(skewed, counts, "key", "inner"))
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "100b"})
    assert "Broadcast" not in plan_of(lookup(skewed, counts, "key", "inner"))


def test_size_estimate_uses_uncompressed_bytes(spark):
    sized = SizedTable.of(
        spark.range(2_000).selectExpr(
            "id", "array(struct(repeat('x', 10000) AS text)) AS texts"
        )
    )
    assert sized.n_rows == 2_000
    assert sized.n_bytes > 20_000_000
    assert not sized.is_small
    assert SizedTable.of(sized.table.filter("false")).n_bytes == 0


def test_duplicate_rows_get_consecutive_indices_across_partitions(skewed):
    indexed = with_row_index(skewed.select("key"), ["key"], "number", copies=True)
    assert rows(indexed, "number", "key") == [
        (i, key) for i, (key,) in enumerate(rows(skewed, "key"))
    ]
    assert largest_partition_share(indexed) < 0.4


def test_row_index_restarts_per_group_when_groups_span_partitions(skewed):
    indexed = with_group_row_index(skewed, "key", ["row_id"], "number", "size")
    index_expr = "row_number() OVER (PARTITION BY key ORDER BY row_id) - 1"
    expected = rows(skewed, "row_id", index_expr, "count(*) OVER (PARTITION BY key)")
    assert rows(indexed, "row_id", "number", "size") == expected


def test_flag_index_counts_preceding_flagged_rows(skewed):
    flagged, unflagged = split_with_flag_index(
        skewed.selectExpr("row_id", "key > 0 AS rare"), ["row_id"], "rare", "before"
    )
    expected = rows(
        skewed, "row_id", "count_if(key > 0) OVER (ORDER BY row_id) - int(key > 0)"
    )
    assert rows(flagged.union(unflagged), "row_id", "before") == expected


def test_running_total_accumulates_across_partitions(skewed):
    totals = with_running_total(skewed, ["row_id"], "key", "total")
    assert rows(totals, "row_id", "total") == rows(
        skewed, "row_id", "sum(key) OVER (ORDER BY row_id)"
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_pairs_are_ranked_and_reduced_without_shuffle(
    small, sql_settings, plan_of, settings
):
    sql_settings(settings)
    ranked = pairs.with_distance_rank(
        pairs.build_candidate_pairs(small.requests, small.shops)
    )
    post_join_plan, _ = plan_of(
        pairs.select_best_shop(ranked.withColumnRenamed("rn", "score"))
    ).split("Join", 1)
    assert "Window" in post_join_plan
    assert "Exchange" not in post_join_plan


def test_time_filter_is_pushed_down_and_columns_are_pruned(
    spark, small_dir, sql_settings, plan_of
):
    sql_settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = plan_of(get_query_registry()["nearest_shop_accuracy"](spark, small_dir))
    assert "GreaterThanOrEqual(time_stamp,2017-08-25)" in plan
    assert "user_id" not in plan


@pytest.mark.parametrize("query", ["locate_by_radio_map", "compare_baseline_rules"])
def test_results_match_sql_with_broadcast_disabled(
    spark, small_dir, sql_settings, query
):
    sql_settings(NO_BROADCAST_CONF)
    assert_matches_sql(get_query_registry()[query](spark, small_dir), query, small_dir)


def test_placeholder_values_do_not_cause_partition_skew(spark, sql_settings, plan_of):
    sql_settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    columns = [
        "if(id % 5 = 0, concat('b_', id % 999), '') AS connected_wifi",
        "concat('b_', id % 999) AS max_wifi",
    ]
    reports = spark.range(12_000).selectExpr("id", *columns, "int(id % 2) AS weekday")
    vocabulary = Vocabulary.fit(reports, ["connected_wifi", "weekday"])
    encoded = vocabulary.encode(reports, ["connected_wifi"])
    assert largest_partition_share(encoded) < 0.3
    assert encoded.filter("connected_wifi_code = 0").count() == 9_600
    assert "Join" not in plan_of(vocabulary.encode(reports, ["weekday"]))
    assert (
        WifiPopularity.count(reports)
        .attach(reports)
        .filter("connected_wifi_buy_num = 9600")
        .count()
        == 9_600
    )


def test_size_estimate_does_not_iterate_over_maps_of_flat_structs(spark):
    nodes = spark.range(3).selectExpr(
        "map(id, (id AS low, true AS high), id + 9, NULL) AS nodes"
    )
    size_expr = joins._estimate_decoded_bytes(
        nodes.nodes, nodes.schema["nodes"].dataType
    )
    assert "aggregate" not in str(size_expr)
    assert rows(nodes.select(size_expr)) == [(88,)] * 3


def test_shuffle_partitions_scale_with_scan_count(spark):
    default_partitions = get_parallelism(spark)
    for n_scans, expected in ((1_000, default_partitions), (10**6, 20), (10**7, 200)):
        with scale_shuffle_partitions(spark, n_scans):
            assert get_parallelism(spark) == expected
    assert get_parallelism(spark) == default_partitions

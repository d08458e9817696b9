"""Check that rankers skip computing unused features and balance tasks across cores."""

import pyarrow as pa

from atrium.functions.scan_arrays import Readings, extract_top_access_points
from atrium.operators.joins import SaltedBuckets
from atrium.operators.readings import TOP_WIFI, with_report_features
from tests.comparing import rows


def test_extracts_strongest_access_point_without_computing_fingerprints(monkeypatch):
    monkeypatch.delattr(Readings, "fingerprints")
    actual = extract_top_access_points(
        pa.array(["a|-50|true;b|-40|false;b|-90|false", "c|-70|false"]), 0
    )
    assert [column.to_pylist() for column in actual] == [["a", None], ["b", "c"]]


def test_disabling_top_four_leaves_other_features_unchanged(odd):
    features_df = with_report_features(odd.requests, in_batches=True, top_four=False)
    columns = ("row_id", "connected_wifi", "max_wifi", "weekday", "hour")
    assert not set(TOP_WIFI) & set(features_df.columns)
    assert rows(features_df, *columns) == rows(
        with_report_features(odd.requests), *columns
    )


def test_salted_bucket_task_count_is_multiple_of_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    reports_df = spark.range(40 * (num_cores + 1)).selectExpr(
        "id AS row_id", "id % 7 AS key"
    )
    assert (
        SaltedBuckets.of(
            reports_df, spark.range(7).toDF("key"), "key", 10, stored=True
        ).tasks
        == 2 * num_cores
    )

"""Helpers that compare a query's result with its reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from atrium.queries import sql

TABLES = ("shops", "visits", "requests", "shop_lines", "visit_lines", "request_lines")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    collected = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def _sum_plan_metric(plan, node_prefix: str, metric_name: str) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _sum_plan_metric(plan.executedPlan(), node_prefix, metric_name)
    if plan.nodeName().endswith("QueryStage"):
        return _sum_plan_metric(plan.plan(), node_prefix, metric_name)
    node_value = (
        plan.metrics().apply(metric_name).value()
        if plan.nodeName().startswith(node_prefix)
        else 0
    )
    children = plan.children()
    return node_value + sum(
        _sum_plan_metric(children.apply(i), node_prefix, metric_name)
        for i in range(children.size())
    )


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the number of rows Spark shuffled when the DataFrame was collected."""
    return _sum_plan_metric(
        collected_df._jdf.queryExecution().executedPlan(),
        "Exchange",
        "shuffleRecordsWritten",
    )


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the number of rows Spark decoded from Parquet when the DataFrame was collected."""
    return _sum_plan_metric(
        collected_df._jdf.queryExecution().executedPlan(),
        "Scan parquet",
        "numOutputRows",
    )


def run_sql(
    statement: str, data_dir: str, tables: tuple[str, ...] = TABLES
) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir, f"{table}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {table} AS SELECT * FROM '{pattern}'")
        return pa.table(connection.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        actual_column, expected_column = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_column.is_null().equals(expected_column.is_null()), field.name
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                1e-11,
                err_msg=field.name,
            )
        elif not actual_column.equals(expected_column):
            mismatch_index = next(
                i
                for i in range(len(actual_column))
                if actual_column[i] != expected_column[i]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result matches the output of the query's reference SQL."""
    assert_same_table(
        result.toArrow(), run_sql(sql.get_query_sql(query_name), data_dir)
    )


def count_correct_votes(data_dir: str) -> int:
    """Count the holdout visits that the Wi-Fi vote over all earlier visits predicts correctly."""
    return sum(
        run_sql(sql.get_query_sql("stream_accuracy_monitor"), data_dir)[
            "hits"
        ].to_pylist()
    )


def assert_agrees_with_wifi_vote(predictions: DataFrame, data_dir: str) -> None:
    """Assert that at least half of the non-null predictions match the Wi-Fi vote over all visits."""
    votes = run_sql(sql.get_query_sql("stream_locate_requests"), data_dir)
    vote_by_row_id = dict(
        zip(votes["row_id"].to_pylist(), votes["shop_id"].to_pylist())
    )
    predicted_rows = rows(
        predictions.filter("shop_id IS NOT NULL"), "row_id", "shop_id"
    )
    assert (
        2 * sum(vote_by_row_id[row_id] == shop_id for row_id, shop_id in predicted_rows)
        >= len(predicted_rows)
        > 0
    )

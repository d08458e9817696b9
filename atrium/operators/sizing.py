"""Estimate the row counts of a run without building the pair tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.defaults import NUM_NEIGHBOURS
from atrium.operators.popularity import count_by, count_shops_per_mall


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return one ``(name, row_count)`` row per table."""
    counts = (
        df.selectExpr(f"'{name}' AS name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def estimate_pair_count(
    reports: DataFrame, shops: DataFrame, neighbours: int | None = None
) -> DataFrame:
    """Return a single row with the number of ``reports`` and the number of ``pairs`` they expand to.

    A report is paired with its own shop and up to ``neighbours`` others or, by default, every shop in its mall.
    """
    pairs_per_report_sql = (
        "mall_shop_num"
        if neighbours is None
        else f"least(mall_shop_num, {neighbours + 1})"
    )
    mall_counts = count_by(reports, "mall_id", name="reports").join(
        count_shops_per_mall(shops), "mall_id"
    )
    return mall_counts.agg(
        F.expr("coalesce(sum(reports), 0) AS reports"),
        F.expr(f"coalesce(sum(reports * {pairs_per_report_sql}), 0) AS pairs"),
    )


def estimate_run_size(
    shops: DataFrame,
    visits: DataFrame,
    requests: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Return ``(name, row_count)`` for the valid inputs and for the training and candidate pairs."""
    training_counts = estimate_pair_count(visits, shops, neighbours).selectExpr(
        "stack(2, 'valid_visits', reports, 'training_pairs', pairs) AS (name, row_count)"
    )
    scoring_counts = estimate_pair_count(requests, shops).selectExpr(
        "stack(2, 'valid_requests', reports, 'candidate_pairs', pairs) AS (name, row_count)"
    )
    return (
        count_table_rows(valid_shops=shops)
        .unionByName(training_counts)
        .unionByName(scoring_counts)
    )

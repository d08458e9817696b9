"""Aggregate and ratio expressions with consistent tie-breaking and division-by-zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(candidate: str, score: str) -> Column:
    """Aggregate to the candidate with the highest score, breaking ties by the smallest candidate."""
    return F.expr(
        f"min(named_struct('rank', -{score}, 'candidate', {candidate})).candidate"
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 if the denominator is 0 or either operand is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")

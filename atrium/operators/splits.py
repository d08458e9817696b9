"""Deterministic surrogate keys for visits, which have no primary key, and time-based and random splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.defaults import FIT_FRACTION, HOLDOUT_FROM, SPLIT_SEED, TRAIN_FROM
from atrium.operators.numbering import with_row_index
from atrium.session import run_concurrently
from atrium.sources import schemas
from atrium.sources.scratch import checkpoint

_NUM_HASH_BUCKETS = 1 << 30


def number_visits(visits: DataFrame) -> DataFrame:
    """Add ``row_id``, the index of each valid visit when sorted by timestamp and then by its other columns."""
    user_order = F.asc_nulls_last("user_id")
    sort_keys = [
        "time_stamp",
        user_order,
        "shop_id",
        "longitude",
        "latitude",
        "wifi_infos",
    ]
    return with_row_index(visits, sort_keys, "row_id", copies=True)


def number_visits_since(visits: DataFrame, day: str) -> DataFrame:
    """Return visits from ``day`` onward with :func:`number_visits` ids; earlier visits are only counted."""
    offset, numbered_visits = run_concurrently(
        visits.sparkSession,
        before(visits, day).count,
        lambda: number_visits(checkpoint(filter_since(visits, day))),
    )
    return numbered_visits.withColumn("row_id", F.col("row_id") + offset)


def before(reports: DataFrame, day: str) -> DataFrame:
    """Return reports timestamped before the start of ``day``."""
    return reports.filter(F.col("time_stamp") < day)


def filter_since(reports: DataFrame, day: str) -> DataFrame:
    """Return reports timestamped on or after ``day``."""
    return reports.filter(F.col("time_stamp") >= day)


def split_train_holdout(
    visits: DataFrame, holdout_from: str = HOLDOUT_FROM
) -> tuple[DataFrame, DataFrame]:
    """Split visits by time into a training set and a later holdout set."""
    return before(visits, holdout_from), filter_since(visits, holdout_from)


def split_history_train_holdout(
    visits: DataFrame, train_from: str = TRAIN_FROM, holdout_from: str = HOLDOUT_FROM
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split visits into three consecutive periods: history (for popularity counts), training and holdout."""
    pre_holdout, holdout = split_train_holdout(visits, holdout_from)
    return (
        before(pre_holdout, train_from),
        filter_since(pre_holdout, train_from),
        holdout,
    )


def assign_period(
    train_from: str = TRAIN_FROM, holdout_from: str = HOLDOUT_FROM
) -> Column:
    """Label each visit ``history``, ``train`` or ``holdout`` based on its timestamp."""
    timestamp = F.col("time_stamp")
    pre_holdout_period = F.when(timestamp < train_from, "history").otherwise("train")
    return F.when(timestamp < holdout_from, pre_holdout_period).otherwise("holdout")


def holdout_to_requests(holdout: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert numbered visits into unlabelled requests and a ground truth table of their shops."""
    return holdout.selectExpr(*schemas.REQUESTS.names), holdout.select(
        "row_id", "shop_id"
    )


def assign_random_split(
    fit_fraction: float = FIT_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Label each row ``fit`` or ``check`` by hashing ``row_id``, so the split is independent of partitioning."""
    bucket_sql = f"pmod(xxhash64({seed}L, row_id), {_NUM_HASH_BUCKETS})"
    return F.expr(
        f"if({bucket_sql} < {round(fit_fraction * _NUM_HASH_BUCKETS)}, 'fit', 'check')"
    )

"""Validate shops, visits and requests, and record why invalid rows are rejected.

A row's ``fault`` is the first failed check among ``bad_time``, ``bad_position``, ``bad_scan`` and
``unknown_place``. Functions that check reports against ``shops`` expect the valid shops.
These are read directly from files, so Spark has size statistics and broadcasts them only if they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.geometry import is_valid_position
from atrium.functions.scans import is_valid_scan
from atrium.functions.times import is_valid_timestamp


class InvalidInputError(ValueError):
    """Raised in strict mode when an input contains data that would be rejected."""


def _first_failed_check(**checks: Column) -> Column:
    return F.coalesce(
        *(
            F.when(condition, None).otherwise(error_code)
            for error_code, condition in checks.items()
        )
    )


def _classify_report_error(has_known_mall: Column) -> Column:
    return _first_failed_check(
        bad_time=is_valid_timestamp(),
        bad_position=is_valid_position(),
        bad_scan=is_valid_scan(),
        unknown_place=has_known_mall,
    )


def _malls(shops: DataFrame) -> DataFrame:
    # Spark splits a skewed join key only if the other side is not already partitioned by it, hence the hint.
    return shops.select("mall_id").distinct().hint("rebalance")


def filter_well_formed(reports: DataFrame) -> DataFrame:
    """Return visits or requests with a valid timestamp, position and scan, without checking their shop or mall."""
    return reports.filter(is_valid_position() & is_valid_timestamp() & is_valid_scan())


def join_shop_columns(
    visits: DataFrame, shops: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add columns from each visit's shop, given as SQL expressions such as ``price AS shop_price``."""
    return visits.join(shops.selectExpr("shop_id", *columns), "shop_id", how)


def filter_valid_shops(raw_shops: DataFrame) -> DataFrame:
    """Return shops with a non-null ``mall_id`` and an in-range position."""
    return raw_shops.filter(is_valid_position() & F.isnotnull("mall_id"))


def filter_valid_visits(raw_visits: DataFrame, shops: DataFrame) -> DataFrame:
    """Return visits that pass every check, each with the ``mall_id`` of its shop."""
    matched_visits = join_shop_columns(
        filter_well_formed(raw_visits), shops, "mall_id", how="inner"
    )
    return matched_visits.selectExpr(*raw_visits.columns, "mall_id")


def filter_valid_requests(raw_requests: DataFrame, shops: DataFrame) -> DataFrame:
    """Return requests that pass every check."""
    matched_requests = filter_well_formed(raw_requests).join(
        _malls(shops), "mall_id", "left_semi"
    )
    return matched_requests.selectExpr(*raw_requests.columns)


def filter_requests_with_valid_scan(
    raw_requests: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return requests with a valid scan and a known mall, regardless of timestamp and position."""
    return raw_requests.filter(is_valid_scan()).join(
        _malls(shops), "mall_id", "left_semi"
    )


def filter_unknown_mall_requests(
    raw_requests: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return otherwise valid requests whose mall is missing or unknown."""
    return filter_well_formed(raw_requests).join(_malls(shops), "mall_id", "left_anti")


def validate_shops(raw_shops: DataFrame) -> DataFrame:
    """Add ``fault``, which is null for a valid shop."""
    fault = _first_failed_check(
        bad_position=is_valid_position(), unknown_place=F.isnotnull("mall_id")
    )
    return raw_shops.withColumn("fault", fault)


def validate_visits(
    raw_visits: DataFrame, shops: DataFrame, *shop_columns: str
) -> DataFrame:
    """Add the given columns from each visit's shop, and ``fault``, which is null for a valid visit."""
    fault = _classify_report_error(F.isnotnull("mall_id")).alias("fault")
    return join_shop_columns(raw_visits, shops, *{"mall_id", *shop_columns}).select(
        *raw_visits.columns, *shop_columns, fault
    )


def validate_requests(raw_requests: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``fault``, which is null for a valid request."""
    known_malls = _malls(shops).withColumn("known", F.lit(True))
    fault = _classify_report_error(F.col("known")).alias("fault")
    return raw_requests.join(known_malls, "mall_id", "left").select(
        *raw_requests.columns, fault
    )


def filter_invalid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter("fault IS NOT NULL")


def require_no_rejects(rejects: DataFrame, input_name: str) -> None:
    """Raise :class:`InvalidInputError` with an example row unless ``rejects`` is empty."""
    example = rejects.first()
    if example is not None:
        raise InvalidInputError(f"Invalid {input_name}, for example {example.asDict()}")

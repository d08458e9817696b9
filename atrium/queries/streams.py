"""Queries that replay stored tables through the streaming jobs and return the final result.

Rerunning a query with the same ``output_dir`` resumes it from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.models import presets
from atrium.operators.readings import union_visits_and_requests
from atrium.queries.folders import resolve_output_dir
from atrium.sources import schemas
from atrium.sources.inputs import Inputs
from atrium.sources.readers import resolve_table_path
from atrium.streaming.answering import RankerAnswering, VoteAnswering
from atrium.streaming.counters import AccuracyMonitor, HourlyFootfall, ShopPopularity
from atrium.streaming.feeds import replay
from atrium.streaming.frequent_wifi import FrequentWifi
from atrium.streaming.stays import MallStays


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> DataFrame:
    path = resolve_table_path(spark, data_dir, table)
    return replay(spark, path, schemas.REPORTS[table], f"{folder}/feeds/{table}")


def stream_locate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict shops for streaming requests by strongest access point, falling back to GPS."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    folder = resolve_output_dir(spark, output_dir)
    job = VoteAnswering(inputs.shops, inputs.visits, folder)
    return job.run(_replay_table(spark, data_dir, "requests", folder))


def stream_ranker_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a pair ranker once, then score streaming requests with the reloaded model."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    folder = resolve_output_dir(spark, output_dir)
    job = RankerAnswering(inputs.shops, inputs.visits, folder, presets.COMPACT_TOP_WIFI)
    return job.run(_replay_table(spark, data_dir, "requests", folder))


def stream_shop_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update shop, mall and category popularity from the visit stream."""
    inputs = Inputs.from_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    return ShopPopularity(inputs.shops, folder).run(
        _replay_table(spark, data_dir, "visits", folder)
    )


def stream_frequent_wifi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track when each access point reaches twenty readings in a mall across the visit and request streams."""
    inputs = Inputs.from_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    visits, requests = (
        _replay_table(spark, data_dir, name, folder) for name in ("visits", "requests")
    )
    return FrequentWifi(inputs.shops, folder).run(
        union_visits_and_requests(visits, requests)
    )


def stream_hourly_footfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count visits, customers and Wi-Fi connections per mall and hour from the visit stream."""
    inputs = Inputs.from_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    return HourlyFootfall(inputs.shops, folder).run(
        _replay_table(spark, data_dir, "visits", folder)
    )


def stream_mall_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the visit stream into mall stays per customer."""
    inputs = Inputs.from_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    return MallStays(inputs.shops, folder).run(
        _replay_table(spark, data_dir, "visits", folder)
    )


def stream_accuracy_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor a frozen locator's accuracy and Wi-Fi coverage per mall and day on the visit stream."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    folder = resolve_output_dir(spark, output_dir)
    job = AccuracyMonitor(inputs.shops, inputs.visits, folder)
    return job.run(_replay_table(spark, data_dir, "visits", folder))

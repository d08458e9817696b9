"""Streaming job that tracks when each access point becomes frequent enough to be a feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atrium.defaults import MIN_READINGS
from atrium.functions import scans
from atrium.operators.readings import union_visits_and_requests
from atrium.operators.validation import filter_valid_requests, filter_valid_visits
from atrium.sources.keyed_table import KeyedTable
from atrium.streaming.feeds import StreamingJob

_MALL_BSSID_KEYS = ["mall_id", "bssid"]


class FrequentWifi(StreamingJob):
    """Tracks frequent access points in visit and request streams combined by :func:`union_visits_and_requests`.

    The state per mall and access point is its reading count, its latest timestamp and its earliest
    ``min_readings`` timestamps. The state is bounded in size, and merging it is independent of arrival order.
    Rows of ``access_points`` with a non-null ``admitted_at`` have reached the threshold.
    """

    def __init__(self, shops: DataFrame, path: str, min_readings: int = MIN_READINGS):
        super().__init__(shops.sparkSession, path)
        self._shops = shops
        self._needed = min_readings
        schema = """
            mall_id STRING, bssid STRING, readings BIGINT,
            first_heard STRING, admitted_at STRING, last_heard STRING, earliest ARRAY<STRING>"""
        self._table = KeyedTable(
            self.spark, f"{path}/access_points", schema, _MALL_BSSID_KEYS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_state = self.hold("arrived", self._summarise(batch_df))
        previous_state = self._table.read(
            batch_id - 1, matching=batch_state.select(*_MALL_BSSID_KEYS)
        )
        merged_state = (
            batch_state.unionByName(previous_state.select(*batch_state.columns))
            .groupBy(*_MALL_BSSID_KEYS)
            .agg(*self._merged_state())
            .selectExpr(
                "*",
                "earliest[0] AS first_heard",
                f"get(earliest, {self._needed - 1}) AS admitted_at",
            )
        )
        self._table.commit(merged_state, version=batch_id)

    def result(self) -> DataFrame:
        return self._table.read().filter("admitted_at IS NOT NULL").drop("earliest")

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        reports = union_visits_and_requests(
            filter_valid_visits(
                batch_df.filter("source = 'visit'").drop("source", "mall_id"),
                self._shops,
            ),
            filter_valid_requests(
                batch_df.filter("source = 'request'").drop("source"), self._shops
            ),
        )
        readings = reports.select(
            "mall_id", "time_stamp", F.explode(scans.all_access_points()).alias("bssid")
        )
        # Pre-aggregating by minute limits each access point's window partition to one row per minute in the batch.
        row_number = F.row_number().over(
            Window.partitionBy(*_MALL_BSSID_KEYS).orderBy("last_heard")
        )
        repeat_count_sql = (
            f"if(place <= {self._needed}, int(least(readings, {self._needed})), NULL)"
        )
        return (
            readings.groupBy(*_MALL_BSSID_KEYS, F.col("time_stamp").alias("last_heard"))
            .agg(F.expr("count(*) AS readings"))
            .withColumn("place", row_number)
            .withColumn(
                "earliest", F.expr(f"array_repeat(last_heard, {repeat_count_sql})")
            )
            .groupBy(*_MALL_BSSID_KEYS)
            .agg(*self._merged_state())
        )

    def _merged_state(self) -> list[Column]:
        return [
            F.expr("sum(readings) AS readings"),
            F.expr("max(last_heard) AS last_heard"),
            F.expr(
                f"slice(sort_array(flatten(collect_list(earliest))), 1, {self._needed}) AS earliest"
            ),
        ]

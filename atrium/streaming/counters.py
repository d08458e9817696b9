"""Streaming jobs that maintain running counts over incoming visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.defaults import HOLDOUT_FROM, NOT_CONNECTED
from atrium.functions import scans, times
from atrium.functions.aggregates import ratio
from atrium.operators import splits
from atrium.operators.joins import lookup
from atrium.operators.rules import WifiVote
from atrium.operators.validation import (
    join_shop_columns,
    filter_valid_visits,
    filter_well_formed,
)
from atrium.session import run_concurrently
from atrium.sources.keyed_table import KeyedTable
from atrium.streaming.feeds import StreamingJob


def _build_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate from the batch's min and max of ``column``, so scans of stored rows can skip files."""
    return F.col(column).between(*batch_df.agg(F.min(column), F.max(column)).first())


class ShopPopularity(StreamingJob):
    """Counts visits per shop, mall and category in Spark's state store.

    Each aggregation level has its own rows in ``counts``, so a visit updates three rows rather than
    those of every shop in its mall and category.
    """

    output_mode = "update"

    def __init__(self, shops: DataFrame, path: str):
        super().__init__(shops.sparkSession, path)
        self._shops = shops
        schema = "level STRING, id STRING, buy_num BIGINT, last_visit STRING"
        self._counts = KeyedTable(self.spark, f"{path}/counts", schema, ["level", "id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        visits = join_shop_columns(
            filter_well_formed(stream),
            self._shops,
            "mall_id",
            "category_id",
            how="inner",
        )
        return (
            visits.unpivot(
                "time_stamp", ["shop_id", "mall_id", "category_id"], "level", "id"
            )
            .filter("id IS NOT NULL")
            .groupBy("level", "id")
            .agg(F.expr("count(*) AS buy_num"), F.expr("max(time_stamp) AS last_visit"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.commit(batch_df, version=batch_id)

    def result(self) -> DataFrame:
        counts = self._counts.read()

        def select_level(key: str, *columns: str) -> DataFrame:
            return counts.filter(f"level = '{key}'").selectExpr(
                f"id AS {key}", *columns
            )

        shop_counts = select_level("shop_id", "buy_num AS shop_buy_num", "last_visit")
        return (
            join_shop_columns(shop_counts, self._shops, "mall_id", "category_id")
            .transform(
                lookup, select_level("mall_id", "buy_num AS mall_buy_num"), "mall_id"
            )
            .transform(
                lookup,
                select_level("category_id", "buy_num AS category_id_buy_num"),
                "category_id",
            )
            .select(
                "shop_id",
                "shop_buy_num",
                "mall_buy_num",
                "category_id_buy_num",
                "last_visit",
            )
            .fillna(0)
        )


class HourlyFootfall(StreamingJob):
    """Counts visits, distinct users and Wi-Fi connections per mall and clock hour.

    ``seen`` has one row per mall, hour and user, which deduplicates users across batches.
    """

    _HOUR = ("mall_id", "hour_start")

    def __init__(self, shops: DataFrame, path: str):
        super().__init__(shops.sparkSession, path)
        self._shops = shops
        key_schema = "mall_id STRING, hour_start STRING"
        metrics_schema = "visits BIGINT, users BIGINT, connected_visits BIGINT"
        self._hours = KeyedTable(
            self.spark,
            f"{path}/hours",
            f"{key_schema}, {metrics_schema}",
            self._HOUR,
            ["hour_start"],
        )
        user_keys = [*self._HOUR, "user_id"]
        self._seen = KeyedTable(
            self.spark,
            f"{path}/seen",
            f"{key_schema}, user_id STRING",
            user_keys,
            ["hour_start"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_connected = scans.connected_wifi() != NOT_CONNECTED
        return filter_valid_visits(stream, self._shops).select(
            "mall_id",
            times.hour_start().alias("hour_start"),
            "user_id",
            is_connected.alias("connected"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        user_counts = self.hold(
            "per_user",
            batch_df.groupBy(*self._seen.keys).agg(
                F.expr("count(*) AS visits"),
                F.expr("count_if(connected) AS connected_visits"),
            ),
        )
        hour_filter = _build_range_filter(user_counts, "hour_start")
        seen_users = self._seen.read(
            batch_id - 1, user_counts.select(*self._seen.keys), hour_filter
        ).withColumn("seen", F.lit(True))
        flagged_users = user_counts.join(
            seen_users, self._seen.keys, "left"
        ).selectExpr("*", "seen IS NULL AND user_id IS NOT NULL AS newcomer")
        increments = flagged_users.groupBy(*self._HOUR).agg(
            F.expr("sum(visits) AS visits"),
            F.expr("count_if(newcomer) AS users"),
            F.expr("sum(connected_visits) AS connected_visits"),
        )
        run_concurrently(
            self.spark,
            lambda: self._seen.commit(
                flagged_users.filter("newcomer"), version=batch_id
            ),
            lambda: self._hours.add(increments, batch_id, where=hour_filter),
        )

    def result(self) -> DataFrame:
        return self._hours.read()


class AccuracyMonitor(StreamingJob):
    """Tracks the accuracy, per mall and day, of a Wi-Fi vote frozen at ``frozen_at`` on visits from then on."""

    def __init__(
        self,
        shops: DataFrame,
        visits: DataFrame,
        path: str,
        frozen_at: str = HOLDOUT_FROM,
    ):
        super().__init__(shops.sparkSession, path)
        self._shops = shops
        self._frozen_at = frozen_at
        self._vote = WifiVote(splits.before(visits, frozen_at), shops)
        schema = (
            "mall_id STRING, day STRING, visits BIGINT, fallbacks BIGINT, hits BIGINT"
        )
        self._figures = KeyedTable(
            self.spark, f"{path}/figures", schema, ["mall_id", "day"], bucket_by=["day"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_visits(
            splits.filter_since(stream, self._frozen_at), self._shops
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = (
            self._vote.locate(batch_df)
            .groupBy("mall_id", times.day().alias("day"))
            .agg(
                F.expr("count(*) AS visits"),
                F.expr("count_if(rule = 'nearest') AS fallbacks"),
                F.expr("count_if(predicted = shop_id) AS hits"),
            )
        )
        self._figures.add(self.hold("figures", metrics), batch_id)

    def result(self) -> DataFrame:
        return self._figures.read().withColumn("accuracy", ratio("hits", "visits"))

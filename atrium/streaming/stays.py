"""Streaming job that sessionizes each user's visits into mall stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.functions.times import epoch_minutes
from atrium.operators.validation import filter_valid_visits
from atrium.sources.keyed_table import KeyedTable
from atrium.streaming.feeds import StreamingJob

MAX_GAP_MINUTES = 30

_SESSION_KEYS = ["user_id", "mall_id"]


class MallStays(StreamingJob):
    """Groups visits into stays: sessions with no gap longer than ``max_gap_minutes``.

    Spark's session windows must either re-emit every session to retract one, or drop late rows.
    This job instead merges each batch with the stored sessions of its users. When a late visit
    extends or merges sessions, the superseded ones are deleted.
    """

    def __init__(
        self, shops: DataFrame, path: str, max_gap_minutes: int = MAX_GAP_MINUTES
    ):
        super().__init__(shops.sparkSession, path)
        self._shops = shops
        self._max_gap = max_gap_minutes
        schema = """
            user_id STRING, mall_id STRING, started STRING, ended STRING,
            visits BIGINT, shop_ids ARRAY<STRING>"""
        self._stays = KeyedTable(
            self.spark,
            f"{path}/stays",
            schema,
            [*_SESSION_KEYS, "started"],
            bucket_by=_SESSION_KEYS,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = self.hold("arrived", self._fragments(batch_df))
        stored_sessions = self._stays.read(
            batch_id - 1, matching=partial_sessions.select(*_SESSION_KEYS)
        )
        sessions = self._join_up(
            partial_sessions.unionByName(
                stored_sessions.selectExpr("*", "started AS stored_as"), True
            )
        )
        upserts = self.hold("changed", sessions.filter("touched"))
        superseded_keys = upserts.selectExpr(
            *_SESSION_KEYS, "explode(array_remove(stored_as, started)) AS started"
        )
        self._stays.commit(upserts, deletes=superseded_keys, version=batch_id)

    def result(self) -> DataFrame:
        return self._stays.read().selectExpr(
            "* EXCEPT (shop_ids)", "bigint(size(shop_ids)) AS shops"
        )

    def _fragments(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate visits into tumbling windows too short to contain a session gap.

        This limits even a hot key, such as a shared guest account, to a few dozen rows per mall and day.
        """
        return (
            filter_valid_visits(batch_df, self._shops)
            .filter("user_id IS NOT NULL")
            .groupBy(
                *_SESSION_KEYS,
                F.floor(epoch_minutes() / (self._max_gap + 1)).alias("slot"),
            )
            .agg(
                F.expr("min(time_stamp) AS started"),
                F.expr("max(time_stamp) AS ended"),
                F.expr("count(*) AS visits"),
                F.expr("collect_set(shop_id) AS shop_ids"),
            )
            .drop("slot")
        )

    def _join_up(self, partial_sessions: DataFrame) -> DataFrame:
        ordered_window = Window.partitionBy(*_SESSION_KEYS).orderBy("started")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        gap_minutes = epoch_minutes("started") - F.max(epoch_minutes("ended")).over(
            preceding_window
        )
        return (
            partial_sessions.withColumn("breaks", gap_minutes > self._max_gap)
            .withColumn("stay", F.count_if("breaks").over(ordered_window))
            .groupBy(*_SESSION_KEYS, "stay")
            .agg(
                F.expr("min(started) AS started"),
                F.expr("max(ended) AS ended"),
                F.expr("sum(visits) AS visits"),
                F.expr("array_distinct(flatten(collect_list(shop_ids))) AS shop_ids"),
                F.expr("collect_list(stored_as) AS stored_as"),
                F.expr("any(stored_as IS NULL) AS touched"),
            )
        )

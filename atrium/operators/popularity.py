"""Popularity features: visit counts per mall, shop, category and access point."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.defaults import NOT_CONNECTED
from atrium.operators.joins import left_join_skipping_key, lookup
from atrium.sources import schemas
from atrium.sources.scratch import checkpoint, stage

SHOP_COUNTS = ("mall_shop_num", "mall_buy_num", "shop_buy_num", "category_id_buy_num")
WIFI_COUNTS = ("connected_wifi_buy_num", "max_wifi_buy_num")

# Maps each kind of access point that has a popularity count to the column holding its BSSID.
WIFI_KINDS = {"connected": "connected_wifi", "strongest": "max_wifi"}


def count_by(df: DataFrame, *keys: str, name: str) -> DataFrame:
    """Count rows grouped by ``keys``, aliasing the count as ``name``."""
    return df.groupBy(*keys).agg(F.expr(f"count(*) AS {name}"))


def count_shops_per_mall(shops: DataFrame) -> DataFrame:
    """Count the shops per ``mall_id`` as ``mall_shop_num``."""
    return count_by(shops, "mall_id", name="mall_shop_num")


def mall_shop_sets(shops: DataFrame) -> DataFrame:
    """Return each mall's shop count, distinct category count and sorted, comma-separated shop ids."""
    return shops.groupBy("mall_id").agg(
        F.expr("count(*) AS shop_count"),
        F.expr("count(DISTINCT category_id) AS category_count"),
        F.expr("array_join(sort_array(collect_list(shop_id)), ',') AS shop_ids"),
    )


def build_shop_features(shops: DataFrame, visits: DataFrame) -> DataFrame:
    """Return every shop with its ``SHOP_COUNTS``, replacing null or non-finite prices with 0.

    Visits are aggregated once, by shop. Mall and category counts are rolled up from the shop counts.
    """
    joined = shops.join(count_by(visits, "shop_id", name="visits"), "shop_id", "left")
    per_shop = checkpoint(
        joined.withColumn("shop_buy_num", F.expr("coalesce(visits, 0)"))
    )
    per_mall = per_shop.groupBy("mall_id").agg(
        F.expr("count(*) AS mall_shop_num"), F.expr("sum(shop_buy_num) AS mall_buy_num")
    )
    per_category = per_shop.groupBy("category_id").agg(
        F.expr("sum(shop_buy_num) AS in_category")
    )
    return (
        lookup(lookup(per_shop, per_mall, "mall_id"), per_category, "category_id")
        .withColumns(
            {
                "price": F.expr("if(abs(price) < double('inf'), price, 0D)"),
                "category_id_buy_num": F.expr("coalesce(in_category, 0)"),
            }
        )
        .selectExpr(*schemas.SHOPS.names, *SHOP_COUNTS)
    )


def unpivot_wifi_kinds(
    reports: DataFrame, *columns: str, kinds: Mapping[str, str] = WIFI_KINDS
) -> DataFrame:
    """Unpivot the access-point columns into ``(kind, bssid)`` rows, keeping ``columns``."""
    structs_sql = ", ".join(
        f"struct('{kind}' AS kind, {bssid_col} AS bssid)"
        for kind, bssid_col in kinds.items()
    )
    return reports.selectExpr(*columns, f"inline(array({structs_sql}))")


@dataclass(frozen=True)
class WifiPopularity:
    """Visit counts per connected and strongest access point, computed once and joined to reports.

    ``strongest`` is the name of the strongest-access-point column in both the visits and the reports.
    """

    counts: DataFrame
    strongest: str = "max_wifi"

    @classmethod
    def count(
        cls, visits: DataFrame, strongest_col: str = "max_wifi"
    ) -> WifiPopularity:
        """Count visits per access point across all malls; unconnected visits share the empty BSSID."""
        unpivoted = unpivot_wifi_kinds(
            visits, kinds=WIFI_KINDS | {"strongest": strongest_col}
        )
        return cls(
            stage(count_by(unpivoted, "kind", "bssid", name="buy_num")), strongest_col
        )

    @property
    def kinds(self) -> dict[str, str]:
        """Mapping from each ``kind`` to the report column holding its BSSID."""
        return WIFI_KINDS | {"strongest": self.strongest}

    @cached_property
    def _unconnected(self) -> int:
        row = self.counts.filter(f"bssid = '{NOT_CONNECTED}'").first()
        return row.buy_num if row else 0

    def attach(self, reports: DataFrame) -> DataFrame:
        """Add the ``WIFI_COUNTS``, using 0 for unseen access points. Unconnected reports skip the lookup."""
        for (kind, bssid_col), count_col in zip(self.kinds.items(), WIFI_COUNTS):
            kind_counts = self.counts.filter(f"kind = '{kind}'").selectExpr(
                f"bssid AS {bssid_col}", f"buy_num AS {count_col}"
            )
            count_expr = F.expr(
                f"if({bssid_col} = '{NOT_CONNECTED}', {self._unconnected}L, coalesce({count_col}, 0))"
            )
            reports = left_join_skipping_key(
                reports, kind_counts, [bssid_col], [NOT_CONNECTED]
            ).withColumn(count_col, count_expr)
        return reports


def compute_wifi_shop_shares(
    visits: DataFrame, kinds: Mapping[str, str] = WIFI_KINDS
) -> DataFrame:
    """Compute each shop's ``visits`` and ``share`` of the total ``ap_visits`` per ``kind`` and ``bssid``."""
    unpivoted = unpivot_wifi_kinds(visits, "mall_id", "shop_id", kinds=kinds)
    per_shop = checkpoint(
        count_by(unpivoted, "kind", "bssid", "mall_id", "shop_id", name="visits")
    )
    totals = per_shop.groupBy("kind", "bssid").agg(F.expr("sum(visits) AS ap_visits"))
    shares = lookup(per_shop, totals, ["kind", "bssid"], "inner")
    return shares.withColumn("share", F.expr("visits / ap_visits"))

"""Hash-partition shops into blocks to bound row size regardless of mall size.

Statistics per access point and shop are attached to each report as a map keyed by shop, so pairs need no join.
In a large mall such a map could hold every shop. Its shops are therefore hashed into blocks, each report is replicated
per block with only that block's maps, and the top candidates from each block are merged afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.joins import SizedTable, lookup
from atrium.operators.popularity import count_shops_per_mall

SHOPS_PER_BLOCK = 512


@dataclass(frozen=True)
class ShopBlocks:
    """The number of ``blocks`` in each mall that has more than one."""

    large_malls: SizedTable

    @classmethod
    def of(cls, shops: DataFrame, shops_per_block: int = SHOPS_PER_BLOCK) -> ShopBlocks:
        """Allocate enough blocks per mall that each holds at most roughly ``shops_per_block`` shops."""
        block_counts = count_shops_per_mall(shops).selectExpr(
            "mall_id", f"int(ceil(mall_shop_num / {shops_per_block})) AS blocks"
        )
        return cls(SizedTable.of(block_counts.filter("blocks > 1")))

    def place(self, shops: DataFrame) -> DataFrame:
        """Add the ``block`` that each row's shop hashes to."""
        return self._with_block(
            shops, "int(pmod(xxhash64(shop_id), coalesce(blocks, 1)))"
        )

    def repeat(self, reports: DataFrame) -> DataFrame:
        """Replicate each report once per ``block`` of its mall."""
        return self._with_block(
            reports, "explode(sequence(0, coalesce(blocks, 1) - 1))"
        )

    def gather(self, df: DataFrame, value_sql: str, *keys: str) -> DataFrame:
        """Build ``by_shop``, a map from hashed shop id to ``value_sql``, per mall, block and ``keys``."""
        by_shop = F.expr(
            f"map_from_entries(collect_list((xxhash64(shop_id), {value_sql}))) AS by_shop"
        )
        return self.place(df).groupBy(*keys, "mall_id", "block").agg(by_shop)

    def _with_block(self, df: DataFrame, block_sql: str) -> DataFrame:
        if not self.large_malls.n_rows:
            return df.selectExpr("*", "0 AS block")
        return lookup(df, self.large_malls, "mall_id").selectExpr(
            "* EXCEPT (blocks)", f"{block_sql} AS block"
        )

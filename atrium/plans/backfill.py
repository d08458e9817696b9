"""Store visits bucketed by mall and backfill them when the shop table changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.operators import validation
from atrium.operators.joins import SizedTable, lookup
from atrium.operators.numbering import with_unique_id
from atrium.operators.popularity import count_by
from atrium.plans.stores import ShopStore
from atrium.session import run_concurrently
from atrium.sources import files, schemas
from atrium.sources.keyed_table import KeyedTable
from atrium.sources.scratch import checkpoint

# Maps each aggregation level to the name of its count column.
_COUNT_COLUMN_BY_LEVEL = {
    "shop_id": "shop_buy_num",
    "mall_id": "mall_buy_num",
    "category_id": "category_id_buy_num",
}


def _roll_up_visit_counts(shop_counts: DataFrame) -> DataFrame:
    """Sum per-shop ``visits`` into ``buy_num`` at the shop, mall and category levels."""
    unpivoted = shop_counts.unpivot(
        "visits", list(_COUNT_COLUMN_BY_LEVEL), "level", "id"
    ).filter("id IS NOT NULL")
    return checkpoint(
        unpivoted.groupBy("level", "id")
        .agg(F.expr("sum(visits) AS buy_num"))
        .filter("buy_num != 0")
    )


class VisitArchive:
    """Stores valid visits by mall, their popularity counts, and a quarantine of invalid visits.

    All three tables are kept in sync with a :class:`ShopStore`. A backfill reads only the visits of changed shops
    and updates the counts incrementally. It commits the tables under one version, then records that version in a
    commit log, which determines what readers see. An interrupted backfill can safely be rerun.
    """

    def __init__(self, spark: SparkSession, path: str, shops: ShopStore):
        self._spark = spark
        self._ledger = f"{path}/in_line_with"
        self._shops = shops
        ddl = f"visit_id BIGINT, {schemas.VISITS.toDDL()}"
        keys = ["shop_id", "visit_id"]
        self._filed = KeyedTable(
            spark,
            f"{path}/visits",
            f"{ddl}, mall_id STRING",
            ["mall_id", *keys],
            ["mall_id"],
        )
        self._held = KeyedTable(
            spark, f"{path}/quarantine", f"{ddl}, fault STRING", keys, ["shop_id"]
        )
        self._counts = KeyedTable(
            spark,
            f"{path}/counts",
            "level STRING, id STRING, buy_num BIGINT",
            ["level", "id"],
        )

    def visits(self, malls: DataFrame | None = None) -> DataFrame:
        """Return the valid visits, optionally filtered to the ``mall_id`` values in ``malls``."""
        return self._filed.read(self._version(), matching=malls)

    def quarantine(self) -> DataFrame:
        """Return the quarantined visits, each with its ``fault``."""
        return self._held.read(self._version())

    def seed(self, raw_visits: DataFrame) -> None:
        """Validate, store and count visits against the initial shop table. No-op if already seeded."""
        if self._version() >= 0:
            return
        validated = validation.validate_visits(
            raw_visits, self._shops.read(0), "mall_id", "category_id"
        )
        validated = with_unique_id(validated, "visit_id")
        valid = validated.filter("fault IS NULL")
        run_concurrently(
            self._spark,
            lambda: self._filed.commit(valid, version=0),
            lambda: self._held.commit(
                validation.filter_invalid_rows(validated), version=0
            ),
            lambda: self._counts.add(
                _roll_up_visit_counts(
                    count_by(valid, *_COUNT_COLUMN_BY_LEVEL, name="visits")
                ),
                0,
            ),
        )
        files.write_json(self._spark, f"{self._ledger}/0.json", 0)

    def backfill(self) -> None:
        """Apply shop changes: release quarantined visits of new shops and reassign visits of shops that moved mall."""
        version = self._version()
        shop_version = self._shops.version()
        old_shops = self._shop_list().selectExpr(
            "shop_id", "(mall_id, category_id) AS old"
        )
        joined = (
            self._shops.read(shop_version)
            .select(*_COUNT_COLUMN_BY_LEVEL)
            .join(old_shops, "shop_id", "left")
        )
        changed_shops = SizedTable.of(
            joined.filter("NOT old <=> (mall_id, category_id)")
        )

        quarantined = self._held.read(
            version,
            matching=changed_shops.table.filter("old IS NULL").select("shop_id"),
        )
        moved_shops = changed_shops.table.filter("old.mall_id != mall_id").select(
            "old.mall_id", "shop_id"
        )
        count_keys = changed_shops.table.selectExpr(
            "'shop_id' AS level", "shop_id AS id"
        )
        released, moved_visits, old_counts = run_concurrently(
            self._spark,
            lambda: checkpoint(
                quarantined.filter("fault = 'unknown_place'").drop("fault")
            ),
            lambda: checkpoint(self._filed.read(version, matching=moved_shops)),
            lambda: self._counts.read(version, matching=count_keys).selectExpr(
                "id AS shop_id", "buy_num AS visits"
            ),
        )
        upserts = lookup(
            released.unionByName(moved_visits.drop("mall_id")), changed_shops, "shop_id"
        )
        increments = lookup(
            old_counts.union(count_by(released, "shop_id", name="visits")),
            changed_shops,
            "shop_id",
        )
        decrements = lookup(old_counts, changed_shops, "shop_id").selectExpr(
            "shop_id", "old.*", "-visits AS visits"
        )
        run_concurrently(
            self._spark,
            lambda: self._filed.commit(
                upserts, deletes=moved_visits, version=version + 1
            ),
            lambda: self._held.commit(
                quarantined.limit(0), deletes=released, version=version + 1
            ),
            lambda: self._counts.add(
                _roll_up_visit_counts(increments.drop("old").unionByName(decrements)),
                version + 1,
            ),
        )
        files.write_json(
            self._spark, f"{self._ledger}/{version + 1}.json", shop_version
        )

    def popularity(self) -> DataFrame:
        """Return each shop's three popularity counts and its visits ``released`` or ``refiled`` since seeding."""
        counts = self._counts.read(self._version())
        initial_shops = self._shops.read(0).selectExpr(
            "shop_id", "mall_id AS old_mall_id"
        )
        shops = self._shop_list().join(initial_shops, "shop_id", "left")
        for level, count_col in _COUNT_COLUMN_BY_LEVEL.items():
            level_counts = counts.filter(f"level = '{level}'").selectExpr(
                f"id AS {level}", f"buy_num AS {count_col}"
            )
            shops = lookup(shops, level_counts, level)
        return shops.fillna(0, list(_COUNT_COLUMN_BY_LEVEL.values())).selectExpr(
            *("shop_id", "mall_id", "old_mall_id", *_COUNT_COLUMN_BY_LEVEL.values()),
            "if(old_mall_id IS NULL, shop_buy_num, 0) AS released",
            "if(old_mall_id != mall_id, shop_buy_num, 0) AS refiled",
        )

    def _version(self) -> int:
        return len(files.matches(self._spark, f"{self._ledger}/*.json")) - 1

    def _shop_list(self) -> DataFrame:
        """Return the shop snapshot that the tables were last synced with."""
        return self._shops.read(
            files.read_json(self._spark, f"{self._ledger}/{self._version()}.json")
        )

"""Persistent tables that are updated incrementally from delivered files.

Each store is seeded once and then merges deliveries. A merge reads only the stored rows it may
affect and writes only those that change. Merges are idempotent and safe to restart.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.defaults import NUM_NEIGHBOURS
from atrium.functions import times
from atrium.operators import radio_map, splits, validation
from atrium.operators.joins import lookup
from atrium.operators.neighbours import find_nearest_shops
from atrium.operators.popularity import unpivot_wifi_kinds
from atrium.operators.readings import with_report_features
from atrium.operators.rules import locate_nearest
from atrium.session import run_concurrently, estimate_num_tasks
from atrium.sources import deliveries, files, schemas
from atrium.sources.deliveries import POSITION
from atrium.sources.keyed_table import KeyedTable
from atrium.sources.scratch import checkpoint
from atrium.sources.writers import write_predictions, write_table

_POSITION_SCHEMA = "file_name STRING, line_no BIGINT"
_NULL_LINEAGE_COLUMNS = ("string(NULL) AS file_name", "bigint(NULL) AS line_no")


def _write_quarantine(
    parsed: DataFrame, validated: DataFrame | None, quarantine_dir: str
) -> None:
    """Write a delivery's malformed lines and, if ``validated`` is given, its invalid records."""
    write_tasks = [
        partial(write_table, deliveries.broken_lines(parsed), f"{quarantine_dir}/lines")
    ]
    if validated is not None:
        write_tasks.append(
            partial(
                write_table,
                validation.filter_invalid_rows(validated),
                f"{quarantine_dir}/records",
            )
        )
    run_concurrently(parsed.sparkSession, *write_tasks)


def _upsert_newer_rows(table: KeyedTable, incoming: DataFrame) -> None:
    """Upsert incoming rows that have a new key or are later in delivery order than the stored row.

    Rows carry their source file and line number, so a replayed or late file never overwrites newer data.
    """
    existing = table.read(matching=incoming.select(*table.keys))
    existing_lineage = existing.selectExpr(
        *table.keys, "(file_name, line_no) AS stored_at"
    )
    is_newer = "stored_at IS NULL OR (file_name, line_no) > stored_at"
    table.commit(incoming.join(existing_lineage, table.keys, "left").filter(is_newer))


class ShopStore:
    """Versioned table of valid shops, into which corrections and new shops are upserted."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        schema = f"{schemas.SHOPS.toDDL()}, {_POSITION_SCHEMA}"
        self._table = KeyedTable(spark, f"{path}/shops", schema, ["shop_id"])

    def seed(self, shops: DataFrame) -> None:
        """Store the initial shops. No-op if already seeded."""
        if self._table.version() < 0:
            self._table.commit(shops.selectExpr("*", *_NULL_LINEAGE_COLUMNS))

    def version(self) -> int:
        """Return the current version, which is the number of merges since seeding."""
        return self._table.version()

    def read(self, version: int | None = None) -> DataFrame:
        """Return the shops as of ``version``, which defaults to the latest."""
        return self._table.read(version).drop(*POSITION)

    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert the latest valid record for each shop.

        Returns all shops with an ``action`` of ``inserted``, ``updated`` or ``unchanged``.
        """
        parsed = checkpoint(deliveries.parse_lines(lines, deliveries.SHOP_FILES))
        incoming = deliveries.records(parsed)
        quarantine_dir = f"{self._path}/quarantine/merge={self._table.version() + 1}"
        _write_quarantine(parsed, validation.validate_shops(incoming), quarantine_dir)

        row_struct = f"struct({', '.join(schemas.SHOPS.names)})"
        old_shops = self.read().selectExpr("shop_id", f"{row_struct} AS before")
        _upsert_newer_rows(
            self._table,
            deliveries.latest_records(
                validation.filter_valid_shops(incoming), "shop_id"
            ),
        )
        action_expr = f"""
            CASE WHEN before IS NULL THEN 'inserted'
                 WHEN before = {row_struct} THEN 'unchanged'
                 ELSE 'updated' END AS action"""
        return (
            self.read()
            .join(old_shops, "shop_id", "left")
            .selectExpr(*schemas.SHOPS.names, action_expr)
        )


class NeighbourStore:
    """Table of each shop's nearest neighbours, kept in sync with a :class:`ShopStore`.

    A commit log records the shop version that the edges were built from. The log entry is written last, and
    new edges are visible only once it exists, so a failure between the two writes leaves the old table intact.
    """

    _SCHEMA = (
        "mall_id STRING, shop_id STRING, neighbour_id STRING, distance DOUBLE, rn INT"
    )
    _EDGE = ("shop_id", "neighbour_id")

    def __init__(
        self, spark: SparkSession, path: str, shops: ShopStore, k: int = NUM_NEIGHBOURS
    ):
        self._spark = spark
        self._ledger = f"{path}/built_from"
        self._shops = shops
        self._k = k
        self._table = KeyedTable(
            spark, f"{path}/neighbours", self._SCHEMA, self._EDGE, bucket_by=["shop_id"]
        )

    def _version(self) -> int:
        return len(files.matches(self._spark, f"{self._ledger}/*.json")) - 1

    def _commit(
        self, shop_version: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        version = self._version() + 1
        self._table.commit(upserts, deletes, version)
        files.write_json(self._spark, f"{self._ledger}/{version}.json", shop_version)

    def seed(self) -> None:
        """Store the neighbours of the first shop list, unless the table already exists."""
        if self._version() < 0:
            self._commit(0, find_nearest_shops(self._shops.read(0), self._k))

    def read(self) -> DataFrame:
        """Return the current neighbour edges."""
        return self._table.read(self._version())

    def refresh(self) -> DataFrame:
        """Recompute neighbours in malls where a shop was added, moved or removed, and commit the diff.

        Returns the edges whose rank changed, as ``added``, ``removed`` or ``reranked``.
        """
        version = self._version()
        shop_version = self._shops.version()
        old_shops = self._shops.read(
            files.read_json(self._spark, f"{self._ledger}/{version}.json")
        )
        new_shops = self._shops.read(shop_version)
        location_cols = ["mall_id", "shop_id", "longitude", "latitude"]
        all_locations = old_shops.select(*location_cols).unionByName(
            new_shops.select(*location_cols)
        )
        changed_locations = (
            all_locations.groupBy(*location_cols).count().filter("count = 1")
        )
        changed_malls = checkpoint(changed_locations.select("mall_id").distinct())

        existing = self._table.read(
            version,
            matching=all_locations.join(changed_malls, "mall_id", "left_semi").select(
                "shop_id"
            ),
        )
        old_edges = existing.selectExpr(*self._EDGE, "(mall_id, distance, rn) AS old")
        new_edges = find_nearest_shops(
            checkpoint(new_shops.join(changed_malls, "mall_id", "left_semi")), self._k
        )
        # Co-locate each shop's edges so they compress well, in partitions small enough to sort in memory.
        num_tasks = estimate_num_tasks(self._spark, new_shops.count() * self._k)
        joined = new_edges.repartition(num_tasks, "shop_id").join(
            old_edges.repartition(num_tasks, "shop_id"), list(self._EDGE), "full"
        )
        changed_edges = checkpoint(joined.filter("NOT old <=> (mall_id, distance, rn)"))
        self._commit(
            shop_version,
            changed_edges.filter("rn IS NOT NULL"),
            deletes=changed_edges.filter("rn IS NULL"),
        )
        return changed_edges.filter("NOT old.rn <=> rn").selectExpr(
            *self._EDGE,
            "old.rn AS old_rn",
            "rn AS new_rn",
            "CASE WHEN old IS NULL THEN 'added' WHEN rn IS NULL THEN 'removed' ELSE 'reranked' END AS change",
        )


class PredictionStore:
    """Nearest-shop predictions for all requests received so far. Invalid requests get a null prediction."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        schema = f"{schemas.PREDICTIONS.toDDL()}, {_POSITION_SCHEMA}"
        self._table = KeyedTable(spark, f"{path}/predictions", schema, ["row_id"])

    def seed(self, raw_requests: DataFrame, shops: DataFrame) -> None:
        """Answer and store the first requests, unless the table already exists."""
        if self._table.version() < 0:
            self._table.commit(
                self._answer(
                    raw_requests.selectExpr("*", *_NULL_LINEAGE_COLUMNS), shops
                )
            )

    def read(self) -> DataFrame:
        """Return the current predictions as ``row_id`` and ``shop_id``."""
        return self._table.read().drop(*POSITION)

    def export(self, path: str) -> None:
        """Write the current predictions as CSV with a header row."""
        write_predictions(self.read(), path)

    def merge(self, lines: DataFrame, shops: DataFrame) -> DataFrame:
        """Predict a shop for the latest record of each delivered request and upsert the result.

        Returns all predictions with an ``action``: ``kept``, ``inserted``, ``changed`` or ``confirmed``.
        """
        parsed = checkpoint(deliveries.parse_lines(lines, deliveries.REQUEST_FILES))
        _write_quarantine(
            parsed, None, f"{self._path}/quarantine/merge={self._table.version() + 1}"
        )
        incoming = deliveries.latest_records(deliveries.records(parsed), "row_id")
        predictions = checkpoint(self._answer(incoming, shops))

        old_predictions = self.read().selectExpr("row_id", "struct(shop_id) AS before")
        merge_state = predictions.join(old_predictions, "row_id", "left").selectExpr(
            "row_id", "before", "true AS sent"
        )
        _upsert_newer_rows(self._table, predictions)
        action_expr = """
            CASE WHEN sent IS NULL THEN 'kept'
                 WHEN before IS NULL THEN 'inserted'
                 WHEN before.shop_id <=> shop_id THEN 'confirmed'
                 ELSE 'changed' END AS action"""
        return (
            self.read()
            .join(merge_state, "row_id", "left")
            .selectExpr("row_id", "shop_id", action_expr)
        )

    @staticmethod
    def _answer(raw_requests: DataFrame, shops: DataFrame) -> DataFrame:
        predictions = locate_nearest(validation.filter_well_formed(raw_requests), shops)
        return raw_requests.select("row_id", *POSITION).join(
            predictions, "row_id", "left"
        )


class _VisitFileLoader(ABC):
    """Loads each visit file exactly once. Visits have no key to deduplicate on, so a commit log tracks the files.

    A load writes its data first and its log entry last, and is visible only once that entry exists.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        schema = "file_name STRING, load STRING"
        self._ledger = KeyedTable(spark, f"{path}/loaded_files", schema, ["file_name"])

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` and ``load`` ID of every loaded file."""
        return self._ledger.read().filter("file_name IS NOT NULL")

    def seed(self, visits: DataFrame) -> None:
        """Load the valid visits that predate all deliveries. No-op if already seeded."""
        if self._ledger.version() < 0:
            null_file_expr = "string(NULL) AS file_name"
            self._commit(
                visits.selectExpr("*", null_file_expr),
                self._spark.sql(f"SELECT {null_file_expr}"),
            )

    def load(self, lines: DataFrame, shops: DataFrame) -> None:
        """Load the valid visits from files not yet loaded, and quarantine malformed lines and invalid records."""
        new_lines = lookup(lines, self.loaded_files(), "file_name", "left_anti")
        new_files = checkpoint(new_lines.select("file_name").distinct())
        if new_files.isEmpty():
            return
        parsed = checkpoint(deliveries.parse_lines(new_lines, deliveries.VISIT_FILES))
        incoming = deliveries.records(parsed)
        quarantine_dir = f"{self._path}/quarantine/merge={self._ledger.version() + 1}"
        _write_quarantine(
            parsed, validation.validate_visits(incoming, shops), quarantine_dir
        )
        self._commit(validation.filter_valid_visits(incoming, shops), new_files)

    def _commit(self, visits: DataFrame, new_files: DataFrame) -> None:
        load_id = uuid.uuid4().hex
        self._store(visits, load_id, self._ledger.version() + 1)
        self._ledger.commit(new_files.withColumn("load", F.lit(load_id)))

    @abstractmethod
    def _store(self, visits: DataFrame, load_id: str, version: int) -> None:
        """Write one load, which readers must ignore until the commit log reaches ``version``."""


class VisitStore(_VisitFileLoader):
    """All valid visits, partitioned by event date regardless of how late they arrive."""

    def read(self) -> DataFrame:
        """Return the committed visits with their ``day`` and source ``file_name``, if any."""
        schema = f"{schemas.VISITS.toDDL()}, file_name STRING, load STRING, day STRING"
        all_visits = self._spark.read.schema(schema).parquet(f"{self._path}/visits")
        return lookup(
            all_visits,
            self._ledger.read().select("load").distinct(),
            "load",
            "left_semi",
        ).drop("load")

    def daily_counts(self) -> DataFrame:
        """Return daily counts of seeded rows (``stored``), ``appended`` rows, their ``total`` and source ``files``."""
        counts_by_file = self.read().groupBy("day", "file_name").count()
        return counts_by_file.groupBy("day").agg(
            F.expr("sum(if(file_name IS NULL, count, 0)) AS stored"),
            F.expr("sum(if(file_name IS NULL, 0, count)) AS appended"),
            F.expr("sum(count) AS total"),
            F.expr("count(file_name) AS files"),
        )

    def _store(self, visits: DataFrame, load_id: str, version: int) -> None:
        df = visits.select(
            *schemas.VISITS.names,
            "file_name",
            F.lit(load_id).alias("load"),
            times.day().alias("day"),
        )
        df.hint("rebalance", "day").write.parquet(
            f"{self._path}/visits", mode="append", partitionBy="day"
        )


class WifiCountStore(_VisitFileLoader):
    """Incrementally updated visit counts per connected and per strongest access point."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "kind STRING, bssid STRING, stored BIGINT, added BIGINT"
        self._counts = KeyedTable(
            spark, f"{path}/wifi_counts", schema, ["kind", "bssid"]
        )

    def read(self) -> DataFrame:
        """Return seeded (``stored``), ``added`` and total (``buy_num``) visit counts per ``kind`` and ``bssid``."""
        return self._counts.read(self._ledger.version()).selectExpr(
            "*", "stored + added AS buy_num"
        )

    def _store(self, visits: DataFrame, load_id: str, version: int) -> None:
        keys = self._counts.keys
        counts = checkpoint(
            unpivot_wifi_kinds(with_report_features(visits), "file_name")
            .groupBy(*keys)
            .agg(
                F.expr("count_if(file_name IS NULL) AS stored"),
                F.expr("count(file_name) AS added"),
            )
        )
        self._counts.add(counts, version)


class RadioMapStore(_VisitFileLoader):
    """Signal strength totals per shop. Delivered visits are included only if they predate ``learn_before``."""

    def __init__(self, spark: SparkSession, path: str, learn_before: str):
        super().__init__(spark, path)
        self._learn_before = learn_before
        schema = "mall_id STRING, shop_id STRING, bssid STRING, strength BIGINT, firsts BIGINT"
        self._totals = KeyedTable(
            spark,
            f"{path}/totals",
            schema,
            ["mall_id", "shop_id", "bssid"],
            ["shop_id"],
        )

    def profiles(self, version: int | None = None) -> DataFrame:
        """Return the radio map as of ``version`` (the number of loads since seeding), by default the latest."""
        return radio_map.build_shop_profiles(
            self._totals.read(self._ledger.version() if version is None else version)
        )

    def _store(self, visits: DataFrame, load_id: str, version: int) -> None:
        training_visits = (
            splits.before(visits, self._learn_before) if version else visits
        )
        self._totals.add(
            checkpoint(radio_map.compute_strength_totals(training_visits)), version
        )

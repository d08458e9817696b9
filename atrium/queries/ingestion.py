"""Queries that ingest, validate and merge incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.defaults import NUM_NEIGHBOURS
from atrium.operators.readings import union_visits_and_requests
from atrium.plans import ingest, locate
from atrium.plans.backfill import VisitArchive
from atrium.plans.stores import (
    NeighbourStore,
    PredictionStore,
    ShopStore,
    VisitStore,
    WifiCountStore,
)
from atrium.queries.folders import read_raw_lines, resolve_output_dir
from atrium.session import run_concurrently
from atrium.sources.deliveries import REQUEST_FILES, SHOP_FILES, VISIT_FILES
from atrium.sources.inputs import Inputs
from atrium.sources.readers import read_requests, read_visits, resolve_table_path


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw inputs, valid inputs and derived pair tables, for sizing a run."""
    inputs = Inputs.from_folder(spark, data_dir, "visits", "requests")
    return locate.table_counts(inputs, NUM_NEIGHBOURS)


def ingest_shop_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw shop files into a typed table and report the status of each line."""
    lines = read_raw_lines(spark, data_dir, "shop_lines")
    return ingest.ingest_files(lines, SHOP_FILES, resolve_output_dir(spark, output_dir))


def ingest_visit_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw visit files into a typed table and report the status of each line."""
    lines = read_raw_lines(spark, data_dir, "visit_lines")
    return ingest.ingest_files(
        lines, VISIT_FILES, resolve_output_dir(spark, output_dir)
    )


def ingest_request_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw request files into a typed table and report the status of each line."""
    lines = read_raw_lines(spark, data_dir, "request_lines")
    return ingest.ingest_files(
        lines, REQUEST_FILES, resolve_output_dir(spark, output_dir)
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the inputs into valid and invalid rows, and return the invalid rows with their rejection reason."""
    inputs = Inputs.from_folder(spark, data_dir, "visits", "requests")
    invalid_df = ingest.clean_inputs(inputs, resolve_output_dir(spark, output_dir))
    return invalid_df.select(
        "source", "row_id", "user_id", "shop_id", "mall_id", "time_stamp", "fault"
    )


def scan_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the Wi-Fi scans of all reports, including invalid ones, quarantining only malformed readings."""
    reports = union_visits_and_requests(
        read_visits(spark, resolve_table_path(spark, data_dir, "visits")),
        read_requests(spark, resolve_table_path(spark, data_dir, "requests")),
    ).select("source", "row_id", "user_id", "shop_id", "time_stamp", "wifi_infos")
    return ingest.unpack_scans(reports, resolve_output_dir(spark, output_dir))


def upsert_shops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected shops into the shop store."""
    store = ShopStore(spark, resolve_output_dir(spark, output_dir))
    store.seed(Inputs.from_folder(spark, data_dir).shops)
    return store.merge(read_raw_lines(spark, data_dir, "shop_lines"))


def append_visit_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append incoming visit files to the visit store and return its daily counts."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    store = VisitStore(spark, resolve_output_dir(spark, output_dir))
    store.seed(inputs.visits)
    store.load(read_raw_lines(spark, data_dir, "visit_lines"), inputs.shops)
    return store.daily_counts()


def merge_wifi_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored access-point popularity counts from incoming visit files."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    store = WifiCountStore(spark, resolve_output_dir(spark, output_dir))
    store.seed(inputs.visits)
    store.load(read_raw_lines(spark, data_dir, "visit_lines"), inputs.shops)
    return store.read()


def upsert_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict shops for new and resent requests, upsert the results and export the prediction store."""
    inputs = Inputs.from_folder(spark, data_dir, "requests")
    folder = resolve_output_dir(spark, output_dir)
    store = PredictionStore(spark, f"{folder}/store")
    store.seed(inputs.raw_requests, inputs.shops)
    merged_df = store.merge(
        read_raw_lines(spark, data_dir, "request_lines"), inputs.shops
    )
    store.export(f"{folder}/predictions")
    return merged_df


def refresh_nearest_shops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored neighbour table after shops open or move, and return the changed edges."""
    folder = resolve_output_dir(spark, output_dir)
    shop_store = ShopStore(spark, f"{folder}/shops")
    shop_store.seed(Inputs.from_folder(spark, data_dir).shops)
    neighbour_store = NeighbourStore(spark, folder, shop_store)
    run_concurrently(
        spark,
        lambda: shop_store.merge(read_raw_lines(spark, data_dir, "shop_lines")),
        neighbour_store.seed,
    )
    return neighbour_store.refresh()


def backfill_late_shops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill stored visits affected by late-arriving shop records and correct the popularity counts."""
    inputs = Inputs.from_folder(spark, data_dir, "visits")
    folder = resolve_output_dir(spark, output_dir)
    shop_store = ShopStore(spark, f"{folder}/shops")
    shop_store.seed(inputs.shops)
    archive = VisitArchive(spark, folder, shop_store)
    lines = read_raw_lines(spark, data_dir, "shop_lines")
    run_concurrently(
        spark, lambda: shop_store.merge(lines), lambda: archive.seed(inputs.raw_visits)
    )
    archive.backfill()
    return archive.popularity()

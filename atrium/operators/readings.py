"""Explode Wi-Fi scans into long-format readings and derive per-report features."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.defaults import NO_ACCESS_POINT, NOT_CONNECTED
from atrium.functions import scan_arrays, scans, times

TOP_WIFI = ("max_wifi1", "max_wifi2", "max_wifi3", "max_wifi4")


def _pieces(reports: DataFrame) -> DataFrame:
    return reports.selectExpr(
        "*", "posexplode_outer(split(wifi_infos, ';')) AS (pos, piece)"
    )


def explode_scan_readings(reports: DataFrame) -> DataFrame:
    """Explode ``wifi_infos`` into one row per reading: ``pos``, ``bssid``, ``rssi`` and ``connected``.

    Malformed readings are dropped but still count toward ``pos``.
    """
    readings = _pieces(reports).filter(scans.is_valid_reading("piece"))
    return readings.select("*", *scans.parse_reading("piece")).drop(
        "wifi_infos", "piece"
    )


def find_malformed_readings(reports: DataFrame) -> DataFrame:
    """Return the rows :func:`explode_scan_readings` drops, with ``fault`` set to ``bad_piece`` or ``null_scan``."""
    invalid_reports = reports.filter(F.isnull("wifi_infos") | ~scans.is_valid_scan())
    return (
        _pieces(invalid_reports)
        .filter(F.isnull("piece") | ~scans.is_valid_reading("piece"))
        .withColumn("fault", F.expr("if(piece IS NULL, 'null_scan', 'bad_piece')"))
        .drop("wifi_infos")
    )


def explode_distinct_bssids(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns with one row per distinct ``bssid`` in each valid report."""
    return reports.select(
        *columns, F.explode(scans.distinct_access_points()).alias("bssid")
    )


def explode_fingerprint_readings(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns with the ``bssid`` and last ``rssi`` of each detected access point."""
    return reports.select(*columns, F.inline(scans.fingerprint())).drop("pos")


def with_report_features(
    reports: DataFrame, in_batches: bool = False, top_four: bool = True
) -> DataFrame:
    """Add time features and the connected, strongest and top four access points to valid reports.

    Spark prunes columns that are unused downstream. ``in_batches`` parses scans with an Arrow UDF, which gives the
    same values and is faster when several access points are needed per report. The UDF computes all its columns, so
    disable ``top_four`` when those are not needed.
    """
    timed_reports = reports.withColumns(
        {
            "ts": times.parse_timestamp(),
            "weekday": times.weekday(),
            "hour": times.hour(),
        }
    )
    top_columns = TOP_WIFI if top_four else ()
    return (
        _with_access_points_batched(timed_reports, top_columns)
        if in_batches
        else _with_access_points(timed_reports, top_columns)
    )


def _with_access_points(reports: DataFrame, top_columns: tuple[str, ...]) -> DataFrame:
    features = reports.withColumns(
        {
            "connected_wifi": scans.connected_wifi(),
            "max_wifi": scans.strongest_wifi(),
            "_top": scans.top_wifi(k=len(top_columns)),
        }
    )
    padded_exprs = [
        f"coalesce(get(_top, {index}), '{NO_ACCESS_POINT}') AS {name}"
        for index, name in enumerate(top_columns)
    ]
    return features.selectExpr("* EXCEPT (_top)", *padded_exprs)


def _with_access_points_batched(
    reports: DataFrame, top_columns: tuple[str, ...]
) -> DataFrame:
    defaults = {"connected_wifi": NOT_CONNECTED, "max_wifi": ""} | dict.fromkeys(
        top_columns, NO_ACCESS_POINT
    )

    def extract_access_points(batch):
        return pa.StructArray.from_arrays(
            scan_arrays.extract_top_access_points(batch, len(top_columns)),
            list(defaults),
        )

    access_points = F.arrow_udf(
        extract_access_points, ", ".join(f"{name} STRING" for name in defaults)
    )("wifi_infos")
    filled_columns = {
        name: F.coalesce(f"_leading.{name}", F.lit(default))
        for name, default in defaults.items()
    }
    return (
        reports.withColumn("_leading", access_points)
        .withColumns(filled_columns)
        .drop("_leading")
    )


def with_strongest_wifi(reports: DataFrame) -> DataFrame:
    """Add only ``max_wifi``, the strongest access point."""
    return reports.withColumn("max_wifi", scans.strongest_wifi())


def union_visits_and_requests(visits: DataFrame, requests: DataFrame) -> DataFrame:
    """Union visits and requests, tagging each row with its ``source``; missing columns are null."""
    return visits.selectExpr("'visit' AS source", "*").unionByName(
        requests.selectExpr("'request' AS source", "*"), allowMissingColumns=True
    )


def split_labelled(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reports into labelled rows, which have a ``shop_id``, and unlabelled rows."""
    return reports.filter("shop_id IS NOT NULL"), reports.filter("shop_id IS NULL")

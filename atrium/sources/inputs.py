"""Raw and validated input tables for a job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.operators import validation
from atrium.operators.readings import TOP_WIFI, with_report_features
from atrium.session import run_concurrently
from atrium.sources import schemas
from atrium.sources.readers import (
    read_requests,
    read_shops,
    read_visits,
    resolve_table_path,
)
from atrium.sources.scratch import stage


@dataclass(frozen=True)
class Inputs:
    """Raw input tables, with their valid rows exposed as ``shops``, ``visits`` and ``requests``."""

    raw_shops: DataFrame
    raw_visits: DataFrame | None = None
    raw_requests: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        shops: str,
        visits: str | None = None,
        requests: str | None = None,
    ) -> Inputs:
        """Read each table whose path is provided, from Parquet or CSV with a header row."""
        return cls(
            read_shops(spark, shops),
            read_visits(spark, visits) if visits else None,
            read_requests(spark, requests) if requests else None,
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, *table_names: str
    ) -> Inputs:
        """Read shops from ``data_dir``, plus ``"visits"`` or ``"requests"`` if listed in ``table_names``."""
        return cls.read(
            spark,
            **{
                name: resolve_table_path(spark, data_dir, name)
                for name in ("shops", *table_names)
            },
        )

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self.raw_shops.sparkSession

    @cached_property
    def shops(self) -> DataFrame:
        """The valid shops."""
        return validation.filter_valid_shops(self.raw_shops)

    @cached_property
    def visits(self) -> DataFrame:
        """The valid visits, each with its ``mall_id``."""
        if self.raw_visits is None:
            raise ValueError("This job needs visits, but none were given")
        return validation.filter_valid_visits(self.raw_visits, self.shops)

    @cached_property
    def requests(self) -> DataFrame:
        """The valid requests."""
        if self.raw_requests is None:
            raise ValueError("This job needs requests, but none were given")
        return validation.filter_valid_requests(self.raw_requests, self.shops)

    def checked(self) -> dict[str, DataFrame]:
        """Return the provided tables keyed by name, with each row's validation error in the ``fault`` column."""
        tables = {"shops": validation.validate_shops(self.raw_shops)}
        if self.raw_visits is not None:
            tables["visits"] = validation.validate_visits(self.raw_visits, self.shops)
        if self.raw_requests is not None:
            tables["requests"] = validation.validate_requests(
                self.raw_requests, self.shops
            )
        return tables

    def digested(self, *features: str, scans_from: str | None = None) -> Inputs:
        """Validate, parse and stage the reports once, for jobs that need only ``features`` from the Wi-Fi scans.

        If ``scans_from`` is set, valid visits retain ``wifi_infos``, which is null before that date.
        """
        if self.raw_visits is None:
            raise ValueError("This job needs visits, but none were given")

        def preprocess_reports(validated_df: DataFrame) -> DataFrame:
            is_invalid = F.col("fault").isNotNull()
            needs_raw_scan = (
                is_invalid | (F.col("time_stamp") >= scans_from)
                if scans_from
                else is_invalid
            )
            raw_scan = F.when(needs_raw_scan, F.col("wifi_infos")).alias("scan")
            with_originals_df = validated_df.withColumn(
                "given", F.struct("time_stamp", raw_scan)
            )
            parsable_df = with_originals_df.withColumns(
                {
                    name: F.when(~is_invalid, F.col(name))
                    for name in ("time_stamp", "wifi_infos")
                }
            )
            original_cols = {
                "time_stamp": F.col("given.time_stamp"),
                "wifi_infos": F.col("given.scan"),
            }
            parsed_df = with_report_features(
                parsable_df,
                in_batches=True,
                top_four=not set(TOP_WIFI).isdisjoint(features),
            )
            return stage(
                parsed_df.withColumns(original_cols).select(
                    *validated_df.columns, *features
                )
            )

        tables = [validation.validate_visits(self.raw_visits, self.shops, "mall_id")]
        if self.raw_requests is not None:
            tables.append(validation.validate_requests(self.raw_requests, self.shops))
        staged_tables = run_concurrently(
            self.spark, *(partial(preprocess_reports, table) for table in tables)
        )
        return _PreprocessedInputs(
            self.raw_shops, *staged_tables, with_scans=bool(scans_from)
        )


@dataclass(frozen=True)
class _PreprocessedInputs(Inputs):
    """Inputs whose reports have precomputed ``fault`` and feature columns, and raw scans only where needed."""

    with_scans: bool = False

    @cached_property
    def visits(self) -> DataFrame:
        valid_df = self.raw_visits.filter("fault IS NULL").drop("fault")
        return valid_df if self.with_scans else valid_df.drop("wifi_infos")

    @cached_property
    def requests(self) -> DataFrame:
        if self.raw_requests is None:
            raise ValueError("This job needs requests, but none were given")
        return self.raw_requests.filter("fault IS NULL").drop("fault", "wifi_infos")

    def checked(self) -> dict[str, DataFrame]:
        tables = {
            "shops": validation.validate_shops(self.raw_shops),
            "visits": self.raw_visits.select(*schemas.VISITS.names, "fault"),
        }
        if self.raw_requests is not None:
            tables["requests"] = self.raw_requests.select(
                *schemas.REQUESTS.names, "fault"
            )
        return tables

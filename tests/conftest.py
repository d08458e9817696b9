"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from atrium.session import build_session
from atrium.sources.inputs import Inputs
from tests import samples

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with daylight saving exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # On a few hundred rows, codegen and explain output take longer than running the query.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory of generated tables with 800 visits."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def compiled(sql_settings) -> None:
    """Enable codegen as in production, for tests on more than a few thousand rows."""
    sql_settings(
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "FALLBACK",
        }
    )


@pytest.fixture
def medium_dir(compiled) -> str:
    """Directory of generated tables with 8,000 visits, enough to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of edge-case tables with ties, duplicates, hot keys and invalid rows."""
    return samples.write_data_dir(
        tmp_path_factory.mktemp("odd"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    """Directory of example tables with five shops, eight visits and three requests, small enough to verify by hand."""
    return samples.write_data_dir(
        tmp_path_factory.mktemp("worked"), **samples.EXAMPLE_TABLES
    )


@pytest.fixture(scope="session")
def worked(spark, worked_dir) -> Inputs:
    return Inputs.from_folder(spark, worked_dir, "visits", "requests")


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Inputs:
    return Inputs.from_folder(spark, odd_dir, "visits", "requests")


@pytest.fixture(scope="session")
def small(spark, small_dir) -> Inputs:
    return Inputs.from_folder(spark, small_dir, "visits", "requests")


@pytest.fixture
def sql_settings(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

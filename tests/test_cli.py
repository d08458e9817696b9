"""End-to-end CLI tests with CSV input and output."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from atrium import cli
from atrium.models import presets
from atrium.sources import schemas
from atrium.sources.readers import read_table
from tests import samples
from tests.comparing import rows


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("csv")
    for table, records in samples.EXAMPLE_TABLES.items():
        (base_dir / f"{table}.csv").mkdir()
        with open(base_dir / f"{table}.csv" / "first.csv", "w", newline="") as file:
            csv.writer(file).writerows([samples.SCHEMAS[table].names, *records])
    return base_dir


@pytest.fixture
def paths(csv_dir, tmp_path) -> list[str]:
    return [
        *(f"--{table}={csv_dir}/{table}.csv" for table in samples.EXAMPLE_TABLES),
        f"--output={tmp_path}",
    ]


def parse_model_settings(*options: str):
    return cli.resolve_model_settings(
        cli.build_parser().parse_args(["locate", *options, "--shops=s", "--output=o"])
    )


def test_options_override_default_full_preset():
    assert parse_model_settings("top-wifi") == presets.TOP_WIFI
    assert parse_model_settings(
        "history", "--depth=3", "--crossed", "--no-recent-only", "--neighbours=9"
    ) == replace(
        presets.HISTORY,
        learner=replace(presets.HISTORY.learner, depth=3),
        features=replace(presets.HISTORY.features, crossed=True),
        recent_only=False,
        neighbours=9,
    )
    with pytest.raises(SystemExit, match="no setting depth"):
        parse_model_settings("linear", "--depth=3")


def test_missing_input_error_names_required_option():
    with pytest.raises(SystemExit, match="needs --requests"):
        cli.main(["locate", "nearest", "--shops=s", "--output=o"])


@pytest.mark.parametrize(
    "method",
    [
        ["nearest"],
        ["fingerprint", "--min-readings=1", "--patience=2", "--mall-groups=1"],
    ],
)
def test_locate_writes_predictions(spark, paths, tmp_path, method):
    cli.main(["locate", *method, *paths])
    predictions_df = read_table(spark, f"{tmp_path}/predictions", schemas.PREDICTIONS)
    assert rows(predictions_df) == [(100, "s_3"), (101, "s_10"), (102, None)]


def test_validation_mode_uses_the_given_dates(spark, paths, tmp_path):
    date_options = ["--train-from=2017-08-07", "--holdout-from=2017-08-18"]
    cli.main(
        [
            "locate",
            "history",
            "--mode=validate",
            "--crossed",
            "--rounds=1",
            *date_options,
            *paths,
        ]
    )
    assert spark.read.json(f"{tmp_path}/reports/accuracy").first().visits == 4


def test_ingest_loads_csv_files(spark, csv_dir, tmp_path):
    cli.main(
        ["ingest", "visits", f"--files={csv_dir}/visits.csv", f"--output={tmp_path}"]
    )
    records_df = spark.read.parquet(f"{tmp_path}/records")
    assert rows(records_df, *schemas.VISITS.names) == sorted(
        samples.EXAMPLE_TABLES["visits"]
    )


def test_stream_processes_csv_directory(spark, paths, tmp_path):
    cli.main(["stream", "vote", *paths])
    predictions = rows(
        spark.read.parquet(f"{tmp_path}/answers"), "row_id", "shop_id", "rule"
    )
    assert predictions == [
        (100, "s_3", "wifi"),
        (101, "s_10", "wifi"),
        (102, None, "invalid"),
    ]


def test_named_queries_are_listed_and_run(spark, csv_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "mall_shop_sets" in capsys.readouterr().out
    cli.main(["query", "mall_shop_sets", f"--data={csv_dir}", f"--output={tmp_path}"])
    assert rows(spark.read.parquet(f"{tmp_path}/result"), "shop_ids") == [
        ("s_1,s_2,s_3,s_4",),
        ("s_10",),
    ]

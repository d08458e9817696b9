"""Tests for Wi-Fi scan parsing, timestamp parsing and report validation.

The malformed scans and timestamps are synthetic test data.
"""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from atrium.functions import scans, times
from atrium.operators import readings
from atrium.operators.validation import InvalidInputError, validate_visits
from atrium.plans import ingest
from atrium.sources import schemas
from atrium.sources.inputs import Inputs
from tests import samples
from tests.comparing import rows
from tests.samples import create_df

READING_STRATEGY = st.tuples(
    st.sampled_from("abcdé😀"),
    st.integers(-3, 1),
    st.sampled_from(["true", "TRUE", ""]),
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(READING_STRATEGY, min_size=1, max_size=9), min_size=20, max_size=40
    )
)
def test_scan_features_match_python_reference(spark, all_readings):
    expected = []
    for scan in all_readings:
        sort_keys = {bssid: (-rssi, pos) for pos, (bssid, rssi, _) in enumerate(scan)}
        expected.append(
            (
                ";".join("|".join(map(str, reading)) for reading in scan),
                ["", *(bssid for bssid, _, flag in scan if flag == "true")][-1],
                max(scan, key=lambda reading: reading[1])[0],
                *[*sorted(sort_keys, key=sort_keys.get), "UK", "UK", "UK"][:4],
            )
        )
    reports_df = create_df(
        spark,
        [(row[0], None) for row in expected],
        "wifi_infos STRING, time_stamp STRING",
    )
    features_df = readings.with_report_features(reports_df)
    assert rows(
        features_df, "wifi_infos", "connected_wifi", "max_wifi", *readings.TOP_WIFI
    ) == sorted(expected)


def test_rssi_map_keeps_the_last_reading(spark):
    report_df = create_df(
        spark, [("b_3|-35|false;b_1|-60|false;b_3|-90|false",)], "wifi_infos STRING"
    )
    assert report_df.select(scans.rssi_map()).first()[0] == {"b_1": -60, "b_3": -90}


def test_parses_very_long_scan_without_truncation(spark):
    scan = (
        ";".join(f"b_{i % 30_000}|-70|false" for i in range(50_000)) + ";last|-1|true"
    )
    report_df = create_df(spark, [(scan,)], "wifi_infos STRING")
    result_df = report_df.select(
        scans.is_valid_scan(),
        scans.connected_wifi(),
        scans.strongest_wifi(),
        scans.top_wifi(k=2),
    )
    assert tuple(result_df.first()) == (True, "last", "last", ["last", "b_20000"])


def test_only_well_formed_scans_pass_validation(spark):
    scans_df = create_df(
        spark,
        [(scan,) for scan in samples.EDGE_CASE_SCANS + samples.INVALID_SCANS],
        "wifi_infos STRING",
    )
    assert rows(scans_df.filter(scans.is_valid_scan())) == sorted(
        (scan,) for scan in samples.EDGE_CASE_SCANS
    )


def test_timestamps_are_validated_and_parsed_without_timezone_shift(spark):
    timestamps_df = create_df(
        spark,
        [(ts,) for ts in samples.EDGE_CASE_TIMES + samples.INVALID_TIMES],
        "time_stamp STRING",
    )
    parsed_df = timestamps_df.filter(times.is_valid_timestamp()).select(
        times.parse_timestamp().cast("string"),
        times.weekday(),
        times.hour(),
        times.epoch_minutes(),
    )
    assert rows(parsed_df) == [
        (
            str(dt),
            dt.weekday(),
            dt.hour,
            (dt - datetime(1970, 1, 1)).total_seconds() // 60,
        )
        for dt in map(datetime.fromisoformat, samples.EDGE_CASE_TIMES)
    ]


def test_reports_first_validation_error(spark, worked):
    visits = [
        ("bad_time", "s_0", "soon", None, 0.0, None),
        ("bad_position", "s_0", "2017-08-01 09:00", float("nan"), 0.0, None),
        ("bad_scan", "s_0", "2017-08-01 09:00", 180.0, -90.0, None),
        ("unknown_place", "S_1", "2017-08-01 09:00", 0.0, 0.0, "b|-1|"),
        (None, "s_1", "2017-08-01 09:00", 0.0, 0.0, "b|-1|"),
    ]
    validated_df = validate_visits(
        create_df(spark, visits, schemas.VISITS), worked.shops
    )
    assert rows(validated_df, "user_id <=> fault") == [(True,)] * 5


def test_clean_and_quarantined_rows_reconcile_with_input(spark, odd, tmp_path):
    ingest.clean_inputs(odd, str(tmp_path))
    for table, raw_df in {
        "shops": odd.raw_shops,
        "visits": odd.raw_visits,
        "requests": odd.raw_requests,
    }.items():
        clean_df, quarantined_df = (
            spark.read.parquet(f"{tmp_path}/{subdir}/{table}")
            for subdir in ("clean", "quarantine")
        )
        combined_df = clean_df.union(quarantined_df.drop("fault"))
        assert combined_df.count() == raw_df.count()
        assert combined_df.exceptAll(raw_df).isEmpty()


def test_strict_mode_fails_only_on_invalid_input(worked, odd, tmp_path):
    assert ingest.clean_inputs(
        Inputs(worked.raw_shops, worked.raw_visits), str(tmp_path), strict=True
    ).isEmpty()
    with pytest.raises(InvalidInputError, match="unknown_place"):
        ingest.clean_inputs(worked, str(tmp_path), strict=True)

    assert (
        ingest.unpack_scans(worked.raw_visits, str(tmp_path), strict=True).count() == 17
    )
    with pytest.raises(InvalidInputError):
        ingest.unpack_scans(odd.raw_visits, str(tmp_path), strict=True)


def test_malformed_readings_and_null_scans_are_dropped_and_reported(spark):
    reports_df = create_df(
        spark,
        [(1, "a|-1|true;;b|x|;c|-2|"), (2, None), (3, "d|-3|")],
        "id INT, wifi_infos STRING",
    )
    assert rows(readings.explode_scan_readings(reports_df), "id", "pos", "bssid") == [
        (1, 0, "a"),
        (1, 3, "c"),
        (3, 0, "d"),
    ]
    assert rows(readings.find_malformed_readings(reports_df)) == [
        (1, 1, "", "bad_piece"),
        (1, 2, "b|x|", "bad_piece"),
        (2, None, None, "null_scan"),
    ]

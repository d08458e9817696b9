"""Tests that batched Wi-Fi scan parsing matches the per-row expressions."""

from atrium.operators.readings import with_report_features
from tests.comparing import rows


def test_batched_report_features_match_per_row_features(spark, odd):
    # Synthetic scans with ties, duplicates, extreme signal strengths and multiple connected flags.
    scans = [
        None,
        "a|-5|true;b|-5|true;a|-9|",
        "é|007|TRUE;b|-0|",
        "a|1|;b|2|;c|3|;d|-999|;e|999|true;c|-4|false",
    ]
    synthetic_reports = spark.createDataFrame(
        [("2017-08-01 10:00", scan) for scan in scans], ["time_stamp", "wifi_infos"]
    )
    for reports in (odd.visits, synthetic_reports):
        assert rows(with_report_features(reports, in_batches=True)) == rows(
            with_report_features(reports)
        )

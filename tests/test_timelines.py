"""Tests that point-in-time counts match hand-computed values and avoid shuffling the pairs."""

from atrium.operators.pairs import ShopNeighbourhoods
from atrium.operators.readings import with_report_features
from atrium.plans import datasets
from atrium.sources import schemas
from atrium.sources.inputs import Inputs
from atrium.sources.scratch import checkpoint
from tests.comparing import rows, count_shuffled_rows
from tests.samples import create_df

SHOPS = [
    ("a", "food", 0.0, 0.0, 1.0, "m"),
    ("b", None, 1.0, 0.0, 1.0, "m"),
    ("c", "food", 9.0, 9.0, 1.0, "n"),
]
# The second and third visits are duplicates, and the fourth has the same timestamp.
VISITS = [
    ("c", "09:00", "p|-40|"),
    ("a", "09:01", "p|-40|"),
    ("a", "09:01", "p|-40|"),
    ("b", "09:01", "p|-40|true"),
    ("b", "09:02", "p|-40|"),
]


def test_point_in_time_counts_exclude_visits_with_same_timestamp(spark):
    visits = [
        ("u", shop, f"2017-08-01 {minute}", 0.0, 0.0, scan)
        for shop, minute, scan in VISITS
    ]
    inputs = Inputs(
        create_df(spark, SHOPS, schemas.SHOPS),
        create_df(spark, visits[::-1], schemas.VISITS),
    )
    # Columns: visit, candidate, label; prior visit counts by mall, shop, category, connected access point and
    # strongest access point; and the candidate's share of each of the last two counts.
    assert rows(datasets.build_point_in_time_pairs(inputs)) == [
        (0, "c", 1, 0, 0, 0, 0, 0, 0, 0),
        (1, "a", 1, 0, 0, 1, 1, 1, 0, 0),
        (1, "b", 0, 0, 0, 0, 1, 1, 0, 0),
        (2, "a", 1, 0, 0, 1, 1, 1, 0, 0),
        (2, "b", 0, 0, 0, 0, 1, 1, 0, 0),
        (3, "a", 0, 0, 0, 1, 0, 1, 0, 0),
        (3, "b", 1, 0, 0, 0, 0, 1, 0, 0),
        (4, "a", 0, 3, 2, 3, 3, 4, 2 / 3, 2 / 4),
        (4, "b", 1, 3, 1, 0, 3, 4, 0, 1 / 4),
    ]


def test_point_in_time_pairs_shuffle_few_rows_with_broadcast_disabled(
    odd, sql_settings
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs = datasets.build_point_in_time_pairs(odd)
    n_pairs = len(pairs.collect())
    assert 0 < count_shuffled_rows(pairs) < n_pairs / 10

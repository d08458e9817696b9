"""Jobs that build the training and scoring datasets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.defaults import HOLDOUT_FROM, MIN_READINGS, NUM_NEIGHBOURS, TRAIN_FROM
from atrium.operators import encoding, fingerprints, pairs, splits, timelines
from atrium.operators.encoding import (
    REPORT_FEATURES,
    SHOP_FEATURES,
    OneHotLayout,
    Vocabulary,
)
from atrium.operators.pairs import ShopNeighbourhoods
from atrium.operators.popularity import (
    SHOP_COUNTS,
    WIFI_COUNTS,
    WifiPopularity,
    build_shop_features,
)
from atrium.operators.readings import (
    split_labelled,
    union_visits_and_requests,
    with_report_features,
)
from atrium.operators.scaling import FeatureRanges
from atrium.session import run_concurrently, scale_shuffle_partitions
from atrium.sources import schemas
from atrium.sources.inputs import Inputs
from atrium.sources.scratch import checkpoint, stage
from atrium.sources.writers import write_by_mall, write_table

_LOCATION_COLUMNS = ("mall_id", "longitude", "latitude")


def _materialise_report_features(reports: DataFrame, *columns: str) -> DataFrame:
    """Add report features, select ``columns`` and checkpoint so that scans are parsed only once."""
    return checkpoint(with_report_features(reports).selectExpr(*columns))


def _compute_popularity(
    shops: DataFrame, visits: DataFrame, strongest_wifi_col: str
) -> tuple[DataFrame, WifiPopularity]:
    """Compute shop features and access point popularity counts from ``visits``."""
    return run_concurrently(
        shops.sparkSession,
        lambda: stage(build_shop_features(shops, visits)),
        lambda: WifiPopularity.count(visits, strongest_wifi_col),
    )


def split_visits(
    visits: DataFrame,
    output_dir: str,
    train_from: str = TRAIN_FROM,
    holdout_from: str = HOLDOUT_FROM,
) -> DataFrame:
    """Assign row IDs to the valid visits and write them to ``visits``, partitioned by ``split``."""
    split_col = splits.assign_period(train_from, holdout_from).alias("split")
    numbered = splits.number_visits(visits).select(
        "row_id", split_col, *schemas.VISITS.names
    )
    return write_table(numbered, f"{output_dir}/visits", partition_by="split")


def hold_out_requests(
    visits: DataFrame, output_dir: str, holdout_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Write the holdout visits as separate ``requests`` and ``truth`` tables and return their join."""
    requests, truth = splits.holdout_to_requests(
        splits.number_visits_since(visits, holdout_from)
    )
    requests, truth = run_concurrently(
        visits.sparkSession,
        partial(write_table, requests, f"{output_dir}/requests"),
        partial(write_table, truth, f"{output_dir}/truth"),
    )
    return requests.join(truth.withColumnRenamed("shop_id", "true_shop_id"), "row_id")


def build_history_training_pairs(
    inputs: Inputs, output_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Write labelled pairs for the training week, with counts computed from the preceding history."""
    report_cols = (
        "longitude",
        "latitude",
        "connected_wifi",
        "max_wifi",
        "weekday",
        "hour",
    )
    history = splits.before(inputs.visits, TRAIN_FROM)
    pre_holdout = splits.before(inputs.visits, HOLDOUT_FROM)
    train, (shops, wifi_popularity), neighbourhoods = run_concurrently(
        inputs.spark,
        lambda: _materialise_report_features(
            splits.number_visits_since(pre_holdout, TRAIN_FROM),
            "row_id",
            "shop_id",
            *report_cols,
        ),
        lambda: _compute_popularity(
            inputs.shops,
            _materialise_report_features(
                history, "shop_id", "connected_wifi", "max_wifi"
            ),
            "max_wifi",
        ),
        lambda: ShopNeighbourhoods.around(inputs.shops, k),
    )
    candidate_cols = (
        "mall_id",
        "category_id",
        "price",
        "shop_longitude",
        "shop_latitude",
    )
    training_pairs = pairs.training_pairs(
        wifi_popularity.attach(train), shops, neighbourhoods
    ).selectExpr(
        "row_id",
        "shop_id",
        "label",
        *candidate_cols,
        *report_cols,
        "distance",
        *SHOP_COUNTS,
        *WIFI_COUNTS,
    )
    return write_table(
        pairs.with_feature_metadata(training_pairs), f"{output_dir}/training_pairs"
    )


def build_ranked_training_pairs(inputs: Inputs, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Build labelled pairs for all visits, with distance ranks and counts over those same visits."""
    columns = ("row_id", "shop_id", *_LOCATION_COLUMNS, "connected_wifi", "max_wifi1")
    visits, neighbourhoods = run_concurrently(
        inputs.spark,
        lambda: _materialise_report_features(
            splits.number_visits(inputs.visits), *columns
        ),
        lambda: ShopNeighbourhoods.around(inputs.shops, k),
    )
    shops, wifi_popularity = _compute_popularity(inputs.shops, visits, "max_wifi1")
    return pairs.with_distance_rank(
        pairs.training_pairs(wifi_popularity.attach(visits), shops, neighbourhoods)
    )


def build_point_in_time_pairs(inputs: Inputs, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Build labelled pairs for all visits, with counts and shares computed from earlier minutes only."""
    report_cols = (
        "row_id",
        "shop_id",
        *_LOCATION_COLUMNS,
        "time_stamp",
        "connected_wifi",
        "max_wifi",
    )
    visits, neighbourhoods = run_concurrently(
        inputs.spark,
        lambda: _materialise_report_features(
            splits.number_visits(inputs.visits), *report_cols
        ),
        lambda: ShopNeighbourhoods.around(inputs.shops, k),
    )
    return timelines.pairs_with_past(visits, inputs.shops, neighbourhoods)


def _build_top_wifi_reports(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return visits and requests with their connected and top-ranked access points."""
    columns = (*_LOCATION_COLUMNS, "connected_wifi", "max_wifi1")
    return run_concurrently(
        inputs.spark,
        partial(
            _materialise_report_features,
            inputs.visits,
            "monotonically_increasing_id() AS row_id",
            "shop_id",
            *columns,
        ),
        partial(_materialise_report_features, inputs.requests, "row_id", *columns),
    )


def build_ranked_candidate_pairs(inputs: Inputs) -> DataFrame:
    """Build scoring pairs for all requests, with distance ranks and counts over all visits."""
    visits, requests = _build_top_wifi_reports(inputs)
    shops, wifi_popularity = _compute_popularity(inputs.shops, visits, "max_wifi1")
    return pairs.with_distance_rank(
        pairs.build_candidate_pairs(wifi_popularity.attach(requests), shops)
    )


def build_scaled_candidate_pairs(
    inputs: Inputs, output_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Build scoring pairs with continuous features scaled by the training ranges, which are saved to ``ranges``."""
    (visits, requests), neighbourhoods = run_concurrently(
        inputs.spark,
        lambda: _build_top_wifi_reports(inputs),
        lambda: ShopNeighbourhoods.around(inputs.shops, k),
    )
    shops, wifi_popularity = _compute_popularity(inputs.shops, visits, "max_wifi1")
    training_pairs, candidate_pairs = run_concurrently(
        inputs.spark,
        lambda: pairs.training_pairs(
            wifi_popularity.attach(visits), shops, neighbourhoods
        ),
        lambda: pairs.build_candidate_pairs(wifi_popularity.attach(requests), shops),
    )
    ranges = FeatureRanges.fit(training_pairs, pairs.CONTINUOUS_FEATURES)
    ranges.save(inputs.spark, f"{output_dir}/ranges")
    return ranges.scale(candidate_pairs).selectExpr(
        "row_id", "shop_id", *pairs.CONTINUOUS_FEATURES
    )


def build_crossed_pairs(
    inputs: Inputs, train_from: str = TRAIN_FROM, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Build training and scoring pairs with consistent feature crosses of access point and candidate shop."""
    wifi_cols = ("max_wifi", "connected_wifi")
    recent_visits, neighbourhoods = run_concurrently(
        inputs.spark,
        lambda: splits.number_visits_since(inputs.visits, train_from),
        lambda: ShopNeighbourhoods.around(inputs.shops, k),
    )
    reports = _materialise_report_features(
        union_visits_and_requests(recent_visits, inputs.requests),
        "source",
        "row_id",
        "shop_id",
        *_LOCATION_COLUMNS,
        *wifi_cols,
    )
    vocabulary = Vocabulary.of_values(
        encoding.unpivot_features(reports, wifi_cols).union(
            encoding.unpivot_features(inputs.shops, ["shop_id"])
        )
    )
    visits, requests = split_labelled(vocabulary.encode(reports, wifi_cols))
    shops = vocabulary.encode(inputs.shops, ["shop_id"])
    training_pairs, candidate_pairs = run_concurrently(
        inputs.spark,
        lambda: pairs.training_pairs(visits, shops, neighbourhoods),
        lambda: pairs.build_candidate_pairs(requests.drop("shop_id"), shops),
    )

    def build_crosses(pairs_df: DataFrame) -> DataFrame:
        crossed = encoding.with_feature_crosses(
            pairs_df, wifi_cols, vocabulary.size("shop_id")
        )
        return crossed.select(
            "source", "row_id", "shop_id", "max_wifi_shop_id", "connected_wifi_shop_id"
        )

    return build_crosses(training_pairs).union(build_crosses(candidate_pairs))


def build_shared_vocabulary(inputs: Inputs, output_dir: str) -> DataFrame:
    """Fit one vocabulary on the report features of visits and requests, and save it to ``vocabulary``."""
    reports = with_report_features(
        union_visits_and_requests(inputs.visits, inputs.requests)
    )
    vocabulary = Vocabulary.fit(reports, REPORT_FEATURES)
    vocabulary.save(f"{output_dir}/vocabulary")
    return vocabulary.codes


def encode_shops(shops: DataFrame, output_dir: str) -> DataFrame:
    """Encode shop, mall and category IDs as integer codes, and save the mapping to ``vocabulary``."""
    vocabulary = Vocabulary.fit(shops, SHOP_FEATURES)
    vocabulary.save(f"{output_dir}/vocabulary")
    return vocabulary.encode(shops, SHOP_FEATURES).selectExpr(
        "shop_id",
        "shop_id_code AS shop_code",
        "mall_id_code AS mall_code",
        "category_id_code AS category_code",
    )


def encode_requests(inputs: Inputs, output_dir: str) -> DataFrame:
    """Fit and save a ``vocabulary`` on the visits, then reload it to encode and decode the requests."""
    path = f"{output_dir}/vocabulary"
    Vocabulary.fit(with_report_features(inputs.visits), REPORT_FEATURES).save(path)
    vocabulary = Vocabulary.load(inputs.spark, path)
    values = encoding.unpivot_features(
        with_report_features(inputs.requests), REPORT_FEATURES, "row_id"
    )
    round_trip = vocabulary.decode_values(vocabulary.encode_values(values))
    return round_trip.selectExpr("row_id", "feature", "code", "value AS decoded")


def build_one_hot_candidate_pairs(inputs: Inputs, output_dir: str) -> DataFrame:
    """Build scoring pairs with the active one-hot indices of their ten categorical features in ``ones``.

    Also writes the pairs to ``indicators`` as sparse vectors, readable with :func:`encoding.read_vectors`.
    """
    requests = _materialise_report_features(
        inputs.requests, "row_id", *_LOCATION_COLUMNS, *REPORT_FEATURES
    )
    vocabulary = Vocabulary.of_values(
        encoding.unpivot_features(with_report_features(inputs.visits), REPORT_FEATURES)
        .union(encoding.unpivot_features(requests, REPORT_FEATURES))
        .union(encoding.unpivot_features(inputs.shops, SHOP_FEATURES))
    )
    widths = {
        name: vocabulary.size(name) for name in (*REPORT_FEATURES, *SHOP_FEATURES)
    }
    if not inputs.shops.filter("category_id IS NULL").isEmpty():
        widths["category_id"] += 1
    layout = OneHotLayout(widths)

    def encode_one_hot(
        df: DataFrame, key: str, features: tuple[str, ...], output_col: str
    ) -> DataFrame:
        encoded = vocabulary.encode(df, features).select(
            key, *_LOCATION_COLUMNS, layout.slots(features).alias(output_col)
        )
        return checkpoint(
            encoded.selectExpr(
                "*", f"array_join({output_col}, ',') AS {output_col}_text"
            )
        )

    candidate_pairs = pairs.build_candidate_pairs(
        *run_concurrently(
            inputs.spark,
            partial(encode_one_hot, requests, "row_id", REPORT_FEATURES, "of_report"),
            partial(encode_one_hot, inputs.shops, "shop_id", SHOP_FEATURES, "of_shop"),
        )
    )
    features_col = layout.sparse_vector(F.concat("of_report", "of_shop")).alias(
        "features"
    )
    write_table(
        candidate_pairs.select("row_id", "shop_id", features_col),
        f"{output_dir}/indicators",
    )
    return candidate_pairs.selectExpr(
        "row_id",
        "shop_id",
        f"{layout.width}L AS width",
        "concat(of_report_text, ',', of_shop_text) AS ones",
    )


def _union_reports(inputs: Inputs) -> DataFrame:
    return union_visits_and_requests(
        *run_concurrently(
            inputs.spark,
            partial(splits.number_visits, inputs.visits),
            partial(checkpoint, inputs.requests),
        )
    )


def pruned_fingerprints(
    inputs: Inputs, output_dir: str, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Write long-format fingerprints of visits and requests to ``fingerprints``, partitioned by mall."""
    with scale_shuffle_partitions(
        inputs.spark, inputs.raw_visits.count() + inputs.raw_requests.count()
    ):
        pruned = checkpoint(
            fingerprints.pruned_fingerprints(
                _union_reports(inputs), min_readings, packed=True
            )
        )
        return write_by_mall(pruned, f"{output_dir}/fingerprints", unpack="cells")


def write_fingerprint_matrices(
    inputs: Inputs, output_dir: str, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Write each mall's dense feature ``matrix`` and its ``slots`` and ``labels`` lookup tables.

    Labelled and unlabelled rows go to separate partitions. Returns the rows in sparse form.
    """
    base_cols = ("source", "row_id", "mall_id", "label")
    with scale_shuffle_partitions(
        inputs.spark, inputs.raw_visits.count() + inputs.raw_requests.count()
    ):
        reports = _union_reports(inputs)
        access_points = fingerprints.kept_access_points(reports, min_readings)
        visits, _ = split_labelled(reports)
        slots, labels = run_concurrently(
            inputs.spark,
            lambda: write_table(
                fingerprints.mall_slots(access_points), f"{output_dir}/slots"
            ),
            lambda: write_table(
                fingerprints.mall_class_labels(visits), f"{output_dir}/labels"
            ),
        )
        matrix = fingerprints.fingerprint_matrix(reports, slots, labels)
        matrix = checkpoint(
            matrix.select(*base_cols, "longitude", "latitude", "width", "cells")
        )
        features_col = fingerprints.dense_features().alias("features")
        write_by_mall(
            matrix, f"{output_dir}/matrix", "source", columns=[*base_cols, features_col]
        )
    return matrix.select(
        *base_cols, "width", fingerprints.cells_as_text().alias("cells")
    )

"""Predefined model settings.

The full presets are the CLI defaults. The compact presets, used by the named queries,
train on the same rows and feature values with fewer and shallower trees.
"""

from __future__ import annotations

from dataclasses import replace

from atrium.defaults import TRAIN_FROM
from atrium.models.boosting import BoostingSettings
from atrium.models.learners import BoostedTrees, Logistic
from atrium.models.mall_classifiers import FingerprintSettings
from atrium.models.pair_features import FeatureSet
from atrium.models.pair_ranker import RankerSettings
from atrium.models.regression import TableLogistic

Settings = RankerSettings | FingerprintSettings

HISTORY = RankerSettings(
    BoostedTrees(rate=0.1, depth=14, leaves=4096, rounds=200), train_from=TRAIN_FROM
)
# These trees have four times as many leaves, so checkpoint four times as often to keep the nodes per task the same.
TOP_WIFI = RankerSettings(
    BoostedTrees(rate=0.05, depth=30, leaves=16384, rounds=300, checkpoint_rounds=4),
    FeatureSet(top_four=True),
)
LINEAR = RankerSettings(
    TableLogistic(c=1.0), FeatureSet(top_four=True, indicators=True, id_indicators=True)
)
FINGERPRINT = FingerprintSettings(
    boosting=BoostingSettings(rate=0.1, depth=9, rounds=60, patience=15, seed=0)
)

# The full preset, restricted to splits that are significant under a likelihood-ratio test.
EARLY_STOPPING = replace(
    FINGERPRINT, boosting=replace(FINGERPRINT.boosting, min_gain=3)
)

# Linear rankers that link a scan to a shop through feature crosses instead of Wi-Fi share features.
INDICATORS = replace(
    LINEAR, features=replace(LINEAR.features, crossed=True, wifi_shares=False)
)
# GPS outliers compress all other scaled distances towards 0, so a linear model needs the distance rank to use them.
# One week of data has few visits per feature cross, hence the weaker regularisation.
CROSSED_HISTORY = RankerSettings(
    TableLogistic(c=4.0, tolerance=0.02),
    FeatureSet(distance_rank=True, crossed=True, wifi_shares=False, indicators=True),
    train_from=TRAIN_FROM,
)

_COMPACT_TREES = BoostedTrees(rate=0.5, depth=6, rounds=3, leaf_pairs=1)
# The higher learning rate needs more smoothing.
_COMPACT_BOOSTING = BoostingSettings(
    rate=0.4,
    depth=2,
    rounds=4,
    patience=None,
    trees_per_round=3,
    smoothing=0.3,
    min_gain=2,
)

COMPACT_HISTORY = replace(HISTORY, learner=_COMPACT_TREES)
COMPACT_TOP_WIFI = replace(TOP_WIFI, learner=_COMPACT_TREES)
COMPACT_LINEAR = RankerSettings(
    Logistic(c=1.0), replace(LINEAR.features, id_indicators=False)
)
COMPACT_INDICATORS = replace(
    INDICATORS, learner=replace(INDICATORS.learner, tolerance=0.1)
)
COMPACT_FINGERPRINT = replace(
    FINGERPRINT, boosting=_COMPACT_BOOSTING, signal_bins=8, position_bins=64
)

# For per-round learning curves: the full presets' learning rates and round counts, with the smallest trees.
SHALLOW_HISTORY = replace(HISTORY, learner=replace(HISTORY.learner, depth=2))
SHALLOW_FINGERPRINT = replace(
    FINGERPRINT, boosting=replace(FINGERPRINT.boosting, depth=2)
)

FULL_PRESETS = {
    "history": HISTORY,
    "top-wifi": TOP_WIFI,
    "linear": LINEAR,
    "indicators": INDICATORS,
    "fingerprint": FINGERPRINT,
}
COMPACT_PRESETS = {
    "history": COMPACT_HISTORY,
    "top-wifi": COMPACT_TOP_WIFI,
    "linear": COMPACT_LINEAR,
    "indicators": COMPACT_INDICATORS,
    "fingerprint": COMPACT_FINGERPRINT,
}

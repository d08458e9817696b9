"""Tests for histogram computation and feature binning on pair blocks."""

import numpy as np
import pytest

from atrium.models.pair_blocks import PairBlock, FeatureGroup
from atrium.models.pair_trees import _bin_block, _compute_histograms, _LeafBitmaskIndex


def test_leaf_histogram_equals_parent_minus_sibling():
    randint = np.random.default_rng(0).integers
    bin_counts = dict.fromkeys("abc", 5)
    groups = tuple(
        FeatureGroup({name: randint(5, size=20)}, 20, randint(20, size=500))
        for name in bin_counts
    )
    block = PairBlock(randint(2, size=500).astype(np.int8), groups)
    stump = {"feature": "b", "bin": 1, "low": {}, "high": {}}

    def build_histograms(tree, *leaves):
        return _compute_histograms(
            [], _LeafBitmaskIndex.of(tree, bin_counts), leaves, bin_counts, block
        )

    assert (
        build_histograms(stump, 0)[0, 0, :5].sum()
        == (groups[1].spread(groups[1].columns["b"]) <= 1).sum()
    )
    assert (
        build_histograms({}, 0) - build_histograms(stump, 0)
        == build_histograms(stump, 1)
    ).all()
    assert (
        build_histograms(stump, 0, 1)
        == np.hstack([build_histograms(stump, 0), build_histograms(stump, 1)])
    ).all()


def distance_bins(bin_edges, values):
    groups = (
        FeatureGroup({}, 0),
        FeatureGroup({}, 0),
        FeatureGroup({"distance": values}, len(values)),
    )
    pair_group = _bin_block(
        {"distance": list(bin_edges)}, PairBlock(np.zeros(len(values), np.int8), groups)
    ).sides[2]
    return pair_group.spread(pair_group.columns["distance"])


@pytest.mark.parametrize("count", [1, 254, 255, 600])
def test_binning_is_exact_with_few_binary_searches(count, monkeypatch):
    uniform = np.random.default_rng(count).uniform
    searchsorted = np.searchsorted
    search_sizes = []
    bin_edges = np.sort(10 ** uniform(-10, 0, count))
    boundary_values = [
        bin_edges,
        np.nextafter(bin_edges, 0),
        np.nextafter(bin_edges, 2),
        [0.0, -0.0, -3.0, np.inf, -np.inf],
    ]
    values = np.concatenate([10 ** uniform(-12, 2, 100_000), *boundary_values])
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda edges, keys: search_sizes.append(len(keys)) or searchsorted(edges, keys),
    )
    assert (distance_bins(bin_edges, values) == searchsorted(bin_edges, values)).all()
    assert sum(search_sizes) < len(values) / 10
    for other_edges in ([], bin_edges - bin_edges[-1] / 2):
        assert (
            distance_bins(other_edges, values) == searchsorted(other_edges, values)
        ).all()

"""Tests for forests trained on sparse histograms: brute-force parity and high-cardinality location features."""

import numpy as np
import pytest

from lintel.models.binned_trees import Bins
from lintel.models.forest import Forest
from lintel.models.forest_tasks import (
    ForestSplits,
    NodeSplitter,
    pack_sums,
    unpack_sums,
)
from lintel.models.packed_rows import bundled
from lintel.models.price import PriceModel
from lintel.models.subtrees import LEAF


def test_bootstrap_and_feature_sampling_match_expected_rates():
    bins = Bins([], [30])
    splitter = NodeSplitter(bins, 0, 10, 2, seed=1)
    codes = bins.codes(np.zeros((0, 30)), np.arange(30)[None])
    weights = splitter.copies(0, 0, 200_000)
    assert (weights.mean(), weights.var(), (weights == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.02
    )
    histogram = splitter.histogram(
        ForestSplits(bins, 1, np.array([LEAF])),
        0,
        codes,
        1.0 * (np.arange(30) == 5),
        np.ones(30),
    )
    is_best_split = [
        splitter.split(tree, 0, 1, *histogram)[0][0] == codes[0, 5]
        for tree in range(1_500)
    ]
    assert np.mean(is_best_split) == pytest.approx(1 / 3, abs=0.04)


def test_trees_with_empty_bootstrap_sample_predict_mean(spark):
    df = spark.range(1).selectExpr("id", "3 AS etage", "500D AS prix")
    assert (
        PriceModel.fit(df, Forest(n_estimators=20)).predict(df).first().prediction
        == 500
    )


@pytest.mark.parametrize("n_classes", [0, 3])
def test_histogram_subtraction_matches_direct_computation(n_classes):
    rng = np.random.default_rng(0)
    bins = Bins([list(np.linspace(0, 1, 30))] * 2, [9])
    numeric = rng.random((2, 9_000))
    categorical = rng.integers(9, size=(1, 9_000))
    codes = bins.codes(numeric, categorical)
    target = numeric.sum(axis=0) + rng.random(9_000) / 20
    target = np.floor(6 * target) % 3 if n_classes else target
    splitter = NodeSplitter(bins, n_classes, bins.width, 2, seed=1)
    forest_splits = ForestSplits(bins, 1, np.array([LEAF]))
    batch = (codes, target, splitter.copies(0, 0, 9_000))
    splits = []
    histogram = splitter.histogram(forest_splits, 0, *batch)
    for depth in range(10):
        level_splits, child_stats = splitter.split(
            0, depth, len(forest_splits.newest(0)), *histogram
        )
        splits.append(level_splits)
        smaller_children = splitter.smaller_children(
            child_stats[level_splits != LEAF].reshape(-1, splitter.n_channels)
        )
        forest_splits = ForestSplits(
            bins, 1, np.concatenate([*splits, np.full(2 * len(smaller_children), LEAF)])
        )
        child_histogram = splitter.histogram(
            forest_splits, 0, *batch, bundled(codes), smaller_children
        )
        histogram = splitter.with_siblings(
            child_histogram,
            splitter.of_parents(histogram, level_splits),
            smaller_children,
        )
        expected_cells, expected_sums = splitter.histogram(forest_splits, 0, *batch)
        np.testing.assert_array_equal(histogram[0], expected_cells)
        np.testing.assert_allclose(histogram[1], expected_sums)


def test_regression_histogram_uses_feature_bundles_instead_of_individual_features():
    rng = np.random.default_rng(0)
    bins = Bins([list(np.linspace(0, 1, 30))] * 2, [9])
    area = rng.random(5_000)
    codes = bins.codes(np.array([area, area / 2]), rng.integers(9, size=(1, 5_000)))
    splitter = NodeSplitter(bins, 0, bins.width, 2, seed=1)
    for splits in ([LEAF], [12, LEAF, LEAF]):
        for weights in (splitter.copies(0, 0, 5_000), np.zeros(5_000, np.uint8)):
            forest_splits = ForestSplits(bins, 1, np.array(splits))
            expected_cells, expected_sums = splitter.histogram(
                forest_splits, 0, codes, area, weights
            )
            actual = splitter.histogram(
                forest_splits, 0, np.zeros_like(codes), area, weights, bundled(codes)
            )
            np.testing.assert_array_equal(actual[0], expected_cells)
            np.testing.assert_allclose(actual[1], expected_sums)


def test_level_is_split_in_one_batch_and_matches_per_node_splits(monkeypatch):
    rng = np.random.default_rng(0)
    bins = Bins([list(range(15))], [])
    splitter = NodeSplitter(bins, 0, bins.width, 2, seed=1)
    weights = rng.integers(1, 9, size=(40, 16))
    sums = np.dstack([weights, weights * rng.random((40, 16))])
    sums[0, :, 1] *= 1e18
    sums[7, :, 1] = weights[7]
    per_node_results = [
        splitter.split(0, 0, 1, np.arange(32), node_sums.ravel()) for node_sums in sums
    ]
    calls, original_splits = [], Bins.splits
    monkeypatch.setattr(
        Bins,
        "splits",
        lambda self, first: calls.append(first) or original_splits(self, first),
    )
    splits, child_stats = splitter.split(0, 0, 40, np.arange(sums.size), sums.ravel())
    assert len(calls) == 1
    assert np.flatnonzero(splits == LEAF).tolist() == [7]
    for actual, expected in zip(
        (splits, child_stats), zip(*per_node_results, strict=True), strict=True
    ):
        np.testing.assert_array_equal(actual, np.concatenate(expected))


@pytest.mark.parametrize(
    ("amount", "bytes_per_cell"), [(200, 2), (300, 3), (0.5, 9), (-1, 9), (1e300, 9)]
)
def test_histogram_serialization_is_compact_and_lossless(amount, bytes_per_cell):
    histogram = 7 * np.arange(10_000), np.append(np.ones(9_999), amount)
    assert len(pack_sums(histogram)) // 10_000 == bytes_per_cell
    np.testing.assert_array_equal(unpack_sums(pack_sums(histogram)), histogram)

"""Check that feature bundling stores fewer values per row without changing leaf indices or histogram sums."""

import numpy as np
import pytest

from lintel.models.binned_trees import Bins, Histogram, Tree, iter_leaf_indices
from lintel.models.packed_rows import apart, bundled

BINS = Bins([list(np.linspace(-2, 2, 40))] * 2, [200, 400])


@pytest.fixture(scope="module")
def codes():
    rng = np.random.default_rng(0)
    area = rng.normal(size=6_000)
    district = rng.integers(400, size=6_000)
    return BINS.codes(
        np.array([area, area / 2]), np.array([district // 2, 200 + district])
    )


def find_leaf_indices(tree, codes):
    node = np.zeros(codes.shape[1], dtype=int)
    for _ in range(tree.depth):
        predictor, first_bin, last_bin = tree.splits[:, node]
        code = codes[predictor, np.arange(len(node))]
        node = 2 * node + 1 + ((code >= first_bin) & (code <= last_bin))
    return node - tree.splits.shape[1]


def test_dependent_predictors_are_bundled_losslessly(codes):
    bundles = bundled(codes)
    assert sorted(bundle.predictors for bundle in bundles) == [(0, 1), (2, 3)]
    assert all(
        (bundle.codes[:, bundle.of_row] == codes[list(bundle.predictors)]).all()
        for bundle in bundles
    )


@pytest.mark.parametrize("packed", [apart, bundled])
def test_leaves_and_histograms_match_unpacked_rows_at_every_depth(codes, packed):
    bundles, tree = packed(codes), Tree()
    residuals = codes[0] + np.random.default_rng(1).normal(size=codes.shape[1]) + 1j
    for _ in range(10):
        leaf_indices = find_leaf_indices(tree, codes)
        expected = Histogram.of(
            (leaf_indices * len(BINS) + codes).ravel(), np.tile(residuals, len(codes))
        )
        actual = tree.histogram(bundles, residuals, len(BINS))
        np.testing.assert_array_equal(tree.leaf_of(bundles), leaf_indices)
        np.testing.assert_array_equal(actual.cells, expected.cells)
        np.testing.assert_allclose(actual.sums, expected.sums)
        tree = tree.deepened(actual, BINS, 1.0, 0.0, np.inf)


@pytest.mark.parametrize("packed", [apart, bundled])
def test_histogram_subtraction_matches_direct_computation(codes, packed):
    bundles = packed(codes)
    tree = Tree()
    rng = np.random.default_rng(2)
    residuals = (
        codes[0]
        + rng.normal(size=codes.shape[1])
        + 1j * rng.uniform(0.5, 1, codes.shape[1])
    )
    actual = tree.histogram(bundles, residuals, len(BINS))
    for _ in range(9):
        tree = tree.deepened(actual, BINS, 1.0, 0.0, np.inf)
        selected_rows, parent_indices = tree.rows_in(tree.lighter_leaves, bundles)
        assert residuals[selected_rows].imag.sum() <= residuals.imag.sum() / 2
        selected_bundles = [
            bundle._replace(of_row=bundle.of_row[selected_rows]) for bundle in bundles
        ]
        partial_histogram = Histogram.of_rows(
            selected_bundles, parent_indices, residuals[selected_rows], len(BINS)
        )
        actual = partial_histogram.with_siblings(actual, tree.lighter_leaves, len(BINS))
        expected = Histogram.of(
            (find_leaf_indices(tree, codes) * len(BINS) + codes).ravel(),
            np.tile(residuals, len(codes)),
        )
        np.testing.assert_array_equal(actual.cells, expected.cells)
        np.testing.assert_allclose(actual.sums, expected.sums)


def test_shallow_trees_use_batched_lookups_and_return_same_leaves(codes, monkeypatch):
    rng = np.random.default_rng(3)
    trees = []
    unbatched_depths = []
    original_leaf_of = Tree.leaf_of
    for depth in [*range(8), *[3] * 40]:
        splits = BINS.splits(rng.integers(120, size=2**depth - 1))
        splits[:, 4::5] = [[0], [0], [-1]]
        trees.append(Tree(splits, np.zeros(2**depth), np.zeros(2**depth)))
    monkeypatch.setattr(
        Tree,
        "leaf_of",
        lambda tree, bundles: unbatched_depths.append(tree.depth)
        or original_leaf_of(tree, bundles),
    )
    np.testing.assert_array_equal(
        [*iter_leaf_indices(trees, codes)],
        [find_leaf_indices(tree, codes) for tree in trees],
    )
    assert unbatched_depths == [7]

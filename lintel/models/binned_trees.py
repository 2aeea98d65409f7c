"""Array-backed decision trees over binned features, vectorized over a whole batch of rows.

A weighted residual and its weight are packed into the real and imaginary parts of one
complex number, so a histogram accumulates both in a single operation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np

from lintel.models.packed_rows import (
    BITS_PER_WORD,
    FeatureBundle,
    compute_reached_node_bits,
)

# Minimum weight on each side of a split. For squared-error loss this is one row.
MIN_CHILD_WEIGHT = 1.0

# A no-op split: its bin range is empty, so every row goes left.
_ALL_LEFT = np.array([[0], [0], [-1]], dtype=np.int32)

# One lookup resolves a row's leaves for as many trees as have bitmasks that fit in this many bytes.
_LOOKUP_BYTES = 32

# Takes the leaf indices and first bins of all positive-gain splits, and returns a mask of the allowed ones.
SplitFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class Bins:
    """Consecutive bin indices for numeric features (`edges`) and categorical location features (`place_sizes`).

    Each row falls in one bin per predictor, so a categorical feature costs no more than a numeric one even
    though each of its one-hot slots can be split on. The first bin of a categorical feature holds unseen values.
    """

    edges: list[list[float]]
    place_sizes: list[int]

    def __len__(self) -> int:
        return int(self._starts[-1])

    def codes(self, numeric: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Map scaled numeric values and one-hot slots to bins. Inputs and output are (predictor, row) matrices."""
        local_bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, numeric, strict=True)
        ]
        local_bins += [
            np.maximum(values - sum(self.place_sizes[:i]) + 1, 0)
            for i, values in enumerate(slots)
        ]
        return (np.array(local_bins) + self._starts[:-1, None]).astype(
            np.min_scalar_type(len(self))
        )

    def splits(self, first_bin: np.ndarray) -> np.ndarray:
        """Return the (predictor, first bin, last bin) range that goes right for a split at each given bin."""
        predictor = np.searchsorted(self._starts, first_bin, "right") - 1
        last_bin = np.where(
            predictor < len(self.edges), self._starts[predictor + 1] - 1, first_bin
        )
        return np.array([predictor, first_bin, last_bin])

    def condition(self, predictor: int, first_bin: int) -> tuple[int, float]:
        """Convert a split to (encoded feature index, threshold). Rows above the threshold go right."""
        index = int(first_bin - self._starts[predictor] - 1)
        if predictor < len(self.edges):
            return predictor, self.edges[predictor][index]
        return (
            len(self.edges)
            + sum(self.place_sizes[: predictor - len(self.edges)])
            + index,
            0.5,
        )

    @property
    def width(self) -> int:
        """The number of encoded features."""
        return len(self.edges) + sum(self.place_sizes)

    @cached_property
    def ordinals(self) -> np.ndarray:
        """The index of the encoded feature tested by a split at each bin."""
        predictor, first_bin, _ = self.splits(np.arange(len(self)))
        n_numeric = len(self.edges)
        slot = first_bin - self._starts[n_numeric] - (predictor - n_numeric + 1)
        return np.where(predictor < n_numeric, predictor, n_numeric + slot)

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(
            [0, *[size + 1 for size in [*map(len, self.edges), *self.place_sizes]]]
        )


@dataclass(frozen=True)
class Histogram:
    """Sparse histogram of complex residual sums. `cells` holds the sorted non-empty indices, leaf * n_bins + bin."""

    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, residuals: np.ndarray) -> Histogram:
        """Sum residuals by cell, with memory use bounded by the number of residuals."""
        return cls.of_parts([(cells, residuals)])

    @classmethod
    def of_parts(cls, parts: Sequence[tuple[np.ndarray, np.ndarray]]) -> Histogram:
        """Aggregate several (cells, residuals) pairs into one histogram."""
        unique_cells = None
        n_cells = max(int(cells.max(initial=0)) for cells, _ in parts) + 1
        if n_cells > 8 * sum(len(cells) for cells, _ in parts):
            cells, residuals = map(np.concatenate, zip(*parts, strict=True))
            unique_cells, indices = np.unique_inverse(cells)
            parts, n_cells = [(indices, residuals)], len(unique_cells)
        sums = np.zeros(n_cells, dtype=complex)
        for indices, residuals in parts:
            # Without the view, the fast path of NumPy's `add.at` does not recognise an unpickled complex dtype.
            np.add.at(sums, indices, np.asarray(residuals, complex).view(complex))
        # Comparing the real and imaginary parts as floats is several times faster than comparing complex numbers.
        nonzero = np.flatnonzero((sums.view(float) != 0).view(np.uint16) != 0)
        return cls(
            nonzero if unique_cells is None else unique_cells[nonzero], sums[nonzero]
        )

    @classmethod
    def of_rows(
        cls,
        bundles: Sequence[FeatureBundle],
        leaf: np.ndarray,
        residuals: np.ndarray,
        n_bins: int,
    ) -> Histogram:
        """Accumulate each row's residual into its (leaf, bin) cell for every predictor."""
        n_leaves, parts = leaf.max(initial=0) + 1, []
        for bundle in bundles:
            bundle_leaf, combination, sums = leaf, bundle.of_row, residuals
            if n_leaves * bundle.size < len(leaf) * (len(bundle.predictors) - 1):
                joint_hist = cls.of(
                    leaf * bundle.size + combination if n_leaves > 1 else combination,
                    residuals,
                )
                bundle_leaf = joint_hist.cells // bundle.size
                combination, sums = (
                    joint_hist.cells - bundle_leaf * bundle.size,
                    joint_hist.sums,
                )
            offset = bundle_leaf * n_bins
            parts += [
                (offset + codes.take(combination), sums) for codes in bundle.codes
            ]
        return cls.of_parts(parts)

    def __add__(self, other: Histogram) -> Histogram:
        return self.of_parts([(self.cells, self.sums), (other.cells, other.sums)])

    def with_siblings(
        self, parents: Histogram, leaves: np.ndarray, n_bins: int
    ) -> Histogram:
        """Complete a level by histogram subtraction, given that `self` covers one child (`leaves`) of each parent."""
        diff = parents + Histogram(self.cells, -self.sums)
        parent, bin_idx = np.divmod(diff.cells, n_bins)
        # Drop cells that hold only rounding error, so they cannot become split candidates.
        weights = np.bincount(parents.cells % n_bins, parents.sums.imag, n_bins)
        is_nonempty = diff.sums.imag > 1e-12 * weights[bin_idx]
        is_nonempty |= np.abs(diff.sums.real) > 1e-9 * np.abs(parents.sums.real).max(
            initial=0
        )
        siblings = ((leaves[parent] ^ 1) * n_bins + bin_idx)[is_nonempty], diff.sums[
            is_nonempty
        ]
        parent, bin_idx = np.divmod(self.cells, n_bins)
        return self.of_parts([(leaves[parent] * n_bins + bin_idx, self.sums), siblings])

    def best_splits(
        self,
        bins: Bins,
        n_leaves: int,
        l2_penalty: float = 0.0,
        is_allowed: SplitFilter | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's highest-gain split (see `Bins.splits`) and the resulting (leaf, side) matrix of sums."""

        def compute_gain(node_sums: np.ndarray) -> np.ndarray:
            return node_sums.real**2 / (
                np.maximum(node_sums.imag, MIN_CHILD_WEIGHT) + l2_penalty
            )

        cells = self.cells
        leaf = cells // len(bins)
        candidates = predictor, first_bin, last_bin = bins.splits(
            cells - leaf * len(bins)
        )
        sums = np.zeros((n_leaves, 2), dtype=complex)
        splits = np.tile(_ALL_LEFT, n_leaves)
        np.add.at(sums[:, 0], leaf[predictor == 0], self.sums[predictor == 0])
        prefix_sums = np.append(0, self.sums.cumsum())
        total = sums[leaf, 0]
        right = (
            prefix_sums[np.searchsorted(cells, cells + last_bin - first_bin, "right")]
            - prefix_sums[:-1]
        )
        left = total - right
        gain = compute_gain(left) + compute_gain(right)

        has_min_weight = np.minimum(left.imag, right.imag) >= MIN_CHILD_WEIGHT
        is_valid = has_min_weight & (gain > compute_gain(total) * (1 + 1e-9))
        if is_allowed:
            is_valid[is_valid] = is_allowed(leaf[is_valid], first_bin[is_valid])
        # Compare gains in single precision so that rounding error does not break ties between equal splits.
        valid_gain = np.where(is_valid, gain, 0).astype(np.float32)
        max_gain = np.zeros(n_leaves, np.float32)
        np.maximum.at(max_gain, leaf, valid_gain)
        tied = np.flatnonzero((valid_gain == max_gain[leaf]) & (valid_gain > 0))
        best = tied[np.diff(leaf[tied], prepend=-1) > 0]
        sums[leaf[best]], splits[:, leaf[best]] = (
            np.column_stack([left[best], right[best]]),
            candidates[:, best],
        )
        return splits, sums


class Tree(NamedTuple):
    """A complete binary tree, stored as level-order `splits` (see `Bins.splits`) plus leaf values and weights.

    A node with no useful split sends every row left.
    """

    splits: np.ndarray = np.zeros((3, 0), dtype=np.int32)
    values: np.ndarray = np.zeros(1)
    weights: np.ndarray = np.zeros(1)

    @property
    def depth(self) -> int:
        """The number of split levels."""
        return len(self.values).bit_length() - 1

    @property
    def lighter_leaves(self) -> np.ndarray:
        """The index of the lower-weight leaf in each sibling pair."""
        return np.arange(0, len(self.weights), 2) + self.weights.reshape(-1, 2).argmin(
            axis=1
        )

    def leaf_of(self, bundles: Sequence[FeatureBundle]) -> np.ndarray:
        """Return the leaf index of each row."""
        leaves = range(len(self.values))
        leaf = np.zeros(len(bundles[0].of_row), dtype=int)
        for start in leaves[::BITS_PER_WORD] if self.depth else ():
            # The trailing zero count is the number of leaves skipped; an all-zero bitmask skips the whole word.
            n_skipped = np.bitwise_count(
                self._reached(bundles, leaves[start : start + BITS_PER_WORD]) - 1
            )
            leaf += n_skipped * (leaf == start) if start else n_skipped
        return leaf

    def rows_in(
        self, leaves: np.ndarray, bundles: Sequence[FeatureBundle]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows that reach any of `leaves`, and each row's leaf as an index into `leaves`."""
        row_indices, leaf_indices = [], []
        for start in range(0, len(leaves), BITS_PER_WORD):
            masks = self._reached(
                bundles, leaves[start : start + BITS_PER_WORD].tolist()
            )
            row_indices.append(np.flatnonzero(masks != 0))
            leaf_indices.append(
                np.add(
                    np.bitwise_count(masks.take(row_indices[-1]) - 1), start, dtype=int
                )
            )
        return np.concatenate(row_indices), np.concatenate(leaf_indices)

    def _reached(
        self, bundles: Sequence[FeatureBundle], leaves: Sequence[int]
    ) -> np.ndarray:
        splits = self.splits.T.tolist()
        subtree_masks = [0] * (2 * len(self.values) - 1)
        split_nodes = []
        for bit, leaf in enumerate(leaves):
            subtree_masks[len(splits) + leaf] = 1 << bit
        for node in reversed(range(len(splits))):
            left, right = subtree_masks[2 * node + 1 : 2 * node + 3]
            subtree_masks[node] = left | right
            if subtree_masks[node]:
                split_nodes.append((*splits[node], left, right))
        return compute_reached_node_bits(bundles, split_nodes, len(leaves))

    def conditions(self, bins: Bins) -> dict[int, tuple[int, float]]:
        """Return each node's `Bins.condition`, skipping no-op splits. Node n's children are 2n + 1 and 2n + 2."""
        splits = enumerate(self.splits.T.tolist())
        return {
            node: bins.condition(predictor, first)
            for node, (predictor, first, last) in splits
            if first <= last
        }

    def node_totals(self, per_leaf: np.ndarray) -> np.ndarray:
        """Sum a per-leaf quantity over each node's subtree. The result is in level order and includes the leaves."""
        return np.concatenate(
            [
                per_leaf.reshape(2**level, -1).sum(axis=1)
                for level in range(self.depth + 1)
            ]
        )

    def histogram(
        self, bundles: Sequence[FeatureBundle], residuals: np.ndarray, n_bins: int
    ) -> Histogram:
        """Accumulate each row's complex residual into its (leaf, bin) cell for every predictor."""
        return Histogram.of_rows(bundles, self.leaf_of(bundles), residuals, n_bins)

    def deepened(
        self,
        histogram: Histogram,
        bins: Bins,
        rate: float,
        l2_penalty: float,
        max_step: float,
    ) -> Tree:
        """Return the tree grown by one level of best splits. Leaf values are Newton steps times the learning `rate`."""
        splits, sums = histogram.best_splits(bins, len(self.values), l2_penalty)
        sums = sums.ravel()
        values = rate * np.clip(
            sums.real / np.maximum(sums.imag + l2_penalty, MIN_CHILD_WEIGHT),
            -max_step,
            max_step,
        )
        return Tree(np.hstack([self.splits, splits]), values, sums.imag)


def iter_leaf_indices(trees: Iterable[Tree], codes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each tree's leaf indices for a (predictor, row) matrix of bins. Shallow trees are evaluated in batches."""
    bundles = [
        FeatureBundle((i,), seen[None], inverse)
        for i, (seen, inverse) in enumerate(map(np.unique_inverse, codes))
    ]
    for n_leaves, tree_group in groupby(trees, lambda tree: len(tree.values)):
        if n_leaves > BITS_PER_WORD:
            yield from (tree.leaf_of(bundles) for tree in tree_group)
            continue
        mask_dtype = np.min_scalar_type(2**n_leaves - 1)
        for batch in batched(tree_group, _LOOKUP_BYTES // mask_dtype.itemsize):
            masks = (
                batch[0]
                .node_totals(1 << np.arange(n_leaves, dtype=mask_dtype))
                .astype(mask_dtype)[:, None, None]
            )
            predictor, first, last = np.stack([tree.splits for tree in batch], axis=2)[
                :, :, None
            ]
            reachable = np.full((codes.shape[1], len(batch)), masks[0])
            for (i,), seen, inverse in bundles:
                excluded = np.where(
                    (seen.T >= first) & (seen.T <= last), masks[1::2], masks[2::2]
                ) * (predictor == i)
                reachable &= (~np.bitwise_or.reduce(excluded)).take(inverse, axis=0)
            yield from np.bitwise_count(reachable - 1).T

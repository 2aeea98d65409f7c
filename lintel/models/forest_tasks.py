"""Executor-side forest training: aggregate blocks of rows into (node, bin) histograms and find the best splits.

Histograms have one channel per class for classification, and two for regression: weight and weighted target.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lintel.models.binned_trees import Bins, Histogram
from lintel.models.packed_rows import (
    BITS_PER_WORD,
    FeatureBundle,
    SplitNode,
    compute_reached_node_bits,
)
from lintel.models.subtrees import LEAF

# Rows are routed through a tree in chunks of this size so that they stay in the CPU cache.
_ROWS_PER_CHUNK = 16_384
_DRAW_VALUES = 2**16

# A sparse histogram: flat (node, bin, channel) cell indices in ascending order, and their sums.
SparseSums = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class ForestSplits:
    """The structure of all trees in level order. `split` holds each node's first bin that goes right, or `LEAF`.

    The roots come first, and each level lists the children of the previous level in order.
    """

    bins: Bins
    n_trees: int
    split: np.ndarray

    @cached_property
    def left_child(self) -> np.ndarray:
        """Index of each node's left child. The right child is at the next index, and a leaf points to itself."""
        is_split = self.split != LEAF
        return np.where(
            is_split,
            self.n_trees + 2 * (is_split.cumsum() - 1),
            np.arange(len(is_split)),
        )

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """The tree index of each node, with one array per level."""
        levels = []
        start = 0
        trees = np.arange(self.n_trees)
        while len(trees):
            levels.append(trees)
            start, trees = start + len(trees), trees[
                self.split[start : start + len(trees)] != LEAF
            ].repeat(2)
        return levels

    def newest(self, tree: int) -> range:
        """Return the indices of a tree's frontier nodes, i.e. its nodes in the last level."""
        last_level = self.levels[-1]
        return range(
            *np.searchsorted(last_level, [tree, tree + 1])
            + len(self.split)
            - len(last_level)
        )

    def node_of(self, tree: int, codes: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches in a tree."""
        predictor, first, last = self._tests
        n_rows = codes.shape[1]
        root_code = codes[predictor[tree]]
        rows = np.arange(n_rows)
        node = self.left_child[tree] + (
            (root_code >= first[tree]) & (root_code <= last[tree])
        )
        for _ in self.levels[2:]:
            code = codes.take(predictor.take(node) * n_rows + rows)
            node = self.left_child.take(node) + (
                (code >= first.take(node)) & (code <= last.take(node))
            )
        return node

    def rows_in(
        self,
        tree: int,
        nodes: np.ndarray,
        codes: np.ndarray,
        in_bag: np.ndarray,
        bundles: Sequence[FeatureBundle] = (),
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of the in-bag rows that reach the given frontier `nodes`, with each row's index into `nodes`.

        If `bundles` are given and there are few nodes, bitmask lookups replace the tree traversal.
        """
        if len(self.levels) == 1:
            yield from (
                (rows, np.zeros_like(rows)) for rows in _iter_row_chunks(in_bag)
            )
            return
        if bundles and len(nodes) <= BITS_PER_WORD:
            node_bits = compute_reached_node_bits(
                bundles, self._forks_above(nodes), len(nodes)
            )
            for rows in _iter_row_chunks((node_bits != 0) & in_bag):
                yield rows, np.bitwise_count(node_bits.take(rows) - 1).astype(int)
            return
        for rows in _iter_row_chunks(in_bag):
            node = self.node_of(tree, codes.take(rows, axis=1))
            index = np.searchsorted(nodes, node)
            is_match = nodes.take(index, mode="clip") == node
            yield rows[is_match], index[is_match]

    def _forks_above(self, nodes: np.ndarray) -> list[SplitNode]:
        ancestors = []
        node_masks = {node: 1 << bit for bit, node in enumerate(nodes.tolist())}
        for _ in self.levels[1:]:
            child_masks = defaultdict(lambda: [0, 0])
            for node, bits in node_masks.items():
                pair, side = divmod(node - self.n_trees, 2)
                child_masks[pair][side] = bits
            parents = self._parents.take(list(child_masks))
            conditions = zip(
                *(field.take(parents).tolist() for field in self._tests), strict=True
            )
            ancestors += [
                (*condition, *bits)
                for condition, bits in zip(
                    conditions, child_masks.values(), strict=True
                )
            ]
            node_masks = dict(
                zip(parents.tolist(), map(sum, child_masks.values()), strict=True)
            )
        return ancestors

    @cached_property
    def _parents(self) -> np.ndarray:
        return np.flatnonzero(self.split != LEAF)

    @cached_property
    def _tests(self) -> tuple[np.ndarray, ...]:
        predictor, *bounds = np.where(
            self.split != LEAF, self.bins.splits(self.split), [[0], [1], [0]]
        )
        return predictor, *np.array(bounds, np.min_scalar_type(len(self.bins)))


@dataclass(frozen=True)
class NodeSplitter:
    """Splits nodes with at least `min_samples_split` rows on the best of `n_drawn` randomly sampled features."""

    bins: Bins
    n_classes: int
    n_drawn: int
    min_samples_split: int
    seed: int

    @property
    def n_channels(self) -> int:
        """Number of sums per histogram bin."""
        return self.n_classes or 2

    def copies(self, tree: int, block_id: int, n_rows: int) -> np.ndarray:
        """Return a tree's Poisson(1) bootstrap count for each row of a block. Every pass draws the same counts."""
        rng = np.random.default_rng([self.seed % 2**64, 1, tree, block_id])
        random_bits = rng.bit_generator.random_raw(math.ceil(n_rows / 4)).astype(
            "<u8", copy=False
        )
        return self._poisson_quantiles.take(random_bits.view("<u2")[:n_rows])

    def histogram(
        self,
        forest: ForestSplits,
        tree: int,
        codes: np.ndarray,
        target: np.ndarray,
        sample_counts: np.ndarray,
        bundles: Sequence[FeatureBundle] = (),
        node_subset: np.ndarray | slice = slice(None),
    ) -> SparseSums:
        """Compute the sparse histogram of a tree's frontier nodes in `node_subset`, renumbered from 0."""
        frontier = forest.newest(tree)
        nodes = np.arange(frontier.start, frontier.stop)[node_subset]
        cells_per_node = self._cells_per_node
        chunks = forest.rows_in(tree, nodes, codes, sample_counts > 0, bundles)
        if bundles and not self.n_classes:
            return self._sum_by_bundle(chunks, target, sample_counts, bundles)
        is_dense = len(nodes) * cells_per_node <= 8 * codes.size
        dense = np.zeros(len(nodes) * cells_per_node * is_dense)
        entries = [(np.zeros(0, dtype=int), np.zeros(0))]
        for rows, node in chunks:
            chunk_codes = codes.take(rows, axis=1)
            weight = sample_counts.take(rows).astype(float)
            offset = node * cells_per_node
            if self.n_classes:
                channels = [(offset + target.take(rows).astype(int), weight)]
            else:
                channels = [(offset, weight), (offset + 1, weight * target.take(rows))]
            for code in chunk_codes:
                cell = code.astype(int) * self.n_channels
                for channel, values in channels:
                    if is_dense:
                        np.add.at(dense, cell + channel, values)
                    else:
                        entries.append((cell + channel, values))
        if not is_dense:
            return sum_by_cell(*map(np.concatenate, zip(*entries, strict=True)))
        nonzero = np.flatnonzero(dense != 0)
        return nonzero, dense[nonzero]

    def smaller_children(self, child_sums: np.ndarray) -> np.ndarray:
        """Pick the smaller of each sibling pair in a (node, channel) matrix, as subtracting it loses less precision."""
        return np.arange(0, len(child_sums), 2) + np.abs(child_sums).sum(
            axis=1
        ).reshape(-1, 2).argmin(axis=1)

    def of_parents(self, sums: SparseSums, splits: np.ndarray) -> SparseSums:
        """Filter a histogram to the nodes that were split, renumbered from 0."""
        (node, cell), is_split = (
            np.divmod(sums[0], self._cells_per_node),
            splits != LEAF,
        )
        return ((is_split.cumsum() - 1)[node] * self._cells_per_node + cell)[
            is_split[node]
        ], sums[1][is_split[node]]

    def with_siblings(
        self, sums: SparseSums, parent_sums: SparseSums, children: np.ndarray
    ) -> SparseSums:
        """Build a full level's histogram from one child per parent, deriving the siblings by histogram subtraction."""
        cells, sibling_sums = sum_by_cell(
            np.append(parent_sums[0], sums[0]), np.append(parent_sums[1], -sums[1])
        )
        if not self.n_classes:
            # Weights are integers and cancel exactly, so a target sum with no matching weight is rounding error.
            sibling_sums *= (cells % 2 == 0) | (np.diff(cells, prepend=-1) == 1)
        parent, cell = np.divmod(np.append(sums[0], cells), self._cells_per_node)
        node = children[parent] ^ (np.arange(len(parent)) >= len(sums[0]))
        return sum_by_cell(
            node * self._cells_per_node + cell, np.append(sums[1], sibling_sums)
        )

    def split(
        self, tree: int, depth: int, n_nodes: int, cells: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split and the resulting (node, side, channel) sums. A leaf's sums all go left."""
        node_bins = cells // self.n_channels
        is_first = np.diff(node_bins, prepend=-1) > 0
        sums = np.zeros((self.n_channels, np.count_nonzero(is_first)))
        sums[cells - node_bins * self.n_channels, is_first.cumsum() - 1] = values
        node_bins = node_bins[is_first]
        node = node_bins // len(self.bins)
        candidates = predictor, first, last = self.bins.splits(
            node_bins - node * len(self.bins)
        )

        def sum_by_node(mask: np.ndarray) -> np.ndarray:
            indices = np.flatnonzero(mask)
            return np.array(
                [
                    np.bincount(node[indices], channel[indices], n_nodes)
                    for channel in sums
                ],
                dtype=float,
            )

        # Restart the cumulative sum at each node so that large sums in one node do not reduce precision in the next.
        cumsums = np.hstack(
            [
                part.cumsum(axis=1)
                for part in np.hsplit(sums, np.flatnonzero(np.diff(node)) + 1)
            ]
        )
        right = (
            cumsums.take(
                np.searchsorted(node_bins, node_bins + last - first, "right") - 1,
                axis=1,
            )
            - cumsums
            + sums
        )
        left = sum_by_node(predictor == 0).take(node, axis=1) - right
        (n_left, left_mean), (n_right, right_mean) = self.weight_and_mean(
            left.T
        ), self.weight_and_mean(right.T)
        is_valid = (np.minimum(n_left, n_right) > 0) & (
            n_left + n_right >= self.min_samples_split
        )
        is_valid &= (np.abs(left_mean - right_mean) > 1e-9 * np.abs(left_mean)).any(
            axis=1
        )
        if self.n_drawn < self.bins.width:
            rng = np.random.default_rng([self.seed % 2**64, 2, tree, depth])
            is_valid[is_valid] = self._is_drawn(
                node[is_valid], first[is_valid], n_nodes, rng
            )
        gain = np.where(is_valid, split_gain(n_left, left_mean, n_right, right_mean), 0)
        max_gain = np.zeros(n_nodes)
        np.maximum.at(max_gain, node, gain)
        # Compare with a tolerance so that rounding error does not break ties between equally good splits.
        tied = np.flatnonzero(is_valid & (gain >= max_gain[node] * (1 - 1e-9)))
        best = tied[np.diff(node[tied], prepend=-1) > 0]
        best_splits = np.tile([[0], [LEAF], [LEAF]], n_nodes)
        best_splits[:, node[best]] = candidates[:, best]
        split_predictor, low, high = best_splits.take(node, axis=1)
        goes_right = (first >= low) & (first <= high)
        return best_splits[1], np.stack(
            [
                sum_by_node((predictor == split_predictor) & ~goes_right).T,
                sum_by_node(goes_right).T,
            ],
            axis=1,
        )

    def weight_and_mean(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and the mean target or class probabilities of each group in a (group, channel) matrix."""
        weight, totals = (
            (sums.sum(axis=1), sums) if self.n_classes else (sums[:, 0], sums[:, 1:])
        )
        return weight, totals / np.maximum(weight, 1)[:, None]

    def _sum_by_bundle(
        self,
        chunks: Iterator[tuple],
        target: np.ndarray,
        sample_counts: np.ndarray,
        bundles: Sequence[FeatureBundle],
    ) -> SparseSums:
        """Aggregate once per bundle instead of per predictor, packing a row's two channels into one complex number."""
        rows, node = map(
            np.concatenate, zip(np.zeros((2, 0), dtype=int), *chunks, strict=True)
        )
        channels = np.empty(len(rows), dtype=complex)
        channels.real = sample_counts.take(rows)
        np.multiply(channels.real, target.take(rows), out=channels.imag)
        sampled_bundles = [
            bundle._replace(of_row=bundle.of_row.take(rows)) for bundle in bundles
        ]
        hist = Histogram.of_rows(sampled_bundles, node, channels, len(self.bins))
        nonzero = np.flatnonzero(hist.sums.view(float) != 0)
        return 2 * hist.cells.take(nonzero >> 1) + (nonzero & 1), hist.sums.view(
            float
        ).take(nonzero)

    def _is_drawn(
        self,
        node: np.ndarray,
        first: np.ndarray,
        n_nodes: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Flag the splits whose feature is in their node's random subset. Only viable features need to be sampled."""
        stride, masks = self.bins.width + 1, []
        features, inverse = np.unique_inverse(
            node * stride + self.bins.ordinals[first] + 1
        )
        for n_features in np.bincount(features // stride, minlength=n_nodes).tolist():
            n_sampled = rng.hypergeometric(
                n_features, self.bins.width - n_features, self.n_drawn
            )
            masks.append(rng.permutation(n_features) < n_sampled)
        return np.concatenate(masks)[inverse]

    @property
    def _cells_per_node(self) -> int:
        return len(self.bins) * self.n_channels

    @cached_property
    def _poisson_quantiles(self) -> np.ndarray:
        cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
        return np.searchsorted(
            cdf, (np.arange(_DRAW_VALUES) + 0.5) / _DRAW_VALUES
        ).astype(np.uint8)


def split_gain(
    n_left: np.ndarray,
    left_mean: np.ndarray,
    n_right: np.ndarray,
    right_mean: np.ndarray,
) -> np.ndarray:
    """Return each split's reduction in squared error. For classification, this is the row-weighted Gini decrease."""
    return (
        n_left
        * n_right
        / (n_left + n_right)
        * ((left_mean - right_mean) ** 2).sum(axis=1)
    )


def sum_by_cell(cells: np.ndarray, values: np.ndarray) -> SparseSums:
    """Sum values by cell, dropping cells that sum to 0. Memory use is bounded by the input size."""
    distinct, indices = (
        (None, cells)
        if cells.max(initial=0) < 16 * len(cells)
        else np.unique_inverse(cells)
    )
    sums = np.bincount(indices, values).astype(float, copy=False)
    nonzero = np.flatnonzero(sums != 0)
    return nonzero if distinct is None else distinct[nonzero], sums[nonzero]


def pack_sums(sums: SparseSums) -> bytes:
    """Serialize sums compactly and losslessly by delta-encoding the cells and downcasting counts to small integers."""
    return pickle.dumps(
        [_downcast_lossless(np.diff(sums[0], prepend=0)), _downcast_lossless(sums[1])]
    )


def unpack_sums(packed: bytes) -> SparseSums:
    """Deserialize the output of `pack_sums`."""
    deltas, values = pickle.loads(packed)
    return deltas.cumsum(dtype=int), values.astype(float)


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    max_value = values.max(initial=0)
    if not (values.min(initial=0) == 0 and max_value < 2**32):
        return values
    downcast = values.astype(np.min_scalar_type(int(max_value)))
    return downcast if np.array_equal(downcast, values) else values


def _iter_row_chunks(mask: np.ndarray) -> Iterator[np.ndarray]:
    rows = np.flatnonzero(mask)
    return (
        rows[start : start + _ROWS_PER_CHUNK]
        for start in range(0, len(rows), _ROWS_PER_CHUNK)
    )

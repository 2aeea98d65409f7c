"""Split selection and prediction for random forest subtrees small enough to process in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from lintel.models.binned_trees import Bins, Histogram

LEAF = -1


class TreeLimits(NamedTuple):
    """Stopping criteria for tree growth. `max_depth` may be infinite."""

    max_depth: float
    min_samples_split: int


class TreeNodes(NamedTuple):
    """Tree nodes in breadth-first order.

    Each node has a split (the first bin routed right, or `LEAF`), a total sample weight, a mean target and a gain.
    """

    split: np.ndarray
    weight: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def outputs(
        self, bins: Bins, codes: np.ndarray, depth: int, limits: Sequence[TreeLimits]
    ) -> np.ndarray:
        """Return a (limit, row) matrix of predictions from this subtree, rooted at `depth` and pruned to each of `limits`."""
        is_split = self.split != LEAF
        left_child = 2 * is_split.cumsum() - 1
        predictor, first_bin, last_bin = bins.splits(self.split)
        max_depth, min_samples_split = np.array(limits).T[:, :, None]
        predictions = np.full((len(limits), codes.shape[1]), self.value[0])
        row_ids = np.arange(codes.shape[1])
        node_ids = np.zeros(codes.shape[1], dtype=int)
        while (is_active := is_split[node_ids]).any():
            row_ids = row_ids[is_active]
            node_ids = node_ids[is_active]
            is_within_limits = (depth < max_depth) & (
                self.weight[node_ids] >= min_samples_split
            )
            code = codes[predictor[node_ids], row_ids]
            node_ids = left_child[node_ids] + (
                (code >= first_bin[node_ids]) & (code <= last_bin[node_ids])
            )
            predictions[:, row_ids] = np.where(
                is_within_limits, self.value[node_ids], predictions[:, row_ids]
            )
            depth += 1
        return predictions


@dataclass(frozen=True)
class NodeSplitter:
    """Splits nodes on the best of `n_drawn` sampled features, falling back to the next usable one if none is.

    Each node's key seeds its feature sample and determines its children's keys. A tree is therefore
    the same wherever its nodes are split, and stricter limits yield a pruned version of the same tree.
    """

    bins: Bins
    n_drawn: int
    limits: TreeLimits

    def split(
        self, histogram: Histogram, keys: np.ndarray, depth: int
    ) -> tuple[TreeNodes, np.ndarray]:
        """Find the best split for each node in `keys`, and return the nodes and their children's keys."""

        def is_sampled(node_ids: np.ndarray, first_bin: np.ndarray) -> np.ndarray:
            stride = self._strides[keys % len(self._strides)]
            shift = (keys >> 32) % self.bins.width
            rank = (
                stride[node_ids] * self.bins.ordinals[first_bin] + shift[node_ids]
            ) % self.bins.width
            min_rank = np.full(len(keys), self.bins.width)
            np.minimum.at(min_rank, node_ids, rank)
            return (rank < self.n_drawn) | (rank == min_rank[node_ids])

        (_, first_bin, last_bin), child_sums = histogram.best_splits(
            self.bins, len(keys), is_allowed=is_sampled
        )
        totals = child_sums.sum(axis=1)
        is_split = (
            (first_bin <= last_bin)
            & (totals.imag >= self.limits.min_samples_split)
            & (depth < self.limits.max_depth)
        )
        gain = (child_sums.real**2 / np.maximum(child_sums.imag, 1)).sum(
            axis=1
        ) - totals.real**2 / totals.imag
        nodes = TreeNodes(
            np.where(is_split, first_bin, LEAF),
            totals.imag,
            totals.real / totals.imag,
            gain * is_split,
        )
        return nodes, _derive_child_keys(keys[is_split])

    def grow(
        self, codes: np.ndarray, sums: np.ndarray, key: int, depth: int
    ) -> TreeNodes:
        """Grow a node's full subtree from all of its rows. `sums` is complex-valued, as in `Histogram`.

        A child's non-empty bins are a subset of its parent's, so each level is aggregated into two
        copies of the previous level's non-empty histogram cells.
        """
        levels = []
        keys = np.array([key])
        node_ids = np.zeros(len(sums), dtype=int)
        (cells, cell_idx), n_bins = np.unique_inverse(codes.astype(int)), len(self.bins)
        while len(keys):
            totals = np.zeros(len(cells), dtype=complex)
            for predictor_cell_idx in cell_idx:
                np.add.at(totals, predictor_cell_idx, sums)
            nonempty = np.flatnonzero(totals.imag != 0)
            compact_idx = np.empty_like(cells)
            level, keys = self.split(
                Histogram(cells.take(nonempty), totals.take(nonempty)),
                keys,
                depth + len(levels),
            )
            levels.append(level)
            is_split = level.split != LEAF
            active_rows = np.flatnonzero(is_split.take(node_ids))
            cell_idx = cell_idx.take(active_rows, axis=1)
            sums = sums.take(active_rows)
            node_ids = node_ids.take(active_rows)
            predictor, first_bin, last_bin = self.bins.splits(level.split).take(
                node_ids, axis=1
            )
            code = (
                cells.take(
                    cell_idx.take(predictor * len(node_ids) + np.arange(len(node_ids)))
                )
                - node_ids * n_bins
            )
            goes_right = (code >= first_bin) & (code <= last_bin)
            left_child = 2 * (is_split.cumsum() - 1)

            parent_cells, compact_idx[nonempty] = cells.take(nonempty), np.arange(
                len(nonempty)
            )
            parent = parent_cells // n_bins
            offsets = np.searchsorted(
                parent_cells, np.arange(len(is_split) + 1) * n_bins
            )
            left_cells = parent_cells + (left_child.take(parent) - parent) * n_bins
            cells = np.empty(2 * len(parent_cells), int)
            for side in (0, 1):
                cells[offsets[side:].take(parent) + np.arange(len(parent_cells))] = (
                    left_cells + side * n_bins
                )
            cell_idx = compact_idx.take(cell_idx) + offsets.take(node_ids + goes_right)
            node_ids = left_child.take(node_ids) + goes_right
        return TreeNodes(*map(np.concatenate, zip(*levels, strict=True)))

    @cached_property
    def _strides(self) -> np.ndarray:
        """Strides coprime with the feature count, so that each visits every feature exactly once."""
        return 1 + np.flatnonzero(
            np.gcd(np.arange(1, self.bins.width + 1), self.bins.width) == 1
        )


def _derive_child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the first two outputs of SplitMix64 (Steele et al. 2014) seeded with each key."""
    mixed = (
        keys.view(np.uint64)[:, None] + np.uint64([1, 2]) * 0x9E3779B97F4A7C15
    ).ravel()
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return (mixed ^ (mixed >> 31)).view(np.int64)

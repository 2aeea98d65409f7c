"""Feature bundling for binned rows: correlated predictors are dictionary-encoded as one integer per row.

Dependent predictors, such as a city and its districts, have few distinct combinations.
Aggregations and lookups can therefore run once per row and bundle instead of once per row and
predictor, and be expanded from the bundle's few combinations afterwards. The encoding is lossless,
and predictors with too many combinations stay unbundled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np

MAX_COMBINATIONS = 8_192
MIN_ROWS_PER_COMBINATION = 8

# Maximum number of tree nodes that one bitmask lookup can distinguish.
BITS_PER_WORD = 64

_SCRATCH_BYTES = 30 * 2**20

# The predictor, the first and last bin that go right, and the node bitmasks of the left and right subtrees.
SplitNode = tuple[int, int, int, int, int]


class FeatureBundle(NamedTuple):
    """A group of predictors, the (predictor, combination) matrix of their bins, and each row's combination index."""

    predictors: tuple[int, ...]
    codes: np.ndarray
    of_row: np.ndarray

    @property
    def size(self) -> int:
        """The number of combinations."""
        return self.codes.shape[1]


def warm_up_allocator() -> None:
    """Allocate and free a large array so that the C allocator reuses memory instead of mapping new pages."""
    np.empty(_SCRATCH_BYTES, np.uint8)


def apart(codes: np.ndarray) -> list[FeatureBundle]:
    """Convert a (predictor, row) matrix of bins into one bundle per predictor."""
    low = codes.min(axis=1).tolist()
    high = codes.max(axis=1).tolist()
    return [
        FeatureBundle((i,), np.arange(low[i], high[i] + 1)[None], row - low[i])
        for i, row in enumerate(codes)
    ]


def bundled(codes: np.ndarray) -> list[FeatureBundle]:
    """Greedily bundle a (predictor, row) matrix of bins, merging the most dependent predictors first."""
    bundles = {bundle.predictors: bundle for bundle in apart(codes)}
    max_size = min(MAX_COMBINATIONS, codes.shape[1] // MIN_ROWS_PER_COMBINATION)

    def combine_keys(first: FeatureBundle, second: FeatureBundle) -> np.ndarray:
        return first.of_row.astype(int) * second.size + second.of_row

    @cache
    def count_distinct(pair: tuple) -> int:
        first, second = map(bundles.get, pair)
        if first.size * second.size > 8 * codes.shape[1]:
            return 1 + np.count_nonzero(np.diff(np.sort(combine_keys(first, second))))
        is_seen = np.zeros(first.size * second.size, dtype=bool)
        is_seen[combine_keys(first, second)] = True
        return np.count_nonzero(is_seen)

    while candidates := [
        pair for pair in combinations(bundles, 2) if count_distinct(pair) <= max_size
    ]:
        pair = min(
            candidates,
            key=lambda pair: count_distinct(pair)
            / bundles[pair[0]].size
            / bundles[pair[1]].size,
        )
        first, second = map(bundles.pop, pair)
        keys, inverse = np.unique_inverse(combine_keys(first, second))
        merged = np.vstack(
            [first.codes[:, keys // second.size], second.codes[:, keys % second.size]]
        )
        predictors = first.predictors + second.predictors
        bundles[predictors] = FeatureBundle(
            predictors, merged.astype(codes.dtype, order="C"), inverse.astype(np.uint16)
        )
    return list(bundles.values())


def compute_reached_node_bits(
    bundles: Sequence[FeatureBundle], ancestors: Sequence[SplitNode], n_bits: int
) -> np.ndarray:
    """Return the bit of the target node that each row reaches, or 0. `ancestors` are the splits above the target nodes.

    As in QuickScorer (Lucchese et al. 2015), each bundle gives a bitmask of the nodes that a row's
    combination can reach, and the bitwise AND over all bundles leaves at most one bit set.
    """
    all_bits = 2**n_bits - 1
    n_bins = max(last for _, _, last, _, _ in ancestors) + 2
    reachable = {
        predictor: np.full(n_bins, all_bits, np.min_scalar_type(all_bits))
        for predictor in {node[0] for node in ancestors}
    }
    for predictor, first, last, left, right in ancestors:
        if left:
            reachable[predictor][first : last + 1] &= all_bits & ~left
        if right:
            reachable[predictor][:first] &= all_bits & ~right
            reachable[predictor][last + 1 :] &= all_bits & ~right
    row_masks = []
    for bundle in bundles:
        members = zip(bundle.predictors, bundle.codes, strict=True)
        if masks := [
            reachable[i].take(codes, mode="clip")
            for i, codes in members
            if i in reachable
        ]:
            row_masks.append(reduce(np.bitwise_and, masks).take(bundle.of_row))
    return reduce(np.bitwise_and, row_masks)

"""Executor-side functions that process each partition's row blocks during a boosting pass."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from lintel.models.binned_trees import Histogram, Tree
from lintel.models.packed_rows import FeatureBundle, warm_up_allocator


class ModelKey(NamedTuple):
    """Identifies a model in training by its training set, initial scores, hyperparameters and resample index.

    If `parts` is set, the model trains on those training sets instead. They share the bins of `source`.
    """

    source: int
    n_bins: int
    start: tuple[float, ...]
    learning_rate: float
    max_depth: int
    subsample: float
    seed: int
    resample: int = 0
    parts: tuple[int, ...] = ()

    def reads(self, source_index: int) -> bool:
        """Return whether the model trains on the given training set."""
        return source_index in (self.parts or (self.source,))


class Block(NamedTuple):
    """A batch of rows from one training set, with the running scores of each model trained on it.

    `copies` is a (resample, row) matrix of resample counts. Subtracting a classifier's
    `normalizers` from its scores gives log probabilities.
    """

    bundles: list[tuple]
    copies: np.ndarray
    target: np.ndarray
    held_out: np.ndarray
    random_bits: np.ndarray
    scores: dict[ModelKey, np.ndarray]
    normalizers: dict[ModelKey, np.ndarray]

    def rows(self) -> list[FeatureBundle]:
        """Return the feature bundles, upcast from their storage types to NumPy's index type."""
        return [
            FeatureBundle(predictors, codes.astype(int), inverse_indices.astype(int))
            for predictors, codes, inverse_indices in self.bundles
        ]

    def with_scores(self, scores: dict[ModelKey, np.ndarray]) -> Block:
        """Return a copy of the block with the given scores and recomputed normalizers."""
        normalizers = {
            model: _log_sum_exp(values)
            for model, values in scores.items()
            if len(values) > 1
        }
        return self._replace(scores=scores, normalizers=normalizers)

    def weights(
        self, resample: int, subsample: float, seed: int, round_number: int
    ) -> np.ndarray:
        """Return each row's sample weight for a round, which is zero if it is held out or not sampled."""
        train_mask = ~self.held_out
        if subsample != 1:
            # Rehash each row's fixed random bits with a random odd multiplier to get a new sample per round.
            multiplier = np.random.default_rng([seed, round_number]).integers(
                2**64, dtype=np.uint64
            ) | np.uint64(1)
            train_mask &= (
                self.random_bits.view(np.uint64) * multiplier < subsample * 2.0**64
            )
        return self.copies[resample] * train_mask


Round = Mapping[ModelKey, Sequence[Tree]]


def compute_score_updates(
    trees: Sequence[Tree], bundles: Sequence[FeatureBundle]
) -> np.ndarray:
    """Return the contribution of one round's trees to the (score, row) matrix."""
    return np.array([tree.values.take(tree.leaf_of(bundles)) for tree in trees])


def scores_to_predictions(scores: np.ndarray) -> np.ndarray:
    """Convert a (score, row) matrix to predictions: identity for regression, softmax for classification."""
    if len(scores) == 1:
        return scores
    exp_scores = np.subtract(scores, scores.max(axis=0), dtype=float)
    np.exp(exp_scores, out=exp_scores)
    return np.divide(exp_scores, exp_scores.sum(axis=0), out=exp_scores)


def histograms(
    growing: Round, round_number: int, lighter_only: bool, blocks: Iterable[Block]
) -> Iterator[tuple[tuple[int, int], tuple[np.ndarray, np.ndarray]]]:
    """Compute one partition's histogram (cells, sums) for each (model index in `growing`, score index).

    With `lighter_only`, only the smaller child of each split (`Tree.lighter_leaves`) is aggregated,
    keyed by its parent's index.
    """
    warm_up_allocator()
    histograms_by_tree: dict[tuple[int, int], Histogram] = {}
    model_indices = {model: index for index, model in enumerate(growing)}
    for block in blocks:
        bundles, weights_cache = block.rows(), {}
        for model in block.scores.keys() & growing.keys():
            sampling_key = model.resample, model.subsample, model.seed
            if sampling_key not in weights_cache:
                weights_cache[sampling_key] = block.weights(*sampling_key, round_number)
            for score_index, tree in enumerate(growing[model]):
                row_indices, parent_indices = (
                    tree.rows_in(tree.lighter_leaves, bundles)
                    if lighter_only
                    else (slice(None), None)
                )
                key, residuals = (
                    model_indices[model],
                    score_index,
                ), _compute_residuals(
                    block, model, score_index, weights_cache[sampling_key], row_indices
                )
                if lighter_only:
                    filtered_bundles = [
                        bundle._replace(of_row=bundle.of_row.take(row_indices))
                        for bundle in bundles
                    ]
                    block_histogram = Histogram.of_rows(
                        filtered_bundles, parent_indices, residuals, model.n_bins
                    )
                else:
                    block_histogram = tree.histogram(bundles, residuals, model.n_bins)
                histograms_by_tree[key] = (
                    histograms_by_tree[key] + block_histogram
                    if key in histograms_by_tree
                    else block_histogram
                )
    return (
        (key, (histogram.cells, histogram.sums))
        for key, histogram in histograms_by_tree.items()
    )


def advance(finished: Round, block: Block) -> Block:
    """Update the scores with a finished round's trees, and drop the scores of models that have stopped."""
    models = block.scores.keys() & finished.keys()
    bundles = block.rows()
    scores = {
        model: block.scores[model]
        + np.float32(compute_score_updates(finished[model], bundles))
        for model in models
    }
    return block.with_scores(scores)


def holdout_losses(block: Block) -> dict[ModelKey, float]:
    """Return each classifier's total log loss on the block's held-out rows."""
    (row_indices,) = np.nonzero(block.held_out)
    label_indices = block.target[row_indices].astype(int), np.arange(len(row_indices))
    return {
        model: -np.log(
            scores_to_predictions(scores.take(row_indices, axis=1))[label_indices]
        ).sum()
        for model, scores in block.scores.items()
    }


def _compute_residuals(
    block: Block,
    model: ModelKey,
    score_index: int,
    weights: np.ndarray,
    row_indices: np.ndarray | slice,
) -> np.ndarray:
    """Return the weighted loss's negative gradient (real part) and Hessian (imaginary part) for the given rows."""
    target = block.target[row_indices]
    prediction = block.scores[model][score_index][row_indices]
    weights = weights[row_indices]
    hessian = 1
    if model in block.normalizers:
        target = target == score_index
        prediction = np.exp(prediction - block.normalizers[model][row_indices])
        hessian = prediction * (1 - prediction)
    residuals = np.empty(len(weights), dtype=complex)
    np.multiply(target - prediction, weights, out=residuals.real)
    np.multiply(hessian, weights, out=residuals.imag)
    return residuals


def _log_sum_exp(scores: np.ndarray) -> np.ndarray:
    max_scores = scores.max(axis=0).astype(float)
    return max_scores + np.log(
        sum(np.exp(class_scores - max_scores) for class_scores in scores)
    )

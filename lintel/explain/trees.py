"""Exact Shapley contributions for tree ensembles (path-dependent TreeSHAP, Lundberg et al. 2020).

A leaf's weight is a product over the features on its path: `in_range` (0 or 1) for a known feature,
and `share`, the fraction of training weight following its branches, for an absent one. Feature i's
Shapley value is then (in_range_i - share_i) times the integral over t in [0, 1] of the product over
the other features of share + t * (in_range - share). The integrand is a polynomial, so Gauss-Legendre
quadrature with a few points is exact. The value depends only on which path conditions a row
satisfies, so it is computed once per condition pattern and looked up for a whole batch of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.columns import PREDICTORS
from lintel.functions.basics import explode_records
from lintel.functions.vectors import matrix_to_arrow, arrow_to_matrix
from lintel.models.boosting import BoostedPredictor
from lintel.models.forest import ForestPredictor
from lintel.models.price import PriceModel
from lintel.models.property_type import TypeModel
from lintel.models.subtrees import LEAF
from lintel.operators.sizing import spread
from lintel.sources.workspace import materialize

# Number of leaves buffered per predictor before one matrix product weights their effects by leaf value.
_LEAVES_PER_MATMUL = 32
_CONDITION_CACHE_SIZE = 4_096


class Node(NamedTuple):
    """A tree node and its training weight. At a split, rows with feature > threshold go to the second child.

    A leaf's value is a scalar, or an array with one entry per class for a classifier.
    """

    weight: float
    value: float | np.ndarray
    feature: int = 0
    threshold: float = 0.0
    children: tuple[int, ...] = ()


class Leaf(NamedTuple):
    """A leaf's value and, for each feature on its path, the range (low, high] and fraction of training weight."""

    value: np.ndarray
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


@dataclass(frozen=True)
class TreeExplainer:
    """Explains an ensemble's raw output: the regression target, forest class probabilities or boosted class scores."""

    model: PriceModel | TypeModel
    trees: list[dict[int, Node]]

    @classmethod
    def of(cls, model: PriceModel | TypeModel) -> TreeExplainer:
        """Build an explainer from a model's trees."""
        if isinstance(model.predictor, BoostedPredictor):
            return cls(model, list(_extract_boosted_trees(model.predictor)))
        if not isinstance(model.predictor, ForestPredictor):
            raise ValueError(
                "Only trees that fit in memory have exact contributions; use the kernel method"
            )
        return cls(model, _extract_forest_trees(model.predictor))

    def explain(self, df: DataFrame) -> DataFrame:
        """Return (id, predictor, contribution, base_value, prediction), summing each location's one-hot slots.

        For a classifier, these rows are returned per `label`. The values are computed once and
        materialized as one array per listing, so the result is cheap to reuse.
        """
        ordinals = sorted(
            {node.feature for tree in self.trees for node in tree.values()}
        )
        leaves = [
            leaf for tree in self.trees for leaf in _iter_leaves(tree, 0, {}, ordinals)
        ]
        used_features_df = (
            self.model.preprocessor.features()
            .where(F.col("ordinal").isin(ordinals))
            .select("ordinal", "feature")
        )
        predictor_names = [
            name if name in PREDICTORS else name.partition("_")[0]
            for _, name in sorted(used_features_df.collect())
        ]
        feature_to_predictor = dict(enumerate(map(PREDICTORS.index, predictor_names)))
        n_numeric = len(self.model.preprocessor.scales)
        labels = getattr(self.model, "labels", None)
        used_numeric = [ordinal for ordinal in ordinals if ordinal < n_numeric]
        used_slots = np.array(ordinals[len(used_numeric) :]) - n_numeric

        @F.arrow_udf("array<double>")
        def shap_udf(numeric_values: pa.Array, slots: pa.Array) -> pa.Array:
            one_hot = (used_slots[:, None, None] == arrow_to_matrix(slots)).any(axis=1)
            return matrix_to_arrow(
                np.vstack(
                    _compute_shapley_values(
                        leaves,
                        [*arrow_to_matrix(numeric_values)[used_numeric], *one_hot],
                        feature_to_predictor,
                    )
                )
            )

        base_values = sum(leaf.value * leaf.share.prod() for leaf in leaves).tolist()
        values = F.col("values")
        output_index = F.col("index")
        records = [
            {
                "predictor": F.lit(name),
                "contribution": values[output_index + i * len(base_values)],
            }
            for i, name in enumerate(PREDICTORS, start=1)
        ]
        label_cols = [F.lit(labels)[output_index].alias("label")] if labels else []
        encoded_df = self.model.preprocessor.encode(spread(df))
        return (
            materialize(
                encoded_df.select("id", shap_udf("numbers", "slots").alias("values"))
            )
            .select("*", F.posexplode(F.lit(base_values)).alias("index", "base_value"))
            .select(
                "id",
                *label_cols,
                explode_records(records),
                "base_value",
                values[output_index].alias("prediction"),
            )
        )


def _compute_shapley_values(
    leaves: Sequence[Leaf],
    feature_values: Sequence[np.ndarray],
    feature_to_predictor: Mapping[int, int],
) -> np.ndarray:
    """Return stacked (output, row) matrices: the prediction, followed by each predictor's contribution."""
    n_rows = len(feature_values[0])
    n_outputs = len(leaves[0].value)
    n_sums = 1 + len(PREDICTORS)
    sums = np.zeros((n_sums, n_outputs, n_rows))
    effects = np.empty((n_sums, _LEAVES_PER_MATMUL, n_rows))
    pending: list[list[np.ndarray]] = [[] for _ in range(n_sums)]

    @lru_cache(_CONDITION_CACHE_SIZE)
    def evaluate_condition(feature: int, low: float, high: float) -> np.ndarray:
        return (
            (feature_values[feature] > low) & (feature_values[feature] <= high)
        ).view(np.uint8)

    @cache
    def get_quadrature(n_features: int) -> tuple[np.ndarray, np.ndarray]:
        points, weights = np.polynomial.legendre.leggauss(
            max(1, math.ceil(n_features / 2))
        )
        return (points[:, None, None] + 1) / 2, weights[:, None, None] / 2

    def flush(i: int) -> None:
        sums[i] += (
            np.reshape(pending[i], (-1, n_outputs)).T @ effects[i, : len(pending[i])]
        )
        pending[i].clear()

    for value, features, low, high, share in leaves:
        in_range, pattern_ids = _find_condition_patterns(
            [*map(evaluate_condition, features.tolist(), low.flat, high.flat)], n_rows
        )
        points, weights = get_quadrature(len(features))
        factors = share + points * (in_range - share)
        feature_effects = (in_range - share) * (
            weights * factors.prod(axis=1, keepdims=True) / factors
        ).sum(axis=0)
        lookup_tables = {0: in_range.all(axis=0).astype(float)}
        for feature, table in zip(features.tolist(), feature_effects, strict=True):
            lookup_tables[1 + feature_to_predictor[feature]] = (
                lookup_tables.get(1 + feature_to_predictor[feature], 0) + table
            )
        for i, table in lookup_tables.items():
            table.take(pattern_ids, out=effects[i, len(pending[i])], mode="clip")
            pending[i].append(value)
            if len(pending[i]) == _LEAVES_PER_MATMUL:
                flush(i)
    for i in range(n_sums):
        flush(i)
    return sums


def _find_condition_patterns(
    conditions: Sequence[np.ndarray], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (condition, pattern) matrix and each row's pattern index. There are at most `n_rows` patterns."""
    n_patterns = 2 ** len(conditions)
    if n_patterns > n_rows:
        return np.array(conditions), np.arange(n_rows)
    pattern_ids = np.zeros(n_rows, np.min_scalar_type(n_patterns - 1))
    for is_met in reversed(conditions):
        pattern_ids += pattern_ids
        pattern_ids += is_met
    return np.arange(n_patterns) >> np.arange(len(conditions))[
        :, None
    ] & 1, pattern_ids.astype(int)


def _iter_leaves(
    tree: Mapping[int, Node],
    index: int,
    path: Mapping[int, tuple[float, float, float]],
    ordinals: Sequence[int],
) -> Iterator[Leaf]:
    node = tree[index]
    if not node.children:
        ranges = np.array(list(path.values())).reshape(-1, 3).T[:, :, None]
        yield Leaf(
            np.atleast_1d(node.value), np.searchsorted(ordinals, list(path)), *ranges
        )
        return
    low, high, share = path.get(node.feature, (-math.inf, math.inf, 1.0))
    child_bounds = (low, min(high, node.threshold)), (max(low, node.threshold), high)
    for child, bounds in zip(node.children, child_bounds, strict=True):
        child_path = {
            **path,
            node.feature: (*bounds, share * tree[child].weight / node.weight),
        }
        yield from _iter_leaves(tree, child, child_path, ordinals)


def _extract_boosted_trees(predictor: BoostedPredictor) -> Iterator[dict[int, Node]]:
    unit_vectors = (
        np.eye(len(predictor.start)) if len(predictor.start) > 1 else np.ones(1)
    )
    yield {0: Node(1.0, predictor.start @ unit_vectors)}
    for unit_vector, tree in (
        pair
        for trees in predictor.rounds
        for pair in zip(unit_vectors, trees, strict=True)
    ):
        weights, sums = tree.node_totals(tree.weights), tree.node_totals(
            tree.weights * tree.values
        )
        nodes = {
            i: Node(weight, unit_vector * sums[i] / weight)
            for i, weight in enumerate(weights)
            if weight > 0
        }
        for index, condition in tree.conditions(predictor.bins).items():
            nodes[index] = Node(
                weights[index], 0.0, *condition, children=(2 * index + 1, 2 * index + 2)
            )
        yield nodes


def _extract_forest_trees(predictor: ForestPredictor) -> list[dict[int, Node]]:
    model = predictor.model
    values = (
        model.value if predictor.classifies else model.value[:, 0]
    ) / model.n_trees
    nodes = np.column_stack(
        [
            np.concatenate(model.levels),
            *model.bins.splits(model.split)[:2],
            model.left_child,
        ]
    )
    trees: list[dict[int, Node]] = [{} for _ in range(model.n_trees)]
    for index, (tree_index, split_feature, split, left_child) in enumerate(
        nodes.tolist()
    ):
        split_fields = (
            ()
            if split == LEAF
            else (
                *model.bins.condition(split_feature, split),
                (left_child, left_child + 1),
            )
        )
        trees[tree_index][0 if index == tree_index else index] = Node(
            model.weight[index], values[index], *split_fields
        )
    return trees

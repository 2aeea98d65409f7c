"""Multinomial logistic regression using Newton's method, with the gradient and Hessian aggregated in Spark.

One-hot encoded locations make the problem so ill-conditioned that MLlib's L-BFGS needs about a
thousand passes, and more as the data grows. The Hessian is a sum over pairs of each row's few
non-zero features, which tasks accumulate batch by batch. Using it, about a dozen passes reach the optimum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import array_sum, typed_literal, total
from lintel.functions.vectors import sparse_vector
from lintel.models.linear_algebra import conjugate_gradients
from lintel.models.preprocessing import join_slot_weights
from lintel.models.training_set import TrainingSet
from lintel.sources.workspace import materialize

# The Hessian grows quadratically with the number of features and of classes. Larger models fall
# back to MLlib, which reaches the same optimum on the same rows.
MAX_NEWTON_WIDTH = 2_048
MAX_NEWTON_CLASSES = 12
MAX_PASSES = 100

_BATCHES_PER_SUM = 10


@dataclass(frozen=True)
class SoftmaxPredictor:
    """A softmax model. Each class has an intercept, then one weight per feature; the first `n_numbers` are numeric."""

    weights: list[list[float]]
    n_numbers: int

    def apply(self, encoded: DataFrame) -> DataFrame:
        """Add the class probabilities as an `output` column."""
        dense, sparse = np.hsplit(np.array(self.weights), [1 + self.n_numbers])
        joined_df, slot_weights = join_slot_weights(encoded, sparse)
        values = F.array_prepend("numbers", 1.0)

        def compute_logit(coefs: Column, index: Column) -> Column:
            return array_sum(F.zip_with(coefs, values, lambda a, b: a * b)) + total(
                w[index] for w in slot_weights
            )

        return (
            joined_df.withColumn(
                "_scores",
                F.transform(
                    typed_literal(dense.tolist(), "array<array<double>>"), compute_logit
                ),
            )
            .withColumn(
                "_odds",
                F.transform(
                    "_scores", lambda logit: F.exp(logit - F.array_max("_scores"))
                ),
            )
            .select(
                *encoded.columns,
                F.transform("_odds", lambda odds: odds / array_sum("_odds")).alias(
                    "output"
                ),
            )
        )

    def importances(self, width: int) -> list[float]:
        """Return each feature's mean absolute weight across the classes."""
        return np.abs(self.weights).mean(axis=0)[1:].tolist()

    def save(self, folder: str) -> dict[str, Any]:
        """Return the model metadata. The weights are small enough to store inline, so no files are written."""
        return {"kind": "softmax", **vars(self)}


class _Derivatives(NamedTuple):
    """The log loss, its (term, class) gradient, and a class-by-class Hessian block for each pair of terms."""

    loss: float
    gradient: np.ndarray
    first: np.ndarray
    second: np.ndarray
    blocks: np.ndarray


@dataclass(frozen=True)
class Logistic:
    """Minimizes the summed log loss plus `penalty` / 2 times the squared weights. Intercepts are not regularized."""

    name: ClassVar[str] = "LogisticRegression"
    penalty: float = 1.0

    def fit(self, data: TrainingSet) -> SoftmaxPredictor:
        """Fit a classifier, using Newton's method for small models and L-BFGS otherwise."""
        use_newton = (
            data.preprocessor.width <= MAX_NEWTON_WIDTH
            and data.n_classes <= MAX_NEWTON_CLASSES
        )
        weights = self._by_newton(data) if use_newton else self._by_lbfgs(data)
        return SoftmaxPredictor(weights.T.tolist(), len(data.preprocessor.scales))

    def _by_newton(self, data: TrainingSet) -> np.ndarray:
        preprocessor = data.preprocessor
        examples_df = materialize(_prepare_examples(data, rows_per_task=4_000))
        penalties = np.array([0.0] + [self.penalty] * preprocessor.width)[:, None]
        weights = step = np.zeros((1 + preprocessor.width, data.n_classes))
        best_objective = math.inf
        for _ in range(MAX_PASSES):
            candidate = weights + step
            derivatives = _compute_derivatives(
                examples_df, candidate, 1 + len(preprocessor.scales)
            )
            objective = derivatives.loss + np.sum(penalties * candidate**2) / 2
            if objective > best_objective * (1 + 1e-12):
                step = step / 2
                continue
            weights = candidate
            best_objective = objective
            gradient = derivatives.gradient + penalties * candidate
            step = _newton_step(derivatives, penalties, gradient)
            if -np.sum(gradient * step) < max(1e-5, 1e-12 * objective):
                return weights + step
        raise ArithmeticError(
            f"The logistic model did not converge in {MAX_PASSES} passes"
        )

    def _by_lbfgs(self, data: TrainingSet) -> np.ndarray:
        """Minimize the same objective with MLlib. It averages the loss, so the penalty is divided by the row count."""
        features = sparse_vector(
            data.preprocessor.width, F.col("ordinals"), F.col("values")
        )
        model = LogisticRegression(
            labelCol="target",
            family="multinomial",
            regParam=self.penalty / data.n_rows,
            standardization=False,
            maxIter=10_000,
            tol=1e-10,
        ).fit(
            materialize(
                _prepare_examples(data, rows_per_task=15_000).select(
                    "target", features.alias("features")
                )
            )
        )
        return np.vstack(
            [model.interceptVector.toArray(), model.coefficientMatrix.toArray().T]
        )


def _prepare_examples(data: TrainingSet, rows_per_task: int) -> DataFrame:
    """Build the input for both solvers: `target`, and sparse features as ascending `ordinals` and their `values`."""
    default_weights = "map_from_arrays(array_compact(slots), array_repeat(1D, size(array_compact(slots))))"
    entries = F.sort_array(
        F.map_entries(
            "slot_weights"
            if "slot_weights" in data.rows.columns
            else F.expr(default_weights)
        )
    )
    return data.laid_out(
        ["target", "numbers", entries.alias("entries")], rows_per_task
    ).selectExpr(
        "target",
        "transform(numbers, (_, index) -> index) || transform(entries.key, slot -> slot + size(numbers)) AS ordinals",
        "numbers || entries.value AS values",
    )


def _compute_batch_sums(
    batch: pa.RecordBatch, weights: np.ndarray, n_dense: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return term pairs, encoded as first * n_terms + second, and their sums over a batch. Term 0 is the intercept."""
    # Pad shorter rows with the last term and a value of 0.
    lengths = batch["values"].value_lengths().to_numpy()
    present = np.arange(lengths.max()) < lengths[:, None]
    terms = np.full(present.shape, len(weights) - 1)
    values = np.zeros(present.shape)
    terms[present], values[present] = (
        batch["ordinals"].flatten().to_numpy() + 1,
        batch["values"].flatten().to_numpy(),
    )
    terms = np.insert(terms, 0, 0, axis=1)
    values = np.insert(values, 0, 1, axis=1)

    logits = np.einsum("nt,ntk->nk", values, weights[terms])
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    probs = np.exp(log_probs)
    one_hot = batch["target"].to_numpy()[:, None] == np.arange(weights.shape[1])
    a, b = np.triu_indices(weights.shape[1])
    row_stats = np.column_stack(
        [-log_probs[one_hot], probs - one_hot, probs[:, a] * ((a == b) - probs[:, b])]
    )

    a, b = np.triu_indices(n_dense)
    pairs = [a * len(weights) + b]
    sums = [(values[:, a] * values[:, b]).T @ row_stats]
    for second in range(n_dense, terms.shape[1]):
        # One matrix product gives a slot's sums with the intercept, with all numeric features and with itself.
        order, starts = _sort_and_group(terms[:, second])
        slots = terms[order[starts], second]
        factors = values[:, [*range(n_dense), second]] * values[:, [second]]
        first_terms = np.column_stack(
            [np.tile(np.arange(n_dense), (len(slots), 1)), slots]
        )
        groups = zip(
            np.split(factors[order], starts[1:]),
            np.split(row_stats[order], starts[1:]),
            strict=True,
        )
        pairs.append((first_terms * len(weights) + slots[:, None]).ravel())
        sums += [group_factors.T @ group_stats for group_factors, group_stats in groups]
        for first in range(n_dense, second):
            pair = terms[:, first] * len(weights) + terms[:, second]
            order, starts = _sort_and_group(pair)
            weighted = row_stats[order]
            weighted *= (values[:, first] * values[:, second])[order, None]
            pairs.append(pair[order[starts]])
            sums.append(np.add.reduceat(weighted, starts))
    return np.concatenate(pairs), np.concatenate(sums)


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the start offset of each group of equal keys in that order."""
    order = np.argsort(keys, kind="stable")
    return order, np.flatnonzero(np.diff(keys[order], prepend=-1))


def _compute_derivatives(
    examples_df: DataFrame, weights: np.ndarray, n_dense: int
) -> _Derivatives:
    """Compute the loss, gradient and Hessian in one pass.

    The (intercept, term) pair holds the term's gradient, and the (intercept, intercept) pair holds the loss.
    """
    n_classes = weights.shape[1]
    upper = np.triu_indices(n_classes)
    sum_cols = [f"sum_{index}" for index in range(1 + n_classes + len(upper[0]))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Batches mostly contain the same pairs, so pre-aggregate several of them within the task.
        for partials in batched(
            (_compute_batch_sums(batch, weights, n_dense) for batch in batches),
            _BATCHES_PER_SUM,
        ):
            pairs, sums = map(np.concatenate, zip(*partials, strict=True))
            pairs, inverse = np.unique_inverse(pairs)
            totals = [np.bincount(inverse, values) for values in sums.T]
            yield pa.record_batch(
                [*np.divmod(pairs, len(weights)), *totals],
                ["first", "second", *sum_cols],
            )

    table = (
        examples_df.mapInArrow(
            aggregate_partition,
            ", ".join(
                [
                    "first bigint",
                    "second bigint",
                    *[f"{name} double" for name in sum_cols],
                ]
            ),
        )
        .groupBy("first", "second")
        .sum(*sum_cols)
        .toArrow()
        .sort_by([("first", "ascending"), ("second", "ascending")])
    )
    first, second, loss, *sums = (values.to_numpy() for values in table.columns)
    gradient = np.zeros_like(weights)
    blocks = np.zeros((len(first), n_classes, n_classes))
    gradient[second[first == 0]] = np.column_stack(sums[:n_classes])[first == 0]
    blocks[:, *upper] = blocks[:, *upper[::-1]] = np.column_stack(sums[n_classes:])
    return _Derivatives(loss[0], gradient, first, second, blocks)


def _newton_step(
    derivatives: _Derivatives, penalties: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve Hessian @ step = -gradient by conjugate gradients with a block-diagonal (block Jacobi) preconditioner."""
    is_diagonal = derivatives.first == derivatives.second
    diagonal = np.tile(
        penalties.max() * np.eye(gradient.shape[1]), (len(gradient), 1, 1)
    )
    diagonal[derivatives.first[is_diagonal]] += derivatives.blocks[is_diagonal]
    inverse = np.linalg.inv(diagonal)
    # Every block is applied in both directions, so halve the diagonal blocks to avoid counting them twice.
    blocks = derivatives.blocks * np.where(is_diagonal, 0.5, 1.0)[:, None, None]

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        result = penalties * vector
        for dest, source in (
            (derivatives.first, derivatives.second),
            (derivatives.second, derivatives.first),
        ):
            np.add.at(result, dest, np.einsum("nab,nb->na", blocks, vector[source]))
        return result

    return conjugate_gradients(
        apply_hessian,
        lambda residual: np.einsum("nab,nb->na", inverse, residual),
        -gradient,
        1e-3,
    )

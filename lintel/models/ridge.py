"""Ridge regression from sufficient statistics aggregated in Spark.

The solution depends on the data only through sums of products (the Gram matrix), which are sparse
with one-hot encoded locations. The sums are additive, so one aggregation supports any number of fits
on subsets of the rows. A learning curve or bootstrap would otherwise scan the data once per fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import typed_literal, total
from lintel.functions.vectors import matrix_to_arrow, arrow_to_matrix
from lintel.models.linear_algebra import conjugate_gradients
from lintel.models.preprocessing import Preprocessor, join_slot_weights
from lintel.models.training_set import TrainingSet
from lintel.operators.sizing import spread

# Takes a DataFrame, location columns and SQL expressions; returns the expressions' `sums` by `fit` and `slots`.
SumAggregator = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


@dataclass(frozen=True)
class LinearPredictor:
    """A linear model with an intercept, one weight per numeric feature and one weight per one-hot slot."""

    intercept: float
    number_weights: list[float]
    slot_weights: list[float]

    def apply(self, encoded: DataFrame) -> DataFrame:
        """Add the `output` column."""
        return with_linear_output(encoded, [self], F.lit(0))

    def importances(self, width: int) -> list[float]:
        """Return the absolute weight of each feature."""
        return [abs(weight) for weight in self.number_weights + self.slot_weights]

    def save(self, folder: str) -> dict[str, Any]:
        """Return the weights as JSON metadata. They are small enough that no separate files are needed."""
        return {"kind": "linear", **vars(self)}


@dataclass(frozen=True)
class Ridge:
    """Least squares with L2 regularisation of strength `penalty`. The intercept is not penalised."""

    name: ClassVar[str] = "Ridge"
    penalty: float = 1.0

    def fit(self, data: TrainingSet) -> LinearPredictor:
        """Fit on the full training set."""
        rows = data.rows.withColumns({"part": F.lit(0), "weight": F.lit(1.0)})
        return self.fit_many(rows, data.preprocessor, [[0]])[0]

    def fit_many(
        self, rows: DataFrame, preprocessor: Preprocessor, fits: Sequence[Sequence[int]]
    ) -> list[LinearPredictor]:
        """Fit one model per list in `fits`, on the encoded rows whose `part` is in that list, weighted by `weight`."""
        return self._solve(
            rows, preprocessor, len(fits), partial(_aggregate_by_subset, fits=fits)
        )

    def fit_resamples(
        self, data: TrainingSet, n_resamples: int
    ) -> list[LinearPredictor]:
        """Fit one model per resample. The `copies` array column holds each row's count in each resample."""
        return self._solve(
            data.rows, data.preprocessor, n_resamples, _aggregate_by_batch
        )

    def _solve(
        self,
        rows: DataFrame,
        preprocessor: Preprocessor,
        n_fits: int,
        aggregate: SumAggregator,
    ) -> list[LinearPredictor]:
        """Solve the sparse normal equations of each fit in a separate task."""
        terms = [
            "target",
            "1D",
            *[f"numbers[{index}]" for index in range(len(preprocessor.scales))],
        ]
        term_pairs = np.tril_indices(len(terms))
        slot_exprs = {
            location_col: F.col("slots")[index]
            for index, location_col in enumerate(preprocessor.places)
        }
        product_sums_df = aggregate(
            rows,
            [],
            [f"{terms[i]} * {terms[j]}" for i, j in zip(*term_pairs, strict=True)],
        )
        location_sums_df = aggregate(
            rows.withColumns(slot_exprs), preprocessor.places, terms
        )
        penalty = self.penalty
        gram_size = 2 + preprocessor.width

        def solve_group(
            key: tuple[pa.Scalar], product_sums: pa.Table, location_sums: pa.Table
        ) -> pa.Table:
            # Gram matrix row and column order: target, intercept, numeric features, one-hot slots.
            slots = arrow_to_matrix(location_sums["slots"]) + len(terms)
            sums = arrow_to_matrix(location_sums["sums"])
            entries = [(*term_pairs, arrow_to_matrix(product_sums["sums"])[:, 0])]
            for location_idx, slot in enumerate(slots):
                unique, inverse = np.unique_inverse(slot)
                entries += [
                    (
                        unique,
                        np.full_like(unique, term),
                        np.bincount(inverse, sums[term]),
                    )
                    for term in range(len(terms))
                ]
                entries += [
                    (slot, other_slot, sums[1])
                    for other_slot in slots[: location_idx + 1]
                ]
            solution = _solve_gram(
                *map(np.concatenate, zip(*entries, strict=True)), gram_size, penalty
            )
            return pa.table({"fit": list(key), "solution": [solution]})

        grouped = [
            (df if n_fits == 1 else spread(df, "fit")).groupBy("fit")
            for df in (product_sums_df, location_sums_df)
        ]
        coefs_by_fit = dict(
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(solve_group, "fit int, solution array<double>")
            .collect()
        )
        if len(coefs_by_fit) < n_fits:
            raise ValueError("Cannot fit a model on no rows")
        solutions = (coefs_by_fit[index] for index in range(n_fits))
        slot_offset = 1 + len(preprocessor.scales)
        return [
            LinearPredictor(coefs[0], coefs[1:slot_offset], coefs[slot_offset:])
            for coefs in solutions
        ]


def with_linear_output(
    encoded: DataFrame, predictors: Sequence[LinearPredictor], model_idx: Column
) -> DataFrame:
    """Add the `output` column, scoring each row with the predictor at index `model_idx`."""
    coefs = typed_literal(
        [[model.intercept, *model.number_weights] for model in predictors],
        "array<array<double>>",
    )[model_idx]
    numeric_sum = total(
        coefs[index + 1] * F.col("numbers")[index]
        for index in range(len(predictors[0].number_weights))
    )
    joined_df, location_weights = join_slot_weights(
        encoded, np.array([model.slot_weights for model in predictors])
    )
    output = (
        coefs[0]
        + numeric_sum
        + total(weights[model_idx] for weights in location_weights)
    )
    return joined_df.select(*encoded.columns, output.alias("output"))


def _solve_gram(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, size: int, penalty: float
) -> np.ndarray:
    """Solve for the intercept and weights, given the Gram matrix's lower triangle in COO format (duplicates are summed)."""
    values = np.where(rows == columns, values / 2, values)
    rows, columns, values = (
        np.append(rows, columns),
        np.append(columns, rows),
        np.tile(values, 2),
    )
    penalties = np.append(0.0, np.full(size - 2, penalty))

    def sum_rows(factors: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * factors, size)[1:]

    def matvec(weights: np.ndarray) -> np.ndarray:
        return sum_rows(np.append(0.0, weights)[columns]) + penalties * weights

    diagonal = sum_rows(rows == columns) + penalties
    diagonal[diagonal == 0] = 1
    return conjugate_gradients(
        matvec, lambda residual: residual / diagonal, sum_rows(columns == 0), 1e-14
    )


def _aggregate_by_batch(
    rows: DataFrame, places: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """A `SumAggregator` weighted by `copies`. Each Arrow batch is pre-aggregated to avoid duplicating rows per fit."""

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slots, group_ids, counts = np.unique(
                arrow_to_matrix(batch["slots"]),
                axis=1,
                return_inverse=True,
                return_counts=True,
            )
            sorted_batch = batch.take(np.argsort(group_ids.ravel(), kind="stable"))
            group_keys = matrix_to_arrow(slots)
            values = arrow_to_matrix(sorted_batch["terms"])
            offsets = counts.cumsum() - counts
            for fit, weights in enumerate(arrow_to_matrix(sorted_batch["copies"])):
                sums = matrix_to_arrow(
                    np.add.reduceat(values * weights, offsets, axis=1)
                )
                yield pa.record_batch(
                    {
                        "fit": np.full(len(group_keys), fit, np.int32),
                        "slots": group_keys,
                        "sums": sums,
                    }
                )

    slots = F.array(*places).cast("array<int>").alias("slots")
    return (
        rows.select("copies", slots, F.expr(f"array({', '.join(terms)}) AS terms"))
        .mapInArrow(sum_batches, "fit int, slots array<int>, sums array<double>")
        .groupBy("fit", "slots")
        .agg(
            F.expr(
                f"array({', '.join(f'sum(sums[{index}])' for index in range(len(terms)))}) AS sums"
            )
        )
    )


def _aggregate_by_subset(
    rows: DataFrame,
    places: Sequence[str],
    terms: Sequence[str],
    fits: Sequence[Sequence[int]],
) -> DataFrame:
    """A `SumAggregator` over each fit's `part` subsets. A subset shared by several fits is aggregated only once."""
    sum_cols = [f"sum_{index}" for index in range(len(terms))]
    part_sums_df = rows.groupBy("part", *places).agg(
        *[
            F.expr(f"sum(weight * {term}) AS {name}")
            for term, name in zip(terms, sum_cols, strict=True)
        ]
    )
    n_parts = 1 + max(part for parts in fits for part in parts)
    fits_by_part = [
        [fit for fit, parts in enumerate(fits) if part in parts]
        for part in range(n_parts)
    ]
    return (
        part_sums_df.withColumn(
            "fit",
            F.explode(
                F.get(typed_literal(fits_by_part, "array<array<int>>"), F.col("part"))
            ),
        )
        .groupBy("fit", F.array(*places).cast("array<int>").alias("slots"))
        .agg(F.expr(f"array({', '.join(f'sum({name})' for name in sum_cols)}) AS sums"))
    )

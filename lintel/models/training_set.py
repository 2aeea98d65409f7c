"""The training set container and the learner and predictor interfaces."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame

from lintel.models.preprocessing import Preprocessor

MAX_ROWS_PER_TASK = 500_000
SMALL_DATA_NUM_TASKS = 8


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Encoded rows with an `id` and a `target`, which is a numeric value or a class index below `n_classes`.

    Rows interpolated between locations also have `slot_weights`, a map from slot to fractional weight.
    """

    preprocessor: Preprocessor
    rows: DataFrame
    n_rows: int
    n_classes: int = 0

    def where(self, condition: Column) -> TrainingSet:
        """Filter the rows by `condition`, keeping the same encoding."""
        filtered_df = self.rows.where(condition)
        return replace(self, rows=filtered_df, n_rows=filtered_df.count())

    def laid_out(
        self, columns: Sequence[Column | str], rows_per_task: int
    ) -> DataFrame:
        """Select `id` and `columns`, deterministically partitioned and sorted by `id`.

        Fixed partitioning and ordering make seeded results reproducible on any cluster. Learners
        run hundreds of short jobs, so small datasets use few partitions.
        """
        n_partitions = max(
            min(SMALL_DATA_NUM_TASKS, self.n_rows // rows_per_task),
            get_min_task_count(self.n_rows),
        )
        return (
            self.rows.select("id", *columns)
            .repartition(n_partitions, "id")
            .sortWithinPartitions("id")
        )


def get_min_task_count(n_rows: int) -> int:
    """Return the minimum number of tasks needed for `n_rows` rows at `MAX_ROWS_PER_TASK` each."""
    return max(1, math.ceil(n_rows / MAX_ROWS_PER_TASK))


class Predictor(Protocol):
    """A fitted model that scores encoded rows."""

    def apply(self, encoded: DataFrame) -> DataFrame:
        """Add the `output` column: a numeric prediction, or an array of class probabilities for a classifier."""

    def importances(self, width: int) -> list[float]:
        """Return the importance of each of the `width` features."""

    def save(self, folder: str) -> dict[str, Any]:
        """Write artifacts too large for JSON to a new directory, and return the remaining metadata."""


class Learner(Protocol):
    """A training algorithm and its hyperparameters."""

    name: str

    def fit(self, data: TrainingSet) -> Predictor:
        """Fit a predictor on the training set."""

"""Batch training and scoring of multiple models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.models.boosting import Boosting, fit_boosted_models
from lintel.models.deep_forest import (
    DeepForest,
    DeepForestPredictor,
    TreeTable,
    fit_nested,
)
from lintel.models.training_set import Learner, Predictor, TrainingSet
from lintel.operators.sizing import run_concurrently

# Processing up to this many (row, learner) pairs is cheaper than launching a Spark job.
MAX_SPECULATIVE_WORK = 500_000

FitJob = tuple[Learner, TrainingSet]


def fit_on_folds(
    learners: Sequence[Learner], folds: Sequence[TrainingSet], full_data: TrainingSet
) -> dict[FitJob, Predictor]:
    """Fit every learner on every fold. Boosting learners share passes, and the others run concurrently.

    When the extra cost is small, boosting learners are also fitted speculatively on `full_data` in
    the same passes, which avoids repeating those passes to refit the selected model.
    """
    boosting_learners = [
        learner for learner in learners if isinstance(learner, Boosting)
    ]
    should_fit_full_data = (
        len(boosting_learners) == 1
        or len(boosting_learners) * full_data.n_rows <= MAX_SPECULATIVE_WORK
    )
    speculative_jobs = product(
        boosting_learners, [full_data] if should_fit_full_data else []
    )
    return fit_all([*product(learners, folds), *speculative_jobs])


def fit_all(jobs: Sequence[FitJob]) -> dict[FitJob, Predictor]:
    """Fit all jobs concurrently, batching boosting jobs into shared passes and deep forests onto shared trees."""
    batches: dict[Hashable, list[FitJob]] = defaultdict(list)
    for job in jobs:
        batches[_get_batch_key(job)].append(job)

    def fit_batch(batch: list[FitJob]) -> dict[FitJob, Predictor]:
        learner, data = batch[0]
        if isinstance(learner, Boosting):
            return dict(zip(batch, fit_boosted_models(batch), strict=True))
        if isinstance(learner, DeepForest):
            return dict(
                zip(
                    batch,
                    fit_nested([forest for forest, _ in batch], data),
                    strict=True,
                )
            )
        return {batch[0]: learner.fit(data)}

    # Boosting runs by far the most Spark jobs, so it starts first.
    sorted_batches = sorted(
        batches.values(), key=lambda batch: not isinstance(batch[0][0], Boosting)
    )
    results = run_concurrently(jobs[0][1].rows.sparkSession, fit_batch, sorted_batches)
    return {job: predictor for result in results for job, predictor in result.items()}


def with_outputs(encoded_df: DataFrame, predictors: Sequence[Predictor]) -> DataFrame:
    """Add `outputs`, an array of every predictor's output. Trees shared between forests are traversed only once."""
    output_cols = [f"_output_{index}" for index in range(len(predictors))]
    forests_by_table: dict[TreeTable, dict[str, DeepForest]] = defaultdict(dict)
    for predictor, output_col in zip(predictors, output_cols, strict=True):
        if isinstance(predictor, DeepForestPredictor):
            forests_by_table[predictor.trees][output_col] = predictor.forest
        else:
            encoded_df = predictor.apply(encoded_df).withColumnRenamed(
                "output", output_col
            )
    for tree_table, forests in forests_by_table.items():
        encoded_df = tree_table.with_outputs(encoded_df, forests)
    return encoded_df.withColumn("outputs", F.array(*output_cols)).drop(*output_cols)


def predict_long_format(
    encoded_df: DataFrame, predictors: Sequence[Predictor], *columns: str
) -> DataFrame:
    """Return one row per input row and predictor, with `columns`, the predictor's index (`learner`) and its `output`."""
    # With a non-outer explode, Spark would add an empty-array filter that evaluates every predictor again.
    return with_outputs(encoded_df, predictors).select(
        *columns, F.posexplode_outer("outputs").alias("learner", "output")
    )


def _get_batch_key(job: FitJob) -> Hashable:
    learner, data = job
    if isinstance(learner, DeepForest):
        return learner.max_features, learner.seed, data
    return Boosting if isinstance(learner, Boosting) else job

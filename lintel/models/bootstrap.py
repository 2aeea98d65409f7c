"""Bootstrap intervals computed by refitting a model on full-size resamples of its training set."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, StructField, StructType

from lintel.functions.randomness import SEED
from lintel.functions.vectors import matrix_to_arrow, arrow_to_matrix
from lintel.models.boosting import Boosting
from lintel.models.fitting import fit_all, with_outputs
from lintel.models.preprocessing import join_slot_weights
from lintel.models.ridge import LinearPredictor, Ridge
from lintel.models.training_set import Learner, Predictor, TrainingSet
from lintel.sources.workspace import materialize

N_RESAMPLES = 200


def with_resample_counts(
    df: DataFrame, n_resamples: int, seed: int = SEED
) -> DataFrame:
    """Add `copies`, an array of how many times the row occurs in each resample drawn with replacement.

    Rows are never shuffled. Each resample's draws are first allocated to partitions, and each task
    then allocates its quota to its batches and their rows, so the resample sizes are exact.
    """
    materialized_df = materialize(df.withColumn("_partition", F.spark_partition_id()))
    partition_sizes = dict(
        sorted(materialized_df.groupBy("_partition").count().collect())
    )
    n_rows = sum(partition_sizes.values())
    partition_draws = np.random.default_rng(seed).multinomial(
        n_rows, np.divide([*partition_sizes.values()], n_rows), n_resamples
    )
    quotas = dict(zip(partition_sizes, partition_draws.T, strict=True))

    def sample_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            batches, key=lambda batch: batch["_partition"][0].as_py()
        ):
            rng = np.random.default_rng([seed, partition_id + 1])
            remaining_rows = partition_sizes[partition_id]
            remaining_draws = quotas[partition_id]
            for batch in partition_batches:
                batch_size = batch.num_rows
                draws = rng.binomial(remaining_draws, batch_size / remaining_rows)
                remaining_rows = remaining_rows - batch_size
                remaining_draws = remaining_draws - draws
                resample_counts = [
                    np.bincount(
                        rng.integers(batch_size, size=n_draws), minlength=batch_size
                    )
                    for n_draws in draws
                ]
                yield batch.append_column(
                    "copies", matrix_to_arrow(np.array(resample_counts, dtype=np.int8))
                )

    schema = StructType(
        [*materialized_df.schema, StructField("copies", ArrayType(ByteType()))]
    )
    return materialized_df.mapInArrow(sample_counts, schema).drop("_partition")


def refit_on_resamples(
    learner: Learner,
    data: TrainingSet,
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> list[Predictor]:
    """Fit one predictor per resample, reusing the encoding. Ridge and boosting weight rows instead of duplicating them."""
    train_df = data.laid_out(["target", "numbers", "slots"], rows_per_task=1_000)
    weighted_df = with_resample_counts(train_df, n_resamples, seed)
    if isinstance(learner, Ridge | Boosting):
        return learner.fit_resamples(replace(data, rows=weighted_df), n_resamples)

    exploded_id_cols = (
        F.explode(F.array_repeat("id", F.col("copies")[index].cast("int")))
        for index in range(n_resamples)
    )
    resamples = [
        replace(data, rows=weighted_df.withColumn("id", id_col))
        for id_col in exploded_id_cols
    ]
    return list(fit_all([(learner, resample) for resample in resamples]).values())


def with_prediction_interval(
    encoded_df: DataFrame, predictors: Sequence[Predictor], confidence: float
) -> DataFrame:
    """Add `output_range`, the interpolated lower and upper percentiles of the predictors' outputs."""
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    if isinstance(predictors[0], LinearPredictor):
        return _with_linear_interval(encoded_df, predictors, quantiles)

    sorted_outputs = F.sort_array("outputs")
    bounds = []
    for position in np.multiply(quantiles, len(predictors) - 1).tolist():
        lower = sorted_outputs[math.floor(position)]
        upper = sorted_outputs[math.ceil(position)]
        bounds.append(lower + (upper - lower) * (position % 1))
    return (
        with_outputs(encoded_df, predictors)
        .withColumn("output_range", F.array(*bounds))
        .drop("outputs")
    )


def _with_linear_interval(
    encoded_df: DataFrame, predictors: Sequence[LinearPredictor], quantiles: list[float]
) -> DataFrame:
    """Add `output_range` for linear predictors, scoring each batch with a single matrix multiplication."""
    intercepts = np.array([predictor.intercept for predictor in predictors])
    numeric_weights = np.array([predictor.number_weights for predictor in predictors]).T
    joined_df, slot_weights = join_slot_weights(
        encoded_df, np.array([predictor.slot_weights for predictor in predictors])
    )

    @F.arrow_udf("array<double>")
    def interval_udf(
        numbers: pa.Array, city_weights: pa.Array, quarter_weights: pa.Array
    ) -> pa.Array:
        outputs = (
            intercepts
            + arrow_to_matrix(numbers).T @ numeric_weights
            + (arrow_to_matrix(city_weights) + arrow_to_matrix(quarter_weights)).T
        )
        return matrix_to_arrow(np.quantile(outputs, quantiles, axis=1))

    return joined_df.select(
        *encoded_df.columns,
        interval_udf("numbers", *slot_weights).alias("output_range"),
    )

"""Feature preprocessing (imputation, scaling and categorical indexing), fitted on training data only.

MLlib's Imputer uses an approximate median and its StandardScaler the sample standard deviation, and
together with StringIndexer they need three passes. This implementation is exact and needs only one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from lintel.columns import NUMERIC_PREDICTORS, LOCATION_COLUMNS
from lintel.functions.basics import typed_literal, explode_records
from lintel.functions.missing import finite_or_null
from lintel.functions.statistics import weighted_mean, weighted_sum_squared_deviations
from lintel.functions.vectors import matrix_to_arrow
from lintel.operators.features import indicator_name, with_interactions
from lintel.operators.ordered import (
    running_count,
    group_aggregate,
    quantile,
    with_window_aggregates,
    running_sum,
)
from lintel.operators.sizing import broadcast_if_small
from lintel.sources import files
from lintel.sources.tables import create_local_dataframe
from lintel.sources.workspace import materialize

# Columns added by `Preprocessor.encode`.
ENCODED_COLUMNS = ("numbers", "slots")

# Candidate split quantiles for tree models, denser in the upper tail where prices vary most.
BIN_QUANTILES = [*(step / 64 for step in range(1, 64)), 0.99, 0.995, 0.998]


class ScalingStats(NamedTuple):
    """Imputation and standardisation parameters for a numeric feature, with its count of observed values."""

    feature: str
    n_rows: int
    fill: float
    center: float
    spread: float

    def apply(self) -> Column:
        """Return the imputed and standardised feature column."""
        return (
            F.coalesce(finite_or_null(self.feature), F.lit(self.fill)) - self.center
        ) / self.spread


def get_available_predictors(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the supported numeric and categorical predictor columns present in the schema."""
    dtypes = {field.name: field.dataType for field in df.schema}
    numeric_cols = [
        name
        for name in NUMERIC_PREDICTORS
        if isinstance(dtypes.get(name), (NumericType, BooleanType))
    ]
    return numeric_cols, [
        name for name in LOCATION_COLUMNS if isinstance(dtypes.get(name), StringType)
    ]


def join_location_values(
    df: DataFrame,
    location_cols: Sequence[str],
    lookup_df: DataFrame,
    n_bytes: int,
    output_col: str,
) -> DataFrame:
    """Look up each location's indicator in a (feature, value) table and add the values as an array column."""
    value_cols = [f"_{location_col}_value" for location_col in location_cols]
    for location_col, value_col in zip(location_cols, value_cols, strict=True):
        values_df = broadcast_if_small(lookup_df.toDF("_indicator", value_col), n_bytes)
        df = df.join(
            values_df, indicator_name(location_col) == F.col("_indicator"), "left"
        ).drop("_indicator")
    return df.withColumn(
        output_col, F.array(*value_cols).cast(f"array<{lookup_df.dtypes[1][1]}>")
    ).drop(*value_cols)


def join_slot_weights(
    encoded: DataFrame, weights: np.ndarray
) -> tuple[DataFrame, list[Column]]:
    """Join a (model, slot) weight matrix to encoded rows.

    Also return, for each location column, an array of per-model weights (zeros for unseen categories).
    """
    weights_df = broadcast_if_small(
        matrix_to_dataframe(encoded.sparkSession, weights),
        weights.nbytes + 48 * weights.shape[1],
    )
    weight_cols = [f"_{location_col}_weights" for location_col in LOCATION_COLUMNS]
    for index, name in enumerate(weight_cols):
        encoded = encoded.join(
            weights_df.toDF("_slot", name),
            F.get("slots", index) == F.col("_slot"),
            "left",
        ).drop("_slot")
    return encoded, [
        F.coalesce(name, F.array_repeat(F.lit(0.0), len(weights)))
        for name in weight_cols
    ]


def matrix_to_dataframe(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert each matrix column to an (`index`, `values`) row. A literal would grow the query plan with the matrix."""
    columns = {
        "index": np.arange(matrix.shape[1], dtype=np.int32),
        "values": matrix_to_arrow(matrix.astype(float)),
    }
    return spark.createDataFrame(pa.table(columns))


@dataclass(frozen=True)
class Preprocessor:
    """Fitted feature encoder: scaled numeric features, then one one-hot slot per location seen in training.

    The location vocabulary stays in a DataFrame because its cardinality is unbounded.
    `place_sizes` holds the number of consecutive slots for each location column, and `cuts`
    holds the scaled quantiles of each numeric feature.
    """

    scales: list[ScalingStats]
    places: list[str]
    vocabulary: DataFrame
    vocabulary_bytes: int
    place_sizes: list[int]
    cuts: list[list[float]]
    n_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame) -> Preprocessor:
        """Compute medians, scaling statistics and the vocabulary. Predictors with no observed values are dropped."""
        train_df = with_interactions(train_df)
        numeric_cols, location_cols = get_available_predictors(train_df)
        if not numeric_cols and not location_cols:
            raise ValueError(
                f"None of the columns {train_df.columns} is an allowed predictor"
            )

        def make_record(
            part: str, value: Column, feature: Column | None = None
        ) -> dict[str, Column]:
            return {
                "part": F.lit(part),
                "value": value,
                "feature": F.lit(feature).cast("string"),
            }

        records = [make_record("rows", F.lit(0.0))]
        records += [make_record(name, finite_or_null(name)) for name in numeric_cols]
        records += [
            make_record("slots", F.lit(float(index)), indicator_name(name))
            for index, name in enumerate(location_cols)
        ]
        counts_df = (
            train_df.select(explode_records(records))
            .where(F.col("value").isNotNull())
            .groupBy("part", "value", "feature")
            .agg(F.count("*").alias("n"))
        )
        window_aggs = {
            "rank": running_sum("n"),
            "size": group_aggregate(F.sum, "n"),
            "nth": running_count(),
        }
        ranked_df = with_window_aggregates(
            counts_df, ["part"], ["value", "feature"], **window_aggs
        )
        is_bin_edge = F.exists(
            typed_literal(BIN_QUANTILES, "array<double>"),
            lambda fraction: F.ceil(fraction * F.col("size")).between(
                F.col("rank") - F.col("n") + 1, F.col("rank")
            ),
        )
        with_edges_df = ranked_df.withColumn("cut", F.when(is_bin_edge, F.col("value")))
        stats_df = with_edges_df.groupBy("part").agg(
            F.sum("n").alias("n"),
            quantile(0.5).alias("median"),
            weighted_mean("value", "n").alias("mean"),
            weighted_sum_squared_deviations("value", "n").alias("scatter"),
            F.collect_list("cut").alias("cuts"),
            F.array(
                *[
                    F.count_if(F.col("value") == index)
                    for index in range(len(LOCATION_COLUMNS))
                ]
            ).alias("place_sizes"),
            F.sum(F.octet_length("feature") + 16).alias("n_bytes"),
        )
        stats = {row.part: row for row in stats_df.collect()}
        if not stats:
            raise ValueError("The training set is empty")
        vocabulary_df = ranked_df.where("part = 'slots'").selectExpr(
            "feature", "int(nth - 1) AS slot", "n AS n_rows"
        )
        scales = [
            _compute_scaling_stats(stats[name], stats["rows"].n)
            for name in numeric_cols
            if name in stats
        ]
        return cls(
            scales=scales,
            places=location_cols,
            vocabulary=materialize(vocabulary_df),
            vocabulary_bytes=stats["slots"].n_bytes if location_cols else 0,
            place_sizes=(
                stats["slots"].place_sizes[: len(location_cols)]
                if location_cols
                else []
            ),
            cuts=[
                sorted(
                    (edge - scale.center) / scale.spread
                    for edge in stats[scale.feature].cuts
                )
                for scale in scales
            ],
            n_rows=stats["rows"].n,
        )

    @property
    def width(self) -> int:
        """The number of encoded features."""
        return len(self.scales) + sum(self.place_sizes)

    def features(self) -> DataFrame:
        """Return one row per feature with its zero-based `ordinal`, training count and scaling statistics."""
        numeric_df = create_local_dataframe(
            self.vocabulary.sparkSession,
            [
                (scale.feature, ordinal, *scale[1:])
                for ordinal, scale in enumerate(self.scales)
            ],
            "feature string, ordinal int, n_rows bigint, fill double, center double, spread double",
        )
        slots_df = self.vocabulary.select(
            "feature", (F.col("slot") + len(self.scales)).alias("ordinal"), "n_rows"
        )
        return numeric_df.unionByName(slots_df, allowMissingColumns=True)

    def with_numbers(self, df: DataFrame) -> DataFrame:
        """Add `numbers`, the array of imputed and scaled numeric features."""
        scaled_features = F.array(*[scale.apply() for scale in self.scales]).cast(
            "array<double>"
        )
        return with_interactions(df).select(
            *df.columns, scaled_features.alias("numbers")
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the scaled `numbers` and `slots`, the vocabulary index of each location (null if unseen)."""
        lookup_df = self.vocabulary.select("feature", "slot")
        return join_location_values(
            self.with_numbers(df),
            self.places,
            lookup_df,
            self.vocabulary_bytes,
            "slots",
        )

    def save(self, folder: str) -> None:
        """Write the fitted parameters and the ordered feature names to a new directory."""
        settings = {
            name: value for name, value in vars(self).items() if name != "vocabulary"
        }
        files.write_json(
            self.vocabulary.sparkSession, f"{folder}/preprocessor.json", settings
        )
        self.features().write.parquet(f"{folder}/features")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        """Load a preprocessor written by `save`."""
        settings = files.read_json(spark, f"{folder}/preprocessor.json")
        scales = [ScalingStats(*values) for values in settings.pop("scales")]
        features_df = spark.read.schema(
            "feature string, ordinal int, n_rows bigint"
        ).parquet(f"{folder}/features")
        slots_df = features_df.select(
            "feature", (F.col("ordinal") - len(scales)).alias("slot"), "n_rows"
        )
        return cls(scales=scales, vocabulary=slots_df.where("slot >= 0"), **settings)


def _compute_scaling_stats(stats: Row, n_rows: int) -> ScalingStats:
    """Compute the post-imputation mean and standard deviation by pooling observed values and imputed medians."""
    if stats.scatter == 0:
        return ScalingStats(stats.part, stats.n, stats.median, stats.median, 1.0)
    missing_fraction = 1 - stats.n / n_rows
    offset = stats.median - stats.mean
    variance = (stats.scatter + stats.n * missing_fraction * offset**2) / n_rows
    return ScalingStats(
        stats.part,
        stats.n,
        stats.median,
        stats.mean + missing_fraction * offset,
        variance**0.5,
    )

"""Price models: trained models, and linear models stored as a coefficient table."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.columns import NUMERIC_PREDICTORS, LOCATION_COLUMNS, PRICE
from lintel.functions.basics import total
from lintel.models.bootstrap import with_prediction_interval
from lintel.models.preprocessing import (
    ENCODED_COLUMNS,
    Preprocessor,
    ScalingStats,
    matrix_to_dataframe,
    join_location_values,
)
from lintel.models.storage import load_model, save_model
from lintel.models.training_set import Learner, Predictor, TrainingSet
from lintel.operators.features import FeatureSpace, with_interactions
from lintel.operators.intervals import (
    DEFAULT_CONFIDENCE,
    validate_confidence,
    compute_conformal_radius,
    with_bounds,
    with_radius_bounds,
)


def price_target(log_target: bool = False) -> Column:
    """Return the regression target: the price, or ln(1 + price) if `log_target` is set."""
    return F.log1p(PRICE) if log_target else F.col(PRICE).cast("double")


def build_price_training_set(df: DataFrame, log_target: bool = False) -> TrainingSet:
    """Fit the preprocessor on cleaned listings and encode them. The input is scanned several times."""
    preprocessor = Preprocessor.fit(df)
    encoded = preprocessor.encode(df).withColumn("target", price_target(log_target))
    return TrainingSet(preprocessor, encoded, preprocessor.n_rows)


@dataclass(frozen=True)
class PriceModel:
    """A predictor and its preprocessor. Predictions are always on the price scale, even with a log target.

    Prediction intervals use the conformal `radius` if set, otherwise the bootstrap predictors in `resamples`.
    """

    name: str
    preprocessor: Preprocessor
    predictor: Predictor
    log_target: bool = False
    confidence: float = DEFAULT_CONFIDENCE
    radius: float | None = None
    resamples: list[Predictor] = field(default_factory=list)

    def __post_init__(self) -> None:
        validate_confidence(self.confidence)

    @classmethod
    def fit(
        cls, train_df: DataFrame, learner: Learner, log_target: bool = False
    ) -> PriceModel:
        """Train a price model on cleaned listings."""
        training_set = build_price_training_set(train_df, log_target)
        return cls(
            learner.name,
            training_set.preprocessor,
            learner.fit(training_set),
            log_target,
        )

    def calibrated(self, calibration_df: DataFrame) -> PriceModel:
        """Return a copy of the model with its conformal radius computed from held-out data."""
        radius_row = compute_conformal_radius(
            self.predict(calibration_df), confidence=self.confidence
        ).first()
        if radius_row is None:
            raise ValueError("Too few calibration rows for an interval")
        return replace(self, radius=radius_row.radius)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column."""
        return self.predict_encoded(self.preprocessor.encode(df)).drop(*ENCODED_COLUMNS)

    def predict_encoded(self, encoded: DataFrame) -> DataFrame:
        """Add the `prediction` column to rows already encoded by this model's preprocessor."""
        return (
            self.predictor.apply(encoded)
            .withColumn("prediction", self._as_price(F.col("output")))
            .drop("output")
        )

    def predict_with_interval(self, df: DataFrame) -> DataFrame:
        """Add the `prediction`, `lower_bound` and `upper_bound` columns."""
        if self.radius is not None:
            return with_radius_bounds(self.predict(df), F.lit(self.radius))
        if not self.resamples:
            raise ValueError(
                "The model has neither an interval radius nor refitted resamples"
            )
        predictions_df = self.predict_encoded(self.preprocessor.encode(df))
        intervals_df = with_prediction_interval(
            predictions_df, self.resamples, self.confidence
        )
        lower, upper = (
            self._as_price(F.col("output_range")[index]) for index in (0, 1)
        )
        return with_bounds(intervals_df, lower, upper).drop(
            *ENCODED_COLUMNS, "output_range"
        )

    def feature_space(self) -> FeatureSpace:
        """Return the features to monitor for drift."""
        encoder = self.preprocessor
        return FeatureSpace(
            {scale.feature: scale.fill for scale in encoder.scales},
            encoder.places,
            encoder.vocabulary,
        )

    def save(self, path: str) -> None:
        """Save all artifacts needed for serving."""
        settings = {
            name: getattr(self, name)
            for name in ("name", "log_target", "confidence", "radius")
        }
        save_model(
            path, self.preprocessor, [self.predictor, *self.resamples], **settings
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        """Load the latest model version saved at `path`."""
        preprocessor, (predictor, *resamples), settings = load_model(spark, path)
        return cls(
            preprocessor=preprocessor,
            predictor=predictor,
            resamples=resamples,
            **settings,
        )

    def _as_price(self, output: Column) -> Column:
        return F.expm1(output) if self.log_target else output


@dataclass(frozen=True)
class LinearTermModel:
    """A linear model defined by named terms. `indicators` holds a (feature, weight) row per location indicator."""

    intercept: float
    radius: float
    weights: dict[ScalingStats, float]
    indicators: DataFrame
    indicator_bytes: int
    places: tuple[str, ...] = LOCATION_COLUMNS

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> LinearTermModel:
        """Build a model from (term, weight, fill, center, spread) rows. Missing terms have weight 0."""
        is_fixed_term = F.col("term").isin(
            "intercept", "interval_radius", *NUMERIC_PREDICTORS
        )
        fixed_rows, n_bytes = terms_df.agg(
            F.collect_list(F.when(is_fixed_term, F.struct("*"))),
            F.sum(F.octet_length("term") + 16),
        ).first()
        if n_bytes is None:
            raise ValueError("The price model has no terms")
        fixed_terms = {row.term: row for row in fixed_rows}
        numeric_terms = [
            fixed_terms[name] for name in NUMERIC_PREDICTORS if name in fixed_terms
        ]
        indicators_df = terms_df.where(
            F.col("term").rlike(f"^({'|'.join(LOCATION_COLUMNS)})_")
        )
        return cls(
            intercept=(
                fixed_terms["intercept"].weight if "intercept" in fixed_terms else 0.0
            ),
            radius=(
                abs(fixed_terms["interval_radius"].weight)
                if "interval_radius" in fixed_terms
                else 0.0
            ),
            weights={
                ScalingStats(
                    row.term, 0, row.fill, row.center, row.spread or 1.0
                ): row.weight
                for row in numeric_terms
            },
            indicators=indicators_df.select(F.col("term").alias("feature"), "weight"),
            indicator_bytes=n_bytes,
        )

    @classmethod
    def from_ridge(cls, model: PriceModel) -> LinearTermModel:
        """Extract the terms of a trained linear model. Weights stay on the scale of its training target."""
        preprocessor = model.preprocessor
        predictor = model.predictor
        weights_df = matrix_to_dataframe(
            preprocessor.vocabulary.sparkSession, np.array([predictor.slot_weights])
        )
        indicators_df = preprocessor.vocabulary.join(
            weights_df, F.col("slot") == F.col("index")
        )
        return cls(
            intercept=predictor.intercept,
            radius=model.radius or 0.0,
            weights=dict(
                zip(preprocessor.scales, predictor.number_weights, strict=True)
            ),
            indicators=indicators_df.select(
                "feature", F.col("values")[0].alias("weight")
            ),
            indicator_bytes=preprocessor.vocabulary_bytes,
            places=tuple(preprocessor.places),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column."""
        joined_df = join_location_values(
            with_interactions(df),
            self.places,
            self.indicators,
            self.indicator_bytes,
            "_weights",
        )
        terms = [F.lit(self.intercept)]
        terms += [weight * scale.apply() for scale, weight in self.weights.items()]
        terms += [
            F.coalesce(F.col("_weights")[index], F.lit(0.0))
            for index in range(len(self.places))
        ]
        return joined_df.select(*df.columns, total(terms).alias("prediction"))

    def predict_with_interval(self, df: DataFrame) -> DataFrame:
        """Add the `prediction`, `lower_bound` and `upper_bound` columns."""
        return with_radius_bounds(self.predict(df), F.lit(self.radius))

    def feature_space(self) -> FeatureSpace:
        """Return the features to monitor for drift."""
        return FeatureSpace(
            {scale.feature: scale.fill for scale in self.weights},
            self.places,
            self.indicators,
        )

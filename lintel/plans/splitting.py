"""Assign cleaned listings to dataset splits and cross-validation folds before any fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.randomness import SEED
from lintel.operators.cleaning import select_priced_listings
from lintel.operators.labels import select_labelled_listings
from lintel.operators.splits import (
    N_FOLDS,
    validate_split_sizes,
    with_sequential_folds,
    with_stratified_folds,
    with_holdout,
    with_split,
)
from lintel.sources.tables import read_table
from lintel.sources.workspace import materialize


def split_listings(
    spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign each cleaned listing to the train, calibration or test split."""
    listings_df = select_priced_listings(read_table(spark, data_dir, "listings"))
    splits_df = materialize(
        with_split(listings_df, test_fraction, seed=seed).select("id", "split")
    )
    validate_split_sizes(splits_df)
    return splits_df


def assign_cv_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign cleaned listings to equal-sized cross-validation folds in id order."""
    listings_df = select_priced_listings(read_table(spark, data_dir, "listings"))
    return with_sequential_folds(listings_df.select("id"), n_folds).drop("position")


def assign_stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign labelled listings to shuffled folds, stratified by property type."""
    labelled_df = materialize(
        select_labelled_listings(read_table(spark, data_dir, "listings"))
    )
    min_class_count = (
        labelled_df.groupBy("label").count().agg(F.min("count")).first()[0]
    )
    n_folds = min(N_FOLDS, min_class_count or N_FOLDS)
    return with_stratified_folds(labelled_df, n_folds, seed=seed).select(
        "id", "label", F.lit(n_folds).alias("n_folds"), "fold"
    )


def stratified_holdout(
    spark: SparkSession, data_dir: str, holdout_fraction: float = 0.15, seed: int = SEED
) -> DataFrame:
    """Hold out a fraction of each property type for early stopping."""
    return with_holdout(
        select_labelled_listings(read_table(spark, data_dir, "listings")),
        holdout_fraction,
        seed=seed,
    )

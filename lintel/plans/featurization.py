"""Feature engineering jobs. All statistics are fitted on training rows only, to avoid data leakage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.columns import AMENITIES, INTERACTIONS, PRICE, PROPERTY_TYPE
from lintel.functions.randomness import SEED
from lintel.operators.cleaning import (
    clean,
    deduplicate_listings,
    select_priced_listings,
)
from lintel.operators.features import (
    DATE_COLUMNS,
    with_row_features,
    with_temporal_features,
)
from lintel.operators.geography import (
    fit_location_prices,
    approx_city_prices,
    with_location_prices,
)
from lintel.operators.splits import validate_split_sizes, with_split
from lintel.sources.commits import CommitLog, save_table
from lintel.sources.tables import read_table
from lintel.sources.workspace import resolve_output_dir, materialize

GEO_LEVELS = ("ville", "region")
LOCATION_FEATURES = (
    "ville_prix_median",
    "ville_prix_mean",
    "ville_rang_prix",
    "region_prix_median",
)


@dataclass(frozen=True)
class PreparedSplits:
    """The disjoint train, calibration and test splits used by the training stage."""

    train: DataFrame
    calibration: DataFrame
    test: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreparedSplits:
        """Load the latest splits committed by `write_prepared_splits`."""
        commit_dir = CommitLog(spark, path).latest().folder
        return cls(
            *[
                spark.read.parquet(f"{commit_dir}/split={name}")
                for name in cls.__dataclass_fields__
            ]
        )

    def stacked(self) -> DataFrame:
        """Union all splits, adding each row's split name in a `split` column."""
        train_df, calibration_df, test_df = (
            df.withColumn("split", F.lit(name)) for name, df in vars(self).items()
        )
        return train_df.union(calibration_df).union(test_df)


def write_prepared_splits(df: DataFrame, path: str) -> None:
    """Write one partition per `split` in a single pass. Empty splits are still written, to preserve their schema."""
    with CommitLog(df.sparkSession, path).commit() as commit:
        df.write.parquet(commit.folder, partitionBy="split")
        for name in PreparedSplits.__dataclass_fields__:
            df.drop("split").limit(0).write.parquet(
                f"{commit.folder}/split={name}", mode="ignore"
            )


def featurize_stage(
    snapshot_df: DataFrame,
    output_dir: str,
    test_share: float = 0.2,
    calibrate: bool = True,
    seed: int = SEED,
) -> dict[str, int]:
    """Clean and split a raw snapshot, write `sets` and `place_prices`, and return the row count per split.

    If `calibrate` is False (e.g. for bootstrap intervals), the calibration split is empty. Statistics
    are fitted on a narrow projection, so the full-width rows are read and shuffled only once.
    """
    is_training = F.col("split") == "train"
    narrow_df = materialize(
        with_split(
            select_priced_listings(snapshot_df, GEO_LEVELS + DATE_COLUMNS),
            test_share,
            calibrate,
            seed,
        )
    )
    split_sizes = validate_split_sizes(narrow_df, calibrate)
    location_prices_df = save_table(
        fit_location_prices(narrow_df.where(is_training)), f"{output_dir}/place_prices"
    )

    features_df = with_row_features(
        with_split(clean(snapshot_df), test_share, calibrate, seed), is_training
    )
    features_df = with_temporal_features(
        features_df, newest_of=narrow_df.where(is_training)
    )
    write_prepared_splits(
        with_location_prices(features_df, location_prices_df), f"{output_dir}/sets"
    )
    return split_sizes


def featurize_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prepared train, calibration and test splits, and return their main features."""
    base_dir = resolve_output_dir(spark, output_dir)
    featurize_stage(read_table(spark, data_dir, "listings"), base_dir)
    derived_cols = (
        "score_luxe",
        "mois_annonce",
        "categorie_prix",
        "log_prix",
        "prix_par_m2",
    )
    splits_df = PreparedSplits.load(spark, f"{base_dir}/sets").stacked()
    return splits_df.select(
        "id", "split", PRICE, *INTERACTIONS, *derived_cols, *LOCATION_FEATURES
    )


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-level features for training and inference. Price-derived features are null for inference rows."""
    input_cols = (
        "surface_m2",
        "nb_chambres",
        "nb_salles_bain",
        PROPERTY_TYPE,
        *AMENITIES,
    )
    training_df = select_priced_listings(
        read_table(spark, data_dir, "listings"), input_cols
    )
    inference_df = deduplicate_listings(
        read_table(spark, data_dir, "recent_listings"), input_cols
    )
    combined_df = training_df.withColumn("phase", F.lit("train")).unionByName(
        inference_df.withColumn("phase", F.lit("inference")), allowMissingColumns=True
    )
    features_df = with_row_features(combined_df, F.col("phase") == "train")
    return features_df.select(
        "phase",
        "id",
        *[name for name in features_df.columns if name not in combined_df.columns],
    )


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's posting time, month, quarter, weekend flag and age in days."""
    listings_df = read_table(spark, data_dir, "listings")
    return with_temporal_features(
        deduplicate_listings(listings_df, DATE_COLUMNS), newest_of=listings_df
    ).drop(*DATE_COLUMNS)


def fit_geo_price_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save price statistics at city, region and global level."""
    training_df = select_priced_listings(
        read_table(spark, data_dir, "listings"), GEO_LEVELS
    )
    return save_table(
        fit_location_prices(training_df), resolve_output_dir(spark, output_dir)
    )


def apply_geo_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich recent listings with city and region price statistics fitted on the training data."""
    training_df = select_priced_listings(
        read_table(spark, data_dir, "listings"), GEO_LEVELS
    )
    recent_df = deduplicate_listings(
        read_table(spark, data_dir, "recent_listings"), GEO_LEVELS
    )
    return with_location_prices(
        recent_df, materialize(fit_location_prices(training_df))
    ).drop(*GEO_LEVELS)


def approx_city_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each city's median price in one pass, with a relative rank error of at most 1e-4."""
    return approx_city_prices(
        select_priced_listings(read_table(spark, data_dir, "listings"), ["ville"])
    )

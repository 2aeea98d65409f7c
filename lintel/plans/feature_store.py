"""Feature store jobs: feature group writes, current reads and point-in-time reads."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.columns import NUMERIC_COLUMNS, PRICE
from lintel.functions.basics import first_match
from lintel.models.preprocessing import Preprocessor
from lintel.operators import feature_log
from lintel.operators.cleaning import deduplicate_listings
from lintel.operators.feature_store import FeatureStore, get_feature_group
from lintel.operators.features import indicator_name
from lintel.plans.model_inputs import load_price_training_rows
from lintel.sources.commits import Table, save_table
from lintel.sources.tables import read_table
from lintel.sources.workspace import resolve_output_dir

BASE_FEATURES = dict.fromkeys(NUMERIC_COLUMNS, "double")

# Feature groups in the training set, in order of precedence, and the features selected from them.
TRAINING_GROUPS = ("temporal", "property_base", "geographic", "amenities", "pricing")
TRAINING_FEATURES = {
    **BASE_FEATURES,
    **dict.fromkeys(("ville", "quartier", "region"), "string"),
    **dict.fromkeys(("piscine", "garage"), "boolean"),
    PRICE: "double",
}


def publish_feature_matrix(
    training_df: DataFrame, preprocessor: Preprocessor, store: FeatureStore
) -> list[str]:
    """Save the encoded rows as the drift reference and as feature groups, and return the group names.

    Each row stores its features in a map column named after the group. Zero-valued one-hot features
    are omitted, so row size does not depend on the number of locations.
    """
    scaled_names = [F.lit(scale.feature) for scale in preprocessor.scales]
    names = F.array(*scaled_names, *map(indicator_name, preprocessor.places))
    values = F.concat("numbers", F.array_repeat(F.lit(1.0), len(preprocessor.places)))
    encoded_df = preprocessor.encode(training_df).select(
        *training_df.columns, F.map_from_arrays(names, values).alias("values")
    )
    matrix_df = store.drift_reference.replace(encoded_df)

    features_df = preprocessor.features().withColumn(
        "group", get_feature_group("feature")
    )
    groups = sorted(
        row.group for row in features_df.select("group").distinct().collect()
    )
    for group in groups:
        group_features_df = features_df.where(F.col("group") == group)
        store.write(
            matrix_df.select("id", _filter_group_entries("values", group).alias(group)),
            group,
            feature_names=group_features_df,
        )
    return groups


def publish_feature_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the encoded training matrix and return per-feature statistics read back from the store."""
    store = FeatureStore(spark, resolve_output_dir(spark, output_dir))
    training_df = load_price_training_rows(spark, data_dir)

    def summarize_group(group: str) -> DataFrame:
        group_df = store.read(group)
        n_entities = F.lit(group_df.count()).cast("bigint")
        return (
            group_df.select(F.explode(group).alias("feature", "value"))
            .groupBy("feature")
            .agg(
                F.lit(group).alias("group_name"),
                n_entities.alias("n_entities"),
                (F.sum(F.abs("value")) / n_entities).alias("mean_abs"),
            )
        )

    return reduce(
        DataFrame.union,
        map(
            summarize_group,
            publish_feature_matrix(training_df, Preprocessor.fit(training_df), store),
        ),
    )


def feature_store_upsert_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load listings into a feature group, upsert recent listings, and return each entity's upsert outcome."""
    group = "listing_facts"
    feature_cols = [PRICE, "surface_m2", "ville"]
    store = FeatureStore(spark, resolve_output_dir(spark, output_dir))
    store.write(
        deduplicate_listings(read_table(spark, data_dir, "listings"), feature_cols),
        group,
    )
    before_df = store.read(group).select(
        "entity_id",
        F.struct(*feature_cols).alias("old"),
        F.col("written_at").alias("old_time"),
    )
    store.write(
        deduplicate_listings(
            read_table(spark, data_dir, "recent_listings"), feature_cols
        ),
        group,
        overwrite=False,
    )

    outcome_conditions = {
        "inserted": F.col("old_time").isNull(),
        "kept": F.col("written_at") == F.col("old_time"),
        "unchanged": F.struct(*feature_cols) == F.col("old"),
    }
    after_df = store.read(group).join(before_df, "entity_id", "left")
    return after_df.select(
        "entity_id",
        *feature_cols,
        first_match(outcome_conditions, "updated").alias("outcome"),
    )


def feature_store_apply_writes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new feature values and writes to the store's history, then rebuild the current snapshot."""
    store_dir = resolve_output_dir(spark, output_dir)
    values_df, writes_df = _read_feature_logs(spark, data_dir)
    history_table = Table(spark, f"{store_dir}/history", key=["id"])
    writes_table = Table(spark, f"{store_dir}/calls", key=["write_id"])
    history_table.insert_new(values_df)
    writes_table.insert_new(writes_df)
    current_df = feature_log.get_current_rows(history_table.read(), writes_table.read())
    keyed_df = current_df.withColumn(
        "shelf", _partition_key(F.col("group_name"), F.col("version"))
    )
    return (
        Table(spark, f"{store_dir}/current")
        .replace(keyed_df, partition_by=["shelf"])
        .drop("shelf")
    )


def read_materialized_group(
    spark: SparkSession, store_dir: str, group: str, version: str = "v1"
) -> DataFrame:
    """Read one feature group from the store built by `feature_store_apply_writes`, using partition pruning."""
    current_df = Table(spark, f"{store_dir}/current").read()
    return current_df.where(
        F.col("shelf") == _partition_key(F.lit(group), F.lit(version))
    ).drop("shelf")


def feature_group_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the write log into the catalog, then save and return it with each group's entity count."""
    values_df, writes_df = _read_feature_logs(spark, data_dir)
    catalog_df = feature_log.merge_catalog(
        read_table(spark, data_dir, "feature_groups"), writes_df
    )
    with_counts_df = catalog_df.join(
        feature_log.count_entities(values_df, writes_df), "group_name", "left"
    )
    return save_table(
        with_counts_df.fillna({"n_entities": 0}), resolve_output_dir(spark, output_dir)
    )


def feature_row_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum for each written row and flag whether it changed the entity's features."""
    return feature_log.compute_row_checksums(
        read_table(spark, data_dir, "feature_values")
    )


def feature_write_history(
    spark: SparkSession, data_dir: str, per_group: bool = True
) -> DataFrame:
    """Return the latest 10 writes per group, or the latest 50 overall, with their size and checksum."""
    return feature_log.get_write_history(
        *_read_feature_logs(spark, data_dir),
        n_calls=10 if per_group else 50,
        per_group=per_group,
    )


def feature_store_read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current city and neighbourhood of each listing that has a live prediction."""
    values_df, writes_df = _read_feature_logs(spark, data_dir)
    live_df = read_table(spark, data_dir, "price_predictions").where("dataset = 'live'")
    entity_ids_df = live_df.select(F.col("listing_id").alias("entity_id")).distinct()
    current_df = feature_log.get_current_rows(
        feature_log.filter_groups(values_df, ["geographic"], "v1"), writes_df
    )
    # Both sides are already unique per entity. A semi join would be pushed below the deduplication, where keys are skewed.
    locations_df = feature_log.with_payload_features(
        current_df.join(entity_ids_df, "entity_id"),
        {"ville": "string", "quartier": "string"},
    )
    return locations_df.select("entity_id", "ville", "quartier")


def feature_store_read_as_of(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2025, 6, 1, 2, tzinfo=UTC),
) -> DataFrame:
    """Return each listing's base features as of `instant`."""
    values_df = feature_log.filter_groups(
        read_table(spark, data_dir, "feature_values"), ["property_base"], "v1"
    )
    as_of_df = feature_log.with_payload_features(
        feature_log.get_rows_as_of(values_df, instant), BASE_FEATURES
    )
    return as_of_df.select("entity_id", "written_at", *BASE_FEATURES)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to its listing's features as of the prediction time."""
    group_schemas = {
        "property_base": {"surface_m2": "double", "nb_chambres": "double"},
        "pricing": {PRICE: "double"},
    }
    values_df = feature_log.filter_groups(
        read_table(spark, data_dir, "feature_values"), list(group_schemas), "v1"
    )
    events_df = read_table(spark, data_dir, "price_predictions").select(
        "prediction_id", "listing_id", "predicted_at"
    )
    return feature_log.join_as_of(
        events_df.distinct(), values_df, "listing_id", "predicted_at", group_schemas
    ).select(
        "prediction_id",
        F.col("property_base.written_at").alias("base_written_at"),
        "property_base.surface_m2",
        "property_base.nb_chambres",
        F.col("pricing.written_at").alias("pricing_written_at"),
        F.col("pricing.prix").alias("asking_prix"),
    )


def assemble_training_set(
    spark: SparkSession, data_dir: str, version: str = "v1"
) -> DataFrame:
    """Combine the current rows of the training feature groups into one wide table."""
    values_df, writes_df = _read_feature_logs(spark, data_dir)
    current_df = feature_log.get_current_rows(
        feature_log.filter_groups(values_df, TRAINING_GROUPS, version), writes_df
    )
    return feature_log.assemble_feature_groups(
        current_df, TRAINING_GROUPS, TRAINING_FEATURES
    )


def feature_freshness(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2026, 1, 1, tzinfo=UTC),
    max_age_hours: float = 24,
) -> DataFrame:
    """Compute the time from each feature group's last write to `instant`, and flag stale groups."""
    catalog_df = read_table(spark, data_dir, "feature_groups")
    return feature_log.freshness(
        catalog_df, *_read_feature_logs(spark, data_dir), instant, max_age_hours
    )


def _read_feature_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feature_values"), read_table(
        spark, data_dir, "feature_writes"
    )


def _filter_group_entries(map_col: str, group: str) -> Column:
    return F.map_filter(map_col, lambda key, _: get_feature_group(key) == group)


def _partition_key(group: Column, version: Column) -> Column:
    """Build the partition key for a group and version. Partitioning by the raw columns would lose empty strings."""
    return F.concat_ws("@", F.url_encode(group), F.url_encode(version))

"""Queries over a feature store's logs.

`values` is the append-only history of written rows, with a JSON payload in `features`.
`writes` has one row per write call. An overwrite hides the earlier rows of its group and version
from current reads, but not from point-in-time reads. Payloads are replaced in full, so the
latest row is selected first and only that one is parsed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.functions.dates import hours_between
from lintel.functions.json_values import (
    as_flag,
    as_number,
    as_text,
    canonicalize_json,
    get_path,
    with_parsed_json,
)
from lintel.functions.statistics import multiset_checksum
from lintel.operators.ordered import preceding_max, running_max, with_window_aggregates
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.workspace import materialize

GROUP_VERSION_KEYS = ["group_name", "version"]
ENTITY_KEYS = [*GROUP_VERSION_KEYS, "entity_id"]
WRITE_KEYS = [*GROUP_VERSION_KEYS, "written_at"]
CATALOG_COLUMNS = [
    "group_name",
    "description",
    "version",
    "features",
    "created_at",
    "updated_at",
]

_READERS_BY_TYPE = {"double": as_number, "string": as_text, "boolean": as_flag}


def filter_groups(values: DataFrame, groups: Sequence[str], version: str) -> DataFrame:
    """Filter the history to one version of the given feature groups."""
    return values.where(
        F.col("group_name").isin(*groups) & (F.col("version") == version)
    )


def drop_overwritten_rows(values: DataFrame, writes: DataFrame) -> DataFrame:
    """Drop rows superseded by a strictly later overwrite."""
    return _with_survival_flag(values, writes).where("survives").drop("survives")


def get_latest_rows(values: DataFrame) -> DataFrame:
    """Return each entity's latest row and its `n_writes`, breaking ties by highest `id` (last ingested).

    Uses an aggregate rather than a window, so each task shuffles one row per entity, however often
    that entity is updated. Supports streaming DataFrames.
    """
    latest = F.max(F.struct("written_at", "id", "features"))
    return (
        values.groupBy(*ENTITY_KEYS)
        .agg(latest.alias("latest"), F.count("*").alias("n_writes"))
        .select(
            *ENTITY_KEYS,
            "latest.id",
            "latest.written_at",
            "latest.features",
            "n_writes",
        )
    )


def get_current_rows(values: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the current snapshot of the store, with all writes applied."""
    return get_latest_rows(drop_overwritten_rows(values, writes)).drop("n_writes")


def get_rows_as_of(values: DataFrame, as_of: datetime) -> DataFrame:
    """Return each entity's latest row written at or before `as_of`."""
    return get_latest_rows(values.where(F.col("written_at") <= as_of)).drop("n_writes")


def with_payload_features(df: DataFrame, feature_types: Mapping[str, str]) -> DataFrame:
    """Extract each feature from the payload into a typed column; null if missing or of another type."""
    feature_columns = {
        name: _READERS_BY_TYPE[dtype](get_path("payload", name))
        for name, dtype in feature_types.items()
    }
    return with_parsed_json(df, "features", "payload").withColumns(feature_columns)


def join_as_of(
    events: DataFrame,
    values: DataFrame,
    entity_col: str,
    timestamp_col: str,
    groups: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Point-in-time join: add one struct per group with the entity's features as of each event's timestamp.

    A range join would pair every event with every earlier write of its entity. Instead, events
    and writes are unioned into one timeline per entity, and the latest write is forward-filled.
    `values` must contain a single version of each group.
    """
    feature_types = {
        name: dtype for features in groups.values() for name, dtype in features.items()
    }
    writes = with_payload_features(values, feature_types).select(
        F.col("entity_id").alias(entity_col),
        F.col("written_at").alias(timestamp_col),
        F.lit(False).alias("_is_event"),
        *[
            F.when(
                F.col("group_name") == group, F.struct("written_at", "id", *features)
            ).alias(f"_{group}")
            for group, features in groups.items()
        ],
    )
    timeline = events.withColumn("_is_event", F.lit(True)).unionByName(
        writes, allowMissingColumns=True
    )
    filled_df = with_window_aggregates(
        timeline,
        [entity_col],
        [timestamp_col, "_is_event"],
        **{group: running_max(f"_{group}") for group in groups},
    )
    return filled_df.where("_is_event").select(*events.columns, *groups)


def assemble_feature_groups(
    current: DataFrame, groups: Sequence[str], feature_types: Mapping[str, str]
) -> DataFrame:
    """Build one wide row per entity of the first non-empty group.

    Each feature comes entirely from the first group that contains it. Groups are combined in a
    single aggregation by entity instead of a chain of joins.
    """
    parsed_df = materialize(
        with_payload_features(current, feature_types).select(
            "group_name",
            "entity_id",
            *feature_types,
            *[
                get_path("payload", name).isNotNull().alias(f"has_{name}")
                for name in feature_types
            ],
        )
    )
    presence_df = parsed_df.groupBy("group_name").agg(
        *[F.bool_or(f"has_{name}").alias(name) for name in feature_types]
    )
    presence_by_group = {row.group_name: row for row in presence_df.collect()}
    non_empty_groups = [group for group in groups if group in presence_by_group]

    def is_first_group(candidates: Sequence[str]) -> Column:
        return F.col("group_name").isin(*candidates[:1])

    feature_columns = [
        F.max(
            F.when(
                is_first_group(
                    [
                        group
                        for group in non_empty_groups
                        if presence_by_group[group][name]
                    ]
                ),
                F.col(name),
            )
        ).alias(name)
        for name in feature_types
    ]
    wide_df = parsed_df.groupBy("entity_id").agg(
        F.bool_or(is_first_group(non_empty_groups)).alias("_wanted"), *feature_columns
    )
    return wide_df.where("_wanted").drop("_wanted")


def compute_row_checksums(values: DataFrame) -> DataFrame:
    """Compute each row's checksum, ignoring JSON key order, and flag changes from the entity's previous row."""
    checksum = F.substring(F.md5(canonicalize_json("features")), 1, 8)
    # Materialize because range partitioning reads its input twice, and the checksums are expensive to compute.
    checksums_df = materialize(
        values.select(*ENTITY_KEYS, "written_at", "id", checksum.alias("checksum"))
    )
    lagged_df = with_window_aggregates(
        checksums_df,
        ENTITY_KEYS,
        ["written_at", "id"],
        previous=preceding_max(F.struct("written_at", "id", "checksum")),
    )
    return lagged_df.select(
        "id",
        "checksum",
        (F.col("checksum") != F.col("previous.checksum")).alias("changed"),
    )


def get_write_history(
    values: DataFrame, writes: DataFrame, n_calls: int = 10, per_group: bool = True
) -> DataFrame:
    """Return the latest `n_calls` writes, per group or overall, with the size and checksum of their rows."""
    newest_first = [F.desc("written_at"), F.desc("write_id")]
    if not per_group:
        writes = writes.orderBy(*newest_first).limit(n_calls)
    recency = F.row_number().over(
        Window.partitionBy(["group_name"] if per_group else []).orderBy(*newest_first)
    )
    recent_writes = materialize(
        writes.withColumn("recency", recency).where(F.col("recency") <= n_calls)
    )
    # Add a null payload per write so that empty writes get zero counts and the empty-set checksum.
    recent_values = values.join(
        broadcast_if_small(recent_writes), WRITE_KEYS, "left_semi"
    )
    payloads = recent_values.select(*WRITE_KEYS, "features").union(
        recent_writes.select(*WRITE_KEYS, F.lit(None))
    )
    payload_stats = payloads.groupBy(*WRITE_KEYS).agg(
        F.count("features").alias("n_rows"),
        F.coalesce(F.sum(F.length("features")), F.lit(0)).alias("size_chars"),
        multiset_checksum("features").alias("checksum"),
    )
    return recent_writes.join(payload_stats, WRITE_KEYS).select(
        "write_id",
        "group_name",
        "recency",
        "version",
        "written_at",
        "n_rows",
        F.size("features").alias("n_features"),
        "size_chars",
        "checksum",
    )


def merge_catalog(catalog: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert each group's latest write metadata into the catalog. Existing groups keep their `created_at`."""
    default_description = F.concat(F.lit("Feature group '"), "group_name", F.lit("'"))
    entry = F.struct(
        F.coalesce(F.nullif("description", F.lit("")), default_description).alias(
            "description"
        ),
        "version",
        "features",
        F.col("written_at").alias("updated_at"),
    )
    latest_writes = writes.groupBy("group_name").agg(
        F.max_by(entry, F.struct("written_at", "write_id")).alias("latest"),
        F.min("written_at").alias("first_call"),
    )
    updated_columns = {
        name: F.coalesce(f"latest.{name}", name)
        for name in latest_writes.select("latest.*").columns
    }
    return (
        catalog.join(latest_writes, "group_name", "full")
        .withColumns(
            {**updated_columns, "created_at": F.coalesce("created_at", "first_call")}
        )
        .select(*CATALOG_COLUMNS)
    )


def count_entities(values: DataFrame, writes: DataFrame) -> DataFrame:
    """Count the current entities in each group, counting an entity once per version."""
    entities = drop_overwritten_rows(values, writes).select(*ENTITY_KEYS).distinct()
    return entities.groupBy("group_name").agg(F.count("*").alias("n_entities"))


def freshness(
    catalog: DataFrame,
    values: DataFrame,
    writes: DataFrame,
    as_of: datetime,
    max_age_hours: float = 24,
) -> DataFrame:
    """Return each group's last write time, ignoring overwritten rows, and whether it is stale at `as_of`."""
    last_write_times = values.groupBy(*GROUP_VERSION_KEYS).agg(
        F.max("written_at").alias("written_at")
    )
    return (
        _with_survival_flag(last_write_times, writes)
        .unionByName(catalog.select("group_name"), allowMissingColumns=True)
        .groupBy("group_name")
        .agg(
            F.max(F.when(F.col("survives"), F.col("written_at"))).alias("last_written")
        )
        .withColumn("age_hours", hours_between("last_written", F.lit(as_of)))
        .withColumn("stale", F.col("age_hours") > max_age_hours)
    )


def _with_survival_flag(df: DataFrame, writes: DataFrame) -> DataFrame:
    last_overwrites = (
        writes.where("overwrites")
        .groupBy(*GROUP_VERSION_KEYS)
        .agg(F.max("written_at").alias("reset_at"))
    )
    is_active = F.col("reset_at").isNull() | (F.col("written_at") >= F.col("reset_at"))
    joined_df = df.join(broadcast_if_small(last_overwrites), GROUP_VERSION_KEYS, "left")
    return joined_df.withColumn("survives", is_active).drop("reset_at")

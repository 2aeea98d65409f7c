"""A table of model versions, with one registry per experiment and task.

Stages are stored, not derived from metrics, so a manual transition persists until the next one or
until a new version outperforms the one in production. No version is ever deleted.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lintel.functions.basics import first_match, explode_records
from lintel.operators.ordered import (
    running_count,
    group_size,
    preceding_max,
    group_aggregate,
    with_window_aggregates,
)
from lintel.operators.run_records import extract_trained_models
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.commits import Table
from lintel.sources.tables import create_local_dataframe
from lintel.sources.workspace import materialize

REGISTRY_KEYS = ["experiment", "task"]
STAGES = ("Staging", "Production", "Archived")

_VERSION_KEYS = [*REGISTRY_KEYS, "version"]


def register_runs(runs: DataFrame, path: str) -> DataFrame:
    """Add the models of finished runs to the registry table, and return the whole table.

    Registered runs keep their version. New runs are versioned in order of start time, and
    each is promoted if it outperforms the version in production at that point.
    """
    table = Table(runs.sparkSession, path)
    models = extract_trained_models(runs.where("status = 'FINISHED'")).select(
        *REGISTRY_KEYS, "run_id", "started_at", "metric"
    )
    default_exprs = [
        "int(NULL) AS version",
        "false AS promoted",
        "string(NULL) AS manual_action",
        "string(NULL) AS stage",
    ]
    models = models.selectExpr(
        "*", *default_exprs, "timestamp(NULL) AS entered_production_at"
    )
    if table.exists():
        registered_models = table.read()
        new_models = models.join(
            registered_models, [*REGISTRY_KEYS, "run_id"], "left_anti"
        )
        models = new_models.unionByName(registered_models, allowMissingColumns=True)
    return table.replace(_assign_versions_and_stages(models))


def transition_versions(transitions: DataFrame, path: str) -> DataFrame:
    """Transition versions to the given stages regardless of their metrics, and return the whole table.

    Each transition has experiment, task, version, stage and optionally a `manual_action` to record.
    The version it replaces in Production or Staging is archived. Raises ValueError without changing
    the table if a stage or version is unknown, or if transitions conflict.
    """
    table = Table(transitions.sparkSession, path)
    versions = table.read()
    action = (
        F.col("manual_action")
        if "manual_action" in transitions.columns
        else F.lit("moved")
    )
    transitions = materialize(
        transitions.select(
            *_VERSION_KEYS, F.col("stage").alias("goal"), action.alias("action")
        ).distinct()
    )
    target_stages = transitions.where("goal != 'Archived'").select(
        *REGISTRY_KEYS, F.col("goal").alias("stage")
    )
    violations = {
        f"a stage is none of {STAGES}": transitions.where(
            ~F.col("goal").isin(*STAGES).eqNullSafe(True)
        ),
        "a version is not registered": transitions.join(
            versions, _VERSION_KEYS, "left_anti"
        ),
        "a version is moved twice": transitions.groupBy(*_VERSION_KEYS)
        .count()
        .where("count > 1"),
        "two versions claim one stage": target_stages.groupBy(*target_stages.columns)
        .count()
        .where("count > 1"),
    }
    first_df, *other_dfs = (
        invalid_df.select(F.lit(message)) for message, invalid_df in violations.items()
    )
    if errors := reduce(DataFrame.union, other_dfs, first_df).distinct().collect():
        raise ValueError(
            f"Nothing was moved, because {' and '.join(sorted(message for (message,) in errors))}"
        )

    archived_if_replaced = F.when(F.col("claimed"), "Archived")
    updates = {
        "stage": F.coalesce("goal", archived_if_replaced, "stage"),
        "manual_action": F.coalesce("action", "manual_action"),
        "entered_production_at": _entered_production_at(F.col("goal") == "Production"),
    }
    return table.replace(
        versions.join(broadcast_if_small(transitions), _VERSION_KEYS, "left")
        .join(
            broadcast_if_small(target_stages.withColumn("claimed", F.lit(True))),
            target_stages.columns,
            "left",
        )
        .withColumns(updates)
        .select(versions.columns)
    )


def roll_back_production(
    spark: SparkSession, path: str, condition: Column | None = None
) -> DataFrame:
    """Archive the production version of the matching registries, by default all, and restore its predecessor.

    The predecessor is the last version to enter production before it, excluding rolled-back versions.
    """
    versions = (
        Table(spark, path).read().where(F.lit(True) if condition is None else condition)
    )
    is_production = F.col("stage") == "Production"
    is_restorable = (
        F.isnotnull("entered_production_at")
        & ~is_production
        & ~F.col("manual_action").eqNullSafe("rolled_back")
    )
    rollbacks = versions.groupBy(*REGISTRY_KEYS).agg(
        F.max(F.when(is_production, F.col("version"))).alias("rolled_back"),
        F.max(F.when(is_restorable, F.struct("entered_production_at", "version")))[
            "version"
        ].alias("restored"),
    )
    transitions = explode_records(
        {
            "version": F.col(action),
            "stage": F.lit(stage),
            "manual_action": F.lit(action),
        }
        for action, stage in (("rolled_back", "Archived"), ("restored", "Production"))
    )
    return transition_versions(
        rollbacks.dropna(subset="rolled_back")
        .select(*REGISTRY_KEYS, transitions)
        .dropna(subset="version"),
        path,
    )


def transition_version(
    spark: SparkSession,
    path: str,
    experiment: str,
    version: int,
    stage: str,
    task: str = "regression",
) -> DataFrame:
    """Transition a single version to the given stage. See `transition_versions`."""
    schema = "experiment string, task string, version int, stage string"
    return transition_versions(
        create_local_dataframe(spark, [(experiment, task, version, stage)], schema),
        path,
    )


def newest_by_stage(versions: DataFrame) -> DataFrame:
    """Return the latest version for each registry and stage."""
    return versions.groupBy(*REGISTRY_KEYS, "stage").agg(
        F.max("version").alias("version")
    )


def find_version(
    spark: SparkSession,
    path: str,
    experiment: str,
    stage_or_version: str | int,
    task: str = "regression",
) -> Row:
    """Return the version with the given number, or the latest version in the given stage."""
    is_match = (
        F.col("stage" if isinstance(stage_or_version, str) else "version")
        == stage_or_version
    )
    versions = (
        Table(spark, path)
        .read()
        .where((F.col("experiment") == experiment) & (F.col("task") == task) & is_match)
    )
    if (version := versions.orderBy(F.desc("version")).first()) is None:
        raise LookupError(
            f"{experiment!r} has no {task} model with the stage or version {stage_or_version!r}"
        )
    return version


def get_production_run_id(
    spark: SparkSession, path: str, experiment: str, task: str = "regression"
) -> str:
    """Return the id of the run whose model is in production."""
    return find_version(spark, path, experiment, "Production", task).run_id


def _assign_versions_and_stages(models: DataFrame) -> DataFrame:
    """Number the new versions and replay their promotions. Of the existing versions, only the production one is a candidate."""
    metric = F.col("metric")
    is_new = F.isnull("version")
    is_production = F.col("stage") == "Production"
    candidate_metric = F.when(is_new | is_production, metric)
    versions = with_window_aggregates(
        models,
        REGISTRY_KEYS,
        [F.asc_nulls_last("version"), "started_at", "run_id"],
        number=running_count(),
        n_versions=group_size(),
        any_new=group_aggregate(F.max, is_new),
        to_beat=preceding_max(candidate_metric),
        best=group_aggregate(F.max, candidate_metric),
    )
    should_promote = is_new & F.coalesce(metric > F.col("to_beat"), metric.isNotNull())
    is_latest = F.col("number") == F.col("n_versions")
    stage_conditions = {
        "Production": (should_promote | is_production)
        & metric.eqNullSafe(F.col("best")),
        "Staging": F.when(F.col("any_new"), is_latest).otherwise(
            F.col("stage") == "Staging"
        ),
    }
    return versions.select(
        *REGISTRY_KEYS,
        F.col("number").cast("int").alias("version"),
        "run_id",
        "metric",
        (should_promote | F.col("promoted")).alias("promoted"),
        "manual_action",
        first_match(stage_conditions, "Archived").alias("stage"),
        _entered_production_at(should_promote).alias("entered_production_at"),
    )


def _entered_production_at(enters_production: Column) -> Column:
    return F.when(enters_production, F.lit(datetime.now(UTC))).otherwise(
        F.col("entered_production_at")
    )

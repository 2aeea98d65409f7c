"""A resumable training pipeline whose stages exchange data through files.

Each stage writes to its own directory, which is committed only once a manifest records the stage's
inputs and parameters. A stage is skipped if a commit with the same inputs and parameters exists.
Inputs are identified by directory, so rerunning a stage invalidates its downstream stages.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lintel.operators.validation import QualityThresholds, ValidationFailed
from lintel.plans.extraction import extract_stage
from lintel.plans.featurization import featurize_stage
from lintel.plans.monitoring import evaluate_stage
from lintel.plans.quality import validate_stage
from lintel.plans.training import TrainingOptions, saved_runs, train_stage
from lintel.sources.commits import CommitLog, load_table, save_table
from lintel.sources.tables import file_fingerprint, create_local_dataframe, table_path
from lintel.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


class StageOutcome(NamedTuple):
    """The result of a stage, with status 'ran', 'reused', 'failed' or 'not_run'."""

    stage: str
    status: str
    n_rows: int | None = None
    folder: str | None = None


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that depends on the upstream stages listed in `needs`.

    `run` takes the upstream directories and its own output directory, and may return a row count.
    """

    name: str
    needs: tuple[str, ...]
    parameters: Any
    run: Callable[[Mapping[str, str], str], int | None]


def run_stages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    table: str = "listings",
    options: TrainingOptions = TrainingOptions(),
    thresholds: QualityThresholds = QualityThresholds(),
    stop_after: str | None = None,
) -> list[StageOutcome]:
    """Run or reuse the extract, validate, featurize, train and evaluate stages, stopping on invalid data."""
    outcomes: dict[str, StageOutcome] = {}
    halted = False
    for stage in _build_stages(spark, data_dir, table, options, thresholds):
        if halted:
            outcomes[stage.name] = StageOutcome(stage.name, "not_run")
            continue
        input_dirs = {name: outcomes[name].folder for name in stage.needs}
        outcomes[stage.name] = _run_or_reuse_stage(
            stage, input_dirs, CommitLog(spark, f"{work_dir}/{stage.name}")
        )
        halted = outcomes[stage.name].status == "failed" or stage.name == stop_after
    return list(outcomes.values())


def staged_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Simulate restarts in one directory: stop after featurize, resume, rerun unchanged, then switch extracts."""
    work_dir = resolve_output_dir(spark, output_dir)
    attempts = [
        ("listings", "featurize"),
        ("listings", None),
        ("listings", None),
        ("recent_listings", None),
    ]
    rows = [
        (attempt, outcome.stage, outcome.status, outcome.n_rows)
        for attempt, (table, stop_after) in enumerate(attempts, start=1)
        for outcome in run_stages(
            spark, data_dir, work_dir, table, options, stop_after=stop_after
        )
    ]
    return create_local_dataframe(
        spark, rows, "attempt int, stage string, status string, n_rows bigint"
    )


def _run_or_reuse_stage(
    stage: Stage, input_dirs: Mapping[str, str], commit_log: CommitLog
) -> StageOutcome:
    cache_key = {"inputs": dict(input_dirs), "parameters": repr(stage.parameters)}
    for commit in commit_log.newest_first():
        if commit.note["recipe"] == cache_key:
            return StageOutcome(
                stage.name, "reused", commit.note["n_rows"], commit.folder
            )
    try:
        with commit_log.commit(recipe=cache_key) as commit:
            commit.note["n_rows"] = stage.run(input_dirs, commit.folder)
    except ValueError as exc:
        log.warning("Stage %s failed: %s", stage.name, exc)
        n_rows = exc.report.n_rows if isinstance(exc, ValidationFailed) else None
        return StageOutcome(stage.name, "failed", n_rows, commit.folder)
    return StageOutcome(stage.name, "ran", commit.note["n_rows"], commit.folder)


def _build_stages(
    spark: SparkSession,
    data_dir: str,
    table: str,
    options: TrainingOptions,
    thresholds: QualityThresholds,
) -> Iterator[Stage]:
    def extract(_: Mapping[str, str], output_dir: str) -> int:
        return extract_stage(spark, data_dir, table, output_dir).count()

    def validate(input_dirs: Mapping[str, str], output_dir: str) -> int:
        return validate_stage(
            load_table(spark, input_dirs["extract"]), output_dir, thresholds
        ).n_rows

    def featurize(input_dirs: Mapping[str, str], output_dir: str) -> int:
        return sum(
            featurize_stage(
                load_table(spark, input_dirs["extract"]),
                output_dir,
                **options.splitting(),
            ).values()
        )

    def train(input_dirs: Mapping[str, str], output_dir: str) -> None:
        train_stage(spark, f"{input_dirs['featurize']}/sets", output_dir, options)

    def evaluate(input_dirs: Mapping[str, str], output_dir: str) -> None:
        save_table(evaluate_stage(saved_runs(spark, input_dirs["train"])), output_dir)

    yield Stage(
        "extract",
        (),
        {"table": table, "files": file_fingerprint(spark, table_path(data_dir, table))},
        extract,
    )
    yield Stage("validate", ("extract",), thresholds, validate)
    yield Stage("featurize", ("extract", "validate"), options.splitting(), featurize)
    yield Stage("train", ("featurize",), options, train)
    yield Stage("evaluate", ("train",), {}, evaluate)

import json
import math

import numpy as np
import pandas as pd
import pytest

from lintel.models.boosting import Boosting
from lintel.operators import registry
from lintel.plans import model_versions
from tests import brute_force
from tests.helpers import assert_same_rows, records


def replay_registry(runs: pd.DataFrame, task: str, metric_name: str) -> list[dict]:
    """Return the expected model versions by replaying runs in order, with a rollback at the start of 2025."""
    versions, production_stack = [], []
    pre_rollback_mask = runs.started_at.dt.year < 2025
    for is_pre_rollback, period_runs in (
        (True, runs[pre_rollback_mask]),
        (False, runs[~pre_rollback_mask]),
    ):
        for run in period_runs.itertuples():
            try:
                metric = json.loads(run.results)[task].get(metric_name)
            except (ValueError, TypeError, KeyError, AttributeError):
                continue
            metric = (
                float(metric)
                if type(metric) in (int, float) and math.isfinite(metric)
                else None
            )
            promoted = metric is not None and (
                not production_stack or metric > production_stack[-1]["metric"]
            )
            keys = {
                "experiment": run.experiment,
                "task": task,
                "version": len(versions) + 1,
                "run_id": run.run_id,
            }
            state = {
                "metric": metric,
                "promoted": promoted,
                "manual_action": None,
                "stage": "Archived",
            }
            versions.append(keys | state)
            production_stack += versions[-1:] * promoted
        if is_pre_rollback and production_stack:
            production_stack.pop()["manual_action"] = "rolled_back"
            for version in production_stack[-1:]:
                version["manual_action"] = "restored"
    if versions and not versions[-1]["promoted"]:
        versions[-1]["stage"] = "Staging"
    for version in production_stack[-1:]:
        version["stage"] = "Production"
    return versions


def read_unseen_listings(tables_dir: str) -> pd.DataFrame:
    return brute_force.read_priced_listings(tables_dir, "recent_listings").drop(
        brute_force.listings(tables_dir).index, errors="ignore"
    )


def test_rollback_persists_and_later_runs_are_compared_with_restored_version(
    spark, tables, tmp_path
):
    runs = pd.read_parquet(f"{tables}/training_runs.parquet").query(
        "status == 'FINISHED'"
    )
    expected = [
        version
        for _, experiment_runs in runs.sort_values(["started_at", "run_id"]).groupby(
            "experiment"
        )
        for task_and_metric in (("regression", "R2"), ("classification", "F1"))
        for version in replay_registry(experiment_runs, *task_and_metric)
    ]
    assert {version["manual_action"] for version in expected} == {
        None,
        "rolled_back",
        "restored",
    }
    for _ in range(2):
        assert_same_rows(
            records(
                model_versions.roll_back_model_versions(spark, tables, str(tmp_path))
            ),
            expected,
        )

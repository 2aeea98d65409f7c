"""Run a job or a training stage from the command line: `python -m lintel --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import iter_modules
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lintel import plans, streaming
from lintel.models.price import PriceModel
from lintel.operators.registry import (
    STAGES,
    transition_version,
    newest_by_stage,
    roll_back_production,
)
from lintel.plans.extraction import extract_stage
from lintel.plans.featurization import featurize_stage
from lintel.plans.full_run import check_new_rows, train_all
from lintel.plans.model_versions import DEFAULT_EXPERIMENT
from lintel.plans.monitoring import evaluate_stage
from lintel.plans.quality import validate_stage
from lintel.plans.serving import score_requests
from lintel.plans.staged_run import run_stages
from lintel.plans.training import TrainingOptions, saved_runs, train_stage
from lintel.session import build_session
from lintel.sources.commits import load_table, save_table
from lintel.sources.tables import read_table


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take a session and `data_dir` and return a DataFrame, keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in iter_modules(package.__path__)
        if module.name != "model_inputs"
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if the data or arguments fail validation."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lintel").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        _run_command(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    overrides = {
        name: value
        for name, value in vars(args).items()
        if name in TrainingOptions.__dataclass_fields__
    }
    options = TrainingOptions(**overrides)
    match args.command:
        case "job":
            result = discover_jobs()[args.name](
                spark, args.data_dir, **dict(args.settings)
            )
            (save_table(result, args.save) if args.save else result).show(truncate=40)
        case "extract":
            extract_stage(spark, args.source, args.table, args.output_dir)
        case "validate":
            validate_stage(load_table(spark, args.snapshot), args.output_dir)
        case "featurize":
            featurize_stage(
                load_table(spark, args.snapshot), args.output_dir, **options.splitting()
            )
        case "train":
            train_stage(spark, f"{args.featurized}/sets", args.output_dir, options)
        case "evaluate":
            save_table(
                evaluate_stage(saved_runs(spark, args.trained)), args.output_dir
            ).show(truncate=40)
        case "stages":
            for outcome in run_stages(
                spark, args.data_dir, args.output_dir, args.table, options
            ):
                print(f"{outcome.stage:12}{outcome.status:10}{outcome.folder}")
                if outcome.status == "failed":
                    raise ValueError(f"The {outcome.stage} stage failed")
        case "run":
            results = train_all(
                read_table(spark, args.data_dir, args.table), args.output_dir, options
            )
            print(
                json.dumps(
                    {
                        name: results[name]
                        for name in ("run_id", "regression", "classification")
                    },
                    indent=2,
                )
            )
        case "score":
            score_requests(
                spark.read.parquet(args.requests),
                PriceModel.load(spark, args.model),
                args.output_dir,
            )
        case "drift":
            print(
                check_new_rows(spark.read.parquet(args.rows), args.output_dir)[
                    "recommendation"
                ]
            )
        case "move":
            registry_df = transition_version(
                spark,
                f"{args.output_dir}/registry",
                DEFAULT_EXPERIMENT,
                int(args.version),
                args.stage,
            )
            newest_by_stage(registry_df).show()
        case "rollback":
            newest_by_stage(
                roll_back_production(spark, f"{args.output_dir}/registry")
            ).show()


def _build_parser() -> argparse.ArgumentParser:
    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument(
        "--table", default="listings", help="the listing table to read"
    )
    training_parser = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS
    )
    training_parser.add_argument(
        "--tune",
        action="store_true",
        help="search the settings of the chosen price model",
    )
    training_parser.add_argument(
        "--log-target", action="store_true", help="learn the logarithm of the price"
    )
    training_parser.add_argument(
        "--force-oversampling",
        action="store_true",
        help="also balance nearly even types",
    )
    training_parser.add_argument(
        "--calibrate-probabilities",
        action="store_true",
        help="calibrate the type model",
    )
    training_parser.add_argument(
        "--n-resamples", type=int, help="use bootstrap intervals from this many refits"
    )
    training_parser.add_argument(
        "--confidence", type=float, help="the confidence level of price intervals"
    )
    training_parser.add_argument(
        "--diagnostics",
        action="store_true",
        help="save the evaluation tables of a whole run",
    )
    training_parser.add_argument(
        "--test-share", type=float, help="the share of rows set aside for testing"
    )
    training_parser.add_argument(
        "--seed", type=int, help="the seed of every random choice"
    )

    parser = argparse.ArgumentParser(
        prog="lintel", description="Property price modelling on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    job_parser = subparsers.add_parser("job", help="run one job and show its result")
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "settings", nargs="*", type=_setting, metavar="argument=value"
    )
    job_parser.add_argument("--save", help="a folder in which to store the result")
    for name, inputs, parents, help_text in [
        (
            "extract",
            ["source"],
            [table_parser],
            "copy a listing table to a raw snapshot",
        ),
        (
            "validate",
            ["snapshot"],
            [],
            "check a snapshot against the data-quality rules",
        ),
        (
            "featurize",
            ["snapshot"],
            [training_parser],
            "write the train, calibration and test sets",
        ),
        (
            "train",
            ["featurized"],
            [training_parser],
            "select, calibrate and save a price model",
        ),
        ("evaluate", ["trained"], [], "check the metrics of a training run"),
        (
            "stages",
            ["data_dir"],
            [table_parser, training_parser],
            "run the five stages above, reusing finished ones",
        ),
        (
            "run",
            ["data_dir"],
            [table_parser, training_parser],
            "train, explain, publish and register all models",
        ),
        (
            "score",
            ["requests", "model"],
            [],
            "price a table of requests with a trained model",
        ),
        (
            "drift",
            ["rows"],
            [],
            "compare a table with what `run` trained on in the same folder",
        ),
        (
            "move",
            ["version", "stage"],
            [],
            f"put a version of the price model into one of {', '.join(STAGES)}",
        ),
        (
            "rollback",
            [],
            [],
            "archive the production models and restore their predecessors",
        ),
    ]:
        command_parser = subparsers.add_parser(name, parents=parents, help=help_text)
        for argument in (*inputs, "output_dir"):
            command_parser.add_argument(argument)
    return parser


def _setting(text: str) -> tuple[str, Any]:
    """Parse a `name=value` job argument. The value is parsed as JSON, falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value

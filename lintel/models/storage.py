"""Model persistence, using a directory layout shared by all model types."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from lintel.models.boosting import BoostedPredictor
from lintel.models.deep_forest import DeepForestPredictor
from lintel.models.forest import ForestPredictor
from lintel.models.logistic import SoftmaxPredictor
from lintel.models.preprocessing import Preprocessor
from lintel.models.ridge import LinearPredictor
from lintel.models.training_set import Predictor
from lintel.sources import files
from lintel.sources.commits import CommitLog


def save_model(
    path: str,
    preprocessor: Preprocessor,
    predictors: Sequence[Predictor],
    **settings: Any,
) -> None:
    """Save the predictors and their preprocessor in a single commit, so readers never see mixed versions."""
    spark = preprocessor.vocabulary.sparkSession
    with CommitLog(spark, path).commit() as commit:
        preprocessor.save(commit.folder)
        metadata = [
            predictor.save(f"{commit.folder}/predictors/{index}")
            for index, predictor in enumerate(predictors)
        ]
        files.write_json(
            spark,
            f"{commit.folder}/model.json",
            {**settings, "predictors": metadata},
            indent=None,
        )


def load_model(
    spark: SparkSession, path: str
) -> tuple[Preprocessor, list[Predictor], dict[str, Any]]:
    """Load the preprocessor, predictors and settings from the latest commit at `path`."""
    folder = CommitLog(spark, path).latest().folder
    settings = files.read_json(spark, f"{folder}/model.json")
    predictors = []
    for index, metadata in enumerate(settings.pop("predictors")):
        loaders = {
            "linear": LinearPredictor,
            "softmax": SoftmaxPredictor,
            "boosted": BoostedPredictor.load,
            "forest": partial(
                ForestPredictor.load, spark, f"{folder}/predictors/{index}"
            ),
            "deep_forest": partial(
                DeepForestPredictor.load, spark, f"{folder}/predictors/{index}"
            ),
        }
        predictors.append(loaders[metadata.pop("kind")](**metadata))
    return Preprocessor.load(spark, folder), predictors, settings

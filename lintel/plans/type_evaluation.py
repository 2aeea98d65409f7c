"""Evaluate previous property-type classifiers from their logged predictions.

A model's classes are the labels that appear in any of its scores. Rows with any other actual
label are excluded, since the model could not have predicted them correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.columns import PROPERTY_TYPE
from lintel.functions.text import normalize_label
from lintel.operators import type_metrics
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.tables import read_table
from lintel.sources.workspace import materialize

VERSION_KEYS = ["model_version"]
VERSION_CLASS_KEYS = [*VERSION_KEYS, "actual"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted precision, recall and F1, and the quality band for each model."""
    predictions_df = _read_type_predictions(spark, data_dir)
    counts_df = _compute_confusion_counts(predictions_df).join(
        _get_model_classes(predictions_df).withColumn("known", F.lit(True)),
        VERSION_CLASS_KEYS,
        "left",
    )
    counts_df = materialize(counts_df.fillna({"known": False}))
    ignored_counts_df = counts_df.groupBy(*VERSION_KEYS).agg(
        F.expr("sum(if(known, 0, n_rows)) AS n_ignored")
    )
    metrics_df = type_metrics.weighted_scores(counts_df.where("known"), VERSION_KEYS)
    return metrics_df.join(ignored_counts_df, VERSION_KEYS).select(
        *metrics_df.columns[:2], "n_ignored", *metrics_df.columns[2:]
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each of a model's classes."""
    predictions_df = _read_type_predictions(spark, data_dir)
    classes_df = materialize(_get_model_classes(predictions_df))
    counts_df = classes_df.join(
        _compute_confusion_counts(predictions_df), VERSION_CLASS_KEYS, "left"
    ).fillna({"n_rows": 0})
    metrics_df = type_metrics.class_scores(counts_df, VERSION_KEYS).drop("hits")
    return metrics_df.join(
        classes_df.withColumnRenamed("actual", "label"), [*VERSION_KEYS, "label"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted label, including zero-count cells."""
    predictions_df = _read_type_predictions(spark, data_dir)
    classes_df = materialize(_get_model_classes(predictions_df))
    class_pairs_df = classes_df.join(
        classes_df.withColumnRenamed("actual", "predicted"), VERSION_KEYS
    )
    counts_df = _compute_confusion_counts(predictions_df).join(
        classes_df, VERSION_CLASS_KEYS
    )
    return class_pairs_df.join(
        counts_df, [*VERSION_CLASS_KEYS, "predicted"], "full"
    ).fillna({"n_rows": 0})


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC curve for each class, using every distinct score as a threshold."""
    predictions_df = _read_type_predictions(spark, data_dir)
    return type_metrics.roc_points(
        _compute_score_counts(
            predictions_df, materialize(_get_model_classes(predictions_df))
        ),
        VERSION_KEYS,
    )


def roc_auc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each class and the support-weighted mean AUC for each model."""
    predictions_df = _read_type_predictions(spark, data_dir)
    classes_df = materialize(_get_model_classes(predictions_df))
    auc_df = type_metrics.roc_areas(
        _compute_score_counts(predictions_df, classes_df), VERSION_KEYS
    )
    support = F.when(F.col("auc").isNotNull(), F.col("n_positive"))
    model_window = Window.partitionBy(*VERSION_KEYS)
    return (
        classes_df.withColumnRenamed("actual", "label")
        .join(auc_df, [*VERSION_KEYS, "label"], "left")
        .fillna(0, ["n_positive", "n_negative"])
        .withColumn(
            "weighted_auc",
            F.sum(support * F.col("auc")).over(model_window)
            / F.sum(support).over(model_window),
        )
    )


def _read_type_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "type_predictions").withColumn(
        "actual", normalize_label(PROPERTY_TYPE)
    )


def _get_model_classes(predictions_df: DataFrame) -> DataFrame:
    return (
        predictions_df.select(*VERSION_KEYS, F.explode("scores.label").alias("actual"))
        .dropna()
        .distinct()
    )


def _compute_confusion_counts(predictions_df: DataFrame) -> DataFrame:
    deduplicated_df = predictions_df.select(
        "prediction_id", *VERSION_CLASS_KEYS, "predicted"
    ).distinct()
    return type_metrics.confusion_counts(deduplicated_df, VERSION_KEYS)


def _compute_score_counts(
    predictions_df: DataFrame, classes_df: DataFrame
) -> DataFrame:
    known_class_df = predictions_df.join(
        broadcast_if_small(classes_df), VERSION_CLASS_KEYS, "left_semi"
    )
    return type_metrics.score_counts(
        known_class_df.select("prediction_id", *VERSION_CLASS_KEYS, "scores"),
        VERSION_KEYS,
        "prediction_id",
    )

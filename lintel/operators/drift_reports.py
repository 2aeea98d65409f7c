"""Queries over saved drift reports, given as rows of (report_path, folder, body).

Each folder belongs to one monitored model. Its latest report is the one whose path sorts last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import first_match
from lintel.functions.json_values import (
    as_list,
    as_number,
    as_text,
    is_object,
    get_path,
    with_parsed_json,
)
from lintel.operators.ordered import running_count, with_window_aggregates

REPORTS_PER_STRETCH = 100_000


def get_retraining_decisions(reports: DataFrame, force: bool = False) -> DataFrame:
    """Flag each model for retraining unless its latest report recommends 'ok' and `force` is false."""
    recommendation = F.coalesce(
        as_text(get_path("report", "recommendation")), F.lit("unknown")
    )
    return _get_latest_reports(reports).select(
        "folder",
        "n_reports",
        "report_path",
        recommendation.alias("recommendation"),
        as_number(get_path("report", "dataset_psi")).alias("dataset_psi"),
        ((recommendation != "ok") | F.lit(force)).alias("triggered"),
    )


def get_latest_findings(reports: DataFrame) -> DataFrame:
    """Return the features in each folder's latest report, ranked by descending statistic."""

    def to_sortable_struct(entry: Column, position: Column) -> Column:
        statistic = as_number(get_path(entry, "statistic"))
        return F.struct(
            statistic.alias("statistic"),
            (-position).alias("precedence"),
            as_text(get_path(entry, "feature")).alias("feature"),
            as_text(get_path(entry, "severity")).alias("severity"),
        )

    entries = F.filter(
        as_list(get_path("report", "features")), lambda entry: is_object(entry)
    )
    sorted_entries = F.sort_array(F.transform(entries, to_sortable_struct), asc=False)
    return (
        _get_latest_reports(reports)
        .select(
            "folder",
            "report_path",
            "n_reports",
            F.posexplode(sorted_entries).alias("position", "entry"),
        )
        .select(
            "folder",
            (F.col("position") + 1).alias("ordinal"),
            "report_path",
            "n_reports",
            "entry.feature",
            "entry.statistic",
            "entry.severity",
        )
    )


def psi_trend(reports: DataFrame) -> DataFrame:
    """Compute the dataset PSI history and trend for folders with at least two reports that include it.

    The history is one array per folder. Reports are sorted across tasks, so the task that builds
    the array only receives presorted chunks of doubles.
    """
    psi_df = with_parsed_json(reports, "body", "report").select(
        "folder",
        "report_path",
        as_number(get_path("report", "dataset_psi")).alias("psi"),
        (as_text(get_path("report", "recommendation")) == "retrain").alias("retrain"),
    )
    numbered_df = with_window_aggregates(
        psi_df.where(F.col("psi").isNotNull()),
        ["folder"],
        ["report_path"],
        nth=running_count(),
    )
    chunks_df = numbered_df.groupBy(
        "folder", F.floor(F.col("nth") / REPORTS_PER_STRETCH).alias("stretch")
    ).agg(
        _collect_ordered_list("nth", "psi").alias("values"),
        F.count_if("retrain").alias("n_retrain"),
    )
    is_increasing = F.element_at("psi_history", -1) > F.element_at("psi_history", 1)
    return (
        chunks_df.groupBy("folder")
        .agg(
            F.sum(F.size("values")).alias("n_reports"),
            F.flatten(_collect_ordered_list("stretch", "values")).alias("psi_history"),
            F.sum("n_retrain").alias("retrain_triggered"),
        )
        .where("n_reports >= 2")
        .withColumn(
            "psi_trend", first_match({"increasing": is_increasing}, "decreasing")
        )
        .select("folder", "n_reports", "psi_history", "psi_trend", "retrain_triggered")
    )


def _collect_ordered_list(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each folder's latest report, parsed. Each task shuffles only one body per folder."""
    latest_df = reports.groupBy("folder").agg(
        F.count("*").alias("n_reports"),
        F.max("report_path").alias("report_path"),
        F.max_by("body", "report_path").alias("body"),
    )
    return with_parsed_json(latest_df, "body", "report")

"""Score logged valuation requests with the saved price model."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.columns import INTERACTIONS
from lintel.models.price import LinearTermModel
from lintel.operators.features import with_interactions
from lintel.operators.requests import (
    REQUEST_FIELDS,
    validate_batches,
    normalise_requests,
    explode_batches,
    with_bad_fields,
)
from lintel.operators.scoring import (
    Pricer,
    outcome_counts,
    price_requests,
    serving_skew,
)
from lintel.plans.model_inputs import new_rows
from lintel.sources import files
from lintel.sources.commits import Table, save_table
from lintel.sources.tables import read_table
from lintel.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = ("prediction", "lower_bound", "upper_bound")


def load_saved_price_model(spark: SparkSession, data_dir: str) -> LinearTermModel:
    """Load the model from the `price_model` table. Raises if the table is missing or empty."""
    return LinearTermModel.from_table(read_table(spark, data_dir, "price_model"))


def score_requests(requests_df: DataFrame, model: Pricer, output_dir: str) -> DataFrame:
    """Score each distinct request and return all results.

    The `results` table is written in a single pass, partitioned by `outcome` to separate scored
    from quarantined requests. The `sent` column preserves the original request.
    """
    payload_columns = [*REQUEST_FIELDS, "extra_fields"]
    validated_df = with_bad_fields(
        requests_df.select("request_id", *payload_columns)
        .distinct()
        .withColumn("sent", F.struct(*payload_columns))
    )
    output_columns = [
        "request_id",
        "status",
        "bad_fields",
        "property_type",
        *PREDICTION_COLUMNS,
        "formatted",
    ]
    scored_df = price_requests(validated_df, model).select(*output_columns, "sent")
    results_df = _save_by_outcome(scored_df, F.col("status") == "ok", output_dir)

    counts = results_df.agg(*outcome_counts("n_requests")).first().asDict()
    files.save_report(requests_df.sparkSession, output_dir, "scoring_report", counts)
    log.info(
        "Scored %(n_requests)d requests: %(n_success)d succeeded, %(n_errors)d failed",
        counts,
    )
    return results_df.select(*output_columns)


def score_batches(batches_df: DataFrame, model: Pricer, output_dir: str) -> DataFrame:
    """Score the records of each distinct accepted batch and return one result per record.

    Rejected request bodies are written to the quarantined partition of `results`, and counts for each
    accepted batch to `batch_counts`. Deduplication runs on the results, which are smaller than the bodies.
    """
    output_columns = [
        "batch_id",
        "item_index",
        "status",
        "bad_fields",
        *PREDICTION_COLUMNS,
    ]
    is_accepted = F.col("batch_status") == "accepted"
    status_columns = {
        "status": F.when(is_accepted, F.col("status")).otherwise(F.col("batch_status")),
        "bad_fields": F.when(is_accepted, F.col("bad_fields")),
    }
    scored_df = price_requests(explode_batches(batches_df), model).withColumns(
        status_columns
    )
    results_df = _save_by_outcome(
        scored_df.select(*output_columns, "body").distinct(),
        F.col("item_index").isNotNull(),
        output_dir,
    )
    records_df = results_df.where("outcome = 'scored'").select(*output_columns)
    save_table(
        records_df.groupBy("batch_id").agg(*outcome_counts("n_properties")),
        f"{output_dir}/batch_counts",
    )
    return records_df


def score_valuation_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, normalise and score individual requests, with a 95% prediction interval."""
    model = load_saved_price_model(spark, data_dir)
    return score_requests(
        read_table(spark, data_dir, "valuation_requests"),
        model,
        resolve_output_dir(spark, output_dir),
    )


def score_request_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw batch requests, then validate and score each record independently."""
    model = load_saved_price_model(spark, data_dir)
    return score_batches(
        read_table(spark, data_dir, "request_batches"),
        model,
        resolve_output_dir(spark, output_dir),
    )


def validate_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each raw batch request and the invalid fields in its records."""
    return validate_batches(read_table(spark, data_dir, "request_batches"))


def build_serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build normalised model inputs from valid requests, with defaults and interaction features."""
    valid_df = with_bad_fields(read_table(spark, data_dir, "valuation_requests")).where(
        F.size("bad_fields") == 0
    )
    features_df = with_interactions(
        normalise_requests(valid_df.select("request_id", *REQUEST_FIELDS).distinct())
    )
    return features_df.select("request_id", *REQUEST_FIELDS, *INTERACTIONS)


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much serving defaults shift predictions relative to training-time preprocessing."""
    return serving_skew(
        new_rows(spark, data_dir), load_saved_price_model(spark, data_dir)
    )


def _save_by_outcome(
    results_df: DataFrame, is_scored: Column, output_dir: str
) -> DataFrame:
    output_df = results_df.withColumn(
        "outcome", F.when(is_scored, "scored").otherwise("quarantined")
    )
    return Table(results_df.sparkSession, f"{output_dir}/results").replace(
        output_df, partition_by=["outcome"]
    )

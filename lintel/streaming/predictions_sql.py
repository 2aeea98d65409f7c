"""DuckDB reference queries for the serving streams' results after all files are processed."""

from lintel.plans.common_sql import ERROR_AGGREGATES, to_utc
from lintel.plans.price_evaluation_sql import select_labelled_predictions
from lintel.plans.serving_sql import DISTINCT_REQUESTS, select_scored_requests

DAILY_COUNTERS_SQL = f"""
SELECT {to_utc("received_at")}::DATE AS request_day, count(*) FILTER (status = 'invalid_property') AS n_invalid,
    count(*) FILTER (status = 'prediction_failed') AS n_errors, count(prediction) AS n_predictions,
    avg(prediction) AS mean_prediction, n_errors / greatest(n_predictions, 1) AS error_rate
FROM {select_scored_requests(DISTINCT_REQUESTS)} GROUP BY 1
"""

MONTHLY_QUALITY_SQL = f"""
SELECT model_version, strftime({to_utc("predicted_at")}, '%Y-%m') AS prediction_month, count(*) AS n_rows,
    {ERROR_AGGREGATES}, coalesce(r2 < 0.5, false) AS alert
FROM {select_labelled_predictions("live")} GROUP BY 1, 2
"""

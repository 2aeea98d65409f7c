"""DuckDB SQL for the property-type classifier evaluation jobs."""

from lintel.plans.common_sql import strip_whitespace

_EVALUATION_CTES = f"""
WITH logged AS (SELECT DISTINCT *, lower({strip_whitespace("type_bien")}) AS actual FROM type_predictions),
classes AS (
    SELECT DISTINCT model_version, score.label AS label
    FROM (SELECT model_version, unnest(scores) AS score FROM logged) WHERE score.label IS NOT NULL
),
judged AS (SELECT logged.* FROM logged JOIN classes USING (model_version) WHERE actual = label),
scored AS (
    SELECT model_version, score.label AS label, actual = score.label AS positive, max(score.probability) AS threshold
    FROM (SELECT *, unnest(scores) AS score FROM judged) WHERE isfinite(score.probability)
    GROUP BY 1, 2, 3, prediction_id
)
"""

CLASS_REPORT_SQL = f"""
{_EVALUATION_CTES}
SELECT * EXCLUDE (hits), hits / greatest(n_predicted, 1) AS class_precision,
    hits / greatest(support, 1) AS class_recall,
    2 * hits / greatest(support + n_predicted, 1) AS class_f1
FROM (
    SELECT model_version, label, count(*) FILTER (actual = label) AS support,
        count(*) FILTER (predicted = label) AS n_predicted,
            count(*) FILTER (actual = label AND predicted = label) AS hits
    FROM classes LEFT JOIN judged USING (model_version) GROUP BY 1, 2
)
"""

WEIGHTED_METRICS_SQL = f"""
SELECT model_version, sum(support)::BIGINT AS n_rows, any_value(n_logged) - n_rows AS n_ignored,
    sum(class_recall * support) / n_rows AS accuracy, sum(class_precision * support) / n_rows AS weighted_precision,
    accuracy AS weighted_recall, sum(class_f1 * support) / n_rows AS weighted_f1,
    CASE WHEN weighted_f1 >= 0.85 THEN 'excellent' WHEN weighted_f1 >= 0.7 THEN 'good'
        WHEN weighted_f1 >= 0.55 THEN 'fair' ELSE 'weak' END AS quality
FROM ({CLASS_REPORT_SQL})
JOIN (SELECT model_version, count(DISTINCT prediction_id) AS n_logged FROM type_predictions GROUP BY 1)
    USING (model_version)
GROUP BY model_version HAVING sum(support) > 0
"""

CONFUSION_MATRIX_SQL = f"""
{_EVALUATION_CTES}
SELECT model_version, actual, predicted, sum(n)::BIGINT AS n_rows
FROM (
    SELECT model_version, actual, predicted, 1 AS n FROM judged
    UNION ALL SELECT model_version, truth.label, answer.label, 0
    FROM classes truth JOIN classes answer USING (model_version)
)
GROUP BY ALL
"""

ROC_POINTS_SQL = f"""
{_EVALUATION_CTES}
SELECT DISTINCT model_version, label, threshold,
    count(*) FILTER (NOT positive) OVER (curve ORDER BY threshold DESC) /
        count(*) FILTER (NOT positive) OVER curve AS fpr,
    count(*) FILTER (positive) OVER (curve ORDER BY threshold DESC) / count(*) FILTER (positive) OVER curve AS tpr
FROM scored WINDOW curve AS (PARTITION BY model_version, label)
QUALIFY bool_or(positive) OVER curve AND bool_or(NOT positive) OVER curve
"""

ROC_AUC_SQL = f"""
{_EVALUATION_CTES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version, label ORDER BY threshold)
        + (count(*) OVER (PARTITION BY model_version, label, threshold) - 1) / 2 AS mid_rank
    FROM scored
),
areas AS (
    SELECT model_version, label, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
        (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM classes LEFT JOIN ranked USING (model_version, label) GROUP BY 1, 2
)
SELECT *, sum(auc * n_positive) OVER model / sum(n_positive) FILTER (auc IS NOT NULL) OVER model AS weighted_auc
FROM areas WINDOW model AS (PARTITION BY model_version)
"""

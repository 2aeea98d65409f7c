"""DuckDB SQL equivalents of the monitoring jobs."""

from lintel.plans.common_sql import document, json_number, json_text

_RUNS = f"(SELECT *, {document('results')} AS record FROM training_runs)"
_REPORTS = f"(SELECT *, {document('body')} AS report FROM drift_reports)"

_MODELS = f"""(
    SELECT *, 'regression' AS task, 'R2' AS judged_by, {json_number("record", "$.regression.R2")} AS score FROM {_RUNS}
    UNION ALL SELECT *, 'classification', 'F1', {json_number("record", "$.classification.F1")} FROM {_RUNS}
)"""

_LATEST_REPORTS = f"""(
    SELECT *, count(*) OVER (PARTITION BY folder) AS n_reports FROM {_REPORTS}
    QUALIFY report_path = max(report_path) OVER (PARTITION BY folder)
)"""

VALIDATED_RESULTS = f"""
WITH metrics AS (
    SELECT run_id, record, json_type(record, '$.classification') AS section,
        {json_number("record", "$.regression.R2")} AS r2, {json_number("record", "$.regression.MAE")} AS mae,
        {json_number("record", "$.classification.F1")} AS f1,
        {json_number("record", "$.classification.Accuracy")} AS accuracy
    FROM {_RUNS}
)
SELECT run_id,
    CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_type(record, '$.regression') IS DISTINCT FROM 'OBJECT' THEN 'regression'
        WHEN r2 IS NULL THEN 'R2' WHEN mae IS NULL THEN 'MAE'
        WHEN section NOT IN ('NULL', 'OBJECT') THEN 'classification'
        WHEN section = 'OBJECT' AND f1 IS NULL THEN 'F1'
        WHEN section = 'OBJECT' AND accuracy IS NULL THEN 'Accuracy' END AS problem,
    problem IS NULL AS passed, if(passed, r2, NULL) AS r2, if(passed, mae, NULL) AS mae,
    if(passed, f1, NULL) AS f1, if(passed, accuracy, NULL) AS accuracy
FROM metrics
"""

MODEL_VERSIONS = f"""
WITH versions AS (
    SELECT experiment, task, (row_number() OVER registry)::INT AS version, run_id, score AS metric,
        score IS NOT NULL
            AND score > coalesce(max(score) OVER (registry ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-inf')
            AS promoted
    FROM {_MODELS} WHERE status = 'FINISHED' AND json_type(record, '$.' || task) = 'OBJECT'
    WINDOW registry AS (PARTITION BY experiment, task ORDER BY started_at, run_id)
)
SELECT *, CASE WHEN version = max(version) FILTER (promoted) OVER registry THEN 'Production'
    WHEN version = max(version) OVER registry THEN 'Staging' ELSE 'Archived' END AS stage
FROM versions WINDOW registry AS (PARTITION BY experiment, task)
"""

GAINS_OVER_BASELINES = f"""
WITH entries AS (
    SELECT *, unnest(json_keys(others)) AS baseline, unnest(json_extract(others, '$.*')) AS other
    FROM (
        SELECT *, json_extract(record, if(task = 'regression', '$.baselines_reg', '$.baselines_clf')) AS others
        FROM {_MODELS}
    )
),
gains AS (
    SELECT run_id, task, baseline, score AS model_score,
        if(task = 'regression', {json_number("other", "$.R2")}, {json_number("other", "$.F1")}) AS baseline_score,
        model_score - baseline_score AS score_gain,
        if(task = 'regression', {json_number("other", "$.MAE")} - {json_number("record", "$.regression.MAE")}, NULL)
            AS mae_gain,
        score_gain > 0 AS beaten
    FROM entries
)
SELECT *, bool_and(beaten) OVER (PARTITION BY run_id, task) AS beats_best FROM gains WHERE score_gain IS NOT NULL
"""

METRIC_ALERTS = f"""
SELECT run_id, judged_by AS metric, experiment, score AS metric_value, 0.5::DOUBLE AS threshold, 'warning' AS severity
FROM {_MODELS} WHERE score < 0.5
"""

RETRAINING_DECISIONS = f"""
SELECT folder, n_reports, report_path, coalesce({json_text("report", "$.recommendation")}, 'unknown') AS recommendation,
    {json_number("report", "$.dataset_psi")} AS dataset_psi, recommendation <> 'ok' AS triggered
FROM {_LATEST_REPORTS}
"""

LATEST_FINDINGS = f"""
WITH entries AS (
    SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, json_extract(report, '$.features[*]') AS listed FROM {_LATEST_REPORTS})
)
SELECT folder, report_path, n_reports, {json_text("entry", "$.feature")} AS feature,
    {json_number("entry", "$.statistic")} AS statistic, {json_text("entry", "$.severity")} AS severity,
    (row_number() OVER (PARTITION BY folder ORDER BY statistic DESC NULLS LAST, place))::INT AS ordinal
FROM entries WHERE json_type(entry) = 'OBJECT'
"""

PSI_TREND = f"""
SELECT folder, count(*) AS n_reports, list(psi ORDER BY report_path) AS psi_history,
    if(psi_history[-1] > psi_history[1], 'increasing', 'decreasing') AS psi_trend,
    count(*) FILTER ({json_text("report", "$.recommendation")} = 'retrain') AS retrain_triggered
FROM (SELECT *, {json_number("report", "$.dataset_psi")} AS psi FROM {_REPORTS})
WHERE psi IS NOT NULL GROUP BY folder HAVING count(*) >= 2
"""

"""DuckDB SQL for the price model evaluation jobs."""

from lintel.plans.common_sql import ERROR_AGGREGATES, amount


def select_labelled_predictions(dataset: str) -> str:
    """Return a subquery for a dataset's distinct predictions with a finite price and prediction."""
    return f"""(
        SELECT DISTINCT * FROM price_predictions WHERE dataset = '{dataset}' AND isfinite(prix) AND isfinite(prediction)
    )"""


_CONFORMAL_RADII = f"""(
    SELECT model_version, count(*) AS n_calibration,
        list_sort(list(abs(prix - prediction)))[least(count(*), ceil(0.95 * (count(*) + 1))::BIGINT)] AS radius
    FROM {select_labelled_predictions("calibration")} GROUP BY model_version HAVING count(*) >= 2
)"""

ERROR_METRICS = f"""
SELECT model_version, count(*) AS n_rows, {ERROR_AGGREGATES}, avg((prix - prediction) ** 2) AS mse,
    avg(100 * abs(prix - prediction) / abs(prix)) FILTER (prix <> 0) AS mape,
    CASE WHEN r2 >= 0.85 THEN 'excellent' WHEN r2 >= 0.7 THEN 'good' WHEN r2 >= 0.5 THEN 'fair'
        ELSE 'weak' END AS quality
FROM {select_labelled_predictions("test")} GROUP BY model_version
"""

RESIDUALS = f"""
SELECT prediction_id, model_version, prix, prediction, prix - prediction AS residual,
    greatest(-100, least(100, residual / (abs(prix) + 1) * 100)) AS relative_pct,
    min(least(prix, prediction)) OVER model AS axis_min, max(greatest(prix, prediction)) OVER model AS axis_max
FROM {select_labelled_predictions("test")} WINDOW model AS (PARTITION BY model_version)
"""

RESIDUAL_HISTOGRAMS = f"""
WITH measured AS (UNPIVOT ({RESIDUALS}) ON residual, relative_pct INTO NAME measure VALUE x),
spans AS (
    SELECT model_version, measure, if(min(x) = max(x), 0.5, 0) AS pad,
        min(x) - pad AS low, (max(x) + pad - low) / 45 AS width
    FROM measured GROUP BY model_version, measure
)
SELECT model_version, measure, bin::INT AS bin, low + bin * width AS bin_low,
    count(*) FILTER (x >= low + bin * width AND (bin = 44 OR x < low + (bin + 1) * width)) AS n_rows
FROM spans JOIN measured USING (model_version, measure), range(45) every_bin(bin)
GROUP BY ALL
"""

QUINTILE_ERRORS = f"""
WITH sorted AS (
    SELECT model_version, list_sort(list(prix)) AS prices, count(*) - 1 AS top FROM {select_labelled_predictions("test")} GROUP BY 1
),
cut AS (
    SELECT model_version, list_transform(range(6), lambda i:
        prices[top * i // 5 + 1] + (prices[(top * i + 4) // 5 + 1] - prices[top * i // 5 + 1]) * (top * i % 5 / 5)
    ) AS edges
    FROM sorted
)
SELECT model_version, 'Q' || q AS quintile, edges[q] AS price_low, edges[q + 1] AS price_high,
    count(*) AS n_rows, median(abs(prix - prediction)) AS median_abs_error
FROM {select_labelled_predictions("test")} JOIN cut USING (model_version), range(1, 6) quintiles(q)
WHERE list_unique(edges) = 6 AND (prix > edges[q] OR q = 1) AND prix <= edges[q + 1]
GROUP BY ALL
"""

CITY_ERRORS = f"""
SELECT model_version, coalesce(ville, 'inconnu') AS ville, count(*) AS n_rows, {ERROR_AGGREGATES},
    coalesce(r2 < 0.5, false) AS alert
FROM {select_labelled_predictions("test")} LEFT JOIN (SELECT DISTINCT id, ville FROM listings) ON id = listing_id
GROUP BY 1, 2
"""

LIVE_INTERVALS = f"""
SELECT prediction_id, radius, coalesce(isfinite(prediction) AND prediction >= 0, false) AS usable,
    if(usable, greatest(0, prediction - radius), NULL) AS lower_bound,
    if(usable, prediction + radius, NULL) AS upper_bound, upper_bound - lower_bound AS interval_width,
    {amount("if(usable, prediction, NULL)")} || ' MAD [' || {amount("lower_bound")} || ' à ' || {amount("upper_bound")}
        || '] (±' || {amount("interval_width / 2")} || ')' AS formatted
FROM (SELECT DISTINCT * FROM price_predictions WHERE dataset = 'live') JOIN {_CONFORMAL_RADII} USING (model_version)
"""

INTERVAL_COVERAGE = f"""
SELECT model_version, n_calibration, radius, count(*) AS n_test,
    avg((prix BETWEEN greatest(0, prediction - radius) AND prediction + radius)::INT) AS picp,
    avg(prediction + radius - greatest(0, prediction - radius)) AS mpiw,
    picp - 0.95 AS coverage_gap, picp < 0.9 AS needs_recalibration
FROM {select_labelled_predictions("test")} JOIN {_CONFORMAL_RADII} USING (model_version)
WHERE prediction >= 0 GROUP BY 1, 2, 3
"""

"""DuckDB SQL for the constant price baselines."""

from lintel.plans.common_sql import ERROR_AGGREGATES, select_priced

CONSTANT_BASELINES = f"""
WITH guesses AS (
    SELECT unnest(['dummy_mean', 'dummy_median', 'dummy_quantile75']) AS baseline,
        unnest([avg(prix), median(prix), quantile_cont(prix, 0.75)]) AS prediction
    FROM {select_priced("listings")}
)
SELECT baseline, prediction, count(*) AS n_test, {ERROR_AGGREGATES}, avg(100 * abs(prix - prediction) / prix) AS mape
FROM guesses, {select_priced("recent_listings")} GROUP BY 1, 2
"""

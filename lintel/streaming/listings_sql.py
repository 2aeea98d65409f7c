"""DuckDB reference queries for the listing streams' results after all files are processed."""

from lintel.plans.common_sql import (
    BASE_NUMERIC_COLUMNS,
    COLUMNS_NAN_AS_NULL,
    select_priced,
    to_utc,
)
from lintel.plans.drift_sql import PSI_SEVERITY, compare_distributions, unpivot_features

_EVENT_TIME_EXPR = to_utc("coalesce(scraped_at, loaded_at)")

CLEAN_RECENT_LISTINGS_SQL = (
    f"SELECT {COLUMNS_NAN_AS_NULL} FROM {select_priced('recent_listings')}"
)

DAILY_VALIDATION_SQL = f"""
WITH counts AS (
    SELECT {_EVENT_TIME_EXPR}::DATE AS scrape_day, count(*) AS n_rows, count(*) - count(prix) AS n_missing_prix,
        count(*) - count(surface_m2) AS n_missing_surface, count(*) - count(ville) AS n_missing_ville,
        count(*) FILTER (prix NOT BETWEEN 1000 AND 100000000) AS n_bad_prix,
        count(*) FILTER (surface_m2 NOT BETWEEN 5 AND 10000) AS n_bad_surface,
        greatest(n_missing_prix, n_missing_surface, n_missing_ville) / n_rows AS missing,
        greatest(n_bad_prix / greatest(count(prix), 1), n_bad_surface / greatest(count(surface_m2), 1)) AS bad
    FROM (SELECT {COLUMNS_NAN_AS_NULL} FROM recent_listings) GROUP BY 1
)
SELECT * EXCLUDE (missing, bad),
    CASE WHEN missing > 0.5 OR bad >= 0.1 THEN 'error'
        WHEN missing > 0.3 OR bad >= 0.05 THEN 'warning' ELSE 'ok' END AS verdict
FROM counts
"""

WEEKLY_DRIFT_SQL = f"""
WITH arrivals AS (SELECT date_trunc('week', {_EVENT_TIME_EXPR})::DATE AS week_start, * FROM recent_listings),
paired AS (
    SELECT false AS is_ref, * FROM arrivals
    UNION ALL SELECT true, * FROM (SELECT DISTINCT week_start FROM arrivals), listings
)
SELECT week_start, feature, n_cur, psi, {PSI_SEVERITY} AS severity
FROM {compare_distributions(unpivot_features("paired", BASE_NUMERIC_COLUMNS, "is_ref, week_start"), "week_start, feature")}
"""

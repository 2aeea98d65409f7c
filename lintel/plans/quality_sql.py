"""DuckDB SQL for the data quality jobs."""

from lintel.plans.common_sql import COLUMNS_NAN_AS_NULL, union
from lintel.plans.extraction_sql import count_missing_values


def _select_rule_results(table: str) -> str:
    return f"""
    SELECT '{table}' AS source_table, rule_name, n_bad::BIGINT AS n_bad, passed, severity FROM (
        WITH extract_rows AS (SELECT {COLUMNS_NAN_AS_NULL} FROM {table}),
        missing AS (SELECT *, n_missing / greatest(n_rows, 1) AS part FROM {count_missing_values(table)}),
        ranges AS (
            SELECT 'price_range' AS rule_name, count(prix) AS n,
                count(*) FILTER (prix NOT BETWEEN 1000 AND 100000000) AS n_bad
            FROM extract_rows
            UNION ALL
            SELECT 'surface_range', count(surface_m2), count(*) FILTER (surface_m2 NOT BETWEEN 5 AND 10000)
            FROM extract_rows
        ),
        outliers AS (
            SELECT count(prix) AS n, count(*) FILTER (abs(prix - mean) > 4 * deviation) AS n_bad
            FROM extract_rows, (SELECT avg(prix) AS mean, stddev_pop(prix) AS deviation FROM extract_rows)
        )
        SELECT 'non_empty' AS rule_name, (count(*) = 0)::INT AS n_bad, count(*) > 0 AS passed, 'error' AS severity
        FROM extract_rows
        UNION ALL
        SELECT 'required_columns', count(*), count(*) = 0, 'error'
        FROM missing WHERE column_name IN ('prix', 'surface_m2', 'ville') AND part > 0.8
        UNION ALL SELECT unnest(['dtype_prix', 'dtype_surface_m2']), 0, true, 'info'
        UNION ALL
        SELECT 'duplicates', count(*) - count(DISTINCT id), count(*) = count(DISTINCT id), 'warning' FROM extract_rows
        UNION ALL
        SELECT rule_name, n_bad, n_bad / greatest(n, 1) < 0.05, if(n_bad / greatest(n, 1) < 0.1, 'warning', 'error')
        FROM ranges
        UNION ALL
        SELECT 'price_outliers', if(n < 10, 0, n_bad), n < 10 OR n_bad / n < 0.01, if(n < 10, 'info', 'warning')
        FROM outliers
        UNION ALL
        SELECT 'missing_' || column_name, n_missing, part <= 0.3,
            CASE WHEN part > 0.5 THEN 'error' WHEN part > 0.3 THEN 'warning' ELSE 'info' END
        FROM missing
    )"""


RULE_RESULTS = union(
    _select_rule_results(table) for table in ("listings", "recent_listings")
)

VALIDATION_SUMMARY = f"""
SELECT source_table, bool_and(verdict.passed OR severity <> 'error') AS passed,
    if(source_table = 'listings', (SELECT count(*) FROM listings), (SELECT count(*) FROM recent_listings)) AS n_rows,
    (count(*) FILTER (starts_with(rule_name, 'missing_')))::INT AS n_columns,
    (count(*) FILTER (verdict.passed))::INT AS n_passed,
    (count(*) FILTER (NOT verdict.passed AND severity = 'error'))::INT AS n_failed,
    (count(*) FILTER (NOT verdict.passed AND severity = 'warning'))::INT AS n_warnings
FROM ({RULE_RESULTS}) verdict
GROUP BY source_table
"""

EXPECTATIONS = f"""
WITH extract_rows AS (SELECT {COLUMNS_NAN_AS_NULL} FROM listings),
counts AS (
    SELECT 'has_prix' AS expectation, 0::BIGINT AS n_unexpected
    UNION ALL SELECT 'prix_not_null', count(*) FROM extract_rows WHERE prix IS NULL
    UNION ALL SELECT 'prix_positive', count(*) FROM extract_rows WHERE prix NOT BETWEEN 1000 AND 100000000
    UNION ALL SELECT 'surface_positive', count(*) FROM extract_rows WHERE surface_m2 NOT BETWEEN 5 AND 10000
    UNION ALL SELECT 'ville_not_null', count(*) FROM extract_rows WHERE ville IS NULL
)
SELECT *, n_unexpected = 0 AS success, (count(*) FILTER (n_unexpected = 0) OVER ())::INT AS n_passed FROM counts
"""

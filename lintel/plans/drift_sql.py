"""DuckDB reference queries for the drift jobs."""

from collections.abc import Iterable

from lintel.plans.common_sql import (
    BASE_NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    finite_or_null,
    select_priced,
    union,
    with_model_price,
)

PSI_SEVERITY = (
    "CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.2 THEN 'warning' ELSE 'drift' END"
)
_CONFIRMED_SEVERITY = f"if(psi >= 0.1 AND p < 0.05, 'drift', {PSI_SEVERITY})"

_EXTRACTS = "(SELECT true AS is_ref, * FROM listings UNION ALL SELECT false, * FROM recent_listings)"


def unpivot_features(
    relation: str, features: Iterable[str], id_cols: str = "is_ref"
) -> str:
    """Unpivot numeric features to long format, with the value in `x` (null if not finite)."""
    return union(
        f"SELECT {id_cols}, '{name}' AS feature, {finite_or_null(name)} AS x FROM {relation}"
        for name in features
    )


def compare_distributions(
    values_query: str, group_keys: str, min_values: int = 10
) -> str:
    """Compute PSI, the Kolmogorov-Smirnov test and moments per group from (group keys, is_ref, x) rows."""
    return f"""(
        WITH observed AS ({values_query}),
        moments AS (
            SELECT {group_keys}, min(x) AS low, max(x) AS high,
                count(x) FILTER (is_ref) AS n_ref, count(x) FILTER (NOT is_ref) AS n_cur,
                avg(x) FILTER (is_ref) AS ref_mean, avg(x) FILTER (NOT is_ref) AS cur_mean,
                stddev_pop(x) FILTER (is_ref) AS ref_std, stddev_pop(x) FILTER (NOT is_ref) AS cur_std
            FROM observed GROUP BY {group_keys}
        ),
        tallies AS (
            SELECT {group_keys}, x, count(*) FILTER (is_ref) AS r, count(*) FILTER (NOT is_ref) AS c
            FROM observed WHERE x IS NOT NULL GROUP BY {group_keys}, x
        ),
        bins AS (
            SELECT {group_keys}, greatest(sum(r) FILTER (own = bin), 1e-4) AS r,
                greatest(sum(c) FILTER (own = bin), 1e-4) AS c
            FROM (
                SELECT *, len(list_filter(range(1, 10), lambda i: x >= low + i * ((high - low) / 10))) AS own
                FROM tallies JOIN moments USING ({group_keys})
            ), range(10) every_bin(bin)
            GROUP BY {group_keys}, bin
        ),
        stability AS (
            SELECT {group_keys}, sum((c - r) * ln(c / r)) AS divergence
            FROM (
                SELECT {group_keys}, r / sum(r) OVER side AS r, c / sum(c) OVER side AS c
                FROM bins WINDOW side AS (PARTITION BY {group_keys})
            )
            GROUP BY {group_keys}
        ),
        distances AS (
            SELECT {group_keys}, max(gap) AS ks
            FROM (
                SELECT {group_keys}, abs(sum(r) OVER so_far / n_ref - sum(c) OVER so_far / n_cur) AS gap
                FROM tallies JOIN moments USING ({group_keys}) WHERE least(n_ref, n_cur) >= {min_values}
                WINDOW so_far AS (PARTITION BY {group_keys} ORDER BY x)
            )
            GROUP BY {group_keys}
        )
        SELECT *, if(ks IS NULL OR low = high, 0, divergence) AS psi,
            if(z < 0.05, 1, 2 * list_sum(list_transform(range(1, 200),
                lambda k: (-1) ** (k - 1) * exp(-2 * (k * z) ** 2)))) AS p
        FROM (
            SELECT *, ks * sqrt(n_ref / (n_ref + n_cur) * n_cur) AS z
            FROM moments LEFT JOIN stability USING ({group_keys}) LEFT JOIN distances USING ({group_keys})
        )
    )"""


def _chi_square_tests(features: Iterable[str]) -> str:
    values_query = union(
        f"SELECT is_ref, '{name}' AS feature, {name} AS x FROM {_EXTRACTS}"
        for name in features
    )
    return f"""(
        WITH observed AS ({values_query}),
        sizes AS (
            SELECT feature, count(x) FILTER (is_ref) AS n_ref, count(x) FILTER (NOT is_ref) AS n_cur,
                count(DISTINCT x) AS n_categories
            FROM observed GROUP BY feature
        ),
        tallies AS (
            SELECT feature, greatest(count(*) FILTER (is_ref), 1e-4) AS r,
                greatest(count(*) FILTER (NOT is_ref), 1e-4) AS o
            FROM observed WHERE x IS NOT NULL GROUP BY feature, x
        ),
        expected AS (
            SELECT *, r / sum(r) OVER side * sum(o) OVER side AS e FROM tallies WINDOW side AS (PARTITION BY feature)
        ),
        fits AS (
            SELECT sizes.*, if(least(n_ref, n_cur) >= 5 AND n_categories > 1, sum((o - e) ** 2 / e), 0) AS chi2,
                (n_categories - 1) / 2 AS shape
            FROM sizes LEFT JOIN expected USING (feature) GROUP BY feature, n_ref, n_cur, n_categories
        )
        SELECT * EXCLUDE (shape),
        CASE WHEN chi2 = 0 THEN 1 WHEN chi2 > 2000 + 2 * n_categories THEN 0 ELSE 1 - list_sum(list_transform(
            range(2000 + n_categories), lambda k: exp((shape + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(shape + k + 1))
        )) END AS p
        FROM fits
    )"""


NUMERIC_DRIFT = f"""
SELECT feature, n_ref, n_cur, psi, ks, round(p, 4) AS p_value,
    if(ks IS NULL, NULL, ref_mean) AS ref_mean, if(ks IS NULL, NULL, cur_mean) AS cur_mean,
    if(ks IS NULL, NULL, ref_std) AS ref_std, if(ks IS NULL, NULL, cur_std) AS cur_std,
    {_CONFIRMED_SEVERITY} AS severity
FROM {compare_distributions(unpivot_features(_EXTRACTS, (*BASE_NUMERIC_COLUMNS, "annee_construction", "prix")), "feature")}
"""

CATEGORY_DRIFT = f"""
SELECT * EXCLUDE (p), abs(round(p, 4)) AS p_value, if(p < 0.05, 'drift', 'stable') AS severity
FROM {_chi_square_tests(("ville", "quartier", "region", "type_bien", "categorie_prix", "region_label"))}
"""

CITY_DRIFT = f"""
SELECT ville, feature, n_ref, n_cur, psi, {_CONFIRMED_SEVERITY} AS severity
FROM {compare_distributions(unpivot_features(f"{_EXTRACTS} WHERE ville IS NOT NULL", BASE_NUMERIC_COLUMNS, "is_ref, ville"), "ville, feature")}
"""

LISTING_DRIFT_SUMMARY = f"""
WITH findings AS (
    SELECT feature, psi, {_CONFIRMED_SEVERITY} AS severity FROM {compare_distributions(unpivot_features(_EXTRACTS, BASE_NUMERIC_COLUMNS), "feature")}
    UNION ALL SELECT feature, NULL, if(p < 0.05, 'drift', 'stable')
    FROM {_chi_square_tests(("ville", "quartier", "region"))}
)
SELECT (SELECT count(*) FROM listings) AS ref_size, (SELECT count(*) FROM recent_listings) AS cur_size,
    avg(psi) AS dataset_psi,
    coalesce(list(feature ORDER BY feature) FILTER (severity = 'drift'), []) AS drifted_features,
    coalesce(list(feature ORDER BY feature) FILTER (severity = 'warning'), []) AS warning_features,
    CASE WHEN len(drifted_features) / count(*) > 0.3 OR dataset_psi > 0.2 THEN 'retrain'
        WHEN len(drifted_features) > 0 OR dataset_psi > 0.1 THEN 'monitor' ELSE 'ok' END AS recommendation
FROM findings
"""

_LOGGED_PREDICTIONS = """
SELECT DISTINCT prediction_id, model_version, dataset = 'train' AS is_ref, prediction AS x
FROM price_predictions WHERE dataset IN ('train', 'live') AND isfinite(prediction)
"""

PREDICTION_DRIFT = f"""
SELECT model_version, n_ref, n_cur, psi, ks, round(p, 4) AS p_value, ref_mean, cur_mean,
    if(ref_mean = 0, 0, 100 * (cur_mean - ref_mean) / ref_mean) AS mean_shift_pct, {PSI_SEVERITY} AS severity
FROM {compare_distributions(_LOGGED_PREDICTIONS, "model_version", min_values=1)}
WHERE n_ref > 0 AND n_cur > 0
"""

_MODEL_INPUTS = ", ".join((*BASE_NUMERIC_COLUMNS, "ville", "quartier"))

_IMPUTED_NUMERIC_TERMS = union(
    f"SELECT is_ref, term, coalesce({name}, fill) FROM scored JOIN price_model ON term = '{name}'"
    for name in NUMERIC_FEATURES
)

_TERM_VALUES = f"""
WITH sides AS (
    SELECT true AS is_ref, {_MODEL_INPUTS} FROM {select_priced("listings")}
    UNION ALL SELECT false, {_MODEL_INPUTS} FROM (SELECT DISTINCT * FROM valuation_requests)
),
scored AS {with_model_price("sides")}
SELECT is_ref, 'prediction' AS feature, price AS x FROM scored
UNION ALL
SELECT is_ref, term,
    (term IN ('ville_' || coalesce(ville, 'inconnu'), 'quartier_' || coalesce(quartier, 'inconnu')))::DOUBLE
FROM scored, price_model WHERE regexp_matches(term, '^(ville|quartier)_')
UNION ALL
{_IMPUTED_NUMERIC_TERMS}
"""

REQUEST_DRIFT = f"""
SELECT feature, psi, ref_mean, cur_mean, if(feature = 'prediction', {PSI_SEVERITY}, {_CONFIRMED_SEVERITY}) AS severity
FROM {compare_distributions(_TERM_VALUES, "feature")}
"""

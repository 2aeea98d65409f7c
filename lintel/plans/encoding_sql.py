"""DuckDB reference queries for the encoding jobs."""

from lintel.plans.common_sql import (
    NUMERIC_FEATURES,
    select_labelled,
    select_priced,
    union,
    with_interactions,
)

_NUMERIC_FEATURE_STATS = union(f"""
    SELECT {index} AS part, '{name}' AS feature, count({name}) AS n_rows, any_value(fill) AS fill,
        avg(coalesce({name}, fill)) AS center, coalesce(nullif(stddev_pop(coalesce({name}, fill)), 0), 1) AS spread
    FROM training, (SELECT median({name}::DOUBLE) AS fill FROM training)
    """ for index, name in enumerate(NUMERIC_FEATURES))

MODEL_FEATURES = f"""
WITH training AS {with_interactions(select_priced("listings"))},
features AS (
    {_NUMERIC_FEATURE_STATS}
    UNION ALL SELECT 8, 'ville_' || coalesce(ville, 'inconnu'), count(*), NULL, NULL, NULL FROM training GROUP BY 2
    UNION ALL SELECT 9, 'quartier_' || coalesce(quartier, 'inconnu'), count(*), NULL, NULL, NULL
    FROM training GROUP BY 2
)
SELECT feature, (row_number() OVER (ORDER BY part, feature) - 1)::INT AS ordinal, n_rows, fill, center, spread
FROM features WHERE n_rows > 0
"""

_SCALED_NUMERIC_FEATURES = ", ".join(
    f"(SELECT (coalesce(r.{name}, fill) - center) / spread FROM fitted WHERE feature = '{name}') AS {name}"
    for name in NUMERIC_FEATURES
)

FEATURE_MATRIX = f"""
WITH fitted AS ({MODEL_FEATURES}),
slots AS (SELECT feature, (row_number() OVER (ORDER BY ordinal) - 1)::INT AS slot FROM fitted WHERE fill IS NULL),
sides AS (
    SELECT 'train' AS dataset, * FROM {select_priced("listings")}
    UNION ALL SELECT 'test', * FROM {select_priced("recent_listings")}
)
SELECT dataset, id, {_SCALED_NUMERIC_FEATURES},
    (SELECT slot FROM slots WHERE feature = 'ville_' || coalesce(ville, 'inconnu')) AS ville_slot,
    (SELECT slot FROM slots WHERE feature = 'quartier_' || coalesce(quartier, 'inconnu')) AS quartier_slot,
    (SELECT count(*)::INT FROM slots) AS n_slots
FROM {with_interactions("sides")} r
"""

LABEL_INDEX = f"""
WITH counts AS (
    SELECT label, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_eval
    FROM (
        SELECT label, true AS trains FROM {select_labelled("listings")}
        UNION ALL SELECT label, false FROM {select_labelled("recent_listings")}
    )
    GROUP BY label
)
SELECT label, n_train, n_eval,
    CASE WHEN n_train > 0 THEN (row_number() OVER (PARTITION BY n_train > 0 ORDER BY label) - 1)::INT END
        AS class_index,
    (SELECT count(*) >= 2 AND min(n_train) >= 2 AND sum(n_eval) > 0 FROM counts WHERE n_train > 0)
        AS classification_enabled
FROM counts
"""

CLASS_BALANCE = f"""
WITH sizes AS (SELECT label, count(*) AS n_before FROM {select_labelled("listings")} GROUP BY label),
judged AS (
    SELECT label, n_before, smallest / largest AS imbalance_ratio, imbalance_ratio < 0.5 AND smallest >= 2 AS applied,
        if(applied, largest, n_before) AS n_after, greatest(1, least(5, smallest - 1))::INT AS k_neighbors
    FROM sizes, (SELECT min(n_before) AS smallest, max(n_before) AS largest FROM sizes)
)
SELECT *, 100 * n_before / sum(n_before) OVER () AS pct_before, 100 * n_after / sum(n_after) OVER () AS pct_after
FROM judged
"""

"""DuckDB SQL equivalents of the feature store jobs."""

from lintel.plans.common_sql import (
    BASE_NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    COLUMNS_NAN_AS_NULL,
    document,
    json_number,
    json_text,
    select_priced,
)
from lintel.plans.encoding_sql import FEATURE_MATRIX, MODEL_FEATURES

LATEST_PER_ENTITY = """
    row_number() OVER (PARTITION BY group_name, version, entity_id ORDER BY written_at DESC, id DESC) = 1
"""

_PAYLOAD = document("features")

_NON_OVERWRITTEN_ROWS = """(
    SELECT * FROM feature_values v WHERE NOT EXISTS (
        SELECT 1 FROM feature_writes w
        WHERE w.overwrites AND w.group_name = v.group_name AND w.version = v.version AND w.written_at > v.written_at
    )
)"""

CURRENT_ROWS = f"""
SELECT group_name, version, entity_id, id, written_at, features FROM {_NON_OVERWRITTEN_ROWS} QUALIFY {LATEST_PER_ENTITY}
"""

PUBLISHED_FEATURES = f"""
WITH numbers AS (
    SELECT feature, avg(abs(value)) AS mean_abs
    FROM (UNPIVOT (FROM ({FEATURE_MATRIX}) WHERE dataset = 'train')
        ON {", ".join(NUMERIC_FEATURES)} INTO NAME feature VALUE value)
    GROUP BY feature
)
SELECT feature,
    CASE WHEN regexp_matches(lower(feature), 'surface_m2|nb_chambres|nb_salles_bain|etage|age_bien|type_bien')
            THEN 'property_base'
        WHEN regexp_matches(lower(feature), 'ville|region|median_|rank_|prix_median|geo_') THEN 'geographic'
        WHEN regexp_matches(lower(feature), 'mois|annee|saison|jour|trimestre|anciennete') THEN 'temporal'
        ELSE 'property_derived' END AS group_name,
    n_entities, coalesce(numbers.mean_abs, n_rows / n_entities) AS mean_abs
FROM ({MODEL_FEATURES}) LEFT JOIN numbers USING (feature), (SELECT count(*) AS n_entities FROM {select_priced("listings")})
"""

_COMPARED_COLUMNS = "DISTINCT id, struct_pack(prix, surface_m2, ville) AS facts"

UPSERT_OUTCOMES = f"""
WITH earlier AS (SELECT {_COMPARED_COLUMNS} FROM (SELECT {COLUMNS_NAN_AS_NULL} FROM listings)),
later AS (SELECT {_COMPARED_COLUMNS} FROM (SELECT {COLUMNS_NAN_AS_NULL} FROM recent_listings))
SELECT id::VARCHAR AS entity_id, unnest(coalesce(later.facts, earlier.facts)),
    CASE WHEN later.id IS NULL THEN 'kept' WHEN earlier.id IS NULL THEN 'inserted'
        WHEN later.facts IS NOT DISTINCT FROM earlier.facts THEN 'unchanged' ELSE 'updated' END AS outcome
FROM earlier FULL JOIN later USING (id)
"""

GROUP_CATALOG = f"""
WITH calls AS (
    SELECT *, min(written_at) OVER (PARTITION BY group_name) AS first_call FROM feature_writes
    QUALIFY row_number() OVER (PARTITION BY group_name ORDER BY written_at DESC, write_id DESC) = 1
),
counts AS (SELECT group_name, count(DISTINCT (version, entity_id)) AS n FROM {_NON_OVERWRITTEN_ROWS} GROUP BY group_name)
SELECT group_name,
    if(write_id IS NULL, listed.description,
        coalesce(nullif(calls.description, ''), 'Feature group ''' || group_name || ''''))
        AS description,
    coalesce(calls.version, listed.version) AS version, coalesce(calls.features, listed.features) AS features,
    coalesce(listed.created_at, first_call) AS created_at, coalesce(written_at, listed.updated_at) AS updated_at,
    coalesce(n, 0) AS n_entities
FROM feature_groups listed FULL JOIN calls USING (group_name) LEFT JOIN counts USING (group_name)
"""

LIVE_LISTING_LOCATIONS = f"""
SELECT entity_id, {json_text(_PAYLOAD, "$.ville")} AS ville, {json_text(_PAYLOAD, "$.quartier")} AS quartier
FROM ({CURRENT_ROWS})
WHERE group_name = 'geographic' AND version = 'v1'
    AND entity_id IN (SELECT listing_id FROM price_predictions WHERE dataset = 'live')
"""

BASE_FEATURES_AS_OF = f"""
SELECT entity_id, written_at, {", ".join(f"{json_number(_PAYLOAD, '$.' + name)} AS {name}" for name in BASE_NUMERIC_COLUMNS)}
FROM feature_values
WHERE group_name = 'property_base' AND version = 'v1'
    AND epoch_us(written_at) <= epoch_us(TIMESTAMP '2025-06-01 02:00:00')
QUALIFY {LATEST_PER_ENTITY}
"""

POINT_IN_TIME_FEATURES = f"""
WITH written AS (
    SELECT *, {_PAYLOAD} AS payload FROM feature_values WHERE version = 'v1'
    QUALIFY row_number() OVER (PARTITION BY group_name, entity_id, written_at ORDER BY id DESC) = 1
)
SELECT prediction_id, base.written_at AS base_written_at,
    {json_number("base.payload", "$.surface_m2")} AS surface_m2,
    {json_number("base.payload", "$.nb_chambres")} AS nb_chambres,
    pricing.written_at AS pricing_written_at, {json_number("pricing.payload", "$.prix")} AS asking_prix
FROM (SELECT DISTINCT * FROM price_predictions)
ASOF LEFT JOIN (FROM written WHERE group_name = 'property_base') base
    ON listing_id = base.entity_id AND predicted_at >= base.written_at
ASOF LEFT JOIN (FROM written WHERE group_name = 'pricing') pricing
    ON listing_id = pricing.entity_id AND predicted_at >= pricing.written_at
"""


def _select_by_group_precedence(name: str, value: str) -> str:
    precedence_query = (
        f"SELECT min(precedence) FROM held WHERE json_exists(payload, '$.{name}')"
    )
    return f"(SELECT {value} FROM held WHERE entity_id = spine.entity_id AND precedence = ({precedence_query})) AS {name}"


def _json_boolean(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'BOOLEAN' THEN json_extract({value}, '{path}')::BOOLEAN END"


_TRAINING_COLUMNS = ", ".join(
    _select_by_group_precedence(name, extract("payload", f"$.{name}"))
    for extract, names in (
        (json_number, (*BASE_NUMERIC_COLUMNS, "prix")),
        (json_text, ("ville", "quartier", "region")),
        (_json_boolean, ("piscine", "garage")),
    )
    for name in names
)

TRAINING_SET = f"""
WITH held AS (
    SELECT entity_id, {_PAYLOAD} AS payload,
        list_position(['temporal', 'property_base', 'geographic', 'amenities', 'pricing'], group_name) AS precedence
    FROM ({CURRENT_ROWS}) WHERE version = 'v1'
)
SELECT entity_id, {_TRAINING_COLUMNS} FROM held spine WHERE precedence = (SELECT min(precedence) FROM held)
"""

FRESHNESS = f"""
SELECT group_name, max(written_at) AS last_written,
    (epoch_us(TIMESTAMP '2026-01-01') - epoch_us(last_written)) / 3600e6 AS age_hours, age_hours > 24 AS stale
FROM (SELECT group_name FROM feature_groups UNION SELECT group_name FROM feature_values)
LEFT JOIN {_NON_OVERWRITTEN_ROWS} USING (group_name)
GROUP BY group_name
"""

"""DuckDB SQL for the serving jobs."""

from lintel.plans.common_sql import (
    amount,
    document,
    json_number,
    json_text,
    strip_whitespace,
    to_title_case,
    union,
    with_interactions,
    with_model_price,
)

_COUNT_LIMITS = {"nb_chambres": 20, "nb_salles_bain": 10, "etage": 50, "age_bien": 150}

_SERVING_RULES = {
    "rooms": "coalesce(nb_chambres, 0) AS nb_chambres, coalesce(nb_salles_bain, 0) AS nb_salles_bain",
    "quartier": "coalesce(nullif(quartier, ''), 'Autre Secteur') AS quartier",
    "ville": f"{to_title_case('ville')} AS ville",
}
_SERVING_RULES["all"] = ", ".join(_SERVING_RULES.values())

_OUT_OF_BOUNDS = ", ".join(
    f"if({name} NOT BETWEEN 0 AND {limit}, '{name}', NULL)"
    for name, limit in _COUNT_LIMITS.items()
)


def _select_validated_requests(relation: str) -> str:
    return f"""(
        SELECT * REPLACE ({_SERVING_RULES["all"]}, lower({strip_whitespace("type_bien")}) AS type_bien),
            list_sort(list_distinct(coalesce(extra_fields, []) || [
                if(surface_m2 > 0 AND surface_m2 <= 10000, NULL, 'surface_m2'),
                if({strip_whitespace("ville")} <> '', NULL, 'ville'),
                if({strip_whitespace("type_bien")} <> '', NULL, 'type_bien'),
                {_OUT_OF_BOUNDS}
            ])) AS bad_fields
        FROM {relation}
    )"""


def select_scored_requests(relation: str) -> str:
    """Return a subquery that adds each request's status and, if 'ok', its prediction and interval bounds."""
    return f"""(
        SELECT *, CASE WHEN len(bad_fields) > 0 THEN 'invalid_property'
                WHEN isfinite(price) AND price >= 0 THEN 'ok' ELSE 'prediction_failed' END AS status,
            if(status = 'ok', price, NULL) AS prediction,
            if(status = 'ok', greatest(0, price - radius), NULL) AS lower_bound,
            if(status = 'ok', price + radius, NULL) AS upper_bound
        FROM {with_model_price(_select_validated_requests(relation))}
    )"""


DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM valuation_requests)"

SERVING_ROWS = f"""
SELECT * EXCLUDE (caller, received_at, extra_fields, bad_fields)
FROM {with_interactions(_select_validated_requests(DISTINCT_REQUESTS))} WHERE len(bad_fields) = 0
"""

SCORED_REQUESTS = f"""
SELECT request_id, status, bad_fields, if(status = 'ok', type_bien, NULL) AS property_type,
    prediction, lower_bound, upper_bound,
    {amount("prediction")} || ' MAD [' || {amount("lower_bound")} || ' à ' || {amount("upper_bound")} || ']'
        AS formatted
FROM {select_scored_requests(DISTINCT_REQUESTS)}
"""


def _parse_numeric_field(name: str) -> str:
    text_expr = json_text("record", f"$.{name}")
    cast_expr = rf"if(regexp_full_match({text_expr}, '[+-]?\d+(\.\d+)?'), try_cast({text_expr} AS DOUBLE), NULL)"
    return f"coalesce({json_number('record', f'$.{name}')}, {cast_expr})"


_FIELD_EXPRESSIONS = {
    "surface_m2": _parse_numeric_field("surface_m2"),
    **{
        name: json_text("record", f"$.{name}")
        for name in ("ville", "quartier", "type_bien")
    },
    **{
        name: f"if({_parse_numeric_field(name)} % 1 = 0, {_parse_numeric_field(name)}, NULL)"
        for name in _COUNT_LIMITS
    },
}

_TYPE_MISMATCH_CHECKS = ", ".join(
    f"if({name} IS NULL AND json_type(record, '$.{name}') <> 'NULL', '{name}', NULL)"
    for name in _FIELD_EXPRESSIONS
)

_BATCH_RECORDS = f"""
WITH parsed AS (SELECT batch_id, {document("body")} AS body FROM (SELECT DISTINCT * FROM request_batches)),
batches AS (
    SELECT batch_id, json_extract(body, '$.properties[*]') AS entries,
        CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN json_type(body, '$.properties') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            WHEN len(entries) NOT BETWEEN 1 AND 100 THEN 'bad_size'
            WHEN len(list_filter(entries, lambda entry: json_type(entry) = 'OBJECT')) < len(entries) THEN 'bad_entry'
            ELSE 'accepted' END AS status
    FROM parsed
),
records AS (
    SELECT batch_id, item_index, {", ".join(f"{expr} AS {name}" for name, expr in _FIELD_EXPRESSIONS.items())},
        list_filter(json_keys(record), lambda name: name NOT IN {tuple(_FIELD_EXPRESSIONS)}) || [{_TYPE_MISMATCH_CHECKS}] AS extra_fields
    FROM (
        SELECT batch_id, unnest(entries) AS record, (generate_subscripts(entries, 1) - 1)::INT AS item_index
        FROM batches WHERE status = 'accepted'
    )
)
"""

BATCH_VALIDATION_RESULTS = f"""
{_BATCH_RECORDS}
SELECT batch_id, status, n_properties, n_invalid, bad_fields
FROM batches LEFT JOIN (
    SELECT batch_id, count(*)::INT AS n_properties, (count(*) FILTER (len(bad_fields) > 0))::INT AS n_invalid,
        list_sort(list_distinct(flatten(list(bad_fields)))) AS bad_fields
    FROM {_select_validated_requests("records")} GROUP BY batch_id
) USING (batch_id)
"""

SCORED_BATCH_RECORDS = f"""
{_BATCH_RECORDS}
SELECT batch_id, item_index, status, bad_fields, prediction, lower_bound, upper_bound FROM {select_scored_requests("records")}
"""

SERVING_SKEW_SQL = f"""
WITH recent AS (SELECT DISTINCT * FROM recent_listings),
changed AS (
    {union(f"SELECT '{rule}' AS serving_rule, * REPLACE ({expr}) FROM recent" for rule, expr in _SERVING_RULES.items())}
),
shifts AS (
    SELECT serving_rule, served.price - unchanged.price AS shift
    FROM {with_model_price("changed")} served JOIN {with_model_price("recent")} unchanged USING (id)
)
SELECT serving_rule, count(*) AS n_rows, count(*) FILTER (abs(shift) > 0.01) AS n_changed,
    avg(shift) AS mean_shift, avg(abs(shift)) AS mean_abs_shift, max(abs(shift)) AS max_abs_shift
FROM shifts GROUP BY serving_rule
"""

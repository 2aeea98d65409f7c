"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

The queries favour readability over performance and share no code with the jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

BASE_NUMERIC_COLUMNS = (
    "surface_m2",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "age_bien",
)
NUMERIC_FEATURES = (
    *BASE_NUMERIC_COLUMNS,
    "surface_x_chambres",
    "surface_par_chambre",
    "ratio_chambres_bains",
)

_WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]"


def finite_or_null(value: str) -> str:
    """Cast the value to double, returning null if it is not finite."""
    return f"CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE END"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def to_title_case(text: str) -> str:
    """Strip the text and capitalise each consecutive sequence of letters."""
    tokens = rf"regexp_extract_all({strip_whitespace(text)}, '\pL+|\PL+')"
    joined = f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({joined}, '') END"


def amount(value: str) -> str:
    """Round the value half-even to an integer and format it with comma thousands separators."""
    return f"format('{{:,}}', round_even({value}, 0)::BIGINT)"


def to_utc(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def document(text: str) -> str:
    """Parse the text as JSON, returning null if it is invalid."""
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def json_number(value: str, path: str) -> str:
    """Extract the finite number at a JSON path, or null if there is none."""
    number = finite_or_null(
        f"try_cast(json_extract_string({value}, '{path}') AS DOUBLE)"
    )
    return f"CASE WHEN json_type({value}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {number} END"


def json_text(value: str, path: str) -> str:
    """Extract the string at a JSON path, or null if there is none."""
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN json_extract_string({value}, '{path}') END"


def union(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL ".join(queries)


def select_priced(table: str) -> str:
    """Select the distinct rows of a listing table that have a finite, positive price."""
    return f"(SELECT DISTINCT * FROM {table} WHERE isfinite(prix) AND prix > 0)"


def select_labelled(table: str) -> str:
    """Select the priced rows with a non-empty `label`, normalised from `type_bien`."""
    return f"(SELECT * FROM (SELECT *, lower({strip_whitespace('type_bien')}) AS label FROM {select_priced(table)}) WHERE label <> '')"


def with_interactions(relation: str) -> str:
    """Add the three interaction features and replace non-finite areas with null."""
    return f"""(
        SELECT * REPLACE ({finite_or_null("surface_m2")} AS surface_m2),
            {finite_or_null("surface_m2 * nb_chambres")} AS surface_x_chambres,
            {finite_or_null("surface_m2 / (nb_chambres + 1)")} AS surface_par_chambre,
            {finite_or_null("nb_chambres / (nb_salles_bain + 1)")} AS ratio_chambres_bains
        FROM {relation}
    )"""


def with_model_price(relation: str) -> str:
    """Score rows with the saved linear model, adding the predicted `price` and interval `radius`."""

    def lookup_term(name: str, value: str = "weight") -> str:
        return f"coalesce((SELECT {value} FROM price_model WHERE term = {name}), 0)"

    terms = [lookup_term("'intercept'")]
    for name in NUMERIC_FEATURES:
        terms.append(
            lookup_term(
                f"'{name}'",
                f"weight * ((coalesce(r.{name}, fill) - center) / if(spread = 0, 1, spread))",
            )
        )
    terms += [
        lookup_term(f"'{col_name}_' || coalesce(r.{col_name}, 'inconnu')")
        for col_name in ("ville", "quartier")
    ]
    radius = lookup_term("'interval_radius'", "abs(weight)")
    return f"(SELECT r.*, {' + '.join(terms)} AS price, {radius} AS radius FROM {with_interactions(relation)} r)"


ERROR_AGGREGATES = """
    avg(abs(prix - prediction)) AS mae,
    sqrt(avg((prix - prediction) ** 2)) AS rmse,
    CASE WHEN min(prix) < max(prix) THEN 1 - avg((prix - prediction) ** 2) / var_pop(prix) END AS r2
"""

COLUMNS_NAN_AS_NULL = "* REPLACE (if(isnan(prix), NULL, prix) AS prix, if(isnan(surface_m2), NULL, surface_m2) AS surface_m2)"

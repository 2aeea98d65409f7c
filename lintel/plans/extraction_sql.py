"""DuckDB reference queries for the extraction jobs."""

from lintel.plans.common_sql import COLUMNS_NAN_AS_NULL, select_priced


def count_missing_values(table: str) -> str:
    """Count total rows and missing values for each column of a listing table."""
    return f"""(
        SELECT column_name, n_missing::BIGINT AS n_missing, (SELECT count(*) FROM {table}) AS n_rows
        FROM (
            UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT {COLUMNS_NAN_AS_NULL} FROM {table}))
            ON COLUMNS(*) INTO NAME column_name VALUE n_missing
        )
    )"""


MISSING_PROFILE = f"""
SELECT column_name, (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS ordinal,
    n_rows, n_missing, 100 * n_missing / n_rows AS missing_pct
FROM {count_missing_values("listings")}
WHERE n_missing > 0
"""

VILLA_LISTINGS = f"SELECT {COLUMNS_NAN_AS_NULL} FROM listings WHERE type_bien = 'villa'"

CLEAN_LISTINGS = f"SELECT {COLUMNS_NAN_AS_NULL} FROM {select_priced('listings')}"

"""DuckDB reference query for the feature stream's result after all files are processed."""

from lintel.plans.feature_store_sql import LATEST_PER_ENTITY

LATEST_FEATURES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY group_name, version, entity_id) AS n_writes
FROM feature_values QUALIFY {LATEST_PER_ENTITY}
"""

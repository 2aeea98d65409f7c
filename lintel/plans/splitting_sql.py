"""DuckDB SQL for sequential cross-validation folds, the only non-random split."""

from lintel.plans.common_sql import select_priced

CV_FOLDS_SQL = f"SELECT id, (ntile(5) OVER (ORDER BY id) - 1)::INT AS fold FROM {select_priced('listings')}"

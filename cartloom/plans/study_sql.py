"""DuckDB reference queries for the jobs in `study` that do not require model fitting."""

from cartloom.plans.cleaning_sql import CLEAN_ORDER_LINES
from cartloom.plans.features_sql import FEATURE_MATRIX, GAP_TRAINING_ROWS

_RESULTS = {
    "clean_order_lines": f"""
        SELECT * REPLACE (length(eval_set) AS eval_set, length(product_name) AS product_name,
            length(aisle) AS aisle, length(department) AS department)
        FROM ({CLEAN_ORDER_LINES})""",
    "reorder_feature_matrix": FEATURE_MATRIX,
    "gap_training_rows": GAP_TRAINING_ROWS,
}

# An all-null sentinel row keeps the columns of an empty result in the profile. It is subtracted from the counts.
_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS result_name, column_name, count(*) - 1 AS n_rows, count(*) - 1 - count(x) AS n_missing,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
    FROM (SELECT COLUMNS(* EXCLUDE added)::DOUBLE FROM (FROM ({query}) UNION ALL BY NAME SELECT 1 AS added))
        UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name"""
    for name, query in _RESULTS.items()
)

PROFILE_OF_COMPACTED_RESULTS = f"""
WITH basket_orders AS (
    SELECT * REPLACE (days_since_prior_order::FLOAT::DOUBLE AS days_since_prior_order) FROM main.basket_orders
)
{_PROFILES}
"""

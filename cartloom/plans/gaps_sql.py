"""DuckDB reference queries for the jobs in `gaps` that do not require a solver."""

from cartloom.operators.features import USER_FEATURES
from cartloom.plans.features_sql import GAP_TRAINING_ROWS
from cartloom.plans.preparation_sql import scale_column_sql, with_split

_PREPARED_FEATURES = ", ".join(
    f"coalesce({scale_column_sql(name, fitted_on='is_training')}, 0) AS {name}"
    for name in USER_FEATURES
)

GAP_DATASET = f"""
SELECT order_id, user_id, split, {_PREPARED_FEATURES}, days_since_prior_order
FROM (SELECT *, split = 'train' AS is_training FROM ({with_split(GAP_TRAINING_ROWS)}))
"""

_SQUARED_DISTANCE = " + ".join(f"(q.{name} - t.{name}) ** 2" for name in USER_FEATURES)

# Brute-force k-NN search, only suitable for validating results on small tables.
NEAREST_NEIGHBOUR_GAPS = f"""
WITH dataset AS MATERIALIZED ({GAP_DATASET})
SELECT order_id, user_id, split, days_since_prior_order, (
    SELECT avg(gap) FROM (
        SELECT t.days_since_prior_order AS gap FROM dataset t WHERE t.split = 'train'
        ORDER BY round(sqrt({_SQUARED_DISTANCE}), 9), t.order_id LIMIT 9
    )
) AS prediction
FROM dataset q
"""

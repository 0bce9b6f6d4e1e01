"""DuckDB reference queries for the jobs in `reorders` that do not require a fitted model."""

from cartloom.operators.features import REORDER_FEATURES
from cartloom.plans.features_sql import FEATURE_MATRIX
from cartloom.plans.preparation_sql import scale_column_sql, with_split
from cartloom.plans.selection_sql import PRUNING_DECISIONS

_PREPARED_FEATURES = ", ".join(
    f"CASE WHEN '{name}' IN (FROM kept) THEN coalesce({scale_column_sql(name, fitted_on='is_training')}, 0) END AS {name}"
    for name in REORDER_FEATURES
)

REORDER_DATASET = f"""
WITH kept AS MATERIALIZED (SELECT feature FROM ({PRUNING_DECISIONS}) WHERE NOT removed)
SELECT user_id, product_id, split, reordered, {_PREPARED_FEATURES}
FROM (SELECT *, split = 'train' AS is_training FROM ({with_split(FEATURE_MATRIX)}))
"""

"""DuckDB reference queries for the jobs in `preparation`."""

from cartloom.operators.features import PAIR_FEATURES, USER_FEATURES
from cartloom.plans import features_sql
from cartloom.plans.exploration_sql import ORDERS


def with_split(query: str) -> str:
    """Wrap a query to append a `split` column with each user's train/test assignment."""
    return f"""
    SELECT *, CASE
        WHEN dense_rank() OVER (ORDER BY md5('42:' || user_id)) <= ceil(count(DISTINCT user_id) OVER () / 4)
        THEN 'test' ELSE 'train'
    END AS split
    FROM ({query})
    """


def scale_column_sql(
    column: str, method: str = "standard", fitted_on: str = "true"
) -> str:
    """Build a SQL expression that scales a column using statistics from the rows matching the `fitted_on` predicate."""
    min_expr, max_expr, mean_expr, stddev_expr = (
        f"{agg}({column}::DOUBLE) FILTER ({fitted_on}) OVER ()"
        for agg in ("min", "max", "avg", "stddev_pop")
    )
    offset, divisor = (
        (mean_expr, stddev_expr)
        if method == "standard"
        else (min_expr, f"{max_expr} - {min_expr}")
    )
    return f"({column} - {offset}) / CASE WHEN {min_expr} = {max_expr} THEN 1 ELSE {divisor} END"


ORDER_SPLIT = with_split("SELECT order_id, user_id FROM basket_orders")

BALANCED_CLASS_WEIGHTS = f"""
SELECT *,
    count(*) OVER () / (count(DISTINCT reordered) OVER () * count(*) OVER (PARTITION BY reordered)) AS class_weight
FROM ({features_sql.REORDER_LABELS})
"""

STANDARDISED_USER_FEATURES = f"""
SELECT user_id, {", ".join(f"{scale_column_sql(name)} AS {name}" for name in USER_FEATURES)} FROM ({features_sql.USER_FEATURES})
"""

RESCALED_PAIR_FEATURES = f"""
SELECT user_id, product_id, {", ".join(f"{scale_column_sql(name, 'minmax')} AS {name}" for name in PAIR_FEATURES)}
FROM ({features_sql.USER_PRODUCT_FEATURES})
"""

SCALED_LATER_ORDERS = f"""
SELECT * EXCLUDE (is_past) FROM (
    SELECT order_id, is_past,
        {scale_column_sql("order_number", "standard", "is_past")} AS number_standard,
        {scale_column_sql("order_number", "minmax", "is_past")} AS number_minmax,
        {scale_column_sql("days_since_prior_order", "standard", "is_past")} AS gap_standard,
        {scale_column_sql("days_since_prior_order", "minmax", "is_past")} AS gap_minmax
    FROM (SELECT *, eval_set IS NOT DISTINCT FROM 'prior' AS is_past FROM ({ORDERS}))
) WHERE NOT is_past
"""

"""DuckDB reference queries for the jobs in `cleaning`."""

from cartloom.operators.features import REORDER_FEATURES
from cartloom.plans.exploration_sql import ORDER_LINES_WIDE, ORDERS
from cartloom.plans.features_sql import FEATURE_MATRIX


def _impute_median_sql(column: str) -> str:
    return f"coalesce({column}::DOUBLE, median({column}::DOUBLE) OVER ()) AS {column}"


def _winsorize_sql(column: str) -> str:
    lower, upper = (
        f"quantile_cont({column}::DOUBLE, {quantile}) OVER ()"
        for quantile in (0.05, 0.95)
    )
    return f"CASE WHEN {column} IS NOT NULL THEN least(greatest({column}, {lower}), {upper}) END AS {column}"


def _mode_sql(column: str) -> str:
    return f"(SELECT {column} FROM basket_orders WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _impute_orders_sql(passthrough_columns: str, fill_exprs: dict[str, str]) -> str:
    imputed_columns = ", ".join(
        f"coalesce({column}, {expr}) AS {column}" for column, expr in fill_exprs.items()
    )
    n_filled = " + ".join(
        f"(o.{column} IS NULL AND {expr} IS NOT NULL)::INTEGER"
        for column, expr in fill_exprs.items()
    )
    return f"SELECT {passthrough_columns}, {imputed_columns}, {n_filled} AS n_filled FROM ({ORDERS}) o"


def _iqr_filter_ctes(source_sql: str, columns: list[str], tolerance: float) -> str:
    """Build IQR filter CTEs: `left_0` is the source, and `left_<n>` holds the rows that pass the first n filters."""
    ctes = [f"""quartiles_{step} AS MATERIALIZED (
            SELECT count(*) AS n_before, quantile_cont({column}::DOUBLE, 0.25) AS q1,
                quantile_cont({column}::DOUBLE, 0.75) AS q3
            FROM left_{step - 1}
        ), left_{step} AS MATERIALIZED (
            FROM left_{step - 1} WHERE (SELECT q1 = q3 FROM quartiles_{step}) OR {column}
                BETWEEN (SELECT q1 - 1.5 * (q3 - q1) - {tolerance} FROM quartiles_{step})
                AND (SELECT q3 + 1.5 * (q3 - q1) + {tolerance} FROM quartiles_{step})
        )""" for step, column in enumerate(columns, start=1)]
    return ", ".join([f"left_0 AS MATERIALIZED ({source_sql})", *ctes])


def _histogram_sql(source_sql: str) -> str:
    """Build a query for a 30-bin histogram of `x` per `column_name` and `stage` in `source_sql`."""
    return f"""
    WITH staged AS MATERIALIZED (
        SELECT column_name, stage, x, min(x) OVER same AS lo, max(x) OVER same AS hi
        FROM ({source_sql}) WHERE x IS NOT NULL WINDOW same AS (PARTITION BY column_name, stage)
    ), bins AS (
        SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 30 END))::INTEGER AS bin_no
        FROM (SELECT DISTINCT column_name, stage, lo, hi FROM staged)
    ), counts AS (
        SELECT column_name, stage, count(*) AS n,
            CASE WHEN lo = hi THEN 0 WHEN x = hi THEN 29 ELSE floor(30 * (x - lo) / (hi - lo)) END::INTEGER AS bin_no
        FROM staged GROUP BY ALL
    )
    SELECT column_name, stage, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start,
        lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end, coalesce(n, 0) AS n_values
    FROM bins LEFT JOIN counts USING (column_name, stage, bin_no)
    """


FILLED_LINES = f"""
SELECT * REPLACE (
    {_impute_median_sql("add_to_cart_order")}, {_impute_median_sql("reordered")}, {_impute_median_sql("order_number")},
    {_impute_median_sql("order_dow")}, {_impute_median_sql("order_hour_of_day")},
    coalesce(days_since_prior_order, 0) AS days_since_prior_order
) FROM ({ORDER_LINES_WIDE})
"""

CLEAN_ORDER_LINES = f"""
SELECT * REPLACE ({_winsorize_sql("add_to_cart_order")}, {_winsorize_sql("days_since_prior_order")}) FROM ({FILLED_LINES})
"""

_BOUNDED_VALUES = f"""
SELECT *, quantile_cont(x, 0.05) OVER same AS lower_bound, quantile_cont(x, 0.95) OVER same AS upper_bound
FROM (
    SELECT unnest(['days_since_prior_order', 'add_to_cart_order']) AS column_name,
        unnest([days_since_prior_order, add_to_cart_order]) AS x
    FROM ({FILLED_LINES})
) WINDOW same AS (PARTITION BY column_name)
"""

WINSORIZE_REPORT = f"""
SELECT *, 100 * n_clipped / nullif(n_rows, 0) AS pct_clipped, 100 * n_at_bound / nullif(n_rows, 0) AS pct_at_bound
FROM (
    SELECT column_name, count(v.column_name) AS n_rows, lower_bound, upper_bound,
        count(*) FILTER (x NOT BETWEEN lower_bound AND upper_bound) AS n_clipped,
        count(x) FILTER (least(greatest(x, lower_bound), upper_bound) IN (lower_bound, upper_bound)) AS n_at_bound
    FROM (VALUES ('days_since_prior_order'), ('add_to_cart_order')) names (column_name)
    LEFT JOIN ({_BOUNDED_VALUES}) v USING (column_name) GROUP BY ALL
)
"""

OUTLIER_HISTOGRAM = _histogram_sql(f"""
FROM (SELECT *, unnest(['before', 'after']) AS stage FROM ({_BOUNDED_VALUES}))
WHERE stage = 'before' OR x BETWEEN lower_bound AND upper_bound
""")

_LINE_STEPS = _iqr_filter_ctes(
    ORDER_LINES_WIDE, ["days_since_prior_order", "add_to_cart_order"], 0
)

LINES_WITHOUT_OUTLIERS = f"""
WITH {_LINE_STEPS} SELECT order_id, product_id, user_id, days_since_prior_order, add_to_cart_order FROM left_2
"""

IQR_OUTLIER_HISTOGRAM = _histogram_sql(f"""
WITH {_LINE_STEPS}
SELECT 'days_since_prior_order' AS column_name, 'before' AS stage, days_since_prior_order AS x FROM left_0
UNION ALL SELECT 'days_since_prior_order', 'after', days_since_prior_order FROM left_1
UNION ALL SELECT 'add_to_cart_order', 'before', add_to_cart_order FROM left_1
UNION ALL SELECT 'add_to_cart_order', 'after', add_to_cart_order FROM left_2
""")

_TRIM_STEPS = " UNION ALL ".join(
    f"""SELECT {step} AS round_no, '{feature}' AS feature, *, n_before - (SELECT count(*) FROM left_{step}) AS n_removed
    FROM quartiles_{step}"""
    for step, feature in enumerate(REORDER_FEATURES, start=1)
)

FEATURE_TRIM_REPORT = f"""
WITH {_iqr_filter_ctes(FEATURE_MATRIX, REORDER_FEATURES, 1e-9)}
SELECT *, 100 * n_removed / nullif(n_before, 0) AS pct_removed FROM ({_TRIM_STEPS})
"""

WINSORIZED_FEATURES = f"""
SELECT user_id, product_id, {_winsorize_sql("up_last_order_number")}, {_winsorize_sql("product_avg_cart_position")},
    {_winsorize_sql("user_orders_x_product_orders")}
FROM ({FEATURE_MATRIX})
"""

MEAN_FILLED_ORDERS = _impute_orders_sql(
    "order_id",
    {
        column: f"avg(o.{column}) OVER ()"
        for column in ("order_hour_of_day", "days_since_prior_order")
    },
)

MEDIAN_FILLED_LINES = f"""
SELECT order_id, product_id, {_impute_median_sql("add_to_cart_order")}, l.add_to_cart_order IS NULL AS was_missing
FROM prior_lines l
"""

MODE_FILLED_ORDERS = _impute_orders_sql(
    "order_id",
    {
        column: _mode_sql(column)
        for column in ("eval_set", "order_dow", "order_hour_of_day")
    },
)

SENTINEL_FILLED_ORDERS = _impute_orders_sql(
    "order_id, user_id",
    {
        "eval_set": "'MISSING'",
        "order_number": "-999",
        "order_dow": "-999",
        "order_hour_of_day": "-999",
        "days_since_prior_order": "0",
    },
)

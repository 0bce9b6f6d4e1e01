"""DuckDB reference queries for the jobs in `exploration`."""

from cartloom.sources.schemas import BASKET_SCHEMAS

ORDERS = """
SELECT * REPLACE (CASE WHEN NOT isnan(days_since_prior_order) THEN days_since_prior_order END AS days_since_prior_order)
FROM basket_orders
"""

PRODUCT_CATALOG = """
SELECT product_id, product_name, aisle_id, department_id, aisle, department
FROM products JOIN aisles USING (aisle_id) JOIN departments USING (department_id)
"""

ORDER_LINES_WIDE = f"""
SELECT * FROM prior_lines JOIN ({ORDERS}) USING (order_id) JOIN ({PRODUCT_CATALOG}) USING (product_id)
"""

ORDER_HISTORY = f"""
SELECT l.*, user_id, order_number, days_since_prior_order, order_dow, order_hour_of_day
FROM prior_lines l LEFT JOIN ({ORDERS}) USING (order_id)
"""

_WIDE_COLUMNS = sorted(
    {name for schema in BASKET_SCHEMAS.values() for name in schema.names}
)
_MISSING_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_missing FROM wide"
    for name in _WIDE_COLUMNS
)

MISSING_VALUE_PROFILE = f"""
WITH wide AS MATERIALIZED ({ORDER_LINES_WIDE})
SELECT *, 100 * n_missing / nullif(n_rows, 0) AS pct_missing, n_missing > 0 AS needs_filling FROM ({_MISSING_COUNTS})
"""

JOIN_LOSS_AUDIT = """
SELECT
    table_name,
    CASE
        WHEN o.order_id IS NULL THEN 'no_order'
        WHEN p.product_id IS NULL THEN 'no_product'
        WHEN a.aisle_id IS NULL THEN 'no_aisle'
        WHEN d.department_id IS NULL THEN 'no_department'
        ELSE 'matched'
    END AS outcome,
    count(*) AS n_lines,
    count(DISTINCT l.order_id) AS n_orders,
    count(DISTINCT l.product_id) AS n_products,
    count(*) - count(DISTINCT (l.order_id, l.product_id)) AS n_repeats
FROM (SELECT 'prior_lines' AS table_name, * FROM prior_lines UNION ALL SELECT 'train_lines', * FROM train_lines) l
LEFT JOIN basket_orders o ON o.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
LEFT JOIN departments d ON d.department_id = p.department_id
GROUP BY ALL
"""

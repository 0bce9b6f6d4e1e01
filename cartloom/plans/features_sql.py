"""DuckDB reference queries for the jobs in `features`."""

from cartloom.plans.exploration_sql import ORDER_HISTORY, ORDER_LINES_WIDE, ORDERS

USER_FEATURES = f"""
WITH baskets AS (
    SELECT user_id, count(DISTINCT order_id) AS user_total_orders, count(*) AS user_total_items,
        avg(reordered) AS user_reorder_rate, count(*) / count(DISTINCT order_id) AS user_avg_basket_size
    FROM prior_lines JOIN basket_orders USING (order_id) GROUP BY user_id
), rhythm AS (
    SELECT user_id, coalesce(avg(gap) FILTER (gap > 0), 0) AS mean_days_between_orders,
        coalesce(first(gap ORDER BY order_number DESC NULLS LAST, order_id DESC) FILTER (gap IS NOT NULL), 0)
            AS last_days_since_prior
    FROM (SELECT *, days_since_prior_order AS gap FROM ({ORDERS}) SEMI JOIN prior_lines USING (order_id))
    GROUP BY user_id
)
SELECT * FROM baskets JOIN rhythm USING (user_id)
"""

PRODUCT_FEATURES = f"""
SELECT product_id, count(DISTINCT order_id) AS product_orders, count(DISTINCT user_id) AS product_users,
    avg(reordered) AS product_reorder_rate, avg(add_to_cart_order) AS product_avg_cart_position,
    avg(order_number) AS product_avg_order_number, max(order_number) AS product_max_order_number,
    CASE WHEN max(order_number) = 0 THEN 0 ELSE avg(order_number) / max(order_number) END AS product_trend_rate
FROM ({ORDER_HISTORY}) GROUP BY product_id
"""

PAIR_FEATURES_OF_LINES = """
SELECT user_id, product_id, count(*) AS up_purchase_count, avg(reordered) AS up_avg_reorder_rate,
    max(order_number) AS up_last_order_number,
    coalesce(max(max(order_number)) OVER (PARTITION BY user_id) - max(order_number), 0) AS up_orders_since_last_purchase
FROM {lines} JOIN basket_orders USING (order_id) GROUP BY user_id, product_id
"""

USER_PRODUCT_FEATURES = PAIR_FEATURES_OF_LINES.format(lines="prior_lines")

NEXT_ORDER_LINES = (
    "SELECT l.*, user_id FROM train_lines l JOIN basket_orders USING (order_id)"
)

REORDER_LABELS = f"""
SELECT user_id, product_id,
    EXISTS (
        FROM ({NEXT_ORDER_LINES}) n WHERE n.user_id = c.user_id AND n.product_id = c.product_id AND n.reordered = 1
    )::INTEGER AS reordered
FROM (SELECT DISTINCT user_id, product_id FROM ({ORDER_LINES_WIDE})) c
"""

LABEL_COVERAGE = f"""
WITH labelled AS MATERIALIZED ({REORDER_LABELS}), next_products AS (
    SELECT user_id, count(*) AS n_next, count(*) - count(reordered) AS n_new
    FROM (SELECT DISTINCT user_id, product_id FROM ({NEXT_ORDER_LINES})) LEFT JOIN labelled USING (user_id, product_id)
    GROUP BY user_id
)
SELECT user_id, n_candidates, n_positive, coalesce(n_next, 0) AS n_next_products, coalesce(n_new, 0) AS n_unreachable,
    n_next IS NOT NULL AS outcome_known
FROM (SELECT user_id, count(*) AS n_candidates, sum(reordered)::BIGINT AS n_positive FROM labelled GROUP BY user_id)
LEFT JOIN next_products USING (user_id)
"""

FEATURE_MATRIX = f"""
SELECT * EXCLUDE (mean_days_between_orders, last_days_since_prior),
    ln(1 + up_purchase_count) AS log_up_purchase_count,
    user_total_orders * up_purchase_count AS user_orders_x_up_count,
    user_total_orders * product_orders AS user_orders_x_product_orders
FROM ({REORDER_LABELS})
LEFT JOIN ({USER_FEATURES}) USING (user_id)
LEFT JOIN ({PRODUCT_FEATURES}) USING (product_id)
LEFT JOIN ({USER_PRODUCT_FEATURES}) USING (user_id, product_id)
"""

GAP_TRAINING_ROWS = f"""
SELECT order_id, u.*, days_since_prior_order FROM ({ORDERS}) JOIN ({USER_FEATURES}) u USING (user_id)
WHERE eval_set = 'train' AND days_since_prior_order IS NOT NULL
"""

"""DuckDB reference queries for the final tables in `incremental` that have no batch equivalent."""

from cartloom.plans.baselines_sql import CONFUSION_COLUMNS, PURCHASE_SHARE_RULE
from cartloom.plans.exploration_sql import ORDERS
from cartloom.plans.features_sql import NEXT_ORDER_LINES, PAIR_FEATURES_OF_LINES
from cartloom.plans.ingest_sql import LOADED_LINES

CURRENT_ORDERS = f"""
WITH order_lines AS MATERIALIZED (FROM ({LOADED_LINES}) WHERE source_table = 'basket_orders'), delivered AS (
    SELECT vals[1]::BIGINT AS order_id, vals[2]::BIGINT, vals[3], vals[4]::INTEGER, vals[5]::INTEGER,
        vals[6]::INTEGER, vals[7]::DOUBLE, line_id
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY vals[1]::BIGINT ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT *, NULL::BIGINT AS source_line_id FROM ({ORDERS}) ANTI JOIN delivered USING (order_id)
UNION ALL FROM delivered
"""

FINAL_REORDER_METRICS = f"""
SELECT count(DISTINCT user_id) AS n_users, {CONFUSION_COLUMNS}
FROM ({PURCHASE_SHARE_RULE}) SEMI JOIN ({NEXT_ORDER_LINES}) USING (user_id)
"""

REFRESHED_PAIR_FEATURES = PAIR_FEATURES_OF_LINES.format(
    lines="(FROM prior_lines UNION ALL FROM train_lines)"
)

"""DuckDB reference queries for the jobs in `baselines`."""

from cartloom.operators.features import REORDER_FEATURES
from cartloom.plans.features_sql import FEATURE_MATRIX, GAP_TRAINING_ROWS
from cartloom.plans.preparation_sql import with_split

PURCHASE_SHARE_RULE = f"""
SELECT user_id, product_id, reordered, up_purchase_count / user_total_orders AS score FROM ({FEATURE_MATRIX})
"""

CONFUSION_COLUMNS = """
count(*) FILTER (score > 0.5 AND reordered = 1) AS tp, count(*) FILTER (score > 0.5 AND reordered = 0) AS fp,
count(*) FILTER (score <= 0.5 AND reordered = 1) AS fn, count(*) FILTER (score <= 0.5 AND reordered = 0) AS tn,
coalesce((tp + tn) / nullif(count(*), 0), 0) AS accuracy,
coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
"""


def _rank_by_score_sql(source_sql: str, partition_by: str) -> str:
    """Build a query that adds each row's mid-rank by ascending score and the precision at its score threshold."""
    return f"""
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(reordered) OVER (PARTITION BY {partition_by} ORDER BY score DESC) AS precision_here
    FROM ({source_sql}) WHERE score IS NOT NULL WINDOW rising AS (PARTITION BY {partition_by} ORDER BY score)
    """


_ROC_AUC = """
(avg(mid_rank) FILTER (reordered = 1) - (sum(reordered) + 1) / 2) / nullif(sum(1 - reordered), 0) AS roc_auc
"""
_AVG_PRECISION = "CASE WHEN min(reordered) = 0 THEN avg(precision_here) FILTER (reordered = 1) END AS avg_precision"

RULE_METRICS = f"""
SELECT {CONFUSION_COLUMNS}, {_ROC_AUC}, {_AVG_PRECISION} FROM ({_rank_by_score_sql(PURCHASE_SHARE_RULE, "true")})
"""

_RULE_BY_DEPARTMENT = f"FROM ({PURCHASE_SHARE_RULE}) JOIN products USING (product_id)"

AVERAGE_PRECISION_BY_DEPARTMENT = f"""
SELECT department_id, count(*) AS n_pairs, sum(reordered)::BIGINT AS n_positive, {_AVG_PRECISION}
FROM ({_rank_by_score_sql(_RULE_BY_DEPARTMENT, "department_id")}) GROUP BY department_id
"""

_FEATURE_SCORES = f"""
SELECT reordered, unnest({REORDER_FEATURES}) AS feature,
    round(unnest([{", ".join(f"{name}::DOUBLE" for name in REORDER_FEATURES)}]), 9) AS score
FROM ({FEATURE_MATRIX})
"""

ROC_AUC_BY_FEATURE = f"""
SELECT feature, count(*) FILTER (reordered = 1) AS n_positive, count(*) FILTER (reordered = 0) AS n_negative, {_ROC_AUC}
FROM (SELECT unnest({REORDER_FEATURES}) AS feature) LEFT JOIN ({_rank_by_score_sql(_FEATURE_SCORES, "feature")}) USING (feature)
GROUP BY feature
"""

_BASELINE_ERRORS = f"""
SELECT split, days_since_prior_order AS truth, unnest(['mean_gap', 'last_gap']) AS baseline,
    abs(unnest([mean_days_between_orders, last_days_since_prior]) - days_since_prior_order) AS miss
FROM ({with_split(GAP_TRAINING_ROWS)})
"""

GAP_BASELINE_METRICS = f"""
SELECT baseline, count(miss) AS n_rows, avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(miss) AS mae,
    CASE WHEN min(truth) = max(truth) THEN (mse = 0)::DOUBLE ELSE 1 - mse / var_pop(truth) END AS r2
FROM (VALUES ('mean_gap'), ('last_gap')) names (baseline) LEFT JOIN ({_BASELINE_ERRORS}) USING (baseline)
GROUP BY baseline
"""

GAP_BASELINE_HIT_RATES = f"""
SELECT baseline, split, count(*) AS n_rows, count(*) FILTER (miss <= 3) AS n_within, n_within / n_rows AS accuracy
FROM ({_BASELINE_ERRORS}) GROUP BY baseline, split
"""

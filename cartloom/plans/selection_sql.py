"""DuckDB reference queries for the jobs in `selection`."""

from cartloom.operators.features import REORDER_FEATURES
from cartloom.plans.cleaning import LINE_NUMERIC_COLUMNS
from cartloom.plans.exploration_sql import ORDER_HISTORY
from cartloom.plans.features_sql import FEATURE_MATRIX
from cartloom.plans.preparation_sql import with_split


def _pair_statistics(source_sql: str, columns: list[str]) -> str:
    """Build a query returning the absolute correlation and both variances for each column pair at positions a < b."""
    pair_structs = ", ".join(
        f"""{{a: {a}, b: {b}, feature_a: '{col_a}', feature_b: '{col_b}', n_rows: count({col_a}::DOUBLE + {col_b}),
            abs_corr: nullif(abs(corr({col_a}, {col_b})), 'NaN'::DOUBLE),
            variance_a: var_samp({col_a}), variance_b: var_samp({col_b})}}"""
        for a, col_a in enumerate(columns)
        for b, col_b in enumerate(columns)
        if a < b
    )
    return f"""
    SELECT *, CASE WHEN variance_a >= variance_b THEN feature_b ELSE feature_a END AS weaker,
        row_number() OVER (ORDER BY round(abs_corr, 9) DESC NULLS LAST, a, b)::INTEGER AS pair_rank
    FROM (SELECT unnest(pairs, recursive := true) FROM (SELECT [{pair_structs}] AS pairs FROM ({source_sql})))
    """


_ALL_PAIRS = _pair_statistics(FEATURE_MATRIX, REORDER_FEATURES)
_TRAINING_PAIRS = _pair_statistics(
    f"FROM ({with_split(FEATURE_MATRIX)}) WHERE split = 'train'", REORDER_FEATURES
)

FEATURE_CORRELATIONS = (
    f"SELECT feature_a, feature_b, n_rows, abs_corr FROM ({_ALL_PAIRS})"
)

LINE_CORRELATIONS = f"""
SELECT feature_a AS column_a, feature_b AS column_b, n_rows, abs_corr
FROM ({_pair_statistics(ORDER_HISTORY, LINE_NUMERIC_COLUMNS)})
"""

TOP_FEATURE_CORRELATIONS = f"""
SELECT pair_rank, feature_a, feature_b, abs_corr FROM ({_ALL_PAIRS}) WHERE abs_corr > 0.1 AND pair_rank <= 5
"""

COLLINEAR_PAIR_RANKING = f"""
SELECT pair_rank, feature_a, feature_b, abs_corr, CASE WHEN abs_corr > 0.9 THEN 'red' ELSE 'orange' END AS band,
    weaker AS removed_feature
FROM ({_TRAINING_PAIRS}) WHERE abs_corr > 0.85 AND pair_rank <= 10
"""

PRUNING_DECISIONS = f"""
SELECT feature, any_value(variance) AS sample_variance, (count(*) FILTER (abs_corr > 0.85))::INTEGER AS n_collinear,
    count(*) FILTER (abs_corr > 0.85 AND weaker = feature) > 0 AS removed
FROM (
    SELECT abs_corr, weaker, unnest([feature_a, feature_b]) AS feature, unnest([variance_a, variance_b]) AS variance
    FROM ({_TRAINING_PAIRS})
) GROUP BY feature
"""

KEPT_FEATURE_CORRELATIONS = f"""
WITH measured AS MATERIALIZED ({_TRAINING_PAIRS}), removed AS (SELECT weaker FROM measured WHERE abs_corr > 0.85)
SELECT feature_a, feature_b, n_rows, abs_corr FROM measured
WHERE feature_a NOT IN (FROM removed) AND feature_b NOT IN (FROM removed)
"""

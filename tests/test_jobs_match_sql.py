"""Compare every job expressible in SQL with its reference query on ordinary, edge-case, blank and empty tables."""

import pytest

from cartloom.plans import (
    baselines,
    baselines_sql,
    cleaning,
    cleaning_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    gaps,
    gaps_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    reorders,
    reorders_sql,
    selection,
    selection_sql,
    study,
    study_sql,
)
from cartloom.session import map_concurrently
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingest.load_basket_csv_files: ingest_sql.LOAD_REPORT,
    ingest.infer_csv_column_types: ingest_sql.INFERRED_COLUMN_TYPES,
    ingest.parse_product_csv: ingest_sql.PARSED_PRODUCTS,
    ingest.check_basket_tables: ingest_sql.TABLE_INTEGRITY,
    ingest.profile_basket_tables: ingest_sql.VALUE_PROFILE,
    ingest.narrow_numeric_types: ingest_sql.NARROW_TYPES,
    ingest.encode_low_cardinality: ingest_sql.CATEGORY_DICTIONARY,
    ingest.compact_basket_tables: ingest_sql.FOOTPRINT_REPORT,
    exploration.product_catalog: exploration_sql.PRODUCT_CATALOG,
    exploration.order_lines_wide: exploration_sql.ORDER_LINES_WIDE,
    exploration.order_history: exploration_sql.ORDER_HISTORY,
    exploration.missing_value_profile: exploration_sql.MISSING_VALUE_PROFILE,
    exploration.join_loss_audit: exploration_sql.JOIN_LOSS_AUDIT,
    features.user_features: features_sql.USER_FEATURES,
    features.product_features: features_sql.PRODUCT_FEATURES,
    features.user_product_features: features_sql.USER_PRODUCT_FEATURES,
    features.next_order_lines: features_sql.NEXT_ORDER_LINES,
    features.reorder_labels: features_sql.REORDER_LABELS,
    features.label_coverage: features_sql.LABEL_COVERAGE,
    features.reorder_feature_matrix: features_sql.FEATURE_MATRIX,
    features.gap_training_rows: features_sql.GAP_TRAINING_ROWS,
    cleaning.clean_order_lines: cleaning_sql.CLEAN_ORDER_LINES,
    cleaning.winsorize_report: cleaning_sql.WINSORIZE_REPORT,
    cleaning.outlier_histogram: cleaning_sql.OUTLIER_HISTOGRAM,
    cleaning.remove_outliers_iqr: cleaning_sql.LINES_WITHOUT_OUTLIERS,
    cleaning.iqr_outlier_histogram: cleaning_sql.IQR_OUTLIER_HISTOGRAM,
    cleaning.trim_feature_outliers: cleaning_sql.FEATURE_TRIM_REPORT,
    cleaning.winsorize_features: cleaning_sql.WINSORIZED_FEATURES,
    cleaning.impute_mean: cleaning_sql.MEAN_FILLED_ORDERS,
    cleaning.impute_median: cleaning_sql.MEDIAN_FILLED_LINES,
    cleaning.impute_most_frequent: cleaning_sql.MODE_FILLED_ORDERS,
    cleaning.impute_sentinel: cleaning_sql.SENTINEL_FILLED_ORDERS,
    selection.feature_correlation_matrix: selection_sql.FEATURE_CORRELATIONS,
    selection.line_correlation_matrix: selection_sql.LINE_CORRELATIONS,
    selection.top_feature_correlations: selection_sql.TOP_FEATURE_CORRELATIONS,
    selection.prune_collinear_features: selection_sql.PRUNING_DECISIONS,
    selection.collinear_pair_ranking: selection_sql.COLLINEAR_PAIR_RANKING,
    selection.kept_feature_correlations: selection_sql.KEPT_FEATURE_CORRELATIONS,
    preparation.user_holdout_split: preparation_sql.ORDER_SPLIT,
    preparation.balanced_class_weights: preparation_sql.BALANCED_CLASS_WEIGHTS,
    preparation.scale_standard: preparation_sql.STANDARDISED_USER_FEATURES,
    preparation.scale_minmax: preparation_sql.RESCALED_PAIR_FEATURES,
    preparation.apply_fitted_scaler: preparation_sql.SCALED_LATER_ORDERS,
    baselines.classification_metrics: baselines_sql.RULE_METRICS,
    baselines.average_precision_by_department: baselines_sql.AVERAGE_PRECISION_BY_DEPARTMENT,
    baselines.roc_auc_by_feature: baselines_sql.ROC_AUC_BY_FEATURE,
    baselines.regression_metrics: baselines_sql.GAP_BASELINE_METRICS,
    baselines.tolerance_accuracy: baselines_sql.GAP_BASELINE_HIT_RATES,
    reorders.reorder_dataset: reorders_sql.REORDER_DATASET,
    gaps.gap_dataset: gaps_sql.GAP_DATASET,
    gaps.gap_knn: gaps_sql.NEAREST_NEIGHBOUR_GAPS,
    incremental.stream_order_upserts: incremental_sql.CURRENT_ORDERS,
    incremental.stream_order_lines_wide: exploration_sql.ORDER_LINES_WIDE,
    incremental.stream_user_features: features_sql.USER_FEATURES,
    incremental.stream_product_features: features_sql.PRODUCT_FEATURES,
    incremental.stream_reorder_metrics: incremental_sql.FINAL_REORDER_METRICS,
    incremental.refresh_user_product_features: incremental_sql.REFRESHED_PAIR_FEATURES,
    study.datasets_from_compacted_tables: study_sql.PROFILE_OF_COMPACTED_RESULTS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(
    spark, subtests, job, small_shop, odd_shop, blank_shop, empty_shop
):
    data_dirs = {
        "ordinary": small_shop,
        "odd": odd_shop,
        "blank": blank_shop,
        "empty": empty_shop,
    }
    results = map_concurrently(
        spark, lambda data_dir: job(spark, data_dir).toArrow(), data_dirs.values()
    )
    for (dataset_name, data_dir), result in zip(
        data_dirs.items(), results, strict=True
    ):
        with subtests.test(dataset_name):
            assert_same_rows(result, run_sql(SQL_BY_JOB[job], data_dir))

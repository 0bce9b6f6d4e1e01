"""Jobs that orchestrate multiple stages of the study."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.rows import (
    explode_structs,
    make_struct,
    create_small_dataframe,
    union_all,
)
from cartloom.operators.compaction import COMPACT_FOLDER, compact_tables
from cartloom.operators.features import REORDER_FEATURES
from cartloom.operators.metrics import CLASSIFICATION_METRICS
from cartloom.operators.profiling import value_profile
from cartloom.plans.cleaning import (
    LONG_TAILED_COLUMNS,
    materialize_raw_lines,
    write_cleaned_lines,
)
from cartloom.plans.gaps import REGRESSOR_METRICS, REGRESSORS, compare_regressors
from cartloom.plans.reorders import CLASSIFIERS, compare_classifiers
from cartloom.plans.selection import strongest_correlations
from cartloom.plans.workspace import Settings, Workspace
from cartloom.session import map_concurrently

SWEEP_SETTINGS = {
    "default": Settings(),
    "strict": Settings(
        test_share=0.5,
        seed=7,
        corr_threshold=0.7,
        clip_lower=0.1,
        clip_upper=0.2,
        tolerance_days=1,
    ),
    "loose": Settings(
        test_share=0.125,
        seed=99,
        corr_threshold=0.95,
        clip_lower=0,
        clip_upper=0.01,
        tolerance_days=7,
    ),
}

_RESULTS_SCHEMA = """run_name string, gap_lower double, gap_upper double, cart_lower double, cart_upper double,
    n_test_pairs long, n_features int, roc_auc double, n_test_gaps long, rmse double, test_accuracy double"""
_SETTINGS_SCHEMA = """settings struct<test_share double, seed long, corr_threshold double, clip_lower double,
    clip_upper double, tolerance_days double>"""


def basket_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Validate, compact and clean the six tables, train and compare all nineteen models, and write one report.

    The report has one row per stage, item and measure. Every stage also writes its own tables to `output_dir`.
    Models are trained on the uncleaned lines: imputation and clipping are for exploration only. The reorder models read
    the compacted tables. Stages that use the order gap read the originals, since compaction rounds it.
    """
    workspace = Workspace(spark, data_dir, output_dir, **settings)
    workspace.tables.check()
    size_report, compacted_workspace = _compact_tables(workspace)
    sections = [
        _unpivot_metrics(
            "compact", size_report, F.col("table_name"), ["bytes_before", "bytes_after"]
        ),
        _run_cleaning_stage(workspace),
    ]
    model_stages = [
        lambda: _run_reorder_stage(compacted_workspace),
        lambda: _run_gap_stage(workspace),
    ]
    sections += map_concurrently(spark, lambda stage: stage(), model_stages)
    return workspace.store.write("study_report", union_all(sections).hint("rebalance"))


def datasets_from_compacted_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Compact the tables, then build and profile the cleaned lines and both feature tables from the compacted data."""
    _, workspace = _compact_tables(Workspace(spark, data_dir, output_dir, **settings))
    builders = {
        "clean_order_lines": lambda: write_cleaned_lines(workspace).rows,
        "reorder_feature_matrix": workspace.reorder_matrix,
        "gap_training_rows": workspace.gap_rows,
    }
    results = dict(
        zip(
            builders,
            map_concurrently(spark, lambda build: build(), builders.values()),
            strict=True,
        )
    )
    profile = value_profile(results, ["min_value", "max_value", "mean_value"])
    return profile.withColumnRenamed("table_name", "result_name")


def study_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Mapping[str, Settings] | None = None,
    **settings,
) -> DataFrame:
    """Run a parameter sweep over cleaning, both datasets and both ridge models, and report the results of each run.

    `runs` maps run names to settings and defaults to `SWEEP_SETTINGS`. Keyword settings add a run named 'custom'. Each
    run writes its tables to `<output_dir>/runs/<name>`, and the stored report includes both settings and results.
    The joined lines and the feature tables are independent of the settings, so they are built once for all runs.
    """
    shared_workspace, runs = Workspace(spark, data_dir, output_dir), dict(
        SWEEP_SETTINGS if runs is None else runs
    )
    if settings:
        runs["custom"] = Settings(**settings)
    raw_lines = materialize_raw_lines(shared_workspace)
    map_concurrently(
        spark,
        lambda build: build(),
        [shared_workspace.reorder_matrix, shared_workspace.gap_rows],
    )

    def execute_run(name: str) -> tuple:
        workspace = shared_workspace.branch(f"runs/{name}", runs[name])
        bounds = write_cleaned_lines(workspace, raw_lines).bounds
        reorder_metrics = compare_classifiers(
            workspace, {"reorder_ridge": CLASSIFIERS["reorder_ridge"]}
        ).first()
        gap_metrics = compare_regressors(
            workspace, {"gap_ridge": REGRESSORS["gap_ridge"]}
        ).first()
        metric_values = (
            reorder_metrics.n_test,
            reorder_metrics.n_features,
            reorder_metrics.roc_auc,
            gap_metrics.n_test,
            gap_metrics.rmse,
            gap_metrics.test_accuracy,
        )
        return (
            name,
            *[bound for column in LONG_TAILED_COLUMNS for bound in bounds[column]],
            *metric_values,
            asdict(runs[name]),
        )

    report = create_small_dataframe(
        spark,
        map_concurrently(spark, execute_run, runs),
        f"{_RESULTS_SCHEMA}, {_SETTINGS_SCHEMA}",
    )
    return shared_workspace.store.write("settings_sweep", report).drop("settings")


def _compact_tables(workspace: Workspace) -> tuple[DataFrame, Workspace]:
    """Write the compacted tables, and return their size report and an equivalent workspace that uses them as input."""
    size_report = compact_tables(workspace.tables.named(), workspace.store).report
    store = workspace.store
    return size_report, Workspace(
        workspace.spark,
        store.path(COMPACT_FOLDER),
        store.root,
        **asdict(workspace.settings),
    )


def _run_cleaning_stage(workspace: Workspace) -> DataFrame:
    cleaned = write_cleaned_lines(workspace)
    missing_counts = cleaned.fill_report.withColumnRenamed(
        "n_missing_before", "n_missing"
    )
    return union_all(
        [
            _unpivot_metrics(
                "missing", missing_counts, F.col("column_name"), ["n_missing"]
            ),
            _unpivot_metrics(
                "winsorize", cleaned.clip_report, F.col("column_name"), ["n_at_bound"]
            ),
        ]
    )


def _run_reorder_stage(workspace: Workspace) -> DataFrame:
    correlations = workspace.store.write(
        "top_feature_correlations", strongest_correlations(workspace.reorder_matrix())
    )
    retained_features = workspace.reorder_dataset().features
    removal_flags = [(name, name not in retained_features) for name in REORDER_FEATURES]
    pruning_df = create_small_dataframe(
        workspace.spark, removal_flags, "feature string, removed boolean"
    )
    return union_all(
        [
            _unpivot_metrics(
                "correlation",
                correlations,
                F.concat_ws(":", "feature_a", "feature_b"),
                ["abs_corr"],
            ),
            _unpivot_metrics("pruning", pruning_df, F.col("feature"), ["removed"]),
            _unpivot_metrics(
                "classifier",
                compare_classifiers(workspace),
                F.col("model"),
                CLASSIFICATION_METRICS,
            ),
        ]
    )


def _run_gap_stage(workspace: Workspace) -> DataFrame:
    return _unpivot_metrics(
        "regressor", compare_regressors(workspace), F.col("model"), REGRESSOR_METRICS
    )


def _unpivot_metrics(
    stage: str, rows: DataFrame, item: Column, metric_columns: Sequence[str]
) -> DataFrame:
    metric_structs = [
        make_struct(
            stage=stage, item=item, measure=name, figure=F.col(name).cast("double")
        )
        for name in metric_columns
    ]
    return rows.select(explode_structs(metric_structs))

"""Jobs that impute missing values and clip or remove outliers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.models.forest_imputer import impute_with_forest
from cartloom.models.trees import MLLIB_MAX_DEPTH
from cartloom.operators import joins, outliers
from cartloom.operators.features import REORDER_FEATURES, feature_matrix
from cartloom.operators.imputation import Imputer
from cartloom.operators.labels import PAIR_KEYS
from cartloom.operators.profiling import fill_report
from cartloom.plans.workspace import Settings, Workspace
from cartloom.sources.schemas import GAP_COLUMN
from cartloom.sources.store import Store, materialize
from cartloom.sources.tables import BasketTables

CART_POSITION = "add_to_cart_order"
HOUR = "order_hour_of_day"

# Numeric order line columns, and the subset with long-tailed distributions.
LINE_NUMERIC_COLUMNS = [
    CART_POSITION,
    "reordered",
    "order_number",
    "order_dow",
    HOUR,
    GAP_COLUMN,
]
LONG_TAILED_COLUMNS = [GAP_COLUMN, CART_POSITION]

LONG_TAILED_FEATURES = [
    "up_last_order_number",
    "product_avg_cart_position",
    "user_orders_x_product_orders",
]

# Allow for floating-point error in computed features that lie exactly on an IQR fence.
FENCE_TOLERANCE = 1e-9


class CleanedLines(NamedTuple):
    rows: DataFrame
    bounds: dict[str, list[float | None]]
    fill_report: DataFrame
    clip_report: DataFrame


def clean_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Write the analysis table: `order_lines_wide` with numeric columns imputed and long-tailed columns winsorized.

    A missing gap indicates a first order and is filled with 0; other numeric columns are imputed with their median.
    Gap and cart position are then clipped, by default to their 5th and 95th percentiles. No rows are dropped.
    """
    return write_cleaned_lines(Workspace(spark, data_dir, output_dir, **settings)).rows


def winsorize_report(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Report the clipping bounds used by `clean_order_lines` and the number of values affected."""
    imputed_df = _load_imputed_long_tailed_columns(spark, data_dir)
    return (
        _build_winsorizer(LONG_TAILED_COLUMNS, Settings(**settings))
        .fit(imputed_df)
        .report(imputed_df)
    )


def outlier_histogram(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute 30-bin histograms of gap and cart position, with and without values outside the clipping bounds."""
    imputed_df = _load_imputed_long_tailed_columns(spark, data_dir)
    return (
        _build_winsorizer(LONG_TAILED_COLUMNS, Settings(**settings))
        .fit(imputed_df)
        .histogram(imputed_df)
    )


def remove_outliers_iqr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop order lines outside the 1.5 * IQR fences, filtering on gap first and then on cart position."""
    lines = _materialize_matched_lines(
        spark, data_dir, ["order_id", "product_id", "user_id", *LONG_TAILED_COLUMNS]
    )
    iqr_model = outliers.IqrFilter(columns=LONG_TAILED_COLUMNS).fit(lines)
    Store(spark, output_dir).write("line_outlier_report", iqr_model.report(lines))
    return iqr_model.transform(lines)


def iqr_outlier_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of gap and cart position before and after each one's `remove_outliers_iqr` step."""
    lines = _materialize_matched_lines(spark, data_dir, LONG_TAILED_COLUMNS)
    return outliers.IqrFilter(columns=LONG_TAILED_COLUMNS).fit(lines).histogram(lines)


def trim_feature_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the feature matrix by each feature's IQR fences in sequence, and report the rows removed per step."""
    features_df = materialize(feature_matrix(BasketTables.read(spark, data_dir)))
    iqr_model = outliers.IqrFilter(
        columns=REORDER_FEATURES, tolerance=FENCE_TOLERANCE
    ).fit(features_df)
    Store(spark, output_dir).write(
        "trimmed_reorder_features", iqr_model.transform(features_df)
    )
    return iqr_model.report(features_df).withColumnsRenamed(
        {"step_no": "round_no", "column_name": "feature"}
    )


def winsorize_features(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Clip the long-tailed reorder features, by default to their 5th and 95th percentiles, keeping all rows."""
    features_df = materialize(
        feature_matrix(BasketTables.read(spark, data_dir)).select(
            *PAIR_KEYS, *LONG_TAILED_FEATURES
        )
    )
    return (
        _build_winsorizer(LONG_TAILED_FEATURES, Settings(**settings))
        .fit(features_df)
        .transform(features_df)
    )


def impute_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing order hours and gaps with the column mean."""
    orders = BasketTables.read(spark, data_dir).orders.select(
        "order_id", F.col(HOUR).cast("double"), GAP_COLUMN
    )
    return _impute_and_report(
        orders, [HOUR, GAP_COLUMN], Store(spark, output_dir), strategy="mean"
    )


def impute_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing cart positions in prior order lines with the exact median."""
    position = F.col(CART_POSITION)
    lines = BasketTables.read(spark, data_dir).prior_lines
    lines = lines.select(
        "order_id",
        "product_id",
        position.cast("double"),
        position.isNull().alias("was_missing"),
    )
    return _impute_and_report(
        lines, [CART_POSITION], Store(spark, output_dir), strategy="median"
    ).drop("n_filled")


def impute_most_frequent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute an order's missing evaluation set, weekday and hour with the column mode."""
    columns = ["eval_set", "order_dow", HOUR]
    orders = BasketTables.read(spark, data_dir).orders.select("order_id", *columns)
    return _impute_and_report(
        orders, columns, Store(spark, output_dir), strategy="most_frequent"
    )


def impute_sentinel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing order attributes with sentinels: -999 for numbers, 'MISSING' for strings, and 0 for the gap."""
    orders = BasketTables.read(spark, data_dir).orders
    columns = ["eval_set", "order_number", "order_dow", HOUR, GAP_COLUMN]
    return _impute_and_report(
        orders,
        columns,
        Store(spark, output_dir),
        strategy="sentinel",
        constants={GAP_COLUMN: 0.0},
    )


def impute_by_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = MLLIB_MAX_DEPTH,
) -> DataFrame:
    """Impute missing order hours with a random forest trained on the other numeric order columns."""
    orders = BasketTables.read(spark, data_dir).orders.withColumn(
        "was_missing", F.col(HOUR).isNull()
    )
    store = Store(spark, output_dir)
    imputed_df = impute_with_forest(
        orders, HOUR, keys=["order_id"], max_depth=max_depth
    )
    imputed_df = store.write(
        "filled_order_hours",
        imputed_df.select("order_id", "order_dow", HOUR, "was_missing"),
    )
    store.write("forest_fill_report", fill_report(orders, imputed_df, [HOUR]))
    return imputed_df


def materialize_raw_lines(workspace: Workspace) -> DataFrame:
    """Join prior lines to their orders once and materialize them, so each statistic only scans a few stored columns."""
    return materialize(
        joins.get_matched_lines(workspace.tables.prior_lines, workspace.tables)
    )


def write_cleaned_lines(
    workspace: Workspace, lines: DataFrame | None = None
) -> CleanedLines:
    """Impute, winsorize and write order lines. Pass `lines` to reuse the result of `materialize_raw_lines`."""
    tables, store = workspace.tables, workspace.store
    if lines is None:
        lines = materialize_raw_lines(workspace)
    imputed_df = _impute_numeric_columns(lines)
    winsorizer = _build_winsorizer(LONG_TAILED_COLUMNS, workspace.settings).fit(
        imputed_df
    )
    cleaned_df = store.write(
        "clean_order_lines",
        joins.with_catalog(winsorizer.transform(imputed_df), tables),
    )
    reports = {
        "cleaning_fill_report": fill_report(
            joins.with_catalog(lines, tables), cleaned_df
        ),
        "cleaning_clip_report": winsorizer.report(imputed_df),
    }
    return CleanedLines(
        cleaned_df, winsorizer.settings.bounds, *store.write_all(reports).values()
    )


def _build_winsorizer(
    columns: Sequence[str], settings: Settings
) -> outliers.Winsorizer:
    return outliers.Winsorizer(
        columns=columns, limits=(settings.clip_lower, settings.clip_upper)
    )


def _materialize_matched_lines(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    tables = BasketTables.read(spark, data_dir)
    return materialize(
        joins.get_matched_lines(tables.prior_lines, tables).select(*columns)
    )


def _load_imputed_long_tailed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute_numeric_columns(
        _materialize_matched_lines(spark, data_dir, LONG_TAILED_COLUMNS)
    )


def _impute_numeric_columns(lines: DataFrame) -> DataFrame:
    cast_df = lines.withColumns(
        {
            name: F.col(name).cast("double")
            for name in LINE_NUMERIC_COLUMNS
            if name in lines.columns
        }
    )
    return (
        Imputer(
            columns=LINE_NUMERIC_COLUMNS, strategy="median", constants={GAP_COLUMN: 0.0}
        )
        .fit(lines)
        .transform(cast_df)
    )


def _impute_and_report(
    df: DataFrame, columns: list[str], store: Store, strategy: str, **settings
) -> DataFrame:
    imputed_df = (
        Imputer(columns=columns, strategy=strategy, count_col="n_filled", **settings)
        .fit(df)
        .transform(df)
    )
    store.write(f"{strategy}_fill_report", fill_report(df, imputed_df, columns))
    return imputed_df

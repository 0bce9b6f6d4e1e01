import math

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from cartloom.models.forest_imputer import impute_with_forest
from cartloom.operators.imputation import Imputer
from cartloom.operators.outliers import IqrFilter, Winsorizer, WinsorizerModel
from cartloom.operators.profiling import columns_with_missing, fill_report
from cartloom.plans import cleaning, cleaning_sql, exploration_sql
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    create_indexed_df,
    collect_column,
)

VALUES = [1.0, 2.0, 2.0, 3.0, 4.0, 100.0]


def fit_and_transform(estimator, df):
    return estimator.fit(df).transform(df)


@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("mean", 112 / 6), ("median", 2.5), ("most_frequent", 2), ("sentinel", -999)],
)
def test_imputes_only_nulls_and_nans(spark, strategy, fill):
    df = create_indexed_df(spark, x=[*VALUES, None, math.nan])
    imputed_df = fit_and_transform(
        Imputer(columns=["x", "absent"], strategy=strategy), df
    )
    assert collect_column(imputed_df, "x") == approx([*VALUES, fill, fill])
    assert collect_sorted_rows(fill_report(df, imputed_df, ["x"])) == [("x", 2, 0)]
    assert (columns_with_missing(df), columns_with_missing(imputed_df)) == (["x"], [])


def test_fractional_fill_value_is_not_truncated(spark):
    imputed_df = fit_and_transform(
        Imputer(columns=["x"]), create_indexed_df(spark, x=[1, 2, 3, 10, None])
    )
    assert collect_column(imputed_df, "x")[-1] == 2.5


def test_most_frequent_strategy_breaks_ties_by_smallest_value(spark):
    df = create_indexed_df(
        spark, number=[3, 3, 1, 1, 2, None], text=["é", "é", "Z", "Z", "", None]
    )
    imputed_df = fit_and_transform(
        Imputer(columns=["number", "text"], strategy="most_frequent"), df
    )
    assert collect_sorted_rows(imputed_df)[-1] == (5, 1, "Z")


@pytest.mark.parametrize("strategy", ["mean", "median", "most_frequent"])
def test_all_null_column_stays_null(spark, strategy):
    df = create_indexed_df(spark, x=pa.nulls(1, pa.int32()))
    assert collect_sorted_rows(
        fit_and_transform(Imputer(columns=["x"], strategy=strategy, count_col="n"), df)
    ) == [(0, None, 0)]


def test_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="most_frequent"):
        Imputer(columns=["x"], strategy="guess").fit(create_indexed_df(spark, x=[1]))


def test_forest_imputer_recovers_masked_values_despite_missing_predictors(spark):
    rng = np.random.default_rng(0)
    predictor = rng.integers(0, 7, 900)
    expected = 3.0 * predictor
    missing_mask = rng.random(900) < 0.1
    noise = np.where(rng.random(900) < 0.3, math.nan, rng.random(900))
    df = create_indexed_df(
        spark,
        y=np.where(missing_mask, math.nan, expected),
        cause=predictor,
        noise=noise,
        none=pa.nulls(900, "int32"),
    )
    imputed_df = impute_with_forest(df, "y", keys=["id"], n_trees=10)
    actual = np.array(collect_column(imputed_df, "y"))
    assert imputed_df.columns == df.columns
    assert (
        actual[~missing_mask] == expected[~missing_mask]
    ).all() and actual == approx(expected, abs=0.1)


def test_forest_imputer_keeps_nulls_without_predictors_or_labels(spark):
    assert collect_sorted_rows(
        impute_with_forest(create_indexed_df(spark, y=[1, None]).drop("id"), "y")
    ) == [(1,), (None,)]
    assert collect_sorted_rows(
        impute_with_forest(create_indexed_df(spark, y=pa.nulls(1, "int32")), "y")
    ) == [(0, None)]


def test_imputed_hours_track_observed_mean_by_day_of_week(spark, medium_shop, store):
    orders = cleaning.impute_by_forest(spark, medium_shop, store.root).toPandas()
    imputed, observed = (
        orders[orders.was_missing == flag].groupby("order_dow").order_hour_of_day
        for flag in (True, False)
    )
    assert orders.order_id.is_unique and orders.order_hour_of_day.between(0, 23).all()
    assert ((imputed.mean() - observed.mean()).abs()[imputed.size() >= 30] <= 1.5).all()
    assert collect_sorted_rows(store.read("forest_fill_report")) == [
        ("order_hour_of_day", orders.was_missing.sum(), 0)
    ]


def test_winsorizer_interpolates_bounds_and_keeps_nulls(spark):
    df = create_indexed_df(spark, x=[*VALUES, None], text=list("abcdefg"))
    clipped_df = fit_and_transform(Winsorizer(columns=["x", "text", "absent"]), df)
    assert collect_column(clipped_df, "x") == [1.25, 2, 2, 3, 4, 76, None]


def test_boundary_values_are_not_counted_as_clipped(spark):
    df = create_indexed_df(spark, x=[*VALUES, None])
    report = Winsorizer(columns=["x"], limits=(0.25, 0.25)).fit(df).report(df).first()
    assert (
        report.lower_bound,
        report.upper_bound,
        report.n_clipped,
        report.n_at_bound,
    ) == (2, 3.75, 3, 5)


def test_iqr_filter_drops_nulls_unless_iqr_is_zero(spark):
    assert (
        collect_column(
            fit_and_transform(
                IqrFilter(columns=["x"]), create_indexed_df(spark, x=[*VALUES, None])
            ),
            "x",
        )
        == VALUES[:-1]
    )
    assert (
        fit_and_transform(
            IqrFilter(columns=["x"]), create_indexed_df(spark, x=[5, 5, 5, 5, 99, None])
        ).count()
        == 6
    )


def test_iqr_filter_fits_each_column_on_remaining_rows(spark):
    df = create_indexed_df(
        spark, first=[1, 2, 3, 4, 5, 100], second=[1, 2, 3, 4, 9, 50]
    )
    assert collect_sorted_rows(
        IqrFilter(columns=["first", "second"]).fit(df).report(df)
    ) == [
        (1, "first", 6, 2.25, 4.75, 1, approx(100 / 6)),
        (2, "second", 5, 2, 4, 1, 20),
    ]


def test_reports_are_empty_without_usable_columns(spark):
    df = create_indexed_df(spark, text=["a"])
    for estimator in (Winsorizer(columns=["text"]), IqrFilter(columns=["absent"])):
        model = estimator.fit(df)
        assert [
            method(df).count()
            for method in (model.transform, model.report, model.histogram)
        ] == [1, 0, 0]


def test_histogram_includes_upper_edge_and_uses_one_bin_for_constant_values(spark):
    df = create_indexed_df(spark, x=[0, 5, 5, 9, None], none=pa.nulls(5, "int32"))
    assert collect_sorted_rows(
        WinsorizerModel(bounds={"x": (4, 6), "none": (None, None)}).histogram(
            df, n_bins=3
        )
    ) == [
        ("x", "after", 0, 5, 5, 2),
        ("x", "before", 0, 0, 3, 1),
        ("x", "before", 1, 3, 6, 2),
        ("x", "before", 2, 6, 9, 1),
    ]


def test_cleaning_writes_output_table_and_reports(spark, odd_shop, store):
    cleaned_df = cleaning.clean_order_lines(spark, odd_shop, store.root)
    assert_same_rows(store.read("clean_order_lines"), cleaned_df)
    assert_same_rows(
        store.read("cleaning_clip_report"),
        run_sql(cleaning_sql.WINSORIZE_REPORT, odd_shop),
    )

    string_columns = {name for name, dtype in cleaned_df.dtypes if dtype == "string"}
    profile = collect_sorted_rows(
        run_sql(exploration_sql.MISSING_VALUE_PROFILE, odd_shop).select(
            ["column_name", "n_missing"]
        )
    )
    expected = [
        (name, n_missing, n_missing if name in string_columns else 0)
        for name, n_missing in profile
    ]
    assert collect_sorted_rows(store.read("cleaning_fill_report")) == expected

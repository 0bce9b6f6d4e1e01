import math

import numpy as np
import pandas as pd
from pytest import approx

from cartloom.operators import correlation
from cartloom.operators.correlation import CollinearityPruner, pair_statistics
from cartloom.plans import selection, selection_sql
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    session_settings,
    create_indexed_df,
)

# a and b correlate at 0.9, as do b and c; a and c only at 0.8.
CORRELATED_COLUMNS = {
    "a": [10, 20, 30, 40, 50],
    "b": [4, 2, 6, 8, 10],
    "c": [2, 1, 3, 5, 4],
    "constant": [7] * 5,
}


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    signal = rng.normal(size=2000)
    pdf = pd.DataFrame(
        {name: (signal + rng.normal(size=2000) * 2).round(2) for name in "wxyz"}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < [0, 0.1, 0.5, 0.9]).sort_values("w")
    pdf.iloc[:700, 1] = math.nan
    expected = pdf.corr().abs()

    # The result must be invariant to large offsets, sign flips and row batching.
    df = create_indexed_df(
        spark, **pdf.assign(w=pdf.w * 100 + 1e12, y=pdf.y * -3).to_dict("list")
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        pairs = correlation.correlation_matrix(pair_statistics(df, list(pdf))).collect()
    assert len(pairs) == 6
    for col_a, col_b, n_rows, abs_corr in pairs:
        assert n_rows == len(pdf[[col_a, col_b]].dropna())
        assert abs_corr == approx(expected[col_a][col_b], abs=1e-6)


def test_undefined_correlations_are_null(spark):
    df = create_indexed_df(
        spark,
        x=[0.1, 0.1, 0.1, 9.0, 7.0],
        while_x_is_flat=[1, 2, 4, None, None],
        once=[1, *[None] * 4],
    )
    pairs_df = correlation.correlation_matrix(pair_statistics(df, df.columns[1:]))
    assert [row[2:] for row in collect_sorted_rows(pairs_df)] == [
        (1, None),
        (1, None),
        (3, None),
    ]


def test_ties_follow_column_order_and_booleans_are_numeric(spark):
    df = create_indexed_df(
        spark,
        z=[0.1, 0.7, 0.1],
        text=list("abc"),
        flag=[False, True, False],
        a=[3, 0, 3],
    )
    top_df = correlation.top_correlations(pair_statistics(df, df.columns), top_n=10)
    assert [row[:3] for row in collect_sorted_rows(top_df)] == [
        (1, "z", "flag"),
        (2, "z", "a"),
        (3, "flag", "a"),
    ]
    assert correlation.top_correlations(pair_statistics(df, ["text"])).count() == 0


def test_prunes_features_correlated_with_an_already_pruned_feature(spark):
    df = create_indexed_df(spark, **CORRELATED_COLUMNS, text=list("vwxyz")).drop("id")
    pruner = CollinearityPruner().fit(df)
    assert pruner.settings.removed == ["b", "c"]
    assert (
        pruner.transform(df).columns
        == pruner.settings.kept
        == ["a", "constant", "text"]
    )


def test_prunes_later_feature_when_variances_are_equal(spark):
    values = np.random.default_rng(0).random(500)
    df = create_indexed_df(spark, x=values, mirrored=0.3 - values)
    for columns in (["x", "mirrored"], ["mirrored", "x"]):
        assert (
            CollinearityPruner(columns=columns, sample_size=100)
            .fit(df)
            .settings.removed
            == columns[1:]
        )


def test_severity_bands(spark):
    df = create_indexed_df(
        spark, x=[1, 2, 3, 4, 5], close=[1, 2, 3, 4, 4], loose=[2, 1, 4, 3, 4]
    )
    ranking_df = correlation.collinear_ranking(
        pair_statistics(df, df.columns[1:]), threshold=0.5
    )
    assert [(row[1], row[2], *row[4:]) for row in collect_sorted_rows(ranking_df)][
        :2
    ] == [
        ("x", "close", "red", "close"),
        ("x", "loose", "yellow", "loose"),
    ]


def test_sampled_correlations_are_within_tolerance(spark, medium_shop):
    exact = run_sql(selection_sql.FEATURE_CORRELATIONS, medium_shop).to_pandas()
    pairs = (
        selection.sampled_feature_correlations(spark, medium_shop)
        .toPandas()
        .merge(exact, on=list(exact)[:2])
    )
    error = (pairs.abs_corr_x - pairs.abs_corr_y).abs()
    assert len(pairs) == 153 and (pairs.n_sampled == 5000).all()
    assert error.mean() <= 0.035 and (error <= 0.06).mean() >= 0.85


def test_sampled_correlations_of_a_small_table_are_exact(spark, odd_shop):
    exact = run_sql(selection_sql.FEATURE_CORRELATIONS, odd_shop).drop_columns("n_rows")
    assert_same_rows(
        selection.sampled_feature_correlations(spark, odd_shop).drop("n_sampled"), exact
    )


def test_sampled_pruning_matches_exact_pruning_far_from_threshold(spark, medium_shop):
    exact = run_sql(
        f"SELECT feature, removed FROM ({selection_sql.PRUNING_DECISIONS})", medium_shop
    )
    severe_pairs_sql = (
        f"FROM ({selection_sql.COLLINEAR_PAIR_RANKING}) WHERE abs_corr > 0.9"
    )
    expected_removed = run_sql(severe_pairs_sql, medium_shop)["removed_feature"]
    agreement = selection.sampled_pruning_agreement(spark, medium_shop).toArrow()
    assert_same_rows(agreement.select(["feature", "removed"]), exact)
    assert len(expected_removed) and set(expected_removed.to_pylist()) <= {
        feature for feature, _, removed in collect_sorted_rows(agreement) if removed
    }

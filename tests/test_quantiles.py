import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from cartloom.operators.features import REORDER_FEATURES
from cartloom.operators.quantiles import approximate_quantiles, exact_quantiles
from cartloom.plans import features_sql, selection
from tests.support import collect_sorted_rows, run_sql, create_indexed_df

PROBABILITIES = [0, 0.05, 0.25, 0.5, 0.95, 1]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.sampled_from([0.0, -0.0, 1.0, 2.0]),
        min_size=1,
        max_size=60,
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    result = exact_quantiles(create_indexed_df(spark, x=values), ["x"], PROBABILITIES)[
        "x"
    ]
    assert result == approx(
        np.quantile(values, PROBABILITIES), abs=1e-14 * np.abs(values).max()
    )


def test_exact_quantiles_resolve_tightly_clustered_values(spark):
    rng = np.random.default_rng(0)
    columns = {
        "clustered": 1e9 + rng.random(50_001) * 1e-3,
        "adjacent": 1 + rng.permutation(50_001) * np.finfo(float).eps,
        "tiny": 10.0 ** rng.uniform(-30, -10, 50_001),
        "hot": np.where(rng.random(50_001) < 1 / 3, 7.0, rng.normal(7, 1e-6, 50_001)),
    }
    result = exact_quantiles(
        create_indexed_df(spark, **columns), list(columns), PROBABILITIES
    )
    for name, values in columns.items():
        assert (
            result[name]
            == np.quantile(values, PROBABILITIES, method="nearest").tolist()
        )


def test_missing_and_infinite_values(spark):
    df = create_indexed_df(
        spark,
        x=[-math.inf, 1.0, 2.0, None, math.nan, 4.0, math.inf],
        none=pa.nulls(7, pa.float64()),
    )
    assert exact_quantiles(df, ["x", "none"], [0, 0.1, 0.5, 0.625, 0.9]) == {
        "x": [-math.inf, -math.inf, 2, 3, math.inf],
        "none": [None] * 5,
    }
    assert collect_sorted_rows(approximate_quantiles(df, ["none"], [50])) == [
        ("none", 50, 0, None)
    ]


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    assert exact_quantiles(
        create_indexed_df(spark, x=[1] * 8 + [100] * 93), ["x"], [0.07]
    ) == {"x": [1]}


def test_out_of_range_probability_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(create_indexed_df(spark, x=[1]), ["x"], [50])


def test_approximate_quantiles_respect_rank_error_bound(spark, medium_shop):
    feature_matrix = run_sql(features_sql.FEATURE_MATRIX, medium_shop)
    estimates = selection.approx_feature_quantiles(spark, medium_shop).collect()
    assert len(estimates) == 5 * len(REORDER_FEATURES)
    for feature, percentile, n_values, estimate in estimates:
        values = feature_matrix[feature].drop_null().to_numpy()
        min_rank = (values < estimate - 1e-12).sum() + 1
        max_rank = (values <= estimate + 1e-12).sum()
        rank_tolerance = 0.001 * n_values + 1
        assert n_values == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= n_values * percentile / 100
            <= max_rank + rank_tolerance
        )

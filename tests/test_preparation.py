import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from pytest import approx

from cartloom.models.datasets import prepare_dataset
from cartloom.operators import sampling
from cartloom.operators.correlation import CollinearityPruner
from cartloom.operators.imputation import Imputer
from cartloom.operators.outliers import IqrFilter, Winsorizer
from cartloom.operators.scaling import Scaler
from cartloom.plans import features_sql, preparation
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    create_indexed_df,
    collect_column,
)


def held_out(split_df):
    return {row.user_id for row in split_df.where("split = 'test'").collect()}


def test_holdout_split_groups_rows_by_user(spark):
    split_df = sampling.holdout_split(
        create_indexed_df(spark, user_id=[*range(1, 9), *[1] * 50, 8, 8])
    )
    assert (
        held_out(split_df) == {5, 8} and split_df.where("split = 'test'").count() == 4
    )


@pytest.mark.parametrize(
    ("share", "n_test"), [(0, 0), (0.00001, 1), (0.07, 2100), (0.25, 7500), (1, 30_000)]
)
def test_holdout_split_selects_users_with_lowest_hashes(spark, share, n_test):
    sorted_user_ids = sorted(
        range(30_000),
        key=lambda user_id: hashlib.md5(f"7:{user_id}".encode()).hexdigest(),
    )
    users_df = spark.range(30_000).toDF("user_id")
    assert held_out(sampling.holdout_split(users_df, share, seed=7)) == set(
        sorted_user_ids[:n_test]
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000)
    sampled_rows = collect_sorted_rows(sampling.sample_rows(df, 50))
    assert len(set(sampled_rows)) == 50
    assert (
        collect_sorted_rows(
            sampling.sample_rows(df.orderBy(F.desc("id")).repartition(3), 50)
        )
        == sampled_rows
    )
    assert collect_sorted_rows(sampling.sample_rows(df, 50, seed=1)) != sampled_rows
    assert [sampling.sample_rows(df, n).count() for n in (None, 0, 5000)] == [1000] * 3


def test_small_sample_is_prefix_of_larger_sample(spark):
    df = spark.range(50_000)
    assert (
        sampling.sample_rows(df, 10).collect()
        == sampling.sample_rows(df, 5000).collect()[:10]
    )

    mostly_duplicates_df = df.select(F.least("id", F.lit(500)).alias("id"))
    assert sampling.sample_rows(mostly_duplicates_df, 10).count() == 10


def test_sampled_pairs_are_representative_of_population(spark, medium_shop):
    all_pairs = run_sql(features_sql.REORDER_LABELS, medium_shop).to_pandas()
    sample = preparation.sample_labelled_pairs(spark, medium_shop).toPandas()
    assert len(sample) == len(sample.drop_duplicates().merge(all_pairs)) == 5000
    assert (sample <= all_pairs.median()).mean().tolist() == approx(
        (all_pairs <= all_pairs.median()).mean().tolist(), abs=0.04
    )


def test_class_weights(spark):
    assert sampling.balanced_weights(
        sampling.class_counts(create_indexed_df(spark, y=[0, 0, 0, 1]), "y")
    ) == {0: 2 / 3, 1: 2}
    assert sampling.balanced_weights(
        sampling.class_counts(create_indexed_df(spark, y=[1, 1]), "y")
    ) == {1: 1}
    with pytest.raises(ValueError, match="2 rows"):
        sampling.class_counts(create_indexed_df(spark, y=[0, 2, None]), "y")


@pytest.mark.parametrize(
    ("method", "ten", "nineteen"), [("standard", 1.697056, 4.242641), ("minmax", 1, 2)]
)
def test_scaler_transforms_unseen_data_without_clipping(spark, method, ten, nineteen):
    train_df = create_indexed_df(
        spark,
        x=[1, 2, 3, 10],
        constant=[0.1] * 4,
        none=pa.nulls(4, "int32"),
        text=list("abcd"),
    )
    scaler = Scaler(method=method, excluded=["id"]).fit(train_df)
    scaled_df = scaler.transform(
        create_indexed_df(
            spark, x=[10, 19, None], constant=[0.1, 2.1, np.nan], none=[1, 2, 3]
        )
    )
    assert collect_column(scaled_df, "x") == approx([ten, nineteen, None])
    assert collect_column(scaled_df, "constant") == [0, 2, None]
    assert collect_column(scaled_df, "none") == [None] * 3


def test_scaler_validates_method_and_accepts_non_numeric_input(spark):
    df = create_indexed_df(spark, text=["a"]).drop("id")
    assert_same_rows(Scaler().fit(df).transform(df), df)
    with pytest.raises(ValueError, match="minmax"):
        Scaler(method="robust").fit(df)


def test_stages_work_in_spark_ml_pipeline(spark, tmp_path):
    df = create_indexed_df(
        spark, x=[1, 2, 2, 3, 4, 100, None], y=[2, 4, 4, 6, 8, 200, 5]
    )
    stages = [
        stage(columns=["x", "y"])
        for stage in (Imputer, IqrFilter, Winsorizer, CollinearityPruner, Scaler)
    ]
    model = Pipeline(stages=stages).fit(df)
    model.save(str(tmp_path / "pipeline"))
    assert model.transform(df).columns == ["id", "y"]
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "pipeline")).transform(df),
        model.transform(df),
    )


def test_holdout_rows_do_not_leak_into_fitted_statistics(spark, store):
    rng = np.random.default_rng(0)
    original_df = create_indexed_df(
        spark,
        user_id=np.arange(80) % 8 + 1,
        x=rng.random(80),
        y=rng.random(80),
        label=np.zeros(80),
    )
    is_test_user = F.col("user_id").isin(5, 8)
    perturbed_df = original_df.withColumns(
        {name: F.when(is_test_user, 1e6).otherwise(F.col(name)) for name in "xy"}
    )
    original_dataset, perturbed_dataset = (
        prepare_dataset(
            df, ["id"], ["x", "y"], "label", store, "dataset", CollinearityPruner()
        )
        for df in (original_df, perturbed_df)
    )
    assert_same_rows(perturbed_dataset.train, original_dataset.train)

"""Tests for job settings and the reuse of stored datasets and models."""

import math
from hashlib import md5

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pytest import approx

from cartloom import cli
from cartloom.models.datasets import Dataset
from cartloom.operators.features import USER_FEATURES
from cartloom.operators.labels import PAIR_KEYS
from cartloom.plans import exploration_sql, features_sql, gaps, reorders, scoring, study
from cartloom.plans.workspace import Settings, Workspace
from cartloom.sources.deliveries import filter_accepted_lines, parse_lines
from cartloom.sources.schemas import BASKET_SCHEMAS, GAP_COLUMN, UNIQUE_IDS
from cartloom.sources.store import Store
from cartloom.sources.tables import BasketTables, read_table
from tests import brute_force, shops
from tests.support import assert_same_rows, run_sql
from tests.test_model_jobs import (
    REFERENCE_CLASSIFIERS,
    REFERENCE_REGRESSORS,
    expected_gaps,
    expected_pairs,
)


def fail_if_called(monkeypatch, target, name):
    monkeypatch.setattr(target, name, lambda *_: pytest.fail(f"{name} was called."))


def test_stored_models_are_evaluated_without_refitting_or_reading_source_tables(
    spark, odd_shop, store, monkeypatch
):
    first_run_df = scoring.evaluate_stored_models(spark, odd_shop, store.root)
    metrics = {row[:2]: row.figure for row in first_run_df.collect()}
    pair_data = expected_pairs(odd_shop)
    gap_data = expected_gaps(odd_shop)
    heuristic_margin = (
        pair_data.test.get("up_purchase_count", 0)
        - pair_data.test.get("up_orders_since_last_purchase", 0)
        - 1
    ).to_numpy()
    scores = {
        "reorder_ridge": pair_data.linear_outputs(
            REFERENCE_CLASSIFIERS["reorder_ridge"], pair_data.test
        ),
        "outside_label": 1 * (heuristic_margin > 0),
        "outside_margin": heuristic_margin,
        "outside_probability": np.clip((heuristic_margin + 1) / 2, 0, 1),
    }
    for model, score in scores.items():
        assert metrics[model, "roc_auc"] == approx(
            brute_force.roc_auc(pair_data.test.reordered.to_numpy(), score)
        )
    errors = (
        gap_data.linear_outputs(REFERENCE_REGRESSORS["gap_ridge"], gap_data.test)
        - gap_data.test[GAP_COLUMN]
    )
    assert len(metrics) == 29 and metrics["gap_ridge", "mae"] == approx(
        errors.abs().mean()
    )

    fail_if_called(monkeypatch, Dataset, "fit")
    fail_if_called(monkeypatch, BasketTables, "read")
    assert_same_rows(
        scoring.evaluate_stored_models(spark, odd_shop, store.root), first_run_df
    )
    dataset = Workspace(spark, odd_shop, store.root).reorder_dataset()
    assembler = VectorAssembler(inputCols=dataset.features, outputCol="features")
    external_models = {
        "mine": Pipeline(
            stages=[assembler, LogisticRegression(labelCol="reordered")]
        ).fit(dataset.train)
    }
    metrics_df = scoring.evaluate_stored_models(
        spark, odd_shop, store.root, classifiers=external_models
    )
    assert (
        metrics_df.where("model = 'mine' AND measure = 'roc_auc'").first().figure > 0.6
    )


def test_stored_dataset_is_reused_only_for_same_input_and_settings(
    spark, tmp_path, store
):
    data_dir = shops.write_parquet(shops.TINY_TABLES, tmp_path)

    def run_and_count_versions(**settings):
        gaps.gap_ridge(spark, data_dir, store.root, **settings)
        return len(store.versions("gap_dataset"))

    assert [
        run_and_count_versions(),
        run_and_count_versions(),
        run_and_count_versions(seed=7),
        run_and_count_versions(),
    ] == [1, 1, 2, 2]
    shops.write_parquet_file(
        "prior_lines",
        shops.TINY_TABLES["prior_lines"][1:],
        tmp_path / "prior_lines.parquet",
    )
    assert run_and_count_versions() == 3


def test_pretrained_model_scores_new_data_without_refitting(
    spark, odd_shop, tmp_path, store, monkeypatch
):
    reorders.reorder_logistic(spark, odd_shop, store.root)
    fail_if_called(monkeypatch, Dataset, "fit")
    scored_df = scoring.score_withheld_baskets(
        spark, shops.write_parquet(shops.TINY_TABLES, tmp_path), model_dir=store.root
    )
    assert sorted(row[:2] for row in scored_df.collect()) == [(23, 100), (23, 101)]


def test_deliveries_update_tables_and_are_scored_by_existing_model(
    spark, odd_shop, tmp_path, store, monkeypatch
):
    tables = shops.generate_edge_case_tables()
    accepted_df = filter_accepted_lines(
        parse_lines(read_table(spark, odd_shop, "csv_lines"), *BASKET_SCHEMAS)
    )
    for line in accepted_df.orderBy("exported_at", "line_id").collect():
        table, row = line.source_table, tuple(
            line[name] for name in BASKET_SCHEMAS[line.source_table].names
        )
        tables[table] = [
            *(
                existing
                for existing in tables[table]
                if table not in UNIQUE_IDS or existing[0] != row[0]
            ),
            row,
        ]
    old_features, new_features = (
        run_sql(features_sql.FEATURE_MATRIX, data_dir)
        .to_pandas()
        .set_index(PAIR_KEYS)
        .sort_index()
        for data_dir in (odd_shop, shops.write_parquet(tables, tmp_path))
    )
    data = expected_pairs(odd_shop)
    train_features = old_features.loc[
        data.train.set_index(PAIR_KEYS).index, data.features
    ]
    scaled_features = (
        (new_features[data.features] - train_features.mean())
        / train_features.std(ddof=0)
    ).fillna(0)

    result_df = scoring.score_after_deliveries(spark, odd_shop, store.root)
    scored_pdf = result_df.toPandas().set_index(PAIR_KEYS).sort_index()
    unscaled_cols = [
        "reordered",
        "user_total_orders",
        "product_users",
        "up_purchase_count",
    ]
    assert (
        scored_pdf[unscaled_cols].equals(new_features[unscaled_cols])
        and (scored_pdf.new_pair == ~new_features.index.isin(old_features.index)).all()
    )
    log_odds = data.linear_outputs(
        REFERENCE_CLASSIFIERS["reorder_logistic"], scaled_features
    )
    assert scored_pdf.score.to_numpy() == approx(
        brute_force.sigmoid(log_odds), abs=1e-4
    )
    fail_if_called(monkeypatch, Dataset, "fit")
    assert_same_rows(
        scoring.score_after_deliveries(spark, odd_shop, store.root), result_df
    )


def test_cli_passes_all_six_settings_to_sweep(spark, odd_shop, store):
    options = "--test-share 0.4 --seed 5 --corr-threshold 0.6 --clip-lower 0.3 --clip-upper 0.15 --tolerance-days 2"
    cli.main(
        ["study_settings_sweep", odd_shop, "--output", store.root, *options.split()]
    )
    runs = study.SWEEP_SETTINGS | {"custom": Settings(0.4, 5, 0.6, 0.3, 0.15, 2)}
    filled_gaps = (
        run_sql(exploration_sql.ORDER_LINES_WIDE, odd_shop)
        .to_pandas()[GAP_COLUMN]
        .fillna(0)
    )

    report = {row.run_name: row for row in store.read("settings_sweep").collect()}
    assert {name: Settings(*row.settings) for name, row in report.items()} == runs
    assert (
        report["custom"].n_features
        < report["default"].n_features
        == len(expected_pairs(odd_shop).features)
    )
    for name, settings in runs.items():
        row, gap_pdf = (
            report[name],
            Store(spark, store.path(f"runs/{name}")).read("gap_dataset").toPandas(),
        )
        bounds = np.quantile(
            filled_gaps, [settings.clip_lower, 1 - settings.clip_upper]
        )
        users = sorted(
            set(gap_pdf.user_id),
            key=lambda user: md5(f"{settings.seed}:{user}".encode()).digest(),
        )
        is_test = gap_pdf.user_id.isin(
            users[: math.ceil(settings.test_share * len(users))]
        )
        x = gap_pdf[USER_FEATURES].to_numpy()
        y = gap_pdf[GAP_COLUMN].to_numpy()
        errors = (
            brute_force.with_intercept(x[is_test])
            @ brute_force.fit_ridge(x[~is_test], y[~is_test], 10)
            - y[is_test]
        )
        hit_rate = np.mean(abs(errors) <= settings.tolerance_days)
        expected = (*bounds, is_test.sum(), np.sqrt(np.mean(errors**2)), hit_rate)
        assert (
            row.gap_lower,
            row.gap_upper,
            row.n_test_gaps,
            row.rmse,
            row.test_accuracy,
        ) == approx(expected)


def test_rejects_unsupported_or_out_of_range_settings(capsys):
    with pytest.raises(SystemExit):
        cli.main(["product_catalog", "anywhere", "--seed", "1"])
    assert "product_catalog does not take --seed" in capsys.readouterr().err
    with pytest.raises(ValueError, match="between 0 and 1"):
        Settings(clip_lower=0.6, clip_upper=0.6)

"""End-to-end tests of the study, run through the CLI on CSV input."""

import numpy as np
import pytest
from pytest import approx

from cartloom import cli
from cartloom.plans import (
    cleaning_sql,
    exploration_sql,
    gaps,
    ingest_sql,
    reorders,
    selection_sql,
)
from cartloom.sources.schemas import BASKET_SCHEMAS, GAP_COLUMN
from cartloom.sources.store import Store
from tests import brute_force, shops
from tests.support import run_sql
from tests.test_model_jobs import (
    REFERENCE_CLASSIFIERS,
    REFERENCE_REGRESSORS,
    expected_gaps,
    expected_pairs,
)


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    tables = shops.generate_edge_case_tables()
    for table in BASKET_SCHEMAS:
        (csv_dir / f"{table}.csv").write_text(
            "\n".join(shops.to_csv_lines(table, tables[table])), encoding="utf-8"
        )
    store = Store(spark, str(tmp_path_factory.mktemp("study")))
    cli.main(["basket_study_run", str(csv_dir), "--output", store.root])
    return store


def get_stage_metrics(store, stage):
    rows = store.read("results/basket_study_run").collect()
    return {(row.item, row.measure): row.figure for row in rows if row.stage == stage}


@pytest.mark.parametrize(
    ("stage", "statement", "item", "measures"),
    [
        (
            "compact",
            ingest_sql.FOOTPRINT_REPORT,
            "table_name",
            ["bytes_before", "bytes_after"],
        ),
        (
            "missing",
            exploration_sql.MISSING_VALUE_PROFILE,
            "column_name",
            ["n_missing"],
        ),
        ("winsorize", cleaning_sql.WINSORIZE_REPORT, "column_name", ["n_at_bound"]),
        (
            "correlation",
            selection_sql.TOP_FEATURE_CORRELATIONS,
            "feature_a || ':' || feature_b",
            ["abs_corr"],
        ),
        ("pruning", selection_sql.PRUNING_DECISIONS, "feature", ["removed"]),
    ],
    ids=["compact", "missing", "winsorize", "correlation", "pruning"],
)
def test_reported_stage_metrics_match_reference_sql(
    output, odd_shop, stage, statement, item, measures
):
    rows = run_sql(f"SELECT {item} AS item, * FROM ({statement})", odd_shop).to_pylist()
    expected = {
        (row["item"], name): float(row[name]) for row in rows for name in measures
    }
    assert get_stage_metrics(output, stage) == approx(expected)


def test_classifiers_are_evaluated_on_held_out_users(output, odd_shop):
    data = expected_pairs(odd_shop)
    metrics = get_stage_metrics(output, "classifier")
    assert {model for model, _ in metrics} == set(
        reorders.COMPARED_CLASSIFIERS
    ) and len(metrics) == 9 * 6
    assert all(0 <= value <= 1 for value in metrics.values())

    labels = data.test.reordered.to_numpy()
    scores = data.linear_outputs(REFERENCE_CLASSIFIERS["reorder_ridge"], data.test)
    assert metrics["reorder_ridge", "accuracy"] == approx(
        ((scores > 0) == labels).mean()
    )
    assert metrics["reorder_ridge", "roc_auc"] == approx(
        brute_force.roc_auc(labels, scores)
    )
    assert metrics["reorder_ridge", "avg_precision"] == approx(
        brute_force.average_precision(labels, scores)
    )
    sizes = {row[1:5] for row in output.read("classifier_comparison").collect()}
    assert sizes == {(len(data.train), len(labels), labels.sum(), len(data.features))}


def test_regressors_are_evaluated_on_train_and_test_splits(output, odd_shop):
    data = expected_gaps(odd_shop)
    metrics = get_stage_metrics(output, "regressor")
    assert {model for model, _ in metrics} == set(gaps.COMPARED_REGRESSORS) and len(
        metrics
    ) == 10 * 6

    errors = np.abs(
        data.linear_outputs(REFERENCE_REGRESSORS["gap_ridge"], data.rows)
        - data.rows[GAP_COLUMN]
    )
    assert metrics["gap_ridge", "mae"] == approx(
        errors[data.rows.split == "test"].mean()
    )
    for split in ("train", "test"):
        assert metrics["gap_ridge", f"{split}_accuracy"] == approx(
            (errors[data.rows.split == split] <= 3).mean()
        )


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in (*reorders.CLASSIFIERS, *gaps.REGRESSORS, "clean_order_lines")
    )

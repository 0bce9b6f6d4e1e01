"""Test that jobs grouping order lines by user and product limit rows per task, even when input files are small."""

import pytest

from cartloom import session
from cartloom.plans import features, incremental, preparation
from cartloom.sources.tables import BasketTables
from tests.support import assert_same_rows, tasks_by_stage


@pytest.fixture
def assert_tasks_follow_rows(spark, odd_shop, monkeypatch):
    """Return a check that a lower ROWS_PER_TASK gives a job many tasks and the same result on the same small files."""
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    n_lines = BasketTables.read(spark, odd_shop).prior_lines.count()

    def check_job(job):
        expected = job(spark, odd_shop).toArrow()
        new_session = spark.newSession()
        new_session.conf.set(
            "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
        )
        monkeypatch.setattr(
            session, "ROWS_PER_TASK", n_lines // (2 * n_tasks), raising=False
        )
        with tasks_by_stage(new_session) as task_counts:
            assert_same_rows(job(new_session, odd_shop), expected)
        assert (
            max(task_counts) > n_tasks
            and new_session.conf.get("spark.sql.files.openCostInBytes") == "256k"
        )

    return check_job


def test_pair_features(assert_tasks_follow_rows):
    assert_tasks_follow_rows(features.user_product_features)


def test_refreshed_pair_features(assert_tasks_follow_rows):
    assert_tasks_follow_rows(incremental.refresh_user_product_features)


def test_rescaled_pair_features(assert_tasks_follow_rows):
    assert_tasks_follow_rows(preparation.scale_minmax)


def test_labels(assert_tasks_follow_rows):
    assert_tasks_follow_rows(features.reorder_labels)


def test_class_weights(assert_tasks_follow_rows):
    assert_tasks_follow_rows(preparation.balanced_class_weights)


def test_sampled_labels(assert_tasks_follow_rows):
    assert_tasks_follow_rows(preparation.sample_labelled_pairs)

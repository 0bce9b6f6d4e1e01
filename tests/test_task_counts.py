"""Tests that input per task stays small even when the session is configured for large partitions."""

import pytest
from pyspark.sql import functions as F

from cartloom import session
from cartloom.plans import exploration, features, incremental, preparation
from cartloom.sources.tables import BasketTables, estimate_input_bytes
from tests.support import tasks_by_stage


@pytest.fixture
def n_tasks(spark):
    return 3 * spark.sparkContext.defaultParallelism + 8


@pytest.fixture
def roomy(spark, odd_shop, n_tasks, monkeypatch):
    """Return a new session with large partition sizes, patching bytes per task so `odd_shop` needs `n_tasks` tasks."""
    monkeypatch.setattr(
        session,
        "INPUT_BYTES_PER_TASK",
        estimate_input_bytes(spark, odd_shop) // n_tasks,
    )
    new_session = spark.newSession()
    for key in session.PARTITION_SIZE_DEFAULTS:
        new_session.conf.set(key, "128m")
    for key in (
        "spark.sql.files.openCostInBytes",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    ):
        new_session.conf.set(key, "1")
    return new_session


def test_shuffle_partitions_are_not_coalesced_to_one_per_core(roomy, odd_shop, n_tasks):
    roomy.conf.set("spark.sql.shuffle.partitions", 4 * n_tasks)
    BasketTables.read(roomy, odd_shop)
    assert (
        roomy.range(100_000).groupBy(F.xxhash64("id")).count().rdd.getNumPartitions()
        >= n_tasks
    )


def test_higher_user_configured_min_partitions_are_preserved(roomy, odd_shop, n_tasks):
    for key in session.MIN_PARTITIONS_KEYS:
        roomy.conf.set(key, 10 * n_tasks)
    BasketTables.read(roomy, odd_shop)
    assert {int(roomy.conf.get(key)) for key in session.MIN_PARTITIONS_KEYS} == {
        10 * n_tasks
    }


@pytest.mark.parametrize(
    "job",
    [
        exploration.join_loss_audit,
        features.user_product_features,
        incremental.refresh_user_product_features,
        preparation.scale_minmax,
        preparation.balanced_class_weights,
        features.reorder_labels,
        preparation.sample_labelled_pairs,
    ],
)
def test_scan_parallelism_scales_with_input_size_not_core_count(
    roomy, odd_shop, n_tasks, job
):
    with tasks_by_stage(roomy) as task_counts:
        job(roomy, odd_shop).collect()
    assert max(task_counts) >= n_tasks

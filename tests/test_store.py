from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartloom.functions.rows import create_small_dataframe
from cartloom.sources.bucketed_table import BucketedTable
from cartloom.sources.keyed_table import KeyedTable
from cartloom.sources.store import (
    Store,
    cached,
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_folder,
)
from tests import shops
from tests.support import collect_sorted_rows, session_settings


def test_scratch_tables_and_default_store_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert Store(spark).root.startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_nested_cache_persists_until_outermost_context_exits(spark):
    with cached(spark.range(7)) as outer_df:
        with cached(spark.range(7)):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_overwrite_replaces_table_only_on_success(spark, store):
    store.write("numbers", spark.range(5))
    store.write("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        store.write(
            "numbers", spark.range(9).select((1 / (F.col("id") - 4)).alias("id"))
        )
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,)]
    assert [version.number for version in store.versions("numbers")] == [1, 2]


def test_write_preserves_unrelated_files_in_output_dir(spark, store):
    unrelated_file = Path(store.path("numbers"), "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    store.write("numbers", spark.range(1))
    assert unrelated_file.read_text() == "keep me"


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_upsert_resolves_conflicts_by_precedence_then_recency_across_snapshots(
    spark, store
):
    table = KeyedTable(store, "stock", ["key"], precedence=["stamp"], max_versions=2)
    batches = [
        [(1, None, "a"), (2, 5, "a")],
        [(1, 1, "b"), (3, 1, "b")],
        [(2, 4, "c")],
        [(3, 1, "d"), (2, None, "d")],
    ]
    for batch_id, rows in enumerate(batches):
        assert table.upsert(
            create_small_dataframe(spark, rows, "key int, stamp int, value string"),
            batch_id,
        )
    assert not table.upsert(
        create_small_dataframe(
            spark, [(1, 9, "replayed")], "key int, stamp int, value string"
        ),
        0,
    )
    assert "snapshot" in [version.label for version in store.versions("stock")]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.compact())
        == [(1, 1, "b"), (2, 5, "a"), (3, 1, "d")]
    )


def test_bucketed_table_append_is_idempotent_across_snapshots_and_sessions(
    spark, store
):
    for batch_id in (0, 1, 2, 3, 1):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(3 + batch_id)}
        ):
            batch_df = spark.range(10 * batch_id, 10 * batch_id + 9)
            BucketedTable(store, "seen", ["id"], max_versions=2).append(
                batch_df, batch_id
            )
    table = BucketedTable(store, "seen", ["id"])
    lookup_keys_df = spark.range(40).union(spark.range(40))
    assert (
        len(store.live_versions("seen")) == 2
        and table.matching(lookup_keys_df).count() == 36
    )
    assert collect_sorted_rows(table.unseen(lookup_keys_df)) == [
        (9,),
        (19,),
        (29,),
        (39,),
    ]


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = materialize_all(spark.range(2), spark.range(3))
        assert all(map(exists, scoped_dfs))
    assert exists(unscoped_df) and not any(map(exists, scoped_dfs))


def test_input_validation_reports_null_and_duplicate_ids(spark):
    shops.create_basket_tables(spark, shops.TINY_TABLES).check()
    invalid_tables = shops.TINY_TABLES | {
        "aisles": [(1, "a"), (1, "b")],
        "train_lines": [(14, None, 1, 1)],
    }
    with pytest.raises(
        ValueError,
        match="aisles has 0 .* 1 with a repeated id; train_lines has 1 rows with a null",
    ):
        shops.create_basket_tables(spark, invalid_tables).check()

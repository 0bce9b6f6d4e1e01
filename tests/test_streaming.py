"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import random
from pathlib import Path

import pytest

from cartloom.operators.labels import PAIR_KEYS
from cartloom.plans import (
    exploration_sql,
    features_sql,
    incremental,
    incremental_sql,
    ingest_sql,
)
from cartloom.sources.keyed_table import KeyedTable
from cartloom.sources.schemas import SCHEMAS
from cartloom.streaming.features import RunningUserFeatures, merge_pair_features
from cartloom.streaming.orders import CurrentOrders
from cartloom.streaming.runner import replay, start
from tests import shops
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def delete_last_commit(store):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commits_dir = next(Path(store.path("checkpoints")).iterdir()) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed", "statement"),
    [
        (incremental.stream_order_upserts, "csv_lines", incremental_sql.CURRENT_ORDERS),
        (
            incremental.stream_order_lines_wide,
            "prior_lines",
            exploration_sql.ORDER_LINES_WIDE,
        ),
        (incremental.stream_user_features, "prior_lines", features_sql.USER_FEATURES),
        (
            incremental.stream_product_features,
            "prior_lines",
            features_sql.PRODUCT_FEATURES,
        ),
        (
            incremental.stream_reorder_metrics,
            "train_lines",
            incremental_sql.FINAL_REORDER_METRICS,
        ),
    ],
    ids=["orders", "wide lines", "users", "products", "metrics"],
)
def test_stream_recovers_from_crash_and_processes_late_rows(
    spark, tmp_path, store, job, streamed, statement
):
    tables = shops.generate_edge_case_tables()
    incoming_rows = tables.pop(streamed)
    random.Random(0).shuffle(incoming_rows)
    for table, rows in tables.items():
        shops.write_parquet_file(table, rows, tmp_path / f"{table}.parquet")

    def write_part_files(parts):
        for part in parts:
            shops.write_parquet_file(
                streamed,
                incoming_rows[part::5],
                tmp_path / f"{streamed}.parquet" / f"{part}.parquet",
            )

    write_part_files([0])
    job(spark, str(tmp_path), store.root)
    delete_last_commit(store)
    write_part_files([1, 2, 3, 4])
    for _ in range(2):
        assert_same_rows(
            job(spark, str(tmp_path), store.root), run_sql(statement, str(tmp_path))
        )


def test_rejected_order_lines_are_quarantined_once(spark, odd_shop, store):
    for _ in range(2):
        incremental.stream_order_upserts(spark, odd_shop, store.root)
    statement = f"SELECT n_rejected FROM ({ingest_sql.LOAD_REPORT}) WHERE source_table = 'basket_orders'"
    assert (
        collect_sorted_rows(run_sql(statement, odd_shop))
        == [(CurrentOrders(store).quarantine.read().count(),)]
        == [(5,)]
    )


def test_replay_rejects_table_modified_after_copy(tmp_path, store):
    replay(shops.write_parquet(shops.TINY_TABLES, tmp_path), "prior_lines", store)
    shops.write_parquet_file(
        "prior_lines",
        shops.TINY_TABLES["prior_lines"] * 2,
        tmp_path / "prior_lines.parquet",
    )
    with pytest.raises(ValueError, match="has changed"):
        replay(str(tmp_path), "prior_lines", store)


def test_replay_rejects_replaced_file_of_same_size(tmp_path, store):
    replay(shops.write_parquet(shops.TINY_TABLES, tmp_path), "prior_lines", store)
    shops.write_parquet_file(
        "prior_lines",
        shops.TINY_TABLES["prior_lines"][::-1],
        tmp_path / "prior_lines.parquet",
    )
    with pytest.raises(ValueError, match="prior_lines.parquet has changed"):
        replay(str(tmp_path), "prior_lines", store)


def test_stream_with_new_checkpoint_reprocesses_without_data_loss_or_duplicates(
    spark, tmp_path, store
):
    tables = shops.TINY_TABLES.copy()
    lines = tables.pop("prior_lines")
    for table in SCHEMAS.keys() - {"prior_lines"}:
        shops.write_parquet_file(
            table, tables.get(table, []), tmp_path / f"{table}.parquet"
        )
    user_features = RunningUserFeatures(
        shops.create_basket_tables(spark, shops.TINY_TABLES).orders, store
    )
    for part in (0, 1):
        shops.write_parquet_file(
            "prior_lines",
            lines[part::2],
            tmp_path / "prior_lines.parquet" / f"{part}.parquet",
        )
        stream = replay(str(tmp_path), "prior_lines", store, n_batches=1)
        start(
            stream, user_features.apply, store, f"checkpoint-{part}"
        ).awaitTermination()
    assert_same_rows(
        user_features.table.read(), run_sql(features_sql.USER_FEATURES, str(tmp_path))
    )


def test_refresh_deduplicates_batches_by_content(spark, tmp_path, store):
    def refresh(dir_name, **overrides):
        data_dir = shops.write_parquet(
            shops.TINY_TABLES | overrides, tmp_path / dir_name
        )
        return incremental.refresh_user_product_features(spark, data_dir, store.root)

    first_batch = shops.TINY_TABLES["train_lines"]
    second_batch = [(23, 103, 1, 0)]
    refresh("first")
    refresh("later", train_lines=second_batch)
    combined_dir = shops.write_parquet(
        shops.TINY_TABLES | {"train_lines": first_batch + second_batch},
        tmp_path / "both",
    )
    assert_same_rows(
        refresh("again", train_lines=first_batch[::-1]),
        run_sql(incremental_sql.REFRESHED_PAIR_FEATURES, combined_dir),
    )
    with pytest.raises(ValueError, match="prior_lines has changed"):
        refresh("other past", prior_lines=second_batch)


def test_metrics_are_recorded_after_every_batch(spark, odd_shop, store):
    incremental.stream_reorder_metrics(spark, odd_shop, store.root)
    history = [
        spark.read.parquet(version.path).first()
        for version in store.versions("running_reorder_metrics")
    ]
    cumulative_reorders = [row.tp + row.fn for row in history]
    assert len(history) == 3 and cumulative_reorders == sorted(set(cumulative_reorders))


def test_merge_rewrites_only_affected_users_and_is_idempotent(spark, store):
    source_tables = shops.create_basket_tables(spark, shops.TINY_TABLES)
    table = KeyedTable(store, "pairs", PAIR_KEYS)
    for batch_id in ("prior_lines", "train_lines", "train_lines", "prior_lines"):
        merge_pair_features(
            table, source_tables[batch_id], source_tables.orders, batch_id
        )

    _, merged_version = store.versions("pairs")
    assert {
        row.user_id for row in spark.read.parquet(merged_version.path).collect()
    } == {1, 3}
    assert collect_sorted_rows(
        table.read().select(
            *PAIR_KEYS, "up_purchase_count", "up_orders_since_last_purchase"
        )
    ) == [
        (1, 100, 4, 0),
        (1, 101, 1, 3),
        (1, 102, 1, 2),
        (1, 103, 1, 0),
        (2, 100, 1, 0),
        (2, 101, 2, 0),
        (3, 102, 2, 0),
    ]

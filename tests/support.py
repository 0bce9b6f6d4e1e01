"""Test helpers for building DataFrames, comparing results and inspecting Spark execution."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from cartloom.sources.schemas import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def collect_sorted_rows(table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table in a sort order that is robust to floating-point error."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    sort_column_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*[column.to_pylist() for column in table.columns])

    def sort_key(row):
        values = (row[index] for index in sort_column_indices)
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in values
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert (
        actual.schema.names == expected.schema.names
        and actual.schema.types == expected.schema.types
    )
    assert actual.num_rows == expected.num_rows

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    mismatches = [
        pair
        for pair in zip(collect_sorted_rows(actual), collect_sorted_rows(expected))
        if not all(map(values_match, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first (actual, expected) are {mismatches[:3]}"


def create_indexed_df(spark, **columns):
    """Create a DataFrame with a sequential `id` column followed by the given columns."""
    n_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(pa.table({"id": np.arange(n_rows), **columns}))


def collect_column(df, name: str) -> list:
    """Collect a column of a `create_indexed_df` DataFrame in its original row order."""
    return df.toArrow().sort_by("id")[name].to_pylist()


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def tasks_by_stage(spark):
    """Yield a list that is populated on exit with the completed task count of each stage run inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts += filter(
        None,
        (
            stage and stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
        ),
    )

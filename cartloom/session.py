"""SparkSession setup, partition tuning and execution helpers."""

import re
import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, generated code is recompiled for every stream and cached plan.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Narrow numeric rows take about 30x more space in a task's hash table than on disk. At Spark's default partition
# sizes of 128 and 64 MB, a single task would hold many millions of them.
PARTITION_SIZE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
INPUT_BYTES_PER_PARTITION = 2 * 2**20
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
INPUT_BYTES_PER_TASK = 4 * 2**20
MIN_PARTITIONS_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)

# This many narrow rows (a few IDs and totals) fill about half of a 64 MB memory page in a hash table or sort.
ROWS_PER_TASK = 400_000
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("cartloom").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        # Spark's defaults suit a cluster: 200 partitions for every shuffle, and one task for any file under 4 MB.
        n_cores = spark.sparkContext.defaultParallelism
        for key, value in {
            "spark.sql.shuffle.partitions": n_cores,
            "spark.sql.files.openCostInBytes": "256k",
        }.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def tune_partitions_by_bytes(spark: SparkSession, input_bytes: int) -> None:
    """Scale the partition count with the input size to keep per-task memory bounded.

    `PARTITION_SIZE_DEFAULTS` apply only to keys that the session has not set. Adaptive query execution (AQE) coalesces
    small partitions but cannot split those of an aggregation, so the initial shuffle partition count is raised if needed.

    The sizes are only upper bounds on compressed bytes. Regardless of their values, scans and coalesced shuffles keep
    one task per `INPUT_BYTES_PER_TASK`, unless they are so small that Spark's minimum partition sizes result in fewer.
    """
    for key, value in PARTITION_SIZE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _ensure_min_partitions(
        spark,
        input_bytes // INPUT_BYTES_PER_PARTITION,
        input_bytes // INPUT_BYTES_PER_TASK,
    )


def tune_partitions_by_rows(*tables: DataFrame) -> None:
    """Ensure one task per `ROWS_PER_TASK` rows of these stored tables, as compressed size is a poor proxy for row count.

    Intended for aggregations that barely reduce the row count, where a task holds nearly all of its input in memory.
    """
    spark = tables[0].sparkSession
    n_tasks = sum(table.count() for table in tables) // ROWS_PER_TASK
    # Spark does not create file splits smaller than the file open cost, 4 MB by default.
    if (
        n_tasks > spark.sparkContext.defaultParallelism
        and spark.conf.get(OPEN_COST_KEY, None) is None
    ):
        spark.conf.set(OPEN_COST_KEY, "256k")
    _ensure_min_partitions(spark, n_tasks, n_tasks)


def _ensure_min_partitions(
    spark: SparkSession, n_partitions: int, n_tasks: int
) -> None:
    if n_partitions > get_shuffle_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_KEY, n_partitions)
    for key in MIN_PARTITIONS_KEYS:
        if n_tasks > int(
            spark.conf.get(key, None) or spark.sparkContext.defaultParallelism
        ):
            spark.conf.set(key, n_tasks)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*])?", spark.sparkContext.master))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that short stages can use otherwise idle task slots."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

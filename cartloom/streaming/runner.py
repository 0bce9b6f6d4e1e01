"""Read tables as streams and run micro-batch queries that resume from their checkpoints."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartloom.functions.rows import create_small_dataframe
from cartloom.sources.schemas import SCHEMAS
from cartloom.sources.store import Store, describe_files, digest_label, scratch_scope
from cartloom.sources.tables import table_path

MAX_FILES_PER_BATCH = 1000
REPLAY_FILE_ROWS = 250_000


class Batch(NamedTuple):
    """Identifies a micro-batch. Resetting a query's checkpoint assigns a new query ID and restarts batch numbering."""

    query_id: str
    number: int

    @property
    def label(self) -> str:
        return f"{self.query_id}.{self.number}"

    def state(self, store: Store) -> Store:
        """Return the store that holds this query's accumulated state."""
        return Store(store.spark, store.path(f"state/{self.query_id}"))


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, regardless of file age, using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(input_dir)


def replay(data_dir: str, table: str, store: Store, n_batches: int = 3) -> DataFrame:
    """Replay a stored table with any number of files as a stream, to backfill or catch up a streaming job.

    Files added since the last call are first staged in the store and split into enough files for about `n_batches`
    micro-batches, or more for very large inputs. Raises `ValueError` if a previously ingested file was modified or
    deleted, because its old rows cannot be retracted.
    """
    landing_table = f"landing/{table}"
    _land_new_files(data_dir, table, store, landing_table, n_batches)
    n_files = len(
        describe_files(store.spark, store.versions(landing_table)[-1].path, "part-*")
    )
    files_per_batch = min(max(round(n_files / n_batches), 1), MAX_FILES_PER_BATCH)
    return read_stream(
        store.spark,
        store.pattern(landing_table, store.versions(landing_table)),
        table,
        files_per_batch,
    )


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    store: Store,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch, resuming from its checkpoint in the store.

    The query stops after processing all available data, unless a trigger `interval` such as '1 minute' is given. A
    micro-batch interrupted by a crash is reprocessed, so `handler` must be idempotent for each `Batch`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(
                batch_df,
                Batch(
                    batch_df.sparkSession.sparkContext.getLocalProperty(
                        "sql.streaming.queryId"
                    ),
                    batch_id,
                ),
            )

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", store.path(f"checkpoints/{name}")
    )
    return writer.trigger(
        **({"processingTime": interval} if interval else {"availableNow": True})
    ).start()


def _land_new_files(
    data_dir: str, table: str, store: Store, landing_table: str, n_batches: int
) -> None:
    """Stage new files. Each cumulative manifest shares its copy's label, so it only applies once the copy completes."""
    spark = store.spark
    manifest_table = f"{landing_table}_files"
    versions = store.versions(landing_table)
    files = describe_files(spark, data_dir, f"{table}.parquet")
    if not files:
        raise FileNotFoundError(f"{table_path(data_dir, table)} has no files.")
    ingested_files = (
        set(map(tuple, store.read(manifest_table, versions[-1].label).collect()))
        if versions
        else set()
    )
    if changed_files := ingested_files.difference(files):
        raise ValueError(
            f"{min(changed_files)[0]} has changed or gone since it was read; use a new output folder."
        )
    if new_paths := [file[0] for file in files if file not in ingested_files]:
        store.write(
            manifest_table,
            create_small_dataframe(
                spark, files, "path string, size long, changed long"
            ),
            digest_label(files),
        )
        # For a directory, set basePath because subdirectory names may hold partition column values.
        read_options = (
            {}
            if files[0][0].endswith(f"/{table}.parquet")
            else {"basePath": table_path(data_dir, table)}
        )
        new_df = (
            spark.read.schema(SCHEMAS[table])
            .options(**read_options)
            .parquet(*new_paths)
        )
        n_rows = new_df.count()
        n_files = n_batches * max(math.ceil(n_rows / n_batches / REPLAY_FILE_ROWS), 1)
        store.write(
            landing_table,
            new_df,
            digest_label(files),
            maxRecordsPerFile=math.ceil(n_rows / n_files),
        )

"""Storage for versioned job outputs and for scratch tables that truncate lineage.

Data is stored as plain Parquet on a file system shared by all executors, so it survives executor loss. Nothing is
overwritten: each write goes to a new folder and is committed only once Spark adds the `_SUCCESS` marker.
"""

import hashlib
import logging
import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark import RDD
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession

from cartloom.session import is_local, map_concurrently

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark's default codec, Snappy, barely compresses the dictionary-encoded values that make up most of these tables.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"

# Label prefix for a version of an incrementally written table that consolidates all earlier versions.
SNAPSHOT = "snapshot"

_LABEL = r"[\w.-]+"
_VERSION_FOLDER = re.compile(
    rf"(?P<path>.*/v(?P<number>\d+)-(?P<label>{_LABEL})-[0-9a-f]{{12}})/_SUCCESS"
)
_lock = threading.Lock()
_cache_ref_counts: Counter[int] = Counter()
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without, and gets a temporary one."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _lock:
        if sc.getCheckpointDir() is None:
            if not configured_folder and not is_local(spark):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(
                configured_folder or tempfile.mkdtemp(prefix="cartloom-")
            )
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob pattern, on any file system that Spark can read."""
    return [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]


def describe_files(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of each matching file.

    Matching folders are listed recursively, skipping the hidden files that Spark ignores.
    """
    files = []
    for status in _glob_status(spark, folder, pattern):
        path = status.getPath().toString()
        if status.isFile():
            files.append((path, status.getLen(), status.getModificationTime()))
        else:
            files += describe_files(spark, path, "[^_.]*")
    return sorted(files)


def total_bytes(spark: SparkSession, folder: str, pattern: str) -> int:
    """Return the total size in bytes of all matching files and folders."""
    file_system, _ = _resolve_hadoop_path(spark, str(folder))
    matches = _glob_status(spark, folder, pattern)
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def digest_label(*parts: object) -> str:
    """Hash the `repr` of the given plain values into a short version label."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder under the shared folder.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if no scope is active.
    """
    folder = f"{get_shared_folder(spark)}/cartloom-scratch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if scope := _scratch_scope.get():
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the `with` block on exit. Write any data needed afterwards to a `Store`."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute `df` once into a scratch table, so that later passes scan only the columns they need."""
    return _write_and_reopen(
        df, f"{create_scratch_folder(df.sparkSession)}/rows", partition_by
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. Lineage is preserved, so lost partitions can be recomputed.

    Spark shares one cache entry between equivalent plans, so entries are reference-counted across concurrent blocks
    and unpersisted when the last block exits.
    """
    plan_hash = df.semanticHash()
    with _lock:
        _cache_ref_counts[plan_hash] += 1
        if _cache_ref_counts[plan_hash] == 1:
            df.persist()
    try:
        yield df
    finally:
        with _lock:
            _cache_ref_counts[plan_hash] -= 1
            if not _cache_ref_counts[plan_hash]:
                del _cache_ref_counts[plan_hash]
                df.unpersist()


@contextmanager
def checkpointed(spark: SparkSession, rdd: RDD) -> Iterator[RDD]:
    """Checkpoint `rdd` on first use to truncate its lineage, and delete the checkpoint when the `with` block exits."""
    if rdd.isCheckpointed():
        raise ValueError("The RDD has a checkpoint already.")
    get_shared_folder(spark)
    rdd.checkpoint()
    try:
        yield rdd
    finally:
        if checkpoint_file := rdd.getCheckpointFile():
            file_system, path = _resolve_hadoop_path(spark, checkpoint_file)
            file_system.delete(path, True)


class Version(NamedTuple):
    """A committed version of a table or model. `label` describes its contents, such as the source batch."""

    number: int
    label: str
    path: str


class Store:
    """A versioned store of named tables and models, laid out as `<root>/<name>/v<number>-<label>-<token>/`.

    Reads return the latest committed version, so a rerun replaces a table without duplicating rows, and a failed run
    leaves the previous version current. `root` defaults to a new folder under the shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_shared_folder(spark)}/cartloom-output-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        label: str = "full",
        partition_by: str | None = None,
        **options,
    ) -> DataFrame:
        """Write `df` as the next version of a table and read it back. `options` are passed to the Parquet writer."""
        return _write_and_reopen(
            df, self.next_path(name, label), partition_by, **options
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the stored DataFrames by name."""
        stored = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, stored, strict=True))

    def read(self, name: str, label: str | None = None) -> DataFrame:
        """Read the latest version of a table, or the latest with the given label."""
        return self.spark.read.parquet(self._newest_path(name, label))

    def has(self, name: str, label: str) -> bool:
        return any(version.label == label for version in self.versions(name))

    def versions(self, name: str) -> list[Version]:
        """List the committed versions of a table, oldest first."""
        matches = map(
            _VERSION_FOLDER.fullmatch,
            list_paths(self.spark, self.path(name), "v*/_SUCCESS"),
        )
        return sorted(
            Version(int(match["number"]), match["label"], match["path"])
            for match in matches
            if match
        )

    def live_versions(self, name: str) -> list[Version]:
        """List the versions from the latest snapshot onward, or all versions if there is no snapshot."""
        versions = self.versions(name)
        snapshot_indices = [
            index
            for index, version in enumerate(versions)
            if version.label.startswith(SNAPSHOT)
        ]
        return versions[max(snapshot_indices, default=0) :]

    def pattern(self, name: str, versions: Sequence[Version]) -> str:
        """Build a glob pattern matching exactly the given table versions, for readers that take a single path."""
        return f"{_escape_glob(self.path(name))}/{{{','.join(path.rpartition('/')[2] for _, _, path in versions)}}}"

    def save_model(self, name: str, model: Transformer, label: str = "model") -> None:
        """Save a fitted model or pipeline as the next version of `name`, with one `pyspark.ml` folder per stage."""
        path = self.next_path(name, label)
        stages = _get_stages(model)
        map_concurrently(
            self.spark,
            lambda index: stages[index].save(f"{path}/stage-{index:03d}"),
            range(len(stages)),
        )
        file_system, success_marker = _resolve_hadoop_path(
            self.spark, f"{path}/_SUCCESS"
        )
        file_system.createNewFile(success_marker)

    def load_model(self, name: str, label: str | None = None) -> PipelineModel:
        stage_folders = sorted(
            list_paths(self.spark, self._newest_path(name, label), "stage-*")
        )
        return PipelineModel(
            [
                DefaultParamsReader.loadParamsInstance(folder, self.spark)
                for folder in stage_folders
            ]
        )

    def next_path(self, name: str, label: str) -> str:
        """Generate the output path for the next version of a table."""
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-', but got {label!r}."
            )
        versions = self.versions(name)
        next_version = versions[-1].number + 1 if versions else 1
        path = f"{self.path(name)}/v{next_version:06d}-{label}-{uuid.uuid4().hex[:12]}"
        log.info("Writing %s to %s", name, path)
        return path

    def _newest_path(self, name: str, label: str | None) -> str:
        versions = [
            version for version in self.versions(name) if label in (None, version.label)
        ]
        if not versions:
            raise FileNotFoundError(f"{self.path(name)} has no complete version.")
        return versions[-1].path


def _get_stages(model: Transformer) -> list[Transformer]:
    if isinstance(model, PipelineModel):
        return [stage for child in model.stages for stage in _get_stages(child)]
    return [model]


def _write_and_reopen(
    df: DataFrame, path: str, partition_by: str | None, **options
) -> DataFrame:
    codec = df.sparkSession.conf.get(CODEC_SETTING, DEFAULT_CODEC)
    df.write.option("compression", codec).options(**options).parquet(
        path, partitionBy=partition_by
    )
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(df.columns) if partition_by else stored


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, f"{_escape_glob(folder)}/{pattern}")
    return file_system.globStatus(path) or ()


def _escape_glob(folder: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder))


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

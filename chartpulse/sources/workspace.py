"""Workspace directories and intermediate tables on storage shared by all executors."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chartpulse.session import is_local, session_settings
from chartpulse.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SUBFOLDER_SETTING = "spark.chartpulse.workspaces"
_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_HALF_ROW_GROUP_BYTES = 64 * 2**20

Store = Callable[..., DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartpulse-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Return a unique workspace path under the shared directory."""
    subdir = spark.conf.get(_SUBFOLDER_SETTING, "chartpulse")
    return f"{shared_folder(spark)}/{subdir}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_workspaces(spark: SparkSession) -> Iterator[None]:
    """Place workspaces created in the block under a temporary directory that is deleted on exit.

    A job's result may read from them, so it must be shown or saved within the block.
    """
    temp_dir = f"chartpulse-{uuid4().hex}"
    parent = Folder(spark, shared_folder(spark))
    try:
        with session_settings(spark, {_SUBFOLDER_SETTING: temp_dir}):
            yield
    finally:
        parent.remove(temp_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back.

    The result is computed once, survives executor loss, and has accurate size statistics, so
    Spark broadcasts it in a join only if it really is small.
    """
    return _write_and_read(rows, new_workspace(rows.sparkSession, "step"))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of waiting for garbage collection.

    In a chain of `materialize` steps, only one step's shuffle files are then on disk at a time.
    """
    with session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        yield


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a `materialize` variant whose tables are deleted on exit; results must not read them.

    Pass a boolean column as `split_by` to partition by it, so filters on it can prune partitions.
    """
    parent, _, name = new_workspace(spark, "scratch").rpartition("/")

    def store(rows: DataFrame, split_by: str | None = None) -> DataFrame:
        path = f"{parent}/{name}/{uuid4().hex}"
        return (
            _write_split(rows, path, split_by)
            if split_by
            else _write_and_read(rows, path)
        )

    try:
        yield store
    finally:
        Folder(spark, parent).remove(name)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_split(rows: DataFrame, path: str, flag: str) -> DataFrame:
    # A task sorts by `flag` unless its two files stay below the concurrent writer limit. Halving
    # the row group size keeps the two writers from buffering more than a single writer would.
    writer = rows.write.option("parquet.block.size", _HALF_ROW_GROUP_BYTES).partitionBy(
        flag
    )
    with session_settings(rows.sparkSession, {_OPEN_FILES_SETTING: "3"}):
        writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # Without this setting, AQE can't coalesce the small shuffle partitions of a cached plan.
    with session_settings(rows.sparkSession, {_ADAPTIVE_CACHE_SETTING: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Uniquely named scratch directories created by this process.
_process_scratch_folders: list[str] = []
# Scratch directories created in the current thread's innermost `temporary_scratch` block.
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("block_folders")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory and register it for cleanup."""
    app_id = spark.sparkContext.applicationId
    path = f"{_get_checkpoint_dir(spark)}/fleetlake-{app_id}/{label}-{uuid.uuid4().hex}"
    _scoped_scratch_folders.get(_process_scratch_folders).append(path)
    return path


def _delete_folders(spark: SparkSession, paths: list[str]) -> None:
    while paths:
        fs, hadoop_path = folders.resolve_hadoop_path(spark, paths.pop())
        fs.delete(hadoop_path, True)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories, invalidating any DataFrames that read them."""
    _delete_folders(spark, _process_scratch_folders)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories this thread created inside the `with` block."""
    token = _scoped_scratch_folders.set(scratch_paths := [])
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        _delete_folders(spark, scratch_paths)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` as Parquet and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch storage to truncate its lineage. The result survives executor loss."""
    return snapshot(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()

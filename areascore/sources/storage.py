"""Storage helpers for Parquet tables, small JSON files and scratch data on Hadoop file systems."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

from areascore.frames import get_shuffle_partitions
from areascore.session import overriding

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SMALL_FILE_BYTES = 8 << 20
OPEN_FILES_PER_TASK = 4

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, defaulting to the session's file system scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON file via a temp file and rename, so readers never see a partial write."""
    folder, _, name = path.rpartition("/")
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{folder or '.'}/_{name}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, target_path, options)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def compact_partitions(frame: DataFrame) -> DataFrame:
    """Repartition a small DataFrame to avoid writing one tiny file per shuffle partition.

    This is a no-op when AQE partition coalescing is enabled, since Spark already handles it.
    """
    aqe_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if all(frame.sparkSession.conf.get(key).lower() == "true" for key in aqe_keys):
        return frame
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    num_files = size_bytes // SMALL_FILE_BYTES + 1
    return (
        frame.repartition(num_files)
        if num_files < get_shuffle_partitions(frame)
        else frame
    )


def overwrite_writer(
    frame: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites all partitions regardless of the session's overwrite mode."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)


def concurrent_partition_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow tasks that write a few partitions to keep one file open per partition.

    This avoids Spark's default of sorting each task's rows by partition before writing.
    """
    return overriding(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)}
    )


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    overwrite_writer(frame, partition_by).parquet(path)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return written_df.select(*frame.columns) if partition_by else written_df


def write_and_count(frame: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Like ``write_table``, but also return the row count (from Parquet footers, with no scan)."""
    written_df = write_table(frame, path)
    return written_df, written_df.count()


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="areascore-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the cluster's shared checkpoint directory."""
    folder = f"{_checkpoint_root(spark)}/areascore-{purpose}-{uuid.uuid4().hex}"
    _scoped_scratch_folders.get([]).append(folder)
    return folder


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage so it survives executor loss."""
    return write_table(frame, scratch_folder(frame.sparkSession, purpose))


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    root = _checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def checkpoint_preserving_layout(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve the exact partitioning and row order."""
    _ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_objects(frame: DataFrame, convert: Callable[[Row], Any]) -> RDD:
    """Like ``checkpoint_preserving_layout``, but store Python objects that tasks read directly."""
    _ensure_checkpoint_dir(frame.sparkSession)
    # Persist first: Spark writes the checkpoint in a separate job, which would recompute the RDD.
    rdd = frame.rdd.map(convert).persist(StorageLevel.MEMORY_AND_DISK)
    rdd.checkpoint()
    rdd.count()
    return rdd.unpersist()


def materialize_and_count(frame: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    return write_and_count(
        compact_partitions(frame), scratch_folder(frame.sparkSession, purpose)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created inside this context.

    DataFrames built inside the context must be written out or consumed before it exits.
    """
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            fs, hadoop_path = _get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)

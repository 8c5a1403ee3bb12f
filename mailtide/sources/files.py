"""File and directory helpers for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def get_path_signature(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return a file or directory's path, total size and modification time, for change detection."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    size = file_system.getContentSummary(hadoop_path).getLength()
    return path, size, file_system.getFileStatus(hadoop_path).getModificationTime()


def make_unique_path(directory: str, prefix: str) -> str:
    """Return a unique path under ``directory``."""
    return f"{directory}/{prefix}-{uuid.uuid4().hex}"


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = make_unique_path(parent, "temporary")
        self._file_system, self._created = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)


class TemporaryCheckpoint:
    """A checkpoint that is written when ``rdd`` is first computed and kept until it is removed."""

    def __init__(self, spark: SparkSession, rdd: RDD) -> None:
        if rdd.isCheckpointed():
            raise ValueError("The rows already have a checkpoint")
        rdd.checkpoint()
        self._spark, self._rows = spark, rdd

    def remove(self) -> None:
        """Delete the checkpoint files, if they have been written."""
        if checkpoint_path := self._rows.getCheckpointFile():
            file_system, hadoop_path = _get_filesystem_and_path(
                self._spark, checkpoint_path
            )
            file_system.delete(hadoop_path, True)


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and return a DataFrame that reads it back."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Serialize ``value`` as JSON and write it to a new file with ``create``."""
    create(spark, path, json.dumps(value).encode())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, target_path = _get_filesystem_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)

"""Helpers for small control files on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join `parts` onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a non-empty file or a directory that contains one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getContentSummary(hadoop_path).getLength() > 0
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file. Return None if it is missing or fails its checksum, as after an interrupted write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named directory that this process creates and that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._path = join_path(parent, f"termweave-{uuid4().hex}")
        self._handed_out: set[str] = set()
        file_system, hadoop_path = _resolve_hadoop_path(spark, self._path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)

    def new_path(self, prefix: str) -> str:
        """Allocate a unique path inside the directory."""
        path = join_path(self._path, f"{prefix}-{uuid4().hex}")
        self._handed_out.add(path)
        return path

    def release(self, path: str) -> None:
        """Recursively delete a path allocated by `new_path`. Raise `KeyError` for any other path."""
        self._handed_out.remove(path)
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)

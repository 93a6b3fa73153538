"""Hadoop FileSystem helpers that work on any path Spark can read."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the default scheme, host and working directory used by Spark readers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a percent-encoded URI that other libraries can open."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if an output path already exists. Outputs are never overwritten."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def concatenate(spark: SparkSession, sources: list[str], target: str) -> None:
    """Concatenate files, in order, into a new file using a fixed-size buffer."""
    target_fs, target_path = _resolve_hadoop_path(spark, target)
    copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    with closing(target_fs.create(target_path, False)) as output_stream:
        for source in sources:
            source_fs, source_path = _resolve_hadoop_path(spark, source)
            with closing(source_fs.open(source_path)) as input_stream:
                copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES, False)


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/reelmine-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._location)

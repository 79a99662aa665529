"""Manage folders and small files on shared storage through the Hadoop FileSystem API."""

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlparse

import pyarrow.fs
from pyspark.sql import SparkSession

from clickwake.session import is_local


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme Spark would use, such as ``hdfs://``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a folder qualified by :func:`qualify_path`.

    Tasks use Arrow because they cannot access the Hadoop API.
    """
    scheme = urlparse(folder).scheme
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it is missing, and return its path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def move_files(spark: SparkSession, pattern: str, folder: str) -> int:
    """Move the files that match a glob pattern to a folder and return the number moved.

    Each file gets a unique name and a fresh modification time, so streams treat it as new input.
    """
    matched_paths = glob_paths(spark, pattern)
    for path in matched_paths:
        fs, source = _resolve_hadoop_path(spark, path)
        _, target = _resolve_hadoop_path(
            spark, f"{folder}/{uuid.uuid4().hex}-{source.getName()}"
        )
        fs.setTimes(source, time.time_ns() // 1_000_000, -1)
        if not fs.rename(source, target):
            raise OSError(f"could not move {path} to {folder}")
    return len(matched_paths)


class HighWaterMark:
    """A running maximum persisted to a file. A crash may lose it, so use it only as a hint."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        text = read_text(spark, path) if exists(spark, path) else ""
        self.value = int(text) if text.endswith("\n") else None

    def advance(self, value: int | None) -> None:
        """Persist ``value`` if it exceeds the current high-water mark."""
        if value is not None and (self.value is None or value > self.value):
            self.value = value
            fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
            with closing(fs.create(hadoop_path, True)) as stream:
                stream.write(f"{value}\n".encode())


class ManagedFolders:
    """Tracks the folders that this process created and is therefore allowed to delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> None:
        """Take ownership of a folder that is about to be created. No-op if it already exists."""
        if not exists(self._spark, path):
            self._paths.add(path)

    def release(self, path: str) -> None:
        """Delete a folder only if it was claimed."""
        if path in self._paths:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder that is accessible to all executors and deleted when Spark exits.

    The folder is created under ``spark.checkpoint.dir``.
    """
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a folder from :func:`create_scratch_folder` and delete it when the context exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickwake-"))
    return sc.getCheckpointDir()

"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import hashlib
import threading
import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Guards check-then-rename: HDFS rejects a rename onto an existing file, but a local file system overwrites it.
_MOVE_LOCK = threading.Lock()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move_if_absent(spark: SparkSession, source: str, destination: str) -> bool:
    """Rename a file or folder unless the destination exists. Returns True if it was moved."""
    fs, target_path = _get_filesystem_and_path(spark, destination)
    with _MOVE_LOCK:
        return not fs.exists(target_path) and fs.rename(
            _get_filesystem_and_path(spark, source)[1], target_path
        )


def create_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder named ``prefix`` plus a random suffix. It is deleted when the application exits."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a text file atomically. If it already exists, leave it unchanged and return False."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    return move_if_absent(spark, temp_path, path)


def compute_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short hash that changes when any of the files or folders is replaced or changes in size."""
    digest = hashlib.sha256()
    for path in paths:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        if fs.exists(hadoop_path):
            status = fs.getFileStatus(hadoop_path)
            num_bytes = fs.getContentSummary(hadoop_path).getLength()
            digest.update(
                f"{status.getPath().toString()} {num_bytes} {status.getModificationTime()}\n".encode()
            )
    return digest.hexdigest()[:16]

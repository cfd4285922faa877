"""File and directory helpers built on the Hadoop FileSystem that Spark resolves for each path."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_directory(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory."""
    fs, source_path = _locate(spark, source)
    if not fs.rename(source_path, _locate(spark, destination)[1]):
        raise OSError(f"cannot move {source} to {destination}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, creating parent directories as needed. Never overwrites an existing file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def delete_owned_directory(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Only pass paths that the current run generated and wrote itself."""
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)

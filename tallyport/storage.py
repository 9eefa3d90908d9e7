"""File system helpers that use Spark's Hadoop configuration."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tallyport.runtime import unique_token


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so it resolves the same on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the qualified paths of a folder's direct children, or [] if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new UTF-8 file, failing rather than overwriting if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


class ManagedFolder:
    """A folder with a name generated by this run. The library never deletes any other folder.

    An application resuming a run can reopen its folders by ``token``.
    """

    def __init__(self, spark: SparkSession, parent: str, token: str | None = None):
        if token is not None and not re.fullmatch("[0-9a-f]{16}", token):
            raise ValueError(f"{token!r} is not a name that this library invents")
        self._spark = spark
        self.token = token or unique_token()
        self.path = f"{parent}/{self.token}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)

"""Minimal Hadoop FileSystem helpers that work on any URI Spark can write to."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in ``path``."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._root).toString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._root)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def make(self, child: str) -> None:
        self._fs.mkdirs(self._hadoop_path(f"{self.path}/{child}"))


class TemporaryFolder(Folder):
    """A new directory that is deleted on ``discard()`` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def discard(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)

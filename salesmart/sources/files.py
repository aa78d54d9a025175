"""Marker files, directory listings and versioned output on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession


@cache
def _java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        jvm_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    statuses = fs.listStatus(jvm_path) if fs.exists(jvm_path) else []
    if len(statuses) == 0:
        return []
    # Fetch all paths as one string, "{parent/a,parent/b}", to avoid a Py4J call per path.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Rename a file or folder to ``destination``, which must not already exist."""
    fs, source_path = hadoop_path(spark, path)
    _, target_path = hadoop_path(spark, destination)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {path} to {destination}")


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never observe a partial write."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.create(jvm_path).close()


class VersionedOutput:
    """An output location where each run writes a new, sequentially numbered folder under ``root``.

    This avoids Spark's overwrite mode, which clears the target path first and could delete files that are
    still being read or the contents of a mistyped path.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def current(self) -> str:
        """The path of the latest version."""
        return f"{self.root}/{max(self._numbers(), default=1)}"

    def is_complete(self) -> bool:
        """Return whether the latest version has a ``_SUCCESS`` marker."""
        return exists(self.spark, f"{self.current}/_SUCCESS")

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield the path of the next version and mark it complete if the context exits without an error."""
        yield f"{self.root}/{max(self._numbers(), default=0) + 1}"
        if not self.is_complete():
            create_marker_file(self.spark, f"{self.current}/_SUCCESS")

    def superseded_folders(self) -> list[str]:
        """Return the paths of earlier versions, for use by a retention policy."""
        return [f"{self.root}/{version}" for version in self._numbers()[:-1]]

    def _numbers(self) -> list[int]:
        return sorted(
            int(name) for name in list_names(self.spark, self.root) if name.isdecimal()
        )

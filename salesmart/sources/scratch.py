"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from salesmart.session import defaults
from salesmart.sources.files import hadoop_path

SCRATCH_SETTING = "spark.checkpoint.dir"

_APP_FOLDER = f"salesmart_{uuid.uuid4().hex}"
# Without this, Spark keeps a finished job's shuffle files until its plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def unique_name(label: str) -> str:
    """Return ``label`` with a random suffix, valid as both a folder name and an SQL identifier."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each write's shuffle files are deleted as soon as it completes."""
    return defaults(spark, _SHUFFLE_CLEANUP_SETTINGS)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for ``rows``, using Zstandard unless the session explicitly configures a codec."""
    codec = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    return rows.write.format("parquet").option("compression", codec)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the SQL warehouse folder, which executors also share."""
    checkpoint_dir = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    return (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def get_scratch_root(spark: SparkSession) -> str:
    """Get or create this application's scratch folder under the shared folder. It is deleted on exit."""
    folder = f"{get_shared_folder(spark)}/{_APP_FOLDER}"
    fs, jvm_path = hadoop_path(spark, folder)
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in scratch storage."""
    return f"{get_scratch_root(spark)}/{unique_name(label)}"


class ScratchTable:
    """A DataFrame materialized to a new scratch folder and read back through the ``rows`` attribute.

    This truncates lineage in a way that survives executor loss, and lets Spark plan downstream joins from
    actual file sizes instead of estimates. After the write, its shuffle files are deleted and the
    ``supersedes`` table, if any, is dropped. As a context manager, it returns the DataFrame and drops the
    table on exit.
    """

    def __init__(
        self, rows: DataFrame, label: str, supersedes: ScratchTable | None = None
    ):
        spark = rows.sparkSession
        self._folder = new_scratch_path(spark, label)
        with shuffle_cleanup(spark):
            parquet_writer(rows).save(self._folder)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)
        if supersedes:
            supersedes.drop()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.drop()

    def drop(self) -> None:
        """Delete this table's scratch folder."""
        fs, jvm_path = hadoop_path(self.rows.sparkSession, self._folder)
        fs.delete(jvm_path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, to avoid recomputing a reused result."""
    return ScratchTable(rows, label).rows

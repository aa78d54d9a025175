"""Access to source tables by name.

Jobs take their input as a ``Source``: any mapping from table name to DataFrame. It can be backed by a folder of
Parquet files, a database or a plain ``dict``.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.columns import union_by_name
from salesmart.operators.parallelism import map_concurrently
from salesmart.schemas import ORDER_DATABASE, SOURCE_TABLES
from salesmart.sources import files

Source = Mapping[str, DataFrame]


class SourceError(Exception):
    """Raised when the source is missing a table or column that the model requires."""


def replacing(source: Source, **overrides: DataFrame) -> Source:
    """Return a view of ``source`` with the given tables overridden."""
    return ChainMap(overrides, source)


def require_columns(name: str, actual_columns: list[str]) -> None:
    """Raise :class:`SourceError` unless ``actual_columns`` includes every declared column of table ``name``."""
    present = {column.lower() for column in actual_columns}
    missing = [column for column in SOURCE_TABLES[name].names if column not in present]
    if missing:
        raise SourceError(f"source table {name} lacks {', '.join(missing)}")


def compute_source_fingerprint(source: Source) -> str:
    """Hash the order database for change detection, using file metadata for Parquet sources and all rows otherwise."""
    if isinstance(source, ParquetSource):
        reader = source.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        input_dfs = [
            reader.load(list(map(source.checked().path, ORDER_DATABASE))).drop(
                "content"
            )
        ]
    else:
        input_dfs = [source[name] for name in ORDER_DATABASE]
    hashes_df = union_by_name(
        df.select(F.xxhash64(F.to_json(F.struct("*"))).alias("hash"))
        for df in input_dfs
    )
    hash_sum = hashes_df.agg(F.sum(F.col("hash").cast("decimal(28,0)"))).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"


class ParquetSource(Mapping[str, DataFrame]):
    """A source backed by a folder with one Parquet file or dataset per table, named ``<table>.parquet``.

    Spark reads declared columns that are missing from the files as nulls, which a job could then publish. A
    ``strict`` source therefore validates each table on first access and raises :class:`SourceError` on failure.
    """

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._unchecked = set(SOURCE_TABLES if strict else ())

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._unchecked:
            self._check(name)
        return self.spark.read.schema(SOURCE_TABLES[name]).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def path(self, name: str) -> str:
        """Return the storage path of table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def base_tables(
        self, include: Collection[str] | None = None
    ) -> dict[str, DataFrame]:
        """Read all tables in the folder, or only those in ``include``, sorted by name and with inferred schemas."""
        entries = files.list_names(self.spark, self.folder)
        available = [
            name.removesuffix(".parquet")
            for name in entries
            if name.endswith(".parquet") and name[0] not in "._"
        ]
        names = sorted(name for name in available if include is None or name in include)
        return dict(
            zip(
                names,
                map_concurrently(
                    self.spark,
                    lambda name: self.spark.read.parquet(self.path(name)),
                    names,
                ),
            )
        )

    def checked(self) -> ParquetSource:
        """Eagerly validate that all order database tables and columns exist, and return ``self``."""
        map_concurrently(self.spark, self._check, list(ORDER_DATABASE))
        return self

    def _check(self, name: str) -> None:
        if not files.exists(self.spark, self.path(name)):
            raise SourceError(f"source table {name} is missing from {self.folder}")
        require_columns(name, self.spark.read.parquet(self.path(name)).columns)
        self._unchecked.discard(name)

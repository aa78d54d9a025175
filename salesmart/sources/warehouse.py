"""Warehouse tables in a catalog namespace, replaced without exposing partial writes.

New data is always written to a new directory, and the catalog is updated only after the write succeeds. A failed
load therefore leaves the table unchanged, and running queries can still read their files. Superseded directories
are not deleted here: :meth:`Warehouse.superseded_folders` lists them for a retention policy to clean up.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.parallelism import (
    map_concurrently,
    is_broadcastable,
    min_partitions_conf,
    initial_partitions_conf,
)
from salesmart.session import SMALL_PARTITION_SETTINGS, defaults
from salesmart.sources import files
from salesmart.sources.scratch import (
    shuffle_cleanup,
    parquet_writer,
    new_scratch_path,
    unique_name,
)

# Staging table suffixes: _INCOMING during the write, then _READY until the table is swapped in.
_INCOMING, _READY = "__incoming", "__ready"


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores"
        )
    return f"`{name}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def base_tables(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Return the tables in an existing namespace, sorted by name and excluding views."""
    quoted_namespace = _quote_identifier(namespace)
    views = {
        row.viewName
        for row in spark.sql(f"SHOW VIEWS IN {quoted_namespace}").collect()
        if not row.isTemporary
    }
    names = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {quoted_namespace}").collect()
        if not row.isTemporary
    }
    return {
        name: spark.table(f"{quoted_namespace}.{_quote_identifier(name)}")
        for name in sorted(names - views)
    }


class Warehouse:
    """Manage the tables and views in a namespace, creating it (at ``location``, if given) if it does not exist."""

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        self.spark = spark
        self.namespace = namespace
        location_clause = (
            f"LOCATION {_quote_literal(str(location))}" if location else ""
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} {location_clause}"
        )
        self.location = self._location_of(f"NAMESPACE {_quote_identifier(namespace)}")
        self._own_folders: set[str] = set()
        for ready_table in spark.sql(
            f"SHOW TABLES IN {_quote_identifier(namespace)} LIKE '*{_READY}'"
        ).collect():
            self._take_over(ready_table.tableName.removesuffix(_READY))

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space."""
        return cls(
            spark, unique_name("salesmart"), new_scratch_path(spark, "warehouse")
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, namespace-qualified name of a table or view."""
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table or view ``name`` exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Return the current contents of a table or view."""
        return self.spark.table(self.qualified(name))

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.read(name)

    def replace_table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        file_order: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a table and return it as a DataFrame. Each file is sorted by ``file_order``.

        If the table swap is interrupted, it is completed the next time the warehouse is opened.
        """
        incoming_table = self.qualified(name + _INCOMING)
        ready_table = self.qualified(name + _READY)
        if self.has(name):
            self._require_external(self.qualified(name))
        for stale_table in (incoming_table, ready_table):
            self._unregister(stale_table)
        with _partitioned_writer(
            rows, partition_by, file_order, gather=is_broadcastable(rows)
        ) as writer:
            writer.option("path", self._new_folder(name)).saveAsTable(incoming_table)
        self.spark.sql(f"ALTER TABLE {incoming_table} RENAME TO {ready_table}")
        self._take_over(name)
        return self.read(name)

    def append_once(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        key: str,
        file_order: Sequence[str] = (),
    ) -> None:
        """Append ``rows`` to a table partitioned by ``column``, using ``key`` as an idempotency key.

        Files are staged and then moved into their partitions. A retry reuses the staged output and moves any
        remaining files, so an interruption neither loses nor duplicates rows. Replacing the table clears its keys.
        """
        table = self.qualified(name)
        root = self._location_of(f"TABLE EXTENDED {table}")
        staging = files.VersionedOutput(self.spark, f"{root}/_appends/{key}")
        if not staging.is_complete():
            with staging.replacing() as staging_dir, _partitioned_writer(
                rows, column, file_order, gather=is_broadcastable(rows)
            ) as writer:
                writer.save(staging_dir)
        staging_dir = staging.current
        partitions = self._written_partitions(staging_dir, column)
        if missing := set(partitions) - self._partitions(table):
            self.spark.sql(
                f"ALTER TABLE {table} ADD {' '.join(f'PARTITION ({partition})' for partition in missing)}"
            )

        def move_partition_files(partition: str) -> None:
            target_dir = self._location_of(
                f"TABLE EXTENDED {table} PARTITION ({partition})"
            )
            for file in files.list_names(self.spark, f"{staging_dir}/{partition}"):
                files.move(
                    self.spark,
                    f"{staging_dir}/{partition}/{file}",
                    f"{target_dir}/{file}",
                )

        map_concurrently(self.spark, move_partition_files, partitions)
        self.spark.catalog.refreshTable(table)

    def merge_files(self, name: str, column: str, value: int, max_files: int) -> None:
        """Compact one partition into at most ``max_files`` files and swap them in atomically.

        The old files are concatenated without re-sorting, so no task has to buffer a file's rows in memory.
        They are deleted if this instance wrote them, and otherwise left to the retention policy.
        """
        table = self.qualified(name)
        partition = f"{column}={value:d}"
        old_location = self._location_of(
            f"TABLE EXTENDED {table} PARTITION ({partition})"
        )
        new_location = f"{self._new_folder(name)}/{partition}"
        partition_df = self.read(name).filter(F.col(column) == value).drop(column)
        parquet_writer(partition_df.coalesce(max_files)).save(new_location)
        self.spark.sql(
            f"ALTER TABLE {table} PARTITION ({partition}) SET LOCATION {_quote_literal(new_location)}"
        )
        if (
            folder := f"{self.location}/{name}/{old_location.split('/')[-2]}"
        ) in self._own_folders:
            fs, old_path = files.hadoop_path(self.spark, f"{folder}/{partition}")
            fs.delete(old_path, True)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        values: Collection[int],
        file_order: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, leaving other partitions unchanged.

        A listed partition with no new rows is dropped. Each partition is swapped atomically, so an interruption
        never leaves a partition partially updated.
        """
        table = self.qualified(name)
        folder = self._new_folder(name)
        self._require_external(table)
        with _partitioned_writer(rows, column, file_order, gather=True) as writer:
            writer.save(folder)
        partitions = [f"{column}={value:d}" for value in sorted(values)]
        written = set(self._written_partitions(folder, column))
        if unexpected := sorted(written.difference(partitions)):
            raise ValueError(
                f"rows lie outside the partitions being replaced: {', '.join(unexpected)}"
            )
        existing = self._partitions(table)
        for partition in partitions:
            location_clause = f"LOCATION {_quote_literal(f'{folder}/{partition}')}"
            if partition in written and partition in existing:
                self.spark.sql(
                    f"ALTER TABLE {table} PARTITION ({partition}) SET {location_clause}"
                )
            elif partition in written:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD PARTITION ({partition}) {location_clause}"
                )
            elif partition in existing:
                self.spark.sql(f"ALTER TABLE {table} DROP PARTITION ({partition})")

    def get_property(self, name: str, key: str) -> str | None:
        """Return a table property, or ``None`` if it is not set. Replacing the table clears its properties."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        ).get(key)

    def set_property(self, name: str, key: str, value: str) -> None:
        """Set a table property in the catalog."""
        assignment = f"{_quote_literal(key)} = {_quote_literal(value)}"
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({assignment})"
        )

    def unset_properties(self, name: str, *keys: str) -> None:
        """Remove the given table properties if they are set."""
        quoted_keys = ", ".join(map(_quote_literal, keys))
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} UNSET TBLPROPERTIES IF EXISTS ({quoted_keys})"
        )

    def superseded_folders(self, name: str) -> list[str]:
        """List the data directories that a table no longer references. Do not call this while a load is running."""
        table = self.qualified(name)
        root = f"{self.location}/{name}"
        is_partitioned = any(
            column.isPartition for column in self.spark.catalog.listColumns(table)
        )
        clauses = (
            [f"PARTITION ({partition})" for partition in self._partitions(table)]
            if is_partitioned
            else []
        )
        locations = [
            self._location_of(f"TABLE EXTENDED {table} {clause}")
            for clause in ["", *clauses]
        ]
        in_use = {segment for location in locations for segment in location.split("/")}
        return [
            f"{root}/{folder}"
            for folder in files.list_names(self.spark, root)
            if folder not in in_use
        ]

    def _take_over(self, name: str) -> None:
        self._unregister(self.qualified(name))
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name + _READY)} RENAME TO {self.qualified(name)}"
        )

    def _written_partitions(self, folder: str, column: str) -> list[str]:
        return [
            entry
            for entry in files.list_names(self.spark, folder)
            if entry.startswith(f"{column}=")
        ]

    def _require_external(self, table: str) -> None:
        """Require an external table: dropping a managed table or partition would delete another writer's files."""
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} was not created by a load; drop or rename it first"
            )

    def _unregister(self, table: str) -> None:
        if self.spark.catalog.tableExists(table):
            self._require_external(table)
            self.spark.sql(f"DROP TABLE {table}")

    def _partitions(self, table: str) -> set[str]:
        return {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }

    def _location_of(self, target: str) -> str:
        details = self.spark.sql(f"DESCRIBE {target}").collect()
        return unquote(next(row[1] for row in details if row[0] == "Location"))

    def _new_folder(self, name: str) -> str:
        folder = f"{self.location}/{name}/{unique_name('load')}"
        self._own_folders.add(folder)
        return folder


@contextmanager
def _partitioned_writer(
    rows: DataFrame, partition_by: str | None, file_order: Sequence[str], gather: bool
) -> Iterator[DataFrameWriter]:
    """Yield a writer for ``rows``. If ``gather`` is set, rebalance by partition first to get well-sized files.

    For a large load, that shuffle is larger than the table itself. Without it, each task writes its own rows and
    small files are left for compaction. Tasks are kept small enough to sort without spilling.
    """
    partition_cols = [partition_by] if partition_by else []
    settings = SMALL_PARTITION_SETTINGS | initial_partitions_conf(rows)
    if partition_cols and gather:
        rows = rows.hint("rebalance", *partition_cols)
    elif partition_cols:
        settings |= min_partitions_conf(rows)
    if sort_cols := [*partition_cols, *file_order]:
        rows = rows.sortWithinPartitions(*sort_cols)
    with defaults(rows.sparkSession, settings), shuffle_cleanup(rows.sparkSession):
        yield parquet_writer(rows).partitionBy(*partition_cols)

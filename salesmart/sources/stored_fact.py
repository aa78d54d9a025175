"""Fact table storage with incremental updates whose cost is proportional to the change.

Most lines are stored in ``order_details_fact``, partitioned by order month. Changed orders span all partitions,
so their rebuilt lines go to a separate patch table until the next compaction merges them into the base table.
:meth:`StoredFact.read`, the ``v_order_lines`` view and the analysis view built on it always merge the two on read.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_partition
from salesmart.operators.columns import empty_table, union_by_name
from salesmart.operators.sieve import membership_query
from salesmart.schemas import FACT, LINES_VIEW, MONTH_PARTITION
from salesmart.sources.warehouse import Warehouse

PATCH_TABLE = f"{FACT.name}_patches"

# Table property that stores the number of the latest active patch. Replacing the table clears it.
_LAST_PATCH_PROPERTY = "salesmart.last_patch"
_SORT_COLUMNS = ["orderid"]


def with_month_partition(lines_df: DataFrame) -> DataFrame:
    """Select the fact columns from ``lines_df`` and add the month partition column."""
    return lines_df.select(
        *FACT.columns, month_partition("orderdate").alias(MONTH_PARTITION)
    )


class StoredFact:
    """The order line fact table in ``warehouse``. Only one job may write at a time."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def read(self) -> DataFrame:
        """Read the current lines, including the month partition column."""
        return self.spark.sql(self._merged(self._last_patch()))

    def replace(self, lines_df: DataFrame) -> None:
        """Overwrite the entire fact table with ``lines_df``."""
        self.warehouse.replace_table(
            FACT.name, with_month_partition(lines_df), MONTH_PARTITION, _SORT_COLUMNS
        )
        self.warehouse.replace_view(LINES_VIEW, self._merged(0))

    def created(self) -> StoredFact:
        """Create an empty fact table if none exists, and return ``self``."""
        if not self.warehouse.has(FACT.name):
            self.replace(empty_table(self.spark, FACT.schema))
        return self

    def append(self, lines_df: DataFrame, idempotency_key: str) -> None:
        """Append ``lines_df`` once per ``idempotency_key``, without rewriting existing files.

        Active patches are compacted first, because they would mask new lines for the patched orders.
        """
        self.fold_patches()
        self.warehouse.append_once(
            FACT.name,
            with_month_partition(lines_df),
            MONTH_PARTITION,
            idempotency_key,
            _SORT_COLUMNS,
        )

    def rewrite_months(
        self, months: Collection[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the ``months`` partitions with the result of applying ``transform`` to their lines."""
        self.fold_patches()
        self._replace_months(
            months, with_month_partition(transform(self._lines_in(months)))
        )

    def replace_orders(self, order_ids_df: DataFrame, lines_df: DataFrame) -> None:
        """Replace all lines of each ``orderid`` in ``order_ids_df`` with ``lines_df``.

        No other lines are read or written.
        """
        patch_number = self._last_patch() + 1
        # A row with a null month is a tombstone: it marks the order as replaced, possibly with no new lines.
        patch_df = union_by_name(
            [with_month_partition(lines_df), order_ids_df]
        ).withColumn("patch", F.lit(patch_number))
        if patch_number == 1:
            self.warehouse.replace_table(PATCH_TABLE, patch_df, "patch", _SORT_COLUMNS)
        else:
            self.warehouse.replace_partitions(
                PATCH_TABLE, patch_df, "patch", [patch_number], _SORT_COLUMNS
            )
        self._put_in_force(patch_number)

    def fold_patches(self) -> None:
        """Compact the patches into the base table by rewriting the affected month partitions.

        Patches remain valid throughout, so an interruption does not change query results.
        """
        if self._last_patch() == 0:
            return
        patches_df = self.warehouse.read(PATCH_TABLE)
        stale_df = self.warehouse.read(FACT.name).join(
            patches_df, "orderid", "left_semi"
        )
        affected_months_df = (
            stale_df.select(MONTH_PARTITION)
            .union(patches_df.select(MONTH_PARTITION))
            .dropna()
            .distinct()
        )
        months = [row[0] for row in affected_months_df.collect()]
        self._replace_months(months, self._lines_in(months))
        self._put_in_force(0)

    def _lines_in(self, months: Collection[int]) -> DataFrame:
        return self.read().filter(F.col(MONTH_PARTITION).isin(list(months)))

    def _replace_months(self, months: Collection[int], lines_df: DataFrame) -> None:
        self.warehouse.replace_partitions(
            FACT.name, lines_df, MONTH_PARTITION, months, _SORT_COLUMNS
        )

    def _last_patch(self) -> int:
        return int(self.warehouse.get_property(FACT.name, _LAST_PATCH_PROPERTY) or 0)

    def _put_in_force(self, last_patch: int) -> None:
        self.warehouse.replace_view(LINES_VIEW, self._merged(last_patch))
        self.warehouse.set_property(FACT.name, _LAST_PATCH_PROPERTY, str(last_patch))

    def _merged(self, last_patch: int) -> str:
        table = self.warehouse.qualified(FACT.name)
        column_names = [*FACT.columns, MONTH_PARTITION]
        columns = ", ".join(column_names)
        if last_patch == 0:
            return f"SELECT {columns} FROM {table}"
        return f"""
            WITH patches AS (SELECT * FROM {self.warehouse.qualified(PATCH_TABLE)} WHERE patch <= {last_patch}),
            newest AS (SELECT orderid, max(patch) AS patch FROM patches GROUP BY orderid),
            replaced AS (SELECT orderid FROM patches WHERE {MONTH_PARTITION} IS NULL)
            SELECT {columns} FROM ({membership_query(table, column_names, "replaced", "orderid")}) WHERE NOT listed
            UNION ALL
            SELECT {columns} FROM patches JOIN newest USING (orderid, patch) WHERE {MONTH_PARTITION} IS NOT NULL"""

"""Filter a large table to the keys present in a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from salesmart.sources.scratch import ScratchTable

# Broadcasting this many keys takes tens of megabytes.
MOST_KEYS_BROADCAST = 2_000_000


class KeySet:
    """The distinct non-null values of a single-column DataFrame, materialized until the ``with`` block exits.

    Integer keys are also summarized as at most 65 ranges, which are narrowest near the maximum key, where the
    newest IDs are. These ranges enable data skipping on tables stored in key order.
    """

    def __init__(self, df: DataFrame):
        self._stored = ScratchTable(df.toDF("key").dropna().distinct(), "keys")
        keys = self._stored.rows
        self._is_numeric = isinstance(keys.schema["key"].dataType, IntegralType)
        bucket = F.lit(0)
        if self._is_numeric:
            bucket = F.floor(
                F.log2(
                    keys.agg(F.max("key")).scalar().cast("double") - F.col("key") + 1
                )
            )
        by_bucket = keys.withColumn("band", bucket).groupBy("band")
        self._ranges = by_bucket.agg(
            F.min("key").alias("low"), F.max("key").alias("high"), F.count("*")
        ).collect()
        self.count = sum(key_range[-1] for key_range in self._ranges)
        self.are_few = self.count <= MOST_KEYS_BROADCAST

    def __enter__(self) -> KeySet:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._stored.drop()

    def as_column(self, column: str) -> DataFrame:
        """Return the keys as a DataFrame with a single column named ``column``."""
        return self._stored.rows.toDF(column)

    def pick(self, rows: DataFrame, column: str) -> DataFrame:
        """Semi-join ``rows`` to the keys on ``column``, shuffling only if there are too many keys to broadcast."""
        keys = self.as_column(column)
        matched = self._in_ranges(rows, column).join(
            F.broadcast(keys) if self.are_few else keys, column, "left_semi"
        )
        return matched.select(rows.columns)

    def pick_roughly(self, rows: DataFrame, column: str) -> DataFrame:
        """Filter like :meth:`pick`, but never shuffle.

        If there are too many keys to broadcast, all ``rows`` within the key ranges are returned.
        """
        return (
            self.pick(rows, column) if self.are_few else self._in_ranges(rows, column)
        )

    def _in_ranges(self, rows: DataFrame, column: str) -> DataFrame:
        if not self._is_numeric:
            return rows
        predicate = " OR ".join(
            f"`{column}` BETWEEN {key_range.low}L AND {key_range.high}L"
            for key_range in self._ranges
        )
        return rows.filter(predicate or "false")

"""Base class and shared helpers for streaming jobs: input streams, query startup and checkpointing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from salesmart import model
from salesmart.operators.columns import empty_table
from salesmart.operators.keys import KeySet
from salesmart.operators.measures import sum_columns
from salesmart.schemas import SOURCE_TABLES
from salesmart.session import defaults
from salesmart.sources.keyed_table import KeyedTable
from salesmart.sources.scratch import ScratchTable
from salesmart.sources.tables import Source, replacing

# Maximum input size per micro-batch. A batch always includes at least one file.
BATCH_BYTES = 1024**3

# No watermark evicts state, because results must stay exact for arbitrarily late data. RocksDB keeps that state on
# disk instead of on the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that stream the ``feed`` table. ``source`` provides the static tables.

    Static tables are joined in :meth:`process` rather than with stream-static joins. This lets each batch filter
    them to the keys it references, and lets adaptive query execution handle skewed keys.
    """

    feed: ClassVar[str]

    def __init__(self, spark: SparkSession, source: Source, folder: str):
        self.spark = spark
        self.source = source
        self.folder = str(folder).rstrip("/")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateful streaming transformations, if any."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last completed batch."""

    def watch(self, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the files in ``landing_dir`` as a stream with the declared schema."""
        return read_table_stream(self.spark, landing_dir, self.feed, batch_bytes)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` if given; otherwise process available data and stop."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # The query copies the session config at startup, so these settings need not affect other streams.
        with defaults(self.spark, _STATE_SETTINGS):
            return triggered_writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data received since the last run, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def keyed_table(
        self, name: str, schema: StructType | str, key_columns: int = 1
    ) -> KeyedTable:
        """Get or create a job table keyed by its first ``key_columns`` columns. Version 0 is empty."""
        empty_df = empty_table(self.spark, schema)
        table = KeyedTable(
            self.spark, f"{self.folder}/{name}", empty_df.columns[:key_columns]
        )
        if not table.exists():
            table.upsert(empty_df)
        return table


def read_table_stream(
    spark: SparkSession, landing_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Stream the Parquet files of source table ``name`` from ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(SOURCE_TABLES[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing_dir)
    )


@contextmanager
def narrowed(
    source: Source, lines: DataFrame, named: KeySet | None = None
) -> Iterator[Source]:
    """Yield ``source`` restricted to ``lines``, their orders (or those in ``named``) and those orders' customers."""
    with (
        nullcontext(named) if named else KeySet(lines.select("order_id")) as order_ids,
        ScratchTable(
            order_ids.pick(source["order_headers"], "order_id"), "batch_orders"
        ) as headers,
        KeySet(headers.select("customer_id")) as customer_ids,
    ):
        customers = customer_ids.pick(source["customers"], "customer_id")
        yield replacing(
            source, order_details=lines, order_headers=headers, customers=customers
        )


@contextmanager
def batch_fact(source: Source, lines: DataFrame, named: KeySet) -> Iterator[DataFrame]:
    """Yield the fact rows for a batch's ``lines``. ``named`` must contain all of their order IDs.

    Filtering orders by a large key set would need an extra shuffle. In that case the join with the lines does the
    exact filtering, and customers are joined afterwards.
    """
    if named.are_few:
        with narrowed(source, lines, named) as tables:
            yield model.fact(tables)
    else:
        headers = named.pick_roughly(source["order_headers"], "order_id")
        yield model.fact_with_late_customer_join(
            replacing(source, order_details=lines, order_headers=headers)
        )


def upsert_batch(table: KeyedTable, df: DataFrame, batch_id: int) -> None:
    """Upsert ``df`` as version ``batch_id + 1``, unless a previous attempt already committed this batch."""
    if table.version() <= batch_id:
        cast_cols = [
            F.col(field.name).cast(field.dataType) for field in table.read().schema
        ]
        table.upsert(df.select(cast_cols), batch_id + 1)


def accumulate_batch(table: KeyedTable, deltas: DataFrame, batch_id: int) -> None:
    """Add a batch's ``deltas`` to the running totals in ``table`` exactly once, writing only the affected keys."""
    totals = table.read().join(deltas, table.key, "left_semi")
    grouped = totals.unionByName(deltas.select(totals.columns)).groupBy(table.key)
    upsert_batch(
        table, grouped.agg(*sum_columns(totals.columns[len(table.key) :])), batch_id
    )

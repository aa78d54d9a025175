"""Fact table updates: incremental refresh of changed orders and date range backfill.

Both jobs are safe to retry after an interruption.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.changes import drop_deleted_rows, get_latest_changes
from salesmart.operators.keys import KeySet
from salesmart.operators.measures import summarize_monthly
from salesmart.plans.migration.publish import publish_to_scratch
from salesmart.schemas import FACT
from salesmart.sources.stored_fact import StoredFact
from salesmart.sources.tables import ParquetSource, Source, replacing
from salesmart.sources.warehouse import Warehouse

# Fact table properties that store the feeds' high-water marks, by change id and by arrival time.
LAST_CHANGE_ID_PROPERTY = "salesmart.last_change_id"
FEED_CUT_OFF_PROPERTY = "salesmart.cut_off"


def rebuild_orders(
    source: Source, warehouse: Warehouse, feed: DataFrame, arrived: DataFrame
) -> int:
    """Rebuild the fact rows for the orders in ``arrived`` and return the number of affected orders.

    Changes can arrive out of order, so each order's latest change is selected from the full ``feed``.
    """
    with KeySet(arrived.select("order_id")) as changed_keys:
        if changed_keys.count:
            headers = drop_deleted_rows(
                get_latest_changes(changed_keys.pick(feed, "order_id"), "order_id")
            )
            lines = changed_keys.pick(source["order_details"], "order_id")
            rebuilt_lines = model.fact(
                replacing(source, order_headers=headers, order_details=lines)
            )
            StoredFact(warehouse).replace_orders(
                changed_keys.as_column("orderid"), rebuilt_lines
            )
        return changed_keys.count


def refresh_fact(source: Source, warehouse: Warehouse) -> int:
    """Rebuild the orders that changed since the last run and return their count.

    Change ids are assigned on arrival, so they increase monotonically. The high-water mark is recorded last, so an
    interrupted run is replayed with the same result. A newly loaded fact table has the entire feed applied.
    """
    feed = source["order_changes"]
    last_change_id = warehouse.get_property(FACT.name, LAST_CHANGE_ID_PROPERTY)
    arrived = (
        feed
        if last_change_id is None
        else feed.filter(F.col("change_id") > int(last_change_id))
    )
    max_change_id = arrived.agg(F.max("change_id")).first()[0]
    if max_change_id is None:
        return 0
    rebuilt_count = rebuild_orders(source, warehouse, feed, arrived)
    warehouse.set_property(FACT.name, LAST_CHANGE_ID_PROPERTY, str(max_change_id))
    return rebuilt_count


def get_month_partitions(start: date, end: date) -> list[int]:
    """Return the month partitions (yyyymm) covering ``start`` to ``end``, inclusive."""
    first_month, last_month = (day.year * 12 + day.month - 1 for day in (start, end))
    return [
        month // 12 * 100 + month % 12 + 1
        for month in range(first_month, last_month + 1)
    ]


def backfill_range(
    source: Source, warehouse: Warehouse, start: date, end: date
) -> list[int]:
    """Reload the fact rows dated ``start`` to ``end`` from the source and return the range's month partitions.

    Stored rows outside the range are preserved, even if the source has moved their order into it. The source may
    lack changes that were already applied, so the high-water marks are reset and the next refresh replays the feed.
    """
    if start > end:
        raise ValueError(f"the range from {start} to {end} is reversed")
    months = get_month_partitions(start, end)
    in_range = F.col("orderdate").between(start, end)
    corrected = model.fact(source).filter(in_range)
    warehouse.unset_properties(
        FACT.name, LAST_CHANGE_ID_PROPERTY, FEED_CUT_OFF_PROPERTY
    )
    StoredFact(warehouse).rewrite_months(
        months, lambda df: df.filter(~in_range).select(FACT.columns).union(corrected)
    )
    return months


def run_fact_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fact table, refresh it from the order change feed, and return the stored result."""
    warehouse = publish_to_scratch(spark, source_dir, FACT)
    refresh_fact(ParquetSource(spark, source_dir), warehouse)
    return StoredFact(warehouse).read().select(FACT.columns)


def run_fact_range_backfill(
    spark: SparkSession,
    source_dir: str,
    start: date = date(1998, 5, 15),
    end: date = date(1998, 6, 30),
) -> DataFrame:
    """Publish the fact table, backfill a date range from the updated orders, and summarize the table by month."""
    warehouse = publish_to_scratch(spark, source_dir, FACT)
    backfill_range(
        model.with_order_changes_applied(ParquetSource(spark, source_dir)),
        warehouse,
        start,
        end,
    )
    measures = ["lines", "shipped_lines", "orders", "netrevenue"]
    return summarize_monthly(
        StoredFact(warehouse).read(), measures=measures, keep_unlabelled=True
    )

"""Scheduled catch-up between full refreshes: update the fact and product dimension to a shared feed cut-off."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.changes import drop_deleted_rows, get_latest_changes
from salesmart.operators.columns import union_by_name
from salesmart.operators.keys import KeySet
from salesmart.operators.measures import summarize
from salesmart.plans.incremental.fact import FEED_CUT_OFF_PROPERTY, rebuild_orders
from salesmart.plans.migration.publish import publish_to_scratch, write_star_table
from salesmart.schemas import ANALYSIS_VIEW, FACT, PRODUCT_DIM
from salesmart.session import SMALL_PARTITION_SETTINGS, defaults
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource, Source, replacing
from salesmart.sources.warehouse import Warehouse

JULY_CUT_OFFS = (datetime(1998, 7, 11), datetime(1998, 7, 21), datetime.max)


def catch_up(source: Source, warehouse: Warehouse, cut_off: datetime) -> None:
    """Apply the order and product changes received since the last cut-off and before ``cut_off`` (UTC if naive).

    The cut-off is recorded after both tables are updated. Each changed order or product is rebuilt from its latest
    change alone, so a run that fails between the two tables is safe to retry. An earlier or equal cut-off is a no-op.
    """
    cut_off = cut_off.replace(tzinfo=cut_off.tzinfo or timezone.utc)
    last_cut_off = warehouse.get_property(FACT.name, FEED_CUT_OFF_PROPERTY)
    if last_cut_off and datetime.fromisoformat(last_cut_off) >= cut_off:
        return
    received_at = F.col("received_at")
    is_new = (
        received_at >= F.lit(last_cut_off).cast("timestamp")
        if last_cut_off
        else F.lit(True)
    )
    for feed_name, rebuild in [
        ("product_changes", _rebuild_products),
        ("order_changes", rebuild_orders),
    ]:
        feed = source[feed_name].filter(
            received_at < F.lit(cut_off.isoformat()).cast("timestamp")
        )
        with defaults(warehouse.spark, SMALL_PARTITION_SETTINGS):
            rebuild(source, warehouse, feed, feed.filter(is_new))
    warehouse.set_property(FACT.name, FEED_CUT_OFF_PROPERTY, cut_off.isoformat())


def _rebuild_products(
    source: Source, warehouse: Warehouse, feed: DataFrame, arrived: DataFrame
) -> None:
    with KeySet(arrived.select("product_id")) as changed_keys:
        if changed_keys.count:
            products = drop_deleted_rows(
                get_latest_changes(changed_keys.pick(feed, "product_id"), "product_id")
            )
            unchanged = warehouse.read(PRODUCT_DIM.name).join(
                changed_keys.as_column("productid"), "productid", "left_anti"
            )
            write_star_table(
                warehouse,
                PRODUCT_DIM,
                model.product_dim(replacing(source, products=products)).unionByName(
                    unchanged
                ),
            )


def run_warehouse_catch_up(
    spark: SparkSession, source_dir: str, cut_offs: Sequence[datetime] = JULY_CUT_OFFS
) -> DataFrame:
    """Publish the warehouse, apply both feeds up to each cut-off, and summarize the analysis view after each run."""
    warehouse = publish_to_scratch(spark, source_dir, FACT, PRODUCT_DIM)
    summaries = []
    for run, cut_off in enumerate(cut_offs, start=1):
        catch_up(ParquetSource(spark, source_dir), warehouse, cut_off)
        measures = ["lines", "orders", "netrevenue", "avg_days"]
        summary = summarize(
            warehouse.read(ANALYSIS_VIEW),
            ["categoryname"],
            measures,
            keep_unlabelled=True,
        )
        with defaults(spark, SMALL_PARTITION_SETTINGS):
            summaries.append(
                materialize(summary.select(F.lit(run).alias("run"), "*"), "caught_up")
            )
    return union_by_name(summaries)

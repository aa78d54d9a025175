"""Tests for the query plan properties needed to scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.filters import DEFAULT_SELECTION
from salesmart.operators.joins import reset_partitioning, join_grouped
from salesmart.operators.keys import KeySet
from salesmart.operators.measures import summarize
from salesmart.plans.analysis import customers, products, shipping, trends
from salesmart.plans.dashboard import cards, charts, drill, presets, rollups
from salesmart.plans.migration.publish import publish, publish_to_scratch
from salesmart.plans.quality import anomalies, audit, verify
from salesmart.schemas import ANALYSIS_VIEW, FACT, PRODUCT_DIM
from salesmart.sources.tables import ParquetSource, replacing
from salesmart.streaming.job import narrowed


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_tables(df):
    return sorted(re.findall(r"(\w+)\.parquet\]", get_executed_plan(df)))


@pytest.mark.parametrize(
    "run",
    [
        presets.run_preset_kpi_cards,
        presets.run_preset_top_bottom_products,
        rollups.run_category_product_rollup,
        trends.run_rolling_kpis,
        shipping.run_open_order_backlog,
        products.run_stock_cover,
        customers.run_customer_cohort_retention,
        anomalies.run_daily_order_anomalies,
        audit.run_source_integrity_audit,
        verify.run_reconcile_kpis,
        verify.run_fact_row_diff,
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(spark, mixed_dir, run):
    assert not re.search(
        "Cartesian|NestedLoop|BroadcastExchange|Python|Pandas",
        get_executed_plan(run(spark, mixed_dir)),
    )


def test_reports_join_only_required_tables(spark, mixed_dir):
    assert get_scanned_tables(cards.run_kpi_cards(spark, mixed_dir)) == [
        "order_details",
        "order_headers",
    ]
    assert get_scanned_tables(charts.run_top_employees(spark, mixed_dir)) == [
        "employees",
        "order_details",
        "order_headers",
    ]


def test_all_filters_are_pushed_down_to_scans(spark, mixed_dir):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: \[(.*?)\]",
            get_executed_plan(drill.run_drill_through_lines(spark, mixed_dir)),
        )
    )
    for column in (
        "category_name",
        "product_name",
        "country",
        "city",
        "title",
        "first_name",
    ):
        assert f"EqualTo({column}," in pushed_filters
    assert "GreaterThanOrEqual(order_date,1996-10-11)" in pushed_filters


def test_order_count_prunes_amount_columns(spark, mixed_dir):
    plan = get_executed_plan(charts.run_top_products(spark, mixed_dir))
    assert "unit_price" not in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "run",
    [
        charts.run_bottom_products,
        charts.run_orders_by_product,
        charts.run_top_products,
        rollups.run_category_product_rollup,
    ],
)
def test_product_reports_use_hash_joins_without_sorting_lines(spark, mixed_dir, run):
    plan = get_executed_plan(run(spark, mixed_dir))
    assert (
        not re.search(r"Sort \[(orderid|productid)", plan)
        and plan.count("ShuffledHashJoin") == 2
    )


def reshuffles_orders(report_df):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)", get_executed_plan(report_df)
    )
    return any("orderid" in keys and "," in keys for keys in shuffle_keys)


@pytest.mark.parametrize(
    "run", [charts.run_category_performance, rollups.run_category_product_rollup]
)
def test_distinct_order_count_reuses_order_join_partitioning(spark, mixed_dir, run):
    assert not reshuffles_orders(run(spark, mixed_dir))


def test_broadcasting_only_presets_does_not_reshuffle_lines(spark, mixed_dir):
    source = ParquetSource(spark, mixed_dir)
    lines_df = model.order_lines(source, *presets.PRESET_FILTERS.values())
    assert not reshuffles_orders(
        presets.compute_preset_trends(lines_df, F.broadcast(source["filter_presets"]))
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, mixed_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(presets.run_preset_top_bottom_products(spark, mixed_dir)),
    )


def test_date_filter_prunes_month_partitions_of_published_view(spark, mixed_dir):
    view_df = publish_to_scratch(spark, mixed_dir, FACT, PRODUCT_DIM).read(
        ANALYSIS_VIEW
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 199610[^\]]*<= 199712",
        get_executed_plan(DEFAULT_SELECTION.apply(view_df)),
    )


@pytest.fixture
def kilobytes_count_as_skew(configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")


def has_skew_join(df):
    df.collect()
    return "skew=true" in get_executed_plan(df)


@pytest.mark.parametrize("key", ["product_id", "order_id"])
def test_order_lines_use_skew_join_for_hot_key(
    spark, mixed_dir, kilobytes_count_as_skew, key
):
    source = ParquetSource(spark, mixed_dir)
    details_df = source["order_details"]
    skewed_df = details_df.repartition(8).withColumn(
        key, F.least(key, F.lit(details_df.first()[key]))
    )
    lines_df = model.order_lines(
        replacing(source, order_details=skewed_df), "categoryname"
    )
    assert has_skew_join(summarize(lines_df, ["categoryname"]))


def test_view_uses_skew_join_for_hot_product_key(
    spark, mixed_dir, warehouse, kilobytes_count_as_skew
):
    source = ParquetSource(spark, mixed_dir)
    skewed_df = source["order_details"].withColumn(
        "product_id", F.least("product_id", F.lit(1))
    )
    publish(replacing(source, order_details=skewed_df), warehouse, [FACT, PRODUCT_DIM])
    assert has_skew_join(
        warehouse.read(ANALYSIS_VIEW).select("orderid", "companyname", "productname")
    )


def test_join_grouped_enables_skew_join_with_aggregated_input(
    spark, kilobytes_count_as_skew
):
    df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(100))
    )
    totals_df = df.groupBy("key").count()
    assert not has_skew_join(df.join(totals_df, "key"))
    assert has_skew_join(join_grouped(df, totals_df, ["key"]))


def test_reset_partitioning_enables_skew_join_before_finer_aggregation(
    spark, kilobytes_count_as_skew, configure
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(100))
    )
    joined_df = join_grouped(df, df.groupBy("key").count(), ["key"])
    assert not has_skew_join(joined_df.groupBy("key", "id").sum("count"))
    assert has_skew_join(
        reset_partitioning(joined_df, ["key"]).groupBy("key", "id").sum("count")
    )


def test_optimized_plan_is_independent_of_data_size(spark, data_root):
    reports = (
        charts.run_category_performance(spark, str(data_root / scale))
        for scale in ("sf0.01", "sf0.1")
    )
    assert (
        len(
            {
                re.sub(r"\d+", "", df._jdf.queryExecution().optimizedPlan().toString())
                for df in reports
            }
        )
        == 1
    )


def test_view_joins_products_only_when_product_columns_are_used(spark, mixed_dir):
    view_df = publish_to_scratch(spark, mixed_dir, FACT, PRODUCT_DIM).read(
        ANALYSIS_VIEW
    )
    assert "Join" not in get_executed_plan(
        summarize(DEFAULT_SELECTION.apply(view_df), ["country"])
    )
    assert "Join" in get_executed_plan(summarize(view_df, ["categoryname"]))


def test_batch_lookup_pushes_down_key_range_without_shuffle(spark, mixed_dir):
    source = ParquetSource(spark, mixed_dir)
    batch_df = source["order_details"].where("order_id % 100 = 0")
    with KeySet(batch_df.select("order_id")) as batch_keys:
        plan = get_executed_plan(batch_keys.pick(source["order_headers"], "order_id"))
    assert "hashpartitioning" not in plan and "GreaterThanOrEqual(order_id," in plan
    with narrowed(source, batch_df) as tables:
        assert "order_headers" not in get_scanned_tables(model.fact(tables))
        assert "hashpartitioning" not in get_executed_plan(tables["customers"])

"""Tests for incremental jobs with late-arriving changes, duplicate delivery and crash recovery."""

import random
from datetime import date, datetime

import pytest

from salesmart import model
from salesmart.plans.dashboard.charts import monthly_trend
from salesmart.plans.incremental.catch_up import catch_up
from salesmart.plans.incremental.compaction import compact_fact
from salesmart.plans.incremental.fact import (
    backfill_range,
    get_month_partitions,
    refresh_fact,
)
from salesmart.plans.incremental.history import product_history
from salesmart.plans.incremental.merge import OrderCopy, ProductDimCopy
from salesmart.plans.incremental.summaries import MonthlySummary
from salesmart.plans.migration.publish import publish
from salesmart.schemas import ANALYSIS_VIEW, FACT, LINES_VIEW
from salesmart.sources.stored_fact import PATCH_TABLE, StoredFact
from salesmart.sources.tables import replacing
from tests.compare import assert_same_rows, to_sorted_rows
from tests.handmade import make_change_row, make_source, make_source_df

MOVE_1_TO_APRIL = make_change_row(1, "U", 9, 1, "B", None, "1998-04-01")
DELETE_2 = make_change_row(2, "D", 9, 2)
LATE_UPDATE_OF_1 = make_change_row(3, "U", 2, 1, "A", None, "1998-05-01", delay_days=10)
LATE_UPDATE_OF_2 = make_change_row(4, "U", 2, 2, "A", None, "1998-05-01", delay_days=10)
INSERT_4 = make_change_row(5, "I", 13, 4, "A", None, "1998-03-20")


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*args):
    raise SimulatedCrash


@pytest.fixture
def source(spark):
    return make_source(
        spark,
        order_headers=[(n, "A", None, f"1998-0{n}-10") for n in (1, 2, 3)],
        order_details=[(n, 1, "10.00", n, "0.00") for n in (1, 1, 2, 3, 4)],
        customers=[
            ("A", None, None, None, None, "Here"),
            ("B", None, None, None, None, "There"),
        ],
    )


def with_order_changes(spark, source, *changes):
    return replacing(
        source, order_changes=make_source_df(spark, "order_changes", changes)
    )


def assert_equals_rebuild(warehouse, source):
    stored_df = warehouse.read(LINES_VIEW).select(FACT.columns)
    assert_same_rows(stored_df, model.fact(model.with_order_changes_applied(source)))


def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, source, tmp_path
):
    first_batch = [MOVE_1_TO_APRIL, DELETE_2]
    second_batch = [LATE_UPDATE_OF_1, LATE_UPDATE_OF_2, INSERT_4]
    for batch in (first_batch, second_batch, first_batch):
        replica = OrderCopy(spark, source, tmp_path)
        replica.merge(make_source_df(spark, "order_changes", batch))
    assert to_sorted_rows(
        replica.read().select("order_id", "customer_id", "last_change_id")
    ) == [
        (1, "B", 1),
        (3, "A", None),
        (4, "A", 5),
    ]
    assert [row[0] for row in to_sorted_rows(replica.table.written_since(1))] == [4]


def test_category_changes_add_and_remove_product_dimension_rows(spark, tmp_path):
    source = make_source(
        spark, products=[(1, "Leaves", None, 1), (2, "Enters")], categories=[(1, "Tea")]
    )
    dimension = ProductDimCopy(spark, source, tmp_path)
    assert [row.productname for row in dimension.read().collect()] == ["Leaves"]
    newer_changes = [
        make_change_row(1, "U", 9, 1, "Leaves", None, 99),
        make_change_row(2, "U", 9, 2, "Enters", None, 1),
    ]
    for batch in (newer_changes, [make_change_row(3, "U", 1, 1, "Older", None, 1)]):
        dimension.merge(make_source_df(spark, "product_changes", batch))
    assert [row.productname for row in dimension.read().collect()] == ["Enters"]


def test_summary_upserts_only_affected_groups_and_recovers_from_crash(
    spark, source, tmp_path, monkeypatch
):
    batch_df = make_source_df(spark, "order_changes", [MOVE_1_TO_APRIL, DELETE_2])
    failing_summary = MonthlySummary(spark, source, tmp_path)
    rows_before = to_sorted_rows(failing_summary.read())
    monkeypatch.setattr(failing_summary.summary, "upsert", stop)
    with pytest.raises(SimulatedCrash):
        failing_summary.merge(batch_df)
    assert to_sorted_rows(failing_summary.read()) == rows_before

    summary = MonthlySummary(spark, source, tmp_path)
    summary.merge(batch_df)
    summary.merge(
        make_source_df(spark, "order_changes", [LATE_UPDATE_OF_1, LATE_UPDATE_OF_2])
    )
    assert to_sorted_rows(summary.read()) == [
        ("1998-03", "Here", 1, 30.0),
        ("1998-04", "There", 1, 20.0),
    ]
    assert [row[0] for row in to_sorted_rows(summary.summary.written_since(0))] == [
        "1998-01",
        "1998-02",
        "1998-04",
    ]


def test_summary_matches_rebuild_with_out_of_order_changes_and_compaction(
    spark, source, tmp_path
):
    rng = random.Random(11)

    def make_random_change(change_id):
        row = (
            rng.randint(1, 4),
            rng.choice("ABC"),
            None,
            f"1998-0{rng.randint(1, 3)}-01",
        )
        return make_change_row(change_id, rng.choice("IUUD"), rng.randint(1, 9), *row)

    changes = [make_random_change(change_id) for change_id in range(15)]
    delivered_changes = rng.sample(changes + changes[:5], 20)
    summary = MonthlySummary(spark, source, tmp_path)
    summary.ledger.max_patches = summary.summary.max_patches = 2
    for start in range(0, 20, 4):
        summary.merge(
            make_source_df(spark, "order_changes", delivered_changes[start : start + 4])
        )

    final_source = model.with_order_changes_applied(
        with_order_changes(spark, source, *changes)
    )
    rebuilt_df = monthly_trend(model.sales(final_source, "country"), ["country"])
    assert rebuilt_df.count() > 0
    assert_same_rows(summary.read().select(rebuilt_df.columns), rebuilt_df)


def test_fact_refresh_resumes_from_last_processed_change(spark, source, warehouse):
    publish(source, warehouse, [FACT])
    assert (
        refresh_fact(
            with_order_changes(spark, source, MOVE_1_TO_APRIL, DELETE_2), warehouse
        )
        == 2
    )
    updated_source = with_order_changes(
        spark, source, MOVE_1_TO_APRIL, DELETE_2, LATE_UPDATE_OF_2, INSERT_4
    )
    assert refresh_fact(updated_source, warehouse) == 2
    assert refresh_fact(updated_source, warehouse) == 0
    assert_equals_rebuild(warehouse, updated_source)


def test_fact_refresh_can_be_retried_after_crash_before_final_step(
    spark, source, warehouse, monkeypatch
):
    publish(source, warehouse, [FACT])
    updated_source = with_order_changes(spark, source, MOVE_1_TO_APRIL, INSERT_4)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse, "set_property", stop)
        refresh_fact(updated_source, warehouse)
    refresh_fact(updated_source, warehouse)
    assert_equals_rebuild(warehouse, updated_source)


def test_refresh_across_all_partitions_writes_only_changed_orders_until_compaction(
    spark, warehouse
):
    headers = [(n, "A", None, f"1998-0{n % 6 + 1}-10") for n in range(300)]
    source = make_source(
        spark, order_headers=headers, order_details=[(n, 1) for n in range(300)] * 2
    )
    files_before = publish(source, warehouse, [FACT]).read(FACT.name).inputFiles()
    updated_source = with_order_changes(
        spark,
        source,
        *(make_change_row(n, "U", 1, *headers[n], "1998-07-01") for n in range(6)),
    )
    refresh_fact(updated_source, warehouse)
    assert sorted(warehouse.read(FACT.name).inputFiles()) == sorted(files_before)
    assert warehouse.read(PATCH_TABLE).count() == 6 * 2 + 6
    assert_equals_rebuild(warehouse, updated_source)
    compact_fact(warehouse)
    assert warehouse.read(FACT.name).filter("shippeddate IS NOT NULL").count() == 6 * 2
    assert_equals_rebuild(warehouse, updated_source)


def test_refresh_reapplies_changes_reverted_by_backfill(spark, source, warehouse):
    publish(source, warehouse, [FACT])
    updated_source = with_order_changes(spark, source, DELETE_2, INSERT_4)
    refresh_fact(updated_source, warehouse)
    backfill_range(source, warehouse, date(1998, 2, 1), date(1998, 3, 31))
    assert_equals_rebuild(warehouse, source)
    refresh_fact(updated_source, warehouse)
    assert_equals_rebuild(warehouse, updated_source)


def test_compaction_rewrites_only_partitions_with_too_many_files(source, warehouse):
    fact = StoredFact(publish(source, warehouse, [FACT]))
    for key in ("a", "b"):
        fact.append(model.fact(source).filter("orderid = 2"), key)
    rows_before = to_sorted_rows(fact.read())
    files_before = set(fact.read().inputFiles())
    assert [row[:3] for row in to_sorted_rows(compact_fact(warehouse))] == [
        (199801, 1, 1),
        (199802, 3, 1),
        (199803, 1, 1),
    ]
    assert (
        to_sorted_rows(fact.read()) == rows_before
        and len(files_before & set(fact.read().inputFiles())) == 2
    )


def test_catch_up_reaches_cutoff_after_crash_between_table_writes(
    spark, source, warehouse, monkeypatch
):
    product_changes = [
        make_change_row(1, "I", 5, 1, "Salt", None, 1),
        make_change_row(2, "U", 20, 1, "Sea salt", None, 1),
    ]
    tables = {
        "product_changes": product_changes,
        "categories": [(1, "Pantry")],
        "order_changes": [DELETE_2, INSERT_4],
    }
    updated_source = replacing(
        source,
        **{name: make_source_df(spark, name, rows) for name, rows in tables.items()},
    )
    publish(updated_source, warehouse)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredFact, "replace_orders", stop)
        catch_up(updated_source, warehouse, datetime(1998, 7, 11))
    for day, order_ids, name in [
        (11, [1, 3], "Salt"),
        (21, [1, 3, 4], "Sea salt"),
        (11, [1, 3, 4], "Sea salt"),
    ]:
        catch_up(updated_source, warehouse, datetime(1998, 7, day))
        actual_df = (
            warehouse.read(ANALYSIS_VIEW).select("orderid", "productname").distinct()
        )
        assert to_sorted_rows(actual_df) == [(order_id, name) for order_id in order_ids]


def test_backfill_preserves_rows_and_files_outside_date_range(spark, source, warehouse):
    publish(source, warehouse, [FACT])
    january_files = [
        path for path in warehouse.read(FACT.name).inputFiles() if "199801" in path
    ]
    corrected_source = model.with_order_changes_applied(
        with_order_changes(spark, source, MOVE_1_TO_APRIL, DELETE_2, INSERT_4)
    )
    for _ in range(2):
        backfill_range(
            corrected_source, warehouse, date(1998, 3, 15), date(1998, 4, 30)
        )
    fact_df = warehouse.read(FACT.name)
    assert to_sorted_rows(fact_df.groupBy("ordermonth", "orderid").count()) == [
        (199801, 1, 2),
        (199802, 2, 1),
        (199803, 3, 1),
        (199803, 4, 1),
        (199804, 1, 2),
    ]
    assert set(january_files) <= set(fact_df.inputFiles())


def test_date_range_spans_year_boundary_and_rejects_reversed_bounds(source, warehouse):
    assert get_month_partitions(date(1997, 11, 30), date(1998, 1, 1)) == [
        199711,
        199712,
        199801,
    ]
    with pytest.raises(ValueError, match="reversed"):
        backfill_range(source, warehouse, date(1998, 2, 1), date(1998, 1, 1))


def test_product_versions_across_block_boundaries(spark, many_partitions):
    prices = ["1.00"] * 6 + ["2.00"] * 9 + [None] * 5 + ["2.00"] * 8
    changes = [
        (
            make_change_row(day, "U", day, 1, "Salt", None, 1, price, day)
            if price
            else make_change_row(day, "D", day, 1)
        )
        for day, price in enumerate(prices, 1)
    ]
    history_df = product_history(
        make_source(
            spark, products=[(1, "Salt", None, 1, "1.00")], product_changes=changes
        )
    )
    versions_df = history_df.selectExpr(
        "version", "int(unitprice)", "day(valid_from)", "day(valid_to)", "is_current"
    )
    assert to_sorted_rows(versions_df) == [
        (1, 1, None, 7, False),
        (2, 2, 7, 16, False),
        (3, 2, 21, None, True),
    ]

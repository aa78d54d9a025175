"""Test dashboard business rules against hand-computed results for five order lines."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.filters import DEFAULT_SELECTION, Selection
from salesmart.operators.measures import summarize
from salesmart.plans.dashboard import charts, pages, rollups
from salesmart.plans.dashboard.snapshot import Snapshot
from salesmart.plans.migration.publish import publish
from salesmart.plans.quality.verify import compute_control_totals
from salesmart.schemas import ANALYSIS_VIEW
from salesmart.sources.scratch import get_scratch_root
from salesmart.sources.tables import ParquetSource, replacing
from salesmart.sources.warehouse import Warehouse
from tests.compare import to_sorted_rows
from tests.handmade import write_source


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("shop"),
        order_details=[
            (1, 1, "10.00", 2, "0.00"),
            (1, 2, "5.00", 4, "0.25"),
            (2, 1, "10.00", 1, "0.00"),
            (3, 3, "20.00", 5, "0.10"),
            (4, 9, "7.50", 2, "0.00"),
        ],
        order_headers=[
            (1, "A", 1, "1996-10-11", "1996-10-13", 1),
            (2, "A", 2, "1996-11-10", "1996-11-18", 1),
            (3, "B", 3, "1997-12-27", None, 2),
            (4, None, None, "1997-12-28", "1997-12-28"),
            (5, "A", 1, "1997-01-01"),
        ],
        customers=[
            ("A", None, None, None, "Ayr", "All"),
            ("B", None, None, None, "Ayr", "NA"),
        ],
        employees=[
            (1, "Ash", "Kim", "Seller"),
            (2, "Oak", "Kim", "Seller"),
            (3, "Elm", "Lee", "Lead"),
        ],
        shippers=[(1, "Swift"), (2, "Barge")],
        products=[
            (1, "Awl", None, 1, "99.00", 5, 1),
            (2, "Bolt", None, 2, "99.00", 7),
            (3, "Cog", None, 2),
            (4, "Unsold", None, 2, None, 100),
        ],
        categories=[(1, "Tools"), (2, "Parts")],
    )


@pytest.fixture(scope="module")
def shop(spark, shop_dir):
    return ParquetSource(spark, shop_dir)


@pytest.fixture(scope="module")
def lines(shop):
    return model.analysis_view(shop)


@pytest.fixture(scope="module")
def published(spark, shop):
    return publish(shop, Warehouse.in_scratch(spark))


def test_kpis_match_at_line_and_order_grain(shop, lines):
    expected = [(4, 14, 165.0, 15.0, 150.0, 3.0)]
    assert (
        to_sorted_rows(summarize(lines))
        == to_sorted_rows(summarize(model.order_totals(shop)))
        == expected
    )


def test_empty_selection_returns_zero_kpis_and_null_control_totals(lines):
    empty_df = Selection(country="Atlantis").apply(lines)
    assert to_sorted_rows(summarize(empty_df)) == [(0, 0, 0.0, 0.0, 0.0, None)]
    assert to_sorted_rows(compute_control_totals(empty_df)) == [
        (0, None, None, None, None, None)
    ]
    assert to_sorted_rows(
        rollups.compute_performance_rollup(empty_df, "category", "product")
    ) == [("total", None, None, 0, 0, 0, 0, 0)]


def test_orders_count_in_each_category_and_null_categories_are_excluded(lines):
    per_category = summarize(lines, ["categoryname"], ["orders", "netrevenue"])
    assert to_sorted_rows(per_category) == [("Parts", 2, 105), ("Tools", 2, 30)]


def test_summarize_accepts_custom_measures_and_rejects_unknown_names(lines):
    basket_size = (F.col("lines") / F.col("orders")).alias("basket_size")
    assert summarize(lines, measures=[basket_size]).first().basket_size == 1.25
    with pytest.raises(ValueError, match="unknown measure"):
        summarize(lines, measures=["profit"])


@pytest.mark.parametrize(
    "selection, orders",
    [
        (DEFAULT_SELECTION, 3),
        (Selection(start=date(1996, 11, 10), end=date(1997, 12, 27)), 2),
        (Selection(start=date(1997, 12, 28)), 4),
        (Selection(start=date(1998, 1, 1), end=date(1996, 1, 1)), 0),
        (Selection(country="All"), 2),
        (Selection.from_choices(country="All"), 4),
        (Selection(category="parts"), 0),
        (Selection(category="Parts", product="Bolt", city="Ayr", employee="Kim"), 1),
    ],
)
def test_selection_filters_source_and_published_view_consistently(
    shop, published, selection, orders
):
    assert summarize(model.sales(shop, selection=selection)).first().orders == orders
    assert (
        summarize(selection.apply(published.read(ANALYSIS_VIEW))).first().orders
        == orders
    )


@pytest.mark.parametrize(
    "run, drawn",
    [
        (charts.run_top_products, [("Awl", 2), ("Bolt", 1), ("Cog", 1)]),
        (charts.run_bottom_products, [("Bolt", 1), ("Cog", 1), ("Awl", 2)]),
        (charts.run_top_employees, [("Kim", 2), ("Lee", 1)]),
        (charts.run_bottom_employees, [("Lee", 1), ("Kim", 2)]),
        (charts.run_days_to_ship_by_shipper, [("Swift", 4.0), ("Barge", None)]),
        (
            charts.run_revenue_per_order_by_employee,
            [("Lee", 90.0, 90), ("Kim", 22.5, 22)],
        ),
        (
            charts.run_monthly_orders_revenue,
            [("1996-10", 1, 40.0), ("1996-11", 1, 10.0), ("1997-12", 1, 100.0)],
        ),
        (
            charts.run_revenue_by_country_city,
            [("All", "Ayr", 45.0), ("NA", "Ayr", 90.0)],
        ),
        (charts.run_stock_by_category, [("Parts", 107, 0), ("Tools", 5, 1)]),
    ],
)
def test_chart_rows_are_in_display_order(spark, shop_dir, run, drawn):
    assert [tuple(row) for row in run(spark, shop_dir).collect()] == drawn


def test_product_page_filters_all_panels_except_stock(published):
    page = pages.product_page(published, Selection(title="Lead"))
    assert to_sorted_rows(page.select("panel", "label", "orders", "unitsinstock")) == [
        ("bottom", "Cog", 1, None),
        ("category", "Parts", 1, None),
        ("stock", "Parts", None, 107),
        ("stock", "Tools", None, 5),
        ("top", "Cog", 1, None),
    ]


def test_empty_selection_returns_only_kpi_cards(published):
    empty_selection = Selection(title="Nobody")
    assert to_sorted_rows(pages.overview_page(published, empty_selection)) == [
        ("kpi", 1, None, None, 0, 0, 0, 0, 0, None)
    ]
    assert pages.employee_page(published, empty_selection).count() == 0


def test_snapshot_survives_republish_and_cache_eviction(spark, shop, warehouse):
    publish(shop, warehouse)
    with Snapshot(warehouse, ANALYSIS_VIEW) as snapshot:
        [first_snapshot_dir] = Path(get_scratch_root(spark)).glob("snapshot_*")
        publish(
            replacing(shop, order_headers=shop["order_headers"].filter("order_id = 1")),
            warehouse,
        )
        spark.catalog.clearCache()
        snapshot.refresh_if_older(seconds=3600)
        assert (snapshot.generation, snapshot.rows.count()) == (1, 5)
        snapshot.refresh_if_older(seconds=0)
        assert (snapshot.generation, snapshot.rows.count()) == (2, 2)
        assert not first_snapshot_dir.exists()
    assert not snapshot.rows.is_cached

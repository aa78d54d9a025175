"""Test reports against hand-computed results on a small dataset, and check the ordering of sorted output."""

from datetime import date, timedelta

import pytest

from salesmart.cli import discover_jobs
from tests.compare import to_sorted_rows
from tests.handmade import make_change_row, write_source

RUNS = discover_jobs()


def make_archive_record(*fields):
    return ",".join([*fields, *[""] * (18 - len(fields))])


# Net revenue is 50 for order 1, 60 for order 2, -5 for order 3 and 20 for order 4.
SOURCE = dict(
    customers=[
        ("A", None, None, None, "Ayr", "UK"),
        ("B", None, None, None, "Bath", "UK"),
        ("C",),
    ],
    employees=[(1, None, "Kim", "Seller", "1990-03-01"), (2, None, None, "Returns")],
    shippers=[(1, "Swift")],
    categories=[(1, "Pantry")],
    suppliers=[(1, "Acme"), (2, "Idle")],
    products=[
        (1, "Salt", 1, 1, "12.00", 10, 5),
        (2, "Tea", 1, 1, "5.00", 3),
        (3, "Loose"),
    ],
    order_headers=[
        (1, "A", 1, "1997-01-01", "1997-01-03", 1),
        (2, "A", 1, "1997-02-01", "1997-02-05", 1),
        (3, "B", 2, "1997-02-02", None, 1),
        (4, "C", None, "1997-02-02", "1997-02-01"),
        (5, "Z", 7, None, None, 1),
    ],
    order_details=[
        *[(1, 1, "10.00", 2, "0.00")] * 2,
        (1, 2, "5.00", 4, "0.50"),
        (2, 1, "10.00", 6, "0.00"),
        (3, 2, "5.00", -1, "0.00"),
        (4, 3, "20.00", 1, "0.00"),
        *[(8, 1), (9, 9, None, 1), (9, 9, None, 2)],
    ],
    filter_presets=[
        (1, "All"),
        (2, None, "Tea"),
        (3, None, None, None, "Ayr", None, None, "1997-02-01", "1997-02-28"),
        (4, None, None, None, None, None, None, "1997-12-31", "1997-01-01"),
    ],
    order_changes=[
        *[make_change_row(1, "D", 2, 1)] * 2,
        make_change_row(2, "I", 1, 1, delay_days=2),
        make_change_row(3, "U", 3, 1),
        make_change_row(4, "D", 3, 77),
    ],
    # The malformed records are synthetic.
    archive_records=[
        (n, "old.csv", n, text)
        for n, text in enumerate(
            [
                "header",
                make_archive_record("1", "2", "3.5"),
                "1,2",
                make_archive_record("", "22"),
                make_archive_record("1", "2", "x"),
            ],
            start=1,
        )
    ],
)

FEB_1, FEB_2 = date(1997, 2, 1), date(1997, 2, 2)

# Maps each report name to a filter condition and the rows expected after filtering.
EXPECTED = {
    "source_integrity_audit": (
        "true",
        [
            ("line_without_order", 9, 3),
            ("line_without_product", 9, 2),
            ("order_without_customer", 5, 1),
            ("order_without_employee", 5, 2),
            ("order_without_lines", 5, 1),
            ("order_without_shipper", 5, 1),
            ("product_without_category", 3, 1),
            ("product_without_supplier", 3, 1),
            ("repeated_line", 9, 1),
            ("repeated_order_product", 9, 2),
            ("shipped_before_ordered", 5, 1),
        ],
    ),
    "report_coverage_gaps": (
        "report IN ('geo', 'employee')",
        [("employee", 2, 2, 15, 110), ("geo", 1, 1, 20, 105)],
    ),
    "change_feed_audit": (
        "true",
        [
            ("orders", date(1998, 7, 2), 2, 1, 0, 0, 0, 0, 0),
            ("orders", date(1998, 7, 3), 3, 3, 1, 1, 1, 1, 172_800),
        ],
    ),
    "archive_file_check": ("true", [("old.csv", 4, 1, 1, 1, 1, 0, 3, False)]),
    "archive_type_inference": (
        "position BETWEEN 2 AND 4",
        [
            ("old.csv", 2, "integer", 3, 0, 2),
            ("old.csv", 3, "text", 2, 1, 3),
            ("old.csv", 4, "empty", 0, 3, 0),
        ],
    ),
    "preset_kpi_cards": (
        "true",
        [
            (1, 4, 14, 135, 10, 125, 1.8),
            (2, 2, 3, 15, 10, 5, 2),
            (3, 1, 6, 60, 0, 60, 4),
            (4, 0, 0, 0, 0, 0, None),
        ],
    ),
    "preset_monthly_trend": (
        "preset_id > 1",
        [(2, "1997-01", 1, 20), (2, "1997-02", 1, -5), (3, "1997-02", 1, 60)],
    ),
    "preset_top_bottom_products": (
        "ranking = 'bottom' AND preset_id != 2",
        [
            (1, "bottom", 1, "Salt", 2),
            (1, "bottom", 2, "Tea", 2),
            (3, "bottom", 1, "Salt", 1),
        ],
    ),
    "stored_view_charts": (
        "preset_id = 1 AND chart != 'title'",
        [
            (1, "category", "Pantry", None, 105),
            (1, "geo", "UK", "Ayr", 110),
            (1, "geo", "UK", "Bath", -5),
            (1, "per_order", "Kim", None, 55),
            (1, "shipper", "Swift", None, 2.5),
        ],
    ),
    "slicer_cube": (
        "categoryname IS NULL AND title IS NULL AND month = '1997-02'",
        [
            (None, None, None, "1997-02", 3, 6, 75, 0, 75, 1.5),
            (None, "UK", None, "1997-02", 2, 5, 55, 0, 55, 4),
        ],
    ),
    "slicer_hierarchy_options": (
        "slicer != 'category_product'",
        [
            ("country_city", "UK", "Ayr", 1, 4),
            ("country_city", "UK", "Bath", 2, 1),
            ("title_employee", "Seller", "Kim", 1, 4),
        ],
    ),
    "top_products_per_city": (
        "city = 'Ayr'",
        [("UK", "Ayr", 1, "Salt", 2, 100, 110), ("UK", "Ayr", 2, "Tea", 1, 10, 110)],
    ),
    "revenue_waterfall": (
        "true",
        [
            (1, "Returns", -5, 0, -5, "decrease"),
            (2, "Seller", 110, -5, 105, "increase"),
        ],
    ),
    "revenue_period_comparison": (
        "true",
        [
            ("Pantry", "1997-01", 50, None, None, 50, None),
            ("Pantry", "1997-02", 55, 50, None, 105, None),
        ],
    ),
    "employee_monthly_ranking": (
        "month = '1997-02'",
        [
            ("1997-02", 1, "Kim", "Seller", 1, 60, 60, 1, 1),
            ("1997-02", 2, None, "Returns", 1, -5, -5, 1, None),
        ],
    ),
    "rolling_kpis": (
        "as_of_date >= '1997-01-30'",
        [
            ("UK", date(1997, 1, 30), 1, 1, 50),
            ("UK", FEB_1, 1, 1, 60),
            ("UK", FEB_2, 2, 2, 55),
        ],
    ),
    "shipping_time_percentiles": (
        "month = '1997-02'",
        [("Swift", "1997-02", 2, 1, 4, 4, 4, 4)],
    ),
    "open_order_backlog": (
        "as_of_date > '1997-01-01'",
        [
            ("Swift", date(1997, 1, 2), 1, 50),
            ("Swift", FEB_1, 1, 60),
            ("Swift", FEB_2, 2, 55),
        ],
    ),
    "supplier_performance": (
        "true",
        [(1, "Acme", None, 2, 13, 3, 13, 115, 10, 105), (2, "Idle", None, *[0] * 7)],
    ),
    "stock_cover": (
        "true",
        [(1, "Salt", 15, 10, 135, FEB_1), (2, "Tea", 3, 3, 90, FEB_2)],
    ),
    "product_abc_classes": (
        "true",
        [(1, 100, 1, 0.8, "A"), (2, 5, 3, 1, "C"), (3, 20, 2, 0.96, "B")],
    ),
    "price_realization": (
        "month = '1997-01'",
        [("Pantry", "1997-01", 68, 8, 10, 50, 50 / 68)],
    ),
    "customer_cohort_retention": (
        "true",
        [
            ("1997-01", 0, 1, 1, 50, 1),
            ("1997-01", 1, 1, 1, 60, 1),
            ("1997-02", 0, 2, 2, 15, 1),
        ],
    ),
    "measures_by_date_role": (
        "date_role != 'order' AND month IN ('1990-03', '1997-02', '1997-03')",
        [
            ("hire", "1990-03", 2, 14, 110),
            ("shipped", "1997-02", 2, 7, 80),
            ("shipped", "1997-03", 0, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("by_hand"), **SOURCE)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(spark, folder, name):
    condition, expected = EXPECTED[name]
    assert to_sorted_rows(RUNS[name](spark, folder).filter(condition)) == expected


def test_daily_order_spike_is_flagged_as_anomaly(spark, tmp_path):
    days = [date(1997, 1, 1) + timedelta(weeks=min(week, 8)) for week in range(14)]
    headers = [(n, "A", None, str(day)) for n, day in enumerate(days)]
    source_dir = write_source(
        tmp_path, customers=SOURCE["customers"], order_headers=headers
    )
    assert to_sorted_rows(RUNS["daily_order_anomalies"](spark, source_dir)) == [
        ("UK", days[-1], 6, 1, 1, 5, True)
    ]


def test_discount_response_fits_regression_line_through_mean_quantities(
    spark, tmp_path
):
    lines = [
        (1, 1, None, 1, "0.00"),
        (1, 1, None, 3, "0.00"),
        (1, 1, None, 3, "0.50"),
        (1, 1, None, 5, "0.50"),
    ] * 8
    source_dir = write_source(
        tmp_path, order_headers=[(1,)], order_details=[*lines, (1, 1, None, 99, "1.00")]
    )
    assert to_sorted_rows(RUNS["discount_response"](spark, source_dir)) == [
        pytest.approx((1, 32, 2, 4, 0.5))
    ]


def test_countries_are_sorted_by_revenue_descending(spark, mixed_dir, many_partitions):
    sort_keys = [
        (-row.netrevenue, row.country)
        for row in RUNS["country_league_table"](spark, mixed_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)

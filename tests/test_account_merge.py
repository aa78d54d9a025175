"""Test merging duplicate customer accounts against hand-computed results."""

from salesmart import model
from salesmart.plans.quality.duplicates import (
    find_duplicate_groups,
    merge_accounts,
    run_merged_customer_revenue,
)
from tests.compare import to_sorted_rows
from tests.handmade import make_source, write_source

# Names are synthetic. B matches A on company and country, and C matches B on contact and city.
SOURCE = dict(
    customers=[
        ("A", "Acme", "Kim", None, "Ayr", "UK"),
        ("B", " ACME", "Lee", None, "Bath", "uk"),
        ("C", "Acme Ltd", "lee", None, "Bath", "UK"),
        ("D", "Idle", None, None, None, "UK"),
    ],
    order_headers=[(1, "A"), (2, "B"), (3, "C"), (4, "unknown"), (5, None)],
    order_details=[(order, 1, "10.00", order, "0.00") for order in range(1, 6)],
)


def test_merged_revenue_aggregates_all_accounts_into_one_row_per_company(
    spark, tmp_path
):
    assert to_sorted_rows(
        run_merged_customer_revenue(spark, write_source(tmp_path, **SOURCE))
    ) == [
        ("A", "Acme", "UK", 3, 3, 60.0, 20.0),
        ("D", "Idle", "UK", 1, 0, 0.0, None),
    ]


def test_fact_reflects_only_approved_merges_and_preserves_all_lines(spark):
    source = make_source(spark, **SOURCE)
    merged = merge_accounts(
        source, find_duplicate_groups(source["customers"]).filter("customer_id != 'C'")
    )
    customer_by_order = dict(
        merged["order_headers"].select("order_id", "customer_id").collect()
    )
    company_by_order = dict(
        model.fact(merged).select("orderid", "companyname").collect()
    )
    assert customer_by_order == {1: "A", 2: "A", 3: "C", 4: "unknown", 5: None}
    assert company_by_order == {1: "Acme", 2: "Acme", 3: "Acme Ltd", 4: None, 5: None}

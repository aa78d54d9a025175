"""Sales trend reports. All window functions run over daily or monthly aggregates, not individual orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.dates import month_label, month_number, month_start_date
from salesmart.functions.revenue import safe_divide
from salesmart.operators.intervals import daily_balances, delta_event
from salesmart.operators.measures import aggregate_totals, drop_null_labels, measure
from salesmart.sources.tables import ParquetSource, Source


def _monthly_totals(sales: DataFrame, label: str) -> DataFrame:
    with_month = drop_null_labels(sales, [label, "orderdate"]).withColumn(
        "month", month_start_date("orderdate")
    )
    return aggregate_totals(with_month, [label, "month"])


def _lag_months(value: Column, label: str, months: int) -> Column:
    """Lag ``value`` by ``months`` calendar months within each ``label``; null if that month has no row."""
    month_window = Window.partitionBy(label).orderBy(month_number("month"))
    return F.first(value).over(month_window.rangeBetween(-months, -months))


def period_comparison(sales: DataFrame, label: str) -> DataFrame:
    """Return monthly net revenue per ``label`` with prior-month, prior-year and year-to-date values."""
    net_revenue = F.zeroifnull("netrevenue")
    ytd_window = Window.partitionBy(label, F.year("month")).orderBy("month")
    comparison = _monthly_totals(sales, label).select(
        label,
        "month",
        measure("netrevenue"),
        _lag_months(net_revenue, label, 1).cast("double").alias("previous_month"),
        _lag_months(net_revenue, label, 12).cast("double").alias("previous_year"),
        F.sum(net_revenue).over(ytd_window).cast("double").alias("year_to_date"),
    )
    yoy_ratio = safe_divide(F.col("netrevenue"), F.col("previous_year"))
    return comparison.withColumns(
        {"month": month_label("month"), "yearly_ratio": yoy_ratio}
    )


def rank_employees_by_month(source: Source) -> DataFrame:
    """Rank known employees by monthly order count and include the previous month's rank. Ties share a rank."""
    employees = source["employees"].select(
        "employee_id", F.col("first_name").alias("employeename"), "title"
    )
    monthly = _monthly_totals(model.order_totals(source), "employee_id").join(
        employees, "employee_id"
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("orders"))
    ranked = monthly.withColumn("orders_rank", F.rank().over(rank_window))
    with_previous_rank = ranked.withColumn(
        "previous_rank", _lag_months(F.col("orders_rank"), "employee_id", 1)
    )
    return with_previous_rank.select(
        month_label("month").alias("month"),
        *employees.columns,
        *map(measure, ["orders", "netrevenue", "revenue_per_order"]),
        "orders_rank",
        "previous_rank",
    )


def rolling_kpis(source: Source, window_days: int = 30) -> DataFrame:
    """Compute rolling orders, exact active customer counts and net revenue per country and day.

    The window covers each day and the preceding ``window_days - 1`` days. An order adds a delta on its date
    and reverses it ``window_days`` later, which avoids exploding orders into one row per day. The customer
    delta is reversed at expiry or at the customer's next order, whichever is first, to avoid double counting.
    """
    sales = drop_null_labels(
        model.order_totals(source, "country"), ["country", "orderdate"]
    )
    daily_totals = aggregate_totals(sales, ["country", "customer_id", "orderdate"])
    next_order_date = F.lead("orderdate").over(
        Window.partitionBy("customer_id").orderBy("orderdate")
    )
    order_date = F.col("orderdate")
    expiry_date = F.date_add("orderdate", window_days)
    orders = F.col("orders")
    net_revenue = F.zeroifnull("netrevenue")
    events = F.array(
        delta_event(
            order_date, orders=orders, active_customers=1, netrevenue=net_revenue
        ),
        delta_event(
            F.least(expiry_date, "next_visit"),
            orders=0,
            active_customers=-1,
            netrevenue=0,
        ),
        delta_event(
            expiry_date, orders=-orders, active_customers=0, netrevenue=-net_revenue
        ),
    )
    deltas = daily_totals.withColumn("next_visit", next_order_date).select(
        "country", F.inline(events)
    )
    balances = daily_balances(deltas, "country", model.last_order_date(source))
    return balances.withColumn("netrevenue", measure("netrevenue"))


def run_revenue_period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each category's net revenue month over month and year over year."""
    return period_comparison(
        model.sales(ParquetSource(spark, source_dir), "categoryname"), "categoryname"
    )


def run_employee_monthly_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank employees by order count within each month."""
    return rank_employees_by_month(ParquetSource(spark, source_dir))


def run_rolling_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute trailing 30-day orders, active customers and net revenue per country and day."""
    return rolling_kpis(ParquetSource(spark, source_dir))

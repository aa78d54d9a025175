"""Sales measures for any grouping.

Measures are computed in two steps. :func:`aggregate_totals` reduces rows to *totals*: the exact counts and sums
listed in ``TOTALS``. :func:`measure` derives report values from them. Totals are additive across groups that
share no order, so pages, cubes and live tables can re-aggregate them without rescanning the order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_label, month_start_date
from salesmart.functions.revenue import safe_divide

REVENUES = ("grossrevenue", "discountamount", "netrevenue")
SUMS = ("quantity", *REVENUES)
PERFORMANCE = ("orders", *SUMS)
KPIS = (*PERFORMANCE, "avg_days")

# timed_lines counts the lines with a non-null daystoship, and total_days is the sum of daystoship.
COUNTS = ("orders", "lines", "shipped_lines", "timed_lines")
TOTALS = (*COUNTS, "total_days", *SUMS)

# Order line columns required to compute the measures.
LINE_INPUTS = ("orderid", "shippeddate", "daystoship", *SUMS)


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def aggregates_for(rows: DataFrame) -> list[Column]:
    """Return the aggregate expressions that compute totals from order lines or pre-aggregated totals."""
    if "orders" in rows.columns:
        return sum_columns(TOTALS)
    return [
        F.count_distinct("orderid").alias("orders"),
        F.count("orderid").alias("lines"),
        F.count("shippeddate").alias("shipped_lines"),
        F.count("daystoship").alias("timed_lines"),
        F.sum("daystoship").alias("total_days"),
        *sum_columns(SUMS),
    ]


def aggregate_totals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the totals for each group, including groups with null labels.

    ``rows`` must be order lines, or totals that share no order within a group. Lines are shuffled by both
    group and order, so even a heavily skewed group is distributed across the cluster.
    """
    return rows.groupBy(*by).agg(*aggregates_for(rows))


def measure(name: str) -> Column:
    """Return the named measure as an expression over totals. With no data, sums are 0; means and ratios are null."""
    if name == "avg_days":
        value = safe_divide(F.col("total_days"), F.col("timed_lines"))
    elif name == "revenue_per_order":
        value = safe_divide(F.zeroifnull("netrevenue"), F.col("orders"))
    elif name in REVENUES:
        value = F.zeroifnull(name).cast("double")
    elif name in TOTALS:
        value = F.zeroifnull(name)
    else:
        raise ValueError(f"unknown measure {name!r}")
    return value.alias(name)


def drop_null_labels(rows: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``label_cols``. Empty strings are kept."""
    for column in label_cols:
        rows = rows.filter(F.col(column).isNotNull())
    return rows


def summarize(
    rows: DataFrame,
    by: Sequence[str] = (),
    measures: Sequence[str | Column] = KPIS,
    keep_unlabelled: bool = False,
) -> DataFrame:
    """Compute ``measures``, given as names or custom expressions over the totals, for each group of ``by``.

    As on the dashboard, rows with a null label are excluded unless ``keep_unlabelled`` is set, so the groups
    may sum to less than the grand total. Without ``by``, the result always has exactly one row.
    """
    totals = aggregate_totals(
        rows if keep_unlabelled else drop_null_labels(rows, by), by
    )
    return totals.select(
        *by, *(measure(m) if isinstance(m, str) else m for m in measures)
    )


def summarize_monthly(
    rows: DataFrame,
    by: Sequence[str] = (),
    measures: Sequence[str | Column] = KPIS,
    keep_unlabelled: bool = False,
) -> DataFrame:
    """Run :func:`summarize` grouped on ``by`` and the order ``month``. Months with no rows are omitted."""
    with_month = rows.withColumn("month", month_start_date("orderdate"))
    summary = summarize(with_month, [*by, "month"], measures, keep_unlabelled)
    return summary.withColumn("month", month_label("month"))

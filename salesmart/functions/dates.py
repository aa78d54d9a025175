"""Date and timestamp expressions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_to_ship(order_date: Column, ship_date: Column) -> Column:
    """Return calendar days from order to shipment: null if either date is null, negative if they are reversed."""
    return F.datediff(ship_date, order_date)


def month_start_date(date_col: Column | str) -> Column:
    """Return the first day of the month. Reports group by this and format it only after aggregation."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a month label for reports, such as ``1997-03``."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return an absolute month index, in which consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_partition(date_col: Column | str) -> Column:
    """Return the fact table's partition value for a date: yyyymm, or 0 if the date is null."""
    return F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(0))


def add_elapsed_time(timestamp: Column | str, elapsed: timedelta) -> Column:
    """Add an exact duration to a timestamp. Interval arithmetic would depend on DST in the session time zone."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + elapsed // timedelta(microseconds=1)
    )

"""Daily running balances for items that span a date interval.

Each interval is represented by two delta events, start and end, regardless of its length. Deltas are aggregated
by day before any window function runs, so each window partition has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.measures import sum_columns


def delta_event(day: Column, **deltas: Column | int) -> Column:
    """Build a struct holding ``day`` and the signed change to each amount on that day."""
    return F.struct(
        day.alias("day"), *(F.lit(delta).alias(name) for name, delta in deltas.items())
    )


def daily_balances(events: DataFrame, by: str, end_date: Column) -> DataFrame:
    """Compute the running balance of each amount per group and ``as_of_date``, through ``end_date``.

    ``events`` has the ``by`` column and the fields of :func:`delta_event`. Only days on which the first amount
    has a positive balance are returned.
    """
    amount_cols = [name for name in events.columns if name not in (by, "day")]
    window = Window.partitionBy(by).orderBy("day")
    daily_deltas = (
        events.groupBy(by, "day")
        .agg(*sum_columns(amount_cols))
        .withColumn("last_day", end_date)
    )
    balances = daily_deltas.select(
        by,
        "day",
        F.least(F.date_sub(F.lead("day").over(window), 1), "last_day").alias("until"),
        *(F.sum(name).over(window).alias(name) for name in amount_cols),
    )
    active = balances.filter(
        (F.col(amount_cols[0]) > 0) & (F.col("day") <= F.col("until"))
    )
    return active.select(
        by, F.explode(F.sequence("day", "until")).alias("as_of_date"), *amount_cols
    )

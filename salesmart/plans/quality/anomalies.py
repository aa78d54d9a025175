"""Detect anomalies in daily order volume, such as those caused by an outage or a duplicate load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.measures import drop_null_labels
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource, Source

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2


def daily_orders(source: Source) -> DataFrame:
    """Count orders per country and day from the first order date to the last, filling missing days with zero."""
    orders = drop_null_labels(model.orders(source, "country"), ["country", "orderdate"])
    grouped_orders = orders.groupBy("country", F.col("orderdate").alias("order_day"))
    counts = materialize(
        grouped_orders.agg(F.count("*").alias("orders")), "daily_orders"
    )
    calendar = (
        source["order_headers"]
        .agg(F.sequence(F.min("order_date"), F.max("order_date")))
        .scalar()
    )
    countries = counts.select("country").distinct().withColumn("days", calendar)
    date_spine = countries.select("country", F.explode("days").alias("order_day"))
    return date_spine.join(counts, ["country", "order_day"], "left").fillna(
        0, ["orders"]
    )


def score_days(
    daily_counts: DataFrame, weeks: int = 8, threshold: float = 4.0
) -> DataFrame:
    """Compute a robust z-score for each day of :func:`daily_orders` against the same weekday in the prior ``weeks``.

    Medians keep a single outlier from distorting the baseline for later weeks. The spread is floored at both the
    Poisson standard deviation and 1, so a single order does not trigger an anomaly in low-volume countries.
    """
    weekday_window = Window.partitionBy("country", F.dayofweek("order_day")).orderBy(
        "order_day"
    )
    history = F.col("history")
    expected = F.col("expected")
    mad = _median(
        F.transform(history, lambda order_count: F.abs(order_count - expected)), weeks
    )
    return (
        daily_counts.withColumn(
            "history",
            F.collect_list("orders").over(weekday_window.rowsBetween(-weeks, -1)),
        )
        .filter(F.size(history) == weeks)
        .withColumn("expected", _median(history, weeks))
        .withColumn(
            "spread", F.greatest(F.lit(1.0), F.sqrt(expected), _MAD_TO_SIGMA * mad)
        )
        .withColumn("score", (F.col("orders") - expected) / F.col("spread"))
        .withColumn("anomaly", F.abs("score") > threshold)
        .drop("history")
    )


def run_daily_order_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days on which a country's order count deviates from its baseline over recent weeks."""
    return score_days(daily_orders(ParquetSource(spark, source_dir)))

"""Forecast daily net revenue per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.revenue import safe_divide
from salesmart.operators.measures import drop_null_labels
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource

BASELINE_WINDOW_DAYS = 56
# Treat a year as 52 weeks so that corresponding days in different years fall on the same weekday.
_SEASONAL_PERIOD_DAYS = 364

Limits = tuple[float, float]


def _weekday_factors(history: DataFrame, limits: Limits) -> Column:
    """Return each weekday's revenue relative to the daily average, indexed by days since the forecast start mod 7."""
    net = F.col("net")
    weekday = F.pmod("offset", F.lit(7))
    shares = (
        safe_divide(F.zeroifnull(F.sum(F.when(weekday == day, net))), F.sum(net))
        for day in range(7)
    )
    return history.agg(
        F.array(*(_clamp(7 * share, *limits) for share in shares))
    ).scalar()


def _season_factor(history: DataFrame, horizon: int, limits: Limits) -> Column:
    """Return mean daily revenue in the forecast window relative to the baseline window, over complete prior years."""
    net = F.col("net")
    day_of_year = F.pmod(
        F.col("offset") + BASELINE_WINDOW_DAYS, F.lit(_SEASONAL_PERIOD_DAYS)
    )
    complete_years = history.filter(
        F.col("offset") - day_of_year >= history.agg(F.min("offset")).scalar()
    )
    baseline_total = F.sum(F.when(day_of_year < BASELINE_WINDOW_DAYS, net))
    horizon_total = F.sum(
        F.when(
            day_of_year.between(
                BASELINE_WINDOW_DAYS, BASELINE_WINDOW_DAYS + horizon - 1
            ),
            net,
        )
    )
    prior_years = complete_years.filter(F.col("offset") < -BASELINE_WINDOW_DAYS)
    return prior_years.agg(
        _clamp(
            safe_divide(horizon_total * BASELINE_WINDOW_DAYS, baseline_total * horizon),
            *limits,
        )
    ).scalar()


def _clamp(factor: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(F.coalesce(factor, F.lit(1.0)), F.lit(low)), F.lit(high))


def forecast_revenue(
    lines: DataFrame,
    label: str,
    start_date: date,
    horizon: int = 28,
    weekday_limits: Limits = (0.0, 7.0),
    season_limits: Limits = (0.5, 2.0),
) -> DataFrame:
    """Return the ``forecast``, flat baseline and actual revenue per ``label`` for ``horizon`` days from ``start_date``.

    The baseline is the label's daily mean over the last eight weeks. The forecast multiplies it by a weekday
    factor and a seasonal factor. Both are estimated across all labels, as a single label's series is too noisy,
    and only from lines dated before ``start_date``. Each is clamped to its limits, since returns can make a
    revenue ratio negative or very large.
    """
    by_day = drop_null_labels(lines, [label, "orderdate"]).groupBy(
        label, F.datediff("orderdate", F.lit(start_date)).alias("offset")
    )
    daily_revenue = materialize(
        by_day.agg(F.sum("netrevenue").alias("net")), "daily_revenue"
    )
    history = daily_revenue.filter(F.col("offset") < 0)

    baseline_total = F.zeroifnull(
        F.sum(F.when(F.col("offset") >= -BASELINE_WINDOW_DAYS, F.col("net")))
    )
    baselines = history.groupBy(label).agg(
        (baseline_total.cast("double") / BASELINE_WINDOW_DAYS).alias("baseline")
    )
    forecast_days = baselines.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
    )
    weekday_factor = F.get(
        _weekday_factors(history, weekday_limits), F.pmod("offset", F.lit(7))
    )
    return forecast_days.join(daily_revenue, [label, "offset"], "left").select(
        label,
        F.date_add(F.lit(start_date), "offset").alias("forecast_date"),
        F.zeroifnull("net").cast("double").alias("actual"),
        "baseline",
        (
            F.col("baseline")
            * weekday_factor
            * _season_factor(history, horizon, season_limits)
        ).alias("forecast"),
    )


def run_revenue_forecast(
    spark: SparkSession, source_dir: str, start_date: date = date(1998, 6, 3)
) -> DataFrame:
    """Forecast four weeks of daily net revenue per category and return it alongside the actuals."""
    lines = model.order_lines(ParquetSource(spark, source_dir), "categoryname")
    return forecast_revenue(lines, "categoryname", start_date)

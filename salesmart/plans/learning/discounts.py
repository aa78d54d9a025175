"""Estimate how order line quantity responds to the discount rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.sources.tables import ParquetSource


def discount_response(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a linear regression of quantity on discount per product with varying discounts and ``min_lines`` or more lines.

    Non-positive quantities (such as returns), free items and invalid discount rates are excluded. The fits use
    partial aggregation before the shuffle, so best-selling products do not cause skew.
    """
    discount = F.col("discount_pct")
    quantity = F.col("quantity")
    valid_lines = lines.filter((quantity > 0) & (discount >= 0) & (discount < 1))
    regressions = valid_lines.groupBy("productid").agg(
        F.count("*").alias("lines"),
        F.regr_intercept(quantity, discount).alias("intercept"),
        F.regr_slope(quantity, discount).alias("slope"),
        F.when(F.min(quantity) < F.max(quantity), F.regr_r2(quantity, discount)).alias(
            "r_squared"
        ),
        (F.min(discount) < F.max(discount)).alias("varied"),
    )
    return regressions.filter(F.col("varied") & (F.col("lines") >= min_lines)).drop(
        "varied"
    )


def run_discount_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress order line quantity on discount rate for each product."""
    return discount_response(model.order_lines(ParquetSource(spark, source_dir)))

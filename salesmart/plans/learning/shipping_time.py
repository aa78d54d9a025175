"""Predict an order's days to ship from features available when it is placed."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.sources.scratch import materialize, new_scratch_path
from salesmart.sources.tables import ParquetSource

_FEATURE_COLUMNS = ["carrier", "destination", "weekday"]
_UNKNOWN = "unknown"


def _with_categorical_features(orders: DataFrame) -> DataFrame:
    """Add the categorical features as strings, prefixed and null-filled because the encoder rejects empty or null values."""
    values = [F.col("ship_via"), F.col("country"), F.dayofweek("orderdate")]
    feature_cols = (
        F.coalesce(F.concat(F.lit("is "), value.cast("string")), F.lit(_UNKNOWN))
        for value in values
    )
    return orders.withColumns(dict(zip(_FEATURE_COLUMNS, feature_cols)))


def train(orders: DataFrame) -> PipelineModel:
    """Fit a linear regression of days to ship on the shipper, customer country and weekday.

    Orders with identical features are aggregated to their mean and weighted by count. This gives the same fit as
    training on individual orders, in a single pass. Unshipped orders and negative durations are excluded.
    """
    valid_orders = _with_categorical_features(orders.filter(F.col("daystoship") >= 0))
    group_means = valid_orders.groupBy(_FEATURE_COLUMNS).agg(
        F.avg("daystoship").alias("days"), F.count("*").alias("weight")
    )
    # Add a row with negligible weight so that training succeeds with no shipped orders; the model then predicts 0.
    prior = orders.sparkSession.range(1).select(
        *(F.lit(_UNKNOWN) for _ in _FEATURE_COLUMNS), F.lit(0.0), F.lit(1e-6)
    )
    index_cols = [f"{name}_index" for name in _FEATURE_COLUMNS]
    one_hot_cols = [f"{name}_flags" for name in _FEATURE_COLUMNS]
    stages = [
        StringIndexer(
            inputCols=_FEATURE_COLUMNS,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
        # Light regularization centres each feature's coefficients on zero, which is the effect of an unseen category.
        LinearRegression(
            labelCol="days", weightCol="weight", regParam=1e-3, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(group_means.union(prior), "shipping_cells")
    )


def score(orders: DataFrame, model_path: str) -> DataFrame:
    """Score ``orders`` with the saved model, returning ``predicted_days`` and, for shipped orders, ``actual_days``."""
    return (
        PipelineModel.load(model_path)
        .transform(_with_categorical_features(orders))
        .select(
            "orderid",
            F.col("daystoship").alias("actual_days"),
            F.greatest("prediction", F.lit(0.0)).alias("predicted_days"),
        )
    )


def run_days_to_ship_model(
    spark: SparkSession, source_dir: str, cutoff: date = date(1998, 1, 1)
) -> DataFrame:
    """Train and save a shipping time model on the orders before ``cutoff``, and score the later ones."""
    orders = model.orders(ParquetSource(spark, source_dir), "country")
    order_date = F.col("orderdate")
    model_path = new_scratch_path(spark, "shipping_model")
    train(orders.filter(order_date < cutoff)).save(model_path)
    return score(orders.filter(order_date >= cutoff), model_path)

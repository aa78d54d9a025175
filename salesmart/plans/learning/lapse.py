"""Predict customer churn from order history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.measures import drop_null_labels
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource

_RECENT_DAYS = 180
# Smoothing term added to a customer's active period, so a single order does not give an infinite order rate.
_PRIOR_DAYS = 90


def build_customer_features(
    orders: DataFrame, as_of_date: date, end_date: date
) -> DataFrame:
    """Build customer features (``signals``) at ``as_of_date`` and the ``lapsed`` label: no new order by ``end_date``."""
    order_date = F.col("orderdate")
    age_days = F.when(
        order_date <= as_of_date, F.datediff(F.lit(as_of_date), order_date)
    )
    by_customer = (
        drop_null_labels(orders, ["customer_id", "orderdate"])
        .filter(order_date <= end_date)
        .groupBy("customer_id")
    )
    customer_stats = by_customer.agg(
        F.count(age_days).alias("orders"),
        F.min(age_days).alias("recency_days"),
        F.max(age_days).alias("tenure_days"),
        F.count_if(age_days < _RECENT_DAYS).alias("recent_orders"),
        (F.max(order_date) <= as_of_date).alias("lapsed"),
    )
    # Inactivity is a stronger churn signal for frequent buyers: rate * recency estimates the number of missed orders.
    order_rate = F.col("orders") / (
        F.col("tenure_days") - F.col("recency_days") + _PRIOR_DAYS
    )
    feature_cols = [
        "orders",
        "recency_days",
        "tenure_days",
        "recent_orders",
        order_rate * F.col("recency_days"),
    ]
    return customer_stats.filter(F.col("orders") > 0).withColumn(
        "signals", F.array(*map(F.log1p, feature_cols))
    )


def fit_churn_model(customer_features: DataFrame) -> Column:
    """Fit a logistic regression and return an expression that computes the churn probability from ``signals``.

    Falls back to the Laplace-smoothed churn rate if the training data does not contain both classes.
    """
    features = array_to_vector(F.col("signals"))
    label = F.col("lapsed").cast("int")
    training_data = materialize(
        customer_features.select(features.alias("features"), label.alias("label")),
        "examples",
    )
    total_count, churned_count = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if churned_count in (0, total_count):
        return F.lit((churned_count + 1) / (total_count + 2))
    lr_model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_data)
    terms = (
        F.col("signals")[index] * float(weight)
        for index, weight in enumerate(lr_model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(lr_model.intercept))))


def predict_churn_probabilities(
    orders: DataFrame, as_of_date: date, end_date: date
) -> DataFrame:
    """Predict the probability that each customer known at ``as_of_date`` places no further order by ``end_date``.

    The model is trained on the preceding period of the same length, whose labels are known by ``as_of_date``.
    Later orders are used only to populate ``lapsed`` for evaluation.
    """
    probability = fit_churn_model(
        build_customer_features(
            orders, as_of_date - (end_date - as_of_date), as_of_date
        )
    )
    return build_customer_features(orders, as_of_date, end_date).select(
        "customer_id",
        "orders",
        "recency_days",
        "lapsed",
        probability.alias("lapse_probability"),
    )


def run_customer_lapse_model(
    spark: SparkSession,
    source_dir: str,
    as_of_date: date = date(1997, 12, 31),
    end_date: date = date(1998, 6, 30),
) -> DataFrame:
    """Predict which customers will place no order in the next six months."""
    return predict_churn_probabilities(
        model.orders(ParquetSource(spark, source_dir)), as_of_date, end_date
    )

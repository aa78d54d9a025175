"""Customer segmentation by recency, frequency and monetary value (RFM), for use as a report slicer."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.operators.clustering import k_means
from salesmart.operators.measures import drop_null_labels, measure, sum_columns
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import ParquetSource, Source
from salesmart.sources.warehouse import Warehouse

SEGMENT_TABLE = "customer_segments"


def customer_values(source: Source) -> DataFrame:
    """Return days since the last purchase, order count and net revenue for each customer with a dated purchase."""
    sales = drop_null_labels(model.order_totals(source), ["customer_id", "orderdate"])
    totals = sales.groupBy("customer_id").agg(
        F.max("orderdate").alias("last"), *sum_columns(["orders", "netrevenue"])
    )
    recency = F.datediff(model.last_order_date(source), "last").alias("recency_days")
    return totals.select(
        "customer_id", recency, measure("orders"), measure("netrevenue")
    )


def assign_segments(
    rfm_metrics: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the log-transformed, standardized :func:`customer_values`.

    The log transform keeps the largest customers from forming their own segments. K-means finds a local optimum,
    so it is run ``num_runs`` times and the lowest-cost model is kept. Segment 0 is the most valuable.
    """
    customers = materialize(rfm_metrics, "customer_values")
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    feature_cols = {
        "log_recency": F.log1p("recency_days"),
        "log_orders": F.log("orders"),
        "log_value": F.log1p(F.greatest("netrevenue", F.lit(0.0))),
    }
    scaling_pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
        ]
    )
    log_features = customers.withColumns(feature_cols)
    scaled_features = scaling_pipeline.fit(log_features).transform(log_features)
    kmeans_model = k_means(scaled_features, "customer_id", num_segments, num_runs)
    centroid_values = [
        centroid[list(feature_cols).index("log_value")]
        for centroid in kmeans_model.clusterCenters()
    ]
    clusters_by_value_desc = sorted(
        range(len(centroid_values)), key=lambda cluster: -centroid_values[cluster]
    )
    segment = F.array_position(F.lit(clusters_by_value_desc), F.col("prediction")) - 1
    return kmeans_model.transform(scaled_features).select(
        *customers.columns, segment.cast("int").alias("segment")
    )


def publish_segments(source: Source, warehouse: Warehouse) -> DataFrame:
    """Overwrite the customer segments table and return its stored contents."""
    return warehouse.replace_table(
        SEGMENT_TABLE, assign_segments(customer_values(source))
    )


def run_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster the customers into five segments and store the assignments."""
    return publish_segments(
        ParquetSource(spark, source_dir), Warehouse.in_scratch(spark)
    )

"""Tests that evaluate models on held-out data and compare pattern mining with brute-force results."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart import model
from salesmart.model_sql import NET, ORDERS, STAR_SCHEMA
from salesmart.plans.learning import (
    affinity,
    baskets,
    forecast,
    lapse,
    recommendations,
    segments,
    shipping_time,
)
from salesmart.sources.tables import ParquetSource
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows, run_sql
from tests.handmade import make_source_df, write_source


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


def test_shipping_model_outperforms_training_mean_baseline(spark, folder):
    predictions_df = shipping_time.run_days_to_ship_model(spark, folder)
    labels_sql = "SELECT order_id AS orderid, (shipped_date - order_date)::INT AS actual_days FROM order_headers"
    assert_matches_sql(
        predictions_df.drop("predicted_days"),
        f"{labels_sql} WHERE order_date >= '1998-01-01'",
        folder,
    )
    train_pdf = run_sql(
        f"{labels_sql} WHERE order_date < '1998-01-01' AND actual_days >= 0", folder
    ).to_pandas()
    pdf = predictions_df.toPandas()
    assert np.isfinite(pdf.predicted_days).all() and (pdf.predicted_days >= 0).all()
    shipped_pdf = pdf[pdf.actual_days >= 0]
    baseline_mae = (shipped_pdf.actual_days - train_pdf.actual_days.mean()).abs().mean()
    assert (
        shipped_pdf.actual_days - shipped_pdf.predicted_days
    ).abs().mean() <= 0.6 * baseline_mae


@pytest.mark.parametrize("scale, allowed", [("sf0.001", 2.0), ("sf0.1", 0.7)])
def test_forecast_error_is_within_allowed_ratio_of_flat_baseline(
    spark, data_root, scale, allowed
):
    source_dir = str(data_root / scale)
    forecast_df = forecast.run_revenue_forecast(spark, source_dir)
    expected_sql = f"""{STAR_SCHEMA},
        daily AS (SELECT categoryname, orderdate, sum(netrevenue) AS net FROM analysis GROUP BY ALL)
        SELECT categoryname, DATE '1998-06-03' + ahead::INT AS forecast_date,
               coalesce(sum(net) FILTER (orderdate = DATE '1998-06-03' + ahead::INT), 0)::DOUBLE AS actual,
               coalesce(sum(net) FILTER (DATE '1998-06-03' - orderdate BETWEEN 1 AND 56), 0)::DOUBLE / 56 AS baseline
        FROM daily, range(28) days(ahead) WHERE categoryname IS NOT NULL
        GROUP BY categoryname, ahead HAVING min(orderdate) < '1998-06-03'"""
    assert_matches_sql(forecast_df.drop("forecast"), expected_sql, source_dir)
    pdf = forecast_df.toPandas()
    assert np.isfinite(pdf.forecast).all()
    assert ((pdf.forecast - pdf.actual) ** 2).sum() <= allowed * (
        (pdf.baseline - pdf.actual) ** 2
    ).sum()


def test_forecast_does_not_leak_future_data(spark, mixed_dir):
    lines_df = model.order_lines(ParquetSource(spark, mixed_dir), "categoryname")
    start_date = date(1998, 6, 3)
    with_future_df, without_future_df = (
        forecast.forecast_revenue(input_df, "categoryname", start_date).drop("actual")
        for input_df in (lines_df, lines_df.where(F.col("orderdate") < start_date))
    )
    assert_same_rows(with_future_df, without_future_df)


def test_segments_have_low_within_cluster_variance(spark, folder):
    segments_df = segments.run_customer_segments(spark, folder)
    rfm_sql = f"""{STAR_SCHEMA} SELECT customer_id, ((FROM today) - max(orderdate))::INT AS recency_days, {ORDERS}, {NET}
                 FROM keyed_lines WHERE customer_id IS NOT NULL AND orderdate IS NOT NULL GROUP BY 1"""
    assert_matches_sql(segments_df.drop("segment"), rfm_sql, folder)
    pdf = segments_df.toPandas()
    assert set(pdf.segment) == set(range(5))
    assert pdf.groupby("segment").netrevenue.median().idxmax() == 0
    features = np.column_stack(
        [
            np.log1p(pdf.recency_days),
            np.log(pdf.orders),
            np.log1p(pdf.netrevenue.clip(0)),
        ]
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == pdf.segment).mean() >= 0.95
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_churn_model_meets_auc_and_calibration_thresholds(spark, folder):
    predictions_df = lapse.run_customer_lapse_model(spark, folder)
    expected_sql = """SELECT customer_id, count(*) FILTER (order_date < '1998-01-01') AS orders,
                      (DATE '1997-12-31' - max(order_date) FILTER (order_date < '1998-01-01'))::INT AS recency_days,
                      NOT bool_or(order_date BETWEEN '1998-01-01' AND '1998-06-30') AS lapsed
               FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING orders > 0"""
    assert_matches_sql(predictions_df.drop("lapse_probability"), expected_sql, folder)
    pdf = predictions_df.toPandas()
    churned_scores, retained_scores = (
        pdf.lapse_probability[pdf.lapsed == label].to_numpy() for label in (True, False)
    )
    roc_auc = (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2
    assert roc_auc >= 0.8
    assert abs(pdf.lapse_probability.mean() - pdf.lapsed.mean()) <= 0.15


def test_churn_model_does_not_leak_future_data(spark, mixed_dir):
    orders_df = model.orders(ParquetSource(spark, mixed_dir))
    as_of_date = date(1997, 12, 31)
    with_future, without_future = (
        dict(
            to_sorted_rows(
                lapse.predict_churn_probabilities(
                    input_df, as_of_date, date(1998, 6, 30)
                )["customer_id", "lapse_probability"]
            )
        )
        for input_df in (orders_df, orders_df.where(F.col("orderdate") <= as_of_date))
    )
    assert with_future == pytest.approx(without_future)


def test_recommendations_outperform_popularity_baseline(spark, folder):
    purchases = run_sql(
        f"""{STAR_SCHEMA} SELECT DISTINCT customer_id, productid, orderdate >= '1998-01-01'
            FROM keyed_lines WHERE customer_id IS NOT NULL AND orderdate IS NOT NULL""",
        folder,
    )
    train, holdout = (
        {row[:2] for row in to_sorted_rows(purchases) if row[2] == is_holdout}
        for is_holdout in (False, True)
    )
    buyer_counts = Counter(product for _, product in train)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    customers = sorted({customer for customer, _ in train})
    baseline = {
        pair
        for c in customers
        for pair in [(c, p) for p in best_sellers if (c, p) not in train][:5]
    }

    rows = to_sorted_rows(recommendations.run_product_recommendations(spark, folder))
    recommended = {(customer, product) for customer, _, product, _, _ in rows}
    assert [row[:2] for row in rows] == [
        (customer, rank) for customer in customers for rank in range(1, 6)
    ]
    assert (
        len(recommended) == len(rows)
        and not recommended & train
        and {product for _, product in recommended} <= set(buyer_counts)
    )
    assert all(
        row[3] >= next_row[3]
        for row, next_row in zip(rows, rows[1:])
        if row[0] == next_row[0]
    )
    assert {(row[0], row[2]) for row in rows if row[4]} == recommended & holdout
    assert len(recommended & holdout) >= 1.15 * len(baseline & holdout)


def test_recommendations_are_independent_of_future_data_and_row_order(spark, mixed_dir):
    lines_df = model.order_lines(ParquetSource(spark, mixed_dir))
    cutoff = date(1998, 1, 1)
    with_future_df, without_future_df = (
        recommendations.backtest(input_df, cutoff).drop("bought_later")
        for input_df in (
            lines_df,
            lines_df.where(F.col("orderdate") < cutoff).repartition(5),
        )
    )
    assert_same_rows(with_future_df, without_future_df)


@pytest.mark.parametrize(
    "run", [recommendations.run_product_recommendations, segments.run_customer_segments]
)
def test_clusters_are_independent_of_shuffle_partition_count(
    spark, mixed_dir, configure, run
):
    results = []
    for num_partitions in ("4", "7"):
        configure("spark.sql.shuffle.partitions", num_partitions)
        results.append(to_sorted_rows(run(spark, mixed_dir)))
    assert results[0] == results[1]


def test_shipping_model_does_not_leak_ship_dates_of_scored_orders(spark, tmp_path):
    predictions = []
    for shipped_date in ("1998-02-02", "1998-06-30"):
        headers = [
            (1, None, None, "1997-01-01", "1997-01-05"),
            (2, None, None, "1998-02-01", shipped_date),
        ]
        scored_df = shipping_time.run_days_to_ship_model(
            spark, write_source(tmp_path, order_headers=headers)
        )
        predictions.append(scored_df.first().predicted_days)
    assert predictions[0] == predictions[1] > 0


def test_models_handle_minimal_training_data(spark, tmp_path):
    source_dir = write_source(
        tmp_path,
        order_headers=[
            (1, "all", None, "1997-12-01"),
            (2, "one", None, "1997-12-01"),
            (3, None, None, "1998-02-01"),
        ],
        order_details=[(1, 1), (1, 2), (2, 1)],
    )
    assert [
        row[:3]
        for row in to_sorted_rows(
            recommendations.run_product_recommendations(spark, source_dir)
        )
    ] == [("one", 1, 2)]
    assert to_sorted_rows(shipping_time.run_days_to_ship_model(spark, source_dir)) == [
        (3, None, 0.0)
    ]
    assert [
        row[-1]
        for row in to_sorted_rows(lapse.run_customer_lapse_model(spark, source_dir))
    ] == [0.5, 0.5]
    assert (
        len(
            {
                row.segment
                for row in segments.run_customer_segments(spark, source_dir).collect()
            }
        )
        == 1
    )


@pytest.fixture
def orders():
    """Return product ID sets: many small orders sharing a few products, three large overlapping ones and a singleton."""
    rng = random.Random(5)
    small_orders = [set(rng.sample(range(-4, 5), rng.randint(1, 6))) for _ in range(60)]
    return [
        *small_orders,
        set(range(-70, 130)),
        set(range(100, 260, 2)),
        set(range(0, 300, 3)),
        {999},
    ]


def make_order_details(spark, orders):
    return make_source_df(
        spark,
        "order_details",
        [(n, product) for n, order in enumerate(orders) for product in order] * 2,
    )


def test_affinity_matches_pagerank_on_explicit_cooccurrence_matrix(spark, orders):
    products = sorted(set().union(*(order for order in orders if len(order) > 1)))
    incidence_matrix = np.array(
        [[product in order for product in products] for order in orders], dtype=float
    )
    weights = incidence_matrix.T @ incidence_matrix
    np.fill_diagonal(weights, 0)
    scores = np.full(len(products), 1 / len(products))
    for _ in range(20):
        scores = 0.15 / len(products) + 0.85 * weights @ (scores / weights.sum(0))

    actual = to_sorted_rows(
        affinity.compute_product_affinity(make_order_details(spark, orders))
    )
    assert [row[:2] for row in actual] == list(zip(products, (weights > 0).sum(0)))
    assert [row[2] for row in actual] == pytest.approx(scores, rel=1e-11)


def test_frequent_itemsets_match_brute_force_counts(spark, orders, many_partitions):
    candidates = (
        ids for size in range(2, 10) for ids in combinations(range(-4, 5), size)
    )
    support_counts = {
        ids: sum(order.issuperset(ids) for order in orders) for ids in candidates
    }
    expected = sorted(
        (",".join(map(str, ids)), len(ids), count)
        for ids, count in support_counts.items()
        if count >= 5
    )
    assert max(size for _, size, _ in expected) >= 4
    assert [
        row[:3]
        for row in to_sorted_rows(
            baskets.frequent_sets(make_order_details(spark, orders))
        )
    ] == expected

"""Test sketch- and sample-based estimates against exact results."""

import math

import pytest

from salesmart import model
from salesmart.model_sql import STAR_SCHEMA
from salesmart.plans.analysis import estimates
from salesmart.sources.tables import ParquetSource
from tests.compare import assert_same_rows, to_sorted_rows, run_sql


@pytest.fixture(params=["mixed", "larger"])
def folder(request, mixed_dir, data_root):
    return mixed_dir if request.param == "mixed" else str(data_root / "sf0.01")


def query_exact_rows(query, source_dir):
    return to_sorted_rows(run_sql(STAR_SCHEMA + query, source_dir))


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_customer_reach_is_within_tolerance(spark, folder):
    expected = query_exact_rows(
        """SELECT categoryname, grain, period, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
                        unnest([strftime(orderdate, '%Y-%m'), year(orderdate) || '-Q' || quarter(orderdate),
                                year(orderdate)::VARCHAR, 'all']) AS period
                 FROM keyed_lines JOIN product_dim USING (productid))
           WHERE categoryname || customer_id || orderdate IS NOT NULL GROUP BY ALL""",
        folder,
    )
    actual = to_sorted_rows(estimates.run_approx_customer_reach(spark, folder))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert all(
        is_close(row[4], expected_row[4]) for row, expected_row in zip(actual, expected)
    )


def test_approx_order_value_quantiles_are_within_rank_error(spark, folder):
    values = dict(
        query_exact_rows(
            """SELECT country, list(value)
               FROM (SELECT country, coalesce(sum(netrevenue), 0)::DOUBLE AS value FROM fact GROUP BY 1, orderid)
               WHERE country IS NOT NULL GROUP BY 1""",
            folder,
        )
    )
    actual = to_sorted_rows(estimates.run_approx_order_value_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (c, p, len(values[c])) for c in values for p in (50, 90, 99)
    ]
    for country, percentile, order_count, value in actual:
        assert value in values[country]
        assert (
            sum(other <= value for other in values[country]) * 100
            >= (percentile - 1) * order_count
        )
        assert (
            sum(other < value for other in values[country]) * 100
            <= (percentile + 1) * order_count
        )


def test_sampled_preview_is_within_six_standard_errors(spark, folder):
    expected = query_exact_rows(
        """SELECT categoryname, count(*), sum(value), sum(value * value)
           FROM (SELECT categoryname, coalesce(sum(netrevenue), 0)::DOUBLE AS value FROM analysis GROUP BY 1, orderid)
           WHERE categoryname IS NOT NULL GROUP BY 1""",
        folder,
    )
    actual = to_sorted_rows(estimates.run_sampled_category_preview(spark, folder))
    assert [row[0] for row in actual] == [row[0] for row in expected]
    for (_, sample_size, orders_estimate, net_estimate), (
        _,
        order_count,
        net,
        sum_of_squares,
    ) in zip(actual, expected):
        assert orders_estimate == 10 * sample_size
        assert abs(orders_estimate - order_count) <= 18 * math.sqrt(order_count)
        assert abs(net_estimate - net) <= 18 * math.sqrt(sum_of_squares)


def test_sample_contains_complete_orders_regardless_of_row_order(spark, mixed_dir):
    lines = model.order_lines(ParquetSource(spark, mixed_dir))
    sample = estimates.sample_orders(lines.repartition(5), 10)
    assert 0.07 < sample.count() / lines.count() < 0.13
    assert_same_rows(
        sample, lines.join(estimates.sample_orders(lines, 10), "orderid", "left_semi")
    )

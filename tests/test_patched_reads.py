"""Tests for reading a fact table with few changed orders when even their IDs cannot be broadcast."""

import pytest

from salesmart import model
from salesmart.operators.sieve import membership_query
from salesmart.plans.incremental.fact import refresh_fact
from salesmart.plans.migration.publish import publish
from salesmart.schemas import FACT
from salesmart.sources.stored_fact import StoredFact
from tests.compare import to_sorted_rows
from tests.handmade import make_change_row, make_source
from tests.traffic import generate_incompressible_text, traffic


@pytest.mark.parametrize("words", [1, 2**20])
def test_membership_is_exact_regardless_of_filter_saturation(spark, words):
    df = spark.range(-500, 500).selectExpr("nullif(id, 1) AS id")
    flagged_df = spark.sql(
        membership_query("{rows}", ["id"], "{keys}", "id", words),
        rows=df,
        keys=spark.range(-98, 900, 7),
    )
    expected = [
        (None if n == 1 else n, n >= -98 and n % 7 == 0) for n in range(-500, 500)
    ]
    assert sorted(map(tuple, flagged_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_reads_unchanged_lines_without_shuffle(spark, warehouse, many_partitions):
    source = make_source(
        spark,
        order_details=[(order_id, 1) for order_id in range(300)],
        order_headers=[(order_id, str(order_id)) for order_id in range(300)],
        customers=[
            (str(order_id), generate_incompressible_text(order_id, 1000))
            for order_id in range(300)
        ],
        order_changes=[
            make_change_row(1, "D", 1, 5),
            make_change_row(2, "U", 1, 6, "7"),
        ],
    )
    refresh_fact(source, publish(source, warehouse, [FACT]))
    with traffic(spark) as metrics:
        actual = to_sorted_rows(StoredFact(warehouse).read().select(FACT.columns))
    assert actual == to_sorted_rows(
        model.fact(model.with_order_changes_applied(source))
    )
    assert metrics["shuffled_bytes"] < 30_000

"""Tests for identifying late order lines when their order IDs cannot be broadcast."""

import pytest

from salesmart.operators import keys
from salesmart.operators.columns import union_by_name
from salesmart.streaming.late_lines import LateOrderLines
from tests.handmade import make_change_row, make_source
from tests.traffic import generate_incompressible_text, traffic


@pytest.mark.parametrize("most_keys", [keys.MOST_KEYS_BROADCAST, 10])
def test_assigns_status_without_shuffling_known_lines(
    spark, warehouse, tmp_path, many_partitions, monkeypatch, most_keys
):
    monkeypatch.setattr(keys, "MOST_KEYS_BROADCAST", most_keys)
    source = make_source(
        spark,
        order_details=[(order_id, 1) for order_id in [*range(302), None]],
        order_headers=[(order_id, str(order_id)) for order_id in [*range(300), 5]],
        customers=[
            (str(order_id), generate_incompressible_text(order_id, 1000))
            for order_id in range(300)
        ],
        order_changes=[make_change_row(1, "I", 1, 300, "7")],
    )
    job = LateOrderLines(spark, source, tmp_path, warehouse)
    job.process(union_by_name([source["order_details"], source["order_changes"]]), 0)
    with traffic(spark) as metrics:
        actual = job.read().collect()
    expected = dict.fromkeys(range(300), "known") | {
        300: "arrived",
        301: "held",
        None: "held",
    }
    assert (
        len(actual) == len(expected)
        and {row.orderid: row.status for row in actual} == expected
    )
    assert metrics["shuffled_bytes"] < 30_000

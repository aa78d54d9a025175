"""Tests that compare distributed operators with brute-force results on data spread over many partitions."""

import random

import pyarrow as pa
import pytest

from salesmart.operators.changes import apply_changes, split_by_arrival_time
from salesmart.operators.columns import lowercase_columns, rename_positional
from salesmart.operators.components import connected_components
from tests.compare import to_sorted_rows
from tests.handmade import make_change_row, make_source_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_df(spark, column_names, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names.split(), row)) for row in rows])
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed toward key 0, with long runs of null values."""
    rng = random.Random(7)
    keys = rng.choices(range(5), weights=[12, 1, 1, 1, 1], k=400)
    values = [
        rng.randrange(9) if time // 120 != 1 and time % 3 else None
        for time in range(400)
    ]
    return make_df(spark, "key time value", zip(keys, range(400), values))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    chain_nodes = rng.sample(range(300), 300)
    star_edges = [(1500, leaf) for leaf in range(1000, 1500)]
    cycle_edges = [(2000, 2001), (2001, 2002), (2002, 2000), (2002, 2000)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *cycle_edges,
        (3000, 3000),
    ]
    non_root_nodes = [*range(1, 300), *range(1001, 1501), 2001, 2002]
    assert to_sorted_rows(connected_components(make_df(spark, "a b", edges))) == [
        (n, n // 1000 * 1000) for n in non_root_nodes
    ]


def test_applies_latest_change_regardless_of_arrival_order(spark):
    headers_df = make_source_df(
        spark, "order_headers", [(1, "kept"), (2, "old", 7), (3, "gone")]
    )
    changes = [
        make_change_row(1, "U", 9, 2, "newest"),
        make_change_row(2, "U", 3, 2, "late and older"),
        make_change_row(3, "U", 4, 3, "loses the tie"),
        make_change_row(4, "D", 4, 3),
        make_change_row(5, "D", 1, 4),
        *[make_change_row(6, "U", 1, 5, "unknown before")] * 2,
    ]
    merged_df = apply_changes(
        headers_df, make_source_df(spark, "order_changes", changes), "order_id"
    )
    assert [row[:3] for row in to_sorted_rows(merged_df)] == [
        (1, "kept", None),
        (2, "newest", None),
        (5, "unknown before", None),
    ]


def test_arrival_batches_contain_each_change_exactly_once(spark):
    changes_df = make_source_df(
        spark,
        "order_changes",
        [make_change_row(day, "U", day, 1) for day in range(1, 11)],
    )
    batches = [
        [row[0] for row in to_sorted_rows(batch_df)]
        for batch_df in split_by_arrival_time(changes_df, 3)
    ]
    assert batches == [[1, 2, 3], [4, 5, 6], [7, 8, 9, 10]]
    assert split_by_arrival_time(changes_df.limit(0), 3) == []


def test_renames_columns_with_dots_and_mixed_case(spark):
    df = make_df(spark, "City.1 OrderID", [("a", 1)])
    assert lowercase_columns(df).columns == ["city.1", "orderid"]
    assert rename_positional(df, ["x", "y"]).first().asDict() == {"x": "a", "y": 1}
    with pytest.raises(ValueError, match="expected 1 columns"):
        rename_positional(df, ["x"])

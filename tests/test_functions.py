"""Test column expressions against plain Python reference results."""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import add_elapsed_time
from salesmart.functions.parsing import split_csv_record, csv_value, parse, try_parse
from salesmart.functions.revenue import discount_amount, gross_revenue, net_revenue
from salesmart.schemas import COUNT, DATE, ID, PRICE
from tests.awkward import EDGE_CASE_TEXTS
from tests.handmade import make_source_df


def evaluate(spark, expression, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def test_amounts_are_exact_at_type_limits(spark):
    line_df = make_source_df(
        spark, "order_details", [(1, 1, "9999999999.99", -(2**31), "-9.99")]
    )
    price = F.col("unit_price")
    quantity = F.col("quantity")
    rate = F.col("discount")
    amounts_df = line_df.select(
        gross_revenue(price, quantity),
        discount_amount(price, quantity, rate),
        net_revenue(price, quantity, rate),
    )
    gross = Decimal("9999999999.99") * -(2**31)
    assert tuple(amounts_df.first()) == (
        gross,
        gross * Decimal("-9.99"),
        gross * Decimal("10.99"),
    )


@pytest.mark.parametrize(
    "kind, accepted, rejected",
    [
        (
            COUNT,
            {"12": 12, "12.0": 12, "-007": -7, "-0": 0},
            ["12.5", "12.", "+1", " 1", "1\n", "1e3", "2147483648"],
        ),
        (
            ID,
            {"9223372036854775807.00": 2**63 - 1, "0" * 60 + "1": 1},
            ["9223372036854775808", "١", "-"],
        ),
        (
            PRICE,
            {
                "1.500": Decimal("1.5"),
                "100": Decimal(100),
                "0.05": Decimal("0.05"),
                "0" * 60 + "1.1": Decimal("1.1"),
            },
            ["1.005", ".5", "5.", "1,000", "10000000000", "NaN"],
        ),
        (
            DATE,
            {"1996-02-29": date(1996, 2, 29), "1994-07-02 23:59:59": date(1994, 7, 2)},
            [
                "1995-02-29",
                "1994-7-2",
                "1994-07",
                "1994-07-02T00:00:00",
                "1994-07-02 24:00:00",
                "0000-01-01",
            ],
        ),
    ],
)
def test_try_parse_accepts_only_well_formed_representable_values(
    spark, kind, accepted, rejected
):
    parsed = evaluate(spark, lambda text: try_parse(text, kind), [*accepted, *rejected])
    assert parsed == [*accepted.values(), *[None] * len(rejected)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_raises_on_malformed_text_regardless_of_ansi_mode(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert evaluate(
        spark, lambda text: parse(text, COUNT, "days"), ["3", "4.0", None]
    ) == [3, 4, None]
    with pytest.raises(Exception, match="days is not a valid int: 4.5"):
        evaluate(spark, lambda text: parse(text, COUNT, "days"), ["4.5"])


def test_csv_records_round_trip(spark):
    rng = random.Random(1)
    rows = [rng.choices([*EDGE_CASE_TEXTS, '"' * 20000], k=4) for _ in range(200)]
    records = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    values = evaluate(
        spark,
        lambda record: F.transform(split_csv_record(record, 4), csv_value),
        records,
    )
    assert values == [[value or None for value in row] for row in rows]


def test_split_csv_record_returns_null_for_malformed_records(spark):
    # Synthetic, deliberately malformed records.
    records = ["a", "a,b,c", 'a,"b', 'a,b"', 'a,"b"c', 'a, "b"', "", None]
    assert evaluate(spark, lambda record: split_csv_record(record, 2), records) == [
        None
    ] * len(records)


def test_elapsed_time_ignores_daylight_saving(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    before_dst_transition = 909000000

    def add_ten_days(seconds):
        return F.unix_seconds(
            add_elapsed_time(F.timestamp_seconds(seconds), timedelta(days=10))
        )

    assert evaluate(spark, add_ten_days, [before_dst_transition]) == [
        before_dst_transition + 864000
    ]

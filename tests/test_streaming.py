"""Tests for streaming jobs that restart between input files and replay their last micro-batch."""

import csv
import os

import pyarrow.parquet as pq
import pytest

from salesmart.plans.incremental.summaries import StockSummary
from salesmart.plans.migration.publish import publish
from salesmart.schemas import ANALYSIS_VIEW, FACT, PRODUCT_DIM
from salesmart.session import SKEW_SETTINGS
from salesmart.sources.tables import ParquetSource
from salesmart.streaming import sql
from salesmart.streaming.alerts import ShippingAlerts
from salesmart.streaming.late_lines import LateOrderLines
from salesmart.streaming.lines import CategoryPerformance, FactAppend, StagingIngest
from salesmart.streaming.live import LiveKpis, LiveStock
from salesmart.streaming.orders import HourlyIntake, OrderState
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.handmade import make_arrow_table, make_change_row, make_source

LINE = (1, 1, "10.00", 2, "0.50")
UNSHIPPED = ("A", None, "1998-07-01")
SHIPPED = (*UNSHIPPED, "1998-07-05")


@pytest.fixture
def source(spark):
    return make_source(
        spark,
        order_headers=[(1, *UNSHIPPED)],
        order_details=[LINE, LINE, (2, 1, "1.00", 1, "0.00")],
        products=[(1, "Salt", None, 1, None, 5, 1), (2, "Tea", None, 2, None, 0)],
        categories=[(1, "Pantry"), (2, "Drinks")],
    )


def delete_last_batch_commit(state_dir):
    """Delete the last checkpoint commit to simulate a crash after the sink write, forcing a batch replay."""
    commits_dir = state_dir / "progress" / "commits"
    last_batch_id = max((path.name for path in commits_dir.glob("[0-9]*")), key=int)
    for path in (commits_dir / last_batch_id, commits_dir / f".{last_batch_id}.crc"):
        path.unlink(missing_ok=True)


@pytest.fixture
def landing(tmp_path):
    for feed in ("order_details", "order_changes", "product_changes"):
        (tmp_path / "landing" / feed).mkdir(parents=True)
    return tmp_path / "landing"


@pytest.fixture
def resume(spark, warehouse, landing, tmp_path):
    """Provide a function that runs a new job instance on landed files, one per batch, and returns its result."""
    state_dir = tmp_path / "state"

    def run_job(job_type, static_tables):
        if state_dir.exists():
            delete_last_batch_commit(state_dir)
        job = job_type(
            spark,
            static_tables,
            state_dir,
            *[warehouse] * issubclass(job_type, FactAppend),
        )
        return job.catch_up(
            job.watch(
                str(landing if job_type is LateOrderLines else landing / job_type.feed),
                1,
            )
        )

    return run_job


@pytest.fixture
def deliver(source, landing, resume):
    """Provide a function that writes one Parquet file to the landing folder and resumes the job."""

    def write_and_resume(job_type, *rows, feed=None):
        feed_dir = landing / (feed or job_type.feed)
        pq.write_table(
            make_arrow_table(feed_dir.name, rows),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
        return resume(job_type, source)

    return write_and_resume


@pytest.mark.parametrize(
    "job_type, statement",
    [
        (FactAppend, sql.APPENDED_FACT),
        (LateOrderLines, sql.APPENDED_AND_HELD_LINES),
        (CategoryPerformance, sql.CATEGORY_PERFORMANCE),
        (OrderState, sql.ORDER_STATES),
        (HourlyIntake, sql.HOURLY_INTAKE),
        (ShippingAlerts, sql.SHIPPING_STATUS),
        (LiveKpis, sql.CURRENT_KPIS),
        (LiveStock, sql.CURRENT_STOCK),
    ],
    ids=lambda param: getattr(param, "__name__", ""),
)
def test_streaming_result_matches_batch_sql(
    spark, mixed_dir, landing, resume, job_type, statement
):
    for feed_dir in landing.iterdir():
        sort_columns = (
            ["product_id"]
            if feed_dir.name == "order_details"
            else ["received_at", "change_id"]
        )
        table = pq.read_table(f"{mixed_dir}/{feed_dir.name}.parquet").sort_by(
            [(name, "ascending") for name in sort_columns]
        )
        for mtime, chunk in enumerate(
            [table[: len(table) // 2], table[len(table) // 2 :]], start=1
        ):
            pq.write_table(chunk, feed_dir / f"{mtime}.parquet")
            os.utime(feed_dir / f"{mtime}.parquet", (mtime, mtime))
    assert_matches_sql(
        resume(job_type, ParquetSource(spark, mixed_dir)), statement, mixed_dir
    )


def test_appended_lines_appear_in_analysis_view_exactly_once(
    deliver, source, warehouse
):
    publish(source, warehouse, [PRODUCT_DIM])
    assert deliver(FactAppend, LINE, (9, 1)).count() == 1
    assert deliver(FactAppend, LINE, LINE).count() == 3
    assert (
        to_sorted_rows(
            warehouse.read(ANALYSIS_VIEW).select("productname", "ordermonth")
        )
        == [("Salt", 199807)] * 3
    )


def test_order_arrival_alone_appends_buffered_lines_exactly_once(deliver):
    def deliver_and_get_statuses(*rows, feed=None):
        return to_sorted_rows(
            deliver(LateOrderLines, *rows, feed=feed).select(
                "orderid", "daystoship", "status"
            )
        )

    assert deliver_and_get_statuses(LINE, (2, 1), (2, 1)) == [
        (1, None, "known"),
        *[(2, None, "held")] * 2,
    ]
    changes = [
        make_change_row(1, "D", 1, 2),
        make_change_row(2, "U", 2, 2, *SHIPPED),
        make_change_row(3, "I", 3, 2),
        make_change_row(4, "D", 3, 1),
    ]
    assert deliver_and_get_statuses(*changes, feed="order_changes") == [
        (1, None, "known"),
        *[(2, 4, "arrived")] * 2,
    ]
    assert deliver_and_get_statuses((2, 2), (3, 1)) == [
        (1, None, "known"),
        *[(2, 4, "arrived")] * 3,
        (3, None, "held"),
    ]


def test_order_is_counted_once_across_batches(deliver):
    assert to_sorted_rows(deliver(CategoryPerformance, LINE)) == [
        ("Pantry", 1, 2, 20.0, 10.0, 10.0)
    ]
    assert to_sorted_rows(deliver(CategoryPerformance, LINE, (1, 2))) == [
        ("Drinks", 1, 0, 0.0, 0.0, 0.0),
        ("Pantry", 1, 4, 40.0, 20.0, 20.0),
    ]


def test_order_state_counts_late_change_without_overwriting_newer_state(deliver):
    delete_event = make_change_row(1, "D", 9, 1)
    deliver(OrderState, delete_event)
    state_df = deliver(
        OrderState, delete_event, make_change_row(2, "U", 3, 1, *SHIPPED, delay_days=8)
    )
    assert to_sorted_rows(
        state_df.select("last_change_id", "deleted", "customer_id", "changes")
    ) == [(1, True, None, 2)]


def test_late_insert_updates_its_event_time_window(deliver):
    insert_event = make_change_row(1, "I", 1, 1, *UNSHIPPED)
    deliver(HourlyIntake, insert_event, make_change_row(2, "I", 25, 7))
    hourly_df = deliver(
        HourlyIntake, insert_event, make_change_row(3, "I", 1, 2, delay_days=28)
    )
    assert [
        (window_start.day, *metrics)
        for window_start, *metrics in to_sorted_rows(hourly_df)
    ] == [(1, 2, 1, 21.0), (25, 1, 0, 0.0)]


def test_shipping_status_reflects_event_time_and_late_inserts(deliver):
    def deliver_and_get_statuses(*changes):
        return {
            row[0]: row[-1] for row in to_sorted_rows(deliver(ShippingAlerts, *changes))
        }

    first_batch = [
        make_change_row(1, "U", 3, 1, *SHIPPED),
        make_change_row(2, "I", 5, 1),
        make_change_row(3, "I", 5, 2),
        make_change_row(4, "D", 6, 3),
    ]
    assert deliver_and_get_statuses(*first_batch) == {1: "waiting", 2: "waiting"}
    assert deliver_and_get_statuses(
        make_change_row(5, "U", 16, 9), make_change_row(6, "I", 2, 3)
    ) == {1: "overdue", 2: "overdue", 3: "cancelled"}
    last_batch = [
        make_change_row(7, "I", 1, 1),
        make_change_row(8, "U", 17, 2, *SHIPPED),
    ]
    assert deliver_and_get_statuses(*last_batch) == {
        1: "on_time",
        2: "late",
        3: "cancelled",
    }


def test_kpis_retract_replaced_and_deleted_orders(deliver):
    assert to_sorted_rows(
        deliver(
            LiveKpis,
            make_change_row(1, "U", 5, 1, *SHIPPED),
            make_change_row(2, "I", 5, 2),
        )
    ) == [(2, 5, 41, 20, 21, 4)]
    assert to_sorted_rows(
        deliver(LiveKpis, make_change_row(3, "D", 6, 1), make_change_row(4, "D", 6, 2))
    ) == [(0, 0, 0, 0, 0, None)]


def test_batches_are_merged_with_adaptive_skew_handling(deliver, monkeypatch):
    captured_confs = []
    monkeypatch.setattr(
        StockSummary,
        "merge",
        lambda _, batch_df: captured_confs.append(batch_df.sparkSession.conf),
    )
    deliver(LiveStock, make_change_row(1, "D", 1, 1))
    assert [
        {key: conf.get(key) for key in SKEW_SETTINGS} for conf in captured_confs
    ] == [SKEW_SETTINGS]


def test_product_is_counted_only_in_latest_category(deliver):
    category_update = make_change_row(1, "U", 9, 2, "Tea", None, 1, None, -3)
    assert to_sorted_rows(deliver(LiveStock, category_update)) == [
        ("Pantry", 2, 2, 1, 1)
    ]
    assert to_sorted_rows(
        deliver(
            LiveStock,
            category_update,
            make_change_row(2, "D", 1, 2),
            make_change_row(3, "D", 9, 1),
        )
    ) == [("Pantry", 1, -3, 0, 1)]


def test_each_staged_file_is_loaded_once(landing, resume):
    for order_id, line_ending in [(1, "\n"), (2, "\r\n")]:
        with (landing / "order_details" / f"{order_id}.csv").open(
            "w", newline=""
        ) as file:
            record = {
                "orderid": order_id,
                "country": 'two\n"lines"',
                "daystoship": "12.0",
            }
            csv.writer(file, lineterminator=line_ending).writerows(
                [FACT.headers, map(record.get, FACT.columns)]
            )
        loaded_df = resume(StagingIngest, {})
    assert to_sorted_rows(loaded_df.select(*record)) == [
        (1, 'two\n"lines"', 12),
        (2, 'two\n"lines"', 12),
    ]


@pytest.mark.parametrize("job_type", [FactAppend, OrderState, ShippingAlerts])
def test_job_without_input_returns_empty_result(spark, source, resume, job_type):
    assert resume(job_type, source).count() == 0
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

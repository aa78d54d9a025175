"""End-to-end CLI tests, from argument parsing to printed or saved output."""

import pyarrow.parquet as pq
import pytest

from salesmart.cli import main
from tests.handmade import make_arrow_table, make_change_row, write_source


@pytest.fixture
def source(spark, tmp_path):
    return write_source(
        tmp_path,
        order_details=[(1, 1, "600.00", 2, "0.00"), (2, 1, "1.00", 1, "0.00")],
        order_headers=[(1, None, 1, "1997-01-01")],
        employees=[(1, "Ash", "Kim", "Seller")],
        order_changes=[make_change_row(1, "I", 1, 2, None, 1, "1997-02-01")],
    )


@pytest.fixture
def printed(capsys):
    def run_cli(command):
        assert main(command.split()) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_run_prints_or_saves_report(spark, source, tmp_path, printed):
    assert "|1.2K|" in printed(f"run kpi_cards --source {source}")
    printed(f"run kpi_cards --source {source} --output {tmp_path}/cards")
    assert spark.read.parquet(f"{tmp_path}/cards").first().netrevenue == 1200


def test_warehouse_and_dashboard_commands_end_to_end(source, tmp_path, printed):
    warehouse_args = (
        f"--namespace from_the_command_line --location {tmp_path}/warehouse"
    )
    assert "|fact_rows|1.0|1.0|true|" in printed(
        f"refresh --source {source} --staging {tmp_path}/staging {warehouse_args}"
    )
    assert "|top|1|Kim|1|" in printed(
        f"page employee {warehouse_args} --title All --start 1999-01-01"
    )
    printed(f"apply-changes --source {source} {warehouse_args}")
    assert "|orders|2.0|2.0|0.0|true|" in printed(
        f"verify {warehouse_args} --expect orders=2"
    )
    assert "|Kim|1.0|1|" in printed(
        f"chart per_order {warehouse_args} --title Seller --start 1997-02-01 --end 1997-03-01"
    )
    printed(f"catch-up --source {source} {warehouse_args} --cut-off 1998-08-01")
    assert "|199702|1|1|" in printed(f"compact {warehouse_args}")
    printed(
        f"backfill --source {source} {warehouse_args} --start 1997-02-01 --end 1997-02-28"
    )
    assert "|date|2|1997-01-01|" in printed(f"sidebar {warehouse_args}")
    assert "|Seller|1997-01|1|2|1200.0|" in printed(
        f"build slicer-cube --source {source} {warehouse_args}"
    )


def test_merge_and_stream_commands_process_change_feed(
    spark, source, tmp_path, printed
):
    spark.read.parquet(f"{source}/order_changes.parquet").write.parquet(
        f"{tmp_path}/feed"
    )
    merge_output = printed(
        f"merge orders --source {source} --state {tmp_path}/orders --changes {tmp_path}/feed"
    )
    assert "|2|NULL|1|1997-02-01|" in merge_output
    assert "|waiting|" in printed(
        f"stream shipping-alerts --landing {tmp_path}/feed --state {tmp_path}/alerts"
    )


def test_preflight_fails_on_missing_column(source, printed, capsys):
    assert "|ok|" in printed(f"preflight --source {source}")
    pq.write_table(
        make_arrow_table("shippers", []).drop_columns("company_name"),
        f"{source}/shippers.parquet",
    )
    assert main(["preflight", "--source", source]) == 1
    assert "shippers.company_name: missing_column" in capsys.readouterr().err


def test_missing_source_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert (
        main(
            [
                "extract",
                "--source",
                str(tmp_path),
                "--staging",
                str(tmp_path / "staging"),
            ]
        )
        == 1
    )
    assert "order_details is missing" in capsys.readouterr().err
    assert (
        main(
            [
                "stream",
                "kpis",
                "--landing",
                str(tmp_path),
                "--state",
                str(tmp_path / "state"),
            ]
        )
        == 1
    )
    assert "name its folder with --source" in capsys.readouterr().err

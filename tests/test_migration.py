"""Tests for error handling in the extract, load and full refresh."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart import model
from salesmart.plans.migration.archive import (
    ARCHIVE_QUARANTINE,
    add_archive_to_fact,
    load_archive,
)
from salesmart.plans.migration.publish import publish
from salesmart.plans.quality.preflight import preflight
from salesmart.plans.quality.validated_load import (
    load_validated,
    read_validation_outcomes,
)
from salesmart.plans.quality.verify import diff_facts
from salesmart.schemas import ANALYSIS_VIEW, FACT, PRODUCT_DIM
from salesmart.sources.tables import ParquetSource, SourceError, replacing
from tests.awkward import EDGE_CASE_ROWS
from tests.compare import to_sorted_rows
from tests.handmade import make_arrow_table, make_source, make_source_df, write_source


@pytest.fixture
def source(spark):
    return make_source(
        spark,
        order_details=[
            (1, 1, "1000.00", 2, "0.25"),
            (1, 1, "1000.00", 2, "0.25"),
            (9, 1, "1.00", 1, "0.00"),
        ],
        order_headers=[(1, None, None, "1997-01-01", "1997-01-13")],
        products=[(1, "Salt", None, 1), (2, "Uncategorized")],
        categories=[(1, "NA")],
        suppliers=[(1,), (2,), (3,)],
    )


def test_preflight_detects_schema_drift_and_counts_lossy_casts(spark, tmp_path):
    write_source(tmp_path)
    pq.write_table(pa.table({"note": ["a ninth table"]}), tmp_path / "notes.parquet")
    drifted_columns = {
        "order_id": ["7", "x", None],
        "quantity": [1, 2**40, None],
        "discount": [0.25, 0.125, 10.0],
    }
    pq.write_table(
        pa.table({**drifted_columns, "unit_price": [1, 2, 3], "a.b": [1, 1, 1]}),
        tmp_path / "order_details.parquet",
    )
    databases_before = spark.catalog.listDatabases()
    report_df = preflight(spark, ParquetSource(spark, tmp_path).base_tables())
    assert [
        row[1:]
        for row in to_sorted_rows(
            report_df.filter("table_name IN ('notes', 'order_details')")
        )
    ] == [
        ("note", "extra_table", None, "string", 1, None, False),
        ("a.b", "extra_column", None, "bigint", 3, None, False),
        ("discount", "type_differs", "decimal(3,2)", "double", 3, 2, True),
        ("order_id", "type_differs", "bigint", "string", 3, 1, True),
        ("product_id", "missing_column", "bigint", None, 3, None, True),
        ("quantity", "type_differs", "int", "bigint", 3, 1, True),
        ("unit_price", "type_differs", "decimal(12,2)", "bigint", 3, 0, False),
    ]
    assert spark.catalog.listDatabases() == databases_before


def test_missing_table_or_column_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="order_details is missing"):
        ParquetSource(spark, tmp_path).checked()
    write_source(tmp_path)
    pq.write_table(
        make_arrow_table("customers", []).drop_columns("city"),
        tmp_path / "customers.parquet",
    )
    with pytest.raises(SourceError, match="customers lacks city"):
        ParquetSource(spark, tmp_path).checked()
    with pytest.raises(SourceError, match="customers lacks city"):
        model.fact(ParquetSource(spark, tmp_path, strict=True))


def test_fact_diff_reports_row_level_differences(source):
    fact_df = model.fact(source)
    assert diff_facts(fact_df, fact_df).count() == 0
    assert to_sorted_rows(diff_facts(fact_df, fact_df.limit(1))) == [
        (1, 1, "changed", 2, 1, "")
    ]
    modified_df = fact_df.withColumns(
        {"city": F.lit("Ayr"), "daystoship": F.lit(None).cast("int")}
    )
    assert to_sorted_rows(diff_facts(fact_df, modified_df)) == [
        (1, 1, "changed", 2, 2, "city,daystoship")
    ]


def test_validated_load_overwrites_accepted_and_rejected_rows(source, warehouse):
    load_validated(source, warehouse)
    load_validated(source, warehouse)
    assert [row[-1] for row in to_sorted_rows(read_validation_outcomes(warehouse))] == [
        "accepted",
        "accepted",
        "no_order",
    ]


def test_rejected_archive_records_are_quarantined_with_reason(spark, warehouse):
    loaded_df = load_archive(
        make_source(spark, archive_records=EDGE_CASE_ROWS["archive_records"]), warehouse
    )
    assert [row[0] for row in to_sorted_rows(loaded_df)] == [1, 7, 2**63 - 1]
    quarantine_df = warehouse.read(ARCHIVE_QUARANTINE)
    assert quarantine_df.columns == [
        "record_id",
        "file_name",
        "record_no",
        "csv_text",
        "reason",
    ]
    reasons = [row.reason for row in quarantine_df.orderBy("record_no").collect()]
    assert (
        reasons
        == ["bad_number"] * 6 + ["missing_id"] + ["bad_date"] * 2 + ["bad_shape"] * 4
    )


def test_archive_append_is_idempotent_across_reruns_and_crash(
    spark, source, warehouse, monkeypatch
):
    records_df = make_source_df(
        spark, "archive_records", EDGE_CASE_ROWS["archive_records"]
    )
    files_before = set(publish(source, warehouse, [FACT]).read(FACT.name).inputFiles())
    original_append = warehouse.append_once

    def append_then_crash(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "append_once", append_then_crash)
        add_archive_to_fact(
            {"archive_records": records_df.filter("record_no <= 2")}, warehouse
        )
    for _ in range(2):
        fact_df = add_archive_to_fact({"archive_records": records_df}, warehouse)
    assert [row[0] for row in to_sorted_rows(fact_df)] == [1, 1, 1, 7, 2**63 - 1]
    assert files_before < set(fact_df.inputFiles())

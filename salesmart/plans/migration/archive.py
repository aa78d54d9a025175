"""Validate, profile and load historical order lines that exist only as raw CSV records.

Each record contains the first 18 fact columns, by position; the first record of each file is its header. Records
are parsed independently of their file, so one large file scales as well as many small ones.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType

from salesmart.functions.dates import days_to_ship
from salesmart.functions.parsing import (
    split_csv_record,
    csv_value,
    is_decimal,
    is_integer,
    try_parse,
)
from salesmart.model import with_amounts
from salesmart.operators.columns import empty_table
from salesmart.plans.migration.publish import publish_to_scratch
from salesmart.schemas import DATE, FACT
from salesmart.sources.scratch import ScratchTable
from salesmart.sources.stored_fact import StoredFact
from salesmart.sources.tables import ParquetSource, Source
from salesmart.sources.warehouse import Warehouse

ARCHIVE_FACT = "archive_fact"
ARCHIVE_QUARANTINE = "archive_quarantine"
ARCHIVE_LEDGER = "archive_ledger"

# Rejection reasons, in the order they are checked.
REJECT_REASONS = ("bad_shape", "missing_id", "bad_number", "bad_date")

_FIELDS = FACT.schema.fields[:18]
_HEADER_RECORD = 1
_COMPLETED_RUNS_PROPERTY = "salesmart.archive_runs"


def _values(record: Column) -> Column:
    return F.transform(split_csv_record(record, len(_FIELDS)), csv_value)


def parse_records(records: DataFrame) -> DataFrame:
    """Add the typed fields and a ``reason`` column with the first validation failure, or null for valid records."""
    raw_values = {
        field.name: F.col("_values")[index] for index, field in enumerate(_FIELDS)
    }
    split_df = records.withColumn("_values", _values(F.col("csv_text")))
    typed_df = split_df.withColumns(
        {
            field.name: try_parse(raw_values[field.name], field.dataType)
            for field in _FIELDS
        }
    )

    def has_parse_error(type_class: type[DataType]) -> Column:
        names = [
            field.name for field in _FIELDS if isinstance(field.dataType, type_class)
        ]
        return reduce(
            or_, (raw_values[name].isNotNull() & F.col(name).isNull() for name in names)
        )

    reason = (
        F.when(F.col("_values").isNull(), "bad_shape")
        .when(
            raw_values["orderid"].isNull() | raw_values["productid"].isNull(),
            "missing_id",
        )
        .when(has_parse_error(NumericType), "bad_number")
        .when(has_parse_error(DateType), "bad_date")
    )
    return typed_df.withColumn("reason", reason).drop("_values")


def _get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    lines = with_amounts(parsed_df.filter(F.col("reason").isNull()))
    return lines.withColumn(
        "daystoship", days_to_ship(F.col("orderdate"), F.col("shippeddate"))
    )


def load_archive(source: Source, warehouse: Warehouse) -> DataFrame:
    """Write valid records with the fact schema, quarantine invalid ones, and return the loaded lines."""
    records = source["archive_records"]
    parsed_df = parse_records(
        records.filter(F.col("record_no") != _HEADER_RECORD)
    ).persist()
    try:
        rejected_df = parsed_df.filter(F.col("reason").isNotNull())
        warehouse.replace_table(
            ARCHIVE_QUARANTINE, rejected_df.select(*records.columns, "reason")
        )
        return warehouse.replace_table(
            ARCHIVE_FACT,
            _get_accepted_lines(parsed_df).select(*FACT.columns, "record_id"),
        )
    finally:
        parsed_df.unpersist()


def add_archive_to_fact(source: Source, warehouse: Warehouse) -> DataFrame:
    """Append valid records that have not been loaded yet and return the updated fact table.

    Distinct records can produce identical lines, so the fact table cannot identify what was loaded. Each run writes
    its new record ids to a ledger, appends those records under its run number, then saves that number as a fact table
    property. The next run resumes an interrupted one. A reloaded fact table has no run number, so loading restarts.
    """
    fact = StoredFact(warehouse)
    records = source["archive_records"].filter(F.col("record_no") != _HEADER_RECORD)
    completed_runs = warehouse.get_property(FACT.name, _COMPLETED_RUNS_PROPERTY)
    if completed_runs is None:
        warehouse.replace_table(
            ARCHIVE_LEDGER,
            empty_table(warehouse.spark, "record_id bigint, run int"),
            "run",
        )
        warehouse.set_property(FACT.name, _COMPLETED_RUNS_PROPERTY, "0")

    def read_ledger_entries(run: int) -> DataFrame:
        return warehouse.read(ARCHIVE_LEDGER).filter(F.col("run") == run)

    for run in count(int(completed_runs or 0) + 1):
        if read_ledger_entries(run).isEmpty():
            new_records = records.join(
                warehouse.read(ARCHIVE_LEDGER), "record_id", "left_anti"
            )
            warehouse.replace_partitions(
                ARCHIVE_LEDGER,
                new_records.select("record_id", F.lit(run).alias("run")),
                "run",
                [run],
            )
        if read_ledger_entries(run).isEmpty():
            return fact.read().select(FACT.columns)
        batch = parse_records(
            records.join(read_ledger_entries(run), "record_id", "left_semi")
        )
        with ScratchTable(
            batch.select(*(field.name for field in _FIELDS), "reason"), "archive"
        ) as parsed_df:
            fact.append(_get_accepted_lines(parsed_df), f"archive_{run}")
        warehouse.set_property(FACT.name, _COMPLETED_RUNS_PROPERTY, str(run))


def check_files(records: DataFrame) -> DataFrame:
    """Return one row per file with counts by outcome, the first invalid record, and whether all records are valid."""
    is_data = F.col("record_no") != _HEADER_RECORD
    outcome = F.col("outcome")
    validated_df = parse_records(records).withColumn(
        "outcome", F.when(is_data, F.nvl("reason", F.lit("accepted")))
    )
    file_stats = validated_df.groupBy("file_name").agg(
        F.count(outcome).alias("records"),
        *(
            F.count_if(outcome == name).alias(name)
            for name in ("accepted", *REJECT_REASONS)
        ),
        F.min(F.when(outcome != "accepted", F.col("record_no"))).alias(
            "first_bad_record"
        ),
    )
    return file_stats.withColumn("loadable", F.col("first_bad_record").isNull())


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and field, to detect schema drift."""
    exploded_df = records.filter(F.col("record_no") != _HEADER_RECORD).select(
        "file_name",
        F.posexplode(split_csv_record(F.col("csv_text"), len(_FIELDS))).alias(
            "index", "field"
        ),
    )
    value = F.col("value")
    inferred_type = (
        F.when(F.count(value) == 0, "empty")
        .when(F.bool_and(is_integer(value)), "integer")
        .when(F.bool_and(is_decimal(value)), "decimal")
        .when(F.count(try_parse(value, DATE)) == F.count(value), "date")
        .otherwise("text")
    )
    values = exploded_df.select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        csv_value(F.col("field")).alias("value"),
    )
    return values.groupBy("file_name", "position").agg(
        inferred_type.alias("inferred_type"),
        F.count(value).alias("filled_values"),
        F.count_if(value.isNull()).alias("empty_values"),
        F.zeroifnull(F.max(F.length(value))).alias("max_length"),
    )


def run_archive_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the archived CSV records with the fact schema, quarantining invalid ones."""
    return load_archive(ParquetSource(spark, source_dir), Warehouse.in_scratch(spark))


def run_archive_into_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact table, backfill earlier months from valid archive records, and read it back."""
    return add_archive_to_fact(
        ParquetSource(spark, source_dir), publish_to_scratch(spark, source_dir, FACT)
    )


def run_archive_file_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each archived file's invalid records by rejection reason before loading."""
    return check_files(ParquetSource(spark, source_dir)["archive_records"])


def run_archive_type_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the column types of each archived file from all of its values."""
    return infer_types(ParquetSource(spark, source_dir)["archive_records"])

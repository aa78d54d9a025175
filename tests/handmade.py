"""Builders for small source tables. Dates, timestamps and decimals are passed as strings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.schemas import SOURCE_TABLES

_PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    DecimalType: Decimal,
    TimestampType: lambda text: datetime.fromisoformat(text).replace(
        tzinfo=timezone.utc
    ),
}


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema of source table ``name``. Omitted trailing values are null."""
    schema = SOURCE_TABLES[name]
    records = [
        {
            field.name: _PARSERS_BY_TYPE.get(type(field.dataType), lambda x: x)(value)
            for field, value in zip(schema, row)
            if value is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_source_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows`` with the schema of source table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), SOURCE_TABLES[name])


def make_source(spark: SparkSession, **tables: Sequence[tuple]) -> dict[str, DataFrame]:
    """Build a DataFrame for each source table from the given rows. Unspecified tables are empty."""
    return {
        name: make_source_df(spark, name, tables.get(name, []))
        for name in SOURCE_TABLES
    }


def write_source(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each source table as Parquet and return the directory. Unspecified tables are empty."""
    for name in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_change_row(
    change_id: int, operation: str, day: int, *values: object, delay_days: int = 0
) -> tuple:
    """Build a change feed row for a change made at noon on ``day`` of July 1998."""
    timestamps = (
        f"1998-07-{day_of_month:02d} 12:00:00"
        for day_of_month in (day, day + delay_days)
    )
    return (change_id, operation, *timestamps, *values)

"""Helpers for renaming columns, parsing column types and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from salesmart.functions.parsing import parse


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position, ignoring their current names."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}"
        )
    return df.toDF(*names)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, for databases that return uppercase identifiers."""
    return df.toDF(*(name.lower() for name in df.columns))


def parse_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse string columns into the types in ``schema``. Nulls are preserved; malformed values fail the job."""
    non_string_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {f.name: parse(F.col(f.name), f.dataType, f.name) for f in non_string_fields}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with ``schema``. The false filter lets Spark prune the scan, avoiding Python workers."""
    return spark.createDataFrame([], schema).filter(F.lit(False))

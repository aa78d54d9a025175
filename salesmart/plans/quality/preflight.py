"""Validate source tables against the declared schemas to catch potential data loss before a migration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from salesmart.functions.parsing import is_lossless_cast
from salesmart.operators.columns import union_by_name
from salesmart.schemas import ORDER_DATABASE


def preflight(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    schemas: Mapping[str, StructType] = ORDER_DATABASE,
) -> DataFrame:
    """Return one row per declared or actual column, with its ``status`` and its declared and actual types.

    ``lossy_values`` counts values that cannot be cast losslessly to the declared type. A row is ``blocking`` if there
    are any, or if its table or column is missing. Each table is scanned once, reading only columns whose types differ.
    """
    return union_by_name(
        _compare_schema(spark, name, schemas.get(name), tables.get(name))
        for name in sorted({*schemas, *tables})
    )


def _compare_schema(
    spark: SparkSession, table: str, schema: StructType | None, df: DataFrame | None
) -> DataFrame:
    declared_types = {field.name: field.dataType for field in schema or []}
    actual_types = (
        {} if df is None else {field.name: field.dataType for field in df.schema}
    )
    column_aliases = {name: f"c{index}" for index, name in enumerate(actual_types)}

    def check_column(name: str) -> Column:
        declared_type = declared_types.get(name)
        actual_type = actual_types.get(name)
        status_conditions = {
            "missing_table": df is None,
            "extra_table": schema is None,
            "missing_column": actual_type is None,
            "extra_column": declared_type is None,
            "type_differs": declared_type != actual_type,
            "ok": True,
        }
        status = next(
            candidate for candidate, applies in status_conditions.items() if applies
        )
        lossy_count = F.lit(0 if status == "ok" else None).cast("long")
        if status == "type_differs":
            lossy_count = F.count_if(
                ~is_lossless_cast(
                    F.col(column_aliases[name]), actual_type, declared_type
                )
            )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(status).alias("status"),
            _type_name(declared_type).alias("declared_type"),
            _type_name(actual_type).alias("found_type"),
            F.when(F.lit(df is not None), F.count("*")).alias("row_count"),
            lossy_count.alias("lossy_values"),
            (F.lit(actual_type is None) | (F.zeroifnull(lossy_count) > 0)).alias(
                "blocking"
            ),
        )

    input_df = spark.range(0) if df is None else df.toDF(*column_aliases.values())
    results = input_df.agg(
        F.array([check_column(name) for name in declared_types | actual_types]).alias(
            "columns"
        )
    )
    return results.select(F.lit(table).alias("table_name"), F.inline("columns"))


def _type_name(data_type: DataType | None) -> Column:
    return F.lit(None if data_type is None else data_type.simpleString()).cast("string")

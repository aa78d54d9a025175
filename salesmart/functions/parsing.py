"""Strict parsing of raw text.

Spark's casts trim, round and accept many formats, and whether they fail depends on the session's ANSI
mode. A load must not coerce values silently, so text is validated against a regex before it is cast. The patterns
use possessive quantifiers, so they match in linear time and cannot overflow the stack on long input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_PATTERN = r"-?[0-9]++"
_DATE_PATTERN = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def is_integer(text: Column) -> Column:
    """Check whether ``text`` is an optional minus sign followed by ASCII digits."""
    return text.rlike(rf"\A{_INTEGER_PATTERN}\z")


def is_decimal(text: Column) -> Column:
    """Check whether ``text`` is an integer followed by an optional fractional part."""
    return text.rlike(rf"\A{_INTEGER_PATTERN}(?:\.[0-9]++)?\z")


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid.

    A number must be a plain decimal that fits without rounding, so ``12.0`` is an integer and ``12.5`` is
    not. A date must be a valid ``yyyy-MM-dd``; a trailing time component is dropped.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        pattern = _DATE_PATTERN
    elif isinstance(data_type, IntegralType):
        pattern = rf"\A({_INTEGER_PATTERN})(?:\.0++)?\z"
    elif isinstance(data_type, DecimalType):
        pattern = rf"\A({_INTEGER_PATTERN}(?:\.(?=[0-9])[0-9]{{0,{data_type.scale}}}+)?+)0*+\z"
    else:
        raise TypeError(f"cannot parse text as {data_type.simpleString()}")
    return F.regexp_extract(text, pattern, 1).try_cast(data_type)


def parse(text: Column, data_type: DataType, label: str) -> Column:
    """Parse like :func:`try_parse`, but fail the job on malformed text with an error that includes ``label``.

    Nearly all values round-trip through a cast unchanged and skip the regex. The rest are validated inside a
    lambda: inlining the check for a dozen columns would make the generated method too large for the JVM to
    compile, making file reads three times slower.
    """

    def parse_or_raise(raw_value: Column) -> Column:
        error_message = F.concat(
            F.lit(f"{label} is not a valid {data_type.simpleString()}: "), raw_value
        )
        return F.coalesce(try_parse(raw_value, data_type), F.raise_error(error_message))

    value = text.try_cast(data_type)
    return F.when(value.cast("string").eqNullSafe(text), value).otherwise(
        F.transform(F.array(text), parse_or_raise)[0]
    )


def is_lossless_cast(
    values: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Check whether each value casts losslessly from ``source_type`` to ``target_type``. Nulls always pass."""
    type_families = [(NumericType,), (DateType, TimestampType, TimestampNTZType)]
    if source_type == target_type or isinstance(target_type, StringType):
        return F.lit(True)
    if isinstance(source_type, StringType):
        return values.isNull() | try_parse(values, target_type).isNotNull()
    if any(
        isinstance(source_type, family) and isinstance(target_type, family)
        for family in type_families
    ):
        return values.try_cast(target_type).try_cast(source_type).eqNullSafe(values)
    return values.isNull()


def split_csv_record(record: Column, num_fields: int) -> Column:
    """Split a CSV record, preserving quotes. Return null unless it has exactly ``num_fields`` well-formed fields.

    A field is well formed if it contains no double quotes, or is fully quoted with inner quotes doubled.
    ``from_csv`` is unsuitable because it repairs unclosed quotes instead of reporting them.
    """
    terminated = F.concat(record, F.lit(","))
    is_well_formed = terminated.rlike(
        rf"\A(?:(?:{_CSV_FIELD_PATTERN}),){{{num_fields}}}\z"
    )
    return F.when(
        is_well_formed,
        F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1),
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )

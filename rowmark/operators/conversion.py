"""Convert columns to numbers, timestamps, durations and other types.

All conversions share the same ``errors`` policy for non-missing values that cannot be converted:

* 'raise' fails the job when the value is evaluated, and includes it in the error message;
* 'coerce' replaces the value with null;
* 'ignore' leaves the entire column unchanged. Because the output type depends on the data, this
  eagerly scans the columns once.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from rowmark.errors import SchemaError, require_choice
from rowmark.functions import clock, durations, timestamps
from rowmark.functions.missing import notna, valid
from rowmark.functions.numbers import (
    DECIMAL,
    INTEGER,
    is_blank,
    matches,
    parse_exact,
    parse_number,
)
from rowmark.schema import Names, as_list, as_type, col, type_family, get_column_type

ISO_FORMAT = "ISO8601"
MIXED_FORMAT = "mixed"
_NUMERIC_FAMILIES = ("integer", "float", "decimal")


class Conversion(NamedTuple):
    """Expressions for a converted ``value`` (null if missing or invalid) and a ``failed`` flag."""

    value: Column
    failed: Column


def to_numeric(
    df: DataFrame,
    columns: Names,
    errors: str = "raise",
    dtype: DataType | str = "double",
) -> DataFrame:
    """Parse string columns as numbers. Columns that are already numeric are left unchanged.

    An integer or decimal ``dtype`` preserves full precision, and conversion fails for values that
    it cannot represent exactly.
    """
    names = [
        name
        for name in as_list(columns)
        if _get_type_family(df, name) not in _NUMERIC_FAMILIES
    ]
    conversions = {name: build_numeric_conversion(df, name, dtype) for name in names}
    return _apply_conversions(df, conversions, errors, "a number")


def astype(
    df: DataFrame, types: Mapping[str, DataType | str], errors: str = "raise"
) -> DataFrame:
    """Cast columns to the given types. Fractions truncate toward zero, and overflow never wraps.

    Missing values cannot be cast to an integer type. Numeric strings must be in a format that
    ``to_numeric`` accepts, and must be plain integer literals when casting to an integer type.
    """
    conversions = {
        name: build_cast_conversion(df, name, dtype) for name, dtype in types.items()
    }
    return _apply_conversions(df, conversions, errors, "the requested type")


def to_datetime(
    df: DataFrame,
    columns: Names,
    errors: str = "raise",
    dayfirst: bool = False,
    yearfirst: bool = False,
    utc: bool = False,
    format: str | None = None,
    exact: bool = True,
    unit: str = "ns",
    origin: clock.DatetimeLike = "1970-01-01",
) -> DataFrame:
    """Convert columns to timestamps: timezone-naive by default, or timezone-aware with ``utc``.

    Strings are parsed according to ``format``: a strftime pattern, 'ISO8601' (including timezone
    offsets), 'mixed' for any format supported by ``parse_mixed_iso``, or None for the common
    formats of ``parse_timestamp``. Numbers are treated as offsets from ``origin`` in ``unit``.
    """
    dtype = TimestampType() if utc else TimestampNTZType()

    def convert_column(name: str) -> Column:
        if _get_type_family(df, name) in _NUMERIC_FAMILIES:
            return clock.from_micros(
                timestamps.to_epoch_micros(col(name), unit, origin), dtype
            )
        if _get_type_family(df, name) != "string":
            return clock.from_micros(clock.to_micros(df, name), dtype)
        if format is None:
            naive_ts = timestamps.parse_timestamp(col(name), dayfirst, yearfirst)
            return (
                F.concat(naive_ts.cast("string"), F.lit("Z")).cast(dtype)
                if utc
                else naive_ts
            )
        if format == ISO_FORMAT:
            instant = timestamps.parse_iso_instant(col(name))
        elif format == MIXED_FORMAT:
            instant = timestamps.parse_mixed_iso(col(name))
        else:
            instant = timestamps.parse_formatted_instant(col(name), format, exact)
        return instant if utc else clock.from_micros(F.unix_micros(instant))

    def build_timestamp_conversion(name: str) -> Conversion:
        value = convert_column(name)
        if format == MIXED_FORMAT and _get_type_family(df, name) == "string":
            # ISO 8601 has no missing-value marker, so 'nan' counts as a parse failure here.
            return Conversion(
                value, value.isNull() & notna(df, name) & (F.trim(col(name)) != "")
            )
        return _build_conversion(df, name, value)

    return _apply_conversions(
        df,
        {name: build_timestamp_conversion(name) for name in as_list(columns)},
        errors,
        "a timestamp",
    )


def to_timedelta(
    df: DataFrame, columns: Names, unit: str = "ns", errors: str = "raise"
) -> DataFrame:
    """Convert columns to day-time intervals: strings via ``parse_duration``, numbers in ``unit``."""
    conversions = {}
    for name in as_list(columns):
        if _get_type_family(df, name) == "string":
            micros = durations.parse_duration(col(name))
        elif _get_type_family(df, name) in _NUMERIC_FAMILIES:
            micros = durations.scale_duration(col(name), unit)
        else:
            raise SchemaError(f"column {name!r} holds neither text nor numbers")
        conversions[name] = _build_conversion(
            df, name, clock.micros_to_interval(micros)
        )
    return _apply_conversions(df, conversions, errors, "a duration")


def build_numeric_conversion(
    df: DataFrame, name: str, dtype: DataType | str = "double"
) -> Conversion:
    """Build the expressions used by ``to_numeric``, so callers can inspect which values fail."""
    if _get_type_family(df, name) not in ("string", "boolean"):
        raise SchemaError(f"column {name!r} holds neither text nor booleans")
    dtype = as_type(dtype)
    require_choice("the family of dtype", type_family(dtype), _NUMERIC_FAMILIES)
    if _get_type_family(df, name) == "boolean":
        value = col(name)
    else:
        is_exact = type_family(dtype) != "float"
        value = parse_exact(col(name), dtype) if is_exact else parse_number(col(name))
    return _build_conversion(df, name, value.cast(dtype))


def build_cast_conversion(
    df: DataFrame, name: str, dtype: DataType | str
) -> Conversion:
    """Build the expressions used by ``astype``."""
    dtype = as_type(dtype)
    target_family = type_family(dtype)
    value = valid(df, name).try_cast(dtype)
    if _get_type_family(df, name) == "string" and target_family == "float":
        value = parse_number(col(name)).cast(dtype)
    elif _get_type_family(df, name) == "string" and target_family in _NUMERIC_FAMILIES:
        pattern = INTEGER if target_family == "integer" else DECIMAL
        value = F.when(matches(F.trim(col(name)), pattern), value)
    if target_family == "integer":
        return Conversion(value, value.isNull())
    return _build_conversion(df, name, value)


def _build_conversion(df: DataFrame, name: str, value: Column) -> Conversion:
    is_present = (
        ~is_blank(col(name))
        if _get_type_family(df, name) == "string"
        else notna(df, name)
    )
    return Conversion(value, value.isNull() & is_present)


def _apply_conversions(
    df: DataFrame, conversions: Mapping[str, Conversion], errors: str, target_desc: str
) -> DataFrame:
    require_choice("errors", errors, ["raise", "coerce", "ignore"])
    values = {name: conversion.value for name, conversion in conversions.items()}
    if errors == "raise":
        for name, (value, failed) in conversions.items():
            raw_value = F.coalesce(col(name).cast("string"), F.lit("a missing value"))
            message = F.concat(
                F.lit(f"cannot convert column {name!r} to {target_desc}: "), raw_value
            )
            values[name] = F.when(failed, F.raise_error(message)).otherwise(value)
    if errors == "ignore" and conversions:
        failures = df.agg(
            *(F.bool_or(failed) for _, failed in conversions.values())
        ).first()
        values = {
            name: values[name]
            for name, failed in zip(conversions, failures)
            if not failed
        }
    return df.withColumns(values)


def _get_type_family(df: DataFrame, name: str) -> str:
    return type_family(get_column_type(df, name))

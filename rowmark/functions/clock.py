"""Conversions to and from integer epoch microseconds, independent of the session time zone.

Several Spark date functions convert TIMESTAMP_NTZ values through the session time zone, which
shifts times that fall in a daylight saving time (DST) gap. This module avoids those functions.
"""

import math
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from rowmark.errors import SchemaError
from rowmark.schema import quote_identifier, get_column_type

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Microseconds per fixed-length time unit.
UNIT_MICROS = {
    "us": 1,
    "ms": 1000,
    "s": MICROS_PER_SECOND,
    "min": MICROS_PER_MINUTE,
    "h": MICROS_PER_HOUR,
    "D": MICROS_PER_DAY,
}

_EPOCH = datetime(1970, 1, 1)
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

DatetimeLike = datetime | date | str


def as_datetime(value: DatetimeLike) -> datetime:
    """Convert a datetime, date or ISO string (e.g. '2018-03-10' or '20180310') to a datetime."""
    if isinstance(value, str):
        return datetime.fromisoformat(value)
    return value if isinstance(value, datetime) else datetime.combine(value, time())


def datetime_to_micros(value: DatetimeLike) -> int:
    """Convert a datetime-like value to epoch microseconds, using UTC for timezone-aware values."""
    value = as_datetime(value)
    epoch = _EPOCH if value.tzinfo is None else _EPOCH.replace(tzinfo=timezone.utc)
    return (value - epoch) // timedelta(microseconds=1)


MIN_TIMESTAMP_MICROS = datetime_to_micros(datetime.min)
MAX_TIMESTAMP_MICROS = datetime_to_micros(datetime.max)


def literal(value: object) -> Column:
    """Create a literal like ``F.lit``, but represent naive datetimes as TIMESTAMP_NTZ."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value)


def to_micros(df: DataFrame, col_name: str) -> Column:
    """Convert a date or timestamp column to epoch microseconds, using UTC if timezone-aware."""
    dtype = get_column_type(df, col_name)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(quote_identifier(col_name))
    if not isinstance(dtype, (TimestampNTZType, DateType)):
        raise SchemaError(
            f"column {col_name!r} holds {dtype.simpleString()}, not dates or timestamps"
        )
    elapsed_sql = f"CAST({quote_identifier(col_name)} AS TIMESTAMP_NTZ) - {_EPOCH_SQL}"
    return F.expr(f"({elapsed_sql}) DIV INTERVAL '0.000001' SECOND")


def from_micros(micros: Column, dtype: DataType = TimestampNTZType()) -> Column:
    """Convert epoch microseconds to TIMESTAMP if ``dtype`` is that type, else to TIMESTAMP_NTZ."""
    if isinstance(dtype, TimestampType):
        return F.timestamp_micros(micros)
    return F.expr(_EPOCH_SQL) + micros_to_interval(micros)


def micros_to_interval(micros: Column) -> Column:
    """Convert microseconds to a day-time interval."""
    return F.expr("INTERVAL '0.000001' SECOND") * micros


def interval_to_micros(duration: Column) -> Column:
    """Convert a day-time interval to microseconds."""
    return F.call_function("div", duration, F.expr("INTERVAL '0.000001' SECOND"))


def scale_to_micros(
    value: Column, unit_micros: float, min_micros: int, max_micros: int
) -> Column:
    """Scale ``value`` to microseconds, rounding half away from zero; null if out of range."""
    unrounded = value.cast("double") * unit_micros
    # Adding the largest double below 0.5 and truncating rounds every input correctly, and is much
    # cheaper than Spark's round(), which converts through a decimal.
    micros = (unrounded + F.signum(unrounded) * math.nextafter(0.5, 0)).try_cast(
        "bigint"
    )
    return F.when(micros.between(min_micros, max_micros), micros)

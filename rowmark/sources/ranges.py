"""Regular timestamp ranges, generated in parallel from row positions."""

from collections.abc import Callable
from datetime import datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.functions.arithmetic import floor_div
from rowmark.functions.clock import (
    MICROS_PER_DAY,
    DatetimeLike,
    as_datetime,
    from_micros,
    datetime_to_micros,
    to_micros,
)
from rowmark.functions.frequency import Frequency, parse_frequency
from rowmark.schema import col

# The row count and a function that maps a row position to epoch microseconds.
_RangeSpec = tuple[int, Callable[[Column], Column]]


def date_range(
    spark: SparkSession,
    start: DatetimeLike | None = None,
    end: DatetimeLike | None = None,
    periods: int | None = None,
    freq: str | None = None,
    tz: str | None = None,
    normalize: bool = False,
    name: str = "point",
    closed: str | None = None,
) -> DataFrame:
    """Generate a range of timestamps in column ``name``, with zero-based positions in ``pos``.

    Pass two of ``start``, ``end`` and ``periods`` to step by ``freq`` (daily by default), or all
    three without ``freq`` for evenly spaced timestamps. ``normalize`` first truncates the endpoints
    to midnight, and ``closed`` includes only the 'left' or the 'right' endpoint.

    Without ``tz`` the timestamps are naive. With it they are timezone-aware, the endpoints are
    interpreted in that timezone, and whole-day steps preserve wall-clock time across DST changes.
    """
    require_choice("closed", closed, [None, "left", "right"])
    n_specified = sum(value is not None for value in (start, end, periods))
    if n_specified < 2 or (n_specified == 3 and freq is not None):
        raise ValueError(
            "give two of start, end and periods, or all three without freq"
        )
    if periods is not None and periods < 0:
        raise ValueError("periods must not be negative")
    step = None if n_specified == 3 else parse_frequency(freq or "D")
    use_wall_clock = step is not None and step.shortest % MICROS_PER_DAY == 0
    start_us, end_us = (
        _to_epoch_micros(endpoint, tz, normalize, use_wall_clock)
        for endpoint in (start, end)
    )

    if step is None:
        count, micros_at = _build_evenly_spaced_range(start_us, end_us, periods)
    else:
        count, micros_at = _build_stepped_range(start_us, end_us, periods, step)
    df = spark.range(count).select(
        col("id").alias("pos"), micros_at(col("id")).alias("micros")
    )
    if end_us is not None:
        df = df.filter(
            col("micros") < end_us if closed == "left" else col("micros") <= end_us
        )
    if start_us is not None and closed == "right":
        pos_offset = (micros_at(F.lit(0).cast("bigint")) == start_us).cast("int")
        df = df.withColumn("pos", col("pos") - pos_offset).filter("pos >= 0")
    if tz is None:
        return df.select("pos", from_micros(col("micros")).alias(name))
    if use_wall_clock:
        utc_timestamp = F.convert_timezone(
            F.lit(tz), F.lit("UTC"), from_micros(col("micros"))
        )
        df = df.withColumn("micros", utc_timestamp)
        df = df.withColumn("micros", to_micros(df, "micros"))
    return df.select("pos", F.timestamp_micros("micros").alias(name))


def _to_epoch_micros(
    endpoint: DatetimeLike | None, tz: str | None, normalize: bool, use_wall_clock: bool
) -> int | None:
    """Convert a range endpoint to epoch microseconds, in local wall-clock time or UTC."""
    if endpoint is None:
        return None
    endpoint = as_datetime(endpoint)
    if endpoint.tzinfo is not None:
        if tz is None:
            raise ValueError("an end with a zone needs tz")
        endpoint = endpoint.astimezone(ZoneInfo(tz))
    if normalize:
        endpoint = datetime.combine(endpoint.date(), time())
    return datetime_to_micros(
        endpoint.replace(tzinfo=None if use_wall_clock or not tz else ZoneInfo(tz))
    )


def _build_evenly_spaced_range(start_us: int, end_us: int, periods: int) -> _RangeSpec:
    """Build an evenly spaced range, floored to microseconds. Dividing first avoids overflow."""
    n_intervals = max(periods - 1, 1)
    step_us, remainder = divmod(end_us - start_us, n_intervals)
    return periods, lambda pos: start_us + pos * step_us + floor_div(
        pos * remainder, n_intervals
    )


def _build_stepped_range(
    start_us: int | None, end_us: int | None, periods: int | None, step: Frequency
) -> _RangeSpec:
    """Build a range at frequency ``step``. Step lengths vary, so it may overshoot ``end_us``."""
    if start_us is None:
        origin = step.roll_back(_long_literal(end_us))
        return periods, lambda pos: step.point(origin, pos - (periods - 1))
    if periods is None:
        periods = max((end_us - start_us) // step.shortest + 1, 0)
    return periods, lambda pos: step.point(_long_literal(start_us), pos)


def _long_literal(micros: int) -> Column:
    return F.expr(f"{micros}L")

"""Convert duration strings and numeric values with a time unit to microseconds."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    scale_to_micros,
)
from rowmark.functions.timestamps import UNITS

MAX_DURATION_DAYS = 100_000
MAX_DURATION_MICROS = MAX_DURATION_DAYS * MICROS_PER_DAY

# Microseconds per unit for each suffix supported in duration strings.
_UNIT_SUFFIX_MICROS = {
    "days": MICROS_PER_DAY,
    "day": MICROS_PER_DAY,
    "h": MICROS_PER_HOUR,
    "min": MICROS_PER_MINUTE,
    "s": MICROS_PER_SECOND,
}

_HMS_PATTERN = (
    r"\A *+(?:(-?[0-9]++) days? \+?|(-)?)"
    r"([0-9]{1,2}):([0-5][0-9]):([0-5][0-9](?:\.[0-9]{1,6})?) *+\z"
)
_NUMBER_UNIT_PATTERN = (
    rf"\A *+(-?[0-9]++(?:\.[0-9]++)?) ?({'|'.join(_UNIT_SUFFIX_MICROS)}) *+\z"
)


def parse_duration(text: Column) -> Column:
    """Parse a duration such as '-1:10:00', '-1 days +23:10:00.5' or '1.5 h' into microseconds.

    A minus sign before the day count negates only the days. Returns null for unsupported formats
    and for durations whose magnitude exceeds ``MAX_DURATION_DAYS``.
    """
    return F.when(text.rlike(_HMS_PATTERN), _parse_hms(text)).when(
        text.rlike(_NUMBER_UNIT_PATTERN), _parse_number_with_unit(text)
    )


def scale_duration(value: Column, unit: str) -> Column:
    """Convert ``value`` units to microseconds; null if missing or beyond +/- ``MAX_DURATION_DAYS``."""
    require_choice("unit", unit, UNITS)
    return scale_to_micros(
        value, float(UNITS[unit]), -MAX_DURATION_MICROS, MAX_DURATION_MICROS
    )


def _parse_hms(text: Column) -> Column:
    def sum_components(groups: Column) -> Column:
        days, sign, hours, minutes, seconds = (groups[i] for i in range(5))
        hms_micros = (
            hours.cast("bigint") * MICROS_PER_HOUR
            + minutes.cast("bigint") * MICROS_PER_MINUTE
            + (seconds.cast("double") * MICROS_PER_SECOND + 0.5).cast("bigint")
        )
        total_micros = F.try_add(
            F.try_multiply(days.try_cast("bigint"), F.lit(MICROS_PER_DAY)), hms_micros
        )
        return (
            F.when(days != "", total_micros)
            .when(sign == "-", -hms_micros)
            .otherwise(hms_micros)
        )

    micros = _let(
        F.split(F.regexp_replace(text, _HMS_PATTERN, "$1,$2,$3,$4,$5"), ","),
        sum_components,
    )
    return _let(
        micros,
        lambda value: F.when(
            value.between(-MAX_DURATION_MICROS, MAX_DURATION_MICROS), value
        ),
    )


def _parse_number_with_unit(text: Column) -> Column:
    micros_per_unit = F.create_map(
        *(F.lit(part) for entry in _UNIT_SUFFIX_MICROS.items() for part in entry)
    )
    groups = F.split(F.regexp_replace(text, _NUMBER_UNIT_PATTERN, "$1,$2"), ",")
    unrounded = _let(
        groups, lambda parts: parts[0].cast("double") * micros_per_unit[parts[1]]
    )
    return _let(
        unrounded,
        lambda value: scale_to_micros(
            value, 1.0, -MAX_DURATION_MICROS, MAX_DURATION_MICROS
        ),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a conditional branch, Spark would otherwise re-evaluate it for every reference.
    """
    return F.transform(F.array(value), func)[0]

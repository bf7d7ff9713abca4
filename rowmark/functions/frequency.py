"""Frequencies used for date ranges, resampling and date shifts.

A frequency is an optional count and a unit, such as ``15min`` or ``2W``:

============================================  ==================================================
``us``, ``ms``, ``s``, ``min``, ``h``, ``D``  fixed durations
``B``                                         business days (Monday to Friday), no holiday support
``W``, ``W-MON`` ... ``W-SUN``                weeks that end on that day, by default Sunday
``M``, ``Q``, ``Y``                           months, quarters, years, anchored to the last day
``MS``, ``QS``, ``YS``                        the same periods, anchored to the first day
============================================  ==================================================

All methods take and return times as microseconds (see ``rowmark.functions.clock``).
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmark.functions.arithmetic import ceil_div, floor_div
from rowmark.functions.clock import MICROS_PER_DAY, UNIT_MICROS

_WEEKDAYS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]
_MONTHS_PER_UNIT = {"M": 1, "Q": 3, "Y": 12}
# Map common unit aliases to their canonical names.
_FREQUENCY_ALIASES = {
    "U": "us",
    "L": "ms",
    "S": "s",
    "T": "min",
    "H": "h",
    "d": "D",
    "W": "W-SUN",
    "ME": "M",
    "QE": "Q",
    "YE": "Y",
    "A": "Y",
    "AS": "YS",
}
# Epoch day 0 (1970-01-01) was a Thursday.
_EPOCH_WEEKDAY = 3


class Frequency(ABC):
    """Base class for bucketing timestamps into periods and generating time grids from an origin."""

    @property
    @abstractmethod
    def shortest(self) -> int:
        """Lower bound on the duration of one step, in microseconds."""

    @abstractmethod
    def period(self, time_micros: Column) -> Column:
        """Return the index of the period containing ``time_micros``. Indices are consecutive."""

    @abstractmethod
    def period_start(self, period_index: Column) -> Column:
        """Return the start time of the given period."""

    @abstractmethod
    def point(self, origin: Column, steps: Column) -> Column:
        """Return the grid point at offset ``steps`` from the first point at or after ``origin``."""

    @abstractmethod
    def points_before(self, origin: Column, time_micros: Column) -> Column:
        """Count the grid points from ``origin`` up to, but excluding, ``time_micros``."""

    @abstractmethod
    def roll_back(self, time_micros: Column) -> Column:
        """Return the latest valid grid start at or before ``time_micros``, preserving the time of day."""

    @abstractmethod
    def shift(self, time_micros: Column, steps: int) -> Column:
        """Shift ``time_micros`` by a number of steps. Calendar steps preserve the time of day."""


@dataclass(frozen=True)
class FixedFrequency(Frequency):
    """Fixed-duration frequency with periods aligned to the Unix epoch."""

    micros: int

    @property
    def shortest(self):
        return self.micros

    def period(self, time_micros):
        return floor_div(time_micros, self.micros)

    def period_start(self, period_index):
        return period_index * self.micros

    def point(self, origin, steps):
        return origin + steps * self.micros

    def points_before(self, origin, time_micros):
        return ceil_div(time_micros - origin, self.micros)

    def roll_back(self, time_micros):
        return time_micros

    def shift(self, time_micros, steps):
        return time_micros + steps * self.micros


@dataclass(frozen=True)
class _CalendarFrequency(Frequency):
    """Frequency of ``count`` calendar units. Subclasses convert between unit indices and epoch days."""

    count: int

    @abstractmethod
    def _unit(self, epoch_day: Column) -> Column:
        """Return the index of the calendar unit containing ``epoch_day``."""

    @abstractmethod
    def _first_day(self, unit: Column) -> Column:
        """Return the first epoch day of the calendar unit at index ``unit``."""

    @abstractmethod
    def _grid_day(self, unit: Column) -> Column:
        """Return the epoch day used as the grid anchor for the calendar unit at index ``unit``."""

    @abstractmethod
    def _shift_day(self, epoch_day: Column, num_units: int) -> Column:
        """Shift ``epoch_day`` by ``num_units`` calendar units."""

    def period(self, time_micros):
        return floor_div(self._unit(floor_div(time_micros, MICROS_PER_DAY)), self.count)

    def period_start(self, period_index):
        return self._first_day(period_index * self.count) * MICROS_PER_DAY

    def point(self, origin, steps):
        unit = self._unit_from(floor_div(origin, MICROS_PER_DAY)) + steps * self.count
        return self._grid_day(unit) * MICROS_PER_DAY + _time_of_day(origin)

    def points_before(self, origin, time_micros):
        epoch_day = ceil_div(time_micros - _time_of_day(origin), MICROS_PER_DAY)
        return ceil_div(
            self._unit_from(epoch_day)
            - self._unit_from(floor_div(origin, MICROS_PER_DAY)),
            self.count,
        )

    def roll_back(self, time_micros):
        unit = self._unit_from(floor_div(time_micros, MICROS_PER_DAY) + 1) - 1
        return self._grid_day(unit) * MICROS_PER_DAY + _time_of_day(time_micros)

    def shift(self, time_micros, steps):
        return self._shift_day(
            floor_div(time_micros, MICROS_PER_DAY), steps * self.count
        ) * MICROS_PER_DAY + _time_of_day(time_micros)

    def _unit_from(self, epoch_day: Column) -> Column:
        """Return the index of the first calendar unit anchored on or after ``epoch_day``."""
        unit = self._unit(epoch_day)
        return unit + (self._grid_day(unit) < epoch_day).cast("int")


@dataclass(frozen=True)
class BusinessDays(_CalendarFrequency):
    """Business-day frequency. Weekends are bucketed with the preceding Friday."""

    @property
    def shortest(self):
        return self.count * MICROS_PER_DAY

    def _unit(self, epoch_day):
        return floor_div(epoch_day + _EPOCH_WEEKDAY, 7) * 5 + F.least(
            _weekday(epoch_day), F.lit(4)
        )

    def _first_day(self, unit):
        return unit + floor_div(unit, 5) * 2 - _EPOCH_WEEKDAY

    def _grid_day(self, unit):
        return self._first_day(unit)

    def _shift_day(self, epoch_day, num_units):
        start_unit = (
            self._unit(epoch_day) if num_units > 0 else self._unit_from(epoch_day)
        )
        return self._first_day(start_unit + num_units)


@dataclass(frozen=True)
class Weeks(_CalendarFrequency):
    """Weekly frequency with weeks ending on ``last_weekday`` (Monday = 0)."""

    last_weekday: int

    @property
    def shortest(self):
        return self.count * 7 * MICROS_PER_DAY

    def _unit(self, epoch_day):
        return ceil_div(epoch_day + (_EPOCH_WEEKDAY - self.last_weekday), 7)

    def _first_day(self, unit):
        return self._grid_day(unit) - 6

    def _grid_day(self, unit):
        return unit * 7 + (self.last_weekday - _EPOCH_WEEKDAY)

    def _shift_day(self, epoch_day, num_units):
        return epoch_day + 7 * num_units


@dataclass(frozen=True)
class Months(_CalendarFrequency):
    """Frequency in units of ``months`` months. Shifts preserve the day of month, clamped to month end."""

    months: int
    at_end: bool

    @property
    def shortest(self):
        return self.count * self.months * 28 * MICROS_PER_DAY

    def _unit(self, epoch_day):
        date = _epoch_day_to_date(epoch_day)
        return floor_div(
            (F.year(date).cast("bigint") - 1970) * 12 + F.month(date) - 1, self.months
        )

    def _first_day(self, unit):
        return _date_to_epoch_day(
            F.add_months(F.expr("DATE '1970-01-01'"), (unit * self.months).cast("int"))
        )

    def _grid_day(self, unit):
        return self._first_day(unit + 1) - 1 if self.at_end else self._first_day(unit)

    def _shift_day(self, epoch_day, num_units):
        return _date_to_epoch_day(
            F.add_months(_epoch_day_to_date(epoch_day), num_units * self.months)
        )


def parse_frequency(freq: str) -> Frequency:
    """Parse a frequency string such as ``15min`` or ``2W``."""
    match = re.fullmatch(r"([1-9][0-9]*)?([A-Za-z-]+)", freq)
    if match:
        count = int(match[1] or 1)
        unit = _FREQUENCY_ALIASES.get(match[2], match[2])
        if unit in UNIT_MICROS:
            return FixedFrequency(count * UNIT_MICROS[unit])
        if unit == "B":
            return BusinessDays(count)
        if unit.startswith("W-") and unit[2:] in _WEEKDAYS:
            return Weeks(count, _WEEKDAYS.index(unit[2:]))
        if unit.removesuffix("S") in _MONTHS_PER_UNIT:
            return Months(
                count, _MONTHS_PER_UNIT[unit[0]], at_end=not unit.endswith("S")
            )
    raise ValueError(f"unknown frequency {freq!r}")


def _time_of_day(time_micros: Column) -> Column:
    return F.pmod(time_micros, F.lit(MICROS_PER_DAY))


def _weekday(epoch_day: Column) -> Column:
    return F.pmod(epoch_day + _EPOCH_WEEKDAY, F.lit(7))


def _epoch_day_to_date(epoch_day: Column) -> Column:
    return F.date_from_unix_date(epoch_day.cast("int"))


def _date_to_epoch_day(date: Column) -> Column:
    return F.unix_date(date).cast("bigint")

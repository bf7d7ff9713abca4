"""Parse timestamps from strings and numbers, returning null if invalid or outside years 1-9999."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.functions import clock
from rowmark.functions.numbers import matches

_YEAR = "(?!0000)[0-9]{4}"
_TWO_DIGITS = "[0-9]{2}"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_OPTIONAL_CLOCK = f"(?:[ T]{_HOUR_MINUTE}(?::[0-5][0-9])?)?"
_ZONE = "Z|[+-][0-9]{2}:[0-5][0-9]"

# Maps each strftime directive to its regex and the equivalent Spark datetime pattern.
_DIRECTIVES = {
    "%Y": ("[0-9]{4}", "yyyy"),
    "%y": (_TWO_DIGITS, "yy"),
    "%m": (_TWO_DIGITS, "MM"),
    "%b": ("[A-Za-z]{3}", "MMM"),
    "%B": ("[A-Za-z]{3,9}", "MMMM"),
    "%d": (_TWO_DIGITS, "dd"),
    "%j": ("[0-9]{3}", "DDD"),
    "%H": (_TWO_DIGITS, "HH"),
    "%I": (_TWO_DIGITS, "hh"),
    "%p": ("[AaPp][Mm]", "a"),
    "%M": (_TWO_DIGITS, "mm"),
    "%S": (_TWO_DIGITS, "ss"),
    "%f": ("[0-9]{1,6}", "SSSSSS"),
    "%z": ("(?:Z|[+-][0-9]{2}:?[0-9]{2})", "[XXX][XX]"),
    "%%": ("%", "%"),
}

UNITS = {"ns": 0.001, **clock.UNIT_MICROS, "W": 7 * clock.MICROS_PER_DAY}


def parse_timestamp(
    text: Column, dayfirst: bool = False, yearfirst: bool = False
) -> Column:
    """Parse common zero-padded date and time formats as TIMESTAMP_NTZ.

    Accepts ``YYYYMMDD``, or a dash- or slash-separated date with an optional ``hh:mm`` or
    ``hh:mm:ss`` after a space or 'T'. Slash-separated dates are ``MM/DD/YYYY`` by default,
    ``DD/MM/YYYY`` with ``dayfirst``, or ``YYYY/MM/DD`` with ``yearfirst``. Day and month are never
    swapped as a fallback for an invalid date.
    """
    text = F.trim(text)
    if yearfirst:
        slash_regex = f"({_YEAR})/({_TWO_DIGITS})/({_TWO_DIGITS})"
        replacement = "$1-$2-$3"
    else:
        slash_regex = f"({_TWO_DIGITS})/({_TWO_DIGITS})/({_YEAR})"
        replacement = "$3-$2-$1" if dayfirst else "$3-$1-$2"
    compact_regex = f"({_YEAR})({_TWO_DIGITS})({_TWO_DIGITS})"
    iso_text = (
        F.when(
            matches(text, f"{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}{_OPTIONAL_CLOCK}"), text
        )
        .when(
            matches(text, slash_regex + _OPTIONAL_CLOCK),
            F.regexp_replace(text, slash_regex, replacement),
        )
        .when(
            matches(text, compact_regex),
            F.regexp_replace(text, compact_regex, "$1-$2-$3"),
        )
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_iso_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss`` with optional fractional seconds and offset (default UTC)."""
    text = F.trim(text)
    datetime_regex = rf"{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}T{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?"
    text_with_offset = F.when(matches(text, f"{datetime_regex}(?:{_ZONE})"), text).when(
        matches(text, datetime_regex), F.concat(text, F.lit("Z"))
    )
    return text_with_offset.try_cast("timestamp")


def parse_mixed_iso(text: Column) -> Column:
    """Parse mixed ISO 8601 formats: a date with optional time, fractional seconds and offset.

    Accepts ``YYYYMMDD`` alone, or ``YYYY-MM-DD`` optionally followed by 'T' or a space and
    ``hh:mm`` or ``hh:mm:ss`` with up to nine fractional digits, truncated to six. The time may end
    in 'Z' or a UTC offset (``hh``, ``hhmm`` or ``hh:mm``) of at most 18 hours. The time defaults to
    midnight and the time zone to UTC.
    """
    text = F.regexp_replace(
        F.trim(text), rf"\A({_YEAR})({_TWO_DIGITS})({_TWO_DIGITS})\z", "$1-$2-$3"
    )
    seconds_regex = r"(:[0-5][0-9])(?:(\.[0-9]{1,6}+)[0-9]{0,3})?"
    offset_regex = "Z|[+-](?:(?:0[0-9]|1[0-7])(?::?[0-5][0-9])?|18(?::?00)?)"
    iso_regex = rf"\A({_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS})(?:([ T]{_HOUR_MINUTE})(?:{seconds_regex})?({offset_regex})?)?\z"
    parts = (
        F.coalesce(
            F.nullif(F.regexp_extract(text, iso_regex, group), F.lit("")),
            F.lit(default),
        )
        for group, default in enumerate([None, "T00:00", ":00", "", "Z"], start=1)
    )
    timestamp = F.concat(*parts).try_cast("timestamp")
    return F.when(
        F.unix_micros(timestamp).between(
            clock.MIN_TIMESTAMP_MICROS, clock.MAX_TIMESTAMP_MICROS
        ),
        timestamp,
    )


def parse_formatted_instant(text: Column, format: str, exact: bool = True) -> Column:
    """Parse a timestamp with a zero-padded strftime ``format``, assuming UTC unless it has ``%z``.

    If ``exact`` is false, parses the first matching substring and ignores the surrounding text.
    Two-digit years map to 2000-2099.
    """
    regex, spark_pattern = "", ""
    for token in filter(None, re.split("(%.)", format)):
        if token.startswith("%"):
            require_choice("a format directive", token, _DIRECTIVES)
        escaped_literal = (re.escape(token), "'" + token.replace("'", "''") + "'")
        token_regex, token_pattern = _DIRECTIVES.get(token, escaped_literal)
        regex = regex + token_regex
        spark_pattern = spark_pattern + token_pattern
    matched_text = F.regexp_extract(
        text, rf"\A *({regex}) *\z" if exact else f"({regex})", 1
    )
    # Spark's parser throws an exception on failure, which is slow; null input skips parsing.
    matched_text = F.nullif(matched_text, F.lit(""))
    # An explicit era rejects year 0, and an explicit offset avoids using the session time zone.
    suffix, suffix_pattern = (" AD", " G") if "%z" in format else (" AD Z", " G X")
    return F.try_to_timestamp(
        F.concat(matched_text, F.lit(suffix)), F.lit(spark_pattern + suffix_pattern)
    )


def to_epoch_micros(
    offset: Column, unit: str, origin: clock.DatetimeLike = "1970-01-01"
) -> Column:
    """Convert a numeric ``offset`` from ``origin``, measured in ``unit``, to epoch microseconds."""
    require_choice("unit", unit, UNITS)
    origin_micros = clock.datetime_to_micros(origin)
    min_micros = clock.MIN_TIMESTAMP_MICROS - origin_micros
    max_micros = clock.MAX_TIMESTAMP_MICROS - origin_micros
    return (
        clock.scale_to_micros(offset, float(UNITS[unit]), min_micros, max_micros)
        + origin_micros
    )

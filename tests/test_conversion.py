"""Tests for type conversion and binning. Malformed input strings are synthetic."""

import re
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException

import rowmark as rm
from tests.support import INF, NAN, assert_same, collect_column


def values(df):
    return collect_column(df, "value")


def test_to_numeric_error_modes(series):
    df = series("string", "apple", "1.0", "2", "-3")
    assert values(rm.to_numeric(df, "value", "coerce")) == [None, 1.0, 2.0, -3.0]
    assert values(rm.to_numeric(df, "value", "ignore")) == ["apple", "1.0", "2", "-3"]
    with pytest.raises(SparkRuntimeException, match="'value' to a number: apple"):
        rm.to_numeric(df, "value").collect()


@pytest.mark.parametrize("errors", ["raise", "ignore"])
def test_to_numeric_treats_blank_strings_as_null(series, errors):
    df = series("string", None, "", "  ", " NaN ", "-inf", "1e999")
    assert values(rm.to_numeric(df, "value", errors)) == [
        None,
        None,
        None,
        None,
        -INF,
        INF,
    ]


def test_datetime_and_timedelta_errors_include_invalid_value(series):
    with pytest.raises(SparkRuntimeException, match="timestamp: 2023-02-29"):
        rm.to_datetime(
            series("string", None, "2024-02-29", "2023-02-29"), "value"
        ).collect()
    with pytest.raises(SparkRuntimeException, match="duration: a while"):
        rm.to_timedelta(series("string", "", "1h", "a while"), "value").collect()


@pytest.mark.parametrize(
    ("given", "dtype", "expected"),
    [
        ([127.9, -128.9, -0.5], "tinyint", [127, -128, 0]),
        ([1.0, 128.0], "double", [1.0, 128.0]),
        ([1.0, NAN], "double", [1.0, NAN]),
        ([1.0, None], "double", [1.0, None]),
        ([], "tinyint", []),
    ],
)
def test_astype_ignore_casts_only_if_all_values_convert(series, given, dtype, expected):
    result = rm.astype(series("double", *given), {"value": "tinyint"}, errors="ignore")
    assert result.dtypes[1] == ("value", dtype)
    assert_same(values(result), expected)


def test_astype_treats_integer_overflow_and_nulls_as_invalid(series):
    df = series("int", 300, None, 5)
    assert values(rm.astype(df, {"value": "tinyint"}, errors="coerce")) == [
        None,
        None,
        5,
    ]
    with pytest.raises(SparkRuntimeException, match="300"):
        rm.astype(df.filter("idx != 1"), {"value": "tinyint"}).collect()
    with pytest.raises(SparkRuntimeException, match="a missing value"):
        rm.astype(df.filter("idx != 0"), {"value": "tinyint"}).collect()


def test_astype_accepts_dtype_aliases_and_skips_integer_cast_with_nulls(series):
    df = series("int", 1, None)
    types = [
        rm.astype(df, {"value": name}, "ignore").dtypes[1][1]
        for name in ("int8", "float64")
    ]
    assert types == ["int", "double"]
    assert rm.astype(df, {"idx": "int32"}, "ignore").dtypes[0] == ("idx", "int")


def test_astype_parses_strings_strictly(series):
    df = series("string", "8d", "NaN", " 7 ", "\t7", "2.5")
    assert values(rm.astype(df, {"value": "float64"}, "coerce")) == [
        None,
        None,
        7.0,
        None,
        2.5,
    ]
    assert values(rm.astype(df, {"value": "int8"}, "coerce")) == [
        None,
        None,
        7,
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="8d"):
        rm.astype(df.filter("idx < 3"), {"value": "float64"}).collect()


@pytest.mark.parametrize(
    ("dtype", "scale", "limit"), [("int8", 0, 128), ("decimal(5,2)", 2, 1000)]
)
def test_integer_and_decimal_parsing_matches_fraction_reference(
    series, dtype, scale, limit
):
    integer_parts = [
        "0",
        "00",
        "1",
        "127",
        "1280",
        "1000",
        "0" * 50 + "5",
        "1" + "0" * 50,
        "",
    ]
    fractional_parts = [
        "",
        ".",
        ".0",
        ".5",
        ".25",
        ".125",
        ".50" + "0" * 50,
        "." + "0" * 50 + "1",
    ]
    exponents = ["", "e0", "E2", "e-1", "e+51", "e-50"]
    texts = [
        "".join(parts)
        for parts in product(["", "+"], integer_parts, fractional_parts, exponents)
    ]

    def parse_exact(text: str) -> Fraction | None:
        number = Fraction(text) if re.match(r"\+?\.?[0-9]", text) else None
        is_representable = (
            number is not None
            and (number * 10**scale).denominator == 1
            and number < limit
        )
        return number if is_representable else None

    edge_cases = {
        " -1e1 ": -10,
        "0e99999999999": 0,
        "1e99999999999": None,
        "1e-2147483648": None,
        "8d": None,
    }
    result = rm.to_numeric(
        series("string", *texts, *edge_cases), "value", "coerce", dtype
    )
    assert values(result) == [*map(parse_exact, texts), *edge_cases.values()]


@pytest.mark.parametrize(
    ("text", "options", "expected"),
    [
        ("20180310", {}, datetime(2018, 3, 10)),
        ("02/03/2024", {}, datetime(2024, 2, 3)),
        ("02/03/2024 10:15", {"dayfirst": True}, datetime(2024, 3, 2, 10, 15)),
        ("2024/03/10 02:30", {"yearfirst": True}, datetime(2024, 3, 10, 2, 30)),
        (
            "2024-03-10 02:30",
            {"utc": True},
            datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc),
        ),
        (
            "2024-03-10T03:30:00+01:00",
            {"format": "ISO8601"},
            datetime(2024, 3, 10, 2, 30),
        ),
        (
            "10.03.2024 02:30",
            {"format": "%d.%m.%Y %H:%M"},
            datetime(2024, 3, 10, 2, 30),
        ),
        (
            "10 Mar '24 at 01 PM",
            {"format": "%d %b '%y at %I %p"},
            datetime(2024, 3, 10, 13),
        ),
        ("20240310 10.25", {"format": "%Y%m%d %H.%M"}, datetime(2024, 3, 10, 10, 25)),
        ("2024-070 01+0200", {"format": "%Y-%j %H%z"}, datetime(2024, 3, 9, 23)),
        ("due 10.03.2024!", {"format": "%d.%m.%Y"}, None),
        (
            "due 10.03.2024!",
            {"format": "%d.%m.%Y", "exact": False},
            datetime(2024, 3, 10),
        ),
        ("31.04.2024", {"format": "%d.%m.%Y"}, None),
        ("01.01.0000", {"format": "%d.%m.%Y"}, None),
    ],
)
def test_to_datetime_parses_strings(series, text, options, expected):
    result = rm.to_datetime(series("string", text), "value", "coerce", **options)
    assert values(result) == [expected]


def test_to_datetime_converts_numbers_and_dates(series):
    nanoseconds = series("bigint", 1_710_037_800_000_001_000)
    assert values(rm.to_datetime(nanoseconds, "value")) == [
        datetime(2024, 3, 10, 2, 30, 0, 1)
    ]
    hours = rm.to_datetime(
        series("int", -1), "value", unit="h", origin=date(2000, 1, 1)
    )
    assert values(hours) == [datetime(1999, 12, 31, 23)]
    days = rm.to_datetime(series("date", date(2024, 3, 10)), "value")
    assert values(days) == [datetime(2024, 3, 10)]


def test_to_timedelta_returns_intervals_and_rounds_half_away_from_zero(series):
    texts = series(
        "string", "1 days 02:03:04", "-1 days +23:00:00", "-0:00:00.5", "1.5h"
    )
    seconds = [93784, -3600, -0.5, 5400]
    assert values(rm.to_timedelta(texts, "value")) == [
        timedelta(seconds=s) for s in seconds
    ]
    numbers = rm.to_timedelta(
        series("double", 0.5, -2.5, 0.49999999999999994), "value", unit="us"
    )
    assert values(numbers) == [timedelta(microseconds=n) for n in (1, -3, 0)]


def collect_bin_values(df, bin_expr):
    return collect_column(df.withColumn("part", bin_expr), "part")


def test_equal_width_bins_are_right_closed_by_default(series):
    df = series("bigint", 1, 7, 5, 4, 6, 3)
    bins = rm.cut(df, "value", 3)
    assert_same(bins.edges, [0.994, 3.0, 5.0, 7.0])
    assert collect_bin_values(df, bins.code) == [0, 2, 1, 1, 2, 0]
    assert collect_bin_values(df, bins.label)[:2] == ["(0.994, 3.0]", "(5.0, 7.0]"]
    assert collect_bin_values(df, rm.cut(df, "value", 3, right=False).code) == [
        0,
        2,
        2,
        1,
        2,
        1,
    ]


@pytest.mark.parametrize(("value", "reach"), [(0.0, 0.001), (-50.0, 0.05)])
def test_equal_width_bins_pad_range_for_constant_input(series, value, reach):
    df = series("double", value, INF, NAN)
    bins = rm.cut(df, "value", 3)
    assert_same(bins.edges[::3], [value - reach, value + reach])
    assert collect_bin_values(df, bins.code) == [1, None, None]


def test_equal_width_bins_are_empty_without_finite_values(series):
    df = series("double", None, NAN, INF)
    bins = rm.cut(df, "value", 3)
    assert bins.edges == [] and collect_bin_values(df, bins.label) == [None] * 3


def test_cut_with_explicit_edges(series):
    df = series("double", -1.0, 0.0, 1.0, 2.0, 2.5, NAN)
    assert collect_bin_values(df, rm.cut(df, "value", [0, 1, 2]).code) == [
        None,
        None,
        0,
        1,
        None,
        None,
    ]
    inclusive_bins = rm.cut(
        df, "value", [0, 1, 1, INF], include_lowest=True, duplicates="drop"
    )
    assert collect_bin_values(df, inclusive_bins.label) == [
        None,
        *["[0.0, 1.0]"] * 2,
        *["(1.0, inf]"] * 2,
        None,
    ]
    unordered_bins = rm.cut(
        df, "value", [-2, 0, 2, 3], labels=["out", "in", "out"], ordered=False
    )
    assert collect_bin_values(df, unordered_bins.label) == [
        "out",
        "out",
        "in",
        "in",
        "out",
        None,
    ]


@pytest.mark.parametrize(
    ("bins", "options", "complaint"),
    [
        ([0, 1, 1], {}, "repeat"),
        ([1, 0], {}, "ascend"),
        ([0, NAN], {}, "ascend"),
        ([0], {}, "two different"),
        (0, {}, "at least 1"),
        ([0, 1], {"labels": ["a", "b"]}, "as many labels"),
        ([0, 1, 2], {"labels": ["a", "a"]}, "must differ"),
    ],
)
def test_cut_rejects_invalid_bins(series, bins, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        rm.cut(series("double"), "value", bins, **options)

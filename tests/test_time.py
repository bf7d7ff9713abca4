"""Tests for date ranges, date shifts and frequency conversion against a Python reference."""

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

import rowmark as rm
from tests.support import NAN, assert_rows, collect_column

DAY = timedelta(days=1)

# Predicates that check whether a date aligns with each calendar frequency.
FREQUENCY_PREDICATES = {
    "D": lambda day: True,
    "B": lambda day: day.weekday() < 5,
    "W": lambda day: day.weekday() == 6,
    "W-TUE": lambda day: day.weekday() == 1,
    "M": lambda day: (day + DAY).day == 1,
    "MS": lambda day: day.day == 1,
    "Q": lambda day: (day + DAY).day == 1 and day.month % 3 == 0,
    "YS": lambda day: (day.month, day.day) == (1, 1),
}


def collect_date_range(spark, *args, **options):
    df = rm.date_range(spark, *args, **options).toArrow().sort_by("pos")
    assert df["pos"].to_pylist() == list(range(len(df)))
    return df["point"].to_pylist()


@pytest.mark.parametrize("unit", FREQUENCY_PREDICATES)
def test_date_range_calendar_frequencies_across_unix_epoch(spark, unit):
    start = datetime(1967, 12, 31, 9, 30)
    end = datetime(1972, 3, 4, 9, 30)
    expected = list(
        filter(
            FREQUENCY_PREDICATES[unit],
            (start + n * DAY for n in range((end - start).days + 1)),
        )
    )
    assert collect_date_range(spark, start, end, freq=unit) == expected
    assert collect_date_range(spark, start, periods=2, freq=f"3{unit}") == [
        expected[0],
        expected[3],
    ]
    assert collect_date_range(spark, end=end, periods=2, freq=f"3{unit}") == [
        expected[-4],
        expected[-1],
    ]


def test_date_range_excludes_open_endpoint_only_when_aligned(spark):
    days = [datetime(2024, 1, n) for n in (1, 2, 3)]
    assert collect_date_range(spark, "20240101", "20240103", closed="left") == days[:2]
    assert collect_date_range(spark, "20240101", "20240103", closed="right") == days[1:]
    assert (
        collect_date_range(
            spark, "20231231", "2024-01-03 01:00", freq="B", closed="right"
        )
        == days
    )
    assert (
        collect_date_range(
            spark, "2024-01-01 15:00", "2024-01-03 01:00", normalize=True
        )
        == days
    )
    assert collect_date_range(spark, "20240103", "20240101") == []


def test_even_spacing_over_full_datetime_range_does_not_overflow(spark):
    span_micros = (datetime.max - datetime.min) // timedelta(microseconds=1)
    expected = [
        datetime.min + timedelta(microseconds=span_micros * k // 1000)
        for k in range(1001)
    ]
    assert collect_date_range(spark, datetime.min, datetime.max, 1001) == expected
    assert collect_date_range(spark, "20240101", "20240102", 1) == [
        datetime(2024, 1, 1)
    ]


def test_date_range_uses_calendar_days_and_elapsed_hours_across_dst(spark):
    zone = ZoneInfo("Europe/Berlin")
    days = collect_date_range(spark, "2024-03-30", periods=3, tz=zone.key)
    assert [b - a for a, b in zip(days, days[1:])] == [DAY, timedelta(hours=23)]
    hours = collect_date_range(
        spark,
        datetime(2024, 3, 31, tzinfo=timezone.utc),
        periods=2,
        freq="h",
        tz=zone.key,
    )
    assert [timestamp.astimezone(zone).hour for timestamp in hours] == [1, 3]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"end": "20240102", "periods": 2, "freq": "D"},
        {"periods": -1},
        {"periods": 1, "freq": "0D"},
    ],
    ids=str,
)
def test_date_range_rejects_invalid_arguments(spark, options):
    with pytest.raises(ValueError):
        rm.date_range(spark, "20240101", **options)


@pytest.mark.parametrize("periods", [-6, -1, 1, 7])
def test_shift_dates_by_business_days_from_each_day_of_week(series, periods):
    def reference_shift(timestamp):
        candidates = (
            timestamp + n * DAY * (1 if periods > 0 else -1) for n in range(1, 20)
        )
        return list(filter(FREQUENCY_PREDICATES["B"], candidates))[abs(periods) - 1]

    timestamps = [datetime(1969, 12, 26, 2, 30) + n * DAY for n in range(12)]
    df = series("timestamp_ntz", *timestamps)
    shifted_df = df.withColumn("value", rm.shift_dates(df, "value", periods, "B"))
    assert collect_column(shifted_df, "value") == list(map(reference_shift, timestamps))


def test_shift_dates_preserves_timezone_and_accepts_dates(series):
    instant = datetime(2024, 2, 29, 3, tzinfo=timezone.utc)
    for df, expected in [
        (series("timestamp", instant), instant.replace(year=2023, day=28)),
        (series("date", date(2024, 2, 29)), datetime(2023, 2, 28)),
    ]:
        shifted_df = df.withColumn("value", rm.shift_dates(df, "value", -1, "Y"))
        assert collect_column(shifted_df, "value") == [expected]


def test_resample_by_quarter_and_business_day(table):
    rows = [
        (datetime(1969, 11, 1), 1.0),
        (datetime(1969, 12, 31, 23), 4.0),
        (datetime(1970, 4, 1), NAN),
    ]
    df = table("at timestamp_ntz, value double", *rows)
    aggs = {stat: ("value", stat) for stat in ("size", "sum", "median")}
    quarters = [
        (datetime(1969, 10, 1), 2, 5.0, 2.5),
        (datetime(1970, 1, 1), 0, 0.0, None),
    ]
    assert_rows(
        rm.resample(df, "Q", aggs, "at"),
        [*quarters, (datetime(1970, 4, 1), 1, 0.0, None)],
    )
    business_days = rm.resample(df, "B", aggs, "at", empty_periods=False)
    assert collect_column(business_days, "at", "at")[0] == datetime(1969, 10, 31)


def test_resample_aggregates_interval_and_boolean_columns(table):
    hour = timedelta(hours=1)
    rows = [(1, True), (1, False), (3, None)]
    df = table(
        "day date, stay interval day to second, paid boolean",
        *(
            (date(2024, 1, day), None if paid is None else hour, paid)
            for day, paid in rows
        ),
    )
    aggs = {
        "stay": ("stay", "sum"),
        "n_paid": ("paid", "sum"),
        "share": ("paid", "mean"),
    }
    empty_period_row = (timedelta(0), 0, None)
    assert_rows(
        rm.resample(df, "D", aggs, "day").drop("day"),
        [(2 * hour, 1, 0.5), empty_period_row, empty_period_row],
    )


def test_resample_includes_every_empty_period_in_large_gap(table, tiny_blocks):
    start = datetime(2024, 3, 10)
    seconds = [*range(10), 25_000, *range(25_002, 25_010)]
    df = table("at timestamp_ntz", *((start + timedelta(seconds=n),) for n in seconds))
    result = rm.resample(df, "s", {"n": ("at", "size")}, "at")
    assert collect_column(result, "n", "at") == [
        int(n in seconds) for n in range(25_010)
    ]


def test_asfreq_month_end_with_fill_methods_and_tie_break(table, any_blocks):
    rows = [
        (date(2024, 1, 10), 1, "a"),
        (date(2024, 2, 29), 2, "c"),
        (date(2024, 2, 29), 1, "b"),
    ]
    df = table(
        "day date, version int, value string", *rows, (date(2024, 4, 29), 1, "d")
    )
    outputs = {
        "exact": ("value", None),
        "ffill": ("value", "ffill"),
        "bfill": ("value", "bfill"),
    }
    expected = [
        (datetime(2024, 1, 31), None, "a", "c"),
        (datetime(2024, 2, 29), "c", "c", "c"),
        (datetime(2024, 3, 31), None, "c", "d"),
    ]
    assert_rows(rm.asfreq(df, "M", outputs, "day", tie_break="version"), expected)

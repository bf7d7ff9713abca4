"""Validate reports and selections on small synthetic datasets against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from rowmark.restaurant import (
    alignment,
    conversions,
    labels,
    loyalty,
    reports,
    selections,
    time_series,
)
from rowmark.restaurant.tables import SCHEMAS
from rowmark.schema import as_type
from tests import awkward_tables
from tests.support import INF, NAN, assert_rows

MICROS_PER_HOUR = 3_600_000_000
VENUES = ("venue_id area", (1, "North"), (2, None))


@pytest.fixture
def folder_of(spark, tmp_path):
    """Return a writer for tables given as ``(column_names, *rows)``. Omitted columns are null."""

    def write_tables(**table_specs: tuple) -> str:
        tables = {
            name: [
                tuple(
                    map(
                        dict(zip(column_names.split(), row)).get,
                        as_type(SCHEMAS[name]).names,
                    )
                )
                for row in rows
            ]
            for name, (column_names, *rows) in table_specs.items()
        }
        return awkward_tables.write(tmp_path, tables)

    return write_tables


def make_datetime(month: int, day: int, hour: int = 12, year: int = 2024) -> datetime:
    return datetime(year, month, day, hour)


def test_take_by_label_and_position(spark, folder_of):
    folder = folder_of(
        tips=("idx bill_no tip", (10, 1, NAN), (20, 2, 3.0)),
        ratings=("idx value", (30, 5.0), (10, None), (20, NAN)),
        label_requests=(
            "request_no idx pos",
            *[
                (9, 20, -1),
                (2, 20, 0),
                (5, 10, -2),
                (3, 99, 3),
                (4, None, None),
                (7, 11, -4),
            ],
        ),
    )
    matched_df = labels.take_labels(spark, folder).select(
        "request_no", "pos", "bill_no", "tip"
    )
    assert_rows(matched_df, [(2, 0, 2, 3.0), (5, 1, 1, NAN), (9, 2, 2, 3.0)])
    assert_rows(
        labels.take_labels_unanswered(spark, folder), [(3, 99), (4, None), (7, 11)]
    )
    expected_by_position = [(9, -1, 30, 5.0), (2, 0, 10, None), (5, -2, 20, NAN)]
    assert_rows(labels.take_positions(spark, folder), expected_by_position)
    assert_rows(
        labels.take_positions_unanswered(spark, folder), [(3, 3), (4, None), (7, -4)]
    )


def test_tip_rates_by_band(spark, folder_of):
    bills = [
        (1, 1, 1, 10.0, 9.0, "Yes", "Lunch"),
        (2, 1, 1, 10.0, 1.0, "Yes", "Lunch"),
        (3, 2, 1, 5.0, 1.5, "no", "Lunch"),
        (4, 3, 2, 200.0, 10.0, "No", "Lunch"),
        (5, 4, 77, 100.5, 0.0, "No", "Lunch"),
        (6, 5, 1, 30.0, 3.0, "No", "Lunch"),
        (7, 5, 1, 30.0, NAN, "No", "Lunch"),
        (8, 6, 1, 0.0, 1.0, "No", "Lunch"),
    ]
    folder = folder_of(
        venues=VENUES, tips=("idx bill_no venue_id total_bill tip smoker time", *bills)
    )
    expected = [
        ("North", "Lunch", 0, 2, 0.2, 0.1, None),
        (None, "Lunch", 4, 2, 0.025, None, 0.025),
    ]
    assert_rows(reports.tip_rate_by_bill_band(spark, folder), expected)


SALES_COLUMNS = "idx bill_no venue_id paid_at total_bill"


def test_daily_trend_includes_days_without_sales(spark, folder_of):
    bills = [
        (1, 1, 1, make_datetime(3, 2), 99.0),
        (2, 1, 1, make_datetime(3, 1), 14.0),
        (3, 2, 1, make_datetime(3, 8), 7.0),
    ]
    folder = folder_of(
        tips=(
            SALES_COLUMNS,
            *bills,
            (4, 3, 1, make_datetime(3, 8), INF),
            (5, 4, None, make_datetime(3, 9), 1.0),
        )
    )
    daily_metrics = [
        (1, 14.0, None, None),
        *[(0, 0.0, None, None)] * 5,
        (0, 0.0, 2.0, None),
        (2, 7.0, 1.0, 14.0),
    ]
    expected = [
        (1, date(2024, 3, day), *row) for day, row in enumerate(daily_metrics, start=1)
    ]
    assert_rows(reports.venue_daily_trend(spark, folder), expected)


def test_year_over_year_compares_same_calendar_month(spark, folder_of):
    archived = [
        (1, 1, 1, make_datetime(1, 5, year=2023), 40.0),
        (2, 2, 1, make_datetime(3, 5, year=2023), 0.001),
    ]
    current = [
        (1, 3, 1, make_datetime(1, 9), 60.0),
        (2, 4, 1, make_datetime(2, 9), 5.0),
        (3, 5, 1, make_datetime(3, 9), NAN),
    ]
    folder = folder_of(
        tips=(SALES_COLUMNS, *current),
        tips_archive=(SALES_COLUMNS, *archived, (9, 3, 1, make_datetime(1, 9), 1000.0)),
    )
    expected = [
        (1, date(2023, 1, 1), 1, 40.0, None, None),
        (1, date(2023, 3, 1), 1, 0.001, None, None),
        (1, date(2024, 1, 1), 1, 60.0, 40.0, 1.5),
        (1, date(2024, 2, 1), 1, 5.0, None, None),
        (1, date(2024, 3, 1), 1, 0.0, 0.001, None),
    ]
    assert_rows(reports.year_over_year(spark, folder), expected)


def test_reconciles_tills_by_day_and_channel(spark, folder_of):
    day1, day2 = date(2024, 5, 1), date(2024, 5, 2)
    till_rows = [(1, day1, 4.0, 6.0, 3.0, NAN), (1, day2, None, INF, 2.0, 2.0)]
    credits = [
        (1, day1, "cash", 10.004),
        (1, day1, "card", 3.5),
        (1, day2, "cash", 1.0),
    ]
    folder = folder_of(
        till_days=(
            "till_id business_day lunch_cash dinner_cash lunch_card dinner_card",
            *till_rows,
        ),
        bank_credits=(
            "till_id business_day channel amount",
            *credits,
            (1, day2, "Card", 4.0),
        ),
    )
    expected = [
        (1, day1, "cash", 1, 0, 0, 1, 10.0, 11.004),
        (1, day1, "card", 0, 1, 1, 0, 7.0, 3.5),
    ]
    assert_rows(reports.reconcile_tills(spark, folder), expected)


READINGS_COLUMNS = "reading_id meter_id venue_id read_at value"


def test_daily_revenue_to_power_ratio(spark, folder_of):
    readings = [
        *[(1, 1, 1, make_datetime(5, 1), 1.0)] * 3,
        (2, 2, 1, make_datetime(5, 1), 3.0),
        (3, 1, 1, make_datetime(5, 2), 0.0),
    ]
    bills = [
        (1, 1, 1, make_datetime(5, 1), 10.0),
        (2, 2, 1, make_datetime(5, 2), -5.0),
        (3, 3, 1, make_datetime(5, 4), 8.0),
    ]
    folder = folder_of(
        tips=(SALES_COLUMNS, *bills),
        readings=(READINGS_COLUMNS, *readings, (4, 1, 1, make_datetime(5, 3), 7.0)),
    )
    daily_metrics = [
        (10.0, 2.0, 5.0),
        (-5.0, 0.0, -INF),
        (None, 7.0, None),
        (8.0, None, None),
    ]
    expected = [
        (1, date(2024, 5, day), *row) for day, row in enumerate(daily_metrics, start=1)
    ]
    assert_rows(reports.takings_against_power(spark, folder), expected)


def test_daily_energy_splits_at_midnight_and_limits_forward_fill_to_two_hours(
    spark, folder_of
):
    samples = [
        (make_datetime(3, 9, 22), 9.0),
        (make_datetime(3, 9, 22), 1.0),
        (make_datetime(3, 9, 23), 4.0),
        (make_datetime(3, 10, 0), NAN),
    ]
    readings = [
        (n, 1, None, *reading)
        for n, reading in enumerate([*samples, (make_datetime(3, 12, 0), 5.0)])
    ]
    daily_metrics = [
        (2 * MICROS_PER_HOUR, 5.0, 2.5),
        (MICROS_PER_HOUR, 4.0, 4.0),
        (0, 0.0, None),
        (0, 0.0, None),
    ]
    result = time_series.meter_daily_energy(
        spark, folder_of(readings=(READINGS_COLUMNS, *readings * 2))
    )
    assert_rows(
        result,
        [
            (1, date(2024, 3, day), *row)
            for day, row in enumerate(daily_metrics, start=9)
        ],
    )


def test_guest_summaries_and_cohorts(spark, folder_of, tmp_path):
    bills = [
        (1, 1, 2, make_datetime(1, 1), 99.0, 8),
        (2, 1, 2, make_datetime(1, 30), 10.0, 7),
        (3, 2, 1, make_datetime(3, 2), 20.0, 7),
        (4, 3, None, make_datetime(3, 2, 20), INF, 7),
        (5, 4, None, make_datetime(1, 9), 6.0, 9),
        (6, 5, 1, make_datetime(4, 1), 50.0, None),
    ]
    folder = folder_of(
        venues=VENUES,
        tips=(f"{SALES_COLUMNS} card_no", *bills),
        guests=(
            "guest_id card_no tier",
            (1, 7, "gold"),
            (2, 7, None),
            (3, 8, "x"),
            (4, None, "x"),
        ),
        ratings=("idx value", (1, 1.0), (2, 4.0), (3, 7.0), (4, NAN), (6, 2.0)),
    )
    shared_card_stats = (
        3,
        30.0,
        make_datetime(1, 30),
        make_datetime(3, 2, 20),
        32,
        1,
        "North",
        4.0,
    )
    empty_stats = (0, 0.0, *[None] * 6)
    expected = [
        (1, "gold", *shared_card_stats),
        (2, None, *shared_card_stats),
        (3, "x", *empty_stats),
        (4, "x", *empty_stats),
    ]
    for _ in range(2):
        assert_rows(
            loyalty.write_guest_summary(spark, folder, str(tmp_path / "out")), expected
        )
    monthly_metrics = [
        (0, 2, 2, 1.0, 16.0, 8.0),
        (1, 2, 0, 0.0, 0.0, 8.0),
        (2, 2, 1, 0.5, 20.0, 18.0),
    ]
    assert_rows(
        loyalty.cohort_retention(spark, folder),
        [(date(2024, 1, 1), *row) for row in monthly_metrics],
    )


def test_bills_for_review_and_payment_alignment_with_duplicate_labels(
    spark, folder_of, tmp_path
):
    bills = [
        (1, 1, 7, 1.0, 2.0, "Lunch"),
        (2, 1, 7, 1.0, NAN, "Lunch"),
        (3, 2, None, 5.0, 1.0, "Dinner"),
    ]
    folder = folder_of(
        tips=("idx bill_no card_no total_bill tip time", *bills),
        guests=("guest_id card_no", (1, 7), (2, 7)),
        tickets=(
            "ticket_id bill_no shares",
            (1, 1, [0.5, None, 2.0]),
            (2, 1, [NAN]),
            (3, 3, [1.0]),
        ),
    )
    review_df = selections.write_bills_for_review(spark, folder, str(tmp_path / "out"))
    assert review_df.columns == as_type(SCHEMAS["tips"]).names
    assert_rows(review_df.select("idx"), [(1,), (3,)])
    bills_df, payments_df, _ = alignment.align_payments(spark, folder)
    assert_rows(
        bills_df.select("bill_no", "idx"), [*[(1, 1), (1, 2)] * 2, (2, 3), (3, None)]
    )
    assert_rows(
        payments_df, [*[(1, 1, 2.5), (1, 2, None)] * 2, (2, None, None), (3, 3, 1.0)]
    )


def test_exact_numbers(spark, folder_of):
    large_int = 2**53 + 1
    max_long = 2**63 - 1
    boundary_id = 9_223_372_036_855
    entries = [
        (1, 5, str(large_int), "0.10"),
        (2, 5, "2.0", "9999999999999999.99"),
        (3, 5, str(max_long), "0.005"),
    ]
    entries += [
        (4, 5, str(-max_long), "1e16"),
        (5, None, "1", "1"),
        (boundary_id, -(10**6), "2.5", "25e-1"),
    ]
    folder = folder_of(
        form_entries=(
            "entry_id venue_id diners_text amount_text",
            *entries,
            (max_long, 0),
        )
    )
    one_tenth = Decimal("0.10")
    max_decimal = Decimal("9999999999999999.99")
    total = Decimal("10000000000000000.09")
    expected = [
        (1, large_int, one_tenth, 1_000_005, 2 * one_tenth, large_int, one_tenth),
        (2, 2, max_decimal, 2_000_005, 2 * max_decimal, large_int + 2, total),
        (3, max_long, None, 3_000_005, None, None, total),
        (4, -max_long, None, 4_000_005, None, large_int + 2, total),
        (5, 1, 10 * one_tenth, None, 20 * one_tenth, None, None),
        (
            boundary_id,
            None,
            25 * one_tenth,
            (boundary_id - 1) * 10**6,
            50 * one_tenth,
            None,
            25 * one_tenth,
        ),
        (max_long, *[None] * 6),
    ]
    result = conversions.exact_numbers(spark, folder)
    assert_rows(result, expected)
    assert [dtype for _, dtype in result.dtypes[2::2]] == [
        "decimal(18,2)",
        *["decimal(28,2)"] * 2,
    ]


def test_to_datetime_iso(spark, folder_of):
    valid_inputs = {
        " 20240310 ": datetime(2024, 3, 10),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:01.123456789": datetime(2024, 3, 10, 2, 30, 1, 123456),
        "2024-03-10T02:30:00.5-0130": datetime(2024, 3, 10, 4, 0, 0, 500000),
        "2024-03-10T02:30+18": datetime(2024, 3, 9, 8, 30),
        "0001-01-01T01:00+01:00": datetime.min,
    }
    invalid_inputs = [
        "nan",
        "2024-03-10Z",
        "20240310T02:30",
        "2024-03-10T02",
        "2024-03-10T02:30.5",
        "2023-02-29",
    ]
    invalid_inputs += [
        "2024-03-10T02:30+18:01",
        "0001-01-01T00:00+01",
        "9999-12-31T23:59-01",
        "20240310\n",
    ]
    invalid_inputs += [
        "2024-03-10 02:30:01.1234567890",
        "2024-03-10t02:30",
        "2024-03-10T24:00",
    ]
    inputs = [*valid_inputs, *invalid_inputs, None, "", "  "]
    folder = folder_of(
        form_entries=("entry_id visit_text sent_text", *zip(range(99), inputs, inputs))
    )
    expected = [
        (entry_id, column_name, valid_inputs.get(text), text in invalid_inputs)
        for entry_id, text in enumerate(inputs)
        for column_name in ("visit_text", "sent_text")
    ]
    assert_rows(conversions.to_datetime_iso(spark, folder), expected)
    with pytest.raises(SparkRuntimeException, match="to a timestamp: nan"):
        conversions.to_datetime_iso(spark, folder, strict=True).collect()

"""Validate each query against its reference SQL or a brute-force reference implementation."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException

from rowmark import LabelError
from rowmark.restaurant import (
    alignment,
    conversions,
    encodings,
    gaps,
    groups,
    inspection,
    labels,
    loyalty,
    merges,
    reports,
    reshaping,
    selections,
    streams,
    time_series,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    sample_folder,
)

QUERY_SQL_PAIRS = [
    (selections.tips_select_head, selections.TIPS_SELECT_HEAD_SQL),
    (selections.tips_rate_head, selections.TIPS_RATE_HEAD_SQL),
    (selections.tips_dinner_head, selections.TIPS_DINNER_HEAD_SQL),
    (selections.tips_dinner_mask_counts, selections.TIPS_DINNER_MASK_COUNTS_SQL),
    (selections.tips_dinner_mask_head, selections.TIPS_DINNER_HEAD_SQL),
    (selections.compare_isin_masks, selections.COMPARE_ISIN_MASKS_SQL),
    (selections.insert_drop, selections.INSERT_DROP_SQL),
    (selections.select_dtypes, selections.SELECT_DTYPES_SQL),
    (selections.arithmetic, selections.ARITHMETIC_SQL),
    (selections.eval_assign, selections.EVAL_ASSIGN_SQL),
    (inspection.series_summary, inspection.SERIES_SUMMARY_SQL),
    (inspection.shape, inspection.SHAPE_SQL),
    (inspection.profile, inspection.PROFILE_SQL),
    (inspection.is_unique, inspection.IS_UNIQUE_SQL),
    (inspection.from_columns, inspection.FROM_COLUMNS_SQL),
    (gaps.isna_notna, gaps.ISNA_NOTNA_SQL),
    (gaps.dropna, gaps.DROPNA_SQL),
    (gaps.fillna_constant, gaps.FILLNA_CONSTANT_SQL),
    (labels.get_label, labels.GET_LABEL_SQL),
    (labels.reindex, labels.REINDEX_SQL),
    (labels.slice_labels, labels.SLICE_LABELS_SQL),
    (labels.cross_section, labels.CROSS_SECTION_SQL),
    (labels.take_labels, labels.TAKE_LABELS_SQL),
    (labels.take_labels_unanswered, labels.TAKE_LABELS_UNANSWERED_SQL),
    (labels.take_positions, labels.TAKE_POSITIONS_SQL),
    (labels.take_positions_unanswered, labels.TAKE_POSITIONS_UNANSWERED_SQL),
    (labels.reset_index, labels.RESET_INDEX_SQL),
    (labels.set_axis, labels.SET_AXIS_SQL),
    (alignment.filter_compare, alignment.FILTER_COMPARE_SQL),
    (alignment.series_filter_align, alignment.SERIES_FILTER_ALIGN_SQL),
    (alignment.align, alignment.ALIGN_SQL),
    (alignment.aligned_arithmetic, alignment.ALIGNED_ARITHMETIC_SQL),
    (alignment.aligned_tables, alignment.ALIGNED_TABLES_SQL),
    (alignment.align_repeated_labels, alignment.ALIGN_REPEATED_LABELS_SQL),
    (alignment.concat_outer, alignment.CONCAT_OUTER_SQL),
    (alignment.concat_inner, alignment.CONCAT_INNER_SQL),
    (alignment.concat_keys, alignment.CONCAT_KEYS_SQL),
    (alignment.concat_reindexed, alignment.CONCAT_REINDEXED_SQL),
    (alignment.concat_columns, alignment.CONCAT_COLUMNS_SQL),
    (merges.merge_inner, merges.MERGE_INNER_SQL),
    (merges.merge_right, merges.MERGE_RIGHT_SQL),
    (merges.merge_outer, merges.MERGE_OUTER_SQL),
    (merges.merge_sorted, merges.MERGE_SORTED_SQL),
    (merges.merge_left, merges.MERGE_LEFT_SQL),
    (merges.merge_keys_suffixes, merges.MERGE_KEYS_SUFFIXES_SQL),
    (merges.merge_index, merges.MERGE_INDEX_SQL),
    (merges.merge_indicator, merges.MERGE_INDICATOR_SQL),
    (merges.merge_validate, merges.MERGE_VALIDATE_SQL),
    (encodings.value_counts, encodings.VALUE_COUNTS_SQL),
    (encodings.unique_values, encodings.UNIQUE_VALUES_SQL),
    (encodings.duplicated, encodings.DUPLICATED_SQL),
    (encodings.factorize_dictionary, encodings.FACTORIZE_DICTIONARY_SQL),
    (encodings.factorize, encodings.FACTORIZE_SQL),
    (encodings.factorize_sorted_dictionary, encodings.FACTORIZE_SORTED_DICTIONARY_SQL),
    (encodings.factorize_sorted, encodings.FACTORIZE_SORTED_SQL),
    (encodings.cut_equal_width_histogram, encodings.CUT_EQUAL_WIDTH_HISTOGRAM_SQL),
    (encodings.cut_edges, encodings.CUT_EDGES_SQL),
    (groups.group_aggregate, groups.GROUP_AGGREGATE_SQL),
    (groups.group_quantiles, groups.GROUP_QUANTILES_SQL),
    (groups.group_transform, groups.GROUP_TRANSFORM_SQL),
    (groups.group_fit_lines, groups.GROUP_FIT_LINES_SQL),
    (groups.group_fit_fill_tips, groups.GROUP_FIT_FILL_TIPS_SQL),
    (groups.group_apply, groups.GROUP_APPLY_SQL),
    (time_series.fillna_directional, time_series.FILLNA_DIRECTIONAL_SQL),
    (time_series.shift_rows, time_series.SHIFT_ROWS_SQL),
    (time_series.rolling_rows, time_series.ROLLING_ROWS_SQL),
    (time_series.rolling_time, time_series.ROLLING_TIME_SQL),
    (time_series.whole_series_windows, time_series.WHOLE_SERIES_WINDOWS_SQL),
    (time_series.shift_dates, time_series.SHIFT_DATES_SQL),
    (time_series.resample, time_series.RESAMPLE_SQL),
    (time_series.resample_calendar, time_series.RESAMPLE_CALENDAR_SQL),
    (time_series.meter_daily_energy, time_series.METER_DAILY_ENERGY_SQL),
    (time_series.asfreq, time_series.ASFREQ_SQL),
    (time_series.asfreq_calendar, time_series.ASFREQ_CALENDAR_SQL),
    (time_series.date_range, time_series.DATE_RANGE_SQL),
    (reshaping.pivot_totals, reshaping.PIVOT_TOTALS_SQL),
    (reshaping.melt, reshaping.MELT_SQL),
    (reshaping.stack_level, reshaping.STACK_LEVEL_SQL),
    (reshaping.unstack_level, reshaping.UNSTACK_LEVEL_SQL),
    (reshaping.from_ragged_wide, reshaping.FROM_RAGGED_WIDE_SQL),
    (reshaping.from_ragged_long, reshaping.FROM_RAGGED_LONG_SQL),
    (conversions.to_numeric_coerce, conversions.TO_NUMERIC_COERCE_SQL),
    (conversions.to_numeric_ignore, conversions.TO_NUMERIC_IGNORE_SQL),
    (conversions.astype, conversions.ASTYPE_SQL),
    (conversions.to_datetime_text, conversions.TO_DATETIME_TEXT_SQL),
    (conversions.to_datetime_utc, conversions.TO_DATETIME_UTC_SQL),
    (conversions.to_datetime_embedded, conversions.TO_DATETIME_EMBEDDED_SQL),
    (conversions.to_datetime_epoch, conversions.TO_DATETIME_EPOCH_SQL),
    (conversions.to_timedelta, conversions.TO_TIMEDELTA_SQL),
    (reports.tip_rate_by_bill_band, reports.TIP_RATE_BY_BILL_BAND_SQL),
    (reports.venue_daily_trend, reports.VENUE_DAILY_TREND_SQL),
    (reports.year_over_year, reports.YEAR_OVER_YEAR_SQL),
    (reports.reconcile_tills, reports.RECONCILE_TILLS_SQL),
    (reports.takings_against_power, reports.TAKINGS_AGAINST_POWER_SQL),
    (loyalty.guest_summary_table, loyalty.GUEST_SUMMARY_TABLE_SQL),
    (loyalty.cohort_retention, loyalty.COHORT_RETENTION_SQL),
    (streams.stream_dinner_tip_rates, streams.STREAM_DINNER_TIP_RATES_SQL),
    (streams.stream_drop_duplicates, streams.STREAM_DROP_DUPLICATES_SQL),
    (streams.stream_resample, streams.STREAM_RESAMPLE_SQL),
]


def make_query_params(pairs):
    return [pytest.param(query, sql, id=query.__name__) for query, sql in pairs]


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Return the sample or edge-case data path, the latter with large groups split into blocks."""
    if request.param == "sample":
        return sample_folder("sf0.001")
    request.getfixturevalue("tiny_blocks")
    return request.getfixturevalue("awkward_folder")


@pytest.mark.parametrize(("query", "sql"), make_query_params(QUERY_SQL_PAIRS))
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


@pytest.mark.parametrize(
    "query",
    [
        conversions.to_numeric_coerce,
        conversions.to_datetime_text,
        conversions.to_timedelta,
    ],
)
def test_strict_conversions_raise_on_unparseable_value(spark, awkward_folder, query):
    with pytest.raises(SparkRuntimeException, match="cannot convert column"):
        query(spark, awkward_folder, strict=True).collect()


def test_concat_with_keep_labels_rejects_duplicate_labels(spark, awkward_folder):
    with pytest.raises(LabelError, match="repeats"):
        alignment.concat_reindexed(spark, awkward_folder, keep_labels=True)


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_profile(spark, folder):
    bills = run_sql("FROM tips", folder)
    result = collect_rows(inspection.approx_distinct_profile(spark, folder))
    assert [name for name, *_ in result] == bills.column_names
    for name, n_valid, n_distinct in result:
        values = [
            value
            for value in bills[name].to_pylist()
            if value is not None and value == value
        ]
        assert n_valid == len(values)
        assert (
            is_close_count(n_distinct, len(set(values))) and 0 < n_distinct <= n_valid
        )


def test_approx_group_aggregate(spark, folder):
    exact_sql = """
        SELECT venue_id, count(*), count(DISTINCT card_no),
               coalesce(list(total_bill) FILTER (NOT isnan(total_bill)), [])
        FROM tips WHERE venue_id IS NOT NULL GROUP BY venue_id ORDER BY venue_id
    """
    result = collect_rows(
        groups.approx_group_aggregate(spark, folder).orderBy("venue_id")
    )
    for row, (venue, n_rows, n_cards, bills) in zip(
        result, collect_rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert row[:3] == (venue, n_rows, len(bills))
        assert is_close_count(row[3], n_cards)
        for quantile, estimate in zip((0.5, 0.95), row[4:]):
            assert estimate in (bills or [None])
            assert sum(bill < estimate for bill in bills) <= (quantile + 0.01) * len(
                bills
            )
            assert sum(bill <= estimate for bill in bills) >= (quantile - 0.01) * len(
                bills
            )


def test_cut_equal_width(spark, folder):
    ratings = collect_rows(run_sql("FROM ratings", folder))
    finite_values = [
        value for _, value in ratings if value is not None and math.isfinite(value)
    ]
    low, high = min(finite_values), max(finite_values)
    edges = [
        low - (high - low) / 1000,
        low + (high - low) / 3,
        low + (high - low) / 3 * 2,
        high,
    ]

    def assign_bin(value):
        if value is None or not math.isfinite(value):
            return None, None, None
        code = sum(value > edge for edge in edges[1:3])
        return code, edges[code], edges[code + 1]

    result = encodings.cut_equal_width(spark, folder)
    assert_rows(
        result.drop("bin_label"), [(*row, *assign_bin(row[1])) for row in ratings]
    )
    bin_labels = collect_rows(result.select("code", "bin_label").distinct())
    assert (
        len(bin_labels) == len(dict(bin_labels)) == len(set(dict(bin_labels).values()))
    )


def test_group_trim_outliers(spark, folder):
    values_by_meter = defaultdict(list)
    sql = "SELECT meter_id, value FROM (SELECT DISTINCT * FROM readings) WHERE isfinite(value)"
    for meter, value in collect_rows(run_sql(sql, folder)):
        values_by_meter[meter].append(value)

    def get_trimmed_stats(values):
        inliers, n_passes = values, 0
        while len(set(inliers)) > 1:
            mean, stddev = statistics.fmean(inliers), statistics.stdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3 * stddev
            ]
            if next_inliers == inliers:
                break
            inliers, n_passes = next_inliers, n_passes + 1
        return (
            len(values),
            n_passes,
            len(inliers),
            statistics.fmean(inliers),
            min(inliers),
            max(inliers),
        )

    expected = [
        (meter, *get_trimmed_stats(values)) for meter, values in values_by_meter.items()
    ]
    assert_rows(groups.group_trim_outliers(spark, folder), expected)


def test_pivot_with_inferred_columns(spark, folder):
    sql = """
        SELECT venue_id, time, nullif(coalesce(sum(nullif(total_bill, 'nan')), 0), 'nan')
        FROM tips GROUP BY venue_id, time
    """
    totals = {
        (venue, meal): total
        for venue, meal, total in collect_rows(run_sql(sql, folder))
    }
    venues, meals = (sorted(set(values) - {None}) for values in zip(*totals))
    result = reshaping.pivot_found_columns(spark, folder)
    assert [name.split("~")[0] for name in result.columns[1:]] == [
        m or "(empty)" for m in meals
    ]
    assert_rows(
        result, [(venue, *(totals.get((venue, m)) for m in meals)) for venue in venues]
    )

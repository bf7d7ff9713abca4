"""Tests for row-based and time-based windows against a Python reference."""

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.plans.blocks import Blocks, BoundedWindow, RunningAggregate
from tests.support import INF, NAN, assert_rows, collect_column

STATS = {
    "count": len,
    "sum": sum,
    "mean": statistics.fmean,
    "min": min,
    "max": max,
    "median": statistics.median,
    "var": lambda values: statistics.variance(values) if len(values) > 1 else None,
    "std": lambda values: statistics.stdev(values) if len(values) > 1 else None,
}
START = datetime(1969, 12, 31, 22)


def drop_missing(values):
    return [value for value in values if value is not None and value == value]


def compute_statistic(stat, values, min_periods):
    values = drop_missing(values)
    return (
        STATS[stat](values) if stat == "count" or len(values) >= min_periods else None
    )


def reference_window_value(output, values, i):
    if isinstance(output, rm.Shift):
        candidates = values[i - output.periods :][:1] if i >= output.periods else []
    elif isinstance(output, rm.Fill):
        candidates = values[i:] if output.backward else values[i::-1]
    else:
        window = values[max(i + 1 - output.rows, 0) : i + 1]
        return compute_statistic(output.stat, window, output.min_periods or output.rows)
    return next(iter(drop_missing(candidates)), None)


def random_values(rng, n):
    return [rng.choice([None, NAN, *[rng.randrange(40) / 4] * 5]) for _ in range(n)]


@pytest.mark.parametrize("by", [["key"], []])
def test_row_windows_match_reference(table, any_blocks, by):
    rng = random.Random(2)
    # The consecutive nulls and the widest windows span several blocks.
    hot_key_values = [
        NAN,
        *random_values(rng, 60),
        *[None] * 30,
        *random_values(rng, 60),
        None,
    ]
    values_by_key = (
        {"hot": hot_key_values, None: random_values(rng, 40), "one": [1.0]}
        if by
        else {"hot": hot_key_values}
    )
    outputs = [rm.Shift("value", periods) for periods in (0, 1, 25, -1, -9)]
    outputs += [
        rm.Fill("value"),
        rm.Fill("value", backward=True),
        rm.Moving("value", "sum", 3),
    ]
    outputs += [
        rm.Moving("value", stat, window_size, 1)
        for stat in STATS
        for window_size in (4, 50)
    ]
    rows = [
        (key, 3 * i, value)
        for key, values in values_by_key.items()
        for i, value in enumerate(values)
    ]
    df = table("key string, idx int, value double", *rng.sample(rows, len(rows)))
    result = rm.along_series(
        df, {f"out_{i}": output for i, output in enumerate(outputs)}, "idx", by
    )
    expected = [
        (
            *row,
            *(
                reference_window_value(output, values_by_key[row[0]], row[1] // 3)
                for output in outputs
            ),
        )
        for row in rows
    ]
    assert_rows(result, expected)


def test_running_sum_does_not_double_count_block_overlap_rows(spark, tiny_blocks):
    df = spark.range(50)
    outputs = {
        "total": RunningAggregate("sum", F.col("id")),
        "before": BoundedWindow(F.lag("id", 3).over, before=3),
    }
    expected = [(n, n * (n + 1) // 2, n - 3 if n >= 3 else None) for n in range(50)]
    assert_rows(Blocks.sample(df, [], "id").evaluate(df, outputs), expected)


def test_shift_and_fill_replace_non_numeric_columns(series, tiny_blocks):
    df = series("string", None, "a", None, None, None, "b", None)
    assert collect_column(rm.fill(df, "value", "ffill", "idx"), "value") == [
        None,
        *"aaaabb",
    ]
    assert collect_column(rm.fill(df, "value", "bfill", "idx"), "value") == [
        *"aabbbb",
        None,
    ]
    assert collect_column(rm.shift(df, "value", -5, "idx"), "value") == [
        "b",
        *[None] * 6,
    ]


def test_null_order_keys_sort_last(table, tiny_blocks):
    df = table(
        "at int, idx int", *((None if idx < 5 else idx, idx) for idx in range(12))
    )
    result = rm.along_series(df, {"before": rm.Shift("idx")}, ["at", "idx"])
    assert collect_column(result, "before") == [11, 0, 1, 2, 3, None, 5, 6, 7, 8, 9, 10]


@pytest.mark.parametrize("tied", [0, 100], ids=["spread", "one hot instant"])
@pytest.mark.parametrize(
    "stats", [["count", "sum", "mean", "min", "max"], ["sum", "median", "std"]], ids=str
)
def test_time_windows_match_reference(table, any_blocks, stats, tied):
    rng = random.Random(4)
    seconds = [
        *rng.sample(range(0, 20_000, 60), 150),
        3599.999999,
        3600.000001,
        *[7230] * tied,
    ]
    timestamps = [START + timedelta(seconds=second) for second in seconds]
    keys = [rng.choice(["hot", "hot", "hot", None]) for _ in timestamps]
    rows = list(
        zip(
            range(len(timestamps)),
            keys,
            timestamps,
            random_values(rng, len(timestamps)),
        )
    )
    df = table(
        "idx int, key string, at timestamp_ntz, value double",
        *rows,
        (-1, "hot", None, 1.0),
    )

    def get_window_values(key, window_end):
        return [
            v
            for _, k, t, v in rows
            if k == key and window_end - timedelta(hours=1) < t <= window_end
        ]

    result = rm.rolling_time(
        df, "1h", {stat: ("value", stat) for stat in stats}, "at", "key", 2
    )
    assert_rows(
        result,
        [
            (
                *row,
                *(compute_statistic(s, get_window_values(*row[1:3]), 2) for s in stats),
            )
            for row in rows
        ],
    )


def test_rolling_time_spans_bucket_boundaries_in_sparse_series(spark):
    timestamp_expr = "timestampadd(MINUTE, 20 * id, TIMESTAMP_NTZ '1969-12-25') AS at"
    df = spark.range(1000).selectExpr("id AS idx", timestamp_expr)
    result = rm.rolling_time(df, "1h", {"oldest": ("idx", "min")}, "at")
    assert collect_column(result, "oldest") == [max(n - 2, 0) for n in range(1000)]


def test_rolling_sum_is_unaffected_by_extreme_values_outside_window(table, any_blocks):
    values = [1e300, 0.25, 0.25, INF, -INF, 0.25, 0.25]
    rows = [
        (i, START + timedelta(minutes=40 * i), value) for i, value in enumerate(values)
    ]
    df = table("idx int, at timestamp_ntz, value double", *rows)
    expected = [1e300, 1e300, 0.5, INF, None, -INF, 0.5]
    assert (
        collect_column(
            rm.rolling_time(df, "1h", {"sum": ("value", "sum")}, "at"), "sum"
        )
        == expected
    )
    row_window_df = rm.rolling(df, 2, {"sum": ("value", "sum")}, "idx", min_periods=1)
    assert collect_column(row_window_df, "sum") == expected


def test_rolling_time_computes_count_median_and_std_for_dense_window(spark):
    timestamp_expr = "timestampadd(MILLISECOND, id, TIMESTAMP_NTZ '2024-01-01') AS at"
    df = spark.range(30_000).selectExpr(
        "id AS idx", timestamp_expr, "1e9 + id AS value"
    )
    aggs = {stat: ("value", stat) for stat in ("count", "median", "std")}
    result = rm.rolling_time(df, "1h", aggs, "at").selectExpr(
        "count", "median - 1e9", "std"
    )
    expected_stds = [None, *((n * (n + 1) / 12) ** 0.5 for n in range(2, 30_001))]
    assert_rows(result, [(i + 1, i / 2, std) for i, std in enumerate(expected_stds)])


@pytest.mark.parametrize(("drop_copies", "std"), [(True, None), (False, 0.0)])
def test_rolling_time_with_many_duplicate_rows(spark, drop_copies, std):
    df = spark.range(20_001).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' AS at", "0.1D AS value"
    )
    aggs = {stat: ("value", stat) for stat in ("median", "std")}
    result = rm.rolling_time(df, "1h", aggs, "at", drop_copies=drop_copies)
    assert result.select(*aggs).distinct().collect() == [(0.1, std)]


def test_rolling_sum_accumulates_in_time_order_regardless_of_other_groups(table):
    target_rows = [
        (0, i, START + timedelta(minutes=i), value)
        for i, value in enumerate([1e17, -1e17, 5.0])
    ]
    dense_rows = [(1, i, START + timedelta(seconds=i), 1.0) for i in range(2000)]
    for rows in (target_rows, target_rows + dense_rows):
        df, sum_agg = table(
            "key int, idx int, at timestamp_ntz, value double", *rows
        ), ("value", "sum")
        results = [rm.rolling_time(df, "1h", {"sum": sum_agg}, "at", "key")]
        results += [
            rm.rolling(df, n, {"sum": sum_agg}, "idx", "key", 1) for n in (12, 40)
        ]
        assert [
            collect_column(result.filter("key = 0"), "sum")[-1] for result in results
        ] == [5.0] * 3


def test_rolling_sum_preserves_integer_precision(table):
    df = table(
        "idx int, at timestamp_ntz, value bigint", (0, START, 2**53), (1, START, 1)
    )
    aggs = {"sum": ("value", "sum")}
    for result in (
        rm.rolling(df, 40, aggs, "idx", min_periods=1),
        rm.rolling_time(df, "h", aggs, "at"),
    ):
        assert collect_column(result, "sum")[-1] == 2**53 + 1


def test_rolling_windows_reject_invalid_arguments(table):
    df = table("at timestamp_ntz, value double")
    with pytest.raises(ValueError, match="fixed length"):
        rm.rolling_time(df, "M", {"sum": ("value", "sum")}, "at")
    with pytest.raises(ValueError, match="at least one row"):
        rm.rolling(df, 0, {"sum": ("value", "sum")}, "at")
    with pytest.raises(ValueError, match="stat must be"):
        rm.rolling(df, 2, {"mode": ("value", "mode")}, "at")

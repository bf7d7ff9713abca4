"""Tests for grouped aggregate, transform and apply operations."""

import random
import statistics
from fractions import Fraction

import numpy as np
import pytest

import rowmark as rm
from tests.support import INF, NAN, assert_rows, collect_rows, settings


def test_exact_quantiles_with_skewed_groups(table, any_blocks):
    rng = random.Random(5)
    groups = {
        key: [rng.randrange(60) / 2 for _ in range(n)]
        for key, n in enumerate([200, 7, 2, 1])
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None, NAN]
    ]
    probabilities = [0, 0.1, 0.5, 0.99, 1]
    aggs = {f"q{i}": ("value", rm.Quantile(q)) for i, q in enumerate(probabilities)}
    df = table("key int, value double", *rows)
    expected = [
        (key, len(set(vs)), *np.quantile(vs, probabilities).tolist())
        for key, vs in groups.items()
    ]
    assert_rows(
        rm.group_aggregate(df, "key", {"n": ("value", "nunique"), **aggs}), expected
    )


def test_global_aggregation(series):
    aggs = {stat: ("value", stat) for stat in ("sum", "median", "nunique")}
    assert collect_rows(
        rm.group_aggregate(series("int", 4, None, 1, 1, 8), [], aggs)
    ) == [(14, 2.5, 3)]
    assert collect_rows(rm.group_aggregate(series("int"), [], aggs)) == [(0, None, 0)]


def test_aggregates_handle_missing_constant_and_infinite_values(table):
    rows = [("none", NAN), ("none", None), ("both", INF), ("both", -INF), ("one", 2.0)]
    df = table("key string, value double", *rows, *[("equal", 0.1)] * 31).repartition(7)
    aggs = {stat: ("value", stat) for stat in ("size", "count", "sum", "median", "std")}
    result = rm.group_aggregate(df, "key", aggs)
    expected = [("none", 2, 0, 0.0, None, None), ("both", 2, 2, None, None, None)]
    assert_rows(
        result,
        [*expected, ("one", 1, 1, 2.0, 2.0, None), ("equal", 31, 31, 3.1, 0.1, 0.0)],
    )
    assert result.where("key = 'equal' AND std = 0").count() == 1


def test_first_and_last_skip_nulls_in_non_numeric_columns(table):
    df = table(
        "key int, a int, b int, value string",
        (1, 1, 2, "y"),
        (1, 1, 1, None),
        (1, 2, 0, "z"),
        (1, 3, 0, None),
    )
    aggs = {stat: ("value", stat) for stat in ("first", "last")}
    assert collect_rows(rm.group_aggregate(df, "key", aggs, ["a", "b"])) == [
        (1, "y", "z")
    ]


@pytest.mark.parametrize(("dropna", "total"), [(True, None), (False, 5)])
def test_dropna_controls_grouping_of_missing_keys(table, dropna, total):
    df = table("key double, value int", (1.0, 1), (None, 2), (NAN, 3))
    result = rm.group_transform(df, "key", {"total": ("value", "sum")}, dropna=dropna)
    assert_rows(result.drop("key"), [(1, 1), (2, total), (3, total)])


def test_approximate_quantiles_are_within_error_bound(spark):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS key", "(id * 7919) % 200000 AS value"
    )
    result = rm.group_aggregate(
        df, "key", {"p95": ("value", rm.Quantile(0.95, error=0.002))}
    )
    assert [row.p95 for row in result.collect()] == pytest.approx(
        [190_000] * 2, abs=402
    )


def test_apply_receives_complete_sorted_groups_across_batches(spark, table):
    rows = [
        (key, n)
        for key, size in [("a", 9), (None, 3), ("", 1), ("b", 3)]
        for n in range(size)
    ]
    df = table("key string, n int", *reversed(rows))

    def collect_values(group):
        return {"key": group["key"][:1], "ns": [group["n"].to_pylist()]}

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        result = rm.group_apply(
            df, "key", collect_values, "key string, ns array<int>", order_by="n"
        )
        assert_rows(
            result,
            [("a", list(range(9))), (None, [0, 1, 2]), ("", [0]), ("b", [0, 1, 2])],
        )


def test_apply_accepts_pandas_output_with_any_row_count(table):
    df = table("key int, n int", (1, 1), (1, 5), (1, 6), (2, 3))

    def filter_above_mean(group):
        pdf = group.to_pandas()
        return pdf[pdf.n > pdf.n.mean()]

    assert_rows(
        rm.group_apply(df, "key", filter_above_mean, "n bigint, key int"),
        [(5, 1), (6, 1)],
    )


def test_apply_handles_large_group_in_default_batched_and_resumable_modes(
    spark, any_blocks
):
    df = spark.range(400).selectExpr("id", "IF(id < 390, 0, id) AS key")

    def compute_running_total(chunk, state=None):
        ids = chunk["id"].to_numpy()
        return {"id": ids, "total": ids.cumsum() + (state[0] if state else 0.0)}

    def process_batches(batches):
        state = None
        for batch in batches:
            assert len(batch) <= 5
            yield (result := compute_running_total(batch, state))
            state = [result["total"][-1]]

    # The state vector can have any length.
    resume = rm.Resumable(
        lambda chunk: [sum(chunk["id"].to_pylist())] * 100,
        lambda a, b: [a[0] + b[0]] * 100,
    )
    modes = [
        (compute_running_total, {}),
        (process_batches, {"in_batches": True}),
        (compute_running_total, {"resume": resume}),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        for func, options in modes:
            result = rm.group_apply(
                df, "key", func, "id bigint, total double", "id", **options
            )
            assert_rows(
                result,
                [(n, n * (n + 1) / 2 if n < 390 else float(n)) for n in range(400)],
            )


@pytest.mark.parametrize("tail_values", [4096, 1])
def test_trim_outliers_matches_exact_arithmetic_at_threshold(
    table, any_blocks, tail_values
):
    def reference_trim_outliers(values: list[float]) -> tuple[int, int]:
        remaining, n_passes = list(map(Fraction, values)), 0
        while True:
            mean, variance = statistics.mean(remaining), statistics.variance(remaining)
            inliers = [
                value for value in remaining if (value - mean) ** 2 <= 9 * variance
            ]
            if inliers == remaining:
                return n_passes, len(remaining)
            remaining, n_passes = inliers, n_passes + 1

    # Up to rounding error, each group's min and max are three standard deviations from the mean.
    groups = [
        [c - d, *[c] * 17, c + d]
        for c in (0.0, 0.1, 7.3, 1e6)
        for d in (0.1, 0.7, 3.0, 1e300)
    ]
    df = table(
        "key int, value double",
        *((key, v) for key, group in enumerate(groups) for v in group),
    )
    result = rm.trim_outliers(df, "key", "value", tail_values=tail_values)
    expected = [
        (key, *reference_trim_outliers(group)) for key, group in enumerate(groups)
    ]
    assert_rows(result.select("key", "n_passes", "n_kept"), expected)


@pytest.mark.parametrize("tail_values", [1000, 1])
def test_trim_outliers_iterates_until_each_group_converges(table, tail_values):
    inliers = [1.0, 2.0, 3.0, 4.0] * 5
    groups = {
        "layers": [*inliers, 1e2, -1e9, 1e18],
        None: [*inliers, 50.0],
        "calm": inliers,
        "flat": [7.0] * 9,
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, NAN, INF]
    ]
    df = table("key string, value double", *rows, ("empty", None))
    inlier_stats = (20, statistics.fmean(inliers), 1.0, 4.0)
    expected = [
        ("layers", 23, 3, *inlier_stats),
        (None, 21, 1, *inlier_stats),
        ("calm", 20, 0, *inlier_stats),
    ]
    result = rm.trim_outliers(df, "key", "value", tail_values=tail_values)
    assert_rows(result, [*expected, ("flat", 9, 0, 9, 7.0, 7.0, 7.0)])


def test_regression_falls_back_from_group_fit_to_global_fit_to_null(table):
    rows = [
        ("a", 1.0, 3.0),
        ("a", 3.0, 7.0),
        ("b", 2.0, 8.0),
        (None, 2.0, 10.0),
        ("b", INF, 1.0),
    ]
    df = table("key string, x double, y double", *rows)
    features_df = table("key string, x double", ("a", 10.0), ("b", 10.0), (None, 0.0))
    estimates = rm.estimate_from_lines(
        features_df, rm.fit_lines(df, "key", "x", "y"), "key", "x"
    )
    assert_rows(
        estimates.drop("x"),
        [("a", "group", 21.0), ("b", "overall", 23.0), (None, "overall", 3.0)],
    )
    degenerate_fits = rm.fit_lines(df.where("x = 2"), "key", "x", "y")
    assert_rows(
        rm.estimate_from_lines(features_df, degenerate_fits, "key", "x").drop(
            "key", "x"
        ),
        [("none", None)] * 3,
    )

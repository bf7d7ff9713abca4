"""Tests for pivoting, stacking and flattening variable-length arrays and maps."""

import pytest
from pyspark.errors import SparkRuntimeException

import rowmark as rm
from tests.support import NAN, assert_rows


def test_melt_pivot_round_trip(table):
    wide_df = table("idx int, a double, b int", (1, NAN, 2), (2, 3.0, None))
    long_df = rm.melt(wide_df, "idx")
    assert_rows(long_df, [(1, "a", None), (1, "b", 2.0), (2, "a", 3.0), (2, "b", None)])
    restored_df = rm.pivot(long_df, "idx", "variable", "value", name="{column}")
    assert restored_df.columns == wide_df.columns
    assert_rows(restored_df, [(1, None, 2.0), (2, 3.0, None)])


def test_stack_unstack_round_trip_on_inner_level(table):
    wide_df = table(
        "idx int, x_a int, x_b int, y_a string", (1, 1, 2, "p"), (2, None, None, "q")
    )
    long_df = rm.stack(wide_df, "idx", "part", level="inner")
    assert_rows(long_df, [(1, "a", 1, "p"), (1, "b", 2, None), (2, "a", None, "q")])
    restored_df = rm.unstack(long_df, ["idx", "part"], "part")
    assert_rows(
        restored_df.select(wide_df.columns), [(1, 1, 2, "p"), (2, None, None, "q")]
    )
    with pytest.raises(rm.SchemaError, match="no two levels"):
        rm.stack(wide_df, [], "part")


def test_strict_pivot_rejects_duplicate_keys_even_with_null_values(table):
    df = table(
        "idx int, part string, value int", (1, "a", None), (1, "a", None), (1, "b", 1)
    )
    with pytest.raises(SparkRuntimeException, match="two rows fall into one cell"):
        rm.unstack(df, ["idx", "part"], "part", ["a", "b"]).count()
    assert_rows(rm.unstack(df, ["idx", "part"], "part", ["b"]), [(1, 1)])


def test_empty_pivot_cell_is_null_and_missing_values_sum_to_zero(table):
    df = table(
        "idx int, part string, value double",
        (1, "a", NAN),
        (2, "b", 2.0),
        (3, "c", 1.0),
    )
    wide_df = rm.pivot_table(
        df, "idx", "part", {"n": ("value", "size"), "sum": ("value", "sum")}, ["a", "b"]
    )
    assert wide_df.columns == ["idx", "a_n", "b_n", "a_sum", "b_sum"]
    assert_rows(wide_df, [(1, 1, None, 0.0, None), (2, None, 1, None, 2.0)])


def test_inferred_pivot_values_produce_unique_column_names(table):
    df = table(
        "idx int, part string, value int",
        *((1, part, 1) for part in ["a", "A", "", "idx", None]),
    )
    wide_df = rm.pivot(df, "idx", "part", "value", name="{column}")
    assert wide_df.columns == ["idx", "(empty)", "A", "a~2", "idx~2"]


def test_high_cardinality_pivot_to_columns_or_map(spark):
    df = spark.range(1500).selectExpr("id % 2 AS idx", "id", "-id AS value")
    wide_df = rm.pivot(df, "idx", "id", "value", name="{column}")
    assert wide_df.columns == ["idx", *map(str, range(1500))]
    assert_rows(
        wide_df,
        [(i, *(-n if n % 2 == i else None for n in range(1500))) for i in (0, 1)],
    )
    maps = dict(rm.pivot_map(df, "idx", "id", "value").collect())
    assert maps == {i: {n: -n for n in range(i, 1500, 2)} for i in (0, 1)}
    with pytest.raises(SparkRuntimeException, match="two rows fall into one cell"):
        rm.pivot(df.union(df), "idx", "id", "value")


def test_stack_allows_separator_in_level_values(table):
    df = table("idx int, total_bill_cash int, total_bill_gift_card int", (1, 2, 3))
    levels = {"total_bill_gift_card": ("total_bill", "gift_card")}
    long_df = rm.stack(df, "idx", "channel", level="inner", levels=levels)
    assert long_df.columns == ["idx", "channel", "total_bill"]
    assert_rows(long_df, [(1, "cash", 2), (1, "gift_card", 3)])


def test_date_is_cast_to_utc_midnight_when_combined_with_zoned_timestamp(spark):
    df = spark.sql(
        "SELECT 1 AS idx, DATE '2024-03-10' AS a_at, TIMESTAMP '2024-03-10 00:00:00Z' AS b_at"
    )
    concat_df = rm.concat([df.selectExpr(f"{name} AS at") for name in ("a_at", "b_at")])
    for long_df in (
        rm.stack(df, "idx", "side"),
        rm.melt(df, "idx", value_name="at"),
        concat_df,
    ):
        assert_rows(long_df.selectExpr("unix_seconds(at)"), [(1710028800,)] * 2)


def test_flattens_variable_length_maps_and_arrays(series):
    map_df = series("map<string, double>", {"a": 1.0, "b": NAN}, {"c": 2.0}, None)
    assert_rows(
        rm.spread_entries(map_df, "value", ["a", "b"]),
        [(0, 1.0, None), (1, None, None), (2, None, None)],
    )
    long_df = rm.explode_list(map_df, "value", "idx").drop("pos")
    assert_rows(
        long_df, [(0, "a", 1.0), (0, "b", None), (1, "c", 2.0), (2, None, None)]
    )
    array_df = series("array<string>", ["x", "y", "z"], [], None)
    wide_df = rm.spread_list(array_df, "value", ["first"], rest="rest")
    assert_rows(wide_df, [(0, "x", ["y", "z"]), (1, None, []), (2, None, [])])
    with pytest.raises(rm.SchemaError):
        rm.spread_entries(array_df, "value", ["a"])

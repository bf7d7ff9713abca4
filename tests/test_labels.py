"""Tests for row numbering, index labels, distinct values and data profiling."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

import rowmark as rm
from tests.support import INF, NAN, assert_rows, collect_column, collect_rows


def test_row_numbers_are_consecutive_with_skewed_nullable_leading_key(
    table, tiny_blocks
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, "", "\uffee", "🎁"]), n)
        for n in rng.sample(range(999), 300)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    indexed_df = rm.reset_index(table("name string, n int", *rows), ["name", "n"])
    assert_rows(indexed_df, [(i, *row) for i, row in enumerate(sorted_rows)])


def test_row_numbers_are_stable_after_filter_join_and_coalesce(spark, tiny_blocks):
    indexed_df = rm.reset_index(spark.range(0, 600, 3), "id")
    keys_df = spark.range(0, 600, 30)
    result = (
        indexed_df.coalesce(2)
        .filter("id % 2 = 0")
        .join(keys_df, "id")
        .select("id", "index")
    )
    assert_rows(result, [(n, n // 3) for n in range(0, 600, 30)])


def test_sort_and_number_is_ordered_and_repeatable_for_nondeterministic_input(spark):
    indexed_df = rm.sort_and_number(
        spark.range(200).select(F.uuid().alias("u")), [F.desc("u")], "pos"
    )
    rows = collect_rows(indexed_df)
    assert (
        rows
        == list(enumerate(sorted((u for _, u in rows), reverse=True)))
        == collect_rows(indexed_df)
    )


def test_set_axis_aligns_by_position_and_requires_equal_lengths(series, table):
    df = series("int", 1, 2, 3)
    labels_df = table("n int, label string", (30, "c"), (10, "a"), (20, "b"))
    result = rm.set_axis(df, "idx", labels_df, "label", "n")
    assert_rows(result.select("label", "value"), [("a", 1), ("b", 2), ("c", 3)])
    with pytest.raises(rm.LabelError, match="2 labels do not fit a table of 3"):
        rm.set_axis(df, "idx", labels_df.filter("n > 10"), "label", "n")
    with pytest.raises(rm.LabelError):
        rm.set_columns(df, ["a", "b"], index="idx")


def test_lookup_default_applies_to_unmatched_labels_not_missing_values(table):
    df = table("idx bigint, value double", (7, 3.0), (8, NAN), (None, 9.0))
    result = df.agg(
        *(rm.value_at(df, "value", "idx", label, -1) for label in (7, 8, 0))
    )
    assert collect_rows(result) == [(3, None, -1)]
    labels_df = table("idx bigint", (7,), (7,), (8,), (0,), (None,))
    expected = [
        (7, True, 3.0),
        (7, True, 3.0),
        (8, True, None),
        (0, False, -1.0),
        (None, False, -1.0),
    ]
    assert_rows(rm.get_labels(df, "idx", labels_df, -1), expected)


def test_reindex_rejects_duplicate_labels(table):
    df = table("idx int, value int", (1, 1), (1, 2))
    with pytest.raises(rm.LabelError, match="'idx': 1"):
        rm.reindex(df, "idx", df)
    with pytest.raises(rm.LabelError, match="'idx': 1"):
        rm.get_labels(df, "idx", df.select("idx"))


def test_reindex_matches_null_and_nan_labels(table):
    df = table("idx double, value int", (NAN, 5))
    labels_df = table("idx double", (None,), (1.0,))
    assert_rows(
        rm.reindex(df, "idx", labels_df, 0.5, "added"),
        [(None, 5.0, False), (1.0, 0.5, True)],
    )


def test_slice_labels_supports_unbounded_ranges_and_partial_keys(table):
    days = [date(2024, 1, n) for n in (1, 2, 3)]
    df = table("day date, slot int", *((day, slot) for day in days for slot in (1, 2)))
    index = ["day", "slot"]
    assert rm.slice_labels(df, index, start=(days[0], 2), stop=days[1]).count() == 3
    assert rm.slice_labels(df, index, stop=(days[2], 0)).count() == 4
    assert rm.slice_labels(df, index, days[2], days[0]).count() == 0
    with pytest.raises(rm.LabelError):
        rm.slice_labels(df, "day", (days[0], 1))


def test_factorize_by_first_appearance_or_in_sort_order(series):
    letters = series("string", "b", "b", "a", "c", "b", None)
    codes, dictionary = rm.factorize(letters, "value", "idx")
    assert collect_column(codes, "code") == [0, 0, 1, 2, 0, -1]
    assert_rows(dictionary, enumerate("bac"))
    codes, dictionary = rm.factorize(letters, "value", sort=True, na_sentinel=None)
    assert collect_column(codes, "code") == [1, 1, 0, 2, 1, None]
    assert_rows(dictionary, enumerate("abc"))


def test_distinct_operations_normalize_missing_values_and_signed_zeros(series):
    df = series("double", NAN, 0.0, None, INF, -0.0, 0.0)
    assert_rows(rm.unique(df, "value", "idx"), [(0, None, 0), (1, 0.0, 1), (2, INF, 3)])
    assert_rows(rm.value_counts(df, "value"), [(0.0, 3, 0), (INF, 1, 1)])
    assert_rows(
        rm.value_counts(df, "value", dropna=False),
        [(0.0, 3, 0), (None, 2, 1), (INF, 1, 2)],
    )
    assert collect_column(rm.factorize(df, "value", "idx").codes, "code") == [
        -1,
        0,
        -1,
        1,
        0,
        0,
    ]
    assert_rows(rm.uniqueness(df), [("idx", 6, 6, True), ("value", 6, 3, False)])


@pytest.mark.parametrize(
    ("keep", "flagged"),
    [("first", [2, 4, 5]), ("last", [0, 1, 4]), (False, [0, 1, 2, 4, 5])],
)
def test_duplicated_respects_keep_option(series, keep, flagged):
    df = series("double", NAN, 0.0, None, INF, -0.0, 0.0)
    assert (
        collect_column(
            rm.duplicated(df, "value", "idx", keep).filter("duplicated"), "idx"
        )
        == flagged
    )


def test_drop_duplicates_preserves_entire_row_including_missing_values(table):
    df = table(
        "key int, idx int, a string, b double",
        (1, 1, "old", 1.0),
        (1, 2, None, NAN),
        (None, 3, "x", 2.0),
    )
    assert_rows(
        rm.drop_duplicates(df, "key", "idx", "last"),
        [(1, 2, None, NAN), (None, 3, "x", 2.0)],
    )
    assert_rows(
        rm.drop_duplicates(df, "key", "idx"), [(1, 1, "old", 1.0), (None, 3, "x", 2.0)]
    )


def test_is_unique_allows_at_most_one_missing_value(series):
    for values, expected in [
        ([], (False, True)),
        ([1.0, NAN], (True, True)),
        ([None, NAN], (True, False)),
    ]:
        df = series("double", *values)
        assert collect_rows(
            df.agg(rm.hasnans(df, "value"), rm.is_unique(df, "value"))
        ) == [expected]


def test_shape_and_profile(table):
    df = table(
        "idx int, text string, x float", (0, "NaN", NAN), (1, None, None), (2, "", 1.0)
    )
    assert collect_rows(rm.shape(df, "idx")) == [(3, 2, 6, False)]
    profile_df = rm.profile(df).select(
        "column_name", "type_family", "n_valid", "n_missing"
    )
    assert collect_rows(profile_df) == [
        ("idx", "integer", 3, 0),
        ("text", "string", 2, 1),
        ("x", "float", 1, 2),
    ]


def test_approx_cardinality_is_within_tolerance_for_large_input(spark):
    df = spark.range(300_000).selectExpr(
        "id", "string(id % 40000) AS text", "double(NULL) AS empty"
    )
    estimates = {name: n for name, _, n in collect_rows(rm.approx_cardinality(df))}
    assert estimates == pytest.approx(
        {"id": 300_000, "text": 40_000, "empty": 0}, rel=0.03
    )

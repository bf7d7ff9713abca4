"""Verify that operator results do not depend on column names."""

from datetime import datetime, timedelta

import pytest

import rowmark as rm
from tests.support import NAN, assert_rows, collect_rows

# Each operator takes a DataFrame and the names of its index, key, timestamp and value columns.
OPERATORS = {
    "head": lambda df, i, k, t, v: rm.head(df, i, seek=True),
    "to_numeric": lambda df, i, k, t, v: rm.to_numeric(df, k, "ignore"),
    "eval_assign": lambda df, i, k, t, v: rm.eval_assign(df, "one = 1"),
    "cut": lambda df, i, k, t, v: df.select(rm.cut(df, v, 2).code),
    "uniqueness": lambda df, i, k, t, v: rm.uniqueness(df).drop("column_name"),
    "value_counts": lambda df, i, k, t, v: rm.value_counts(df, v),
    "unique": lambda df, i, k, t, v: rm.unique(df, v, [t, i]).drop("first"),
    "factorize": lambda df, i, k, t, v: rm.factorize(df, k, i).codes,
    "duplicated": lambda df, i, k, t, v: rm.duplicated(df, [k, v], i),
    "drop_duplicates": lambda df, i, k, t, v: rm.drop_duplicates(df, v, i),
    "reset_index": lambda df, i, k, t, v: rm.reset_index(df, [k, v, i]),
    "reindex": lambda df, i, k, t, v: rm.reindex(df, i, df),
    "merge": lambda df, i, k, t, v: rm.merge(df, df, "outer", on=k, sort=True),
    "align": lambda df, i, k, t, v: rm.align(df, df, i).right,
    "concat": lambda df, i, k, t, v: rm.concat(
        [df, rm.drop(df, k)], i, ignore_index=True
    ),
    "group_transform": lambda df, i, k, t, v: rm.group_transform(
        df, k, {"m": (v, "median")}
    ),
    "trim_outliers": lambda df, i, k, t, v: rm.trim_outliers(df, k, v, tail_values=1),
    "fit_lines": lambda df, i, k, t, v: rm.estimate_from_lines(
        df, rm.fit_lines(df, k, i, v), k, i
    ),
    "melt": lambda df, i, k, t, v: rm.melt(df, k, [i, v], "what", "amount").drop(
        "what"
    ),
    "pivot": lambda df, i, k, t, v: rm.pivot(df, i, k, v),
    "fill": lambda df, i, k, t, v: rm.fill(df, v, "ffill", [t, i], k),
    "rolling": lambda df, i, k, t, v: rm.rolling(df, 40, {"m": (v, "mean")}, i, k, 1),
    "rolling_time": lambda df, i, k, t, v: rm.rolling_time(
        df, "h", {"m": (v, "mean")}, t, k
    ),
    "time_spread": lambda df, i, k, t, v: rm.rolling_time(
        df, "h", {"m": (v, "median"), "s": (v, "std")}, t, k
    ),
    "integrate": lambda df, i, k, t, v: rm.integrate(df, "5min", v, t, "2min", k),
    "resample": lambda df, i, k, t, v: rm.resample(
        df, "min", {v: (v, "last")}, t, k, i
    ),
    "asfreq": lambda df, i, k, t, v: rm.asfreq(df, "min", {v: (v, "bfill")}, t, k, i),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_reserved_words_and_special_characters_in_column_names(
    table, tiny_blocks, name
):
    start = datetime(2024, 1, 1)
    rows = [
        (
            n,
            str(n % 3 // 2),
            start + timedelta(minutes=n),
            NAN if n % 7 == 0 else float(n % 5),
        )
        for n in range(24)
    ]
    df = table("a int, b string, c timestamp_ntz, d double", *rows)
    expected = collect_rows(OPERATORS[name](df, *df.columns))
    special_names = ["count", "it's `k`.x", "select", "v.w {0} %"]
    assert_rows(OPERATORS[name](df.toDF(*special_names), *special_names), expected)

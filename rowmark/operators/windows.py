"""Row-based lags, fills and rolling statistics.

``along_series`` evaluates any combination of them in a single shuffle. A series may be of any
length, and a table without a series key is treated as one series. Long series are split into blocks
as described in ``rowmark.plans.blocks``, which eagerly counts and samples the key columns.
"""

import math
import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.functions.missing import valid
from rowmark.functions.statistics import (
    MOVING_STATS,
    PARTIAL_AGGREGATES,
    median_of_sorted,
    finalize_moving_stat,
    widen_for_sum,
)
from rowmark.operators.missing import nulls_for_missing
from rowmark.plans.blocks import Blocks, BoundedWindow, RunningAggregate
from rowmark.plans.joins import lookup
from rowmark.plans.lineage import checkpoint
from rowmark.schema import Names, quote_identifiers, as_list, col, get_column_type

# Limits on splitting a window into subwindows: the maximum count and the minimum size in rows.
_MAX_SUBWINDOWS = 32
_MIN_SUBWINDOW_ROWS = 16


class _WindowPlan(NamedTuple):
    """A ``result`` built from intermediate columns, named by content so outputs can share them."""

    result: Column
    first: Mapping[str, BoundedWindow | RunningAggregate]
    then: Mapping[str, BoundedWindow] = {}


class Shift(NamedTuple):
    """The value ``periods`` rows earlier, or later if negative."""

    column: str
    periods: int = 1

    def plan(self, df: DataFrame) -> _WindowPlan:
        name = f"__lag_{self.periods}_{self.column}"
        n = self.periods
        shifted = BoundedWindow(
            F.lag(valid(df, self.column), n).over, before=max(n, 0), after=max(-n, 0)
        )
        return _WindowPlan(col(name), {name: shifted})


class Fill(NamedTuple):
    """A forward fill of missing values, or a backward fill if ``backward`` is set."""

    column: str
    backward: bool = False

    def plan(self, df: DataFrame) -> _WindowPlan:
        name = f"__{'next' if self.backward else 'previous'}_{self.column}"
        return _WindowPlan(
            col(name),
            {name: RunningAggregate("last", valid(df, self.column), self.backward)},
        )


class Moving(NamedTuple):
    """One of ``MOVING_STATS`` over the last ``rows`` rows, skipping missing values.

    Except for 'count', the result is null if the window has fewer than ``min_periods`` values.
    ``min_periods`` defaults to the window size.
    """

    column: str
    stat: str
    rows: int
    min_periods: int | None = None

    def plan(self, df: DataFrame) -> _WindowPlan:
        require_choice("stat", self.stat, MOVING_STATS)
        if self.rows < 1:
            raise ValueError("a moving window needs at least one row")
        values = valid(df, self.column)
        kind = PARTIAL_AGGREGATES.get(self.stat)
        count_plan = self._from_pieces("count", F.count(values))
        if kind == "sum":
            stat_plan = self._from_pieces(
                kind, F.try_sum(widen_for_sum(df, self.column))
            )
        elif kind:
            stat_plan = self._from_pieces(kind, F.call_function(kind, values))
        elif self.stat == "median":
            name = self._name("sorted", self.rows)
            collected = _build_trailing_window(self.rows, F.collect_list(values))
            sorted_values = BoundedWindow(
                lambda window: F.sort_array(collected.build(window)), collected.before
            )
            stat_plan = _WindowPlan(median_of_sorted(col(name)), {name: sorted_values})
        else:
            name = self._name("var", self.rows)
            stat_plan = _WindowPlan(
                col(name),
                {
                    name: _build_trailing_window(
                        self.rows, F.var_samp(values.cast("double"))
                    )
                },
            )
        min_periods = self.rows if self.min_periods is None else self.min_periods
        dtype = get_column_type(df, self.column)
        result = finalize_moving_stat(
            self.stat, count_plan.result, stat_plan.result, min_periods, dtype
        )
        return _WindowPlan(
            result,
            {**count_plan.first, **stat_plan.first},
            {**count_plan.then, **stat_plan.then},
        )

    def _from_pieces(self, kind: str, aggregate: Column) -> _WindowPlan:
        """Plan the aggregate over subwindows, because Spark rescans the whole frame for every row.
        Splitting a 400-row window into 20 subwindows of 20 rows takes 40 reads instead of 400.
        """
        size = max(
            math.isqrt(self.rows),
            math.ceil(self.rows / _MAX_SUBWINDOWS),
            _MIN_SUBWINDOW_ROWS,
        )
        subwindows = {
            offset: min(size, self.rows - offset)
            for offset in reversed(range(0, self.rows, size))
        }
        partials = {
            self._name(kind, n): _build_trailing_window(n, aggregate)
            for n in subwindows.values()
        }
        lags = [
            F.lag(col(self._name(kind, n)), offset) for offset, n in subwindows.items()
        ]
        name = self._name(kind, self.rows)
        return _WindowPlan(
            col(name),
            partials,
            {name: _merge_subwindows(kind, lags, self.rows)} if lags[1:] else {},
        )

    def _name(self, kind: str, rows: int) -> str:
        return f"__{kind}_{rows}_{self.column}"


def along_series(
    df: DataFrame,
    outputs: Mapping[str, Shift | Fill | Moving],
    order_by: Names,
    by: Names = (),
    drop_copies: bool = False,
    short_series: bool = False,
) -> DataFrame:
    """Add or replace a column for each of the ``outputs``, computed per series key ``by``.

    ``drop_copies`` deduplicates rows on all columns. This is cheaper than passing
    ``df.distinct()``, which would be recomputed for sampling. ``short_series`` skips sampling when
    the caller knows the series length is bounded, for example at one row per day.
    """
    df = nulls_for_missing(df, by)
    if short_series:
        blocks = Blocks(as_list(by), as_list(order_by))
    else:
        blocks = Blocks.sample(df, by, order_by, drop_copies)
    large_shifts = [
        output
        for output in outputs.values()
        if isinstance(output, Shift) and blocks.is_far(output.periods)
    ]
    plans = {name: output.plan(df) for name, output in outputs.items()}
    first_stage = {
        name: expr for plan in plans.values() for name, expr in plan.first.items()
    }
    second_stage = {
        name: expr for plan in plans.values() for name, expr in plan.then.items()
    }
    join_shifts = {
        name: output for output in large_shifts for name in output.plan(df).first
    }
    window_exprs = {
        name: expr for name, expr in first_stage.items() if name not in join_shifts
    }
    input_df = df.distinct() if drop_copies else df
    evaluated_df = blocks.evaluate(
        input_df,
        window_exprs | (_build_position_windows() if large_shifts else {}),
        second_stage,
    )
    if large_shifts:
        evaluated_df = _join_cross_block_shifts(evaluated_df, as_list(by), join_shifts)
    results = {name: plan.result for name, plan in plans.items()}
    return evaluated_df.withColumns(results).drop(*first_stage, *second_stage)


def shift(
    df: DataFrame, columns: Names, periods: int, order_by: Names, by: Names = ()
) -> DataFrame:
    """Lag ``columns`` by ``periods`` rows, or lead them if ``periods`` is negative."""
    return along_series(
        df, {name: Shift(name, periods) for name in as_list(columns)}, order_by, by
    )


def fill(
    df: DataFrame, columns: Names, method: str, order_by: Names, by: Names = ()
) -> DataFrame:
    """Forward-fill ('ffill') or backward-fill ('bfill') the missing values in ``columns``."""
    require_choice("method", method, ["ffill", "bfill"])
    outputs = {
        name: Fill(name, backward=method == "bfill") for name in as_list(columns)
    }
    return along_series(df, outputs, order_by, by)


def rolling(
    df: DataFrame,
    rows: int,
    aggs: Mapping[str, tuple[str, str]],
    order_by: Names,
    by: Names = (),
    min_periods: int | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add a rolling statistic over the last ``rows`` rows for each ``name: (column, stat)``."""
    outputs = {name: Moving(*aggs[name], rows, min_periods) for name in aggs}
    return along_series(df, outputs, order_by, by, drop_copies)


def _build_position_windows() -> dict[str, BoundedWindow | RunningAggregate]:
    """Build the windows for a row's position: the running count with ties, minus later ties."""
    ties_after = BoundedWindow(
        lambda window: F.count("*").over(window) - F.row_number().over(window)
    )
    return {"__through": RunningAggregate("sum", F.lit(1)), "__ties_after": ties_after}


def _join_cross_block_shifts(
    rows: DataFrame, by: list[str], shifts: Mapping[str, Shift]
) -> DataFrame:
    """Compute shifts that exceed the block overlap with a self-join on row position."""
    numbered_df = rows.withColumn("__place", F.expr("__through - __ties_after")).drop(
        *_build_position_windows()
    )
    result_df = numbered_df = checkpoint(numbered_df)
    for name, (column, periods) in shifts.items():
        shifted_cols = (col("__place") + periods).alias("__place"), valid(
            numbered_df, column
        ).alias(name)
        result_df = lookup(
            result_df,
            numbered_df.select(*quote_identifiers(by), *shifted_cols),
            [*by, "__place"],
        )
    return result_df.drop("__place")


def _build_trailing_window(rows: int, aggregate: Column) -> BoundedWindow:
    return BoundedWindow(
        lambda window: aggregate.over(window.rowsBetween(1 - rows, 0)), before=rows - 1
    )


def _merge_subwindows(kind: str, lags: list[Column], rows: int) -> BoundedWindow:
    """Merge the partial aggregates of the subwindows into the aggregate of the full window."""

    def build(window: WindowSpec) -> Column:
        partials = [lag.over(window) for lag in lags]
        if kind in ("min", "max"):
            return F.least(*partials) if kind == "min" else F.greatest(*partials)
        return reduce(operator.add, map(F.zeroifnull, partials))

    return BoundedWindow(build, before=rows - 1)

"""Frequency conversion and date shifts. Timezone-aware timestamps are interpreted in UTC."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    from_micros,
    to_micros,
)
from rowmark.functions.frequency import FixedFrequency, Frequency, parse_frequency
from rowmark.functions.missing import notna
from rowmark.operators.distinct import drop_duplicates
from rowmark.operators.grouping import ZERO_WHEN_EMPTY, Aggregations, group_aggregate
from rowmark.operators.missing import dropna, nulls_for_missing
from rowmark.plans.blocks import Blocks, NextValue, BoundedWindow, RunningAggregate
from rowmark.plans.numbering import explode_range
from rowmark.schema import (
    Names,
    quote_identifiers,
    as_list,
    col,
    require_distinct_names,
    get_column_type,
)


def shift_dates(df: DataFrame, time: str, periods: int, freq: str) -> Column:
    """Return the ``time`` column shifted by ``periods`` steps of ``freq``.

    Calendar shifts preserve the time of day. Month shifts preserve the day, clamped to month end.
    """
    return from_micros(
        parse_frequency(freq).shift(to_micros(df, time), periods),
        get_column_type(df, time),
    )


def resample(
    df: DataFrame,
    freq: str,
    aggs: Aggregations,
    time: str,
    by: Names = (),
    tie_break: Names = (),
    name: str | None = None,
    empty_periods: bool = True,
) -> DataFrame:
    """Aggregate each series by period, with the period start in ``name`` (default: ``time``).

    See ``group_aggregate`` for ``aggs``; 'first' and 'last' order by time, then ``tie_break``.
    Rows with a missing timestamp or series key are dropped. ``empty_periods`` includes the empty
    periods between the first and last period of each series. Disable it for streaming DataFrames.
    """
    frequency = parse_frequency(freq)
    keys = as_list(by)
    name = name or time
    require_distinct_names([*keys, name, *aggs])
    valid_df = dropna(df, subset=[*keys, time]).withColumn(
        "__period", frequency.period(to_micros(df, time))
    )
    order_by = [time, *as_list(tie_break)]
    periods_df = group_aggregate(
        valid_df, [*keys, "__period"], aggs, order_by, dropna=False
    )
    if empty_periods:
        periods_df = _add_empty_periods(
            periods_df, _build_period_blocks(valid_df, keys, frequency), aggs
        )
    period_start = from_micros(
        frequency.period_start(col("__period")), get_column_type(df, time)
    )
    return periods_df.select(
        *quote_identifiers(keys),
        period_start.alias(name),
        *quote_identifiers(list(aggs)),
    )


def asfreq(
    df: DataFrame,
    freq: str,
    outputs: Mapping[str, tuple[str, str | None]],
    time: str,
    by: Names = (),
    tie_break: Names = (),
    name: str | None = None,
) -> DataFrame:
    """Reindex each series to a regular grid spanning its time range, without aggregating.

    Each ``name: (column, method)`` in ``outputs`` reads the column from the row exactly at the grid
    point (None), the latest row at or before it ('ffill') or the earliest at or after it ('bfill').
    Rows with the same timestamp are deduplicated, keeping the last by ``tie_break`` or, by default,
    the one with the greatest values. The key columns are sampled eagerly.

    Each row generates the grid points up to the next row, so the grid itself is never shuffled.
    Long gaps are split across multiple tasks.
    """
    frequency = parse_frequency(freq)
    keys = as_list(by)
    name = name or time
    require_distinct_names([*keys, name, *outputs])
    for _, method in outputs.values():
        require_choice("method", method, [None, "ffill", "bfill"])
    columns = list(dict.fromkeys(column for column, _ in outputs.values()))
    series_df = nulls_for_missing(df, keys + columns).filter(notna(df, time))
    blocks = Blocks.sample(series_df, keys, time)
    series_df = drop_duplicates(
        series_df, [*keys, time], tie_break or columns, keep="last"
    )

    event_time = col("__now")
    window_exprs = {
        "__origin": RunningAggregate("min", event_time),
        "__next": NextValue(event_time),
    }
    for column, method in outputs.values():
        if method == "bfill":
            window_exprs[f"__next_{column}"] = NextValue(col(column))
    series_df = blocks.evaluate(
        series_df.withColumn("__now", to_micros(df, time)), window_exprs
    )

    origin = col("__origin")
    end_time = F.coalesce("__next", event_time + 1)
    step_range = frequency.points_before(origin, event_time), frequency.points_before(
        origin, end_time
    )
    grid_time = frequency.point(origin, col("__step"))

    def build_output(column: str, method: str | None) -> Column:
        if method == "ffill":
            return col(column)
        exact_match = F.when(grid_time == event_time, col(column))
        return (
            exact_match.otherwise(col(f"__next_{column}"))
            if method == "bfill"
            else exact_match
        )

    return explode_range(series_df, *step_range, "__step", keys).select(
        *quote_identifiers(keys),
        from_micros(grid_time, get_column_type(df, time)).alias(name),
        *(build_output(*outputs[output]).alias(output) for output in outputs),
    )


def integrate(
    df: DataFrame,
    freq: str,
    column: str,
    time: str,
    hold: str,
    by: Names = (),
    tie_break: Names = (),
) -> DataFrame:
    """Compute the integral and time-weighted mean for every period in each series' time range.

    Each value is carried forward to the next observation, for at most the fixed duration ``hold``;
    the last value has zero duration. Missing values are skipped, and duplicate timestamps keep the
    last row by ``tie_break``. Each output row has the period start as ``time``, the duration
    covered by a value as ``covered_micros``, the ``integral`` in value-hours, and the ``mean``,
    which is null if the period has no coverage. The key columns are sampled eagerly.
    """
    frequency = parse_frequency(freq)
    max_hold = parse_frequency(hold)
    keys = as_list(by)
    if not isinstance(max_hold, FixedFrequency):
        raise ValueError(f"a value holds for a fixed length, unlike {hold!r}")
    aggs = {"covered_micros": ("__held", "sum"), "integral": ("__amount", "sum")}
    require_distinct_names([*keys, time, *aggs, "mean"])
    valid_df = dropna(df, subset=[*keys, time, column])
    deduplicated_df = drop_duplicates(
        valid_df, [*keys, time], tie_break or column, keep="last"
    )
    event_time, period = col("__now"), col("__period")
    intervals_df = Blocks.sample(valid_df, keys, time).evaluate(
        deduplicated_df.withColumn("__now", to_micros(df, time)),
        {"__next": BoundedWindow(F.lead(event_time).over, after=1)},
    )
    end_time = F.least(F.coalesce("__next", event_time), event_time + max_hold.micros)
    overlapping_periods = F.sequence(
        frequency.period(event_time),
        frequency.period(F.greatest(event_time, end_time - 1)),
    )
    overlap_micros = F.least(end_time, frequency.period_start(period + 1)) - F.greatest(
        event_time, frequency.period_start(period)
    )
    segments_df = intervals_df.withColumn(
        "__period", F.explode(overlapping_periods)
    ).withColumns(
        {
            "__held": overlap_micros,
            "__amount": F.when(
                overlap_micros > 0, col(column) * (overlap_micros / MICROS_PER_HOUR)
            ),
        }
    )
    periods_df = group_aggregate(segments_df, [*keys, "__period"], aggs, dropna=False)
    blocks = _build_period_blocks(
        valid_df.withColumn("__period", frequency.period(to_micros(df, time))),
        keys,
        frequency,
    )
    return _add_empty_periods(periods_df, blocks, aggs).select(
        *quote_identifiers(keys),
        from_micros(frequency.period_start(period), get_column_type(df, time)).alias(
            time
        ),
        *aggs,
        F.try_divide("integral", col("covered_micros") / MICROS_PER_HOUR).alias("mean"),
    )


def _build_period_blocks(
    df: DataFrame, keys: list[str], frequency: Frequency
) -> Blocks:
    """Sample block boundaries only for sub-minute periods; longer ones aggregate to few rows."""
    is_sub_minute = frequency.shortest < MICROS_PER_MINUTE
    return (
        Blocks.sample(df, keys, "__period")
        if is_sub_minute
        else Blocks(keys, ["__period"])
    )


def _add_empty_periods(
    periods_df: DataFrame, blocks: Blocks, aggs: Aggregations
) -> DataFrame:
    """Fill gaps by exploding each period up to the next, avoiding a join against a time grid."""
    with_next_df = blocks.evaluate(
        periods_df, {"__next": BoundedWindow(F.lead("__period").over, after=1)}
    )
    stop = F.expr("coalesce(__next, __period + 1)")
    exploded_df = explode_range(
        with_next_df, col("__period"), stop, "__slot", blocks.by
    )
    is_observed = F.expr("__slot = __period")
    updates = {"__period": col("__slot")}
    for name, (_, stat) in aggs.items():
        fill_value = F.lit(0 if stat in ZERO_WHEN_EMPTY else None).cast(
            get_column_type(periods_df, name)
        )
        updates[name] = F.when(is_observed, col(name)).otherwise(fill_value)
    return exploded_df.withColumns(updates)

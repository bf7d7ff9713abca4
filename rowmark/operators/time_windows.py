"""Rolling statistics over time-based windows.

A sliding frame rescans the whole window for every row, which is quadratic for dense series.
Instead, time is split into buckets of the window length, and each window combines a prefix of the
current bucket with a suffix of the previous one, both computed as running aggregates::

    bucket k - 1                    bucket k
    |.........(=====================|=========t]..................|
              t - length

Each row is replicated to the same offset in the next bucket, where the replicas at later offsets
form the previous bucket's suffix. Values are never subtracted from a total, so a huge or infinite
value has no effect once it leaves the window. Long series are partitioned by bucket, and oversized
buckets are further split into blocks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.functions.clock import to_micros
from rowmark.functions.frequency import FixedFrequency, parse_frequency
from rowmark.functions.missing import notna, valid
from rowmark.functions.statistics import (
    MOVING_STATS,
    PARTIAL_AGGREGATES,
    finalize_moving_stat,
    widen_for_sum,
)
from rowmark.operators.missing import nulls_for_missing
from rowmark.operators.time_medians import compute_rolling_medians
from rowmark.plans.blocks import Blocks, RunningAggregate
from rowmark.plans.joins import lookup
from rowmark.schema import (
    Names,
    quote_identifiers,
    as_list,
    col,
    other_columns,
    require_distinct_names,
    get_column_type,
)


def rolling_time(
    df: DataFrame,
    length: str,
    aggs: Mapping[str, tuple[str, str]],
    time: str,
    by: Names = (),
    min_periods: int = 1,
    drop_copies: bool = False,
) -> DataFrame:
    """Add a statistic over ``(t - length, t]`` for each ``name: (column, stat)`` in ``aggs``.

    Rows with the same series key and timestamp share a window; rows with no timestamp are dropped.
    Statistics other than 'count' are null with fewer than ``min_periods`` values. ``drop_copies``
    removes exact duplicate rows first. Timestamps are counted and sampled eagerly.

    See ``rowmark.operators.time_medians`` for the 'median' algorithm. All other statistics take
    constant time per row and do not require a window to fit in memory.
    """
    frequency = parse_frequency(length)
    if not isinstance(frequency, FixedFrequency):
        raise ValueError(f"a moving window needs a fixed length, unlike {length!r}")
    for _, stat in aggs.values():
        require_choice("stat", stat, MOVING_STATS)
    require_distinct_names([*df.columns, *aggs])
    micros = to_micros(df, time)
    # Use 2 * (offset in bucket) + 1, so a replica sorts just before a row at the same offset.
    sort_key = F.pmod(micros, F.lit(frequency.micros)) * 2 + 1
    valid_df = nulls_for_missing(df, by).filter(notna(df, time))
    bucketed_df = valid_df.withColumns(
        {"__micros": micros, "__bucket": frequency.period(micros), "__place": sort_key}
    )
    blocks = Blocks.sample(
        bucketed_df, [*as_list(by), "__bucket"], "__place", drop_copies
    )
    base_df = enriched_df = bucketed_df.distinct() if drop_copies else bucketed_df

    def get_columns_for_stats(*stats: str) -> list[str]:
        return list(
            dict.fromkeys(column for column, stat in aggs.values() if stat in stats)
        )

    partial_aggs = {
        f"__{kind}_{column}": _build_partial_aggregate(enriched_df, column, kind)
        for column, stat in aggs.values()
        for kind in ("count", PARTIAL_AGGREGATES.get(stat, "count"))
    }
    for column in get_columns_for_stats("var", "std"):
        enriched_df = lookup(
            enriched_df,
            _compute_bucket_anchors(bucketed_df, blocks.by, column),
            blocks.by,
        )
        partial_aggs |= _build_partial_moments(enriched_df, column)
    totals_df = _join_window_totals(enriched_df, blocks, partial_aggs)
    for column in get_columns_for_stats("median"):
        values = valid(df, column)
        name = f"__median_{column}"
        medians_df = compute_rolling_medians(
            base_df, as_list(by), values, frequency.micros, name
        )
        totals_df = lookup(totals_df, medians_df, [*as_list(by), "__micros"])

    def build_output(column: str, stat: str) -> Column:
        needs_variance = stat in ("var", "std")
        aggregate = (
            _merge_variance(column)
            if needs_variance
            else col(f"__{PARTIAL_AGGREGATES.get(stat, stat)}_{column}")
        )
        return finalize_moving_stat(
            stat,
            col(f"__count_{column}"),
            aggregate,
            min_periods,
            get_column_type(df, column),
        )

    return totals_df.select(
        *quote_identifiers(df.columns), *(build_output(*aggs[n]).alias(n) for n in aggs)
    )


def _build_partial_aggregate(df: DataFrame, column: str, kind: str) -> RunningAggregate:
    """Build the running aggregate for the count, sum, min or max of a column."""
    if kind == "count":
        return RunningAggregate("sum", notna(df, column).cast("bigint"))
    return RunningAggregate(
        kind, widen_for_sum(df, column) if kind == "sum" else valid(df, column)
    )


def _compute_bucket_anchors(
    df: DataFrame, bucket_keys: list[str], column: str
) -> DataFrame:
    """Return each bucket's first and last valid value; any non-empty prefix or suffix has one."""
    value = valid(df, column).cast("double")
    sort_key = F.when(value.isNotNull(), col("__place"))
    return df.groupBy(quote_identifiers(bucket_keys)).agg(
        F.min_by(value, sort_key).alias(f"__own_anchor_{column}"),
        F.max_by(value, sort_key).alias(f"__previous_anchor_{column}"),
    )


def _build_partial_moments(df: DataFrame, column: str) -> dict[str, RunningAggregate]:
    """Build moments about the anchors, so squares stay small and constant values give exactly 0."""
    partial_aggs = {}
    for side in ("own", "previous"):
        anchor = col(f"__{side}_anchor_{column}")
        offset = valid(df, column).cast("double") - anchor
        partial_aggs[f"__{side}_anchor_{column}"] = RunningAggregate("max", anchor)
        partial_aggs[f"__{side}_offsets_{column}"] = RunningAggregate("sum", offset)
        partial_aggs[f"__{side}_squares_{column}"] = RunningAggregate(
            "sum", offset * offset
        )
    return partial_aggs


def _merge_variance(column: str) -> Column:
    """Merge prefix and suffix moments into a sample variance (Chan, Golub and LeVeque)."""

    def get_moments(side: str) -> tuple[Column, ...]:
        n = col(f"__count_{column}__{side}")
        anchor, sum_offsets, sum_squares = (
            col(f"__{side}_{component}_{column}__{side}")
            for component in ("anchor", "offsets", "squares")
        )
        mean_offset = F.try_divide(sum_offsets, n)
        return (
            n,
            anchor,
            mean_offset,
            F.zeroifnull(sum_squares - mean_offset * sum_offsets),
        )

    (n_a, anchor_a, mean_offset_a, m2_a), (n_b, anchor_b, mean_offset_b, m2_b) = map(
        get_moments, ("own", "previous")
    )
    m2_between = F.try_divide(
        F.pow(anchor_a - anchor_b + mean_offset_a - mean_offset_b, 2) * n_a * n_b,
        n_a + n_b,
    )
    return F.try_divide(
        m2_a + m2_b + F.zeroifnull(m2_between), n_a + F.zeroifnull(n_b) - 1
    )


def _join_window_totals(
    df: DataFrame, blocks: Blocks, partial_aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    if not blocks.has_heavy_ties:
        contributions_df = df.withColumns(
            {name: agg.values for name, agg in partial_aggs.items()}
        )
        return _compute_window_totals(contributions_df, blocks, partial_aggs)
    # Skewed timestamps have too many rows for one task, so pre-aggregate to one row per timestamp.
    timestamp_keys = [*blocks.by, "__place"]
    agg_exprs = (
        agg.aggregate(agg.values).alias(name) for name, agg in partial_aggs.items()
    )
    preaggregated_df = df.groupBy(quote_identifiers(timestamp_keys)).agg(*agg_exprs)
    return lookup(
        df.drop(*partial_aggs),
        _compute_window_totals(preaggregated_df, blocks, partial_aggs),
        timestamp_keys,
    )


def _compute_window_totals(
    df: DataFrame, blocks: Blocks, partial_aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Replace each column named in ``partial_aggs`` with its aggregate over the row's window.

    Also adds the partial results for the current and previous bucket, in columns ending in
    ``__own`` and ``__previous``.
    """
    is_replica = col("__is_echo")
    running_aggs, totals = {}, {}
    for name, agg in partial_aggs.items():
        current_name = f"{name}__own"
        previous_name = f"{name}__previous"
        running_aggs[current_name] = RunningAggregate(
            agg.kind, F.when(~is_replica, col(name))
        )
        running_aggs[previous_name] = RunningAggregate(
            agg.kind, F.when(is_replica, col(name)), backward=True
        )
        totals[name] = agg.continued(col(previous_name), col(current_name))
    replicated_df = _replicate_to_next_bucket(df, [*blocks.by, *partial_aggs])
    return (
        blocks.evaluate(replicated_df, running_aggs)
        .filter(~is_replica)
        .withColumns(totals)
    )


def _replicate_to_next_bucket(df: DataFrame, required_columns: list[str]) -> DataFrame:
    """Add a replica of each row to the next bucket, with only ``required_columns`` populated."""
    is_replica = col("__is_echo")
    updates = {
        name: F.when(~is_replica, col(name))
        for name in other_columns(df, required_columns)
    }
    updates["__bucket"] = col("__bucket") + is_replica.cast("int")
    updates["__place"] = col("__place") - is_replica.cast("int")
    return df.selectExpr("*", "explode(array(false, true)) AS __is_echo").withColumns(
        updates
    )

"""Grouped aggregations and transforms."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rowmark.errors import require_choice
from rowmark.functions.missing import valid
from rowmark.functions.statistics import (
    SUMMARY_STATS,
    approx_distinct,
    interpolate,
    variance_to_stat,
    build_summary_aggregate,
)
from rowmark.operators import missing
from rowmark.operators.distinct import build_order_key
from rowmark.plans.blocks import Blocks, RunningAggregate
from rowmark.plans.joins import skew_aware_lookup, lookup
from rowmark.plans.lineage import checkpoint
from rowmark.schema import (
    Names,
    quote_identifiers,
    as_list,
    col,
    get_columns_by_type,
    require_distinct_names,
    type_family,
    get_column_type,
)


class Quantile(NamedTuple):
    """The exact quantile ``q``, interpolated between the two nearest values.

    A positive ``error`` requests an approximate quantile instead: an observed value whose relative
    rank error is at most ``error``.
    """

    q: float
    error: float = 0.0


Stat = str | Quantile
Aggregations = Mapping[str, tuple[str, Stat]]

STATS = (*SUMMARY_STATS, "size", "first", "last", "median", "nunique", "approx_nunique")
# These stats return 0 for a group with no values. All others return null.
ZERO_WHEN_EMPTY = ("size", "count", "sum", "nunique", "approx_nunique")

# SQL for computing stats from pre-aggregated value counts.
_VALUE_COUNT_STATS_SQL = {
    "size": "coalesce(sum(__rows), 0)",
    "count": "coalesce(sum(__n), 0)",
    "nunique": "count(__value)",
    "approx_nunique": "count(__value)",
    "sum": "coalesce(sum(__value * __n), 0)",
    "mean": "nanvl(try_divide(sum(double(__value) * __n), sum(__n)), NULL)",
    "min": "min(__value)",
    "max": "max(__value)",
    "first": "min_by(__value, IF(__n > 0, __first, NULL))",
    "last": "max_by(__value, IF(__n > 0, __last, NULL))",
}


def group_aggregate(
    df: DataFrame,
    by: Names,
    aggs: Aggregations,
    order_by: Names = (),
    dropna: bool = True,
) -> DataFrame:
    """Return one row per group, with a column for each ``name: (column, stat)`` in ``aggs``.

    A stat is one of ``STATS`` or a ``Quantile``. All except 'size' ignore missing values. 'first'
    and 'last' are ordered by ``order_by``. With ``dropna``, rows with a missing key are excluded.

    No stat collects a group's values into a single task. Exact quantiles and distinct counts are
    computed from value counts. For quantiles, the counts are materialized eagerly and reused for
    a numeric column's other stats, so the input is scanned once.
    """
    keys = as_list(by)
    require_distinct_names([*keys, *aggs])
    cleaned_df = (
        missing.dropna(df, subset=keys)
        if dropna
        else missing.nulls_for_missing(df, keys)
    )
    aggs = {
        name: (c, Quantile(0.5) if stat == "median" else stat)
        for name, (c, stat) in aggs.items()
    }
    exact_quantile_columns = {
        column for column, stat in aggs.values() if _is_exact_quantile(stat)
    }
    exact_quantile_columns &= set(get_columns_by_type(cleaned_df, ["integer", "float"]))
    direct_aggs, value_count_aggs = [], {}
    for name, (column, stat) in aggs.items():
        if _is_approx_quantile(stat):
            direct_aggs.append(
                _build_approx_quantile(cleaned_df, column, stat, aggs).alias(name)
            )
        elif (
            stat == "nunique"
            or isinstance(stat, Quantile)
            or column in exact_quantile_columns
        ):
            value_count_aggs.setdefault(column, {})[name] = stat
        else:
            direct_aggs.append(
                _build_aggregate(cleaned_df, column, stat, order_by).alias(name)
            )
    agg_dfs = (
        [cleaned_df.groupBy(*quote_identifiers(keys)).agg(*direct_aggs)]
        if direct_aggs
        else []
    )
    agg_dfs += [
        _aggregate_from_value_counts(cleaned_df, keys, c, stats, order_by)
        for c, stats in value_count_aggs.items()
    ]
    if not agg_dfs:
        raise ValueError("aggs must name at least one aggregate")
    result_df = agg_dfs[0]
    for agg_df in agg_dfs[1:]:
        result_df = lookup(result_df, agg_df, keys)
    return (
        result_df.select(quote_identifiers([*keys, *aggs]))
        if value_count_aggs
        else result_df
    )


def group_transform(
    df: DataFrame,
    by: Names,
    aggs: Aggregations,
    order_by: Names = (),
    dropna: bool = True,
) -> DataFrame:
    """Add each group's ``group_aggregate`` results to every row in that group.

    The statistics are computed eagerly and joined back. Unlike a window function, this never
    buffers a large group in one task, and the input rows are not shuffled when there are few groups.
    """
    require_distinct_names([*df.columns, *aggs])
    stats_df = checkpoint(group_aggregate(df, by, aggs, order_by, dropna))
    return skew_aware_lookup(
        df if dropna else missing.nulls_for_missing(df, by), stats_df, by
    )


def _is_approx_quantile(stat: Stat) -> bool:
    return isinstance(stat, Quantile) and stat.error > 0


def _is_exact_quantile(stat: Stat) -> bool:
    return isinstance(stat, Quantile) and not _is_approx_quantile(stat)


def _build_approx_quantile(
    df: DataFrame, column: str, quantile: Quantile, aggs: Aggregations
) -> Column:
    """Build an approximate quantile, reusing one expression per column so Spark keeps one sketch."""
    stats = [
        stat
        for name, stat in aggs.values()
        if name == column and _is_approx_quantile(stat)
    ]
    probabilities = [float(stat.q) for stat in stats]
    accuracy = 1 / min(stat.error for stat in stats)
    return F.percentile_approx(valid(df, column), probabilities, int(accuracy) + 1)[
        stats.index(quantile)
    ]


def _build_aggregate(df: DataFrame, column: str, stat: str, order_by: Names) -> Column:
    values = valid(df, column)
    require_choice("stat", stat, STATS)
    if stat == "size":
        return F.count("*")
    if stat == "approx_nunique":
        return approx_distinct(values)
    if stat in ("first", "last"):
        agg_func = F.min_by if stat == "first" else F.max_by
        return agg_func(values, F.when(values.isNotNull(), build_order_key(order_by)))
    return build_summary_aggregate(stat, values, get_column_type(df, column))


def _aggregate_from_value_counts(
    df: DataFrame,
    keys: list[str],
    column: str,
    stats: Mapping[str, Stat],
    order_by: Names,
) -> DataFrame:
    """Compute one column's stats from each value's count and its first and last occurrence."""
    values = valid(df, column)
    agg_exprs = [F.count("*").alias("__rows"), F.count(values).alias("__n")]
    if {"first", "last"} & set(stats.values()):
        agg_exprs += [
            F.min(build_order_key(order_by)).alias("__first"),
            F.max(build_order_key(order_by)).alias("__last"),
        ]
    counts_df = df.groupBy(*quote_identifiers(keys), values.alias("__value")).agg(
        *agg_exprs
    )
    if any(isinstance(stat, Quantile) for stat in stats.values()):
        running_aggs = {
            "__through": RunningAggregate("sum", col("__n")),
            "__onward": RunningAggregate("sum", col("__n"), backward=True),
            "__sum_through": RunningAggregate("sum", F.expr("double(__value) * __n")),
        }
        counts_df = checkpoint(counts_df)
        counts_df = Blocks.sample(counts_df, keys, "__value").evaluate(
            counts_df, running_aggs
        )
    stat_exprs = (
        _build_stat_from_counts(stat, get_column_type(df, column)).alias(name)
        for name, stat in stats.items()
    )
    return counts_df.groupBy(*quote_identifiers(keys)).agg(*stat_exprs)


def _build_stat_from_counts(stat: Stat, dtype: DataType) -> Column:
    if isinstance(stat, Quantile):
        return _build_exact_quantile(stat.q)
    require_choice("stat", stat, STATS)
    if stat in ("var", "std"):
        # Welford's algorithm, using the running mean. The minimum contributes 0, or NaN if infinite.
        term_sql = "__n * pow(__value - __sum_through / __through, 2) * __through / (__through - __n)"
        guarded_term_sql = f"IF(__through > __n, {term_sql}, 0D * __value)"
        return variance_to_stat(
            stat, F.expr(f"try_divide(sum({guarded_term_sql}), sum(__n) - 1)")
        )
    if stat == "sum" and type_family(dtype) == "float":
        return F.expr("nanvl(coalesce(sum(double(__value) * __n), 0D), NULL)")
    return F.expr(_VALUE_COUNT_STATS_SQL[stat])


def _build_exact_quantile(q: float) -> Column:
    """Build an exact quantile from value counts and their forward and backward cumulative sums."""
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, unlike {q}")
    rank_sql = f"{float(q)}D * (__through + __onward - __n - 1)"
    lower = F.expr(f"min(IF(__through > floor({rank_sql}), double(__value), NULL))")
    upper = F.expr(f"min(IF(__through > ceil({rank_sql}), double(__value), NULL))")
    return interpolate(lower, upper, F.expr(f"max({rank_sql} % 1)"))

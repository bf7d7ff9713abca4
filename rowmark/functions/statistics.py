"""Grouped and moving-window statistics that ignore missing values.

Callers must convert NaN to null first. Infinities follow floating-point rules, and undefined
results are null. Variance and standard deviation are sample statistics (divisor n - 1).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType

from rowmark.errors import require_choice
from rowmark.functions.missing import nan_to_null, valid
from rowmark.schema import type_family, get_column_type

SUMMARY_STATS = ("count", "sum", "mean", "min", "max", "var", "std")
MOVING_STATS = (*SUMMARY_STATS, "median")

# Statistics that can be merged from partial aggregates over window segments, mapped to the
# aggregate each one needs in addition to the count.
PARTIAL_AGGREGATES = {
    "count": "count",
    "sum": "sum",
    "mean": "sum",
    "min": "min",
    "max": "max",
}

# A HyperLogLog sketch with 2**14 registers averages under 1% error and is exact at low cardinality.
_SKETCH_BITS = 14


def build_summary_aggregate(stat: str, values: Column, dtype: DataType) -> Column:
    """Build the aggregate for one of ``SUMMARY_STATS``. An empty sum is 0, and true counts as 1.

    All use a fixed-size aggregation buffer, so Spark can partially aggregate before the shuffle.
    """
    require_choice("stat", stat, SUMMARY_STATS)
    if stat in ("var", "std"):
        # Merging partial variances leaves a small floating-point error when all values are equal.
        range_sign = F.signum(F.max(values).cast("double") - F.min(values))
        return variance_to_stat(stat, F.var_samp(values) * range_sign)
    if stat in ("sum", "mean"):
        if type_family(dtype) == "boolean":
            values = values.cast("int")
            dtype = IntegerType()
        result = (
            F.coalesce(F.sum(values), F.lit(0).cast(dtype))
            if stat == "sum"
            else F.avg(values)
        )
        return nan_to_null(result) if type_family(dtype) == "float" else result
    return {"count": F.count, "min": F.min, "max": F.max}[stat](values)


def widen_for_sum(df: DataFrame, col_name: str) -> Column:
    """Cast a column to a type wide enough to avoid precision loss and overflow in a moving sum."""
    widened_types = {
        "integer": "decimal(19,0)",
        "decimal": get_column_type(df, col_name),
    }
    return valid(df, col_name).cast(
        widened_types.get(type_family(get_column_type(df, col_name)), "double")
    )


def finalize_moving_stat(
    stat: str, count: Column, aggregate: Column, min_periods: int, dtype: DataType
) -> Column:
    """Finalize one of ``MOVING_STATS``. All but 'count' are null below ``min_periods`` values.

    ``aggregate`` is the window's sum for 'mean', its variance for 'std', and otherwise the
    statistic itself. Integer and decimal sums are exact, or null if they overflow the widened
    result type.
    """
    if stat == "count":
        return count
    if stat in ("var", "std"):
        aggregate = variance_to_stat(stat, aggregate)
    elif stat == "mean":
        aggregate = nan_to_null(aggregate.cast("double") / count)
    elif stat == "sum" and type_family(dtype) == "integer":
        aggregate = aggregate.try_cast("bigint")
    elif stat == "sum" and type_family(dtype) == "decimal":
        aggregate = aggregate.try_cast(
            DecimalType(min(dtype.precision + 10, 38), dtype.scale)
        )
    elif stat == "sum":
        aggregate = nan_to_null(aggregate)
    return F.when(count >= max(min_periods, 1), aggregate)


def median_of_sorted(values: Column) -> Column:
    n = F.size(values)
    low, high = (
        F.get(values, F.shiftright(end, 1)).cast("double") for end in (n - 1, n)
    )
    return interpolate(low, high, 0.5)


def interpolate(low: Column, high: Column, weight: Column | float) -> Column:
    """Linearly interpolate between ``low`` (at ``weight`` 0) and ``high`` (at ``weight`` 1)."""
    return F.when(low == high, low).otherwise(
        nan_to_null(low * (1 - weight) + high * weight)
    )


def approx_distinct(values: Column) -> Column:
    """Estimate the distinct count with a HyperLogLog aggregate, capped at the non-null count."""
    sketch = F.hll_sketch_agg(
        F.when(values.isNotNull(), F.xxhash64(values)), _SKETCH_BITS
    )
    return F.least(F.hll_sketch_estimate(sketch), F.count(values))


def variance_to_stat(stat: str, variance: Column) -> Column:
    """Return the variance for 'var' or its square root for 'std'."""
    return nan_to_null(variance if stat == "var" else F.sqrt(variance))

"""Count, drop and fill missing values. See ``windows.fill`` for forward and backward fill."""

import math
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
)

from rowmark.errors import require_choice
from rowmark.functions.clock import literal
from rowmark.functions.masks import all_of, any_of
from rowmark.functions.missing import notna, valid, valid_sql
from rowmark.schema import Names, as_list, common_type, type_family, get_column_type

_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}


def count_present(df: DataFrame, columns: Names) -> Column:
    """Count the non-missing values across ``columns`` in each row."""
    terms = [f"int({valid_sql(df, name)} IS NOT NULL)" for name in as_list(columns)]
    return F.expr(" + ".join(terms) or "0")


def dropna(
    df: DataFrame,
    how: str = "any",
    thresh: int | None = None,
    subset: Names | None = None,
) -> DataFrame:
    """Drop the rows in which 'any' or 'all' of the ``subset`` columns are missing.

    With ``thresh``, keep the rows that have at least that many non-missing values instead.
    """
    require_choice("how", how, ["any", "all"])
    columns = df.columns if subset is None else as_list(subset)
    if thresh is not None:
        return df.filter(count_present(df, columns) >= thresh)
    notna_conditions = [notna(df, name) for name in columns]
    return df.filter(
        all_of(notna_conditions) if how == "any" else any_of(notna_conditions)
    )


def fillna(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill missing values with the constant or expression given for each column.

    Numeric columns are widened if needed to fit the fill value, e.g. 1.5 in an integer column.
    """
    filled_columns = {
        name: F.coalesce(*coerce_with_fill_value(df, name, value))
        for name, value in values.items()
    }
    return df.withColumns(filled_columns)


def coerce_with_fill_value(
    df: DataFrame, name: str, fill_value: object
) -> tuple[Column, Column]:
    """Cast a column's valid values and ``fill_value`` to a common type that preserves both."""
    dtype = get_column_type(df, name)
    fill_expr = literal(fill_value)
    if type_family(dtype) in ("integer", "decimal") and not _fits_dtype(
        fill_value, dtype
    ):
        fill_type = df.select(fill_expr).schema[0].dataType
        dtype = (
            common_type([dtype, fill_type])
            if isinstance(fill_type, NumericType)
            else dtype
        )
    return valid(df, name).cast(dtype), fill_expr.cast(dtype)


def nulls_for_missing(df: DataFrame, columns: Names) -> DataFrame:
    """Normalize NaN to null in ``columns`` so that all missing values form a single key."""
    float_columns = [
        name
        for name in as_list(columns)
        if type_family(get_column_type(df, name)) == "float"
    ]
    return (
        df.withColumns({name: valid(df, name) for name in float_columns})
        if float_columns
        else df
    )


def _fits_dtype(value: object, dtype: IntegralType | DecimalType) -> bool:
    """Check whether ``value`` is a numeric scalar that fits ``dtype`` without rounding or overflow."""
    if type(value) not in (int, float, Decimal) or not math.isfinite(value):
        return False
    if isinstance(dtype, DecimalType):
        unscaled_value = Fraction(str(value)) * 10**dtype.scale
        limit = 10**dtype.precision
    else:
        unscaled_value = Fraction(value)
        limit = 2 ** (_INTEGER_BITS[dtype] - 1)
    return unscaled_value.denominator == 1 and abs(unscaled_value) < limit

"""Helpers for missing values: null in any type, and NaN in floating-point types.

Spark treats NaN as a regular value that sorts above all others and propagates through sums.
Operators therefore read their operands through ``valid``, but leave pass-through columns unchanged.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.schema import quote_identifier, type_family, get_column_type


def valid_sql(df: DataFrame, col_name: str) -> str:
    """Return the SQL expression for ``valid``."""
    is_float = type_family(get_column_type(df, col_name)) == "float"
    return (
        f"nanvl({quote_identifier(col_name)}, NULL)"
        if is_float
        else quote_identifier(col_name)
    )


def valid(df: DataFrame, col_name: str) -> Column:
    """Return the column with missing values normalized to null."""
    return F.expr(valid_sql(df, col_name))


def notna(df: DataFrame, col_name: str) -> Column:
    """Test for non-missing values. The result is never null and supports predicate pushdown."""
    predicate_sql = f"{quote_identifier(col_name)} IS NOT NULL"
    if type_family(get_column_type(df, col_name)) == "float":
        predicate_sql += f" AND NOT isnan({quote_identifier(col_name)})"
    return F.expr(predicate_sql)


def isna(df: DataFrame, col_name: str) -> Column:
    """Test for missing values. Zero, empty strings and the string 'NaN' do not count as missing."""
    return ~notna(df, col_name)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null in a floating-point expression."""
    return F.nanvl(number, F.lit(None))


def is_finite(number: Column) -> Column:
    """Test whether a number is neither NaN nor infinite. Returns null for null input."""
    return (number > -math.inf) & (number < math.inf)


def finite(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return F.when(is_finite(number), number)

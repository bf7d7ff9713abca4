"""Element-wise arithmetic that never raises on overflow or division by zero.

A missing operand or an undefined result, such as ``0 / 0``, returns null. Results are never NaN.

Results are doubles unless an integer or decimal ``dtype`` is specified. In that case, integer and
decimal operands produce the exact result, or null if ``dtype`` cannot represent it. (Spark rounds
only when the operand types require a precision above 38, and keeps at least six decimal places.)
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rowmark.errors import require_choice
from rowmark.functions.missing import nan_to_null
from rowmark.schema import as_type, col, type_family

ColumnOrNumber = Column | str | float


def _to_column(operand: ColumnOrNumber) -> Column:
    return col(operand) if isinstance(operand, str) else F.lit(operand)


def _to_double(operand: ColumnOrNumber) -> Column:
    return _to_column(operand).cast("double")


def _apply_operation(
    operation, left: ColumnOrNumber, right: ColumnOrNumber, dtype: DataType | str | None
) -> Column:
    if dtype is None:
        return nan_to_null(operation(_to_double(left), _to_double(right)))
    require_choice(
        "the family of dtype", type_family(as_type(dtype)), ["integer", "decimal"]
    )
    # Coalescing with a null decimal promotes integers to decimals wide enough to hold a product.
    widened_operands = (
        F.coalesce(_to_column(x), F.lit(None).cast("decimal(1,0)"))
        for x in (left, right)
    )
    exact_result = operation(*widened_operands)
    cast_result = exact_result.try_cast(as_type(dtype))
    return F.when(cast_result == exact_result, cast_result)


def add(
    left: ColumnOrNumber, right: ColumnOrNumber, dtype: DataType | str | None = None
) -> Column:
    """Return ``left + right``. Each operand is a Column, a column name or a number."""
    return _apply_operation(F.try_add, left, right, dtype)


def subtract(
    left: ColumnOrNumber, right: ColumnOrNumber, dtype: DataType | str | None = None
) -> Column:
    """Return ``left - right``. Each operand is a Column, a column name or a number."""
    return _apply_operation(F.try_subtract, left, right, dtype)


def multiply(
    left: ColumnOrNumber, right: ColumnOrNumber, dtype: DataType | str | None = None
) -> Column:
    """Return ``left * right``. Each operand is a Column, a column name or a number."""
    return _apply_operation(F.try_multiply, left, right, dtype)


def divide(left: ColumnOrNumber, right: ColumnOrNumber) -> Column:
    """Return ``left / right``. A nonzero number divided by zero is infinity with the same sign."""
    left, right = _to_double(left), _to_double(right)
    return nan_to_null(F.when(right == 0, left * math.inf).otherwise(left / right))


OPERATIONS = {"+": add, "-": subtract, "*": multiply, "/": divide}


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive constant in integer arithmetic, rounding toward negative infinity."""
    if divisor == 1:
        return dividend
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive constant in integer arithmetic, rounding toward positive infinity."""
    return floor_div(dividend + (divisor - 1), divisor)

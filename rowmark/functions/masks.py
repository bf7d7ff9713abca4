"""Boolean masks that are never null, so they are safe to store, negate, count or filter on."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.functions.clock import literal
from rowmark.functions.missing import notna
from rowmark.schema import col, type_family, get_column_type

_COMPARISONS = {
    "==": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def compare(df: DataFrame, col_name: str, op: str, value: object) -> Column:
    """Compare a column with a scalar. If either side is missing, only ``!=`` is true.

    Uses a plain conjunction rather than ``coalesce`` to allow predicate pushdown.
    """
    require_choice("op", op, [*_COMPARISONS, "!="])
    if op == "!=":
        return ~compare(df, col_name, "==", value)
    if _is_missing(value):
        return F.lit(False)
    return notna(df, col_name) & _COMPARISONS[op](col(col_name), literal(value))


def compare_columns(df: DataFrame, left: str, op: str, right: str) -> Column:
    """Compare two columns. As in ``compare``, only ``!=`` is true if either side is missing."""
    require_choice("op", op, [*_COMPARISONS, "!="])
    if op == "!=":
        return ~compare_columns(df, left, "==", right)
    return notna(df, left) & notna(df, right) & _COMPARISONS[op](col(left), col(right))


def isin(df: DataFrame, col_name: str, values: Sequence) -> Column:
    """Test membership in ``values``. A missing value matches only if ``values`` contains one."""
    non_missing_values = [value for value in values if not _is_missing(value)]
    if (
        type_family(get_column_type(df, col_name)) == "float"
        and 0 in non_missing_values
    ):
        # Spark uses a hash lookup for long IN lists, which distinguishes 0.0 from -0.0.
        non_missing_values += [0.0, -0.0]
    is_match = notna(df, col_name) & col(col_name).isin(
        *map(literal, non_missing_values)
    )
    return (
        is_match | ~notna(df, col_name) if any(map(_is_missing, values)) else is_match
    )


def compare_levels(
    df: DataFrame, levels: Sequence[str], op: str, key: Sequence
) -> Column:
    """Compare the leading ``levels`` with ``key`` lexicographically, using ``<=`` or ``>=``.

    Uses per-column predicates instead of a struct comparison to allow file skipping.
    """
    require_choice("op", op, ["<=", ">="])
    inclusive_match = compare(df, levels[0], op, key[0])
    if len(key) == 1:
        return inclusive_match
    strict_match = compare(df, levels[0], op[0], key[0])
    return inclusive_match & (
        strict_match | compare_levels(df, levels[1:], op, key[1:])
    )


def _is_missing(value: object) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))

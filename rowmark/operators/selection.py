"""Column selection and row filtering. These operators avoid shuffles and support pushdown."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.functions.clock import literal
from rowmark.functions.masks import compare
from rowmark.schema import (
    TYPE_FAMILIES,
    Names,
    quote_identifiers,
    as_list,
    other_columns,
    require_columns,
    require_distinct_names,
    type_family,
)

_FAMILY_GROUPS = {"number": {"integer", "float", "decimal"}, "bool": {"boolean"}}


def select_columns(df: DataFrame, columns: Names) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(df, columns)
    return df.select(quote_identifiers(columns))


def select_dtypes(
    df: DataFrame, include: Names = (), exclude: Names = (), index: Names = ()
) -> DataFrame:
    """Select the index columns and those whose type family is included and not excluded.

    Accepts the families in ``rowmark.schema.TYPE_FAMILIES``, plus 'number' for all numeric types.
    """
    included = _resolve_type_families(include)
    excluded = _resolve_type_families(exclude)
    if not included and not excluded:
        raise ValueError("give at least one of include and exclude")

    def is_selected(family: str) -> bool:
        return family not in excluded and (not included or family in included)

    index_columns = as_list(index)
    selected_columns = [
        f.name
        for f in df.schema
        if f.name in index_columns or is_selected(type_family(f.dataType))
    ]
    return df.select(quote_identifiers(selected_columns))


def assign(
    df: DataFrame, /, **columns: Column | Callable[[DataFrame], Column] | object
) -> DataFrame:
    """Add or replace columns in order, so that later ones can use earlier ones.

    Each value is a column expression, a literal, or a callable that takes the current DataFrame.
    """
    for name, value in columns.items():
        df = df.withColumn(name, literal(value(df) if callable(value) else value))
    return df


def insert(
    df: DataFrame, position: int, name: str, value: Column | object
) -> DataFrame:
    """Insert a new column at the zero-based ``position``."""
    if not 0 <= position <= len(df.columns):
        raise IndexError(
            f"position {position} is outside a table of {len(df.columns)} columns"
        )
    require_distinct_names([name, *df.columns])
    columns = quote_identifiers(df.columns)
    return df.select(
        *columns[:position], literal(value).alias(name), *columns[position:]
    )


def drop(df: DataFrame, columns: Names) -> DataFrame:
    """Drop columns. Unlike ``df.drop``, this raises an error if a column does not exist."""
    require_columns(df, columns)
    return df.select(quote_identifiers(other_columns(df, columns)))


def filter_rows(df: DataFrame, column: str, op: str, value: object) -> DataFrame:
    """Return the rows matching the ``compare`` predicate, preserving their index values."""
    return df.filter(compare(df, column, op, value))


def head(df: DataFrame, order_by: Names, n: int = 5, seek: bool = False) -> DataFrame:
    """Return the first ``n`` rows, using a per-partition top-N to avoid a full sort.

    With ``seek``, the first sort column is scanned on its own to find an upper bound, so the main
    scan can skip data using file statistics. This helps for wide stored tables, but not for join
    results, which would be computed twice.
    """
    sort_columns = quote_identifiers(order_by)
    if seek:
        leading_key = F.expr(sort_columns[0])
        upper_bound = (
            head(df.select(leading_key), as_list(order_by)[0], n)
            .agg(F.max(leading_key))
            .scalar()
        )
        df = df.filter((leading_key <= upper_bound) | leading_key.isNull())
    return df.orderBy(*map(F.asc_nulls_last, sort_columns)).limit(n)


def _resolve_type_families(names: Names) -> set[str]:
    families = set()
    for name in as_list(names):
        require_choice("a type family", name, [*TYPE_FAMILIES, *_FAMILY_GROUPS])
        families |= _FAMILY_GROUPS.get(name, {name})
    return families

"""Align DataFrames on their index columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.functions.arithmetic import OPERATIONS
from rowmark.functions.missing import valid
from rowmark.operators.merge import merge
from rowmark.operators.missing import nulls_for_missing
from rowmark.schema import (
    Names,
    quote_identifiers,
    as_list,
    other_columns,
    quote_identifier,
    require_columns,
    require_distinct_names,
)


class AlignedTables(NamedTuple):
    """Two aligned DataFrames and their combined form, ``both``, which needs one shuffle, not two."""

    left: DataFrame
    right: DataFrame
    both: DataFrame


def join_on_index(
    tables: Sequence[DataFrame],
    index: Names,
    join: str = "outer",
    in_all: str | None = None,
) -> DataFrame:
    """Join tables on ``index``, returning one row per label. Value column names must be distinct.

    ``join`` keeps the labels found in any table ('outer'), all tables ('inner'), the first ('left')
    or the last ('right'). ``in_all`` names a boolean column marking labels present in every table.

    The tables are unioned and grouped by index. This takes one shuffle for any number of tables,
    whereas chained outer joins would reshuffle the result at each step. The same aggregation
    counts each table's rows per label, and the job fails if a table has duplicate labels.
    """
    index_cols = quote_identifiers(index)
    count_cols = [f"__rows_{i}" for i in range(len(tables))]
    present_in_all = " AND ".join(f"{count_col} > 0" for count_col in count_cols)
    join_filters = {
        "outer": "true",
        "inner": present_in_all,
        "left": f"{count_cols[0]} > 0",
        "right": f"{count_cols[-1]} > 0",
    }
    require_choice("join", join, join_filters)
    if not index_cols:
        raise ValueError("index must name at least one column")
    for table in tables:
        require_columns(table, index)
    value_cols = [name for table in tables for name in other_columns(table, index)]
    require_distinct_names([*as_list(index), *value_cols, *as_list(in_all)])

    tagged = (
        table.selectExpr("*", f"{i} AS __table") for i, table in enumerate(tables)
    )
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    agg_exprs = [
        f"count_if(__table = {i}) AS {count_col}"
        for i, count_col in enumerate(count_cols)
    ]
    agg_exprs += [
        f"first({name}, true) AS {name}" for name in quote_identifiers(value_cols)
    ]
    has_duplicates = " OR ".join(f"{count_col} > 1" for count_col in count_cols)
    label_json = f"to_json(struct({', '.join(index_cols)}))"
    message = f"'labels must be unique, but ' || {label_json} || ' repeats'"
    flag_exprs = [f"{present_in_all} AS {quote_identifier(in_all)}"] if in_all else []
    return (
        nulls_for_missing(unioned, index)
        .groupBy(index_cols)
        .agg(*map(F.expr, agg_exprs))
        .filter(f"IF({has_duplicates}, raise_error({message}), {join_filters[join]})")
        .selectExpr(*index_cols, *quote_identifiers(value_cols), *flag_exprs)
    )


def align(
    left: DataFrame,
    right: DataFrame,
    index: Names,
    join: str = "outer",
    suffixes: tuple[str, str] = ("_x", "_y"),
    unique: bool = False,
) -> AlignedTables:
    """Align two DataFrames on ``index``, filling with null where one side lacks a label.

    A label with m rows on one side and n on the other produces m * n rows, as in ``merge``. With
    ``unique``, the upfront key count is skipped and a duplicate label fails the job. ``suffixes``
    disambiguate overlapping column names in the combined DataFrame only.
    """
    shared_cols = [name for name in other_columns(left, index) if name in right.columns]
    renamed = [
        table.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for table, suffix in zip((left, right), suffixes)
    ]
    if unique:
        joined = join_on_index(renamed, index, join)
    else:
        merged = merge(
            *(nulls_for_missing(table, index) for table in renamed), join, on=index
        )
        joined = merged.select(
            quote_identifiers([*as_list(index), *other_columns(merged, index)])
        )
    return AlignedTables(
        joined.select(quote_identifiers(renamed[0].columns)).toDF(*left.columns),
        joined.select(quote_identifiers(renamed[1].columns)).toDF(*right.columns),
        joined,
    )


def combine(
    left: DataFrame,
    op: str,
    right: DataFrame,
    index: Names,
    fill_value: float | Mapping[str, float | None] | None = None,
) -> DataFrame:
    """Compute ``left op right`` for '+', '-', '*' or '/', aligned by index and column name.

    A label or column absent from one side is treated as missing on that side. ``fill_value``
    behaves as in ``combine_columns``. Pass a mapping of column suffixes to fill values to get one
    set of result columns per entry in a single shuffle.
    """
    value_cols = list(
        dict.fromkeys(other_columns(left, index) + other_columns(right, index))
    )

    def select_operands(table: DataFrame, side: str) -> DataFrame:
        values = (
            quote_identifier(name) if name in table.columns else "NULL"
            for name in value_cols
        )
        cast_exprs = (
            f"double({value}) AS __{side}_{i}" for i, value in enumerate(values)
        )
        return table.selectExpr(*quote_identifiers(index), *cast_exprs)

    joined = join_on_index(
        [select_operands(left, "left"), select_operands(right, "right")], index
    )
    fill_values = fill_value if isinstance(fill_value, Mapping) else {"": fill_value}
    result_cols = []
    for suffix, fill in fill_values.items():
        for i, name in enumerate(value_cols):
            joined = combine_columns(
                joined, name + suffix, f"__left_{i}", op, f"__right_{i}", fill
            )
            result_cols.append(name + suffix)
    require_distinct_names([*as_list(index), *result_cols])
    return joined.select(quote_identifiers([*as_list(index), *result_cols]))


def combine_columns(
    df: DataFrame,
    name: str,
    left: str,
    op: str,
    right: str,
    fill_value: float | None = None,
) -> DataFrame:
    """Add a ``left op right`` column, using ``fill_value`` when exactly one operand is missing."""
    require_choice("op", op, OPERATIONS)
    a, b = valid(df, left), valid(df, right)
    if fill_value is not None:
        a, b = (
            F.coalesce(x, F.when(y.isNotNull(), fill_value))
            for x, y in ((a, b), (b, a))
        )
    return df.withColumn(name, OPERATIONS[op](a, b))

"""Concatenate DataFrames row-wise or column-wise."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmark.errors import LabelError, require_choice
from rowmark.functions.clock import literal
from rowmark.functions.missing import valid_sql
from rowmark.operators.alignment import join_on_index
from rowmark.operators.distinct import require_unique
from rowmark.plans.numbering import number_rows
from rowmark.schema import (
    Names,
    quote_identifiers,
    as_list,
    cast_sql,
    common_type,
    other_columns,
    quote_identifier,
    require_columns,
    require_distinct_names,
    type_family,
    get_column_type,
)

Tables = Sequence[DataFrame] | Mapping[object, DataFrame]


def concat(
    tables: Tables,
    index: Names = (),
    join: str = "outer",
    ignore_index: bool = False,
    keys: Sequence | None = None,
    levels: Sequence[Sequence] | None = None,
    names: Names | None = None,
    verify_integrity: bool = False,
    sort: bool = False,
) -> DataFrame:
    """Union tables by column name, keeping all columns ('outer') or only shared ones ('inner').

    Columns with mismatched types are cast to their ``common_type``. ``sort`` orders the non-index
    columns by name. The union itself requires no shuffle.

    ``keys`` (by default the keys of ``tables``, if it is a mapping) become outer index levels,
    named by ``names``, that identify each row's source. Use tuple keys for multiple levels;
    ``levels`` lists the allowed values for each. ``verify_integrity`` eagerly checks for duplicate
    labels. ``ignore_index`` replaces the index with a row number, ordered by table and then by
    label, that takes the name of the first index column.
    """
    require_choice("join", join, ["outer", "inner"])
    tables, keys = _resolve_tables_and_keys(tables, keys)
    index_cols = as_list(index)
    if (ignore_index or verify_integrity) and not index_cols:
        raise ValueError("ignore_index and verify_integrity need the index")
    for table in tables:
        require_columns(table, index_cols)
    columns = list(dict.fromkeys(name for table in tables for name in table.columns))
    if join == "inner":
        columns = [
            name for name in columns if all(name in table.columns for table in tables)
        ]
    if sort:
        columns = index_cols + sorted(set(columns) - set(index_cols))

    if ignore_index:
        unioned = _union_tables(
            tables, columns, ["__table"], [(i,) for i in range(len(tables))]
        )
        numbered = number_rows(unioned, ["__table", *index_cols], "__label")
        return numbered.drop("__table", *index_cols).withColumnRenamed(
            "__label", index_cols[0]
        )
    level_names, outer_labels = _resolve_outer_levels(keys, levels, names, len(tables))
    unioned = _union_tables(tables, columns, level_names, outer_labels)
    if verify_integrity:
        require_unique(
            unioned, level_names + index_cols, "the labels of the stacked tables"
        )
    return unioned


def concat_columns(
    tables: Tables,
    index: Names,
    join: str = "outer",
    keys: Sequence[str] | None = None,
    in_all: str | None = None,
) -> DataFrame:
    """Concatenate tables column-wise on ``index``. The job fails if a table has duplicate labels.

    ``keys`` (by default the keys of ``tables``, if it is a mapping) become an outer column level,
    flattened to ``key_column``.
    """
    tables, keys = _resolve_tables_and_keys(tables, keys)
    if keys is not None:
        index_cols = as_list(index)
        tables = [
            table.toDF(
                *(
                    name if name in index_cols else f"{key}_{name}"
                    for name in table.columns
                )
            )
            for key, table in zip(keys, tables)
        ]
    return join_on_index(tables, index, join, in_all)


def _resolve_tables_and_keys(
    tables: Tables, keys: Sequence | None
) -> tuple[list[DataFrame], Sequence | None]:
    if isinstance(tables, Mapping):
        keys = list(tables) if keys is None else keys
        tables = [tables[key] for key in keys]
    if not tables:
        raise ValueError("there are no tables to concatenate")
    if keys is not None and len(keys) != len(tables):
        raise LabelError(f"{len(keys)} keys do not fit {len(tables)} tables")
    return list(tables), keys


def _resolve_outer_levels(
    keys, levels, names, n_tables: int
) -> tuple[list[str], list[tuple]]:
    """Return the outer index level names and each table's values for those levels."""
    if keys is None:
        return [], [()] * n_tables
    labels = [key if isinstance(key, tuple) else (key,) for key in keys]
    level_names = as_list(names) or [f"level_{i}" for i in range(len(labels[0]))]
    for label in labels:
        if len(label) != len(level_names):
            raise LabelError(f"the key {label} does not fit the levels {level_names}")
        for value, allowed in zip(label, levels or ()):
            if value not in allowed:
                raise LabelError(
                    f"the key {value!r} is not among the level's {list(allowed)}"
                )
    return level_names, labels


def _union_tables(
    tables, columns: list[str], level_names: list[str], labels: list[tuple]
) -> DataFrame:
    require_distinct_names(level_names + columns)
    target_types = {
        name: common_type(
            get_column_type(table, name) for table in tables if name in table.columns
        )
        for name in columns
    }

    def align_schema(table: DataFrame, label: tuple) -> DataFrame:
        exprs = {name: literal(value) for name, value in zip(level_names, label)}
        for name in set(table.columns) & set(columns):
            if (
                get_column_type(table, name).simpleString()
                != target_types[name].simpleString()
            ):
                # Convert NaN to null before casting to string so it still counts as missing.
                to_string = type_family(target_types[name]) == "string"
                value = valid_sql(table, name) if to_string else quote_identifier(name)
                exprs[name] = F.expr(
                    cast_sql(value, get_column_type(table, name), target_types[name])
                )
        return table.drop(*other_columns(table, columns)).withColumns(exprs)

    aligned_tables = map(align_schema, tables, labels)
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned_tables
    )
    return unioned.select(quote_identifiers(level_names + columns))

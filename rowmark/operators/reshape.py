"""Reshape between long and wide formats. Two-level column labels are named ``outer_inner``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rowmark.errors import SchemaError, require_choice
from rowmark.functions.clock import literal
from rowmark.functions.missing import valid_sql
from rowmark.operators import missing
from rowmark.operators.grouping import Aggregations, group_aggregate
from rowmark.plans.lineage import checkpoint
from rowmark.schema import (
    Names,
    quote_identifiers,
    as_list,
    cast_sql,
    col,
    common_type,
    other_columns,
    quote_identifier,
    require_distinct_names,
    get_column_type,
)

# Pivot values: a sequence, or a mapping from each value to its label in output column names.
ColumnValues = Sequence | Mapping[object, str]


def melt(
    df: DataFrame,
    id_vars: Names,
    value_vars: Names | None = None,
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and value column, casting values to a common type."""
    value_columns = (
        other_columns(df, id_vars) if value_vars is None else as_list(value_vars)
    )
    require_distinct_names([*as_list(id_vars), var_name, value_name])
    dtype = common_type(get_column_type(df, name) for name in value_columns)
    values = [_cast_valid_values(df, name, dtype).alias(name) for name in value_columns]
    return df.unpivot(quote_identifiers(id_vars), values, var_name, value_name)


def stack(
    df: DataFrame,
    index: Names,
    name: str,
    level: str = "outer",
    sep: str = "_",
    dropna: bool = True,
    levels: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Move the 'outer' or 'inner' level of the column labels into a new index column ``name``.

    ``levels`` maps column names to explicit (outer, inner) labels. Other names are split on the
    first ``sep`` for 'outer' or the last for 'inner'. With ``dropna``, output rows whose values
    are all missing are dropped.
    """
    require_choice("level", level, ["outer", "inner"])
    source_columns = {}
    for column in other_columns(df, index):
        outer, found_sep, inner = (
            column.partition(sep) if level == "outer" else column.rpartition(sep)
        )
        if levels and column in levels:
            outer, inner = levels[column]
        elif not found_sep:
            raise SchemaError(
                f"the column {column!r} has no two levels separated by {sep!r}"
            )
        source_columns[(outer, inner) if level == "outer" else (inner, outer)] = column
    stacked_labels = list(dict.fromkeys(label for label, _ in source_columns))
    output_types = {
        field: common_type(
            get_column_type(df, source_columns[pair])
            for pair in source_columns
            if pair[1] == field
        )
        for _, field in source_columns
    }
    require_distinct_names([*as_list(index), name, *output_types])

    def build_row(label: str):
        values = (
            (
                _cast_valid_values(df, source_columns[label, field], dtype)
                if (label, field) in source_columns
                else F.lit(None)
            )
            .cast(dtype)
            .alias(field)
            for field, dtype in output_types.items()
        )
        return F.struct(F.lit(label).alias(name), *values)

    stacked_df = df.select(
        *quote_identifiers(index), F.inline(F.array(*map(build_row, stacked_labels)))
    )
    return (
        missing.dropna(stacked_df, "all", subset=list(output_types))
        if dropna
        else stacked_df
    )


def unstack(
    df: DataFrame, index: Names, level: str, level_values: ColumnValues | None = None
) -> DataFrame:
    """Pivot the index column ``level`` into the inner level of the column labels."""
    remaining_index = [name for name in as_list(index) if name != level]
    return pivot(
        df,
        remaining_index,
        level,
        other_columns(df, [*remaining_index, level]),
        level_values,
    )


def pivot(
    df: DataFrame,
    index: Names,
    columns: str,
    values: Names,
    column_values: ColumnValues | None = None,
    name: str = "{value}_{column}",
) -> DataFrame:
    """Long to wide without aggregating; the job fails if two rows fall into one cell.

    Each of ``values`` gets a column, called after the template ``name``, for each of the
    ``column_values``. Other values of ``columns`` fill no cell. If none are given, ``pivot_map`` is
    computed right away, and all values that it finds are used, in ascending order.
    """
    if column_values is None:
        return _expand_map_to_columns(
            checkpoint(pivot_map(df, index, columns, values)), index, name
        )
    pivot_labels = _resolve_column_names(index, column_values)
    index_columns = quote_identifiers(index)
    # ``__slot`` is the 1-based position of the pivot value. Each slot has a cell per value column.
    cell_specs = [
        (
            name.format(value=value, column=label),
            f"IF(__slot = {slot}, {quote_identifier(value)}, NULL)",
        )
        for value in as_list(values)
        for slot, label in enumerate(pivot_labels.values(), start=1)
    ]
    require_distinct_names([*as_list(index), *(alias for alias, _ in cell_specs)])
    normalized_df = missing.nulls_for_missing(df, index)
    if not cell_specs:
        return normalized_df.select(index_columns).distinct()

    counts_sql = ", ".join(
        f"count_if(__slot = {slot})" for slot in range(1, len(pivot_labels) + 1)
    )
    return (
        normalized_df.withColumn(
            "__slot",
            F.array_position(F.array(*map(literal, pivot_labels)), col(columns)),
        )
        .groupBy(index_columns)
        .agg(
            F.expr(f"greatest(0, {counts_sql}) AS __fullest"),
            *(
                F.expr(f"first({sql}, true) AS {quote_identifier(alias)}")
                for alias, sql in cell_specs
            ),
        )
        .filter(_assert_unique_cell_sql("__fullest", index))
        .drop("__fullest")
    )


def pivot_map(df: DataFrame, index: Names, columns: str, values: Names) -> DataFrame:
    """Pivot each of ``values`` into a single map column, for high-cardinality ``columns``.

    The map keys are the values of ``columns`` present for that index value. Evaluated lazily.
    """
    index_columns = quote_identifiers(index)
    pivot_key = quote_identifier(columns)
    cells = missing.nulls_for_missing(df, [*as_list(index), columns]).groupBy(
        *index_columns, pivot_key
    )
    cells = cells.agg(
        F.count("*").alias("__n"), *(F.first(col(v)).alias(v) for v in as_list(values))
    )
    validated_df = cells.filter(
        _assert_unique_cell_sql(f"IF({pivot_key} IS NULL, 0, __n)", index)
    )
    map_exprs = (
        f"map_from_entries(collect_list(IF({pivot_key} IS NULL, NULL, struct({pivot_key}, {v})))) AS {v}"
        for v in quote_identifiers(values)
    )
    return validated_df.groupBy(index_columns).agg(*map(F.expr, map_exprs))


def pivot_table(
    df: DataFrame,
    index: Names,
    columns: str,
    aggs: Aggregations,
    column_values: ColumnValues | None = None,
    name: str = "{column}_{value}",
    order_by: Names = (),
) -> DataFrame:
    """Pivot from long to wide, aggregating each cell with ``aggs`` (see ``group_aggregate``).

    Empty cells are null, even for counts. Rows with a missing index or pivot value are dropped,
    as are rows that map to no output column.
    """
    keys = [*as_list(index), columns]
    if column_values is None:
        # Drop rows with a missing index after pivoting, so their pivot values still become columns.
        aggregated_df = group_aggregate(
            missing.dropna(df, subset=columns), keys, aggs, order_by, dropna=False
        )
        return missing.dropna(
            pivot(aggregated_df, index, columns, list(aggs), name=name), subset=index
        )
    pivot_labels = _resolve_column_names(index, column_values)
    aggregated_df = group_aggregate(
        df.filter(col(columns).isin(*map(literal, pivot_labels))), keys, aggs, order_by
    )
    return pivot(aggregated_df, index, columns, list(aggs), pivot_labels, name)


def _cast_valid_values(df: DataFrame, name: str, dtype: DataType) -> Column:
    return F.expr(cast_sql(valid_sql(df, name), get_column_type(df, name), dtype))


def _assert_unique_cell_sql(count_sql: str, index: Names) -> str:
    index_json_sql = f"to_json(struct({', '.join(quote_identifiers(index))}))"
    return f"IF({count_sql} > 1, raise_error('two rows fall into one cell of ' || {index_json_sql}), true)"


def _expand_map_to_columns(maps_df: DataFrame, index: Names, name: str) -> DataFrame:
    """Expand each map column from ``pivot_map`` into one column per distinct key."""
    value_columns = other_columns(maps_df, index)
    distinct_keys = (
        maps_df.select(F.explode(F.map_keys(col(value_columns[0]))))
        .distinct()
        .toArrow()
    )
    pivot_labels = _make_unique_names(sorted(distinct_keys[0].to_pylist()), index)
    cell_specs = [
        (value, key, name.format(value=value, column=pivot_labels[key]))
        for value in value_columns
        for key in pivot_labels
    ]
    require_distinct_names([*as_list(index), *(alias for *_, alias in cell_specs)])
    cell_exprs = (
        F.try_element_at(col(value), literal(key)).alias(alias)
        for value, key, alias in cell_specs
    )
    return maps_df.select(*quote_identifiers(index), *cell_exprs)


def _resolve_column_names(
    index: Names, column_values: ColumnValues
) -> dict[object, str]:
    return (
        dict(column_values)
        if isinstance(column_values, Mapping)
        else _make_unique_names(column_values, index)
    )


def _make_unique_names(values: Sequence, reserved: Names) -> dict[object, str]:
    """Map values to unique labels. Spark is case-insensitive, so 'A', 'a' become 'A', 'a~2'."""
    labels = {}
    used_names = set(map(str.lower, as_list(reserved)))
    for value in values:
        label = base = str(value) or "(empty)"
        suffix = 1
        while label.lower() in used_names:
            suffix += 1
            label = f"{base}~{suffix}"
        used_names.add(label.lower())
        labels[value] = label
    return labels

"""Flatten variable-length arrays and key-value entries into columns or rows.

Key-value entries are either a map or an array of two-field (key, value) structs.
Extracted NaN values are converted to null. None of these operators shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from rowmark.errors import SchemaError
from rowmark.functions.missing import nan_to_null
from rowmark.operators.missing import nulls_for_missing
from rowmark.schema import (
    Names,
    quote_identifiers,
    col,
    other_columns,
    require_distinct_names,
    type_family,
    get_column_type,
)


def spread_list(
    df: DataFrame, column: str, names: Sequence[str], rest: str | None = None
) -> DataFrame:
    """Replace an array with columns ``names`` holding its leading elements, padded with nulls.

    If ``rest`` is given, the remaining elements are kept in an array column of that name.
    """
    dtype = get_column_type(df, column)
    if not isinstance(dtype, ArrayType):
        raise SchemaError(f"column {column!r} holds {dtype.simpleString()}, not lists")
    items = col(column)
    new_columns = {
        name: _normalize_missing(F.get(items, i), dtype.elementType)
        for i, name in enumerate(names)
    }
    if rest:
        items = F.coalesce(items, F.array())
        remaining = F.slice(items, len(names) + 1, F.size(items))
        new_columns[rest] = F.transform(
            remaining, lambda item: _normalize_missing(item, dtype.elementType)
        )
    return _replace(df, column, new_columns)


def spread_entries(df: DataFrame, column: str, keys: Sequence) -> DataFrame:
    """Replace entries with a column for each of ``keys``. Duplicate keys use the last value."""
    entries, entry_type = _to_array(df, column)
    if not isinstance(entry_type, StructType) or len(entry_type) != 2:
        raise SchemaError(f"column {column!r} holds no pairs of key and value")
    key_field, value_field = entry_type
    entry_keys = F.reverse(entries[key_field.name])
    entry_values = F.reverse(entries[value_field.name])
    new_columns = {
        str(key): _normalize_missing(
            F.get(entry_values, F.array_position(entry_keys, key).cast("int") - 1),
            value_field.dataType,
        )
        for key in keys
    }
    return _replace(df, column, new_columns)


def explode_list(
    df: DataFrame,
    column: str,
    index: Names,
    position: str = "pos",
    value: str = "value",
) -> DataFrame:
    """Return one row per element, with its ``position`` and its ``value`` or struct fields.

    A null or empty array produces one row of nulls, so every index value is preserved.
    """
    items, item_type = _to_array(df, column)
    exploded_df = df.select(
        *quote_identifiers(index), F.posexplode_outer(items).alias(position, "__item")
    )
    item = (
        "__item.*" if isinstance(item_type, StructType) else col("__item").alias(value)
    )
    exploded_df = exploded_df.select(
        *quote_identifiers(index), *quote_identifiers(position), item
    )
    require_distinct_names(exploded_df.columns)
    return nulls_for_missing(exploded_df, other_columns(exploded_df, index))


def _to_array(df: DataFrame, column: str) -> tuple[Column, DataType]:
    """Return an array or map column as an array, along with its element type."""
    dtype = get_column_type(df, column)
    if isinstance(dtype, ArrayType):
        return col(column), dtype.elementType
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return F.map_entries(col(column)), entry_type
    raise SchemaError(
        f"column {column!r} holds {dtype.simpleString()}, not lists or maps"
    )


def _normalize_missing(item: Column, dtype: DataType) -> Column:
    return nan_to_null(item) if type_family(dtype) == "float" else item


def _replace(df: DataFrame, column: str, new_columns: dict[str, Column]) -> DataFrame:
    retained_columns = other_columns(df, column)
    require_distinct_names([*retained_columns, *new_columns])
    return df.select(
        *quote_identifiers(retained_columns),
        *(value.alias(name) for name, value in new_columns.items()),
    )

"""Create small DataFrames, such as lookup tables, from in-memory column data."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import from_arrow_schema

from rowmark.schema import as_type, col, require_columns, require_distinct_names


def from_columns(
    spark: SparkSession,
    columns: Mapping[str, Sequence],
    types: Mapping[str, DataType | str] | None = None,
    index: str = "idx",
) -> DataFrame:
    """Create a DataFrame from equal-length ``columns``, adding a zero-based ``index`` column.

    None and NaN become null in every type. Unspecified types are inferred, and mixed-type columns
    become strings. The rows are embedded in the query plan, so Spark knows the table is small.
    """
    lengths = {name: len(values) for name, values in columns.items()}
    if len(set(lengths.values())) > 1:
        raise ValueError(
            f"columns must be equally long, but their lengths are {lengths}"
        )
    require_distinct_names([index, *columns])
    index_values = pa.array(range(max(lengths.values(), default=0)), pa.int64())
    table = pa.table(
        {
            index: index_values,
            **{name: _to_arrow_array(values) for name, values in columns.items()},
        }
    )
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    require_columns(df, list(types or {}))
    return df.withColumns(
        {name: col(name).cast(as_type(t)) for name, t in (types or {}).items()}
    )


def series(
    spark: SparkSession,
    values: Sequence,
    dtype: DataType | str | None = None,
    name: str = "value",
) -> DataFrame:
    """Create a DataFrame with an index and a single value column."""
    return from_columns(spark, {name: values}, {name: dtype} if dtype else None)


def _to_arrow_array(values: Sequence) -> pa.Array:
    cleaned = [
        None if isinstance(value, float) and value != value else value
        for value in values
    ]
    try:
        return pa.array(cleaned, from_pandas=True)
    except (pa.ArrowInvalid, pa.ArrowTypeError):
        return pa.array([None if value is None else str(value) for value in cleaned])

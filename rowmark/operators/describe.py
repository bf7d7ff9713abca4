"""Table profiling: shape, types, missing values and cardinality. Each scans the table once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.functions.missing import isna, valid, valid_sql
from rowmark.functions.statistics import approx_distinct
from rowmark.schema import Names, as_list, other_columns, type_family, get_column_type


def shape(df: DataFrame, index: Names = ()) -> DataFrame:
    """Return one row with ``n_rows``, ``n_columns`` (non-index), ``n_cells`` and ``is_empty``."""
    n_columns = len(other_columns(df, index))
    return df.selectExpr(
        "count(*) AS n_rows",
        f"{n_columns} AS n_columns",
        f"count(*) * {n_columns} AS n_cells",
        f"count(*) * {n_columns} = 0 AS is_empty",
    )


def hasnans(df: DataFrame, column: str) -> Column:
    """Return an aggregate that checks whether the column has any missing values."""
    return F.count_if(isna(df, column)) > 0


def is_unique(df: DataFrame, column: str) -> Column:
    """Return an aggregate that checks for uniqueness. Two missing values count as duplicates."""
    value_sql = valid_sql(df, column)
    return F.expr(
        f"count(DISTINCT {value_sql}) + int(count({value_sql}) < count(*)) = count(*)"
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with position, type family, valid/missing counts and table shape."""
    valid_counts = [F.expr(f"count({valid_sql(df, name)})") for name in df.columns]
    type_families = F.lit([type_family(field.dataType) for field in df.schema])
    return (
        _aggregate_per_column(df, df.columns, F.count("*"), n_valid=valid_counts)
        .withColumn("type_family", F.get(type_families, "pos"))
        .selectExpr(
            "column_name",
            "pos",
            "type_family",
            "n_valid",
            "n_rows - n_valid AS n_missing",
            "n_rows > n_valid AS has_missing",
            "n_rows",
            f"n_rows * {len(df.columns)} AS n_cells",
        )
    )


def uniqueness(df: DataFrame, columns: Names | None = None) -> DataFrame:
    """Return one row per column with its exact distinct count and whether it is a unique key.

    All missing values count as one distinct value. Values are partially aggregated in each task
    and then hash-partitioned, so a column dominated by one value is very cheap to process.
    """
    names = df.columns if columns is None else as_list(columns)
    cells_df = _unpivot_cells(df, names)
    counts_df = cells_df.groupBy(cells_df.columns).count()
    distinct_counts = [F.expr(f"count_if(column_no = {i})") for i in range(len(names))]
    n_rows = F.expr("coalesce(sum(IF(column_no = 0, count, 0)), 0)")
    return _aggregate_per_column(
        counts_df, names, n_rows, n_distinct=distinct_counts
    ).selectExpr(
        "column_name", "n_rows", "n_distinct", "n_distinct = n_rows AS is_unique"
    )


def approx_cardinality(df: DataFrame, columns: Names | None = None) -> DataFrame:
    """Return one row per column with the count and approximate distinct count of its valid values.

    Each task shuffles only a sketch of a few kilobytes per column.
    """
    names = df.columns if columns is None else as_list(columns)
    values = [valid(df, name) for name in names]
    valid_counts = list(map(F.count, values))
    distinct_counts = list(map(approx_distinct, values))
    return _aggregate_per_column(
        df, names, F.count("*"), n_valid=valid_counts, n_distinct=distinct_counts
    ).select("column_name", "n_valid", "n_distinct")


def _unpivot_cells(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell, with ``column_no`` and one value field per data type.

    Multiple ``count(DISTINCT)`` aggregates would instead expand to rows with one field per column.
    """
    types = [get_column_type(df, name).simpleString() for name in names]

    def build_cell_sql(i: int) -> str:
        fields = (
            valid_sql(df, names[i]) if t == types[i] else "NULL"
            for t in sorted(set(types))
        )
        fields_sql = ", ".join(
            f"{field} AS value_{j}" for j, field in enumerate(fields)
        )
        return f"struct({i} AS column_no, {fields_sql})"

    return df.selectExpr(
        f"inline(array({', '.join(map(build_cell_sql, range(len(names))))}))"
    )


def _aggregate_per_column(
    df: DataFrame, names: Sequence[str], n_rows: Column, **aggregates: list[Column]
) -> DataFrame:
    """Evaluate lists of aggregates aligned with ``names`` and explode to one row per column."""
    arrays = (F.array(*exprs).alias(name) for name, exprs in aggregates.items())
    return (
        df.agg(n_rows.alias("n_rows"), *arrays)
        .select(F.posexplode(F.lit(list(names))).alias("pos", "column_name"), "*")
        .selectExpr(
            "column_name",
            "pos",
            "n_rows",
            *(f"{name}[pos] AS {name}" for name in aggregates),
        )
    )

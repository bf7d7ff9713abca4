"""Test helpers for comparing results with expected rows and reference SQL."""

import math
import os
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NAN = math.nan
INF = math.inf


def sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_column(df: DataFrame, name: str, order_by: str = "idx") -> list:
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def same(a: object, b: object) -> bool:
    """Check equality within floating-point tolerance. NaN equals NaN but not None."""
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(same, a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same(actual: list, expected: list) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [(a, b) for a, b in zip(actual, expected) if not same(a, b)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (actual, expected): {mismatches[:3]}"


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the result matches the expected rows, ignoring order."""
    assert_same(
        sorted(collect_rows(result), key=_row_sort_key),
        sorted(map(tuple, expected), key=_row_sort_key),
    )


def parse_csv_records(lines: list[str], n_fields: int) -> list[str]:
    """Group lines into CSV records sequentially, as a single reader would."""
    record_pattern = ",".join(['(?:"(?:[^"]|"")*+"|[^",]*)'] * n_fields)
    records = []
    while lines:
        odd_quote_indices = (i for i, line in enumerate(lines) if line.count('"') % 2)
        candidate = (
            "\n".join(lines[: next(odd_quote_indices, 0) + 1])
            if next(odd_quote_indices, None) == 0
            else ""
        )
        records.append(
            candidate if re.fullmatch(record_pattern, candidate) else lines[0]
        )
        lines = lines[records[-1].count("\n") + 1 :]
    return records


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match ``sql`` run on the tables in ``folder``."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    assert [_normalize_type_name(field.type) for field in actual.schema] == [
        _normalize_type_name(f.type) for f in expected.schema
    ]
    assert_rows(actual, collect_rows(expected))


def _normalize_type_name(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error does not reorder rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]

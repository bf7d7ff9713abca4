"""Tests for data sources: literals, delimited files, databases and persisted tables."""

import random
import uuid
from datetime import date, datetime

import pytest

import rowmark as rm
from tests.support import NAN, assert_rows, collect_column


def test_from_columns_converts_missing_values_to_null_across_types(spark):
    columns = {
        "a": [1, 2],
        "c": [True, NAN],
        "d": ["h", NAN],
        "e": [10, NAN],
        "t": [datetime(2024, 3, 10, 2, 30), None],
    }
    df = rm.from_columns(spark, columns, types={"a": "int", "e": "double"})
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "int",
        "boolean",
        "string",
        "double",
        "timestamp_ntz",
    ]
    assert_rows(
        df, [(0, 1, True, "h", 10.0, columns["t"][0]), (1, 2, None, None, None, None)]
    )


def test_casts_mixed_literals_to_string_and_rejects_unequal_column_lengths(spark):
    assert collect_column(rm.series(spark, ["apple", "1.0", -3, NAN]), "value") == [
        "apple",
        "1.0",
        "-3",
        None,
    ]
    with pytest.raises(ValueError, match="equally long"):
        rm.from_columns(spark, {"a": [1], "b": [1, 2]})


SCHEMA = "n bigint, x double, text string"


@pytest.fixture
def database(spark):
    """Return the JDBC URL of an embedded in-memory Derby database. No port is opened."""
    null_log_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_log_method)
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def fail_on_last_row(df):
    """Add a filter that fails the job when it evaluates the last row (``idx = 1``)."""
    return df.filter("IF(idx = 1, raise_error('stopped'), true)")

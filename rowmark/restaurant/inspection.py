"""Inspect and profile tables before processing them."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.operators.conversion import build_cast_conversion
from rowmark.restaurant.tables import read, read_with_inferred_schema


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ratings: row count, missing values, uniqueness, value at label 2 and int8 fit."""
    ratings = read(spark, folder, "ratings")
    n_failed_casts = F.count_if(
        build_cast_conversion(ratings, "value", "tinyint").failed
    )
    return ratings.agg(
        F.count("*").alias("n_rows"),
        (F.count("*") == 0).alias("is_empty"),
        rm.hasnans(ratings, "value").alias("has_missing"),
        rm.is_unique(ratings, "value").alias("is_unique"),
        rm.value_at(ratings, "value", "idx", 2).alias("value_at_2"),
        (n_failed_casts == 0).alias("fits_int8"),
    )


SERIES_SUMMARY_SQL = """
    SELECT count(*) AS n_rows, count(*) = 0 AS is_empty, count(v) < count(*) AS has_missing,
           count(DISTINCT [v]) = count(*) AS is_unique, max(v) FILTER (idx = 2) AS value_at_2,
           count(*) FILTER (trunc(v) BETWEEN -128 AND 127) = count(*) AS fits_int8
    FROM (SELECT idx, nullif(value, 'nan') AS v FROM ratings)
"""


def shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row, column and cell counts of the bills, excluding the index column."""
    return rm.shape(read_with_inferred_schema(spark, folder, "tips"), index="idx")


SHAPE_SQL = """
    SELECT count(*) AS n_rows, 12 AS n_columns, count(*) * 12 AS n_cells, count(*) = 0 AS is_empty
    FROM tips
"""


def profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the bills: position, data type and missing value count."""
    return rm.profile(read_with_inferred_schema(spark, folder, "tips"))


PROFILE_SQL = """
    WITH valid AS (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM (
            SELECT * REPLACE (nullif(total_bill, 'nan') AS total_bill, nullif(tip, 'nan') AS tip)
            FROM tips))
        ON COLUMNS(*) INTO NAME column_name VALUE n_valid)
    SELECT column_name, (ordinal_position - 1)::INT AS pos,
           CASE data_type WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
                          WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS type_family,
           n_valid, n_rows - n_valid AS n_missing, n_rows > n_valid AS has_missing, n_rows,
           n_rows * count(*) OVER () AS n_cells
    FROM (SELECT *, (SELECT count(*) FROM tips) AS n_rows FROM valid)
    JOIN information_schema.columns USING (column_name)
    WHERE table_name = 'tips'
"""


def is_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Check each column of the guests table for uniqueness to find candidate keys."""
    return rm.uniqueness(read_with_inferred_schema(spark, folder, "guests"))


IS_UNIQUE_SQL = """
    SELECT column_name, (SELECT count(*) FROM guests) AS n_rows, n_distinct,
           n_distinct = (SELECT count(*) FROM guests) AS is_unique
    FROM (UNPIVOT (SELECT count(DISTINCT [COLUMNS(*)])
                   FROM (SELECT * REPLACE (nullif(balance, 'nan') AS balance) FROM guests))
          ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)
"""


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each column of the bills to help choose encodings and pivots."""
    return rm.approx_cardinality(read_with_inferred_schema(spark, folder, "tips"))


# Meal lookup table. The last row matches bills with a null meal.
MEALS = {
    "time": ["Breakfast", "Lunch", "Dinner", math.nan],
    "opens_at": [7, 11, 17, 0],
    "table_service": [False, True, True, math.nan],
    "target_rate": [math.nan, 0.12, 0.15, math.nan],
}


def from_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Build the meal lookup table from literal columns and add the bill count for each meal."""
    meals = rm.from_columns(spark, MEALS, types={"opens_at": "int"})
    bills = read(spark, folder, "tips")
    counts = rm.group_aggregate(
        bills, "time", {"n_rows": ("time", "size")}, dropna=False
    )
    return rm.fillna(rm.lookup(meals, counts, "time"), {"n_rows": 0})


FROM_COLUMNS_SQL = """
    SELECT idx::BIGINT AS idx, time, opens_at, table_service, target_rate::DOUBLE AS target_rate,
           (SELECT count(*) FROM tips WHERE tips.time IS NOT DISTINCT FROM meals.time) AS n_rows
    FROM (VALUES (0, 'Breakfast', 7, false, NULL), (1, 'Lunch', 11, true, 0.12),
                 (2, 'Dinner', 17, true, 0.15), (3, NULL, 0, NULL, NULL))
         AS meals(idx, time, opens_at, table_service, target_rate)
"""

"""Queries for distinct values, duplicate detection, dictionary encoding and binning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.operators.binning import Bins
from rowmark.operators.distinct import FactorizeResult
from rowmark.restaurant.tables import read


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all voucher codes by frequency."""
    return rm.value_counts(read(spark, folder, "tips"), "voucher")


VALUE_COUNTS_SQL = """
    SELECT voucher, count(*) AS n_rows,
           row_number() OVER (ORDER BY count(*) DESC, voucher) - 1 AS pos
    FROM tips WHERE voucher IS NOT NULL GROUP BY voucher
"""


def unique_values(spark: SparkSession, folder: str) -> DataFrame:
    """List distinct bill amounts in order of first occurrence."""
    return rm.unique(
        read(spark, folder, "tips"), "total_bill", "idx", first_name="first_idx"
    )


UNIQUE_VALUES_SQL = """
    SELECT row_number() OVER (ORDER BY first_idx) - 1 AS pos, *
    FROM (SELECT nullif(total_bill, 'nan') AS total_bill, min(idx) AS first_idx
          FROM tips GROUP BY 1)
"""


def duplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Flag duplicate bills with the same bill number, total and tip."""
    bills = read(spark, folder, "tips")
    flagged = rm.with_occurrences(
        bills, ["bill_no", "total_bill", "tip"], order_by="idx"
    )
    return flagged.selectExpr(
        "idx",
        "bill_no",
        "after_first",
        "before_last",
        "after_first OR before_last AS any_repeat",
    )


DUPLICATED_SQL = """
    SELECT idx, bill_no, idx > min(idx) OVER alike AS after_first,
           idx < max(idx) OVER alike AS before_last, count(*) OVER alike > 1 AS any_repeat
    FROM tips WINDOW alike AS (PARTITION BY bill_no, nullif(total_bill, 'nan'), nullif(tip, 'nan'))
"""


def _factorize_vouchers(spark: SparkSession, folder: str) -> FactorizeResult:
    return rm.factorize(
        read(spark, folder, "tips").select("idx", "voucher"), "voucher", "idx"
    )


def factorize_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """List each voucher's integer code, assigned in order of first occurrence."""
    return _factorize_vouchers(spark, folder).dictionary


FACTORIZE_DICTIONARY_SQL = """
    SELECT row_number() OVER (ORDER BY min(idx)) - 1 AS code, voucher
    FROM tips WHERE voucher IS NOT NULL GROUP BY voucher
"""


def factorize(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each bill's voucher as a dense integer, or -1 if missing."""
    return _factorize_vouchers(spark, folder).codes


FACTORIZE_SQL = f"""
    SELECT idx, voucher, coalesce(code, -1) AS code
    FROM tips LEFT JOIN ({FACTORIZE_DICTIONARY_SQL}) USING (voucher)
"""


def _factorize_guest_names(spark: SparkSession, folder: str) -> FactorizeResult:
    return rm.factorize(
        read(spark, folder, "guests").select("guest_id", "name"), "name", sort=True
    )


def factorize_sorted_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """List each guest name's integer code, assigned in sorted order."""
    return _factorize_guest_names(spark, folder).dictionary


FACTORIZE_SORTED_DICTIONARY_SQL = """
    SELECT row_number() OVER (ORDER BY name) - 1 AS code, name
    FROM guests WHERE name IS NOT NULL GROUP BY name
"""


def factorize_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each guest's name as a dense integer that preserves sort order, or -1 if missing."""
    return _factorize_guest_names(spark, folder).codes


FACTORIZE_SORTED_SQL = f"""
    SELECT guest_id, name, coalesce(code, -1) AS code
    FROM guests LEFT JOIN ({FACTORIZE_SORTED_DICTIONARY_SQL}) USING (name)
"""


def _bin_ratings(ratings: DataFrame) -> Bins:
    return rm.cut(ratings, "value", 3, include_lowest=True)


def cut_equal_width(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each rating to one of three equal-width bins spanning the observed range."""
    ratings = read(spark, folder, "ratings")
    bins = _bin_ratings(ratings)
    return rm.assign(
        ratings,
        code=bins.code,
        left_edge=bins.left,
        right_edge=bins.right,
        bin_label=bins.label,
    )


def cut_equal_width_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges and row count of each of the three equal-width rating bins."""
    ratings = read(spark, folder, "ratings")
    bins = _bin_ratings(ratings)
    columns = {"left_edge": bins.edges[:-1], "right_edge": bins.edges[1:]}
    edges = rm.from_columns(
        spark, columns, dict.fromkeys(columns, "double"), index="code"
    )
    counts = ratings.groupBy(bins.code.alias("code")).agg(F.count("*").alias("n_rows"))
    return rm.fillna(rm.lookup(edges, counts, "code"), {"n_rows": 0})


CUT_EQUAL_WIDTH_HISTOGRAM_SQL = """
    WITH span AS (
        SELECT min(value) AS least, max(value) AS most,
               IF(least = most, IF(least = 0, 1, abs(least)) * 0.001, 0) AS widening,
               least - widening AS lo, most + widening AS hi
        FROM ratings WHERE isfinite(value) HAVING count(*) > 0),
    bins AS (
        SELECT code, IF(code = 0, lo - (most - least) * 0.001, lo + code * w) AS left_edge,
               IF(code = 2, hi, lo + (code + 1) * w) AS right_edge
        FROM (SELECT *, (hi - lo) / 3 AS w, unnest(range(3)) AS code FROM span))
    SELECT bins.*, count(idx) AS n_rows
    FROM bins LEFT JOIN ratings ON value > left_edge AND value <= right_edge GROUP BY ALL
"""

BILL_EDGES = [0, 10, 20, 50, 100, 500]
BILL_BANDS = ["tiny", "small", "medium", "large", "feast"]


def cut_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Bin bills by amount, using both labeled right-closed and unlabeled left-closed intervals."""
    bills = read(spark, folder, "tips").select("idx", "total_bill")
    right_closed = rm.cut(
        bills, "total_bill", BILL_EDGES, labels=BILL_BANDS, include_lowest=True
    )
    left_closed = rm.cut(bills, "total_bill", BILL_EDGES, right=False, labels=False)
    return rm.assign(
        bills,
        code=right_closed.code,
        band=right_closed.label,
        code_left=left_closed.code,
    )


CUT_EDGES_SQL = """
    SELECT idx, x AS total_bill,
           CASE WHEN x BETWEEN 0 AND 500
                THEN (x > 10)::INT + (x > 20)::INT + (x > 50)::INT + (x > 100)::INT END AS code,
           ['tiny', 'small', 'medium', 'large', 'feast'][code + 1] AS band,
           CASE WHEN x >= 0 AND x < 500
                THEN (x >= 10)::INT + (x >= 20)::INT + (x >= 50)::INT + (x >= 100)::INT
           END AS code_left
    FROM (SELECT idx, total_bill AS x FROM tips)
"""

"""Queries that detect, drop and fill missing values."""

from pyspark.sql import DataFrame, SparkSession

import rowmark as rm
from rowmark.restaurant.tables import TILL_DAY_KEYS, read
from rowmark.schema import other_columns


def isna_notna(spark: SparkSession, folder: str) -> DataFrame:
    """Flag missing values in columns of five types, and count non-missing values per bill."""
    bills = read(spark, folder, "tips")
    checked_cols = ["paid_at", "tip", "diners", "takeaway", "remark"]
    return bills.select(
        "idx",
        *(rm.isna(bills, name).alias(f"{name}_missing") for name in checked_cols),
        rm.notna(bills, "tip").alias("tip_present"),
        rm.count_present(bills, other_columns(bills, "idx")).alias("n_present"),
    )


ISNA_NOTNA_SQL = """
    SELECT idx, paid_at IS NULL AS paid_at_missing, tip IS NULL AS tip_missing,
           diners IS NULL AS diners_missing, takeaway IS NULL AS takeaway_missing,
           remark IS NULL AS remark_missing, tip IS NOT NULL AS tip_present,
           (list_count([bill_no, venue_id, card_no, diners, takeaway::INT, year(paid_at)])
            + list_count([total_bill, tip])
            + list_count([smoker, time, voucher, remark]))::INT AS n_present
    FROM (SELECT * REPLACE (nullif(total_bill, 'nan') AS total_bill, nullif(tip, 'nan') AS tip)
          FROM tips)
"""


def dropna(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily till records retained by each of four dropna rules."""
    till_days = read(spark, folder, "till_days")
    amount_cols = other_columns(till_days, TILL_DAY_KEYS)
    results_by_rule = {
        "any": rm.dropna(till_days, how="any", subset=amount_cols),
        "all": rm.dropna(till_days, how="all", subset=amount_cols),
        "thresh": rm.dropna(till_days, thresh=3, subset=amount_cols),
        "subset": rm.dropna(till_days, subset=["dinner_cash", "dinner_card"]),
    }
    return rm.concat(results_by_rule, names="rule_name")


DROPNA_SQL = """
    WITH counted AS (
        SELECT *, list_count([nullif(dinner_cash, 'nan'), nullif(dinner_card, 'nan')]) AS n_dinner,
               n_dinner + list_count([nullif(lunch_cash, 'nan'), nullif(lunch_card, 'nan')]) AS n
        FROM till_days)
    SELECT * EXCLUDE (n_dinner, n) FROM (
        SELECT 'any' AS rule_name, * FROM counted WHERE n = 4
        UNION ALL SELECT 'all', * FROM counted WHERE n > 0
        UNION ALL SELECT 'thresh', * FROM counted WHERE n >= 3
        UNION ALL SELECT 'subset', * FROM counted WHERE n_dinner = 2)
"""

BILL_DEFAULTS = {"tip": 0, "smoker": "Unknown", "diners": 1, "takeaway": False}


def fillna_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing bill values with defaults. The total has no default and is left unchanged."""
    bills = read(spark, folder, "tips").select("idx", "total_bill", *BILL_DEFAULTS)
    return rm.fillna(bills, BILL_DEFAULTS)


FILLNA_CONSTANT_SQL = """
    SELECT idx, total_bill, coalesce(nullif(tip, 'nan'), 0) AS tip,
           coalesce(smoker, 'Unknown') AS smoker, coalesce(diners, 1) AS diners,
           coalesce(takeaway, false) AS takeaway
    FROM tips
"""

"""Queries that align tables by index label and concatenate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.operators.alignment import AlignedTables
from rowmark.restaurant.tables import TILL_DAY_KEYS, read


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to ratings above 3, preserving their index labels."""
    return rm.filter_rows(read(spark, folder, "ratings"), "value", ">", 3)


FILTER_COMPARE_SQL = "SELECT * FROM ratings WHERE nullif(value, 'nan') > 3"


def series_filter_align(spark: SparkSession, folder: str) -> DataFrame:
    """Align all ratings with those above 3, and flag duplicates of earlier scores."""
    ratings = rm.nulls_for_missing(read(spark, folder, "ratings"), "value")
    flagged = rm.duplicated(ratings, "value", order_by="idx", name="is_repeat")
    high_ratings = filter_compare(spark, folder).withColumnRenamed("value", "above_3")
    aligned = rm.align(flagged, high_ratings, "idx", unique=True).both
    return aligned.select("idx", "value", "above_3", "is_repeat")


SERIES_FILTER_ALIGN_SQL = """
    SELECT idx, v AS value, CASE WHEN v > 3 THEN v END AS above_3,
           idx > min(idx) OVER (PARTITION BY v) AS is_repeat
    FROM (SELECT idx, nullif(value, 'nan') AS v FROM ratings)
"""


def align_card_revenue(spark: SparkSession, folder: str) -> AlignedTables:
    """Align counted and credited card revenue on the union of their till and day keys."""
    counted = read(spark, folder, "till_days").select(
        *TILL_DAY_KEYS, "lunch_card", "dinner_card"
    )
    credited = rm.cross_section(read(spark, folder, "bank_credits"), "channel", "card")
    return rm.align(counted, credited, TILL_DAY_KEYS, unique=True)


def align(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join counted card revenue with the bank's card credits by till and day."""
    return align_card_revenue(spark, folder).both


ALIGN_SQL = """
    SELECT till_id, business_day, lunch_card, dinner_card, amount, fee
    FROM till_days FULL JOIN (FROM bank_credits WHERE channel = 'card')
    USING (till_id, business_day)
"""


def aligned_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract counted from credited cash per till and day, with and without a fill value of 0."""
    till_days = read(spark, folder, "till_days")
    counted = till_days.select(
        *TILL_DAY_KEYS, rm.add("lunch_cash", "dinner_cash").alias("counted")
    )
    cash = rm.cross_section(read(spark, folder, "bank_credits"), "channel", "cash")
    credited = cash.select(*TILL_DAY_KEYS, rm.valid(cash, "amount").alias("credited"))
    aligned = rm.align(counted, credited, TILL_DAY_KEYS, unique=True).both
    diffs = rm.combine_columns(aligned, "difference", "credited", "-", "counted")
    return rm.combine_columns(
        diffs, "difference_filled", "credited", "-", "counted", fill_value=0
    )


ALIGNED_ARITHMETIC_SQL = """
    SELECT till_id, business_day, nullif(lunch_cash + dinner_cash, 'nan') AS counted,
           nullif(amount, 'nan') AS credited, nullif(credited - counted, 'nan') AS difference,
           nullif(coalesce(credited - counted, credited, -counted), 'nan') AS difference_filled
    FROM till_days FULL JOIN (FROM bank_credits WHERE channel = 'cash')
    USING (till_id, business_day)
"""


def aligned_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract counted from credited revenue, aligned by till, day and channel name.

    Each difference propagates nulls. Its ``_filled`` variant uses 0 when only one side is missing.
    """
    credits = read(spark, folder, "bank_credits")
    channels = ["voucher", "card", "cash"]
    credited = rm.pivot(
        credits, TILL_DAY_KEYS, "channel", "amount", channels, name="{column}"
    )
    totals = (
        rm.add(f"lunch_{name}", f"dinner_{name}").alias(name)
        for name in ("cash", "card")
    )
    counted = read(spark, folder, "till_days").select(*TILL_DAY_KEYS, *totals)
    diffs = rm.combine(
        credited, "-", counted, TILL_DAY_KEYS, fill_value={"": None, "_filled": 0}
    )
    diff_cols = sorted(
        diffs.drop(*TILL_DAY_KEYS).columns,
        key=lambda name: (name.endswith("_filled"), name),
    )
    return diffs.select(*TILL_DAY_KEYS, *diff_cols)


ALIGNED_TABLES_SQL = """
    WITH credited AS (
        SELECT till_id, business_day, nullif(max(amount) FILTER (channel = 'card'), 'nan') AS a,
               nullif(max(amount) FILTER (channel = 'cash'), 'nan') AS b,
               nullif(max(amount) FILTER (channel = 'voucher'), 'nan') AS c
        FROM bank_credits GROUP BY till_id, business_day),
    counted AS (
        SELECT till_id, business_day, nullif(lunch_card + dinner_card, 'nan') AS x,
               nullif(lunch_cash + dinner_cash, 'nan') AS y
        FROM till_days)
    SELECT till_id, business_day, nullif(a - x, 'nan') AS card, nullif(b - y, 'nan') AS cash,
           NULL::DOUBLE AS voucher, nullif(coalesce(a - x, a, -x), 'nan') AS card_filled,
           nullif(coalesce(b - y, b, -y), 'nan') AS cash_filled, c AS voucher_filled
    FROM credited FULL JOIN counted USING (till_id, business_day)
"""


def align_payments(spark: SparkSession, folder: str) -> AlignedTables:
    """Align billed amounts from both till systems with payments on the union of bill numbers."""
    sources = _read_bills_by_origin(spark, folder).items()
    amounts = {
        origin: bills.select("bill_no", "idx", "total_bill")
        for origin, bills in sources
    }
    paid = F.aggregate(
        F.filter("shares", rm.is_finite),
        F.lit(None).cast("double"),
        lambda total, share: F.coalesce(total + share, share),
    )
    tickets = read(spark, folder, "tickets").select(
        "bill_no", "ticket_id", paid.alias("paid")
    )
    return rm.align(rm.concat(amounts, names="origin"), tickets, "bill_no")


def align_repeated_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join bill versions with payments on bill number (many-to-many)."""
    return align_payments(spark, folder).both


ALIGN_REPEATED_LABELS_SQL = """
    SELECT bill_no, origin, idx, total_bill, ticket_id,
           list_sum([share FOR share IN shares IF isfinite(share)]) AS paid
    FROM (SELECT bill_no, 'archive' AS origin, idx, total_bill FROM tips_archive
          UNION ALL SELECT bill_no, 'current', idx, total_bill FROM tips)
    FULL JOIN tickets USING (bill_no)
"""


def _read_bills_by_origin(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "current": read(spark, folder, "tips"),
        "archive": read(spark, folder, "tips_archive"),
    }


def concat_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Union current and archived bills, keeping all columns from both."""
    return rm.concat(list(_read_bills_by_origin(spark, folder).values()))


CONCAT_OUTER_SQL = """
    SELECT * REPLACE (diners::DOUBLE AS diners) FROM tips
    UNION ALL BY NAME SELECT * REPLACE (voucher::VARCHAR AS voucher) FROM tips_archive
"""


def concat_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Union current and archived bills, keeping only common columns, sorted by name."""
    return rm.concat(
        list(_read_bills_by_origin(spark, folder).values()),
        "idx",
        join="inner",
        sort=True,
    )


CONCAT_INNER_SQL = f"""
    SELECT idx, bill_no, diners, paid_at, time, tip, total_bill, venue_id, voucher
    FROM ({CONCAT_OUTER_SQL})
"""


def concat_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Union current and archived bills, adding an outer index level to disambiguate labels."""
    bills = _read_bills_by_origin(spark, folder)
    combined = rm.concat(bills, "idx", names="origin", levels=[["archive", "current"]])
    return combined.select("origin", "idx", "bill_no", "paid_at", "total_bill", "tip")


CONCAT_KEYS_SQL = """
    SELECT 'archive' AS origin, idx, bill_no, paid_at, total_bill, tip FROM tips_archive
    UNION ALL SELECT 'current', idx, bill_no, paid_at, total_bill, tip FROM tips
"""


def concat_reindexed(
    spark: SparkSession, folder: str, keep_labels: bool = False
) -> DataFrame:
    """Union archived then current bills, reset the index, and flag old labels found in both.

    With ``keep_labels``, preserve the original labels and fail on duplicates.
    """
    bills = [
        read(spark, folder, name).selectExpr(
            "idx", "idx AS old_idx", "bill_no", "total_bill"
        )
        for name in ("tips_archive", "tips")
    ]
    combined = rm.concat(
        bills, "idx", ignore_index=not keep_labels, verify_integrity=keep_labels
    )
    duplicate_labels = rm.assign(
        rm.repeated_keys(rm.concat(bills), "old_idx"), label_clash=True
    )
    flagged = rm.lookup(combined, duplicate_labels, "old_idx")
    return rm.fillna(flagged, {"label_clash": False}).select(
        "idx", "old_idx", "label_clash", "bill_no", "total_bill"
    )


CONCAT_REINDEXED_SQL = f"""
    SELECT row_number() OVER (ORDER BY origin, b.idx) - 1 AS idx, b.idx AS old_idx,
           count(*) OVER (PARTITION BY b.idx) > 1 AS label_clash, bill_no, total_bill
    FROM ({CONCAT_KEYS_SQL}) b
"""


def concat_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate current bills, archived bills and ratings column-wise, aligned by index."""
    tables = {
        origin: bills.select("idx", "total_bill", "tip")
        for origin, bills in _read_bills_by_origin(spark, folder).items()
    }
    tables["rating"] = read(spark, folder, "ratings")
    return rm.concat_columns(tables, "idx", in_all="in_all")


CONCAT_COLUMNS_SQL = """
    SELECT idx, t.total_bill AS current_total_bill, t.tip AS current_tip,
           a.total_bill AS archive_total_bill, a.tip AS archive_tip, r.value AS rating_value,
           t.idx IS NOT NULL AND a.idx IS NOT NULL AND r.idx IS NOT NULL AS in_all
    FROM tips t FULL JOIN tips_archive a USING (idx) FULL JOIN ratings r USING (idx)
"""

"""Select rows by label or position, and reindex tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

import rowmark as rm
from rowmark.operators.labels import LookupResult
from rowmark.restaurant.tables import read
from rowmark.schema import Names


def get_label(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the rating for each requested label, defaulting to -1 if the label is not found."""
    requests = read(spark, folder, "label_requests").select("request_no", "idx")
    return rm.get_labels(read(spark, folder, "ratings"), "idx", requests, default=-1)


GET_LABEL_SQL = """
    SELECT request_no, q.idx, r.idx IS NOT NULL AS found,
           CASE WHEN r.idx IS NULL THEN -1 ELSE nullif(r.value, 'nan') END AS value
    FROM label_requests q LEFT JOIN ratings r ON q.idx = r.idx
"""


def reindex(spark: SparkSession, folder: str) -> DataFrame:
    """Reindex the ratings to the bill labels, filling in 0 for unrated bills."""
    ratings = read(spark, folder, "ratings")
    bills = read(spark, folder, "tips")
    return rm.reindex(ratings, "idx", bills, fill_value=0, added="was_added")


REINDEX_SQL = """
    SELECT t.idx, CASE WHEN r.idx IS NULL THEN 0 ELSE nullif(r.value, 'nan') END AS value,
           r.idx IS NULL AS was_added
    FROM tips t LEFT JOIN ratings r ON t.idx = r.idx
"""


def slice_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Slice bank credits by label from (2024-03-01, cash) to (2024-09-30, card), inclusive."""
    index = ["business_day", "channel", "till_id"]
    credits = read(spark, folder, "bank_credits").select(*index, "amount", "fee")
    return rm.slice_labels(
        credits, index, (date(2024, 3, 1), "cash"), (date(2024, 9, 30), "card")
    )


SLICE_LABELS_SQL = """
    SELECT business_day, channel, till_id, amount, fee FROM bank_credits
    WHERE business_day || channel BETWEEN '2024-03-01cash' AND '2024-09-30card'
"""


def cross_section(spark: SparkSession, folder: str) -> DataFrame:
    """Select the bank credits for the card channel, indexed by till and day only."""
    return rm.cross_section(read(spark, folder, "bank_credits"), "channel", "card")


CROSS_SECTION_SQL = (
    "SELECT * EXCLUDE (channel) FROM bank_credits WHERE channel = 'card'"
)


def _take_requested_bills(
    spark: SparkSession, folder: str, order_by: Names = ()
) -> LookupResult:
    bills = read(spark, folder, "tips").select(
        "idx", "bill_no", "total_bill", "tip", "time"
    )
    requests = read(spark, folder, "label_requests").select("request_no", "idx")
    return rm.take_labels(bills, "idx", requests, order_by)


def take_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Select bills by label in request order, keeping duplicates."""
    matched = _take_requested_bills(spark, folder, order_by="request_no").rows
    return matched.select(
        "request_no", "pos", "idx", "bill_no", "total_bill", "tip", "time"
    )


TAKE_LABELS_SQL = """
    SELECT request_no, row_number() OVER (ORDER BY request_no) - 1 AS pos,
           idx, bill_no, total_bill, tip, time
    FROM label_requests JOIN tips USING (idx)
"""


def take_labels_unanswered(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests whose label is null or matches no bill."""
    return _take_requested_bills(spark, folder).unanswered


TAKE_LABELS_UNANSWERED_SQL = (
    "SELECT request_no, idx FROM label_requests ANTI JOIN tips USING (idx)"
)


def _take_requested_ratings(spark: SparkSession, folder: str) -> LookupResult:
    requests = read(spark, folder, "label_requests").select("request_no", "pos")
    return rm.take_positions(read(spark, folder, "ratings"), "idx", requests, "pos")


def take_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Select ratings by requested position. Negative positions count from the end."""
    return _take_requested_ratings(spark, folder).rows


TAKE_POSITIONS_SQL = """
    WITH placed AS (
        SELECT *, row_number() OVER (ORDER BY idx) - 1 AS pos FROM ratings
        UNION ALL SELECT *, -row_number() OVER (ORDER BY idx DESC) FROM ratings)
    SELECT request_no, pos, placed.idx, value FROM label_requests JOIN placed USING (pos)
"""


def take_positions_unanswered(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests whose position is null or out of bounds for the ratings."""
    return _take_requested_ratings(spark, folder).unanswered


TAKE_POSITIONS_UNANSWERED_SQL = """
    SELECT request_no, pos FROM label_requests
    WHERE pos IS NULL
       OR pos >= (SELECT count(*) FROM ratings) OR pos < -(SELECT count(*) FROM ratings)
"""


def reset_index(spark: SparkSession, folder: str) -> DataFrame:
    """Assign bill amounts a consecutive zero-based index, keeping the old index as a column."""
    amounts = read(spark, folder, "tips").selectExpr("idx AS old_idx", "total_bill")
    return rm.reset_index(amounts, order_by="old_idx", name="idx")


RESET_INDEX_SQL = """
    SELECT row_number() OVER (ORDER BY t.idx) - 1 AS idx, t.idx AS old_idx, total_bill FROM tips t
"""


def set_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel the balance series by position, using the sorted guest names."""
    guests = read(spark, folder, "guests")
    balances = rm.set_columns(
        guests.select("guest_id", "balance"), ["old_label", "value"]
    )
    # guest_id breaks ties, so rows with a heavily skewed name can be numbered across tasks.
    names = guests.selectExpr("name AS new_label", "guest_id")
    return rm.set_axis(
        balances, "old_label", names, "new_label", ["new_label", "guest_id"]
    )


SET_AXIS_SQL = """
    SELECT pos, name AS new_label, guest_id AS old_label, balance AS value
    FROM (SELECT name, row_number() OVER (ORDER BY name NULLS LAST) - 1 AS pos FROM guests)
    JOIN (SELECT guest_id, balance, row_number() OVER (ORDER BY guest_id) - 1 AS pos FROM guests)
    USING (pos)
"""

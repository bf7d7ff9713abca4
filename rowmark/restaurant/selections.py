"""Filter and preview rows, and select and derive columns."""

from pyspark.sql import Column, DataFrame, SparkSession

import rowmark as rm
from rowmark.restaurant.tables import divide_sql, read, read_with_inferred_schema

TIP_RATE_SQL = divide_sql("tip", "total_bill")


def is_dinner(bills: DataFrame) -> Column:
    """Return a mask for bills whose meal is exactly 'Dinner'. A null meal evaluates to false."""
    return rm.compare(bills, "time", "==", "Dinner")


def with_tip_rate(bills: DataFrame) -> DataFrame:
    """Add ``tip_rate`` (tip / total_bill), which is infinite for a nonzero tip on a zero bill."""
    return rm.assign(bills, tip_rate=rm.divide("tip", "total_bill"))


def _first_five(bills: DataFrame) -> DataFrame:
    return rm.head(bills, "idx", 5, seek=True)


def tips_select_head(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the amount, tip, smoker and meal columns of the first five bills."""
    columns = ["idx", "total_bill", "tip", "smoker", "time"]
    return rm.head(rm.select_columns(read(spark, folder, "tips"), columns), "idx", 5)


TIPS_SELECT_HEAD_SQL = (
    "SELECT idx, total_bill, tip, smoker, time FROM tips ORDER BY idx LIMIT 5"
)


def tips_rate_head(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first five bills with their tip rate."""
    return _first_five(with_tip_rate(read(spark, folder, "tips")))


TIPS_RATE_HEAD_SQL = (
    f"SELECT *, {TIP_RATE_SQL} AS tip_rate FROM tips ORDER BY idx LIMIT 5"
)


def tips_dinner_head(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first five dinner bills."""
    return _first_five(
        rm.filter_rows(read(spark, folder, "tips"), "time", "==", "Dinner")
    )


TIPS_DINNER_HEAD_SQL = "SELECT * FROM tips WHERE time = 'Dinner' ORDER BY idx LIMIT 5"


def count_and_apply_mask(bills: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the dinner mask's value counts and the first five rows it selects."""
    mask = is_dinner(bills)
    counts = rm.value_counts(rm.assign(bills, is_dinner=mask), "is_dinner")
    return counts, _first_five(bills.filter(mask))


def tips_dinner_mask_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count dinner and non-dinner bills, ranked by descending count."""
    counts, _ = count_and_apply_mask(read(spark, folder, "tips"))
    return counts


TIPS_DINNER_MASK_COUNTS_SQL = """
    SELECT *, row_number() OVER (ORDER BY n_rows DESC, is_dinner) - 1 AS pos
    FROM (SELECT coalesce(time = 'Dinner', false) AS is_dinner, count(*) AS n_rows
          FROM tips GROUP BY 1)
"""


def tips_dinner_mask_head(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first five bills selected by the dinner mask."""
    _, selected = count_and_apply_mask(read(spark, folder, "tips"))
    return selected


def with_review_masks(bills: DataFrame, guests: DataFrame) -> DataFrame:
    """Add tip, meal and card masks; ``selected`` flags main meals with an anomalous tip or card."""
    ops = {
        "tip_above": ">",
        "tip_at_most": "<=",
        "tip_equal": "==",
        "tip_differs": "!=",
    }
    masks = {
        name: rm.compare_columns(bills, "tip", op, "total_bill")
        for name, op in ops.items()
    }
    flagged = rm.assign(
        bills, **masks, main_meal=rm.isin(bills, "time", ["Lunch", "Dinner"])
    )
    with_card_flag = rm.isin_column(
        flagged, "card_no", guests, "card_no", name="known_card"
    )
    return with_card_flag.selectExpr(
        "*", "main_meal AND (tip_above OR NOT known_card) AS selected"
    )


def write_bills_for_review(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the full lunch and dinner records whose tip exceeds the bill or card is unknown."""
    bills = read(spark, folder, "tips")
    flagged = with_review_masks(bills, read(spark, folder, "guests"))
    rm.save(flagged.filter("selected").select(bills.columns), output, overwrite=True)
    return rm.load(spark, output)


def compare_isin_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the masks that determine whether each bill is selected for review."""
    bills = read(spark, folder, "tips")
    return with_review_masks(bills, read(spark, folder, "guests")).drop(
        *bills.columns[1:]
    )


COMPARE_ISIN_MASKS_SQL = """
    SELECT idx, coalesce(a > b, false) AS tip_above, coalesce(a <= b, false) AS tip_at_most,
           coalesce(a = b, false) AS tip_equal, NOT tip_equal AS tip_differs,
           coalesce(time IN ('Lunch', 'Dinner'), false) AS main_meal, known_card,
           main_meal AND (tip_above OR NOT known_card) AS selected
    FROM (SELECT idx, time, nullif(tip, 'nan') AS a, nullif(total_bill, 'nan') AS b,
                 EXISTS (FROM guests g WHERE g.card_no IS NOT DISTINCT FROM t.card_no) AS known_card
          FROM tips t)
"""


def insert_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the personal data columns from the bills and insert the total paid after ``bill_no``."""
    bills = rm.drop(read(spark, folder, "tips"), ["card_no", "voucher", "remark"])
    return rm.insert(bills, 2, "paid", rm.add("total_bill", "tip"))


INSERT_DROP_SQL = """
    SELECT idx, bill_no, nullif(total_bill + tip, 'nan') AS paid,
           * EXCLUDE (idx, bill_no, card_no, voucher, remark)
    FROM tips
"""


def select_dtypes(spark: SparkSession, folder: str) -> DataFrame:
    """Select the numeric columns of the bills."""
    bills = read_with_inferred_schema(spark, folder, "tips")
    return rm.select_dtypes(bills, include="number", exclude="boolean", index="idx")


SELECT_DTYPES_SQL = (
    "SELECT idx, bill_no, venue_id, card_no, total_bill, tip, diners FROM tips"
)


def arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Derive totals and rates for every bill, even those with missing values or zero divisors."""
    return rm.assign(
        read(spark, folder, "tips"),
        paid=rm.add("total_bill", "tip"),
        net=rm.subtract("total_bill", "tip"),
        double_tip=rm.multiply("tip", 2),
        tip_rate=rm.divide("tip", "total_bill"),
        per_diner=rm.divide("total_bill", "diners"),
    ).select("idx", "paid", "net", "double_tip", "tip_rate", "per_diner")


ARITHMETIC_SQL = f"""
    SELECT idx, nullif(total_bill + tip, 'nan') AS paid, nullif(total_bill - tip, 'nan') AS net,
           nullif(tip * 2, 'nan') AS double_tip, {TIP_RATE_SQL} AS tip_rate,
           {divide_sql("total_bill", "diners")} AS per_diner
    FROM tips
"""

LOYALTY_FORMULAS = """
    double_age = age * 2
    bonus = balance * rate + double_age
    is_senior = age >= senior_age
"""


def eval_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each guest's loyalty bonus by evaluating string expressions."""
    guests = read(spark, folder, "guests").select("guest_id", "age", "balance")
    return rm.eval_assign(guests, LOYALTY_FORMULAS, {"rate": 0.05, "senior_age": 65})


EVAL_ASSIGN_SQL = """
    SELECT guest_id, age, balance, age::BIGINT * 2 AS double_age,
           nullif(balance * 0.05 + double_age, 'nan') AS bonus,
           coalesce(age >= 65, false) AS is_senior
    FROM guests
"""

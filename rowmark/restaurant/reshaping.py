"""Reshape tables between long and wide formats, and flatten variable-length arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.restaurant.tables import TILL_DAY_KEYS, read


def pivot_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot bills to one row per venue and day, with the bill count and total for each meal."""
    bills = rm.assign(
        read(spark, folder, "tips"), paid_on=F.col("paid_at").cast("date")
    )
    aggs = {"rows": ("total_bill", "size"), "total": ("total_bill", "sum")}
    meals = {"Breakfast": "breakfast", "Lunch": "lunch", "Dinner": "dinner"}
    pivoted = rm.pivot_table(bills, ["venue_id", "paid_on"], "time", aggs, meals)
    meal_columns = [f"{meal}_{name}" for meal in meals.values() for name in aggs]
    return pivoted.select("venue_id", "paid_on", *meal_columns)


PIVOT_TOTALS_SQL = """
    PIVOT (SELECT venue_id, paid_at::DATE AS paid_on, lower(time) AS meal, count(*) AS n,
                  nullif(coalesce(sum(nullif(total_bill, 'nan')), 0), 'nan') AS total
           FROM tips
           WHERE venue_id IS NOT NULL AND paid_at IS NOT NULL
             AND time IN ('Breakfast', 'Lunch', 'Dinner')
           GROUP BY 1, 2, 3)
    ON meal IN ('breakfast', 'lunch', 'dinner') USING max(n) AS "rows", max(total) AS total
"""


def pivot_found_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each venue's revenue on every distinct meal name, which exposes misspellings.

    Columns are named after meals. Names that differ only in case are suffixed '~2', '~3' and so on.
    """
    aggs = {"takings": ("total_bill", "sum")}
    return rm.pivot_table(
        read(spark, folder, "tips"), "venue_id", "time", aggs, name="{column}"
    )


def melt(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each bill's amount, tip and diner count into three variable/value rows."""
    return rm.melt(
        read(spark, folder, "tips"), ["idx", "time"], ["total_bill", "tip", "diners"]
    )


MELT_SQL = """
    SELECT idx, time, variable, nullif(v, 'nan') AS value
    FROM (SELECT idx, time, unnest(['total_bill', 'tip', 'diners']) AS variable,
                 unnest([total_bill, tip, diners]) AS v
          FROM tips)
"""


def stack_level(spark: SparkSession, folder: str) -> DataFrame:
    """Stack cash and card revenue to one row per till, day and meal, dropping rows missing both."""
    return rm.stack(read(spark, folder, "till_days"), TILL_DAY_KEYS, "meal")


STACK_LEVEL_SQL = """
    SELECT * FROM (
        SELECT till_id, business_day, 'lunch' AS meal,
               nullif(lunch_cash, 'nan') AS cash, nullif(lunch_card, 'nan') AS card
        FROM till_days
        UNION ALL
        SELECT till_id, business_day, 'dinner',
               nullif(dinner_cash, 'nan'), nullif(dinner_card, 'nan')
        FROM till_days)
    WHERE cash IS NOT NULL OR card IS NOT NULL
"""


def unstack_level(spark: SparkSession, folder: str) -> DataFrame:
    """Unstack bank credits to one row per till and day, with amount and fee columns per channel."""
    credits = read(spark, folder, "bank_credits")
    return rm.unstack(
        credits, [*TILL_DAY_KEYS, "channel"], "channel", ["card", "cash", "voucher"]
    )


UNSTACK_LEVEL_SQL = """
    SELECT till_id, business_day,
           max(amount) FILTER (channel = 'card') AS amount_card,
           max(amount) FILTER (channel = 'cash') AS amount_cash,
           max(amount) FILTER (channel = 'voucher') AS amount_voucher,
           max(fee) FILTER (channel = 'card') AS fee_card,
           max(fee) FILTER (channel = 'cash') AS fee_cash,
           max(fee) FILTER (channel = 'voucher') AS fee_voucher
    FROM bank_credits GROUP BY till_id, business_day
"""

EXTRA_CHARGES = ["service", "delivery", "corkage", "cover"]


def from_ragged_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten ticket arrays to columns: first four shares, remaining shares and known extras."""
    return (
        read(spark, folder, "tickets")
        .selectExpr(
            "ticket_id",
            "coalesce(array_size(shares), 0) AS n_shares",
            "shares",
            "extras",
        )
        .transform(
            rm.spread_list,
            "shares",
            [f"share_{i}" for i in range(4)],
            rest="more_shares",
        )
        .transform(rm.spread_entries, "extras", EXTRA_CHARGES)
    )


_EXTRA_CHARGES_SQL = ", ".join(
    f"nullif([e.amount FOR e IN extras IF e.name = '{name}'][-1], 'nan') AS {name}"
    for name in EXTRA_CHARGES
)
FROM_RAGGED_WIDE_SQL = f"""
    SELECT ticket_id, len(s)::INT AS n_shares, s[1] AS share_0, s[2] AS share_1, s[3] AS share_2,
           s[4] AS share_3, s[5:] AS more_shares, {_EXTRA_CHARGES_SQL}
    FROM (SELECT *, [nullif(x, 'nan') FOR x IN coalesce(shares, [])] AS s FROM tickets)
"""


def from_ragged_long(spark: SparkSession, folder: str) -> DataFrame:
    """Explode shares and extra charges to one row each, keeping tickets that have none."""
    tickets = read(spark, folder, "tickets")
    exploded = {
        name: rm.explode_list(tickets, name, "ticket_id", value="amount")
        for name in ("shares", "extras")
    }
    combined = rm.concat(exploded, names="list_name")
    return combined.select("ticket_id", "list_name", "pos", "name", "amount")


FROM_RAGGED_LONG_SQL = """
    WITH lists AS (
        SELECT ticket_id, 'extras' AS list_name, extras AS items FROM tickets
        UNION ALL
        SELECT ticket_id, 'shares', [{'name': NULL, 'amount': x} FOR x IN shares] FROM tickets)
    SELECT ticket_id, list_name, pos::INT AS pos, items[pos + 1].name AS name,
           nullif(items[pos + 1].amount, 'nan') AS amount
    FROM (SELECT *, unnest(CASE WHEN len(items) > 0 THEN range(len(items)) ELSE [NULL] END) AS pos
          FROM lists)
"""

"""Loyalty card analytics: guest summaries and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.plans.joins import skew_aware_lookup
from rowmark.plans.lineage import checkpoint, new_scratch_path
from rowmark.plans.numbering import explode_range
from rowmark.restaurant.tables import (
    LATEST_BILLS_SQL,
    get_latest_bills,
    read,
    table_path,
)

_CARD_BILL_FILTER = "card_no IS NOT NULL AND paid_at IS NOT NULL"
_CARD_BILLS_SQL = f"SELECT * FROM ({LATEST_BILLS_SQL}) WHERE {_CARD_BILL_FILTER}"


def summarize_cards(bills: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate visits, spend, top venue and mean rating for each card that has bills.

    Uses the latest version of each bill, but the ratings of all its versions. Bills are
    pre-aggregated by card, venue and day to limit skew, even if one card has a third of all bills.
    """
    scores = ratings.select("idx", rm.finite(F.col("value")).alias("score"))
    latest_aggs = (
        F.max_by(name, "idx").alias(name)
        for name in ("card_no", "venue_id", "paid_at", "amount")
    )
    latest_bills = (
        bills.withColumn("amount", rm.finite(F.col("total_bill")))
        .join(scores, "idx", "left")
        .groupBy("bill_no")
        .agg(
            *latest_aggs,
            F.sum("score").alias("points"),
            F.count("score").alias("n_scores"),
        )
    )
    sums = [
        F.sum(name).alias(name) for name in ("n_bills", "amount", "points", "n_scores")
    ]
    time_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    visits = checkpoint(
        latest_bills.filter(_CARD_BILL_FILTER)
        .selectExpr("*", "1 AS n_bills", "paid_at AS first_at", "paid_at AS last_at")
        .groupBy("card_no", "venue_id", F.col("paid_at").cast("date").alias("day"))
        .agg(*sums, *time_bounds)
    )
    gap = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("card_no").orderBy("day"))
    )
    card_days = (
        visits.groupBy("card_no", "day").agg(*sums, *time_bounds).withColumn("gap", gap)
    )
    cards = card_days.groupBy("card_no").agg(
        *sums, *time_bounds, F.max("gap").alias("longest_gap")
    )
    card_venues = (
        visits.filter("venue_id IS NOT NULL").groupBy("card_no", "venue_id").agg(*sums)
    )
    top_venue = F.expr("min(struct(-n_bills, venue_id)).venue_id AS top_venue")
    return cards.join(
        card_venues.groupBy("card_no").agg(top_venue), "card_no", "left"
    ).withColumn("mean_rating", F.try_divide("points", "n_scores"))


def write_guest_summary(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write one row per guest with their visits, spend, top venue and mean rating.

    All bills on a shared card are attributed to each guest who holds it.
    """
    bills, guests, ratings, venues = (
        rm.load(spark, table_path(folder, name))
        for name in ("tips", "guests", "ratings", "venues")
    )
    cards = summarize_cards(bills, ratings)
    accounts = guests.select("guest_id", "tier", "card_no")
    guest_metrics = skew_aware_lookup(accounts, cards, "card_no", measure=False)
    areas = venues.selectExpr("venue_id AS top_venue", "area AS top_area")
    summary = skew_aware_lookup(guest_metrics, areas, "top_venue").selectExpr(
        *(
            "guest_id",
            "tier",
            "coalesce(n_bills, 0) AS n_bills",
            "coalesce(amount, 0) AS spend",
        ),
        *("first_at", "last_at", "longest_gap", "top_venue", "top_area", "mean_rating"),
    )
    rm.save(summary, output, overwrite=True)
    return rm.load(spark, output)


def guest_summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the guest summary to a scratch path and read it back."""
    return write_guest_summary(spark, folder, new_scratch_path(spark, "guest-summary"))


GUEST_SUMMARY_TABLE_SQL = f"""
    WITH bills AS ({_CARD_BILLS_SQL}),
    cards AS (
        SELECT card_no, count(*) AS n, sum(total_bill) FILTER (isfinite(total_bill)) AS total,
               min(paid_at) AS first_at, max(paid_at) AS last_at, nullif(max(gap), 0) AS longest
        FROM (SELECT *, paid_at::DATE - lag(paid_at::DATE) OVER (PARTITION BY card_no
                                                                 ORDER BY paid_at) AS gap
              FROM bills)
        GROUP BY card_no),
    favourites AS (
        SELECT card_no, venue_id FROM bills WHERE venue_id IS NOT NULL GROUP BY card_no, venue_id
        QUALIFY row_number() OVER (PARTITION BY card_no ORDER BY count(*) DESC, venue_id) = 1),
    scores AS (
        SELECT b.card_no, avg(value) AS mean_rating
        FROM bills b JOIN tips t USING (bill_no) JOIN ratings r ON r.idx = t.idx
        WHERE isfinite(value) GROUP BY b.card_no)
    SELECT guest_id, tier, coalesce(n, 0) AS n_bills, coalesce(total, 0) AS spend, first_at,
           last_at, longest::INT AS longest_gap, venue_id AS top_venue, area AS top_area,
           mean_rating
    FROM guests LEFT JOIN cards USING (card_no) LEFT JOIN favourites USING (card_no)
    LEFT JOIN scores USING (card_no) LEFT JOIN venues USING (venue_id)
"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention and spend for card cohorts, defined by month of first bill.

    Each cohort has a row for every month through the latest card bill, including inactive months.
    """
    bills = get_latest_bills(
        read(spark, folder, "tips"), "card_no", "paid_at", "total_bill"
    )
    month = F.expr("12L * year(paid_at) + month(paid_at) - 1 AS month")
    card_months = (
        bills.filter(_CARD_BILL_FILTER)
        .groupBy("card_no", month)
        .agg(F.sum(rm.finite(F.col("total_bill"))).alias("takings"))
    )
    # Each card or cohort now has at most one row per month, so the windows need no skew handling.
    cohort = F.min("month").over(Window.partitionBy("card_no"))
    activity = checkpoint(
        card_months.withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("n_active"), F.sum("takings").alias("takings"))
    )
    (last_month,) = activity.agg(F.max("month")).first()
    cohort_sizes = activity.filter("month = cohort").selectExpr(
        "cohort", "n_active AS n_cards"
    )
    spine = explode_range(
        cohort_sizes, F.col("cohort"), F.lit(last_month) + 1, "month", by="cohort"
    )
    cohort_months = rm.fillna(
        spine.join(activity, ["cohort", "month"], "left"), {"n_active": 0, "takings": 0}
    )
    return cohort_months.selectExpr(
        "make_date(int(floor(cohort / 12)), int(pmod(cohort, 12)) + 1, 1) AS cohort_start",
        "int(month - cohort) AS months_since",
        *("n_cards", "n_active", "n_active / n_cards AS retention", "takings"),
        "sum(takings) OVER (PARTITION BY cohort ORDER BY month) / n_cards AS spend_per_card",
    )


COHORT_RETENTION_SQL = f"""
    WITH bills AS (
        SELECT *, date_trunc('month', paid_at) AS paid_month,
               date_trunc('month', min(paid_at) OVER (PARTITION BY card_no)) AS cohort
        FROM ({_CARD_BILLS_SQL})),
    grid AS (
        SELECT cohort, count(DISTINCT card_no) AS n_cards, unnest(generate_series(
            cohort, (SELECT max(paid_month) FROM bills), INTERVAL 1 MONTH)) AS paid_month
        FROM bills GROUP BY cohort),
    months AS (
        SELECT cohort::DATE AS cohort_start,
               datediff('month', cohort, paid_month)::INT AS months_since,
               n_cards, count(DISTINCT card_no) AS n_active, n_active / n_cards AS retention,
               coalesce(sum(total_bill) FILTER (isfinite(total_bill)), 0) AS takings
        FROM grid LEFT JOIN bills USING (cohort, paid_month) GROUP BY cohort, paid_month, n_cards)
    SELECT *, sum(takings) OVER (PARTITION BY cohort_start ORDER BY months_since) / n_cards
                  AS spend_per_card
    FROM months
"""

"""Join bills with guests, venues, ratings and archived bills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.functions.masks import all_of
from rowmark.operators.merge import UNIQUE_SIDES_BY_CARDINALITY
from rowmark.plans.lineage import checkpoint
from rowmark.restaurant.tables import read


def _merge_bills_with_guests(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Join bills to guests on ``card_no``, their only common column."""
    merged = rm.merge(
        read(spark, folder, "tips"), read(spark, folder, "guests"), **options
    )
    return merged.select(
        "idx", "guest_id", "card_no", "total_bill", "tip", "name", "tier"
    )


def merge_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join bills to guests by card. The join is null-safe: cardless bills match walk-ins."""
    return _merge_bills_with_guests(spark, folder)


MERGE_INNER_SQL = """
    SELECT idx, guest_id, t.card_no, total_bill, tip, name, tier
    FROM tips t JOIN guests g ON t.card_no IS NOT DISTINCT FROM g.card_no
"""


def merge_right(spark: SparkSession, folder: str) -> DataFrame:
    """Right join bills to guests by card, keeping every guest. Null join keys do not match."""
    return _merge_bills_with_guests(spark, folder, how="right", match_missing=False)


MERGE_RIGHT_SQL = """
    SELECT idx, guest_id, g.card_no, total_bill, tip, name, tier
    FROM tips t RIGHT JOIN guests g ON t.card_no = g.card_no
"""


def merge_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join bills to guests by card, keeping unmatched rows from both sides."""
    return _merge_bills_with_guests(spark, folder, how="outer")


MERGE_OUTER_SQL = """
    SELECT idx, guest_id, coalesce(t.card_no, g.card_no) AS card_no, total_bill, tip, name, tier
    FROM tips t FULL JOIN guests g ON t.card_no IS NOT DISTINCT FROM g.card_no
"""


def merge_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Add row numbers to the joined bills and guests, ordered by card with nulls last."""
    merged = merge_inner(spark, folder).select(
        "card_no", "idx", "guest_id", "total_bill", "tier"
    )
    return rm.reset_index(checkpoint(merged), ["card_no", "idx", "guest_id"], "pos")


MERGE_SORTED_SQL = f"""
    SELECT row_number() OVER (ORDER BY card_no NULLS LAST, idx, guest_id) - 1 AS pos,
           card_no, idx, guest_id, total_bill, tier
    FROM ({MERGE_INNER_SQL})
"""


def merge_left(spark: SparkSession, folder: str) -> DataFrame:
    """Left join bills to venue details, keeping bills with no matching venue."""
    bills = read(spark, folder, "tips")
    venues = read(spark, folder, "venues")
    merged = rm.merge(bills, venues, how="left", on="venue_id")
    return merged.select(
        "idx", "venue_id", "paid_at", "total_bill", "name", "area", "seats"
    )


MERGE_LEFT_SQL = """
    SELECT idx, venue_id, paid_at, total_bill, name, area, seats
    FROM tips LEFT JOIN venues USING (venue_id)
"""


def merge_keys_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Join guests to their home venues, suffixing name and city with _x (guest) and _y (venue)."""
    guests = read(spark, folder, "guests").select(
        "guest_id", "name", "city", "home_venue", "age"
    )
    venues = read(spark, folder, "venues")
    return rm.merge(guests, venues, left_on="home_venue", right_on="venue_id")


MERGE_KEYS_SUFFIXES_SQL = """
    SELECT guest_id, g.name AS name_x, g.city AS city_x, home_venue, age,
           venue_id, v.name AS name_y, area, v.city AS city_y, seats
    FROM guests g JOIN venues v ON home_venue = venue_id
"""


def merge_index(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join bills to their ratings on the index."""
    bills = read(spark, folder, "tips").select(
        "idx", "bill_no", "total_bill", "tip", "time"
    )
    return rm.merge(
        bills, read(spark, folder, "ratings"), left_index="idx", right_index="idx"
    )


MERGE_INDEX_SQL = """
    SELECT idx, bill_no, total_bill, tip, time, value FROM tips JOIN ratings USING (idx)
"""


def merge_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join current and archived bills on ``bill_no``, adding a source indicator."""
    current, archived = (
        read(spark, folder, name).select("bill_no", "idx", "tip")
        for name in ("tips", "tips_archive")
    )
    return rm.merge(current, archived, how="outer", on="bill_no", indicator=True)


MERGE_INDICATOR_SQL = """
    SELECT bill_no, t.idx AS idx_x, t.tip AS tip_x, a.idx AS idx_y, a.tip AS tip_y,
           CASE WHEN a.idx IS NULL THEN 'left_only' WHEN t.idx IS NULL THEN 'right_only'
                ELSE 'both' END AS _merge
    FROM tips t FULL JOIN tips_archive a USING (bill_no)
"""

# Each entry is (left table, left join key, right table, right join key).
MERGES_TO_VALIDATE = [
    ("tips", "venue_id", "venues", "venue_id"),
    ("tips", "card_no", "guests", "card_no"),
    ("tips", "idx", "ratings", "idx"),
    ("venues", "venue_id", "guests", "home_venue"),
]


def merge_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Report which ``merge(validate=...)`` cardinalities each join in ``MERGES_TO_VALIDATE``
    satisfies, with the output row count for those that pass.
    """
    join_stats = {
        f"{left}_{right}": rm.merge_cardinality(
            read(spark, folder, left),
            read(spark, folder, right),
            left_on=left_on,
            right_on=right_on,
        )
        for left, left_on, right, right_on in MERGES_TO_VALIDATE
    }
    cardinality_checks = (
        F.struct(
            F.lit(cardinality).alias("rule_name"),
            all_of(F.expr(f"{side}_repeats = 0") for side in unique_sides).alias(
                "accepted"
            ),
        )
        for cardinality, unique_sides in UNIQUE_SIDES_BY_CARDINALITY.items()
    )
    return (
        rm.concat(join_stats, names="merge_name")
        .select("*", F.inline(F.array(*cardinality_checks)))
        .withColumn("n_rows", F.expr("IF(accepted, n_pairs, NULL)"))
        .select(
            "merge_name",
            "rule_name",
            "left_repeats",
            "right_repeats",
            "accepted",
            "n_rows",
        )
    )


_MERGE_SIZES_SQL = " UNION ALL ".join(f"""
    SELECT '{left}_{right}' AS merge_name,
           (SELECT count(*)
            FROM (SELECT 1 FROM {left} GROUP BY {left_on} HAVING count(*) > 1)) AS l,
           (SELECT count(*)
            FROM (SELECT 1 FROM {right} GROUP BY {right_on} HAVING count(*) > 1)) AS r,
           (SELECT count(*) FROM {left} a JOIN {right} b
            ON a.{left_on} IS NOT DISTINCT FROM b.{right_on}) AS n_pairs
    """ for left, left_on, right, right_on in MERGES_TO_VALIDATE)
MERGE_VALIDATE_SQL = f"""
    SELECT merge_name, rule_name, l AS left_repeats, r AS right_repeats,
           (rule_name LIKE 'm%' OR l = 0) AND (rule_name LIKE '%m' OR r = 0) AS accepted,
           CASE WHEN accepted THEN n_pairs END AS n_rows
    FROM (SELECT *, unnest(['1:1', '1:m', 'm:1', 'm:m']) AS rule_name FROM ({_MERGE_SIZES_SQL}))
"""

"""The restaurant group's raw tables, each stored as ``<folder>/<name>.parquet``.

Unless noted otherwise, a table's first column is its index and defines the row order. All other
columns are nullable, and any double may be NaN.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

import rowmark as rm

SCHEMAS = {
    # Raw bills from the tills. A bill may be resent or corrected with a higher idx.
    "tips": """
        idx bigint, bill_no bigint, venue_id bigint, card_no bigint, paid_at timestamp_ntz,
        total_bill double, tip double, smoker string, time string, diners int, takeaway boolean,
        voucher string, remark string
    """,
    # Bills from the legacy till system, with a separate index and some different column types.
    "tips_archive": """
        idx bigint, paid_at timestamp_ntz, time string, venue_id bigint, bill_no bigint, tip double,
        total_bill double, diners double, voucher int, waiter string
    """,
    "venues": "venue_id bigint, name string, area string, city string, seats int",
    # Loyalty accounts. A family may share one card.
    "guests": """
        guest_id bigint, card_no bigint, name string, city string, home_venue bigint, age int,
        tier string, newsletter boolean, joined_on date, balance double
    """,
    # Guest ratings, indexed by the bill's idx. The series has gaps.
    "ratings": "idx bigint, value double",
    # Row lookups requested by analysts, by index label and by position.
    "label_requests": "request_no bigint, idx bigint, pos bigint",
    # Irregular time series from kitchen power meters. Resent readings are exact duplicate rows.
    "readings": """
        reading_id bigint, meter_id bigint, venue_id bigint, read_at timestamp_ntz, value double
    """,
    # Counted takings, indexed by till and day, with one column per meal and payment channel.
    "till_days": """
        till_id bigint, business_day date,
        lunch_cash double, lunch_card double, dinner_cash double, dinner_card double
    """,
    # Bank credits, indexed by till, day and payment channel.
    "bank_credits": "till_id bigint, business_day date, channel string, amount double, fee double",
    # Each payer's share of a bill, plus the bill's itemized extra charges.
    "tickets": """
        ticket_id bigint, bill_no bigint,
        shares array<double>, extras array<struct<name: string, amount: double>>
    """,
    # Raw, unparsed visit form submissions.
    "form_entries": """
        entry_id bigint, venue_id bigint, amount_text string, diners_text string, visit_text string,
        sent_text string, stay_text string, epoch_seconds double, serial_day double,
        wait_minutes double, note string
    """,
}

TILL_DAY_KEYS = ["till_id", "business_day"]


def table_path(folder: str, table_name: str) -> str:
    return posixpath.join(folder, f"{table_name}.parquet")


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def read_with_inferred_schema(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for inspection or validation."""
    return spark.read.parquet(table_path(folder, table_name))


def get_latest_bills(bills: DataFrame, *columns: str) -> DataFrame:
    """Return ``bill_no`` and ``columns`` from the latest record received for each bill."""
    projected = bills.select(*dict.fromkeys(["bill_no", "idx", *columns]))
    return rm.drop_duplicates(projected, "bill_no", "idx", keep="last").select(
        "bill_no", *columns
    )


LATEST_BILLS_SQL = (
    "SELECT * FROM tips QUALIFY idx = max(idx) OVER (PARTITION BY bill_no)"
)


def divide_sql(left: str, right: str) -> str:
    """Return the SQL equivalent of ``rowmark.divide``."""
    quotient = (
        f"CASE WHEN {right} = 0 THEN {left} * 'inf'::DOUBLE ELSE {left} / {right} END"
    )
    return f"nullif({quotient}, 'nan')"

"""Streaming jobs that incrementally update tables from incoming bill and meter reading files.

Each run processes the files added since the previous run and stops, or keeps polling at the
``every`` trigger interval. The output path contains the ``table`` directory and the ``progress``
checkpoint directory. Each job has a companion query that runs it over all files, writes to a
scratch path and returns the resulting table.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.plans.lineage import new_scratch_path
from rowmark.restaurant.selections import TIP_RATE_SQL, is_dinner, with_tip_rate
from rowmark.restaurant.tables import SCHEMAS, read, table_path
from rowmark.streaming.files import append_to, read_parquet_stream, upsert_into
from rowmark.streaming.stateful import deduplicate_stream, resample_stream


def _read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(folder, name), SCHEMAS[name])


def _get_sink_paths(output: str) -> tuple[str, str]:
    return posixpath.join(output, "table"), posixpath.join(output, "progress")


def _append_and_read_back(
    stream_df: DataFrame, output: str, every: str | None
) -> DataFrame:
    sink_path, checkpoint_path = _get_sink_paths(output)
    with append_to(stream_df, sink_path, checkpoint_path, every) as query:
        query.awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(sink_path)


def follow_dinner_tip_rates(
    spark: SparkSession, folder: str, output: str, every: str | None = None
) -> DataFrame:
    """Enrich incoming dinner bills with tip rate and venue area, and append them to a table."""
    bills = _read_table_stream(spark, folder, "tips")
    venue_areas = read(spark, folder, "venues").select("venue_id", "area")
    dinner_bills = rm.lookup(
        with_tip_rate(bills.filter(is_dinner(bills))), venue_areas, "venue_id"
    )
    columns = ["idx", "venue_id", "area", "total_bill", "tip", "tip_rate"]
    return _append_and_read_back(dinner_bills.select(columns), output, every)


def stream_dinner_tip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all bills and return the dinner bills with their tip rate and venue area."""
    return follow_dinner_tip_rates(
        spark, folder, new_scratch_path(spark, "dinner-stream")
    )


STREAM_DINNER_TIP_RATES_SQL = f"""
    SELECT idx, venue_id, area, total_bill, tip, {TIP_RATE_SQL} AS tip_rate
    FROM tips LEFT JOIN venues USING (venue_id) WHERE time = 'Dinner'
"""


def follow_readings(
    spark: SparkSession, folder: str, output: str, every: str | None = None
) -> DataFrame:
    """Append incoming meter readings to a table, dropping duplicates however late they arrive."""
    readings = _read_table_stream(spark, folder, "readings")
    return _append_and_read_back(
        deduplicate_stream(readings, "reading_id"), output, every
    )


def stream_drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all meter readings and return the deduplicated table."""
    return follow_readings(spark, folder, new_scratch_path(spark, "reading-stream"))


STREAM_DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM readings"


def follow_daily_totals(
    spark: SparkSession, folder: str, output: str, every: str | None = None
) -> DataFrame:
    """Upsert daily totals per venue. Late-arriving bills count toward their payment date."""
    aggs = {
        "n_rows": ("total_bill", "size"),
        "takings": ("total_bill", "sum"),
        "tip_sum": ("tip", "sum"),
        "max_bill": ("total_bill", "max"),
    }
    bills = _read_table_stream(spark, folder, "tips")
    key_columns = ["venue_id", "paid_on"]
    totals = resample_stream(bills, "D", aggs, "paid_at", "venue_id", name="paid_on")
    totals = totals.withColumn("paid_on", F.col("paid_on").cast("date"))
    sink_path, checkpoint_path = _get_sink_paths(output)
    with upsert_into(
        totals,
        sink_path,
        key_columns,
        checkpoint_path,
        every,
        "trunc(paid_on, 'month')",
    ) as query:
        query.awaitTermination()
    return rm.KeyedTable(spark, sink_path, key_columns).read()


def stream_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all bills and return the daily totals per venue."""
    return follow_daily_totals(spark, folder, new_scratch_path(spark, "totals-stream"))


STREAM_RESAMPLE_SQL = """
    SELECT venue_id, paid_at::DATE AS paid_on, count(*) AS n_rows,
           nullif(coalesce(sum(nullif(total_bill, 'nan')), 0), 'nan') AS takings,
           nullif(coalesce(sum(nullif(tip, 'nan')), 0), 'nan') AS tip_sum,
           max(nullif(total_bill, 'nan')) AS max_bill
    FROM tips WHERE venue_id IS NOT NULL AND paid_at IS NOT NULL GROUP BY 1, 2
"""

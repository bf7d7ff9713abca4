"""Queries that parse visit form input into numbers, timestamps and durations.

Invalid values become null. Queries that accept ``strict`` can instead fail and report the value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.functions.clock import interval_to_micros
from rowmark.operators.conversion import (
    ISO_FORMAT,
    MIXED_FORMAT,
    build_numeric_conversion,
)
from rowmark.restaurant.tables import read
from rowmark.schema import get_column_type


def _get_error_mode(strict: bool) -> str:
    return "raise" if strict else "coerce"


def to_numeric_sql(column: str) -> str:
    """Build the SQL equivalent of ``rowmark.to_numeric``."""
    pattern = r"(?i) *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast({column} AS DOUBLE) END"


def _is_invalid_number_sql(column: str) -> str:
    is_blank = f"lower(trim(coalesce({column}, ''), ' ')) IN ('', 'nan')"
    return f"{to_numeric_sql(column)} IS NULL AND NOT {is_blank}"


def to_datetime_sql(column: str, slash_format: str) -> str:
    """Build SQL for ``rowmark.to_datetime``. A format matches only if the text round-trips."""
    time_formats = ["", " %H:%M", "T%H:%M", " %H:%M:%S", "T%H:%M:%S"]
    formats = [
        "%Y%m%d",
        *(date + time for date in ("%Y-%m-%d", slash_format) for time in time_formats),
    ]
    text = f"trim({column}, ' ')"
    cases = (
        f"WHEN strftime({parsed}, '{fmt}') = {text} AND year({parsed}) > 0 THEN {parsed}"
        for fmt in formats
        for parsed in [f"try_strptime({text}, '{fmt}')"]
    )
    return f"CASE {' '.join(cases)} END"


def to_numeric_coerce(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Parse each amount as a number, distinguishing invalid input from blank input."""
    entries = read(spark, folder, "form_entries").selectExpr(
        "entry_id", "amount_text AS amount"
    )
    flagged = rm.assign(
        entries, is_bad=build_numeric_conversion(entries, "amount").failed
    )
    return rm.to_numeric(flagged, "amount", _get_error_mode(strict))


TO_NUMERIC_COERCE_SQL = f"""
    SELECT entry_id, {to_numeric_sql("amount_text")} AS amount, {_is_invalid_number_sql("amount_text")} AS is_bad
    FROM form_entries
"""

NUMBER_COLUMNS = ["amount_text", "diners_text"]


def parse_numeric_columns(entries: DataFrame) -> DataFrame:
    """Convert each of ``NUMBER_COLUMNS`` to a numeric type only if all of its values parse."""
    return rm.to_numeric(entries, NUMBER_COLUMNS, errors="ignore")


def to_numeric_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Report which text columns parse fully as numbers, with their parsed or original values."""
    entries = parse_numeric_columns(read(spark, folder, "form_entries"))
    fields = ("as_number", "double"), ("as_text", "string")
    results = {
        name: _build_conversion_result(entries, name, *fields)
        for name in NUMBER_COLUMNS
    }
    long_df = rm.concat(results, names="column_name")
    return long_df.select(
        "entry_id", "column_name", "converted", "as_number", "as_text"
    )


TO_NUMERIC_IGNORE_SQL = f"""
    SELECT entry_id, column_name,
           NOT bool_or({_is_invalid_number_sql("typed")}) OVER (PARTITION BY column_name) AS converted,
           CASE WHEN converted THEN {to_numeric_sql("typed")} END AS as_number,
           CASE WHEN NOT converted THEN typed END AS as_text
    FROM (SELECT entry_id, unnest(['amount_text', 'diners_text']) AS column_name,
                 unnest([amount_text, diners_text]) AS typed
          FROM form_entries)
"""


def exact_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse diner counts and amounts losslessly, and compute 12-entry rolling sums per venue.

    Values that the target type cannot represent exactly become null.
    """
    entries = (
        read(spark, folder, "form_entries")
        .selectExpr(
            "entry_id", "venue_id", "diners_text AS diners", "amount_text AS amount"
        )
        .transform(rm.to_numeric, "diners", "coerce", "bigint")
        .transform(rm.to_numeric, "amount", "coerce", "decimal(18,2)")
    )
    aggs = {f"moving_{name}": (name, "sum") for name in ("diners", "amount")}
    rolling_sums = rm.rolling(
        entries, 12, aggs, order_by="entry_id", by="venue_id", min_periods=1
    )
    visit_key = rm.add(
        rm.multiply("entry_id", 1_000_000, "decimal(30,0)"), "venue_id", "bigint"
    )
    return rolling_sums.select(
        *("entry_id", "diners", "amount", visit_key.alias("visit_key")),
        rm.multiply("amount", 2, "decimal(28,2)").alias("double_amount"),
        *(F.when(F.isnotnull("venue_id"), F.col(name)).alias(name) for name in aggs),
    )


def downcast_series(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Downcast each of three series to tinyint if all its values fit, else leave it unchanged."""
    ratings = read(spark, folder, "ratings").toDF("row_label", "value")
    ages = read(spark, folder, "guests").selectExpr(
        "guest_id AS row_label", "age AS value"
    )
    series = {
        "ratings": ratings,
        "valid_ratings": rm.dropna(ratings, subset="value"),
        "known_ages": rm.dropna(ages, subset="value"),
    }
    return {
        name: rm.astype(series[name], {"value": "tinyint"}, errors="ignore")
        for name in series
    }


def astype(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of three series can be cast to tinyint, with their cast or original values."""
    results = {
        name: _build_conversion_result(
            series, "value", ("as_int8", "tinyint"), ("original", "double")
        )
        for name, series in downcast_series(spark, folder).items()
    }
    return rm.concat(results, names="series_name")


ASTYPE_SQL = """
    SELECT series_name, row_label,
           bool_and(coalesce(trunc(v) BETWEEN -128 AND 127, false)) OVER (PARTITION BY series_name)
               AS converted,
           CASE WHEN converted THEN try_cast(trunc(v) AS TINYINT) END AS as_int8,
           CASE WHEN NOT converted THEN v END AS original
    FROM (SELECT 'ratings' AS series_name, idx AS row_label, value AS v FROM ratings
          UNION ALL SELECT 'valid_ratings', idx, value FROM ratings WHERE NOT isnan(value)
          UNION ALL SELECT 'known_ages', guest_id, age FROM guests WHERE age IS NOT NULL)
"""


def _build_conversion_result(
    df: DataFrame, column: str, target: tuple[str, str], fallback: tuple[str, str]
) -> DataFrame:
    """Project a column with a data-dependent type onto a fixed schema.

    ``target`` and ``fallback`` are (field name, type) pairs. Values go into ``target`` if they
    were ``converted`` to its type, otherwise into ``fallback``.
    """
    converted = get_column_type(df, column).simpleString() == target[1]
    fields = (
        f"CAST({column if is_used else 'NULL'} AS {dtype}) AS {name}"
        for is_used, (name, dtype) in ((converted, target), (not converted, fallback))
    )
    return df.selectExpr("*", f"{converted} AS converted", *fields).drop(column)


def to_datetime_text(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Parse each visit time twice, treating slash-separated dates as day-first and month-first."""
    return (
        read(spark, folder, "form_entries")
        .selectExpr("entry_id", "visit_text AS day_first", "visit_text AS month_first")
        .transform(rm.to_datetime, "day_first", _get_error_mode(strict), dayfirst=True)
        .transform(rm.to_datetime, "month_first", _get_error_mode(strict))
    )


TO_DATETIME_TEXT_SQL = f"""
    SELECT entry_id, {to_datetime_sql("visit_text", "%d/%m/%Y")} AS day_first,
           {to_datetime_sql("visit_text", "%m/%d/%Y")} AS month_first
    FROM form_entries
"""


def to_datetime_iso(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Parse visit and submission times as one column of mixed ISO formats, normalized to UTC."""
    entries = read(spark, folder, "form_entries")
    long_df = rm.melt(
        entries, "entry_id", ["visit_text", "sent_text"], "column_name", "parsed_at"
    )
    flagged = long_df.selectExpr(
        "*", "coalesce(trim(parsed_at) != '', false) AS is_filled"
    )
    parsed = rm.to_datetime(
        flagged, "parsed_at", _get_error_mode(strict), format=MIXED_FORMAT
    )
    return parsed.selectExpr(
        "* EXCEPT (is_filled)", "is_filled AND parsed_at IS NULL AS is_bad"
    )


def to_datetime_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Parse form submission times from any time zone into comparable UTC timestamps."""
    return (
        read(spark, folder, "form_entries")
        .selectExpr("entry_id", "sent_text AS sent_at")
        .transform(
            rm.to_datetime, "sent_at", errors="coerce", utc=True, format=ISO_FORMAT
        )
        .withColumn("sent_micros", F.unix_micros("sent_at"))
    )


TO_DATETIME_UTC_SQL = r"""
    WITH parts AS (
        SELECT entry_id, unnest(regexp_extract(sent_text,
            '^ *(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])(\d\d):([0-5]\d))? *$', ['clock', 'sign', 'hours', 'minutes']))
        FROM form_entries),
    instants AS (
        SELECT entry_id, try_cast(clock AS TIMESTAMP) AS local_time,
               coalesce(try_cast(hours AS BIGINT) * 60 + try_cast(minutes AS BIGINT), 0) AS apart,
               CASE WHEN apart <= 18 * 60 AND year(local_time) > 0
                    THEN epoch_us(local_time) + IF(sign = '-', apart, -apart) * 60000000
               END AS sent_micros
        FROM parts)
    SELECT entry_id, make_timestamptz(sent_micros) AS sent_at, sent_micros FROM instants
"""


def to_datetime_embedded(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the first date from each form's free-text note."""
    notes = read(spark, folder, "form_entries").selectExpr(
        "entry_id", "note AS noted_at"
    )
    return rm.to_datetime(
        notes, "noted_at", errors="coerce", format="%Y-%m-%d", exact=False
    )


TO_DATETIME_EMBEDDED_SQL = r"""
    SELECT entry_id, CASE WHEN year(found) > 0 THEN found END AS noted_at
    FROM (SELECT entry_id, try_cast(regexp_extract(note, '\d{4}-\d\d-\d\d') AS TIMESTAMP) AS found
          FROM form_entries)
"""

# Epoch for spreadsheet serial dates.
SHEET_ORIGIN = "1899-12-30"


def to_datetime_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Convert Unix epoch seconds from devices and serial dates from spreadsheets to timestamps."""
    return (
        read(spark, folder, "form_entries")
        .selectExpr(
            "entry_id", "epoch_seconds AS from_seconds", "serial_day AS from_days"
        )
        .transform(rm.to_datetime, "from_seconds", errors="coerce", unit="s")
        .transform(
            rm.to_datetime, "from_days", errors="coerce", unit="D", origin=SHEET_ORIGIN
        )
    )


TO_DATETIME_EPOCH_SQL = """
    SELECT entry_id,
           make_timestamp(CASE WHEN COLUMNS('from_') BETWEEN epoch_us(TIMESTAMP '0001-01-01')
                                AND epoch_us(TIMESTAMP '9999-12-31 23:59:59.999999')
                               THEN COLUMNS('from_')::BIGINT END)
    FROM (SELECT entry_id, try_cast(round(epoch_seconds * 1e6) AS BIGINT) AS from_seconds,
                 try_cast(round(serial_day * 86400e6) AS BIGINT)
                     + epoch_us(TIMESTAMP '1899-12-30')::HUGEINT AS from_days
          FROM form_entries)
"""


def parse_visit_durations(entries: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each guest's stay duration (text) and wait time (minutes) into day-time intervals."""
    raw_df = entries.selectExpr("entry_id", "stay_text AS stay", "wait_minutes AS wait")
    return rm.to_timedelta(
        raw_df, ["stay", "wait"], unit="min", errors=_get_error_mode(strict)
    )


def to_timedelta(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Return each visit's stay duration and wait time in microseconds."""
    return parse_visit_durations(read(spark, folder, "form_entries"), strict).select(
        "entry_id",
        interval_to_micros(F.col("stay")).alias("stay_micros"),
        interval_to_micros(F.col("wait")).alias("wait_micros"),
    )


TO_TIMEDELTA_SQL = r"""
    WITH parts AS (
        SELECT entry_id, wait_minutes,
               regexp_extract(stay_text,
                   '^ *(?:(-?\d+) days? \+?|(-?))(\d\d?):([0-5]\d):([0-5]\d(?:\.\d{1,6})?) *$',
                   ['days', 'minus', 'h', 'm', 's']) AS c,
               regexp_extract(stay_text, '^ *(-?\d+(?:\.\d+)?) ?(days?|h|min|s) *$',
                   ['number', 'unit']) AS n
        FROM form_entries),
    micros AS (
        SELECT entry_id,
               coalesce(
                   IF(c.days = '', 0, try_cast(c.days AS INT)::HUGEINT * 86400000000)
                   + IF(c.minus = '-', -1, 1) * (1000000 * (try_cast(c.h AS INT) * 3600
                       + try_cast(c.m AS INT) * 60 + try_cast(c.s AS DECIMAL(24, 6))))::BIGINT,
                   try_cast(round(try_cast(n.number AS DOUBLE) * CASE n.unit WHEN 's' THEN 1e6
                       WHEN 'min' THEN 60e6 WHEN 'h' THEN 3600e6 ELSE 86400e6 END) AS BIGINT)
               ) AS stay_micros,
               try_cast(round(wait_minutes * 60e6) AS BIGINT) AS wait_micros
        FROM parts)
    SELECT entry_id, CASE WHEN abs(COLUMNS('_micros')) <= 100000 * 86400000000
                          THEN COLUMNS('_micros')::BIGINT END
    FROM micros
"""

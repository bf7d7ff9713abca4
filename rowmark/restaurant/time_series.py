"""Windows, lags and frequency conversion over meter readings, ratings and bills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.functions.clock import from_micros, to_micros
from rowmark.restaurant.tables import read

# Partition by meter, order by time and deduplicate resent readings.
_METER_WINDOW_OPTIONS = {
    "by": "meter_id",
    "order_by": ["read_at", "reading_id"],
    "drop_copies": True,
}


def _read_timestamped_readings(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read(spark, folder, "readings").drop("venue_id").filter("read_at IS NOT NULL")
    )


_TIMESTAMPED_READINGS_SQL = """(
    SELECT DISTINCT reading_id, meter_id, read_at, nullif(value, 'nan') AS v
    FROM readings WHERE read_at IS NOT NULL)"""
_METER_WINDOW_SQL = "PARTITION BY meter_id ORDER BY read_at, reading_id"


def fillna_directional(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill and backward-fill missing values for each meter."""
    fills = {"forward": rm.Fill("value"), "backward": rm.Fill("value", backward=True)}
    return rm.along_series(
        _read_timestamped_readings(spark, folder), fills, **_METER_WINDOW_OPTIONS
    ).drop("value")


FILLNA_DIRECTIONAL_SQL = f"""
    SELECT reading_id, meter_id, read_at,
           last_value(v IGNORE NULLS) OVER ({_METER_WINDOW_SQL}) AS forward,
           first_value(v IGNORE NULLS) OVER (
               {_METER_WINDOW_SQL} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS backward
    FROM {_TIMESTAMPED_READINGS_SQL}
"""


def shift_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Add lag and lead values per meter, plus the change from the previous reading."""
    readings = rm.nulls_for_missing(_read_timestamped_readings(spark, folder), "value")
    shifts = {
        "lag_1": rm.Shift("value", 1),
        "lag_12": rm.Shift("value", 12),
        "lead_1": rm.Shift("value", -1),
    }
    shifted = rm.along_series(readings, shifts, **_METER_WINDOW_OPTIONS)
    return rm.assign(shifted.drop("read_at"), delta=rm.subtract("value", "lag_1"))


SHIFT_ROWS_SQL = f"""
    SELECT reading_id, meter_id, v AS value, lag(v) OVER series AS lag_1,
           lag(v, 12) OVER series AS lag_12, lead(v) OVER series AS lead_1,
           nullif(v - lag_1, 'nan') AS delta
    FROM {_TIMESTAMPED_READINGS_SQL} WINDOW series AS ({_METER_WINDOW_SQL})
"""


def _build_rolling_aggs(*stats: str) -> dict[str, tuple[str, str]]:
    return {
        "n_valid": ("value", "count"),
        **{f"moving_{stat}": ("value", stat) for stat in stats},
    }


def rolling_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 12-row rolling statistics per meter, requiring at least 8 non-missing values."""
    aggs = _build_rolling_aggs("sum", "mean", "min", "max", "median", "std")
    rolling_stats = rm.rolling(
        _read_timestamped_readings(spark, folder),
        12,
        aggs,
        min_periods=8,
        **_METER_WINDOW_OPTIONS,
    )
    return rolling_stats.select("reading_id", "meter_id", *aggs)


ROLLING_ROWS_SQL = f"""
    WITH windows AS (
        SELECT reading_id, meter_id, count(v) OVER twelve AS n,
               CASE WHEN n >= 8 THEN list_sort(list(v) OVER twelve) END AS vs
        FROM {_TIMESTAMPED_READINGS_SQL} WINDOW twelve AS ({_METER_WINDOW_SQL} ROWS 11 PRECEDING))
    SELECT reading_id, meter_id, n AS n_valid, nullif(list_sum(vs), 'nan') AS moving_sum,
           moving_sum / n AS moving_mean, list_min(vs) AS moving_min, list_max(vs) AS moving_max,
           nullif((vs[(n + 1) // 2] + vs[n // 2 + 1]) / 2, 'nan') AS moving_median,
           list_stddev_samp(CASE WHEN isfinite(moving_sum) THEN vs END) AS moving_std
    FROM windows
"""


def rolling_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling statistics per meter over the one-hour window ending at each reading."""
    readings = _read_timestamped_readings(spark, folder)
    aggs = _build_rolling_aggs("sum", "mean", "max")
    rolling_stats = rm.rolling_time(
        readings, "1h", aggs, time="read_at", by="meter_id", drop_copies=True
    )
    return rolling_stats.drop("value")


ROLLING_TIME_SQL = f"""
    SELECT reading_id, meter_id, read_at, count(v) OVER last_hour AS n_valid,
           nullif(sum(v) OVER last_hour, 'nan') AS moving_sum, moving_sum / n_valid AS moving_mean,
           max(v) OVER last_hour AS moving_max
    FROM {_TIMESTAMPED_READINGS_SQL}
    WINDOW last_hour AS (
        PARTITION BY meter_id ORDER BY epoch_us(read_at) RANGE 3599999999 PRECEDING)
"""


def whole_series_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a lag, forward fill and moving average over all ratings, with no partition key."""
    outputs = {
        "lag_1": rm.Shift("value"),
        "forward": rm.Fill("value"),
        "moving_mean": rm.Moving("value", "mean", rows=100, min_periods=85),
    }
    return rm.along_series(
        read(spark, folder, "ratings"), outputs, order_by="idx"
    ).drop("value")


WHOLE_SERIES_WINDOWS_SQL = """
    SELECT idx, lag(v) OVER (ORDER BY idx) AS lag_1,
           last_value(v IGNORE NULLS) OVER (ORDER BY idx) AS forward,
           CASE WHEN count(v) OVER hundred >= 85 THEN nullif(avg(v) OVER hundred, 'nan')
           END AS moving_mean
    FROM (SELECT idx, nullif(value, 'nan') AS v FROM ratings)
    WINDOW hundred AS (ORDER BY idx ROWS 99 PRECEDING)
"""


def shift_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Shift each bill's timestamp by fixed durations, by a month and to the next business day."""
    bills = read(spark, folder, "tips").select("idx", "paid_at", "total_bill")
    return bills.withColumns(
        {
            "plus_90_minutes": rm.shift_dates(bills, "paid_at", 90, "min"),
            "minus_7_days": rm.shift_dates(bills, "paid_at", -7, "D"),
            "plus_1_month": rm.shift_dates(bills, "paid_at", 1, "M"),
            "next_business_day": rm.shift_dates(bills, "paid_at", 1, "B"),
        }
    )


SHIFT_DATES_SQL = """
    SELECT idx, paid_at, total_bill, paid_at + INTERVAL 90 MINUTE AS plus_90_minutes,
           paid_at - INTERVAL 7 DAY AS minus_7_days, paid_at + INTERVAL 1 MONTH AS plus_1_month,
           paid_at + to_days(CASE isodow(paid_at) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END)
               AS next_business_day
    FROM tips
"""


def resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each meter to hourly frequency, so that outages appear as empty periods."""
    aggs = {"n_rows": ("value", "size"), "n_valid": ("value", "count")}
    aggs |= {
        f"value_{stat}": ("value", stat) for stat in ("sum", "mean", "max", "last")
    }
    readings = _read_timestamped_readings(spark, folder).distinct()
    return rm.resample(
        readings,
        "h",
        aggs,
        "read_at",
        by="meter_id",
        tie_break="reading_id",
        name="hour_start",
    )


RESAMPLE_SQL = f"""
    WITH timed AS (SELECT *, date_trunc('hour', read_at) AS hour_start FROM {_TIMESTAMPED_READINGS_SQL}),
    grid AS (
        SELECT meter_id,
               unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                   AS hour_start
        FROM timed GROUP BY meter_id)
    SELECT meter_id, hour_start, count(reading_id) AS n_rows, count(v) AS n_valid,
           nullif(coalesce(sum(v), 0), 'nan') AS value_sum, nullif(avg(v), 'nan') AS value_mean,
           max(v) AS value_max, arg_max(v, (read_at, reading_id)) AS value_last
    FROM grid LEFT JOIN timed USING (meter_id, hour_start) GROUP BY meter_id, hour_start
"""


def resample_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each venue's bills by week and by month, including periods with no bills."""
    stats = {"n_rows": "size", "n_valid": "count", "total": "sum"}
    daily_aggs = {name: ("total_bill", stat) for name, stat in stats.items()}
    # Roll up both weeks and months from daily totals so the bills are scanned only once.
    daily_totals = rm.resample(
        read(spark, folder, "tips"),
        "D",
        daily_aggs,
        "paid_at",
        "venue_id",
        empty_periods=False,
    )
    # A day with both +inf and -inf has a null total, which must propagate to its week and month.
    daily_totals = daily_totals.selectExpr("*", "int(total IS NULL) AS n_undefined")
    rollup_aggs = {name: (name, "sum") for name in [*daily_aggs, "n_undefined"]}
    totals_by_freq = {
        "week": rm.resample(daily_totals, "W", rollup_aggs, "paid_at", "venue_id"),
        "month": rm.resample(daily_totals, "M", rollup_aggs, "paid_at", "venue_id"),
    }
    return (
        rm.concat(totals_by_freq, names="freq")
        .selectExpr(
            "*",
            "date(paid_at) AS period_start",
            "IF(n_undefined = 0, total, NULL) AS takings",
        )
        .withColumn("mean_bill", F.try_divide("takings", "n_valid"))
        .select("venue_id", "freq", "period_start", "n_rows", "takings", "mean_bill")
    )


RESAMPLE_CALENDAR_SQL = """
    WITH bills AS (
        SELECT venue_id, freq, date_trunc(freq, paid_at) AS start, idx,
               nullif(total_bill, 'nan') AS v
        FROM (SELECT *, unnest(['week', 'month']) AS freq FROM tips)
        WHERE venue_id IS NOT NULL AND paid_at IS NOT NULL),
    grid AS (
        SELECT venue_id, freq,
               unnest(generate_series(min(start), max(start), ('1 ' || freq)::INTERVAL)) AS start
        FROM bills GROUP BY venue_id, freq)
    SELECT venue_id, freq, start::DATE AS period_start, count(idx) AS n_rows,
           nullif(coalesce(sum(v), 0), 'nan') AS takings, nullif(avg(v), 'nan') AS mean_bill
    FROM grid LEFT JOIN bills USING (venue_id, freq, start) GROUP BY venue_id, freq, start
"""


def meter_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Integrate each meter's power readings into daily energy and report daily time coverage.

    Each reading is carried forward until the next one, for at most two hours.
    """
    readings = (
        read(spark, folder, "readings")
        .drop("venue_id")
        .filter(rm.is_finite(F.col("value")))
    )
    daily_energy = rm.integrate(
        readings, "D", "value", "read_at", "2h", "meter_id", tie_break="reading_id"
    )
    return daily_energy.selectExpr(
        "meter_id",
        "date(read_at) AS on_day",
        "covered_micros",
        "integral AS kwh",
        "mean AS mean_kw",
    )


METER_DAILY_ENERGY_SQL = """
    WITH spells AS (
        SELECT meter_id, read_at, arg_max(value, reading_id) AS kw, least(
            coalesce(lead(read_at) OVER (PARTITION BY meter_id ORDER BY read_at), read_at),
            read_at + INTERVAL 2 HOUR) AS ends_at
        FROM readings WHERE read_at IS NOT NULL AND isfinite(value) GROUP BY meter_id, read_at),
    grid AS (
        SELECT meter_id,
               unnest(generate_series(min(read_at)::DATE, max(read_at)::DATE, INTERVAL 1 DAY)) AS d
        FROM spells GROUP BY meter_id),
    shares AS (
        SELECT g.meter_id, d, kw, IF(kw IS NULL, 0,
            epoch_us(least(ends_at, d + INTERVAL 1 DAY)) - epoch_us(greatest(read_at, d))) AS held
        FROM grid g LEFT JOIN spells s
        ON g.meter_id = s.meter_id AND read_at < d + INTERVAL 1 DAY AND ends_at > d)
    SELECT meter_id, d::DATE AS on_day, sum(held)::BIGINT AS covered_micros,
           coalesce(sum(kw * held / 3.6e9), 0) AS kwh,
           kwh * 3.6e9 / nullif(covered_micros, 0) AS mean_kw
    FROM shares GROUP BY meter_id, d
"""


def asfreq(spark: SparkSession, folder: str) -> DataFrame:
    """Reindex each meter to a 15-minute grid from its first reading: unfilled, ffill and bfill."""
    readings = rm.dropna(_read_timestamped_readings(spark, folder), subset="value")
    outputs = {
        "value": ("value", None),
        "forward": ("value", "ffill"),
        "backward": ("value", "bfill"),
    }
    return rm.asfreq(
        readings,
        "15min",
        outputs,
        "read_at",
        by="meter_id",
        tie_break="reading_id",
        name="grid_at",
    )


ASFREQ_SQL = f"""
    WITH known AS (
        SELECT meter_id, read_at, arg_max(v, reading_id) AS v
        FROM {_TIMESTAMPED_READINGS_SQL} WHERE v IS NOT NULL GROUP BY meter_id, read_at),
    grid AS (
        SELECT meter_id,
               unnest(generate_series(min(read_at), max(read_at), INTERVAL 15 MINUTE)) AS grid_at
        FROM known GROUP BY meter_id)
    SELECT g.meter_id, grid_at, CASE WHEN earlier.read_at = grid_at THEN earlier.v END AS value,
           earlier.v AS forward, later.v AS backward
    FROM grid g
    ASOF JOIN known earlier ON g.meter_id = earlier.meter_id AND grid_at >= earlier.read_at
    ASOF JOIN known later ON g.meter_id = later.meter_id AND grid_at <= later.read_at
"""


def asfreq_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest count date as of each business day per till, to expose missed counts."""
    count_dates = read(spark, folder, "till_days").selectExpr(
        "till_id", "business_day AS counted_on"
    )
    outputs = {"last_counted": ("counted_on", "ffill")}
    business_days = rm.asfreq(
        count_dates, "B", outputs, "counted_on", by="till_id", name="day"
    )
    return business_days.selectExpr(
        "till_id",
        "date(day) AS on_day",
        "last_counted",
        "datediff(day, last_counted) AS days_since",
    )


ASFREQ_CALENDAR_SQL = """
    WITH grid AS (
        SELECT till_id,
               unnest(generate_series(min(business_day), max(business_day), INTERVAL 1 DAY))::DATE
                   AS on_day
        FROM till_days GROUP BY till_id)
    SELECT g.till_id, on_day, business_day AS last_counted,
           (on_day - business_day)::INT AS days_since
    FROM grid g ASOF JOIN till_days t ON g.till_id = t.till_id AND on_day >= business_day
    WHERE isodow(on_day) <= 5
"""


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Generate five date ranges spanning the bill timestamps, for reindexing reports."""
    bills = read(spark, folder, "tips")
    start, end = bills.selectExpr(
        "string(min(paid_at))", "string(max(paid_at))"
    ).first()
    if start is None:
        return bills.selectExpr(
            "'' AS range_name", "0L AS pos", "paid_at AS point_at"
        ).limit(0)

    def build_range(**options) -> DataFrame:
        return rm.date_range(spark, start, end, name="point_at", **options)

    tz_aware_days = build_range(freq="D", normalize=True, tz="Europe/Berlin")
    ranges = {
        "quarter_hours": build_range(freq="15min", closed="left"),
        "even": build_range(periods=1001),
        "business_days": build_range(freq="B", normalize=True),
        "month_ends": build_range(freq="M", normalize=True),
        "zoned_days": tz_aware_days.withColumn(
            "point_at", from_micros(to_micros(tz_aware_days, "point_at"))
        ),
    }
    return rm.concat(ranges, names="range_name")


DATE_RANGE_SQL = """
    WITH span AS (SELECT min(paid_at) AS lo, max(paid_at) AS hi FROM tips HAVING lo IS NOT NULL),
    days AS (SELECT unnest(generate_series(lo::DATE, hi::DATE, INTERVAL 1 DAY)) AS d FROM span),
    points AS (
        SELECT 'quarter_hours' AS range_name, unnest(range(lo, hi, INTERVAL 15 MINUTE)) AS point_at
        FROM span
        UNION ALL
        SELECT 'even', lo + to_microseconds(
            ((epoch_us(hi) - epoch_us(lo))::HUGEINT * unnest(range(1001)) // 1000)::BIGINT)
        FROM span
        UNION ALL SELECT 'business_days', d FROM days WHERE isodow(d) <= 5
        UNION ALL SELECT 'month_ends', d FROM days WHERE d = last_day(d)
        UNION ALL SELECT 'zoned_days', timezone('UTC', timezone('Europe/Berlin', d)) FROM days)
    SELECT range_name, row_number() OVER (PARTITION BY range_name ORDER BY point_at) - 1 AS pos,
           point_at
    FROM points
"""

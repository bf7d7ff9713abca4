"""Management reports that combine several operators."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.restaurant.tables import (
    LATEST_BILLS_SQL,
    TILL_DAY_KEYS,
    divide_sql,
    get_latest_bills,
    read,
)

_REVENUE_AGGS = {"n_bills": ("amount", "size"), "takings": ("amount", "sum")}


def _prepare_sales(bills: DataFrame) -> DataFrame:
    """Return each bill's latest venue, payment time and ``amount`` (null if not finite)."""
    latest = get_latest_bills(bills, "venue_id", "paid_at", "total_bill")
    return rm.assign(latest, amount=rm.finite(F.col("total_bill"))).drop("total_bill")


def tip_rate_by_bill_band(spark: SparkSession, folder: str) -> DataFrame:
    """Report the mean tip rate by area, meal and bill amount band, for smokers and non-smokers."""
    bills = get_latest_bills(
        read(spark, folder, "tips"), "venue_id", "total_bill", "tip", "smoker", "time"
    )
    bills = bills.filter("time IS NOT NULL AND total_bill > 0")
    bills = bills.filter(rm.is_finite(F.col("total_bill")) & rm.is_finite(F.col("tip")))
    band = rm.cut(
        bills, "total_bill", [0, 10, 20, 50, 100, math.inf], labels=False
    ).code
    rate = rm.divide("tip", "total_bill")
    rates = {
        "mean_rate": rate,
        "smoker_rate": F.when(F.col("smoker") == "Yes", rate),
        "nonsmoker_rate": F.when(F.col("smoker") == "No", rate),
    }
    areas = read(spark, folder, "venues").select("venue_id", "area")
    enriched = rm.lookup(bills, areas, "venue_id").withColumns({"band": band, **rates})
    aggs = {"n_bills": ("tip", "size"), **{name: (name, "mean") for name in rates}}
    return rm.group_aggregate(enriched, ["area", "time", "band"], aggs, dropna=False)


TIP_RATE_BY_BILL_BAND_SQL = f"""
    SELECT area, time,
           CASE WHEN total_bill <= 10 THEN 0 WHEN total_bill <= 20 THEN 1
                WHEN total_bill <= 50 THEN 2 WHEN total_bill <= 100 THEN 3 ELSE 4 END AS band,
           count(*) AS n_bills, avg(tip / total_bill) AS mean_rate,
           avg(tip / total_bill) FILTER (smoker = 'Yes') AS smoker_rate,
           avg(tip / total_bill) FILTER (smoker = 'No') AS nonsmoker_rate
    FROM ({LATEST_BILLS_SQL}) LEFT JOIN venues USING (venue_id)
    WHERE time IS NOT NULL AND isfinite(tip) AND isfinite(total_bill) AND total_bill > 0
    GROUP BY area, time, band
"""


def venue_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily revenue per venue, with a seven-day moving average and a seven-day lag."""
    daily = rm.resample(
        _prepare_sales(read(spark, folder, "tips")),
        "D",
        _REVENUE_AGGS,
        "paid_at",
        "venue_id",
    )
    daily = daily.selectExpr("venue_id", "date(paid_at) AS paid_on", *_REVENUE_AGGS)
    trend = {
        "mean_7_days": rm.Moving("takings", "mean", 7),
        "week_before": rm.Shift("takings", 7),
    }
    return rm.along_series(
        daily, trend, order_by="paid_on", by="venue_id", short_series=True
    )


VENUE_DAILY_TREND_SQL = f"""
    WITH bills AS (
        SELECT *, paid_at::DATE AS paid_on FROM ({LATEST_BILLS_SQL})
        WHERE venue_id IS NOT NULL AND paid_at IS NOT NULL),
    grid AS (
        SELECT venue_id,
               unnest(generate_series(min(paid_on), max(paid_on), INTERVAL 1 DAY))::DATE AS paid_on
        FROM bills GROUP BY venue_id),
    days AS (
        SELECT venue_id, paid_on, count(idx) AS n_bills,
               coalesce(sum(total_bill) FILTER (isfinite(total_bill)), 0) AS takings
        FROM grid LEFT JOIN bills USING (venue_id, paid_on) GROUP BY venue_id, paid_on)
    SELECT *, CASE WHEN count(*) OVER seven = 7 THEN avg(takings) OVER seven END AS mean_7_days,
           lag(takings, 7) OVER (PARTITION BY venue_id ORDER BY paid_on) AS week_before
    FROM days WINDOW seven AS (PARTITION BY venue_id ORDER BY paid_on ROWS 6 PRECEDING)
"""

# Monetary amounts that differ by less than half a cent are treated as equal.
AMOUNT_TOLERANCE = 0.005


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each venue's monthly revenue year over year, across both till systems."""
    sources = [
        _prepare_sales(read(spark, folder, name)) for name in ("tips_archive", "tips")
    ]
    history = rm.concat(sources, keys=[0, 1], names="generation")
    bills = rm.drop_duplicates(history, "bill_no", order_by="generation", keep="last")
    monthly = rm.resample(bills, "M", _REVENUE_AGGS, "paid_at", "venue_id").selectExpr(
        "venue_id",
        "date(paid_at) AS month_start",
        *_REVENUE_AGGS,
        "IF(n_bills > 0, takings, NULL) AS known",
    )
    # Resampling includes empty months, so a 12-row lag is exactly 12 months.
    lags = {"year_before": rm.Shift("known", 12)}
    monthly = rm.along_series(
        monthly, lags, "month_start", "venue_id", short_series=True
    )
    ratio = F.when(
        F.abs("year_before") >= AMOUNT_TOLERANCE, rm.divide("takings", "year_before")
    )
    return rm.assign(monthly.filter("n_bills > 0").drop("known"), ratio=ratio)


YEAR_OVER_YEAR_SQL = f"""
    WITH bills AS (
        SELECT venue_id, paid_at, total_bill FROM ({LATEST_BILLS_SQL})
        UNION ALL
        SELECT venue_id, paid_at, total_bill FROM tips_archive ANTI JOIN tips USING (bill_no)
        QUALIFY idx = max(idx) OVER (PARTITION BY bill_no)),
    months AS (
        SELECT venue_id, date_trunc('month', paid_at)::DATE AS month_start, count(*) AS n_bills,
               coalesce(sum(total_bill) FILTER (isfinite(total_bill)), 0) AS takings
        FROM bills WHERE venue_id IS NOT NULL AND paid_at IS NOT NULL GROUP BY 1, 2)
    SELECT m.*, b.takings AS year_before,
           CASE WHEN abs(b.takings) >= 0.005 THEN m.takings / b.takings END AS ratio
    FROM months m LEFT JOIN months b
    ON m.venue_id = b.venue_id AND m.month_start = b.month_start + INTERVAL 12 MONTH
"""


def reconcile_tills(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile till counts against bank credits, aggregated by till, month and channel."""
    meals = rm.stack(
        read(spark, folder, "till_days"),
        TILL_DAY_KEYS,
        "channel",
        level="inner",
        dropna=False,
    )
    meals = meals.withColumns(
        {meal: rm.finite(F.col(meal)) for meal in ("lunch", "dinner")}
    )
    join_keys = [*TILL_DAY_KEYS, "channel"]
    till_totals = rm.combine_columns(
        meals, "counted", "lunch", "+", "dinner", fill_value=0
    )
    credits = read(spark, folder, "bank_credits").filter("channel IN ('cash', 'card')")
    credits = credits.select(*join_keys, rm.finite(F.col("amount")).alias("credited"))
    joined = rm.align(
        till_totals.select(*join_keys, "counted"), credits, join_keys, unique=True
    ).both
    return (
        joined.filter("counted IS NOT NULL OR credited IS NOT NULL")
        .withColumn("agrees", F.abs(F.expr("counted - credited")) < AMOUNT_TOLERANCE)
        .groupBy(
            "till_id", F.trunc("business_day", "month").alias("month_start"), "channel"
        )
        .agg(
            F.expr("count_if(agrees) AS n_agree"),
            F.expr("count_if(NOT agrees) AS n_differ"),
            F.expr("count_if(credited IS NULL) AS n_uncredited"),
            F.expr("count_if(counted IS NULL) AS n_uncounted"),
            F.expr("coalesce(sum(counted), 0) AS counted"),
            F.expr("coalesce(sum(credited), 0) AS credited"),
        )
    )


RECONCILE_TILLS_SQL = """
    WITH counts AS (
        SELECT till_id, business_day, channel, sum(x) AS a
        FROM (SELECT *, unnest(['cash', 'cash', 'card', 'card']) AS channel,
                     unnest([lunch_cash, dinner_cash, lunch_card, dinner_card]) AS x
              FROM till_days)
        WHERE isfinite(x) GROUP BY ALL),
    credits AS (
        SELECT *, amount AS b FROM bank_credits
        WHERE channel IN ('cash', 'card') AND isfinite(amount))
    SELECT till_id, date_trunc('month', business_day)::DATE AS month_start, channel,
           count(*) FILTER (abs(a - b) < 0.005) AS n_agree,
           count(*) FILTER (abs(a - b) >= 0.005) AS n_differ,
           count(*) FILTER (b IS NULL) AS n_uncredited, count(*) FILTER (a IS NULL) AS n_uncounted,
           coalesce(sum(a), 0) AS counted, coalesce(sum(b), 0) AS credited
    FROM counts FULL JOIN credits USING (till_id, business_day, channel) GROUP BY 1, 2, 3
"""


def takings_against_power(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each venue's daily revenue with its kitchen's mean power draw that day."""
    bills = _prepare_sales(read(spark, folder, "tips")).filter("amount IS NOT NULL")
    readings = read(spark, folder, "readings").drop("meter_id")
    readings = readings.filter(rm.is_finite(F.col("value"))).distinct()
    options = {"freq": "D", "by": "venue_id", "name": "on_day", "empty_periods": False}
    revenue = rm.resample(
        bills, aggs={"takings": ("amount", "sum")}, time="paid_at", **options
    )
    power = rm.resample(
        readings, aggs={"mean_kw": ("value", "mean")}, time="read_at", **options
    )
    return rm.assign(
        rm.align(revenue, power, ["venue_id", "on_day"], unique=True).both,
        on_day=F.col("on_day").cast("date"),
        takings_per_kw=rm.divide("takings", "mean_kw"),
    )


TAKINGS_AGAINST_POWER_SQL = f"""
    WITH sales AS (
        SELECT venue_id, paid_at::DATE AS on_day, sum(total_bill) AS takings
        FROM ({LATEST_BILLS_SQL}) WHERE isfinite(total_bill) GROUP BY 1, 2),
    draw AS (
        SELECT venue_id, read_at::DATE AS on_day, avg(value) AS mean_kw
        FROM (SELECT DISTINCT * FROM readings) WHERE isfinite(value) GROUP BY 1, 2)
    SELECT *, {divide_sql("takings", "mean_kw")} AS takings_per_kw
    FROM sales FULL JOIN draw USING (venue_id, on_day)
    WHERE venue_id IS NOT NULL AND on_day IS NOT NULL
"""

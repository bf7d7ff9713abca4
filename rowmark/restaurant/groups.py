"""Split-apply-combine queries over venues and power meters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.restaurant.tables import read

# Maps each output column of the tip summary to its aggregate function.
_TIP_STATS = {
    "n_rows": "size",
    "n_tips": "count",
    "n_distinct": "nunique",
    "tip_sum": "sum",
    "tip_mean": "mean",
    "tip_min": "min",
    "tip_max": "max",
    "tip_median": "median",
    "tip_var": "var",
    "tip_std": "std",
    "tip_first": "first",
    "tip_last": "last",
}


def group_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact tip statistics per venue and meal, ignoring missing values."""
    aggs = {name: ("tip", stat) for name, stat in _TIP_STATS.items()}
    return rm.group_aggregate(
        read(spark, folder, "tips"), ["venue_id", "time"], aggs, "idx"
    )


# DuckDB's variance fails on infinities, so filter them out and propagate them via 0 * sum(v).
GROUP_AGGREGATE_SQL = """
    SELECT venue_id, time, count(*) AS n_rows, count(v) AS n_tips, count(DISTINCT v) AS n_distinct,
           nullif(coalesce(sum(v), 0), 'nan') AS tip_sum, nullif(avg(v), 'nan') AS tip_mean,
           min(v) AS tip_min, max(v) AS tip_max,
           nullif((quantile_disc(v, 0.5) - quantile_disc(-v, 0.5)) / 2, 'nan') AS tip_median,
           nullif(var_samp(v) FILTER (isfinite(v)) + 0 * sum(v), 'nan') AS tip_var,
           sqrt(tip_var) AS tip_std, arg_min(v, idx) AS tip_first, arg_max(v, idx) AS tip_last
    FROM (SELECT *, nullif(tip, 'nan') AS v FROM tips)
    WHERE venue_id IS NOT NULL AND time IS NOT NULL GROUP BY venue_id, time
"""

_BILL_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def group_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quantiles of finite bill amounts per meal, a heavily skewed grouping key."""
    bills = read(spark, folder, "tips").filter(rm.is_finite(F.col("total_bill")))
    aggs = {name: ("total_bill", rm.Quantile(q)) for name, q in _BILL_QUANTILES.items()}
    return rm.group_aggregate(bills, "time", aggs)


GROUP_QUANTILES_SQL = f"""
    SELECT time,
           {", ".join(f"quantile_cont(total_bill, {q}) AS {p}" for p, q in _BILL_QUANTILES.items())}
    FROM tips WHERE time IS NOT NULL AND isfinite(total_bill) GROUP BY time
"""


def approx_group_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each venue's distinct card count and median and p95 bill amounts using sketches."""
    aggs = {
        "n_rows": ("total_bill", "size"),
        "n_valid": ("total_bill", "count"),
        "n_cards": ("card_no", "approx_nunique"),
        "bill_median": ("total_bill", rm.Quantile(0.5, error=0.002)),
        "bill_p95": ("total_bill", rm.Quantile(0.95, error=0.002)),
    }
    return rm.group_aggregate(read(spark, folder, "tips"), "venue_id", aggs)


# A z-score this close to 0 is floating-point noise around a bill that equals the mean.
_Z_SCORE_TOLERANCE = 1e-9


def group_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the venue mean, share of venue total and within-venue z-score for each bill."""
    stats = {f"venue_{stat}": ("total_bill", stat) for stat in ("mean", "sum", "std")}
    bills = rm.group_transform(read(spark, folder, "tips"), "venue_id", stats)
    z_score = rm.divide(
        rm.subtract("total_bill", "venue_mean"), F.nullifzero("venue_std")
    )
    return bills.select(
        "idx",
        "venue_id",
        "venue_mean",
        rm.divide("total_bill", F.nullifzero("venue_sum")).alias("share"),
        F.when(F.abs(z_score) <= _Z_SCORE_TOLERANCE, 0.0)
        .otherwise(z_score)
        .alias("z_score"),
    )


GROUP_TRANSFORM_SQL = """
    WITH bills AS (SELECT idx, venue_id, nullif(total_bill, 'nan') AS v FROM tips),
    stats AS (
        SELECT venue_id, nullif(avg(v), 'nan') AS venue_mean, nullif(sum(v), 0) AS total,
               CASE WHEN min(v) < max(v) THEN stddev_samp(v) FILTER (isfinite(v)) + 0 * sum(v)
               END AS spread
        FROM bills GROUP BY venue_id)
    SELECT idx, venue_id, venue_mean, nullif(v / total, 'nan') AS share,
           CASE WHEN abs(z) <= 1e-9 THEN 0 ELSE z END AS z_score
    FROM (SELECT *, nullif((v - venue_mean) / spread, 'nan') AS z
          FROM bills LEFT JOIN stats USING (venue_id))
"""


def _read_positive_bills(spark: SparkSession, folder: str) -> DataFrame:
    amount = F.col("total_bill")
    return read(spark, folder, "tips").filter(rm.is_finite(amount) & (amount > 0))


def group_fit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares linear regression of tip on bill amount, per venue and overall."""
    return rm.fit_lines(
        _read_positive_bills(spark, folder), "venue_id", x="total_bill", y="tip"
    )


GROUP_FIT_LINES_SQL = """
    SELECT venue_id, grouping(venue_id) = 1 AS is_overall, regr_slope(tip, total_bill) AS slope,
           regr_intercept(tip, total_bill) AS intercept, count(*) AS n_rows
    FROM tips WHERE isfinite(total_bill) AND total_bill > 0 AND isfinite(tip)
    GROUP BY ROLLUP (venue_id)
    HAVING count(DISTINCT total_bill) > 1 AND (grouping(venue_id) = 1 OR venue_id IS NOT NULL)
"""


def group_fit_fill_tips(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing tips from each venue's regression, falling back to the overall fit."""
    bills = _read_positive_bills(spark, folder)
    missing_tips = bills.filter(rm.isna(bills, "tip")).select(
        "idx", "venue_id", "total_bill"
    )
    fits = group_fit_lines(spark, folder)
    imputed = rm.estimate_from_lines(
        missing_tips,
        fits,
        "venue_id",
        x="total_bill",
        name="filled_tip",
        scope="fit_scope",
    )
    return imputed.replace("group", "venue", subset="fit_scope")


GROUP_FIT_FILL_TIPS_SQL = f"""
    WITH lines AS ({GROUP_FIT_LINES_SQL})
    SELECT idx, t.venue_id, total_bill,
           CASE WHEN own.n_rows > 0 THEN 'venue' WHEN overall.n_rows > 0 THEN 'overall'
                ELSE 'none' END AS fit_scope,
           coalesce(own.intercept + own.slope * total_bill,
                    overall.intercept + overall.slope * total_bill) AS filled_tip
    FROM tips t LEFT JOIN lines own ON t.venue_id = own.venue_id
    LEFT JOIN lines overall ON overall.is_overall
    WHERE isfinite(total_bill) AND total_bill > 0 AND nullif(tip, 'nan') IS NULL
"""


def group_trim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each meter after iteratively removing outliers beyond three standard deviations."""
    readings = read(spark, folder, "readings").select("reading_id", "meter_id", "value")
    summary = rm.trim_outliers(readings, "meter_id", "value", z=3, drop_copies=True)
    return summary.withColumnRenamed("n_passes", "n_rounds")


_SMOOTHED_SCHEMA = "reading_id long, meter_id long, read_at timestamp_ntz, step_no long, smoothed double"


def smooth_daily_readings(readings: DataFrame, weight: float) -> DataFrame:
    """Exponentially smooth readings per meter and day, with smoothing factor ``weight``.

    The recurrence is linear, so the final value for a chunk of n readings equals the result from
    an initial value of 0, plus ``decay ** n`` times the actual initial value. This makes it
    resumable, so a high-volume meter's day can be smoothed by multiple tasks in parallel.
    """
    decay = 1 - weight

    def compute_ewma(chunk: pa.Table, initial: float | None) -> np.ndarray:
        values = chunk["value"].to_numpy()
        sums = weight * values
        sums[0] = values[0] if initial is None else sums[0] + decay * initial
        # Prefix scan: each step doubles the number of readings included in each sum.
        for offset in 1 << np.arange((len(sums) - 1).bit_length()):
            sums[offset:] += decay**offset * sums[:-offset]
        return sums

    # State: (row count, final EWMA with no initial value, final EWMA with an initial value of 0).
    def summarize_chunk(chunk: pa.Table):
        return len(chunk), compute_ewma(chunk, None)[-1], compute_ewma(chunk, 0.0)[-1]

    def merge_states(left, right):
        (n_left, left_ewma, left_from_zero), (n_right, _, right_from_zero) = left, right
        left_weight = decay**n_right
        return (
            n_left + n_right,
            right_from_zero + left_weight * left_ewma,
            right_from_zero + left_weight * left_from_zero,
        )

    def smooth_chunk(chunk: pa.Table, prev_state) -> dict:
        n_prev, prev_ewma, _ = prev_state or (0, None, None)
        return {
            **{name: chunk[name] for name in ("reading_id", "meter_id", "read_at")},
            "step_no": int(n_prev) + np.arange(len(chunk)),
            "smoothed": compute_ewma(chunk, prev_ewma),
        }

    return rm.group_apply(
        readings.selectExpr(
            "reading_id", "meter_id", "read_at", "value", "date(read_at) AS day"
        ),
        by=["meter_id", "day"],
        calculate=smooth_chunk,
        schema=_SMOOTHED_SCHEMA,
        order_by=["read_at", "reading_id"],
        resume=rm.Resumable(summarize_chunk, merge_states),
        drop_copies=True,
    )


def group_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially smooth finite readings per meter and day, with a smoothing factor of 0.3."""
    readings = read(spark, folder, "readings").filter("read_at IS NOT NULL")
    return smooth_daily_readings(
        readings.filter(rm.is_finite(F.col("value"))), weight=0.3
    )


GROUP_APPLY_SQL = """
    SELECT reading_id, meter_id, read_at, row_number() OVER so_far - 1 AS step_no,
           list_reduce(list(value) OVER so_far, lambda s, v: 0.3 * v + 0.7 * s) AS smoothed
    FROM (SELECT DISTINCT * FROM readings WHERE read_at IS NOT NULL AND isfinite(value))
    WINDOW so_far AS (PARTITION BY meter_id, read_at::DATE ORDER BY read_at, reading_id)
"""

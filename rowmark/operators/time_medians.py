"""Rolling medians over time-based windows, in O(n log n) regardless of window size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmark.functions.arithmetic import floor_div
from rowmark.functions.statistics import interpolate
from rowmark.operators.apply import group_apply
from rowmark.schema import quote_identifiers, as_type, col

_WINDOWS_PER_CHUNK = 8


def compute_rolling_medians(
    df: DataFrame, by: list[str], values: Column, window_micros: int, name: str
) -> DataFrame:
    """Return the median of ``values`` over the last ``window_micros``, per series and ``__micros``.

    Medians cannot be merged from partial aggregates, so each task processes a chunk several windows
    long plus one window of lookback, pre-aggregated to a count per timestamp and value.
    """
    chunk_micros = window_micros * _WINDOWS_PER_CHUNK
    grouped = df.groupBy(
        *quote_identifiers(by), "__micros", values.cast("double").alias("__value")
    )
    chunk_ids = F.sequence(
        *(
            floor_div(col("__micros") + offset, chunk_micros)
            for offset in (0, window_micros - 1)
        )
    )
    chunked_df = grouped.agg(F.count(values).alias("__n")).withColumn(
        "__stretch", F.explode(chunk_ids)
    )

    def find_middle_values(chunk: pa.Table) -> dict:
        """Find every window's lower and upper median in one vectorized wavelet matrix traversal."""
        times, weights = chunk["__micros"].to_numpy(), chunk["__n"].to_numpy()
        window_ends = np.unique(
            times[times // chunk_micros == chunk["__stretch"][0].as_py()]
        )
        starts, stops = np.searchsorted(
            times, [window_ends - window_micros, window_ends], side="right"
        )
        cum_weights = np.append(0, np.cumsum(weights))
        n_values = cum_weights[stops] - cum_weights[starts]
        ranks = np.stack([(n_values - 1) // 2, n_values // 2])
        unique_values, codes = np.unique(
            chunk["__value"].to_numpy(), return_inverse=True
        )
        for bit in reversed(range(len(unique_values).bit_length())):
            is_low = codes >> bit & 1 == 0
            cum_low_counts, cum_low_weights = (
                np.append(0, np.cumsum(x)) for x in (is_low, is_low * weights)
            )
            n_low = cum_low_weights[stops] - cum_low_weights[starts]
            is_high = ranks >= n_low
            ranks = ranks - is_high * n_low
            starts = np.where(
                is_high,
                cum_low_counts[-1] + starts - cum_low_counts[starts],
                cum_low_counts[starts],
            )
            stops = np.where(
                is_high,
                cum_low_counts[-1] + stops - cum_low_counts[stops],
                cum_low_counts[stops],
            )
            codes, weights = (
                np.append(x[is_low], x[~is_low]) for x in (codes, weights)
            )
        low, high = np.where(
            n_values > 0, unique_values[codes.take(starts, mode="clip")], np.nan
        )
        key_values = {key: pa.repeat(chunk[key][0], len(window_ends)) for key in by}
        return {**key_values, "__micros": window_ends, "__low": low, "__high": high}

    result_schema = as_type("__micros bigint, __low double, __high double")
    schema = StructType([*(df.schema[key] for key in by), *result_schema])
    middle_values_df = group_apply(
        chunked_df, [*by, "__stretch"], find_middle_values, schema, order_by="__micros"
    )
    median = interpolate(col("__low"), col("__high"), 0.5).alias(name)
    return middle_values_df.select(*quote_identifiers(by), "__micros", median)

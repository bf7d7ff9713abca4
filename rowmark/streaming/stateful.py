"""Stateful streaming operators.

Neither operator sets a watermark. A watermark bounds state by dropping late rows and evicting old
keys, whereas these operators must process every row no matter how late it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.functions.statistics import SUMMARY_STATS
from rowmark.operators.grouping import Aggregations
from rowmark.operators.resampling import resample
from rowmark.schema import Names, as_list


def deduplicate_stream(stream_df: DataFrame, key: Names) -> DataFrame:
    """Deduplicate a stream by ``key``, storing only the keys seen so far as state.

    On a stream, Spark shuffles every duplicate of a key to one task, which a producer stuck in a
    retry loop would overload. To avoid that skew, rows are first deduplicated within each input
    partition, so the final task receives at most one row per key from each. The trade-off is that
    both stages store the key in state.
    """
    keys = as_list(key)
    with_partition_id = stream_df.withColumn("__lane", F.spark_partition_id())
    return (
        with_partition_id.dropDuplicates([*keys, "__lane"])
        .drop("__lane")
        .dropDuplicates(keys)
    )


def resample_stream(
    stream_df: DataFrame,
    freq: str,
    aggs: Aggregations,
    time: str,
    by: Names = (),
    name: str | None = None,
) -> DataFrame:
    """Resample a stream, storing one row of partial aggregates per series and period as state."""
    for _, stat in aggs.values():
        require_choice(
            "a stat of a stream", stat, [*SUMMARY_STATS, "size", "approx_nunique"]
        )
    return resample(stream_df, freq, aggs, time, by, name=name, empty_periods=False)

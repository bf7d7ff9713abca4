"""Key sampling, used to choose partition boundaries.

The sample only affects which task processes a row. It never affects query results.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

MIN_BLOCK_ROWS_SETTING = "spark.rowmark.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 20_000

# Cap the sample, and anything collected or broadcast from it, regardless of table size.
MAX_BLOCKS = 16_384
_MAX_SAMPLE = 64 * MAX_BLOCKS

_SAMPLES_PER_BLOCK = 128
_SEED = 1


class KeySample(NamedTuple):
    """Sampled ``rows``, where ``per_block`` samples represent one block of ``block_rows`` rows."""

    rows: DataFrame
    per_block: int
    block_rows: float


def min_block_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting a group is not worth the overhead."""
    return int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    return int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def sample_keys(
    keys: DataFrame, blocks_per_partition: int = 4, min_blocks: int = 1
) -> KeySample | None:
    """Count ``keys`` and return a lazy sample, or None if the table fits in one block.

    The block size is the maximum number of rows per key that should be processed together. When
    blocks are hash-partitioned, using several per partition reduces skew from collisions.
    """
    spark = keys.sparkSession
    total = keys.count()
    target_rows = max(
        total / (shuffle_partitions(spark) * blocks_per_partition),
        min_block_rows(spark),
    )
    block_rows = max(min(target_rows, total / min_blocks), total / MAX_BLOCKS, 1)
    if total <= block_rows:
        return None
    samples_per_block = int(
        min(_SAMPLES_PER_BLOCK, block_rows, _MAX_SAMPLE * block_rows / total)
    )
    sample_df = keys.sample(fraction=samples_per_block / block_rows, seed=_SEED)
    return KeySample(sample_df, samples_per_block, block_rows)

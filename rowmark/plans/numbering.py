"""Consecutive row numbers and large integer ranges, without moving all data to one partition."""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.plans.blocks import BLOCK, Blocks
from rowmark.plans.lineage import checkpoint
from rowmark.plans.sampling import shuffle_partitions
from rowmark.schema import (
    Names,
    quote_identifiers,
    col,
    quote_identifier,
    require_distinct_names,
)

# ``monotonically_increasing_id`` stores the row's offset in its partition in this many low bits.
_ROW_OFFSET_BITS = 33
_RANGE_CHUNK_SIZE = 1_000


def number_rows(df: DataFrame, order_by: Names, name: str) -> DataFrame:
    """Prepend a zero-based row number column, in ascending ``order_by`` order.

    Eagerly scans the key columns three times and shuffles the rows once. Nothing is written, so
    prefer this for stored tables. ``df`` must return the same rows on every read; if it is
    nondeterministic or expensive to compute, use ``sort_and_number``.
    """
    return number_and_count(df, order_by, name)[0]


def number_and_count(
    df: DataFrame, order_by: Names, name: str
) -> tuple[DataFrame, int]:
    """Return the result of ``number_rows`` and the total row count, computed as a by-product."""
    require_distinct_names([name, *df.columns])
    blocks = Blocks.sample(df, [], order_by, blocks_per_partition=1)
    labelled_df = blocks.label(df)
    partition_offset, total_rows = _compute_partition_offsets(labelled_df, col(BLOCK))
    # Each block is a separate, totally ordered partition, so a retried task numbers the same rows
    # in the same order.
    sorted_df = labelled_df.repartitionById(len(blocks.cuts) + 1, BLOCK)
    sorted_df = sorted_df.sortWithinPartitions(blocks.order())
    row_number = (
        partition_offset + F.monotonically_increasing_id() % 2**_ROW_OFFSET_BITS
    )
    return (
        sorted_df.select(row_number.alias(name), *quote_identifiers(df.columns)),
        total_rows,
    )


def sort_and_number(
    df: DataFrame, sort_exprs: list[Column | str], name: str
) -> DataFrame:
    """Sort by arbitrary expressions and prepend a zero-based row number column.

    The sorted rows are checkpointed eagerly, so executor loss cannot change the numbering. The
    result stays sorted. The last stage of ``df`` runs twice, once for range sampling; if that stage
    is expensive, use ``number_rows`` on a checkpoint.
    """
    require_distinct_names([name, *df.columns])
    sorted_df = df.repartitionByRange(*sort_exprs).sortWithinPartitions(*sort_exprs)
    sorted_df = checkpoint(
        sorted_df.withColumn("__id", F.monotonically_increasing_id())
    )
    partition_offset, _ = _compute_partition_offsets(
        sorted_df, F.shiftright("__id", _ROW_OFFSET_BITS).cast("int")
    )
    row_number = partition_offset + col("__id") % 2**_ROW_OFFSET_BITS
    return sorted_df.select(row_number.alias(name), *quote_identifiers(df.columns))


def explode_range(
    df: DataFrame, start: Column, stop: Column, name: str, by: Names
) -> DataFrame:
    """Repeat each row for every integer ``name`` with ``start <= name < stop``.

    Ranges are split into chunks and repartitioned by series key ``by`` and chunk start before being
    exploded, so a long range is never held in one array or generated by one task. The partition
    count is fixed because AQE would otherwise coalesce the chunks based on their small size.
    """
    chunk_values = (
        f"sequence(__piece, least(__piece + {_RANGE_CHUNK_SIZE}, __stop) - 1)"
    )
    chunk_starts = f"IF(__start < __stop, sequence(__start, __stop - 1, {_RANGE_CHUNK_SIZE}L), NULL)"
    return (
        df.withColumns({"__start": start.cast("bigint"), "__stop": stop.cast("bigint")})
        .selectExpr("*", f"explode({chunk_starts}) AS __piece")
        .repartition(
            shuffle_partitions(df.sparkSession), *quote_identifiers(by), "__piece"
        )
        .selectExpr(
            *quote_identifiers(df.columns),
            f"explode({chunk_values}) AS {quote_identifier(name)}",
        )
    )


def _compute_partition_offsets(
    df: DataFrame, partition_id: Column
) -> tuple[Column, int]:
    """Return each partition's row offset and the total row count. Collects one count per partition."""
    counts = dict(df.groupBy(partition_id).count().collect())
    ordered_counts = (counts.get(i, 0) for i in range(max(counts, default=0) + 1))
    *offsets, total_rows = accumulate(ordered_counts, initial=0)
    return (
        F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_id),
        total_rows,
    )

"""Mix data sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.llm.frames import (
    deduplicate_with_counts,
    let,
    replicate_rows,
    restore_columns,
    stash_columns,
    hash_to_uniform,
)
from rowmark.llm.text import text_or_empty
from rowmark.plans.joins import skew_aware_lookup
from rowmark.plans.lineage import checkpoint
from rowmark.plans.sampling import shuffle_partitions
from rowmark.schema import col


def source_rates(
    docs: DataFrame,
    weights: Mapping[object, float],
    default_weight: float = 0.0,
    *,
    epochs: float = 1.0,
    unit: str = "characters",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and required sampling ``rate`` of each ``source``.

    Sizes are measured in 'characters' or 'documents' and aggregated eagerly. The target mixture is
    ``epochs`` times the size of the input. Sources missing from ``weights`` use ``default_weight``;
    null is treated as a regular source. Weights are normalised over sources with non-zero size, so
    empty or absent sources get no share.
    """
    require_choice("unit", unit, ["characters", "documents"])
    if not all(
        0 <= number < math.inf for number in [*weights.values(), default_weight, epochs]
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    size = F.length(text_or_empty(text_column)) if unit == "characters" else F.lit(1)
    weight = F.when(F.col("size") == 0, 0.0)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), float(value))
    sizes = docs.groupBy(col(source_column).alias("source")).agg(
        F.sum(size).alias("size")
    )
    sizes = checkpoint(
        sizes.withColumn("weight", weight.otherwise(float(default_weight)))
    )
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_size or 0) / F.greatest("size", F.lit(1))
    return sizes.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[object, float],
    default_weight: float = 0.0,
    *,
    epochs: float = 1.0,
    unit: str = "characters",
    seed: int = 0,
    copy_column: str | None = "copy",
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Upsample or downsample documents to match the source weights, then shuffle the result.

    Each document's copy count is Poisson-distributed, with its source's rate as the mean; see
    ``source_rates``. The count is the inverse CDF evaluated at a hash of the seed and the document,
    so task retries are deterministic. The result contains the input columns and, unless
    ``copy_column`` is None, a zero-based copy index. Rows are globally sorted across partitions by
    a hash of the document and copy index.

    Duplicate rows are sampled once at their combined rate, and their copies are numbered
    consecutively. Null IDs and null or empty texts are sampled normally. Empty input produces empty
    output.
    """
    column_kwargs = {"source_column": source_column, "text_column": text_column}
    rates = source_rates(
        docs, weights, default_weight, epochs=epochs, unit=unit, **column_kwargs
    )
    (max_rate,) = rates.agg(F.max("rate")).first()

    sample_hash = F.xxhash64(
        F.lit(seed), *map(col, (id_column, source_column, text_column))
    )
    working_columns = (
        sample_hash.alias("draw"),
        col(id_column).alias("id"),
        col(source_column).alias("source"),
    )
    distinct_docs, max_copies = deduplicate_with_counts(
        stash_columns(docs, *working_columns), F.col("id")
    )
    docs_with_rates = skew_aware_lookup(
        distinct_docs, rates.select("source", "rate"), "source"
    )
    n_copies = poisson_quantile(
        F.col("rate") * F.col("times"), hash_to_uniform(F.col("draw"))
    )
    resampled = replicate_rows(
        docs_with_rates.withColumn("times", n_copies), (max_rate or 0) * max_copies
    )
    shuffled = _sort_by_hash(resampled, F.xxhash64("draw", "copy"))
    return restore_columns(
        shuffled, docs.columns, {copy_column: F.col("copy")} if copy_column else {}
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    To avoid underflow for any mean, terms are scaled relative to the term nine standard deviations
    below the mean. The probability mass outside the summed range is below double precision.
    """
    min_count = F.greatest(F.floor(mean - 9 * F.sqrt(mean)), F.lit(0))
    remaining_counts = F.sequence(min_count + 1, F.ceil(mean + 9 * F.sqrt(mean)) + 12)

    def make_state(count: Column, term: Column, total: Column) -> Column:
        return F.struct(count.alias("count"), term.alias("term"), total.alias("total"))

    def accumulate_until(limit: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            term = acc["term"] * mean / count
            next_state = make_state(count, term, acc["total"] + term)
            return F.when(acc["total"] <= limit, next_state).otherwise(acc)

        return F.aggregate(
            remaining_counts, make_state(min_count, F.lit(1.0), F.lit(1.0)), add_term
        )

    return let(
        probability * accumulate_until(F.lit(math.inf))["total"], accumulate_until
    )["count"]


def _sort_by_hash(df: DataFrame, row_hash: Column) -> DataFrame:
    """Sort globally by hash. Hashes are uniform, so range partitioning needs no sampling pass."""
    n_partitions = shuffle_partitions(df.sparkSession)
    with_sort_key = df.withColumn("place", hash_to_uniform(row_hash))
    partition_id = (F.col("place") * n_partitions).cast("int")
    return with_sort_key.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("place")

"""Equi-joins that keep tasks balanced when join keys are skewed.

Adaptive query execution (AQE) splits skewed partitions by input size, and never on the null-padded
side of an outer join. It does not account for a key's output rows. Hot keys are therefore salted:
their rows are spread over several tasks, and the matching rows are replicated to each task.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rowmark.errors import require_choice
from rowmark.plans.lineage import checkpoint
from rowmark.plans.sampling import (
    MAX_BLOCKS,
    min_block_rows,
    sample_keys,
    shuffle_partitions,
)
from rowmark.schema import (
    VARIABLE_LENGTH_FAMILIES,
    Names,
    quote_identifiers,
    as_list,
    col,
    get_columns_by_type,
    other_columns,
    quote_identifier,
    require_distinct_names,
    type_family,
    get_column_type,
)

_log = logging.getLogger(__name__)

# The sides that each join type can broadcast.
_BROADCAST_SIDES = {
    "inner": ["left", "right"],
    "left": ["right"],
    "right": ["left"],
    "outer": [],
}
_BLOCKS_PER_PARTITION = 8

# Row size is estimated as this many bytes per field, plus the size of variable-length values.
_FIELD_BYTES = 8


class HotKeys(NamedTuple):
    """A table of surrogate keys (``__hot_0``, ...) with the salt count ``__ways`` of each hot key.

    It is safe to broadcast: there are no more hot keys than blocks, and surrogate keys have a fixed
    size. ``has_labels`` means that ``label_hash`` is known to vary among the rows of each key.
    """

    table: DataFrame
    has_labels: bool = False


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Names, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    ``how`` is 'left', 'inner', 'semi' or 'anti'. Without keys, ``lookup_df`` must have at most one
    row, whose columns are added to every row of ``df``.

    The null-safe comparison also matters for skew. If ``lookup_df`` is aggregated by ``keys``, a
    plain ``=`` would reuse its shuffle, and AQE would leave all rows of a hot key of ``df``
    in one task.
    """
    require_choice("how", how, ["left", "inner", "semi", "anti"])
    keys = as_list(keys)
    if how in ("left", "inner"):
        require_distinct_names([*df.columns, *other_columns(lookup_df, keys)])
    if not keys:
        scalar_row = lookup_df.select(
            F.struct(*quote_identifiers(lookup_df.columns))
        ).scalar()
        return df.withColumn("__row", scalar_row).select(
            *quote_identifiers(df.columns), "__row.*"
        )
    lookup_keys = [f"__lookup_{i}" for i in range(len(keys))]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return df.join(
        lookup_df, _build_join_condition(keys, lookup_keys, match_missing=True), how
    ).drop(*lookup_keys)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly measure a checkpointed DataFrame and add a broadcast hint if it is small.

    Spark assumes that an aggregate of a large table is also large. Without the hint, it would
    shuffle the entire other side of the join before discovering that a broadcast was possible.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def broadcast_if_bounded(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame known to have few rows, checking its size first if row width varies."""
    if get_columns_by_type(df, VARIABLE_LENGTH_FAMILIES):
        return broadcast_if_small(checkpoint(df))
    return F.broadcast(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Eagerly measure ``df`` and return whether it is within the session's broadcast threshold."""
    variable_length_cols = get_columns_by_type(df, VARIABLE_LENGTH_FAMILIES)
    lengths = (
        f"coalesce(octet_length(string({name})), 0L)"
        for name in quote_identifiers(variable_length_cols)
    )
    row_bytes = " + ".join([str(_FIELD_BYTES * len(df.columns)), *lengths])
    (n_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    _log.info(
        "a table of %d bytes is joined under a broadcast limit of %d",
        n_bytes,
        threshold,
    )
    return n_bytes <= threshold


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Names,
    how: str = "left",
    measure: bool = True,
) -> DataFrame:
    """Perform a ``lookup`` that handles skew without relying on AQE.

    ``lookup_df`` is measured eagerly and broadcast if small; disable ``measure`` if it is known to
    be large or expensive. If it is not broadcast, ``df`` is sampled and its hot keys are salted.
    """
    keys = as_list(keys)
    if keys and measure and fits_broadcast(lookup_df):
        return lookup(df, F.broadcast(lookup_df), keys, how)
    hot_keys = _find_hot_keys_by_sampling(df, keys) if keys else None
    if hot_keys is None:
        return lookup(df, lookup_df, keys, how)
    replicated_df = _replicate_for_salts(
        lookup_df, keys, hot_keys, "left", match_missing=True
    ).drop("__left_ways")
    replicated_df = replicated_df.withColumnRenamed("__left_copy", "__left_salt")
    salted_df = _salt_hot_keys(df, keys, hot_keys, "left")
    return lookup(salted_df, replicated_df, [*keys, "__left_salt"], how).drop(
        "__left_salt"
    )


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str,
    match_missing: bool,
) -> DataFrame:
    """Join two DataFrames that have disjoint column names and matching join key types.

    Unless Spark will broadcast one side, rows are eagerly counted per key on both sides. A key
    whose input and output rows exceed a block is salted on one side, or on both as a grid.
    """
    dfs = {"left": left, "right": right}
    keys = {"left": left_keys, "right": right_keys}
    condition = _build_join_condition(left_keys, right_keys, match_missing)
    if any(_estimate_fits_broadcast(dfs[side]) for side in _BROADCAST_SIDES[how]):
        return left.join(right, condition, how)
    hot_keys = _find_hot_keys_from_stats(
        _compute_key_stats(dfs, keys, how, match_missing)
    )
    for side in hot_keys:
        other_side = "right" if side == "left" else "left"
        dfs[side] = _salt_hot_keys(dfs[side], keys[side], hot_keys[side], side)
        dfs[other_side] = _replicate_for_salts(
            dfs[other_side], keys[other_side], hot_keys[side], side, match_missing
        )
        condition &= F.expr(f"__{side}_salt = __{side}_copy")
    joined_df = dfs["left"].join(dfs["right"], condition, how)
    for side in hot_keys:
        # Drop unmatched replicas: a hot key is known to have rows, so another salt matched them.
        joined_df = joined_df.filter(
            f"__{side}_ways IS NULL OR __{side}_salt IS NOT NULL"
        )
    return (
        joined_df.select(quote_identifiers(left.columns + right.columns))
        if hot_keys
        else joined_df
    )


def label_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the first scalar non-key column, which is usually the row label.

    The hash depends on nothing else, so predicate pushdown and column pruning still apply.
    """
    scalar_cols = other_columns(
        df, [*keys, *get_columns_by_type(df, ["nested", "other"])]
    )
    return F.xxhash64(*quote_identifiers(scalar_cols[:1]), F.lit(0))


def scatter(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``label_hash`` with the partition ID, which spreads duplicates but hinders pushdown."""
    return F.xxhash64(F.spark_partition_id(), label_hash(df, keys))


def _find_hot_keys_by_sampling(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys estimated to have more than a block of rows, or None if there are none."""
    sample = sample_keys(
        df.select(
            *_surrogate_key_columns(df, keys), label_hash(df, keys).alias("label")
        )
    )
    if sample is None:
        return None
    key_names = other_columns(sample.rows, "label")
    stats_df = sample.rows.groupBy(key_names).agg(
        F.count("*").alias("n"), _count_label_bits("true").alias("bits")
    )
    salt_count_sql = f"int(ceil(n / {sample.per_block})) AS __ways"
    hot_keys_df = stats_df.filter(f"n > {sample.per_block}").selectExpr(
        "*", salt_count_sql
    )
    # Collect the hot keys now, because both sides of the join must see the same list.
    collected = hot_keys_df.toArrow()
    _log.info("%d hot keys will be salted", collected.num_rows)
    if not collected.num_rows:
        return None
    salt_counts_df = df.sparkSession.createDataFrame(
        collected, hot_keys_df.schema
    ).drop("n", "bits")
    return HotKeys(
        salt_counts_df,
        all(
            map(
                _has_diverse_labels,
                collected["bits"].to_pylist(),
                collected["n"].to_pylist(),
            )
        ),
    )


def _count_label_bits(condition: str) -> Column:
    """Count the bits set in a 64-bit bitmap of ``label`` over the rows matching ``condition``."""
    return F.expr(
        f"bit_count(bit_or(IF({condition}, shiftleft(1L, int(label & 63)), 0L)))"
    )


def _has_diverse_labels(n_label_bits: int, n_rows: int) -> bool:
    return 2 * n_label_bits >= min(n_rows, 64)


def _compute_key_stats(
    dfs: Mapping[str, DataFrame],
    keys: Mapping[str, Names],
    how: str,
    match_missing: bool,
) -> DataFrame:
    """Compute each key's row and label bit counts per side, ``matches`` flag and cost (``work``)."""
    key_names = [f"__hot_{i}" for i in range(len(keys["left"]))]
    left, right = (
        df.select(
            *_surrogate_key_columns(df, keys[side]),
            F.lit(side == "left"),
            label_hash(df, keys[side]),
        )
        for side, df in dfs.items()
    )
    aggs = []
    for side, side_filter in (("left", "is_left"), ("right", "NOT is_left")):
        aggs.append(F.expr(f"count_if({side_filter}) AS n_{side}"))
        aggs.append(_count_label_bits(side_filter).alias(f"{side}_bits"))
    can_match = (
        "true"
        if match_missing
        else " AND ".join(f"{name} IS NOT NULL" for name in key_names)
    )
    # An unmatched null key still occupies a task, unless the join type drops its rows.
    preserved_count = " + ".join(
        ["0", *(f"n_{side}" for side in dfs if how in (side, "outer"))]
    )
    cost = f"IF({can_match}, double(n_left) * n_right + n_left + n_right, {preserved_count})"
    return (
        left.union(right)
        .toDF(*key_names, "is_left", "label")
        .groupBy(key_names)
        .agg(*aggs)
        .selectExpr("*", f"{can_match} AS matches", f"{cost} AS work")
    )


def _find_hot_keys_from_stats(stats_df: DataFrame) -> dict[str, HotKeys]:
    """Return the keys to salt for each side that has any. Collects about one row per block."""
    spark = stats_df.sparkSession
    n_blocks = min(shuffle_partitions(spark) * _BLOCKS_PER_PARTITION, MAX_BLOCKS)
    # Keys that fit in the smallest block collapse into one row; the rollup adds a grand total row.
    candidate = F.when(
        col("work") > min_block_rows(spark), F.struct(*stats_df.columns)
    ).alias("heavy")
    totals_df = (
        stats_df.select(candidate, "work")
        .rollup("heavy")
        .agg(F.sum("work").alias("total"))
    )
    top_keys_df = (
        totals_df.select("total", "heavy.*")
        .orderBy(F.desc("total"))
        .limit(n_blocks + 2)
    )
    collected = top_keys_df.toArrow()
    block_rows = max(
        max(collected["total"].to_pylist(), default=0) / n_blocks, min_block_rows(spark)
    )
    collected = collected.filter(pc.field("work") > block_rows)
    _log.info("%d hot join keys will be salted", collected.num_rows)

    key_schema = StructType(
        [field for field in top_keys_df.schema if field.name.startswith("__hot_")]
    )
    schema = StructType([*key_schema, StructField("__ways", IntegerType())])
    key_stats = collected.drop_columns(key_schema.names).to_pylist()
    hot_keys = {}
    for side in ("left", "right"):
        salt_counts = [
            _compute_salt_counts(stats, block_rows)[side] for stats in key_stats
        ]
        if salted_stats := [stats for stats, n in zip(key_stats, salt_counts) if n > 1]:
            salt_table = collected.select(key_schema.names).append_column(
                "__ways", [salt_counts]
            )
            salt_counts_df = spark.createDataFrame(
                salt_table.filter(pc.field("__ways") > 1), schema
            )
            is_diverse = (
                _has_diverse_labels(stats[f"{side}_bits"], stats[f"n_{side}"])
                for stats in salted_stats
            )
            hot_keys[side] = HotKeys(salt_counts_df, all(is_diverse))
    return hot_keys


def _compute_salt_counts(stats: Mapping, block_rows: float) -> dict[str, int]:
    """Return a key's salt count for each side. Roughly square grid cells minimize replication."""
    n_left = stats["n_left"]
    n_right = stats["n_right"]
    n_cells = math.ceil(stats["work"] / block_rows)
    left_salts = right_salts = n_cells
    if stats["matches"] and n_left and n_right:
        left_salts = min(
            math.ceil(math.sqrt(n_cells * n_left / n_right)), n_cells, n_left
        )
        right_salts = math.ceil(n_cells / left_salts)
    return {"left": min(left_salts, n_left), "right": min(right_salts, n_right)}


def _surrogate_key_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Alias the keys as ``__hot_0``, ..., replacing variable-length keys with a SHA-256 hash."""

    def to_surrogate(key: str) -> Column:
        family = type_family(get_column_type(df, key))
        if family == "nested":
            return F.sha2(F.concat(F.to_json(col(key)), col(key).cast("string")), 256)
        return F.sha2(col(key), 256) if family in ("string", "binary") else col(key)

    return [to_surrogate(key).alias(f"__hot_{i}") for i, key in enumerate(keys)]


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, match_missing: bool
) -> DataFrame:
    surrogates = {
        f"__own_{i}": surrogate
        for i, surrogate in enumerate(_surrogate_key_columns(df, keys))
    }
    is_hot = _build_join_condition(
        list(surrogates), hot_keys.table.columns, match_missing
    )
    return df.withColumns(surrogates).join(F.broadcast(hot_keys.table), is_hot, "left")


def _salt_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, side: str
) -> DataFrame:
    """Assign each row of a hot key one of that key's salts. All other rows get salt 0."""
    row_hash = (label_hash if hot_keys.has_labels else scatter)(df, keys)
    salt_count = col("__ways")
    salt = F.when(salt_count.isNull(), 0).otherwise(
        F.pmod(row_hash, salt_count).cast("int")
    )
    joined_df = _with_salt_counts(df, keys, hot_keys, match_missing=True)
    return joined_df.select(
        *quote_identifiers(df.columns), salt.alias(f"__{side}_salt")
    )


def _replicate_for_salts(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    side: str,
    match_missing: bool,
) -> DataFrame:
    """Replicate each row that matches a hot key once per salt of that key."""
    return _with_salt_counts(df, keys, hot_keys, match_missing).selectExpr(
        *quote_identifiers(df.columns),
        f"__ways AS __{side}_ways",
        f"explode(sequence(0, coalesce(__ways, 1) - 1)) AS __{side}_copy",
    )


def _build_join_condition(
    left_keys: Sequence[str], right_keys: Sequence[str], match_missing: bool
) -> Column:
    op = "<=>" if match_missing else "="
    return F.expr(
        " AND ".join(
            f"{quote_identifier(a)} {op} {quote_identifier(b)}"
            for a, b in zip(left_keys, right_keys)
        )
    )


def _estimate_fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's estimate, based on file sizes, is within the broadcast threshold."""
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return n_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()

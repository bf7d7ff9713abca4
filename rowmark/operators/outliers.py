"""Summaries of groups without their spikes, by a z-score filter repeated until it drops nothing."""

import logging
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmark.functions.missing import is_finite
from rowmark.functions.trimming import Digest, trim
from rowmark.operators.apply import group_apply
from rowmark.operators.missing import nulls_for_missing
from rowmark.plans.blocks import BLOCK, Blocks
from rowmark.plans.joins import skew_aware_lookup, lookup
from rowmark.plans.lineage import checkpoint
from rowmark.schema import Names, quote_identifiers, as_list, as_type, col

_log = logging.getLogger(__name__)

# The two sums have too many digits for any numeric type, and travel as hexadecimal text.
_DIGEST_SCHEMA = """__digest struct<
    n: bigint, total: string, squares: string, values: array<double>, counts: array<bigint>>"""
_TRIM_RESULT_SCHEMA = """n_values bigint, __is_settled boolean, n_passes int, n_kept bigint,
    kept_mean double, kept_min double, kept_max double"""


def trim_outliers(
    df: DataFrame,
    by: Names,
    column: str,
    z: float = 3.0,
    drop_copies: bool = False,
    tail_values: int = 4096,
) -> DataFrame:
    """One row per group that has finite values, describing those that remain after trimming.

    A pass drops at once all values more than ``z`` sample standard deviations from the mean of
    those still there. ``n_passes`` counts the passes that dropped something, and has no cap.
    ``n_values`` is the count before trimming, and ``n_kept``, ``kept_mean``, ``kept_min`` and
    ``kept_max`` describe the rest. With ``drop_copies``, rows equal in every column count once.

    The work is done right away. Each group, in as many tasks as it needs, is reduced to its exact
    moments and the ``tail_values`` at either end, from which the passes are worked out. Only a
    group whose trimming reaches further in is read again. The arithmetic is exact, so neither the
    size of a group nor ``tail_values`` can change an answer.
    """
    if z < 1 or tail_values < 1:
        raise ValueError(
            "z and tail_values must be at least 1, or a pass could drop a whole group"
        )
    keys = as_list(by)
    rows = nulls_for_missing(df, keys).filter(is_finite(col(column)))
    values = (rows.distinct() if drop_copies else rows).groupBy(
        *quote_identifiers(keys), col(column).cast("double").alias("__value")
    )
    counts = checkpoint(values.agg(F.count("*").alias("__n")))
    blocks = Blocks.sample(counts, keys, "__value")
    outcomes = [checkpoint(_trim_tails(counts, blocks, z, tail_values))]
    while not (unsettled := outcomes[-1].filter("NOT __is_settled")).isEmpty():
        _log.info("some groups need reading %d", len(outcomes) + 1)
        bounds = unsettled.select(*quote_identifiers(keys), "kept_min", "kept_max")
        bounded = skew_aware_lookup(counts, bounds, keys)
        within = bounded.filter("__value BETWEEN kept_min AND kept_max")
        counts = checkpoint(within.drop("kept_min", "kept_max"))
        earlier = unsettled.selectExpr(
            *quote_identifiers(keys), "n_values AS __all", "n_passes AS __done"
        )
        carried = {"n_values": col("__all"), "n_passes": F.expr("n_passes + __done")}
        later = lookup(_trim_tails(counts, blocks, z, tail_values), earlier, keys)
        outcomes.append(checkpoint(later.withColumns(carried).drop("__all", "__done")))
    return reduce(DataFrame.union, outcomes).filter("__is_settled").drop("__is_settled")


def _trim_tails(
    counts: DataFrame, blocks: Blocks, z: float, tail_values: int
) -> DataFrame:
    """Digest each group, block by block if it is cut, and trim as far as the digest allows."""
    keys = list(blocks.by)
    block_keys = blocks.keys
    outcome_names = as_type(_TRIM_RESULT_SCHEMA).names

    def digests_in(piece: pa.Table) -> Iterable[Digest]:
        if "__digest" not in piece.column_names:
            return [Digest.of(piece["__value"].to_numpy(), piece["__n"].to_numpy())]
        rows = (row.as_py().values() for row in piece["__digest"])
        return (
            Digest(n, int(total, 16), int(squares, 16), *ends)
            for n, total, squares, *ends in rows
        )

    def digested(pieces: Iterator[pa.Table], labels: list[str]) -> tuple[dict, Digest]:
        first = next(pieces)
        whole = Digest(0, 0, 0, np.empty(0), np.empty(0, np.int64))
        for digest in chain.from_iterable(map(digests_in, chain([first], pieces))):
            whole = whole.followed_by(digest, tail_values)
        return {name: first[name][:1] for name in labels}, whole

    def digest_block(pieces: Iterator[pa.Table]) -> Iterator[dict]:
        labels, (n, total, squares, *ends) = digested(pieces, block_keys)
        yield {**labels, "__digest": [(n, hex(total), hex(squares), *ends)]}

    def trim_group(pieces: Iterator[pa.Table]) -> Iterator[dict]:
        labels, digest = digested(pieces, keys)
        outcome = zip(outcome_names, (digest.n, *trim(digest, z)))
        yield {**labels, **{name: [value] for name, value in outcome}}

    def apply(
        rows: DataFrame, labels: list[str], calculate, results: str, order_by: str
    ):
        schema = StructType(
            [*(rows.schema[name] for name in labels), *as_type(results)]
        )
        return group_apply(rows, labels, calculate, schema, order_by, in_batches=True)

    if not blocks.cuts:
        return apply(counts, keys, trim_group, _TRIM_RESULT_SCHEMA, "__value")
    digests = apply(
        blocks.label(counts), block_keys, digest_block, _DIGEST_SCHEMA, "__value"
    )
    return apply(digests, keys, trim_group, _TRIM_RESULT_SCHEMA, BLOCK)

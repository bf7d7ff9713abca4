"""Ordered windows over series of any length.

``Window.partitionBy(series)`` sends each series to one task, or the whole table if there is no
series key. ``Blocks`` instead range-partitions long series into consecutive blocks, evaluates the
window within each block, and supplies the context lost at the block boundaries:

* a bounded row frame gets copies of the rows adjacent to its block (the *overlap*);
* a running aggregate gets the aggregate of all preceding blocks (the *carry*), and the same pass
  can fetch the first value of the next block.

The input rows are shuffled once. Overlaps and carries are computed from the long series only, and
are reduced before their shuffle to one frame length and one row per block respectively. Short
series are not split, and a table with no long series uses a plain window.

A row's block depends only on its key and on constants, so the assignment is deterministic across
task retries. The choice of boundaries affects task balance but never the result.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rowmark.plans.joins import broadcast_if_bounded, lookup
from rowmark.plans.sampling import sample_keys
from rowmark.schema import (
    Names,
    quote_identifiers,
    as_list,
    col,
    get_columns_by_type,
    quote_identifier,
)

_log = logging.getLogger(__name__)

BLOCK = "__block"
_CARRY = "__carry_"
_IS_OVERLAP = "__is_margin"

# Any value is a valid boundary, so long strings are truncated to limit the sample size in bytes.
_BOUNDARY_PREFIX_LENGTH = 128

# Boundaries are serialized as JSON, which truncates timestamps to milliseconds by default.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class BoundedWindow(NamedTuple):
    """A window expression that reads at most ``before`` preceding and ``after`` following rows."""

    build: Callable[[WindowSpec], Column]
    before: int = 0
    after: int = 0


class RunningAggregate(NamedTuple):
    """A cumulative aggregate from the start (or end) of the series through the row and its ties.

    ``kind`` is 'sum', 'min', 'max' or 'last'. All ignore nulls.
    """

    kind: str
    values: Column
    backward: bool = False

    def aggregate(self, values: Column) -> Column:
        if self.kind == "last":
            return F.last(values, ignorenulls=True)
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](values)

    def unordered_total(self, order_key: Column) -> Column:
        """Build the aggregate for a ``groupBy``, using ``order_key`` since rows arrive unsorted."""
        if self.kind == "last":
            agg_func = F.min_by if self.backward else F.max_by
            return agg_func(self.values, F.when(self.values.isNotNull(), order_key))
        return self.aggregate(self.values)

    def continued(self, carry: Column, block_agg: Column) -> Column:
        """Merge the aggregate within a block with the carry from the preceding blocks."""
        if self.kind == "sum":
            return F.coalesce(carry + block_agg, carry, block_agg)
        return {"last": F.coalesce, "min": F.least, "max": F.greatest}[self.kind](
            block_agg, carry
        )


class NextValue(NamedTuple):
    """The next row's value, including nulls. Requires an ordering without ties, but no overlap."""

    values: Column
    backward = True

    def aggregate(self, values: Column) -> Column:
        return F.last(values)

    def unordered_total(self, order_key: Column) -> Column:
        return F.min_by(self.values, order_key)


CrossBlockExpr = RunningAggregate | NextValue


@dataclass(frozen=True)
class Blocks:
    """Block boundaries for series keyed by ``by`` and sorted by ``order_by`` ascending, nulls last.

    ``Blocks(by, order_by)`` has no boundaries and suits series that are known to be short.
    """

    by: Sequence[str]
    order_by: Sequence[str]
    cuts: Sequence[str] = ()
    cut_series: Sequence[int] = ()
    # Whether rows with the same order key fill an entire block. Ties are never split across blocks.
    has_heavy_ties: bool = False
    block_rows: float = 0

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        by: Names,
        order_by: Names,
        drop_copies: bool = False,
        blocks_per_partition: int = 4,
    ) -> "Blocks":
        """Choose boundaries in two passes over the key columns of ``df``: a count and a sample.

        The boundaries also suit any table with fewer rows per key, so prefer sampling before an
        aggregation rather than after it. ``drop_copies`` sizes the blocks for ``df.distinct()``.
        """
        unsplit = cls(as_list(by), as_list(order_by))
        if not unsplit.order_by:
            raise ValueError("order_by must name at least one column")
        cols_to_truncate = set(unsplit.order_by) & set(
            get_columns_by_type(df, ["string", "binary"])
        ) - set(unsplit.by)
        truncated = {
            name: F.substring(col(name), 1, _BOUNDARY_PREFIX_LENGTH)
            for name in cols_to_truncate
        }
        row_hash = F.expr("xxhash64(*)" if drop_copies else "0")
        keys_df = df.withColumns({**truncated, "__row_hash": row_hash}).selectExpr(
            f"{unsplit._key_sql()} AS key", "__row_hash AS row_hash"
        )
        sample = sample_keys(
            keys_df, blocks_per_partition, min_blocks=1 if unsplit.by else 4
        )
        if sample is None:
            return unsplit
        n = sample.per_block
        # Every n-th sampled key is a boundary, provided at least n keys of its series precede it.
        is_boundary = (
            f"(key, i) -> i % {n} = 0 AND get(keys, i - {n}).series = key.series"
        )
        collect_sql = (
            "collect_set(struct(key, row_hash)).key"
            if drop_copies
            else "collect_list(key)"
        )
        boundary_rows = (
            sample.rows.selectExpr(f"sort_array({collect_sql}) AS keys")
            .selectExpr(f"explode(filter(keys, {is_boundary})) AS cut")
            .select(F.to_json("cut", _JSON_OPTIONS), "cut.series")
            .collect()
        )
        boundaries = dict(boundary_rows)
        series_hashes = sorted(set(boundaries.values()))
        _log.info(
            "%d cuts along %s in %d long series",
            len(boundaries),
            unsplit.order_by,
            len(series_hashes),
        )
        has_heavy_ties = len(boundaries) < len(boundary_rows)
        return cls(
            unsplit.by,
            unsplit.order_by,
            list(boundaries),
            series_hashes,
            has_heavy_ties,
            sample.block_rows,
        )

    def is_far(self, offset: int) -> bool:
        """Return whether the overlap rows for ``offset``, all sent to one task, exceed a block."""
        return abs(offset) * len(self.cuts) > self.block_rows

    @property
    def keys(self) -> list[str]:
        """The columns that identify a block in the output of ``label``."""
        return [*self.by, BLOCK] if self.cuts else list(self.by)

    def label(self, df: DataFrame) -> DataFrame:
        """Add the block ID column ``BLOCK``: the number of boundaries at or before the row.

        Uses a binary search with one projection per level of the search tree, so that codegen
        still applies regardless of the number of boundaries.
        """
        if not self.cuts:
            return df.withColumn(BLOCK, F.lit(0))
        boundaries_type = ArrayType(df.selectExpr(self._key_sql()).schema[0].dataType)
        strides = (2**level for level in range(len(self.cuts).bit_length(), 0, -1))
        levels = {
            f"__cuts_{stride}": self.cuts[stride // 2 - 1 :: stride]
            for stride in strides
        }
        constants = {
            name: F.from_json(
                F.lit(f"[{','.join(boundaries)}]"), boundaries_type, _JSON_OPTIONS
            )
            for name, boundaries in levels.items()
        }
        df = df.withColumns(
            {**constants, "__series": F.expr(self._series_sql()), BLOCK: F.lit(0)}
        )
        for name, boundaries in levels.items():
            reaches_boundary = (
                f"{BLOCK} < {len(boundaries)} AND {self._reaches_sql(name)}"
            )
            df = df.withColumn(
                BLOCK, F.expr(f"2 * {BLOCK} + IF({reaches_boundary}, 1, 0)")
            )
        # The optimizer traces join keys and filters back through projections, here at a cost that
        # is exponential in the number of levels. The ``explode`` acts as an optimization barrier.
        return df.drop(*levels, "__series").withColumn(
            BLOCK, F.expr(f"explode(array({BLOCK}))")
        )

    def long_series(self, df: DataFrame) -> DataFrame:
        """Return the rows of the series that are split, with their block IDs."""
        hashes = ", ".join(f"{series_hash}L" for series_hash in self.cut_series)
        return self.label(df.filter(f"{self._series_sql()} IN ({hashes})"))

    def window(self, backward: bool = False) -> WindowSpec:
        """Return an ordered window spec partitioned by block."""
        return Window.partitionBy(*quote_identifiers(self.keys)).orderBy(
            *self.order(backward)
        )

    def order(self, backward: bool = False) -> list[Column]:
        direction = F.desc_nulls_first if backward else F.asc_nulls_last
        return [direction(name) for name in quote_identifiers(self.order_by)]

    def evaluate(
        self,
        df: DataFrame,
        outputs: Mapping[str, BoundedWindow | CrossBlockExpr],
        second_stage: Mapping[str, BoundedWindow] | None = None,
    ) -> DataFrame:
        """Add the output columns to ``df`` as if each series were a single window partition.

        ``second_stage`` expressions may reference ``outputs``, and must declare the combined bounds.
        """
        second_stage = second_stage or {}
        cross_block_exprs = {
            name: expr
            for name, expr in outputs.items()
            if isinstance(expr, CrossBlockExpr)
        }
        bounded_exprs = [
            expr
            for expr in (*outputs.values(), *second_stage.values())
            if isinstance(expr, BoundedWindow)
        ]
        window = cache(self.window)

        def build_column(name: str, expr: BoundedWindow | CrossBlockExpr) -> Column:
            if isinstance(expr, BoundedWindow):
                return expr.build(window(False))
            if isinstance(expr, NextValue):
                lead_default = col(_CARRY + name) if self.cuts else F.lit(None)
                return F.call_function(
                    "lead", expr.values, F.lit(1), lead_default
                ).over(window(False))
            if not self.cuts:
                return expr.aggregate(expr.values).over(window(expr.backward))
            # Exclude overlap rows, which are already included in the carry.
            block_agg = expr.aggregate(F.when(~col(_IS_OVERLAP), expr.values)).over(
                window(expr.backward)
            )
            return expr.continued(col(_CARRY + name), block_agg)

        result_df = (
            self._with_surroundings(df, bounded_exprs, cross_block_exprs)
            if self.cuts
            else df
        )
        for stage in filter(None, (outputs, second_stage)):
            result_df = result_df.withColumns(
                {name: build_column(name, expr) for name, expr in stage.items()}
            )
        if not self.cuts:
            return result_df
        return result_df.filter(f"NOT {_IS_OVERLAP}").select(
            quote_identifiers([*df.columns, *outputs, *second_stage])
        )

    def _with_surroundings(
        self,
        df: DataFrame,
        bounded_exprs: Sequence[BoundedWindow],
        cross_block_exprs: Mapping[str, CrossBlockExpr],
    ) -> DataFrame:
        """Add block IDs, overlap rows for ``bounded_exprs`` and carries for ``cross_block_exprs``."""
        labelled_df = self.label(df)
        long_series_df = self.long_series(df) if self.by else labelled_df
        result_df = labelled_df.withColumn(_IS_OVERLAP, F.lit(False))
        before = max((expr.before for expr in bounded_exprs), default=0)
        after = max((expr.after for expr in bounded_exprs), default=0)
        for overlap_size, backward in ((before, False), (after, True)):
            if overlap_size:
                result_df = result_df.unionByName(
                    self._margins(long_series_df, overlap_size, backward)
                )
        if not cross_block_exprs:
            return result_df
        carries_df = self._carries(
            long_series_df,
            {_CARRY + name: expr for name, expr in cross_block_exprs.items()},
        )
        return lookup(result_df, broadcast_if_bounded(carries_df), self.keys)

    def _margins(self, df: DataFrame, overlap_size: int, backward: bool) -> DataFrame:
        """Copy the ``overlap_size`` rows preceding each block, or following it if ``backward``."""
        rank_from_edge = F.row_number().over(self.window(not backward))
        edge_df = df.withColumn("__rank", rank_from_edge).filter(
            f"__rank <= {overlap_size}"
        )
        # Replicate each row up to the block of the row ``overlap_size`` positions ahead. That is
        # the next block, unless blocks are smaller than the overlap and so are fully in ``edge_df``.
        series_window = Window.partitionBy(*quote_identifiers(self.by)).orderBy(
            *self.order(backward)
        )
        full_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        farthest_block = F.coalesce(
            F.lead(BLOCK, overlap_size).over(series_window),
            F.last(BLOCK).over(full_window),
        )
        target_blocks = (
            f"explode(array_remove(sequence({BLOCK}, __farthest), {BLOCK})) AS {BLOCK}"
        )
        data_cols = [quote_identifier(name) for name in df.columns if name != BLOCK]
        return edge_df.withColumn("__farthest", farthest_block).selectExpr(
            *data_cols, target_blocks, f"true AS {_IS_OVERLAP}"
        )

    def _carries(
        self, df: DataFrame, cross_block_exprs: Mapping[str, CrossBlockExpr]
    ) -> DataFrame:
        """Return one row per block of a long series, aggregating the preceding or following blocks.

        The result has at most two rows per boundary.
        """
        order_key = F.expr(self._key_sql())
        totals_df = df.groupBy(*quote_identifiers(self.keys)).agg(
            *(
                expr.unordered_total(order_key).alias(name)
                for name, expr in cross_block_exprs.items()
            )
        )
        series_window = Window.partitionBy(*quote_identifiers(self.by))
        exclusive_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding = exclusive_window.orderBy(BLOCK)
        following = exclusive_window.orderBy(F.desc(BLOCK))
        return totals_df.withColumns(
            {
                name: expr.aggregate(col(name)).over(
                    following if expr.backward else preceding
                )
                for name, expr in cross_block_exprs.items()
            }
        )

    def _series_sql(self) -> str:
        """Return SQL that hashes the series key. Colliding series simply share their boundaries."""
        return f"xxhash64({', '.join(quote_identifiers(self.by))})" if self.by else "0L"

    def _key_sql(self) -> str:
        """Return SQL for the order key struct. Structs sort nulls first, hence the null flags."""
        fields = (
            f"{name} IS NULL AS missing_{i}, {name} AS value_{i}"
            for i, name in enumerate(quote_identifiers(self.order_by))
        )
        return f"struct({self._series_sql()} AS series, {', '.join(fields)})"

    def _reaches_sql(self, boundaries_col: str) -> str:
        """Return SQL that checks whether the row sorts at or after ``boundaries_col[BLOCK]``.

        Comparing field by field is several times faster than building a struct for each row.
        """
        fields = [("series", "__series")] if self.by else []
        fields += [
            (f"value_{i}", name)
            for i, name in enumerate(quote_identifiers(self.order_by))
        ]
        predicate = "true"
        for field, column in reversed(fields):
            boundary = f"get({boundaries_col}.{field}, {BLOCK})"
            predicate = f"IF({column} <=> {boundary}, {predicate}, {column} IS NULL OR {column} > {boundary})"
        return predicate

"""Apply a user-defined function to each group."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowmark.operators.missing import nulls_for_missing
from rowmark.plans.batches import BatchHandler, handle_groups, map_batches
from rowmark.plans.blocks import BLOCK, Blocks
from rowmark.plans.joins import broadcast_if_small, lookup
from rowmark.plans.lineage import checkpoint
from rowmark.schema import Names, quote_identifiers, as_list, as_type

_STATE_COLUMN = "__state"

State = Sequence[float]


class Resumable(NamedTuple):
    """State callbacks that let a calculation resume partway through a group.

    ``summarize`` reduces a chunk of consecutive rows to a state (a sequence of numbers).
    ``combine`` merges the states of two adjacent chunks, with the earlier one passed first.
    """

    summarize: Callable[[pa.Table], State]
    combine: Callable[[State, State], State]


def group_apply(
    df: DataFrame,
    by: Names,
    calculate: Callable,
    schema: StructType | str,
    order_by: Names = (),
    resume: Resumable | None = None,
    drop_copies: bool = False,
    in_batches: bool = False,
) -> DataFrame:
    """Run ``calculate(group)`` on each group and return the combined results with ``schema``.

    Each group is passed as an Arrow table sorted by ``order_by``. The function may return any
    number of rows as an Arrow table, a data frame, or a dict of arrays or lists. With
    ``drop_copies``, input rows are first deduplicated on all columns.

    Two modes support groups that may not fit in memory. With ``in_batches``, ``calculate`` is a
    generator that receives an iterator over the group's consecutive batches and yields results
    incrementally. With ``resume``, large groups are also detected by eager sampling and split into
    chunks that run in parallel. The call is then ``calculate(chunk, prefix_state)``, where
    ``prefix_state`` summarizes all preceding rows in the group, or is None for the first chunk.
    """
    df = nulls_for_missing(df, by)
    schema = as_type(schema)
    input_df = df.distinct() if drop_copies else df
    if not as_list(by):
        raise ValueError("by must name at least one column")
    if resume is None:
        handler = calculate if in_batches else _make_whole_group_handler(calculate)
        return _apply_per_group(input_df, by, order_by, handler, schema)
    blocks = Blocks.sample(df, by, order_by, drop_copies)
    if blocks.cuts:
        prefix_states = checkpoint(
            _compute_prefix_states(blocks.long_series(input_df), blocks, resume)
        )
        input_df = lookup(
            blocks.label(input_df), broadcast_if_small(prefix_states), blocks.keys
        )
    handler = _make_chunked_handler(calculate, resume, is_cut=bool(blocks.cuts))
    return _apply_per_group(input_df, blocks.keys, order_by, handler, schema)


# The handlers below are closures over plain values so they are serialized to executors by value.


def _make_whole_group_handler(calculate: Callable) -> BatchHandler:
    def handler(batches):
        yield calculate(pa.concat_tables(batches))

    return handler


def _make_chunked_handler(
    calculate: Callable, resume: Resumable, is_cut: bool
) -> BatchHandler:
    """Build a handler that streams a block in batches instead of loading it all into memory."""
    summarize, combine = resume

    def handler(batches):
        prefix_state, previous_batch = None, None
        for batch in batches:
            if previous_batch is not None:
                state = summarize(previous_batch)
                prefix_state = (
                    state if prefix_state is None else combine(prefix_state, state)
                )
            elif is_cut:
                prefix_state = batch[_STATE_COLUMN][0].as_py()
            previous_batch = (
                batch.drop_columns([BLOCK, _STATE_COLUMN]) if is_cut else batch
            )
            yield calculate(previous_batch, prefix_state)

    return handler


def _compute_prefix_states(
    df: DataFrame, blocks: Blocks, resume: Resumable
) -> DataFrame:
    """Return one row per block of a large group, with the combined state of all earlier blocks."""
    keys, (summarize, combine) = blocks.keys, resume
    state_field = StructField(_STATE_COLUMN, ArrayType(DoubleType()))
    schema = StructType([*(df.schema[key] for key in keys), state_field])

    def summarize_block(batches):
        first_batch = next(batches)
        states = (
            summarize(batch.drop_columns(BLOCK))
            for batch in chain([first_batch], batches)
        )
        state = list(reduce(combine, states))
        yield {**{key: first_batch[key][:1] for key in keys}, _STATE_COLUMN: [state]}

    def accumulate_states(batches):
        table = pa.concat_tables(batches)
        cumulative = accumulate(table[_STATE_COLUMN].to_pylist()[:-1], combine)
        yield {
            **{key: table[key] for key in keys},
            _STATE_COLUMN: [None, *map(list, cumulative)],
        }

    block_states = _apply_per_group(df, keys, blocks.order_by, summarize_block, schema)
    return _apply_per_group(block_states, blocks.by, BLOCK, accumulate_states, schema)


def _apply_per_group(
    df: DataFrame, by: Names, order_by: Names, handler: BatchHandler, schema: StructType
) -> DataFrame:
    """Like ``applyInArrow``, but sort each group and batch small groups for transfer to Python."""
    keys = quote_identifiers(by)
    sort_cols = [*keys, *map(F.asc_nulls_last, quote_identifiers(order_by))]
    task = partial(
        handle_groups, keys=as_list(by), handler=handler, schema=to_arrow_schema(schema)
    )
    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*sort_cols), task, schema
    )

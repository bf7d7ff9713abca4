"""Executor-side helpers for mapping Arrow batches and splitting sorted batches into groups.

A *handler* receives one group as chunks, each no larger than a batch, and yields its results.

This module is pickled by value and shipped with the job, so executors do not need the library
installed. It must therefore not import anything else from the library.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BatchHandler = Callable[[Iterator[pa.Table]], Iterator[object]]

# Results of small groups are buffered and emitted in batches of about this many rows.
_BATCH_ROWS = 10_000


def map_batches(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    """Apply ``df.mapInArrow``, working around its lack of support for dots in column names."""
    names = df.columns

    def apply_with_original_names(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(batch.rename_columns(names) for batch in batches)

    return df.toDF(*(f"column_{i}" for i in range(len(names)))).mapInArrow(
        apply_with_original_names, schema
    )


def handle_groups(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    handler: BatchHandler,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Apply ``handler`` to each group of consecutive rows with equal ``keys``."""
    fields = [(field.name, field.type) for field in schema]
    tables, n_rows = [], 0
    for _, chunks in groupby(_split_batches_by_group(batches, keys), key=itemgetter(0)):
        for result in handler(map(itemgetter(1), chunks)):
            columns = [_to_arrow_array(result[name], dtype) for name, dtype in fields]
            tables.append(pa.Table.from_arrays(columns, schema=schema))
            n_rows += len(columns[0]) + 1
            if n_rows >= _BATCH_ROWS:
                yield from _to_record_batches(tables)
                tables, n_rows = [], 0
    if tables:
        yield from _to_record_batches(tables)


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[int, pa.Table]]:
    """Split the batches at group boundaries and yield ``(group_id, chunk)`` pairs."""
    group_id, prev_batch = 0, None
    for batch in filter(len, batches):
        starts = _find_group_starts(
            batch[:1] if prev_batch is None else prev_batch, batch, keys
        )
        table = pa.Table.from_batches([batch])
        prev_batch = batch
        for i, (start, stop) in enumerate(pairwise([0, *starts, len(batch)])):
            if start < stop:
                yield group_id + i, table.slice(start, stop - start)
        group_id += len(starts)


def _find_group_starts(
    prev_batch: pa.RecordBatch, batch: pa.RecordBatch, keys: Sequence[str]
) -> list[int]:
    """Return the row indices in ``batch`` where the keys change, using a null-safe comparison."""
    is_group_start = np.zeros(len(batch), dtype=bool)
    for key in keys:
        current = batch[key]
        lagged = pa.concat_arrays([prev_batch[key][-1:], current[:-1]])
        changed = pc.coalesce(
            pc.not_equal(current, lagged), pc.xor(current.is_null(), lagged.is_null())
        )
        is_group_start |= changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_group_start).tolist()


def _to_arrow_array(values, dtype: pa.DataType) -> pa.Array | pa.ChunkedArray:
    if isinstance(values, (pa.Array, pa.ChunkedArray)):
        return values
    return pa.array(values, type=dtype, from_pandas=True)


def _to_record_batches(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    return pa.concat_tables(tables).combine_chunks().to_batches(_BATCH_ROWS)

"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

Implements the adapted best-fit decreasing heuristic of Crainic, Perboli, Rei and Tadei, "Efficient
lower bounds and heuristics for the variable cost and size bin packing problem" (2011).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmark.llm.frames import deduplicate_with_counts, replicate_rows
from rowmark.llm.text import text_or_empty
from rowmark.llm.vocabulary import default_path, read_ranks, token_ids
from rowmark.schema import col, get_column_type


def transformer_cost(capacity: int) -> float:
    """Estimate a sequence's training cost in tokens: fixed overhead, per-token cost and attention.

    For hidden size 4,096, attention costs as much as the rest of the model at 6 * 4,096 tokens.
    """
    return 128 + capacity + capacity**2 / (6 * 4096)


def pack_documents(
    docs: DataFrame,
    capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    cost: Callable[[int], float] = transformer_cost,
    *,
    vocabulary: str | Path | None = None,
    shard_bytes: int = 8_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents and pack every token into sequences of the allowed ``capacities``.

    A document is split only if it exceeds the largest capacity, into chunks of that length plus a
    remainder. Chunks are hash-partitioned into shards of about ``shard_bytes`` of text, and each
    shard is packed with ``pack_best_fit``. This prevents skew from large sources or documents and
    makes the result independent of input partitioning. The corpus size is computed eagerly.

    Returns one row per sequence with ``sequence_id``, ``capacity``, ``n_tokens``, the unpadded
    ``token_ids``, and four arrays describing its chunks in order: ``doc_ids``, ``copies``,
    ``starts`` (token offsets within the source documents) and ``lengths``.

    Every document ends with an end-of-text token; null or empty text contains only that token.
    Duplicate rows are all packed and distinguished by copy index, and null IDs are preserved.
    Equal-length chunks are ordered by hash. Other columns are ignored, and empty input produces
    empty output.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError(f"capacities must be positive lengths, not {capacities!r}")
    costs = {capacity: cost(capacity) for capacity in capacities}
    ranks = read_ranks(vocabulary or default_path("byte_bpe_50k.tiktoken"))
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    # Add a per-row overhead so tiny documents cannot produce shards with many millions of rows.
    (n_bytes,) = texts.agg(F.sum(F.octet_length("text") + 32)).first()
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)

    distinct_docs, max_copies = deduplicate_with_counts(texts, F.col("id"))
    tokenized = distinct_docs.select(
        "id",
        "times",
        F.xxhash64("id", "text").alias("draw"),
        token_ids(F.col("text"), ranks).alias("tokens"),
    )
    max_capacity = max(capacities)
    chunks = tokenized.selectExpr(
        "*", f"explode(sequence(0, size(tokens) - 1, {max_capacity})) AS start"
    ).withColumn("tokens", F.slice("tokens", F.col("start") + 1, max_capacity))
    sharded_chunks = (
        replicate_rows(chunks, max_copies)
        .withColumn("draw", F.xxhash64("draw", "copy", "start"))
        .withColumn("shard", F.pmod("draw", F.lit(n_shards)))
    )
    schema = f"""
        sequence_id bigint, capacity int, n_tokens int, token_ids array<int>,
        doc_ids array<{get_column_type(docs, id_column).simpleString()}>, copies array<bigint>,
        starts array<int>, lengths array<int>
    """

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, costs)

    return sharded_chunks.groupBy("shard").applyInArrow(pack, schema)


def pack_best_fit(
    lengths: Iterable[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Return each item's bin ID and each bin's capacity, given ``lengths`` in descending order.

    Each item is assigned to the open bin, of any capacity, that leaves the least free space. If it
    fits in none, a new bin is opened using the capacity with the lowest cost per token that can
    hold it. Finally, each bin is resized to the cheapest capacity that fits its contents.
    """
    capacities_by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    capacities_by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    bin_ids, loads = [], []
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(c for c in capacities_by_unit_cost if c >= length)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids, [next(c for c in capacities_by_cost if c >= load) for load in loads]


def _pack_shard(chunks: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    chunks = chunks.append_column("length", pc.list_value_length(chunks["tokens"]))
    sorted_indices = pc.sort_indices(
        chunks, [("length", "descending"), ("draw", "ascending")]
    )
    bin_ids, capacities = pack_best_fit(
        chunks["length"].take(sorted_indices).to_pylist(), costs
    )
    packed_chunks = chunks.take(sorted_indices.take(np.argsort(bin_ids, kind="stable")))

    chunk_offsets = np.append(0, np.cumsum(np.bincount(bin_ids)))
    token_offsets = np.append(0, np.cumsum(packed_chunks["length"].to_numpy()))[
        chunk_offsets
    ]

    def group_by_sequence(column_name: str) -> pa.Array:
        return pa.ListArray.from_arrays(
            chunk_offsets, packed_chunks[column_name].combine_chunks()
        )

    tokens = packed_chunks["tokens"].combine_chunks().flatten()
    return pa.table(
        {
            "sequence_id": (chunks["shard"][0].as_py() << 32)
            + np.arange(len(capacities)),
            "capacity": pa.array(capacities, pa.int32()),
            "n_tokens": pa.array(np.diff(token_offsets), pa.int32()),
            "token_ids": pa.ListArray.from_arrays(token_offsets, tokens),
            "doc_ids": group_by_sequence("id"),
            "copies": group_by_sequence("copy"),
            "starts": group_by_sequence("start"),
            "lengths": group_by_sequence("length"),
        }
    )

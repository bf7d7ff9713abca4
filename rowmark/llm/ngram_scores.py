"""Score texts with an n-gram language model trained on the same corpus.

The model keeps every n-gram, so it grows with the corpus and always stays distributed:

1. Split the texts into blocks of bounded size.
2. For each order, shuffle every block's distinct n-grams and their training counts by key range,
   sum the counts, and send the totals back to the blocks. Each block emits an n-gram at most once
   and keys are hashes, so frequent phrases cannot cause skew.
3. Build each block's part of the backoff automaton from the totals and use it to score its texts.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.llm.automaton import (
    END,
    FIRST_WORD,
    START,
    BackoffAutomaton,
    Smoothing,
    TokenStream,
)
from rowmark.llm.text import (
    find_run_bounds,
    slice_by_size,
    split_words,
    text_or_empty,
    concat_text_bytes,
)
from rowmark.plans.lineage import checkpoint, checkpoint_and_release
from rowmark.schema import col, get_column_type

# Boundary tokens are hashed from strings containing a space, so they never match a real word.
_BOUNDARY_TOKEN_HASHES = np.array(
    [xxhash.xxh64_intdigest(token) for token in (b" start", b" end")], np.uint64
)


def score_texts(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    *,
    added: float = 0.1,
    prior: float = 100.0,
    block_bytes: int = 6_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every text with an n-gram model trained on the rows where ``training`` is true.

    ASCII letters are lowercased, and each text is tokenized into words plus one end token. See
    ``Smoothing`` for ``added`` and ``prior``. N-grams are identified by 64-bit hashes and counted
    eagerly. ``block_bytes`` bounds task memory and does not affect the result.

    Returns one row per input row with the ID, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under the unigram model),
    ``score`` (log10 probability under the full model) and ``perplexity``.

    Null or empty text contains only the end token. Rows where ``training`` is null are held out.
    Duplicate rows are each counted and scored, and null IDs are preserved. With no training texts,
    every token maps to the unknown word and all scores are 0. Other columns are ignored, and empty
    input produces empty output.
    """
    if order < 1 or added <= 0 or prior <= 0:
        raise ValueError("order, added and prior must be positive")
    id_type = get_column_type(docs, id_column).simpleString()
    texts = docs.select(
        col(id_column).alias("id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        text_or_empty(text_column).alias("text"),
    )
    blocks = texts.mapInArrow(
        lambda batches: _split_into_blocks(batches, block_bytes),
        f"""ids array<{id_type}>, training array<boolean>, codes binary, hashes binary,
            n_tokens bigint, train_tokens bigint""",
    )
    # Checkpoint so that block contents and IDs stay stable in all downstream steps.
    blocks = checkpoint(blocks.withColumn("block", F.monotonically_increasing_id()))
    n_tokens, train_tokens = blocks.agg(
        F.sum("n_tokens"), F.sum("train_tokens")
    ).first()
    # Size each key range to hold about as many n-grams as one block of prose.
    n_ranges = math.ceil((n_tokens or 1) * 6 / block_bytes)
    totals = [_count_corpus_ngrams(blocks, n, n_ranges) for n in range(1, order + 1)]
    (n_distinct,) = totals[0].agg(F.sum("n_distinct")).first()
    # The start token is counted only as context, so exclude it from the vocabulary size.
    smoothing = Smoothing(
        train_tokens or 0, n_distinct - 1 if train_tokens else 0, added, prior
    )

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, smoothing)

    schema = f"""id {id_type}, held_out boolean, n_tokens bigint, n_known bigint,
        train_tokens bigint, base_score double, score double"""
    counts = reduce(DataFrame.union, totals).groupBy("block")
    scores = blocks.groupBy("block").cogroup(counts).applyInArrow(score, schema)
    perplexity = F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_column
    )


def _count_corpus_ngrams(blocks: DataFrame, order: int, n_ranges: int) -> DataFrame:
    """Return corpus-wide ``counts`` of each block's n-grams, with one row per block and key range.

    ``n_distinct`` sums to the number of distinct n-grams in the training texts.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _count_block_ngrams(batch.slice(row, 1), order, n_ranges)

    partial_counts = blocks.select("block", "training", "codes", "hashes").mapInArrow(
        emit_partial_counts,
        "block bigint, key_range bigint, keys array<bigint>, counts binary",
    )
    totals = partial_counts.groupBy("key_range").applyInArrow(
        _sum_range_counts,
        "block bigint, key_range bigint, counts binary, n_distinct bigint",
    )
    return checkpoint_and_release(totals.withColumn("order", F.lit(order)))


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], block_bytes):
            yield _encode_block(batch[row_slice])


def _encode_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(texts["text"]))
    n_tokens = np.bincount(words.owners, minlength=len(texts)) + 1
    codes = np.full(n_tokens.sum() + len(texts), START, "<i4")
    codes[np.arange(len(words.codes)) + 2 * words.owners + 1] = words.codes + FIRST_WORD
    codes[np.cumsum(n_tokens + 1) - 1] = END
    # Split the integers into byte planes, which compress much better than interleaved bytes.
    byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(texts)], texts["id"]),
            "training": pa.ListArray.from_arrays([0, len(texts)], texts["training"]),
            "codes": [zstandard.compress(byte_planes, 1)],
            "hashes": [
                np.append(_BOUNDARY_TOKEN_HASHES, words.hashes())
                .astype("<u8")
                .tobytes()
            ],
            "n_tokens": [n_tokens.sum()],
            "train_tokens": [
                n_tokens[texts["training"].to_numpy(zero_copy_only=False)].sum()
            ],
        }
    )


def _decode_block(block: pa.RecordBatch | pa.Table) -> tuple[TokenStream, np.ndarray]:
    """Decode a block into its token stream and a boolean mask of its training texts."""
    byte_planes = np.frombuffer(
        zstandard.decompress(block["codes"][0].as_py()), np.uint8
    )
    codes = byte_planes.reshape(4, -1).T.ravel().view("<i4")
    stream = TokenStream(codes, np.frombuffer(block["hashes"][0].as_py(), "<u8"))
    return stream, block["training"][0].values.to_numpy(zero_copy_only=False)


def _count_block_ngrams(
    block: pa.RecordBatch, order: int, n_ranges: int
) -> pa.RecordBatch:
    """Return a block's distinct n-grams, sorted by key, with their counts in its training texts."""
    stream, is_training = _decode_block(block)
    positions, keys = stream.ngrams(order)
    held_out_keys = keys[np.repeat(~is_training, stream.lengths())[positions]]
    keys, counts = np.unique(keys, return_counts=True)
    counts -= np.bincount(
        np.searchsorted(keys, np.sort(held_out_keys)), minlength=len(keys)
    )
    key_ranges = ((keys >> 32) * n_ranges >> 32).astype(np.int64)
    offsets = find_run_bounds(key_ranges)
    return pa.record_batch(
        {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "key_range": key_ranges[offsets[:-1]],
            "keys": pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
            "counts": _encode_varints(counts, offsets),
        }
    )


def _sum_range_counts(sent: pa.Table) -> pa.Table:
    ngram_indices = np.unique(
        pc.list_flatten(sent["keys"]).to_numpy(), return_inverse=True
    )[1]
    totals = np.bincount(ngram_indices, _decode_varints(sent["counts"])).astype(
        np.int64
    )
    offsets = np.append(0, np.cumsum(pc.list_value_length(sent["keys"]).to_numpy()))
    return pa.table(
        {
            "block": sent["block"],
            "key_range": sent["key_range"],
            "counts": _encode_varints(totals[ngram_indices], offsets),
            "n_distinct": np.pad([np.count_nonzero(totals)], (0, len(sent) - 1)),
        }
    )


def _score_block(
    block: pa.Table, totals: pa.Table, order: int, smoothing: Smoothing
) -> pa.Table:
    stream, is_training = _decode_block(block)
    totals_by_order = (
        totals.filter(pc.field("order") == n) for n in range(1, order + 1)
    )
    counts = [
        _decode_varints(table.sort_by("key_range")["counts"])
        for table in totals_by_order
    ]
    automaton = BackoffAutomaton(stream, counts, smoothing)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.where(stream.codes == START, 0, values), stream.starts()
        )

    return pa.table(
        {
            "id": block["ids"][0].values,
            "held_out": ~is_training,
            "n_tokens": stream.lengths() - 1,
            "n_known": sum_per_text(automaton.token_counts > 0),
            "train_tokens": np.full(len(is_training), smoothing.n_tokens),
            "base_score": sum_per_text(
                np.log10(smoothing.of_words(automaton.token_counts))
            ),
            "score": sum_per_text(automaton.walk(stream.codes)),
        }
    )


def _encode_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the counts between consecutive offsets as 7-bit varints. Nearly all fit in a byte."""
    byte_widths = 1 + np.searchsorted(1 << 7 * np.arange(1, 9), counts, side="right")
    byte_offsets = np.append(0, np.cumsum(byte_widths))
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(counts):
        has_more = counts > 0x7F
        data[positions] = counts & 0x7F | has_more * 0x80
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    data, _ = concat_text_bytes(encoded.combine_chunks())
    positions = np.flatnonzero(data <= 0x7F)
    counts = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] > 0x7F
        pending = pending[has_more]
        positions = positions[has_more] - 1
        counts[pending] = counts[pending] << 7 | data[positions] & 0x7F
    return counts

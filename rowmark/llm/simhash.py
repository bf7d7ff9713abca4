"""SimHash near-duplicate detection, using pigeonhole blocking to generate candidate pairs.

Two fingerprints within Hamming distance d match on at least b - d of any b disjoint bit blocks. See
Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.llm.components import to_star_edges, connected_components
from rowmark.llm.text import text_or_empty
from rowmark.plans.joins import skew_aware_lookup
from rowmark.plans.lineage import materialize_to_parquet
from rowmark.schema import col, other_columns

_HASH_SEED = 42
_BITS = 64
_BUCKET_KEYS = ["mask", "shared_bits"]

# Bound per-task memory: hashes unpacked at once per text, and edges buffered before reduction.
_HASH_BATCH_SIZE = 1 << 16
_MAX_PENDING_EDGES = 1 << 20


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text as a signed integer.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. Shorter texts form a single shingle. A bit is set if it is set in more than half of
    the hashes, including duplicates, so a text with no words has fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. The
    component id is the minimum id in the connected component. Components are computed eagerly.

    Null and empty texts have fingerprint zero and are matched like any other text. Duplicate input
    rows are preserved. A component id is null only if every id in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    component_ids = members.groupBy("root").agg(F.min("id").alias("component_id"))
    return skew_aware_lookup(members, component_ids, "root", measure=False).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row contents,
    so the result is deterministic.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    first_key = F.min(F.struct(F.isnull("id"), "id", "identity"))["identity"]
    canonical_keys = members.groupBy("root").agg(first_key.alias("identity"))
    tiebreaker = F.to_json(F.struct(*map(col, other_columns(docs, text_column))))
    unique_docs = docs.groupBy(_build_document_key(id_column, text_column)).agg(
        F.min_by(F.struct("*"), tiebreaker).alias("row")
    )
    return unique_docs.join(canonical_keys, "identity", "semi").select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    key_blocks: int = 2,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` connecting all near-duplicate fingerprints.

    Distinct ``fingerprint`` values are split into ``max_distance + key_blocks`` blocks and bucketed
    by each combination of ``key_blocks`` blocks. Buckets larger than ``bucket_size`` are split
    again by applying the pigeonhole principle to the bits that still vary, until none is oversized.
    This misses no pair within ``max_distance`` and only computes distances within small buckets.
    """
    if max_distance < 0 or key_blocks < 1 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must lie from 0 to log2(bucket_size), key_blocks above 0"
        )
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in _build_block_masks(max_distance, key_blocks)
        )
    )
    members = _assign_buckets(
        materialize_to_parquet(
            fingerprints.select("fingerprint").distinct(), "distinct"
        ),
        masks,
    )
    levels = []
    while not (
        oversized := _find_oversized_buckets(members, max_distance, bucket_size)
    ).isEmpty():
        joined = skew_aware_lookup(members, oversized, _BUCKET_KEYS)
        levels.append(joined.filter("finer_masks IS NULL"))
        members = materialize_to_parquet(
            _assign_buckets(joined, F.col("finer_masks")).distinct(), "buckets"
        )
    fingerprint_list = F.collect_list("fingerprint").alias("fingerprints")
    buckets = [
        level.groupBy(_BUCKET_KEYS).agg(fingerprint_list)
        for level in [*levels, members]
    ]
    candidates = (
        reduce(DataFrame.union, buckets)
        .select("fingerprints")
        .filter("size(fingerprints) > 1")
    )
    return candidates.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance),
        "node bigint, root bigint",
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``id``, ``identity``, ``fingerprint`` and ``root``.

    ``root`` is the minimum fingerprint in the row's near-duplicate group.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")
    fingerprint = simhash(text_or_empty(text_column), shingle_words).alias(
        "fingerprint"
    )
    hashed_docs = docs.select(
        col(id_column).alias("id"),
        _build_document_key(id_column, text_column),
        fingerprint,
    )
    hashed_docs = materialize_to_parquet(hashed_docs, "fingerprints")
    roots = connected_components(find_near_duplicate_edges(hashed_docs, max_distance))
    with_roots = skew_aware_lookup(
        hashed_docs, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return materialize_to_parquet(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )


def _build_document_key(id_column: str, text_column: str) -> Column:
    """Combine the id and text hash to distinguish documents with duplicate or null ids."""
    parts = [col(id_column), F.xxhash64(col(text_column))]
    return F.concat_ws(":", *(part.cast("string") for part in parts)).alias("identity")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _build_block_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return a signed integer bitmask for each combination of ``key_blocks`` blocks."""
    n_blocks = max_distance + key_blocks
    boundaries = [1 << (_BITS * i // n_blocks) for i in range(n_blocks + 1)]
    blocks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    unsigned_masks = [
        sum(combination) for combination in combinations(blocks, key_blocks)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.selectExpr("*", "fingerprint & mask AS shared_bits")


def _find_oversized_buckets(
    members: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return oversized buckets with ``finer_masks`` that each add one block of the varying bits."""
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying")
    bucket_stats = members.groupBy(_BUCKET_KEYS).agg(
        F.count("*").alias("size"), varying_bits
    )
    bit_positions = (
        f"filter(sequence(0, {_BITS - 1}), place -> bit_get(varying, place) = 1)"
    )
    finer_masks = f"""
        transform(sequence(0, {max_distance}), block -> aggregate(
            filter({bit_positions}, (place, i) -> i % {max_distance + 1} = block),
            ~varying, (bits, place) -> bits | shiftleft(1L, place)))
    """
    oversized = bucket_stats.filter(F.col("size") > bucket_size)
    return materialize_to_parquet(
        oversized.selectExpr(*_BUCKET_KEYS, f"{finer_masks} AS finer_masks"), "crowded"
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find the pairs within ``max_distance`` in each bucket and reduce them to star edges.

    The reduction leaves fewer edges than fingerprints.
    """
    for batch in batches:
        offsets = batch[0].offsets.to_pylist()
        values = batch[0].values.to_numpy()
        pending, n_pending = [], 0
        for start, stop in zip(offsets, offsets[1:]):
            bucket = values[start:stop]
            distances = np.bitwise_count((bucket[:, None] ^ bucket).view(np.uint64))
            pending.append(bucket[np.argwhere(distances <= max_distance)])
            n_pending += len(pending[-1])
            if n_pending >= _MAX_PENDING_EDGES or stop == offsets[-1]:
                yield pa.record_batch(
                    list(to_star_edges(*np.concatenate(pending).T)), ["node", "root"]
                )
                pending, n_pending = [], 0

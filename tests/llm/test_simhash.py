"""Tests for SimHash grouping against bitwise reference fingerprints and all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash

from rowmark.llm import drop_near_duplicates, near_duplicate_groups
from rowmark.llm.components import connected_components
from rowmark.llm.queries import near_duplicate_documents
from rowmark.llm.simhash import find_near_duplicate_edges
from tests.llm.support import (
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, sample_folder


def reference_simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int = 3):
    return (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id, _ in rows
    ]


def test_sample_corpus_groups_match_reference(spark, sample):
    expected = expected_groups(
        collect_rows(sample("documents", "sf0.001").select("doc_id", "text"))
    )
    assert_rows(near_duplicate_documents(spark, sample_folder("sf0.001")), expected)


def test_grouping_handles_edge_cases_near_duplicates_and_skew(table, tiny_blocks):
    original = generate_text(1, 800)
    edge_cases = [
        None,
        "",
        " \x0b\n",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "a b",
        "a b c d",
        "x y " * 40_000,
    ]
    near_duplicates = [
        original.replace(word, "changed", 2) for word in original.split()[:25]
    ]
    rows = [
        *enumerate([*edge_cases, *near_duplicates, *["the same text"] * 30], -3),
        (0, "One"),
    ]
    docs = with_conflicting_columns(
        table("doc_id bigint, text string", *rows).coalesce(2), "fingerprint"
    )
    assert_rows(near_duplicate_groups(docs), expected_groups(rows))


@pytest.mark.parametrize("max_distance", [1, 3])
def test_splitting_oversized_buckets_preserves_connectivity(table, max_distance):
    rng = random.Random(2)
    varying_bits = [63, *rng.sample(range(63), 12 + 4 * max_distance)]
    unsigned = {
        sum(rng.getrandbits(1) << bit for bit in varying_bits) for _ in range(700)
    }
    values = np.array(list(unsigned), np.uint64).view(np.int64).tolist()
    df = table("fingerprint bigint", *zip(values)).coalesce(2)
    edges = collect_rows(find_near_duplicate_edges(df, max_distance, bucket_size=8))
    expected = reference_connected_components(
        values, find_near_duplicate_pairs(dict(zip(values, values)), max_distance)
    )
    assert reference_connected_components(values, edges) == expected
    assert 10 < len(set(expected.values())) < len(values)


def test_connected_components_on_path_star_and_random_graphs(table):
    rng = random.Random(3)
    path_nodes = rng.sample(range(60), 60)
    pairs = [
        *zip(path_nodes, path_nodes[1:]),
        *((150, n) for n in range(100, 200) if n != 150),
    ]
    pairs += [tuple(rng.sample(range(200, 300), 2)) for _ in range(70)]
    component_ids = reference_connected_components(range(300), pairs)
    edges = table(
        "node bigint, root bigint", *((max(pair), min(pair)) for pair in pairs)
    )
    assert_rows(
        connected_components(edges),
        [pair for pair in component_ids.items() if pair[0] != pair[1]],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(table):
    rows = [
        (5, "a b c", "x"),
        (4, "A  b c", "z"),
        (4, "A  b c", "y"),
        (4, "A  b c", "y"),
    ]
    rows += [(None, "a b c", "x"), (None, "all alone", None), (5, "shares an id", "x")]
    rows += [(7, None, "x"), (8, "", "x")]
    docs = with_conflicting_columns(
        table("doc_id bigint, text string, note string", *rows).coalesce(2)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "note"),
        [rows[2], rows[5], rows[6], rows[7]],
    )


def test_grouping_handles_empty_input(texts):
    assert near_duplicate_groups(texts()).count() == 0

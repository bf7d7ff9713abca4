"""Test best-fit packing against a linear scan over all bins, and verify lossless round trips."""

import random
from collections import Counter, defaultdict

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowmark.llm import pack_documents
from rowmark.llm.packing import pack_best_fit, transformer_cost
from rowmark.llm.queries import packed_sequences
from rowmark.llm.vocabulary import SPLIT_PATTERN, default_path, read_ranks, token_ids
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_column, collect_rows, sample_folder

END_OF_TEXT = 50256


@pytest.fixture(scope="module")
def encoding():
    ranks = read_ranks(default_path("byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture
def tokens_of(encoding):
    return lambda text: (*encoding.encode_ordinary(text or ""), END_OF_TEXT)


def unpack_documents(sequences: list[dict]) -> Counter:
    """Reassemble documents from their packed chunks and count each ``(doc_id, tokens)`` pair."""
    chunks_by_doc = defaultdict(dict)
    for row in sequences:
        assert (
            row["n_tokens"]
            == len(row["token_ids"])
            == sum(row["lengths"])
            <= row["capacity"]
        )
        offset = 0
        for doc_id, copy, start, n in zip(
            row["doc_ids"], row["copies"], row["starts"], row["lengths"]
        ):
            chunks_by_doc[doc_id, copy][start], offset = (
                row["token_ids"][offset : offset + n],
                offset + n,
            )
    return Counter(
        (doc_id, tuple(token for start in sorted(chunks) for token in chunks[start]))
        for (doc_id, _), chunks in chunks_by_doc.items()
    )


def test_opens_bins_with_lowest_cost_per_token_then_downsizes():
    costs = {4: 6.0, 8: 8.0, 16: 20.0}
    assert pack_best_fit([12, 7, 5, 4, 3, 3, 1], costs) == (
        [0, 1, 2, 0, 2, 3, 1],
        [16, 8, 8, 4],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 20), max_size=40),
    st.dictionaries(st.integers(1, 19), st.integers(1, 30), max_size=3),
)
def test_best_fit_matches_linear_scan(lengths, small_bin_costs):
    costs = {**small_bin_costs, 20: 25}
    lengths = sorted(lengths, reverse=True)
    sizes, loads, assignments = [], [], []
    for length in lengths:
        candidates = [i for i in range(len(sizes)) if loads[i] + length <= sizes[i]]
        if not candidates:
            sizes.append(
                min((c for c in costs if c >= length), key=lambda c: (costs[c] / c, -c))
            )
            loads.append(0)
        assignments.append(
            min(candidates, key=lambda i: sizes[i] - loads[i], default=len(sizes) - 1)
        )
        loads[assignments[-1]] += length
    final_sizes = [
        min((c for c in costs if c >= load), key=lambda c: (costs[c], c))
        for load in loads
    ]
    assert pack_best_fit(lengths, costs) == (assignments, final_sizes)


def test_edge_case_rows_round_trip(table, tokens_of):
    edge_cases = [
        None,
        "",
        " ",
        "a  b \n c's   é 🎁 <|endoftext|> ",
        " 'll x",
        generate_text(1, 20_000),
    ]
    rows = [
        *enumerate(edge_cases),
        *[(9, "the same again")] * 2500,
        (None, "no id"),
        (10, "the same again"),
    ]
    docs = with_conflicting_columns(
        table("doc_id bigint, text string", *rows), "tokens", "capacity"
    )
    sequences = pack_documents(docs, [16, 64], shard_bytes=20_000).toArrow().to_pylist()
    assert unpack_documents(sequences) == Counter(
        (doc_id, tokens_of(text)) for doc_id, text in rows
    )
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    copies_per_shard = Counter(
        row["sequence_id"] >> 32 for row in sequences for d in row["doc_ids"] if d == 9
    )
    assert max(copies_per_shard.values()) < 400


def test_distinct_word_tokenization_matches_full_text_tokenization(texts, tokens_of):
    # The texts are deliberately garbled.
    rng = random.Random(1)
    fragments = [*"  <>\n\tab1'sé!", "< >", "\u00a0", "🎁", " the"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ]
    tokens = token_ids(F.col("text"), read_ranks(default_path("byte_bpe_50k.tiktoken")))
    for inputs in (fuzzed_texts, ["", ""]):
        actual = collect_column(
            texts(*inputs).withColumn("tokens", tokens), "tokens", "doc_id"
        )
        assert list(map(tuple, actual)) == list(map(tokens_of, inputs))


def test_long_whitespace_run_round_trips(texts, encoding):
    text = " " * 1_200_000 + "é"
    [(_, tokens)] = unpack_documents(pack_documents(texts(text)).toArrow().to_pylist())
    assert encoding.decode(tokens[:-1]) == text


def test_result_is_independent_of_partitioning(texts):
    docs = texts(*(generate_text(n, n % 17) for n in range(80)))
    baseline, repartitioned = (
        pack_documents(df, [32, 64], shard_bytes=2000)
        for df in (docs, docs.repartition(5))
    )
    assert sorted(collect_rows(baseline)) == sorted(collect_rows(repartitioned))


def test_handles_empty_input_and_rejects_empty_capacities(texts):
    assert pack_documents(texts()).count() == 0
    with pytest.raises(ValueError, match="capacities"):
        pack_documents(texts(), [])


def test_sample_corpus_packs_losslessly_with_high_utilization(spark, sample, tokens_of):
    sequences = packed_sequences(spark, sample_folder("sf0.01")).toArrow().to_pylist()
    docs = collect_rows(sample("documents").select("doc_id", "text"))
    assert unpack_documents(sequences) == Counter(
        (doc_id, tokens_of(text)) for doc_id, text in docs
    )
    n_tokens = sum(row["n_tokens"] for row in sequences)
    assert n_tokens > 0.99 * sum(row["capacity"] for row in sequences)
    max_capacity_cost = n_tokens / 8192 * transformer_cost(8192)
    assert (
        sum(transformer_cost(row["capacity"]) for row in sequences)
        < 0.9 * max_capacity_cost
    )

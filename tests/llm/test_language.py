"""Test language identification accuracy, and the forward algorithm against brute force."""

import math

import numpy as np
import pyarrow as pa

from rowmark.llm import fit_languages, identify_languages
from rowmark.llm.queries import document_languages
from rowmark.llm.segmentation import PieceTrie, iter_lattices
from tests.llm.support import by_id, generate_text, with_conflicting_columns
from tests.support import sample_folder

VOCAB_TOKENS = [bytes([n]) for n in range(256)] + [
    b" a",
    b"ab",
    b"aba",
    b" ab",
    b"bab",
    b"aa",
    b"\xa9a",
]
RANKS = {token: rank for rank, token in enumerate(VOCAB_TOKENS)}
WORDS = ["a", "abab", "aaaaab", "éaba", "babababa", "z"]

# Syllables for two synthetic languages.
OPEN = "ka lo mi ne tu ra"
CLOSED = "sch ung ver ich eit ßt"
SCHEMA = "doc_id bigint, text string, lang string"


def segmentations(rest: bytes) -> list[list[int]]:
    prefixes = [rest[:n] for n in range(1, len(rest) + 1) if rest[:n] in RANKS]
    return [
        [RANKS[p], *tail] for p in prefixes for tail in segmentations(rest[len(p) :])
    ] or [[]]


def test_lattice_sums_over_all_segmentations():
    models = np.random.default_rng(1).dirichlet(np.ones(len(VOCAB_TOKENS)), 2).T
    [(_, lattice)] = iter_lattices(pa.array(["skipped", *WORDS])[1:], PieceTrie(RANKS))
    word_counts = np.arange(1, len(WORDS) + 1)
    log_likelihoods = []
    token_counts = np.zeros(len(VOCAB_TOKENS))
    for word, n in zip(WORDS, word_counts):
        paths = segmentations(f" {word}".encode())
        path_probs = np.array([models[path].prod(axis=0) for path in paths])
        log_likelihoods.append(np.log(path_probs.sum(axis=0)))
        for path, prob in zip(paths, path_probs[:, 0]):
            np.add.at(token_counts, path, n * prob / path_probs[:, 0].sum())
    np.testing.assert_allclose(lattice.log_likelihoods(np.log(models)), log_likelihoods)
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(models[:, 0]), word_counts), token_counts
    )


def test_trie_transitions_match_vocabulary_suffixes():
    tokens = [
        *VOCAB_TOKENS,
        *(bytes([boundary, ord("a")]) for boundary in (0, 63, 64, 127, 128, 255)),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    trie = PieceTrie(ranks)
    all_bytes = np.arange(256, dtype=np.uint8)
    stack = [(b"", 0)]
    while stack:
        suffix, node = stack.pop()
        exists, children = trie.extend(np.full(256, node, np.int32), all_bytes)
        child_suffixes = [bytes([byte]) + suffix for byte in all_bytes[exists]]
        matching_tokens = (
            token for token in tokens if token.endswith(suffix) and token != suffix
        )
        assert child_suffixes == sorted(
            {token[-len(suffix) - 1 :] for token in matching_tokens}
        )
        assert trie.pieces[children].tolist() == [
            ranks.get(child, -1) for child in child_suffixes
        ]
        stack += zip(child_suffixes, children)


def test_distinguishes_many_languages(table, texts):
    # Each synthetic language uses a disjoint set of five ideographs.
    scripts = {
        f"l{n:02}": " ".join(chr(0x4E00 + 5 * n + i) for i in range(5))
        for n in range(40)
    }
    train_rows = [
        (1, generate_text(1, 200, script), language)
        for language, script in scripts.items()
    ]
    models = fit_languages(table(SCHEMA, *train_rows).coalesce(2), iterations=1)
    held_out = texts(*(generate_text(2, 40, script) for script in scripts.values()))
    assert [
        row["lang_pred"] for row in by_id(identify_languages(held_out, models))
    ] == list(scripts)


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    predicted = document_languages(spark, sample_folder("sf0.01"))
    held_out = (
        predicted.filter("held_out").join(sample("documents"), "doc_id").collect()
    )
    assert 200 < len(held_out) < 300
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)


def test_handles_edge_case_texts(table, texts):
    train_rows = [(n, generate_text(n, 50, OPEN), "aa") for n in range(5)] + [
        (9, generate_text(9, 300, CLOSED), "bb")
    ] * 2
    invalid_rows = [
        (None, generate_text(1, 50), None),
        (10, None, "cc"),
        (11, "123", "dd"),
    ]
    models = fit_languages(
        with_conflicting_columns(table(SCHEMA, *train_rows, *invalid_rows).coalesce(2))
    )
    assert models.languages == ["aa", "bb"]
    np.testing.assert_allclose(
        np.exp(models.log_probabilities).sum(axis=0, dtype=float), 1, 1e-4
    )
    cases = {
        None: "und",
        "": "und",
        "12 + 3 ́ 🎁": "und",
        "KALOMI!!": "aa",
        "###verung###": "bb",
        "kalo" * 5000: "aa",
        # The prediction uses the full text, not just a prefix.
        f"{generate_text(20, 5000, OPEN)} {generate_text(21, 50_000, CLOSED)}": "bb",
    }
    rows = by_id(
        identify_languages(with_conflicting_columns(texts(*cases), "score"), models)
    )
    assert [row["lang_pred"] for row in rows] == list(cases.values())
    assert [round(row["score"], 1) for row in rows] == [0, 0, 0, 1, 1, 1, 1]
    assert identify_languages(texts(), models).count() == 0


def test_breaks_ties_alphabetically_and_predicts_und_without_labels(table, texts):
    same_text_docs = table(
        SCHEMA, (1, "same words", "zz"), (2, "same words", "aa")
    ).coalesce(1)
    [tied] = by_id(
        identify_languages(texts("words"), fit_languages(same_text_docs, iterations=1))
    )
    assert tied["lang_pred"] == "aa" and math.isclose(tied["score"], 0.5)
    [unknown] = by_id(identify_languages(texts("words"), fit_languages(table(SCHEMA))))
    assert (unknown["lang_pred"], unknown["score"]) == ("und", 0)

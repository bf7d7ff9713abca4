"""Test n-gram automaton scores against a reference model that applies smoothing token by token."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowmark.llm import score_texts
from rowmark.llm.queries import language_model_scores
from tests.llm.support import by_id, split_lowercase_words, with_conflicting_columns
from tests.support import assert_rows, collect_rows, sample_folder


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int, prior: float):
        self.order, self.prior = order, prior
        self.counts, self.histories = Counter(), Counter()
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.histories[history[start:]] += 1
        self.words = [token for history, token in self.counts if not history]

    def steps(self, text: str | None) -> list[tuple]:
        tokens = (" start", *split_lowercase_words(text), " end")
        return [
            (tokens[max(i + 1 - self.order, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history: tuple, token: str) -> float:
        count = self.counts[history, token]
        total = self.histories[history]
        if not history:
            return (count + 0.1) / (total + 0.1 * (len(self.words) + 1))
        return (count + self.prior * self.probability(history[1:], token)) / (
            total + self.prior
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(self.counts[(), token] > 0 for _, token in ngrams),
            self.histories[()],
            math.fsum(math.log10(self.probability((), token)) for _, token in ngrams),
            math.fsum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def expected_scores(
    rows: list[tuple], is_training, order: int, prior: float
) -> list[tuple]:
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if is_training(doc_id)], order, prior
    )
    return [
        (doc_id, not is_training(doc_id), *model.scores(text)) for doc_id, text in rows
    ]


def test_reference_probabilities_sum_to_one_for_every_history():
    model = ReferenceNgramModel(["a b a b c", "b c", ""], order=3, prior=2.0)
    for history in [*model.histories, ("never", "seen")]:
        assert sum(
            model.probability(history, w) for w in [*model.words, "?"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (2, 4000), (4, 1500)])
def test_edge_case_scores_match_reference_across_block_sizes(table, order, block_bytes):
    rng = random.Random(order)
    words = ["a", "a", "A", "b", "c", "É", "é", "</s>", "end", "x y"]
    doc_texts = [
        " ".join(rng.choices(words, k=rng.randrange(30))) + f"\t{n % 50}"
        for n in range(90)
    ]
    doc_texts += [
        None,
        "",
        " \n",
        None,
        "unseen words only",
        " ".join(rng.choices(words, k=9000)),
    ]
    rows = [*enumerate(doc_texts), (1, doc_texts[1]), (None, "a b c")]
    docs = with_conflicting_columns(
        table("doc_id bigint, text string", *rows).coalesce(3), "training"
    )
    scored = score_texts(
        docs, F.col("doc_id") % 3 != 1, order, prior=2.0, block_bytes=block_bytes
    )
    expected = expected_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 != 1, order, 2.0
    )
    assert_rows(scored.drop("perplexity"), expected)


def test_word_order_affects_perplexity_but_not_base_score(texts):
    docs = texts("the cat sat down", "down sat cat the", *["the cat sat down"] * 300)
    fluent, scrambled, *_ = by_id(score_texts(docs, F.col("doc_id") > 1))
    assert fluent["base_score"] == pytest.approx(scrambled["base_score"])
    assert fluent["perplexity"] < 1.2 and scrambled["perplexity"] > 15


def test_handles_empty_training_set_and_empty_input(texts):
    assert_rows(
        score_texts(texts("a b"), F.lit(False), 2), [(0, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    )
    assert score_texts(texts(), F.lit(True), 1).count() == 0


def test_sample_corpus_scores_match_reference(spark, sample):
    rows = collect_rows(sample("documents", "sf0.001").select("doc_id", "text"))
    expected = expected_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 != 0, 3, 100.0
    )
    assert_rows(
        language_model_scores(spark, sample_folder("sf0.001")).drop("perplexity"),
        expected,
    )
